"""Find out under which licence each file of a source tree stands.

Passages of a file are compared with licence notices by the cosine of their
TF-IDF vectors, which hold only words that occur in some notice. A file without
a notice of its own takes the licence of the nearest directory above it that
has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

# Notices by SPDX identifier, as files usually carry them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD-3-Clause": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "proprietary": ["All rights reserved"],
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*")


def terms(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Notices:
    """TF-IDF vectors of licence notices, for a corpus in which words occur in so many files."""

    def __init__(self, notices: dict[str, list[str]], files: int, having: dict[str, int], threshold: float) -> None:
        self.threshold = threshold
        words = {w for texts in notices.values() for t in texts for w in terms(t)}
        self.idf = {w: math.log((files + 1) / (having.get(w, 0) + 1)) + 0.01 for w in words}
        self.vectors = [(name, self.vector(t)) for name, texts in sorted(notices.items()) for t in texts]
        # Words that are too common for any passage made of them alone to come near a notice.
        common: set[str] = set()
        for word in sorted(words, key=self.idf.get):
            share = max(math.sqrt(sum(x * x for w, x in v.items() if w in common or w == word)) for _, v in self.vectors)
            if share >= threshold:
                break
            common.add(word)
        self.telling = re.compile("|".join(map(re.escape, sorted(words - common, key=len, reverse=True))))

    def vector(self, text: str) -> dict[str, float]:
        weights = {w: n * self.idf[w] for w, n in Counter(terms(text)).items() if w in self.idf}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / length for w, x in weights.items()}

    def best(self, text: str | None) -> tuple[str | None, float, str | None]:
        """(licence, cosine, passage) of the line that comes nearest to a notice; the first of equals."""
        found: tuple[str | None, float, str | None] = (None, 0.0, None)
        for line in (text or "").split("\n"):
            if self.telling.search(line.lower()):
                own = self.vector(line)
                for name, notice in self.vectors:
                    cosine = sum(x * notice.get(w, 0.0) for w, x in own.items())
                    if cosine >= self.threshold and cosine > found[1] + 1e-12:
                        found = name, min(cosine, 1.0), line
        return found


def word_files(files: DataFrame, words: set[str], text_col: str) -> tuple[int, dict[str, int]]:
    """Number of files, and for each of the notices' words how many files have it."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for part in parts:
            total[""] += len(part)
            for text in part.column(0):
                total.update(words.intersection(terms(text.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.string()), pa.array([*total.values()], pa.int64())], ["word", "n"])

    found = dict(files.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").sum("n").collect())
    return found.pop("", 0), found


def scan_licences(
    files: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """The licence of every file: id, path, ``license``, ``found_in`` (header, directory or none), ``score``, ``passage``, ``license_path``.

    ``license_path`` is the file that holds the notice. Of several licence
    files in a directory the one of the first path counts. A null text has no
    notice; a null path has no directory above it. Without any notice the
    licence is null.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    words = {w for texts in notices.values() for t in texts for w in terms(t)}
    known = spark.sparkContext.broadcast(Notices(notices, *word_files(files, words, text_col), threshold))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [known.value.best(t.as_py()) for t in part.column(2)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.string()))] if found else [pa.array([], t) for t in (pa.string(), pa.float64(), pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["id", "path", "own", "score", "passage"])

    schema = f"id {files.schema[id_col].dataType.simpleString()}, path string, own string, score double, passage string"
    own = files.select(id_col, F.col(path_col).cast("string"), text_col).mapInArrow(scan, schema)
    own = own.withColumn("dir", F.regexp_replace("path", "/?[^/]*$", "")).checkpoint()

    of_dir = own.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("dir").agg(F.min(F.struct("path", "own", "score")).alias("from"))
    # Directories, not files, are joined with those above them: a large directory counts once.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("up")))
    ups = own.where("dir IS NOT NULL").select("dir").distinct().select("dir", F.explode(above).alias("a")).select("dir", "a.depth", "a.up")
    nearest = (
        ups.join(of_dir.withColumnRenamed("dir", "up").checkpoint(), "up")
        .groupBy("dir")
        .agg(F.max_by("from", "depth").alias("from"))
        .checkpoint()
    )
    own_found = F.col("own").isNotNull()
    return own.join(nearest, "dir", "left").select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        F.coalesce("own", "from.own").alias("license"),
        F.when(own_found, "header").when(F.col("from").isNotNull(), "directory").otherwise("none").alias("found_in"),
        F.when(own_found, F.col("score")).otherwise(F.coalesce("from.score", F.lit(0.0))).alias("score"),
        "passage",
        F.when(own_found, F.col("path")).otherwise(F.col("from.path")).alias("license_path"),
    )
