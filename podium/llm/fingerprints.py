"""Fingerprints of documents that can be compared and merged without the texts.

A fingerprint holds the ``k`` smallest hashes of a text's distinct shingles.
The smallest hashes of two fingerprints together are those of the joined
texts, so fingerprints of parts merge into that of the whole, and the share of
common hashes among them estimates how alike two texts are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.shards import shard_count
from podium.llm.text import window_hashes, word_hashes, words_of


class Fingerprint:
    """The ``k`` smallest distinct shingle hashes, ascending."""

    def __init__(self, hashes: np.ndarray, k: int = 128) -> None:
        self.hashes, self.k = hashes, k

    @classmethod
    def of(cls, text: str | None, shingle_words: int = 5, k: int = 128) -> Fingerprint:
        """A text shorter than a shingle is one shingle; a text without words has none."""
        words = word_hashes(words_of(text))
        return cls(np.unique(window_hashes(words, min(shingle_words, len(words)) or 1))[:k], k)

    def merge(self, other: Fingerprint) -> Fingerprint:
        """The fingerprint of both texts' shingles together."""
        k = min(self.k, other.k)
        return Fingerprint(np.union1d(self.hashes, other.hashes)[:k], k)

    def distinct(self) -> float:
        """Number of distinct shingles: exact below ``k``, estimated above."""
        if len(self.hashes) < self.k:
            return float(len(self.hashes))
        return (self.k - 1) / ((float(self.hashes[-1]) + 1) / 2.0**64)

    def resemblance(self, other: Fingerprint) -> float:
        """Estimated Jaccard similarity of the shingle sets; 1 for two texts without shingles."""
        both = self.merge(other).hashes
        if not len(both):
            return 1.0
        return len(np.intersect1d(np.intersect1d(self.hashes, both), other.hashes)) / len(both)

    def containment(self, other: Fingerprint) -> float:
        """Estimated share of this text's shingles that the other text has."""
        if not len(self.hashes):
            return 1.0
        return min(1.0, self.resemblance(other) * self.merge(other).distinct() / self.distinct())

    def text(self) -> str:
        return base64.b64encode(self.hashes.astype("<u8").tobytes()).decode()

    @classmethod
    def read(cls, text: str, k: int = 128) -> Fingerprint:
        return cls(np.frombuffer(base64.b64decode(text), "<u8"), k)


def with_next(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` dealt into ranges of ids (``__range``), each with the first document that follows it (``__guest``).

    Documents follow one another by descending id, and the first follows the
    last. Only the ranges' bounds and first ids pass through the driver.
    """
    parts = 2 * shard_count(docs.sparkSession)
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.withColumn("__order", number).withColumn("__double", F.col("__order").cast("double"))
    bounds = rows.stat.approxQuantile("__double", [i / parts for i in range(1, parts)], 0.25 / parts)
    # Zero is there for tables too small to have bounds.
    splits = [-float("inf"), *sorted({0.0} | {b for b in bounds if b > -(2.0**63)}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__double", outputCol="__range").transform(rows).drop("__double")
    heads = sorted((r[0], r[1]) for r in ranged.groupBy("__range").agg(F.max("__order")).collect())
    # The first document of each range is a guest of the range before it.
    guests = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)] if len(heads) > 1 else []
    first = docs.sparkSession.createDataFrame(guests, "__order long, __host double")
    place = lambda at, guest: F.struct(F.col(at).alias("at"), F.lit(guest).alias("guest"))
    both = F.filter(F.array(place("__range", False), place("__host", True)), lambda x: x["at"].isNotNull())
    return (
        ranged.join(F.broadcast(first), "__order", "left")
        .withColumn("__place", F.explode(both))
        .withColumn("__guest", F.col("__place.guest"))
        .withColumn("__range", F.col("__place.at"))
        .drop("__place", "__host")
    )


def compare_with_edits(docs: DataFrame, shingle_words: int = 5, k: int = 128, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and tell how alike they and the next document are.

    The edited text ends in the beginning of the next document, by descending
    id, in place of its own last third. Columns: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``, ``distinct_shingles``.

    A null text counts as empty. A null id comes last. A single document is
    its own next one.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "distinct_shingles"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, distinct_shingles double"

    def compare(table: pa.Table) -> pa.Table:
        order, guest = table.column("__order").to_numpy(), table.column("__guest").to_numpy()
        rows = np.lexsort((-1 - order, guest)).tolist()
        own = len(guest) - int(guest.sum())
        text = lambda i: table.column(text_col)[rows[i]].as_py() or ""
        out, now, mark = [], text(0), Fingerprint.of(text(0), shingle_words, k)
        first = now, mark
        for i in range(own):
            after, after_mark = first
            if i + 1 < len(rows):
                after = text(i + 1)
                after_mark = Fingerprint.of(after, shingle_words, k)
            cut = len(now) // 3
            edited = now[: len(now) - cut] + after[:cut]
            changed = Fingerprint.of(edited, shingle_words, k)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            out.append((len(now), digest, mark.text(), changed.text(), mark.resemblance(changed), mark.resemblance(after_mark), mark.distinct()))
            now, mark = after, after_mark
        ids = table.column(id_col).take(pa.array(rows[:own], pa.int64()))
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()]
        columns = [*zip(*out)] or [()] * len(kinds)
        return pa.table([ids, *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    dealt = with_next(docs.select(id_col, text_col), id_col)
    return dealt.groupBy("__range").applyInArrow(compare, schema).withColumnRenamed("id", id_col)
