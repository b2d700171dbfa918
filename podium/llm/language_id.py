"""Tell the language of texts: first the language family, then the language within it.

A text is a vector of letter trigram frequencies. Linear support vector
machines, one for each pair of families, vote for the family; one for each pair
of its languages then vote for the language. Close relatives are thus only
compared with each other, by what tells them apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "turkic": "az kk ky tr uz",
    "semitic": "ar he mt",
    "indic": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps",
    "austronesian": "id jv ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
DIMENSIONS = 4096

_letters: list[np.ndarray] = []


def trigrams(text: str | None) -> np.ndarray | None:
    """The text's vector of length 1: roots of the frequencies of hashed letter trigrams; None without a letter."""
    if not text:
        return None
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters[0][codes]
    if not letter.any():
        return None
    # Everything between two words counts as one gap.
    codes = np.where(letter, codes, 32)[np.concatenate([[True], letter[1:] | letter[:-1]])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights, bias last, of a linear support vector machine for labels -1 and 1, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, alpha, square = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), (x * x).sum(1)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * float(x[i] @ weights) - 1) / square[i], 0), penalty)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return weights


class Voters:
    """One machine for each pair of classes."""

    def __init__(self, samples: dict[str, np.ndarray]) -> None:
        self.names = sorted(samples)
        self.pairs = [*combinations(range(len(self.names)), 2)]
        fitted = []
        for a, b in self.pairs:
            left, right = samples[self.names[a]], samples[self.names[b]]
            fitted.append(fit_svm(np.vstack([left, right]), np.repeat([1.0, -1.0], [len(left), len(right)])))
        self.weights = np.array(fitted, np.float32).reshape(-1, DIMENSIONS + 1)

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties to the larger sum of margins, and its confidence in its closest vote."""
        if not self.pairs:
            return self.names[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        votes, sums, least = np.zeros(len(self.names)), np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), margin in zip(self.pairs, margins.tolist()):
            votes[a if margin > 0 else b] += 1
            sums[a], sums[b] = sums[a] + margin, sums[b] - margin
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(range(len(votes)), key=lambda i: (votes[i], sums[i]))
        return self.names[best], 1 / (1 + math.exp(-4 * min(max(float(least[best]), -50), 50)))


class LanguageModel:
    def __init__(self, samples: dict[str, np.ndarray]) -> None:
        by_family: dict[str, dict[str, np.ndarray]] = {}
        for name, rows in samples.items():
            by_family.setdefault(FAMILY_OF.get(name, name), {})[name] = rows
        self.family = Voters({f: np.vstack([*own.values()]) for f, own in by_family.items()}) if samples else None
        self.within = {f: Voters(own) for f, own in by_family.items()}

    def predict(self, text: str | None) -> tuple[str, float]:
        x = trigrams(text)
        if x is None or self.family is None:
            return UNKNOWN, 0.0
        family, sure = self.family.choose(x)
        name, surer = self.within[family].choose(x)
        return name, sure * surer


def fit_languages(labelled: DataFrame, per_language: int = 250, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the machines to about ``per_language`` texts of each language, chosen by a hash of their ids.

    The sample bounds what reaches the driver: one vector for each text of it.
    Rows with a null language or text, and texts without letters, teach
    nothing; without any other row the model knows no language.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < share[F.col(lang_col)] * (1 << 30)

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(lang.as_py(), x.tobytes()) for lang, text in zip(*part.columns) if (x := trigrams(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    sample: dict[str, list[np.ndarray]] = {}
    for lang, x in sorted(tuple(r) for r in known.where(drawn).select(lang_col, text_col).mapInArrow(vectors, "lang string, x binary").collect()):
        sample.setdefault(lang, []).append(np.frombuffer(x, np.float32))
    return LanguageModel({lang: np.array(rows) for lang, rows in sample.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), read from each whole text.

    The language is ``und`` with score 0 where the text is null or has no
    letter. Columns of these two names are replaced.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "lang_score")]
    schema = T.StructType([*fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [shared.value.predict(text.as_py()) for text in part.column(text_col)]
            columns = [part.column(f.name) for f in fields]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns + new, [*(f.name for f in fields), "lang_pred", "lang_score"])

    return docs.select(*(F.col(f"`{f.name}`") for f in fields)).mapInArrow(predict, schema)
