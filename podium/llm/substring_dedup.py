"""Remove passages that an earlier document already holds, word for word.

A passage is a window of ``length`` consecutive words. Hashing every window of
the corpus would move one row for each word. Instead, shorter runs of words
are hashed at the positions of a difference cover: a set of residues such that
any two positions, shifted by the same small step, both fall on the cover.
Two equal windows therefore always hold an equal run at a cover position of
both documents. Runs that two documents share anchor the search; only windows
around them are compared across the corpus in full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from podium.llm.shards import MESSAGE, SHARD, Heard, answered, bucket_count, bucket_ends, grouped, in_shards, messages, pack, unpack
from podium.llm.text import window_hashes, word_hashes, words_of

# Differences of these residues give every residue modulo 7.
PERIOD, COVER = 7, (0, 1, 3)
# Anchors only point to candidates: 6 bytes and the bucket number tell them apart well enough.
ANCHOR_BYTES = 6
NO_ID = np.iinfo(np.int64).max


class _Shard:
    """The word hashes of a shard's documents in one array, in order of document id."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, length: int) -> None:
        ids = table.column(id_col).fill_null(NO_ID).to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        hashes = [word_hashes(words_of(table.column(text_col)[int(i)].as_py())) for i in order]
        sizes = np.array([len(h) for h in hashes], np.int64)
        self.order, self.starts = order, np.concatenate([[0], np.cumsum(sizes)])
        self.words = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.ids = np.repeat(ids[order], sizes)
        place = np.arange(len(self.words)) - np.repeat(self.starts[:-1], sizes)
        left = np.repeat(sizes, sizes) - place
        self.length, self.run = length, length - PERIOD + 1
        self.fits = left >= length
        self.at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= self.run))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ascending distinct anchors, whether two documents here hold each, and the anchor at each cover position."""
        found = window_hashes(self.words, self.run)[self.at] if len(self.at) else np.zeros(0, np.uint64)
        order, starts, group = grouped(found)
        ids = self.ids[self.at][order]
        ends = np.append(starts[1:], len(found)) - 1
        number = np.empty(len(found), np.int64)
        number[order] = group
        return found[order][starts], ids[starts] != ids[ends] if len(starts) else np.zeros(0, bool), number

    def windows(self) -> np.ndarray:
        found = np.zeros(len(self.words), np.uint64)
        full = window_hashes(self.words, self.length)
        found[: len(full)] = full
        return found


def _shared(_: int, heard: Heard) -> Iterator[tuple[int, bytes, bytes]]:
    """One bit for each anchor that a shard sent: is it in two documents?"""
    keys = [unpack(k, ANCHOR_BYTES) for _, k, _ in heard]
    twice = np.concatenate([np.unpackbits(np.frombuffer(v, np.uint8), count=len(k)) for k, (_, _, v) in zip(keys, heard)])
    order, starts, group = grouped(np.concatenate(keys))
    count = np.diff(np.append(starts, len(order)))
    hit = (count > 1) | np.maximum.reduceat(twice[order], starts).astype(bool)
    back = np.empty(len(order), bool)
    back[order] = hit[group]
    start = 0
    for (shard, _, _), k in zip(heard, keys):
        yield shard, b"", np.packbits(back[start : start + len(k)]).tobytes()
        start += len(k)


def _earliest(_: int, heard: Heard) -> Iterator[tuple[int, bytes, bytes]]:
    """For each shard the windows that some of its documents share with an earlier one, and the earliest id."""
    keys = [unpack(k) for _, k, _ in heard]
    bounds = [unpack(v).view(np.int64).reshape(2, -1) for _, _, v in heard]
    order, starts, group = grouped(np.concatenate(keys))
    least = np.minimum.reduceat(np.concatenate([b[0] for b in bounds])[order], starts)
    back = np.empty(len(order), np.int64)
    back[order] = least[group]
    start = 0
    for (shard, _, _), k, b in zip(heard, keys, bounds):
        first = back[start : start + len(k)]
        late = first < b[1]
        start += len(k)
        if late.any():
            yield shard, pack(k[late]), pack(first[late].view(np.uint64))


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_unchanged: bool = False,
) -> DataFrame:
    """``docs`` without words that lie in a ``length``-word window which starts in a document of smaller id too.

    Every column is kept; ``text_col`` becomes the remaining words joined by
    one space, and ``n_words`` and ``n_removed`` are added (or replaced).
    With ``keep_unchanged``, a text that loses nothing keeps its white space.

    Windows are judged on the texts as given. A null or blank text has no
    words and becomes empty (null and blank texts stay as they are with
    ``keep_unchanged``). Repeats inside one document, and between rows of the
    same id, stay. Rows with a null id count as the last document. Texts
    shorter than the window lose nothing. Windows are told apart by 64-bit
    hashes.
    """
    if length <= PERIOD:
        raise ValueError(f"windows must be longer than {PERIOD} words")
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    sharded = in_shards(docs, id_col)

    def send_anchors(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, twice, _ = _Shard(table, id_col, text_col, length).anchors()
        return messages(key[0].as_py(), keys, buckets, ANCHOR_BYTES, lambda a, b: np.packbits(twice[a:b]).tobytes())

    def send_windows(key: tuple[pa.Scalar], table: pa.Table, heard: pa.Table) -> pa.Table:
        shard = _Shard(table, id_col, text_col, length)
        keys, _, number = shard.anchors()
        hit = np.zeros(len(keys), bool)
        bits = dict(zip(heard.column("__bucket").to_pylist(), heard.column("__values").to_pylist()))
        start = 0
        for bucket, end in enumerate(bucket_ends(keys, buckets).tolist()):
            if end > start:
                hit[start:end] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=end - start)
            start = end
        near = np.zeros(len(shard.words) + PERIOD, bool)
        places = shard.at[hit[number]]
        for step in range(PERIOD):
            near[np.maximum(places - step, 0)] = True
        at = np.flatnonzero(near[: len(shard.words)] & shard.fits)
        found, ids = shard.windows()[at], shard.ids[at]
        order, starts, _ = grouped(found)
        ends = np.append(starts[1:], len(order)) - 1
        low, high = (ids[order][x] if len(x) and len(order) else np.zeros(0, np.int64) for x in (starts, ends))
        both = np.stack([low, high]).view(np.uint64)
        return messages(key[0].as_py(), found[order][starts], buckets, 8, lambda a, b: pack(np.ascontiguousarray(both[:, a:b]).ravel()))

    fields = [f for f in docs.schema.fields if f.name not in (text_col, "n_words", "n_removed")]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField(text_col, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def remove(_: tuple[pa.Scalar], table: pa.Table, heard: pa.Table) -> pa.Table:
        shard = _Shard(table, id_col, text_col, length)
        known = [unpack(k) for k in heard.column("__keys").to_pylist()]
        first = [unpack(v).view(np.int64) for v in heard.column("__values").to_pylist()]
        gone = np.zeros(len(shard.words), bool)
        if known:
            known, first = np.concatenate(known), np.concatenate(first)
            order = np.argsort(known)
            known, first = known[order], first[order]
            found = shard.windows()
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            starts = np.flatnonzero((known[place] == found) & (first[place] < shard.ids) & shard.fits)
            edge = np.zeros(len(gone) + 1, np.int64)
            edge[starts] += 1
            np.subtract.at(edge, starts + length, 1)
            gone = np.cumsum(edge)[:-1] > 0
        texts: list[str | None] = [None] * len(table)
        n_words, n_removed = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        for i, row in enumerate(shard.order.tolist()):
            mask = gone[shard.starts[i] : shard.starts[i + 1]]
            lost = int(mask.sum())
            n_words[row], n_removed[row] = len(mask), lost
            text = table.column(text_col)[row].as_py()
            if lost or not keep_unchanged:
                words = words_of(text)
                text = b" ".join([w for w, m in zip(words, mask.tolist()) if not m] if lost else words).decode("utf-8", "surrogatepass")
            texts[row] = text
        out = {f.name: table.column(f.name) for f in fields}
        return pa.table(out | {text_col: pa.array(texts, pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)})

    anchors = sharded.groupBy(SHARD).applyInArrow(send_anchors, MESSAGE)
    shared = answered(anchors, _shared)
    windows = sharded.groupBy(SHARD).cogroup(shared.groupBy(SHARD)).applyInArrow(send_windows, MESSAGE)
    earliest = answered(windows, _earliest)
    return sharded.groupBy(SHARD).cogroup(earliest.groupBy(SHARD)).applyInArrow(remove, schema)

