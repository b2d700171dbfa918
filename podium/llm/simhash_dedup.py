"""Near-duplicate documents by SimHash fingerprints and trees of Hamming distances.

A fingerprint sums up a text's shingles in 64 bits; similar texts differ in
few bits. Equal fingerprints are merged first. The others are dealt into
shards that agree in some blocks of bits, so that any two within the wanted
distance meet in at least one shard. Each shard arranges its fingerprints in
trees whose edges carry the distance from parent to child, and a search
follows only edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.shards import shard_count
from podium.session import checkpoint_dir

SEED = 42
BITS = 64
# Fingerprints that one cell of a band compares; larger bands are cut into cells of pairs of parts.
CELL = 20_000
# Pairs of (searched fingerprint, tree node) held at once.
FRONTIER = 2_000_000

_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLANES = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    joined = map(b" ".join, shingles)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
    counts = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLANES).ravel(), minlength=2048)
    set_in = (counts.reshape(8, 256) @ _OF_BYTE).ravel()
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the 64 bits are stored as a signed number.

    A-Z is lower-cased; a text shorter than a shingle is one shingle; a null
    or blank text has fingerprint 0.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long"
    return docs.select(id_col, text_col).mapInArrow(batches, schema)


class Trees:
    """One BK-tree for each group of fingerprints, all in flat arrays.

    ``groups`` ascend. A node's children have different distances to it; an
    item goes down the edge of its own distance until it finds a free place.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        n = len(prints)
        first = np.ones(n, bool)
        first[1:] = groups[1:] != groups[:-1]
        roots = np.flatnonzero(first)
        self.root = roots[np.cumsum(first) - 1]
        parents, edges, children = [], [], []
        left = np.flatnonzero(~first)
        node = self.root[left]
        while len(left):
            edge = np.bitwise_count(prints[left] ^ prints[node]).astype(np.int64)
            _, new, place = np.unique(node * (BITS + 1) + edge, return_index=True, return_inverse=True)
            parents.append(node[new]), edges.append(edge[new]), children.append(left[new])
            down = left[new][place]
            stay = down != left
            left, node = left[stay], down[stay]
        parent = np.concatenate([*parents, np.zeros(0, np.int64)])
        order = np.lexsort((np.concatenate([*edges, np.zeros(0, np.int64)]), parent))
        self.child = np.concatenate([*children, np.zeros(0, np.int64)])[order]
        self.key = parent[order] * (BITS + 1) + np.concatenate([*edges, np.zeros(0, np.int64)])[order]

    def within(self, searched: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (searched item, item of its tree within the radius), level by level."""
        item, node = searched, self.root[searched]
        while len(item):
            far = np.bitwise_count(self.prints[item] ^ self.prints[node]).astype(np.int64)
            hit = (far <= radius) & (item != node)
            yield item[hit], node[hit]
            start = np.searchsorted(self.key, node * (BITS + 1) + np.maximum(far - radius, 0))
            count = np.searchsorted(self.key, node * (BITS + 1) + np.minimum(far + radius, BITS), side="right") - start
            item = np.repeat(item, count)
            node = self.child[np.repeat(start - np.cumsum(count) + count, count) + np.arange(len(item))]


def _stars(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the trees connect: each fingerprint with the first one of its local component."""
    trees, label = Trees(groups, prints), np.arange(len(prints))
    size = np.bincount(trees.root, minlength=len(prints))[trees.root]
    block = np.cumsum(size) // FRONTIER
    for part in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(block)) + 1):
        for a, b in trees.within(part, radius):
            while len(a):
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                while (label[label] != label).any():
                    label = label[label]
                open_ = label[a] != label[b]
                a, b = a[open_], b[open_]
    far = np.flatnonzero(label != np.arange(len(prints)))
    return prints[far], prints[label[far]]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all within ``radius`` bits of each other.

    The 64 bits are cut into ``radius + 2`` blocks: two fingerprints within
    the radius agree in at least two of them, and meet in the band of these
    two. Bands with very many members are cut into parts, and each pair of
    parts is searched on its own.
    """
    blocks = np.array_split(np.arange(BITS), radius + 2)
    masks = [sum(1 << int(i) for i in block) for block in blocks]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    bands = F.array(
        *(
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long")))
            for i, (a, b) in enumerate(combinations(masks, 2))
        )
    )
    rows = prints.select("fingerprint", F.explode(bands).alias("band"))
    large = rows.groupBy("band").count().where(F.col("count") > CELL).select("band", F.ceil(F.col("count") / CELL).cast("int").alias("parts"))
    part, other = F.pmod(F.hash("fingerprint"), "parts"), F.col("other")
    cells = (
        rows.join(large.checkpoint(), "band", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", F.xxhash64("band", F.least(part, other), F.greatest(part, other)).alias("cell"))
        .withColumn("shard", F.pmod("cell", F.lit(4 * shard_count(prints.sparkSession))))
    )

    def search(table: pa.Table) -> pa.Table:
        found, cell = (table.column(c).to_numpy() for c in ("fingerprint", "cell"))
        order = np.lexsort((found, cell))
        a, b = _stars(cell[order], found[order].view(np.uint64), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to. Texts
    without words have fingerprint 0 and are linked like any others. An empty
    table gives an empty result; rows with a null id keep it and join the
    component of their fingerprint.
    """
    checkpoint_dir(docs.sparkSession)
    rows = simhash_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    nodes = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    named = prints.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    least = named.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    # A checkpointed table, so that Spark can split the join where one fingerprint has very many documents.
    of_print = named.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return rows.join(of_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
