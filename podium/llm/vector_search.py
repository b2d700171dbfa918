"""Exact search for the vectors of largest inner product, without finishing most of them.

Vectors are stored dimension by dimension. Products are summed up over one
block of dimensions at a time; what the remaining dimensions can still add is
bounded by the lengths of the remaining parts. Candidates that can no longer
reach the best ``k`` drop out, and the next block is read for the rest only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions summed up between two rounds of pruning.
STEP = 16
EXACT = 2.0**53


def best_of_block(queries: np.ndarray, vectors: np.ndarray, k: int, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query (rows of places and scores) the ``k`` best columns of ``vectors``, ties to the left.

    ``vectors`` has one row for each dimension; ``skip`` has the first place to
    leave out for each query, and the one after the last.
    """
    size = len(vectors)
    cuts = [*range(0, size, STEP), size] if size else [0, 0]
    after = lambda x, axis: np.stack([np.sqrt((np.take(x, range(c, size), axis).astype(float) ** 2).sum(axis)) for c in cuts[1:]])
    query_rest, vector_rest = after(queries, 1), after(vectors, 0)
    out = []
    for q, query in enumerate(queries):
        alive = np.delete(np.arange(vectors.shape[1]), slice(*skip[q]))
        score = np.zeros(len(alive), queries.dtype)
        for step, (start, end) in enumerate(zip(cuts, cuts[1:])):
            block = vectors[start:end]
            score = score + query[start:end] @ (block if len(alive) == vectors.shape[1] else block[:, alive])
            if end < size and len(alive) > k:
                rest = query_rest[step, q] * vector_rest[step, alive] * (1 + 1e-9) + 1
                floor = np.partition(score - rest, len(alive) - k)[len(alive) - k]
                stay = score + rest >= floor
                alive, score = alive[stay], score[stay]
        if len(alive) > k:
            least = np.partition(score, len(alive) - k)[len(alive) - k]
            stay = score >= least
            alive, score = alive[stay], score[stay]
        best = np.lexsort((alive, -score))[:k]
        out.append((alive[best], score[best]))
    return out


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 32_768,
    vector_block: int = 8_192,
) -> DataFrame:
    """(query_id, rank, id, score): for each query row its ``k`` best other rows by inner product.

    Components become whole numbers, floor(``scale`` * x), and scores are
    exact. Ties go to the smaller id. Vectors that are null or hold a null or
    non-finite component take no part; shorter vectors count as filled up
    with zeros. Scores beyond 64 bits wrap. No row is a neighbour of its own
    copies, and copies of a query are asked once.

    Every block of queries meets every block of vectors in a task of its own.
    """
    x = F.col(vector_col)
    usable = F.coalesce(F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))), F.lit(False))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    asking, total = rows.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, vector_blocks = -(-asking // query_block) or 1, -(-total // vector_block) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    asks = rows.where("asks").distinct().select("id", "x", part(query_blocks).alias("a"), F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("b"))
    stock = rows.select("id", "x", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("a"), part(vector_blocks).alias("b"))

    def matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        column = table.column("x").combine_chunks()
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(ids), width), np.int64)
        out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
        return ids[order], out[order]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            width = max(max(len(v) for v in t.column("x")) for t in (left, right))
            (ask_ids, asked), (ids, stored) = matrix(left, width), matrix(right, width)
            largest = max((float(np.abs(m.astype(float)).max()) if m.size else 0.0 for m in (asked, stored)))
            if largest * largest * max(width, 1) < EXACT:
                asked, stored = asked.astype(float), stored.astype(float)
            skip = np.stack([np.searchsorted(ids, ask_ids, side) for side in ("left", "right")], axis=1)
            for q, (places, scores) in zip(ask_ids, best_of_block(asked, np.ascontiguousarray(stored.T), k, skip)):
                found.append((np.full(len(places), q), ids[places], scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    found = asks.groupBy("a", "b").cogroup(stock.groupBy("a", "b")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
