"""Ask the whole corpus about keys, one shard of documents at a time.

Documents are dealt into shards by id. A shard sends each distinct key (a
64-bit hash) once to the bucket that the key belongs to; the bucket, having
heard every shard, answers each of them. However often a key occurs, a bucket
gets it at most once from each shard, so frequent words, passages and copies
load no task more than rare ones. Keys travel as packed arrays, one row for
each (shard, bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD = "__shard"
MESSAGE = f"{SHARD} int, __bucket int, __keys binary, __values binary"


def shard_count(spark: SparkSession) -> int:
    """One shard for each shuffle partition, the setting that users fit to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition; every shard writes each of them a row."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_shards(docs: DataFrame, id_col: str, count: int | None = None) -> DataFrame:
    """``docs`` with the number of each row's shard, of ``count`` or as many as shuffle partitions."""
    count = count or shard_count(docs.sparkSession)
    return docs.withColumn(SHARD, F.pmod(F.xxhash64(F.col(id_col)), F.lit(count)).cast("int"))


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of 64-bit values, byte plane by byte plane, which compresses well."""
    return values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int = 8) -> np.ndarray:
    count = len(data) // width
    out = np.zeros((count, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, count).T
    return out.view("<u8").ravel()


def bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the ascending ``keys`` ends."""
    of = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(of, np.arange(buckets, dtype=np.uint64), side="right")


def squeeze(values: np.ndarray) -> bytes:
    """64-bit values, compressed: checkpoints store rows as they are."""
    return zstandard.compress(pack(values.view(np.uint64)), 1)


def unsqueeze(data: bytes) -> np.ndarray:
    return unpack(zstandard.decompress(data)).view(np.int64)


def squeeze_keys(keys: np.ndarray, width: int = 8) -> bytes:
    """Ascending keys, each as its distance from the one before."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data).view(np.uint64), dtype=np.uint64)


def messages(
    shard: int,
    keys: np.ndarray,
    buckets: int,
    width: int,
    values: Callable[[int, int], bytes],
    silent: bool = True,
    coded: Callable[[np.ndarray, int], bytes] = pack,
) -> pa.Table:
    """Rows that carry ascending keys, ``coded``, and ``values(start, end)`` beside them, to their buckets.

    With ``silent``, buckets without a key of this shard get no row.
    """
    rows, start = [], 0
    for bucket, end in enumerate(bucket_ends(keys, buckets).tolist()):
        if end > start or not silent:
            rows.append((bucket, coded(keys[start:end], width), values(start, end)))
        start = end
    bucket, packed, extra = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            SHARD: pa.array([shard] * len(rows), pa.int32()),
            "__bucket": pa.array(bucket, pa.int32()),
            "__keys": pa.array(packed, pa.binary()),
            "__values": pa.array(extra, pa.binary()),
        }
    )


Heard = list[tuple[int, bytes, bytes]]


def answered(sent: DataFrame, answer: Callable[[int, Heard], Iterator[tuple[int, bytes, bytes]]]) -> DataFrame:
    """Let each bucket answer the shards: ``answer(bucket, heard)`` gives rows of (shard, keys, values)."""

    def reply(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        heard = sorted(zip(*(table.column(c).to_pylist() for c in (SHARD, "__keys", "__values"))))
        rows = list(answer(key[0].as_py(), heard))
        return pa.table(
            {
                SHARD: pa.array([r[0] for r in rows], pa.int32()),
                "__bucket": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                "__keys": pa.array([r[1] for r in rows], pa.binary()),
                "__values": pa.array([r[2] for r in rows], pa.binary()),
            }
        )

    return sent.groupBy("__bucket").applyInArrow(reply, MESSAGE)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, group of each ordered row) of equal keys; the order is stable."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(first), np.cumsum(first) - 1
