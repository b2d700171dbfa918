"""Ordering operators: top-k per group, ranks, positions and extremes with ties."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import broadcast_if_small
from podium.session import checkpoint_dir


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Ties at the cut are broken by ``order``, never kept. Spark turns the
    ``row_number() <= k`` filter into a group limit that also runs before the
    shuffle, so each map task forwards at most ``k`` rows per group and a hot
    group costs no more than a cold one.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Gapless 1-based rank of every row within its group (no ties).

    Groups are split across tasks by a range shuffle, so a group holding a
    large share of the rows does not land in one task; see ``number_rows``.
    """
    return number_rows(df, order, by=by, name=name)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (a total order), within groups ``by``.

    A window without partitions (or with a hot partition) would move the
    data to one task. Instead the rows are range-partitioned by
    ``(by, order)`` and sorted, each row is tagged with its partition and
    position in it, and the tagged rows are checkpointed so the tags are
    stable. A small table of row counts per (partition, group) - at most one
    row per partition plus one per group - then gives every partition's
    starting number, which is joined back.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(by)
    ordered = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_pid").alias("_spid"),
        *[F.col(b).alias(f"_s_{b}") for b in by],
        F.col("_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    # One row per partition, plus one per group spanning partitions: bounded
    # by the partition count without groups, counted before broadcast with.
    starts = F.broadcast(starts) if not by else broadcast_if_small(starts)
    cond = F.col("_pid") == F.col("_spid")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_s_{b}"))
    numbered = tagged.join(starts, cond, "inner").withColumn(
        name, F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    )
    return numbered.drop("_pid", "_mid", "_spid", "_first", "_before", *[f"_s_{b}" for b in by])


def extremes(df: DataFrame, metric: str, how: str = "max") -> DataFrame:
    """All rows whose ``metric`` equals its maximum (or minimum); ties kept.

    The extreme is a one-row global aggregate (partial per task), so the
    semi-join broadcasts exactly one row. Doubles compare exactly.
    """
    agg = {"max": F.max, "min": F.min}[how]
    best = df.agg(agg(metric).alias(metric))
    return df.join(F.broadcast(best), on=[metric], how="left_semi").select(*df.columns)


def group_extremes(df: DataFrame, by: Sequence[str], metric: str, how: str = "max") -> DataFrame:
    """Per group, all rows whose ``metric`` equals the group's extreme; ties kept.

    The extremes (one row per group, partially aggregated) are counted and
    broadcast when small; a hot group never gathers in one task.
    """
    agg = {"max": F.max, "min": F.min}[how]
    best = broadcast_if_small(df.groupBy(*by).agg(agg(metric).alias(metric)))
    return df.join(best, on=[*by, metric], how="left_semi").select(*df.columns)
