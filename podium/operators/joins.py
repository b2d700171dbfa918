"""Join helpers: broadcasting small derived tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

# Bytes a row takes beside its strings: header, fixed-width fields, hash entry.
ROW_BYTES = 64


def table_bytes(df: DataFrame) -> int:
    """Measured size of a table of ids and numbers: its strings' bytes and a fixed part per row."""
    strings = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    row = sum(strings, F.lit(ROW_BYTES)).cast("long")
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when it is no larger than the session's broadcast threshold.

    Used for small derived tables whose size is not bounded by
    configuration (one row per file, the keys left open by a bound): the
    size is measured, not estimated. The table is checkpointed, so the join
    reads it instead of computing it again, a lost executor does not lose it,
    and no later query over the same path can pick it up. Beyond the threshold
    the join is left to the planner (a shuffle join with AQE skew handling).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    kept = df.checkpoint()
    limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return F.broadcast(kept) if table_bytes(kept) <= limit else kept
