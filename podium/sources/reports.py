"""Report sinks: results written as tables instead of printed."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_report(
    df: DataFrame, path: str, fmt: str = "parquet", sort_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write a result table to a new folder; ``sort_by`` orders rows across
    the output files (a range shuffle) so a reader sees keys in order. An
    existing folder is an error: a report never replaces data it did not
    write."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode(mode).format(fmt).save(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
