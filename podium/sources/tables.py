"""Parquet tables of a data folder, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer-based inference and pins column types,
    so a file written with a wider type fails loudly instead of drifting.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def athlete_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "athlete_entries")


def medal_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "medal_awards")


def coach_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coach_roster")


def submission_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_log")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = tuple(schemas.TABLES)) -> dict[str, DataFrame]:
    """Read the tables and register each as a temporary view of its name, so
    ``spark.sql`` and DataFrame steps can be mixed over the same tables."""
    frames = {}
    for name in names:
        frames[name] = read_table(spark, tables_dir, name)
        frames[name].createOrReplaceTempView(name)
    return frames
