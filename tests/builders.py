"""Small hand-built inputs for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from podium import schemas

_T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def topic_records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (topic, partition, offset, tokens) where tokens is a list of
    strings (encoded as the producer does) or raw bytes/str for the value."""
    out = []
    for topic, partition, offset, tokens in rows:
        if isinstance(tokens, list):
            value = json.dumps(tokens).encode("utf-8")
        elif isinstance(tokens, str):
            value = tokens.encode("utf-8")
        else:
            value = tokens
        out.append((None, value, topic, partition, offset, _T0 + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(out, schemas.TOPIC_RECORDS)


def log_lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, source_file, line)."""
    return spark.createDataFrame(rows, schemas.SUBMISSION_LOG)


def athletes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, name, sport, country, event, coach_id, edition)."""
    full = [(i, n, None, None, None, s, c, None, None, None, e, co, ed) for i, n, s, c, e, co, ed in rows]
    return spark.createDataFrame(full, schemas.ATHLETE_ENTRIES)


def medals(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, sport, event, year, medal)."""
    return spark.createDataFrame([(i, s, e, y, "HOST", m) for i, s, e, y, m in rows], schemas.MEDAL_AWARDS)


def coaches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, name, sport, country)."""
    return spark.createDataFrame(
        [(i, n, 50, 10, s, c, f"cc_{k:08d}", "IOC") for k, (i, n, s, c) in enumerate(rows)], schemas.COACH_ROSTER
    )


def problem(user: str, category: str, difficulty: str, status: str, language: str, runtime: str) -> list[str]:
    return ["problem", user, "p_1", category, difficulty, "s_1", status, language, runtime]


def competition(
    comp: str, user: str, difficulty: str, status: str, runtime: str, time_taken: str
) -> list[str]:
    return ["competition", comp, user, "cp_1", "DP", difficulty, "cs_1", status, "Go", runtime, time_taken]


def solution(user: str, upvotes: str) -> list[str]:
    return ["solution", user, "p_1", "s_1", upvotes]
