"""Topic consumers as Structured Streaming jobs.

Each consumer is a streaming query of its own that reads a topic from its
earliest offset. Everything happens in Spark's own operators on one micro-batch
at a time:

1. **Gate.** A table keeps the first end marker of each stream (a topic
   partition, or a source file for log-derived topics). Records at or behind
   their stream's marker are dropped, also when they arrive later.
2. **State.** The consumer's table is brought up to date: counts and sums are
   added to those of before, and ordered sums go on from a key's last total,
   one value after the other. Only changed keys are written.

Both tables are read as they were before the micro-batch (``StateTable``), so
one that is run again after a failure adds nothing twice.

``trigger(availableNow=True)`` makes a bounded run: the end of the available
input ends the run just like an end marker does. Restarting with the same
folders resumes from the checkpoints without loss or duplicates.

Ordered sums take a key's values in micro-batch order and, within a
micro-batch, in ``order`` order: equal to the batch result whenever
micro-batches arrive in that order (as one topic partition does).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.messages import may_hold
from podium.operators.folds import fold_from
from podium.operators.joins import broadcast_if_small
from podium.operators.streams import is_end_marker
from podium.plans import judge as j
from podium.rules import COMPETITION, COMPETITIONS_TOPIC, END_MARKER, PROBLEM, PROBLEMS_TOPIC, SOLUTION, USERS_TOPIC, RatingRule
from podium.session import checkpoint_dir
from podium.streaming.state import StateTable


def gated(batch: DataFrame, batch_id: int, path: str, stream: Sequence[str], kinds: Sequence[str] = ()) -> DataFrame:
    """A micro-batch's records (``tokens``, ``at``) before their stream's first end marker.

    ``path`` holds the table of first markers, which this micro-batch may add
    to. If ``kinds`` are given, most records of others are left out before they are decoded.
    """
    spark = batch.sparkSession
    types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    table = StateTable(spark, path, ", ".join(f"{c} {types[c]}" for c in stream) + ", _cut bigint", stream)
    markers = j.decode_records(batch.where(may_hold(F.col("value"), END_MARKER))).where(is_end_marker(F.col("tokens")))
    new = markers.groupBy(*stream).agg(F.min("offset").alias("_cut"))
    both = table.current(before=batch_id).unionByName(new)
    table.write(both.groupBy(*stream).agg(F.min("_cut").alias("_cut")), batch_id)
    cuts = broadcast_if_small(table.current(before=batch_id + 1).toDF(*(f"_{c}" for c in stream), "_cut"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in stream]
    wanted = batch.where(may_hold(F.col("value"), *kinds)) if kinds else batch
    records = j.decode_records(wanted).withColumn("at", F.unix_micros("timestamp"))
    kept = records.join(cuts, same, "left").where(F.col("_cut").isNull() | (F.col("offset") < F.col("_cut")))
    return kept.drop("_cut", *(f"_{c}" for c in stream))


def once(new: DataFrame) -> DataFrame:
    """What a micro-batch adds, stored: it is used twice, and decoding its messages again takes far longer than reading this."""
    checkpoint_dir(new.sparkSession)
    return new.checkpoint()


def add_up(table: StateTable, new: DataFrame, batch_id: int) -> DataFrame:
    """The changed keys' sums: those of a micro-batch, added to those of before."""
    new = once(new)
    before = table.current(before=batch_id).join(new.select(*table.keys), on=table.keys, how="left_semi")
    return before.unionByName(new).groupBy(*table.keys).agg(*(F.sum(v).cast("long").alias(v) for v in table.values))


def fold_on(table: StateTable, new: DataFrame, batch_id: int, value: str, order: Sequence[str], seed: float) -> DataFrame:
    """The changed keys' totals: the last one, or ``seed``, plus a micro-batch's values one at a time in ``order``."""
    new = once(new.select(*table.keys, *order, value))
    last = table.current(before=batch_id)
    starts = new.select(*table.keys).distinct().join(last, on=table.keys, how="left")
    return fold_from(starts.withColumn("total", F.coalesce("total", F.lit(float(seed)))), new, table.keys, order, "total", value)


# ---------------------------------------------------------------- consumers


def _problem_stats(table: StateTable, records: DataFrame, batch_id: int, keep: Sequence[str]) -> DataFrame:
    return add_up(table, j.problem_stats(j.problem_events(records, keep)), batch_id)


def _contributor_upvotes(table: StateTable, records: DataFrame, batch_id: int, keep: Sequence[str]) -> DataFrame:
    return add_up(table, j.contributor_upvotes(j.solution_events(records, keep)), batch_id)


def _competition_totals(table: StateTable, records: DataFrame, batch_id: int, keep: Sequence[str]) -> DataFrame:
    return fold_on(table, j.submission_points(j.competition_events(records, keep), keep), batch_id, "points", keep, 0.0)


def _user_ratings(table: StateTable, records: DataFrame, batch_id: int, keep: Sequence[str]) -> DataFrame:
    rule = RatingRule()
    return fold_on(table, j.rating_delta(j.unified_submissions(records, keep), keep, rule), batch_id, "delta", keep, rule.initial)


def _daily_users(table: StateTable, records: DataFrame, batch_id: int, keep: Sequence[str]) -> DataFrame:
    return add_up(table, j.activity_by_day_and_user(records), batch_id)


@dataclass(frozen=True)
class Consumer:
    """What a consumer reads and keeps: ``update`` gives the rows of its table that a micro-batch changes."""

    topic: str
    kinds: tuple[str, ...]
    keys: tuple[str, ...]
    columns: str
    update: Callable[[StateTable, DataFrame, int, Sequence[str]], DataFrame]


CONSUMERS = {
    "problem_stats": Consumer(PROBLEMS_TOPIC, (PROBLEM,), ("language", "category"), "language string, category string, submissions bigint, passed bigint", _problem_stats),
    "contributor_upvotes": Consumer(USERS_TOPIC, (SOLUTION,), ("user_id",), "user_id string, upvotes bigint", _contributor_upvotes),
    "competition_totals": Consumer(
        COMPETITIONS_TOPIC, (COMPETITION,), ("competition_id", "user_id"), "competition_id string, user_id string, total double", _competition_totals
    ),
    "user_ratings": Consumer(USERS_TOPIC, (PROBLEM, COMPETITION), ("user_id",), "user_id string, total double", _user_ratings),
    "daily_users": Consumer(USERS_TOPIC, (PROBLEM, COMPETITION, SOLUTION), ("day", "user_id"), "day date, user_id string, submissions bigint, passed bigint", _daily_users),
}


def state_table(spark: SparkSession, work_dir: str, name: str) -> StateTable:
    consumer = CONSUMERS[name]
    return StateTable(spark, os.path.join(work_dir, "state", name), consumer.columns, consumer.keys)


def read_state(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """A consumer's current state table; empty before its first micro-batch."""
    return state_table(spark, work_dir, name).current()


def start_consumers(
    spark: SparkSession,
    names: Sequence[str],
    topic_stream: DataFrame,
    work_dir: str,
    stream: Sequence[str] = ("topic", "partition"),
    keep: Sequence[str] = j.TOPIC_ORDER,
    topics: dict[str, str] | None = None,
    available_now: bool = False,
) -> list:
    """Start each consumer as a query of its own and return the queries; ``read_state`` shows their current state.

    ``work_dir`` holds the checkpoints and tables; starting again with the
    same ``work_dir`` resumes where the last run stopped. ``stream`` names the
    columns that identify one record stream and ``keep`` the columns that order
    it. Queries run every 10 seconds, or with ``available_now`` to the end of
    the available input.
    """
    running = []
    for name in names:
        topic = (topics or {}).get(name, CONSUMERS[name].topic)

        def update(batch: DataFrame, batch_id: int, name: str = name) -> None:
            table = state_table(batch.sparkSession, work_dir, name)
            records = gated(batch, batch_id, os.path.join(work_dir, "markers", name), stream, CONSUMERS[name].kinds)
            table.write(CONSUMERS[name].update(table, records, batch_id, keep), batch_id)

        writer = topic_stream.where(F.col("topic") == F.lit(topic)).writeStream.foreachBatch(update)
        writer = writer.option("checkpointLocation", os.path.join(work_dir, "checkpoints", name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        running.append(writer.start())
    return running


def run_consumers(
    spark: SparkSession,
    names: Sequence[str],
    topic_stream: DataFrame,
    work_dir: str,
    stream: Sequence[str] = ("topic", "partition"),
    keep: Sequence[str] = j.TOPIC_ORDER,
    topics: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Run consumers to the end of the available input (see ``start_consumers``); return their state."""
    for query in start_consumers(spark, names, topic_stream, work_dir, stream, keep, topics, available_now=True):
        query.awaitTermination()
    return {name: read_state(spark, work_dir, name) for name in names}


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
