"""State tables over many micro-batches, some of them run twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from podium.plans import judge as j
from podium.rules import USERS_TOPIC as U
from podium.streaming import consumers as c
from tests.builders import problem, solution, topic_records


def test_a_repeated_micro_batch_adds_nothing_twice(spark, workdir):
    parts = [
        [(U, 0, 0, problem("a", "DP", "Easy", "Passed", "Go", "1000")), (U, 0, 1, solution("s", "3")), (U, 1, 0, ["EOF"])],
        [(U, 0, 2, problem("a", "DP", "Easy", "Passed", "Go", "1000")), (U, 0, 3, solution("s", "4")), (U, 1, 1, solution("s", "50"))],
        [(U, 0, 4, ["EOF"]), (U, 0, 5, solution("s", "60")), (U, 2, 0, solution("t", "1"))],
    ]
    names = ["user_ratings", "contributor_upvotes"]
    for batch_id, part in enumerate(parts):
        for name in names * 2:
            table = c.state_table(spark, workdir, name)
            records = c.gated(topic_records(spark, part), batch_id, os.path.join(workdir, "markers", name), ("topic", "partition"))
            table.write(c.CONSUMERS[name].update(table, records, batch_id, j.TOPIC_ORDER), batch_id)
    state = {name: {r[0]: r[1] for r in c.read_state(spark, workdir, name).collect()} for name in names}
    assert state == {"user_ratings": {"a": 1200.0 + 19.6 + 19.6}, "contributor_upvotes": {"s": 7, "t": 1}}


def test_a_micro_batch_is_decoded_once_for_a_sum(spark, workdir):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        decoded.add(1)
        return value

    for name, value, change in (
        ("contributor_upvotes", "upvotes", lambda table, new: c.add_up(table, new.drop("offset"), 0)),
        ("user_ratings", "delta", lambda table, new: c.fold_on(table, new, 0, "delta", ["offset"], 0.0)),
    ):
        table = c.state_table(spark, workdir, name)
        rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], "user_id string, v long, offset long")
        new = rows.select("user_id", "offset", counted("v").alias(value))
        table.write(change(table, new), 0)
        assert {r[0]: r[1] for r in table.current().collect()} == {"a": 1, "b": 2}
    assert decoded.value == 4


def test_consumers_decode_only_the_kinds_they_use(spark, workdir):
    escaped = '["s\\u006flution", "b", "p_1", "s_1", "2"]'
    rows = [(U, 0, 0, problem("a", "DP", "Easy", "Passed", "Go", "1000")), (U, 0, 1, solution("s", "3")), (U, 0, 2, escaped)]
    rows += [(U, 0, 3, ["EOF"]), (U, 0, 4, solution("late", "9"))]
    kept = c.gated(topic_records(spark, rows), 0, os.path.join(workdir, "markers"), ("topic", "partition"), c.CONSUMERS["contributor_upvotes"].kinds)
    assert sorted(r.tokens[1] for r in kept.collect()) == ["b", "s"]
