"""Streaming consumers and producer equal their batch plans, across
micro-batches and a stop and restart."""

from __future__ import annotations

import os
import time

from podium.plans import judge as j
from podium.rules import PROBLEMS_TOPIC as P
from podium.rules import USERS_TOPIC as U
from podium.streaming import consumers as c
from podium.streaming import producer as p
from tests.builders import log_lines, problem, solution, topic_records


def _drop(df, folder: str, name: str, stamp: int) -> None:
    target = os.path.join(folder, name)
    df.coalesce(1).write.parquet(target + ".tmp")
    part = [f for f in os.listdir(target + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(target + ".tmp", part), target + ".parquet")
    os.utime(target + ".parquet", (time.time() + stamp, time.time() + stamp))


FIRST = [
    (U, 0, 0, problem("a", "DP", "Easy", "Passed", "Go", "1000")),
    (U, 0, 1, solution("s", "3")),
    (U, 0, 2, problem("a", "DP", "Easy", "Passed", "Go", "1000")),
    (U, 1, 0, ["EOF"]),
    (P, 0, 0, problem("a", "DP", "Easy", "Passed", "Go", "10")),
]
SECOND = [
    (U, 0, 3, problem("a", "DP", "Easy", "Passed", "Go", "1000")),
    (U, 0, 4, problem("a", "DP", "Easy", "Passed", "Go", "1000")),
    (U, 0, 5, problem("a", "DP", "Easy", "Passed", "Go", "1000")),
    (U, 1, 1, problem("late", "DP", "Easy", "Passed", "Go", "5")),
    (U, 1, 2, solution("late", "100")),
    (U, 0, 6, ["EOF"]),
    (U, 0, 7, problem("a", "DP", "Easy", "Passed", "Go", "1")),
    (P, 0, 1, problem("a", "DP", "Easy", "Failed", "Go", "10")),
]


def test_consumers_resume_and_gate_across_batches(spark, workdir):
    inbox = os.path.join(workdir, "inbox")
    names = ["user_ratings", "contributor_upvotes", "problem_stats"]
    _drop(topic_records(spark, FIRST), inbox, "first", 0)
    c.run_consumers(spark, names, c.topic_stream(spark, inbox, 1), workdir)
    _drop(topic_records(spark, SECOND), inbox, "second", 1)
    state = c.run_consumers(spark, names, c.topic_stream(spark, inbox, 1), workdir)
    ratings = {r.user_id: r.total for r in state["user_ratings"].collect()}
    # the end marker of partition 1 (first file) drops partition 1's later records
    batch = j.rating_totals(j.rating_delta(j.unified_submissions(j.consumer_records(
        topic_records(spark, FIRST + SECOND), U))))
    assert ratings == {r.user_id: r.total for r in batch.collect()}
    assert int(ratings["a"]) == 1297
    assert {r.user_id: r.upvotes for r in state["contributor_upvotes"].collect()} == {"s": 3}
    assert sorted(map(tuple, state["problem_stats"].collect())) == [("Go", "DP", 2, 1)]


def test_producer_routes_every_line_once_across_restarts(spark, workdir):
    inbox = os.path.join(workdir, "inbox")
    topics = os.path.join(workdir, "topics")
    lines = [(i, "a.log", f"solution u{i % 3} p s {i}") for i in range(10)] + [(10, "a.log", "EOF"), (11, "b.log", "")]
    for k, part in enumerate((lines[:6], lines[6:])):
        _drop(log_lines(spark, part), inbox, f"part{k}", k)
        p.start_producer(p.read_log_stream(spark, inbox, 1), topics, os.path.join(workdir, "ckpt")).awaitTermination()
    got = sorted((r.seq, r.topic, tuple(r.tokens)) for r in p.read_routed(spark, topics).collect())
    expected = sorted((r.seq, r.topic, tuple(r.tokens)) for r in j.routed_log(log_lines(spark, lines)).collect())
    assert got == expected


def test_continuous_consumers_pick_up_new_files(spark, workdir):
    inbox = os.path.join(workdir, "inbox")
    _drop(topic_records(spark, FIRST), inbox, "first", 0)
    running = c.start_consumers(spark, ["contributor_upvotes"], c.topic_stream(spark, inbox), workdir)
    try:
        _drop(topic_records(spark, [(U, 0, 3, solution("s", "4")), (U, 0, 4, solution("z", "1"))]), inbox, "more", 1)
        for query in running:
            query.processAllAvailable()
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    got = {r.user_id: r.upvotes for r in c.read_state(spark, workdir, "contributor_upvotes").collect()}
    assert got == {"s": 7, "z": 1}
    assert c.read_state(spark, workdir, "user_ratings").count() == 0
