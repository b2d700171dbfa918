"""Publishing logs to a topic folder over several runs, some of them cut off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium.sources import topics


def records(spark, *lines):
    """Topic records of (file, number) lines."""
    rows = spark.createDataFrame([("t", f, n, f"{f}{n}") for f, n in lines], "topic string, source_file string, seq long, value string")
    return topics.as_topic_records(rows.withColumn("value", F.encode("value", "UTF-8")))


def published(spark, folder):
    rows = topics.read_topic_table(spark, folder).collect()
    return sorted(((r.key.decode() if r.key is not None else None, r.offset) for r in rows), key=str)


def test_logs_with_equal_numbers_are_both_published(spark, workdir):
    folder = os.path.join(workdir, "topics")
    lines = [("a", 0), ("a", 1)]
    for more in ([], [("b", 0), ("b", 1)], [("a", 2), (None, 0)], []):
        lines += more
        topics.write_missing(records(spark, *lines), folder)
        assert published(spark, folder) == sorted(lines, key=str)


def test_a_rerun_does_not_read_the_topics(spark, workdir, monkeypatch):
    folder = os.path.join(workdir, "topics")
    topics.write_missing(records(spark, ("a", 0)), folder)

    def refuse(*_):
        raise AssertionError("the topics were read")

    monkeypatch.setattr(topics, "read_topic_table", refuse)
    topics.write_missing(records(spark, ("a", 0), ("a", 1)), folder)
    monkeypatch.undo()
    assert published(spark, folder) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("written", [[], [("a", 1)], [("a", 1), ("a", 2)]])
def test_nothing_is_doubled_or_lost_after_a_run_that_was_cut_off(spark, workdir, monkeypatch, written):
    folder = os.path.join(workdir, "topics")
    every = [("a", 0), ("a", 1), ("a", 2)]
    topics.write_missing(records(spark, every[0]), folder)
    write = topics.write_topics

    def cut_off(new, path):
        if written:
            write(records(spark, *written), path)
        raise KeyboardInterrupt

    monkeypatch.setattr(topics, "write_topics", cut_off)
    with pytest.raises(KeyboardInterrupt):
        topics.write_missing(records(spark, *every), folder)
    monkeypatch.undo()
    for _ in range(2):
        topics.write_missing(records(spark, *every), folder)
        assert published(spark, folder) == every


def test_a_folder_without_a_ledger_is_compared_once(spark, workdir):
    folder = os.path.join(workdir, "topics")
    topics.write_topics(records(spark, ("a", 0), ("b", 0)), folder)
    topics.write_missing(records(spark, ("a", 0), ("a", 1)), folder)
    topics.write_missing(records(spark, ("b", 0), ("b", 1)), folder)
    assert published(spark, folder) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]


def test_one_large_log_file_is_published_by_several_tasks(spark, tmp_path):
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = [spark.conf.get(size) for size in sizes]
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id AS seq", "'a.log' AS source_file", "'problems' AS topic", "encode(sha2(string(id), 256), 'UTF-8') AS value")
    for size in sizes:
        spark.conf.set(size, "64k")
    try:
        topics.write_topics(topics.as_topic_records(rows), str(tmp_path / "topics"))
    finally:
        for size, value in zip(sizes, before):
            spark.conf.set(size, value)
    files = [*(tmp_path / "topics").rglob("part-*.parquet")]
    offsets = [[r.offset for r in spark.read.parquet(str(f)).collect()] for f in files]
    assert len(files) > 1 and all(o == sorted(o) for o in offsets)
    assert sorted(sum(offsets, [])) == [*range(20_000)]
