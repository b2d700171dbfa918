"""Queries see new files in a running session, and the edge cases of fields and names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium import session
from podium.functions.messages import decode_message
from podium.functions.numbers import parse_long
from podium.plans import judge_jobs, medals
from podium.rules import USERS_TOPIC
from tests import builders


def publish(spark, folder, user, offset):
    tokens = builders.problem(user, "DP", "Easy", "Passed", "Go", "10")
    builders.topic_records(spark, [(USERS_TOPIC, 0, offset, tokens)]).write.mode("append").parquet(os.path.join(folder, "topic_records.parquet"))


def test_ratings_follow_new_files(spark, workdir):
    publish(spark, workdir, "first", 0)
    assert [r.user_id for r in judge_jobs.user_elo_rating(spark, workdir).collect()] == ["first"]
    publish(spark, workdir, "second", 1)
    assert {r.user_id for r in judge_jobs.user_elo_rating(spark, workdir).collect()} == {"first", "second"}


def test_fields_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "t string").select(parse_long(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [12, None, None]
    texts = spark.createDataFrame([('["a"]',), ('["a"]\u0085',)], "t string")
    assert [r.v for r in texts.select(decode_message(F.encode("t", "UTF-8")).alias("v")).collect()] == [["a"], None]


def test_rankings_keep_countries_outside_the_report_order(spark):
    ranked = spark.createDataFrame([("PERU", 1, "c1", "ANA"), ("INDIA", 1, "c2", "RAJ")], "country string, rank int, coach_id string, coach_name string")
    assert [r.country for r in medals.concat_rankings(ranked).orderBy("position").collect()] == ["INDIA", "PERU"]


def test_medal_table_counts_medalled_athletes_only(spark):
    pairs = spark.createDataFrame([("PERU", "a", 5, 1, 0, 0), ("PERU", "b", 0, 0, 0, 0)], "country string, id string, points int, gold int, silver int, bronze int")
    assert [r.athletes for r in medals.country_medal_table(pairs).collect()] == [1]


@pytest.mark.parametrize(("master", "local"), [("local", True), ("local[4]", True), ("local-cluster[2,1,1024]", False), ("yarn", False)])
def test_only_local_sessions_may_use_a_temporary_folder(master, local):
    assert session.is_local(master) is local
