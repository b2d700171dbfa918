"""Physical plans: no Cartesian products or Python in batch jobs, filters
reach the scan, top-k limits run before the shuffle, and results do not
depend on how the input is partitioned or ordered."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from podium.plans import judge as j
from podium.plans import judge_jobs, medal_jobs
from podium.sources import tables
from tests.conftest import spark_rows
from tests.test_sql_parity import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "InPandas")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", [job for job, _ in CASES], ids=[job.__name__ for job, _ in CASES])
def test_batch_plans_stay_in_the_jvm_without_cross_joins(spark, smallest, job):
    text = plan_text(job(spark, smallest))
    assert not [word for word in FORBIDDEN if word in text]


def test_filters_reach_the_scan_and_top_k_limits_early(spark, smallest):
    best = plan_text(medal_jobs.best_athlete_per_sport(spark, smallest))
    assert "PushedFilters: [In(edition, [2012,2016,2020])" in best
    assert "In(year, [2012,2016,2020])" in best
    assert "WindowGroupLimit" in best and "Partial" in best
    coaches = plan_text(medal_jobs.top_coaches_by_country(spark, smallest))
    assert coaches.count("WindowGroupLimit") >= 2
    languages = plan_text(judge_jobs.most_used_language(spark, smallest))
    assert "EqualTo(topic,judge-problems)" in languages
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in languages


@pytest.mark.parametrize("job", [judge_jobs.user_elo_rating, judge_jobs.competition_leaderboard, judge_jobs.user_activity])
def test_markers_and_totals_are_not_searched_again(spark, smallest, job):
    # What is left to read: the records of users whose values must be added in order.
    assert plan_text(job(spark, smallest)).count("Location: ") == 1


def test_results_do_not_depend_on_input_layout(spark, smallest):
    records = tables.topic_records(spark, smallest)
    shuffled = records.repartition(11).orderBy(F.rand(seed=3))

    def ratings(df):
        users = j.consumer_records(df, "judge-users")
        return j.floored_ratings(j.rating_delta(j.unified_submissions(users)))

    def board(df):
        comps = j.consumer_records(df, "judge-competitions")
        return j.floored_leaderboard(j.submission_points(j.competition_events(comps)))

    assert spark_rows(ratings(records)) == spark_rows(ratings(shuffled))
    assert spark_rows(board(records)) == spark_rows(board(shuffled))
