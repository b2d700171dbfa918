"""Jobs over the submission log: publishing without doubles, running ratings, repeated lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium.operators.folds import running_sum
from podium.plans import judge, judge_jobs, judge_sql, medal_jobs
from tests import builders
from tests.conftest import duck_rows, spark_rows


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows.elements())


@pytest.mark.parametrize("job, sql", [(judge_jobs.rating_history, judge_sql.RATING_HISTORY), (judge_jobs.resent_line_gains, judge_sql.RESENT_LINE_GAINS)])
def test_sums_equal_sql_but_for_rounding(spark, smallest, job, sql):
    expected = rounded(duck_rows(sql, smallest)[1])
    assert expected and rounded(spark_rows(job(spark, smallest))) == expected


def test_running_sum_crosses_spans(spark):
    rows = spark.createDataFrame([(k, i, float(i)) for k in "ab" for i in range(0, 40, 3)], "k string, i long, v double")
    found = running_sum(rows, ["k"], "v", "i", seed=5.0, span=7).collect()
    assert len(found) == 28
    assert all(r.total == 5 + sum(range(0, r.i + 1, 3)) for r in found)


def test_rerun_publishes_only_missing_lines(spark, workdir):
    log, topics = os.path.join(workdir, "submission_log.parquet"), os.path.join(workdir, "topics")
    lines = [" ".join(builders.problem("u", "DP", "Easy", "Passed", "Go", "10")), "EOF", " ".join(builders.solution("u", "3"))]
    builders.log_lines(spark, [(i, "a.log", line) for i, line in enumerate(lines)]).write.parquet(log)
    first = spark_rows(judge_jobs.route_submission_log(spark, workdir, output=topics))
    assert sum(first.values()) == 2 + 3 + 1
    assert spark_rows(judge_jobs.route_submission_log(spark, workdir, output=topics)) == first
    builders.log_lines(spark, [(9, "b.log", lines[2])]).write.mode("append").parquet(log)
    assert sum(spark_rows(judge_jobs.route_submission_log(spark, workdir, output=topics)).values()) == 7
    # The solution after the end marker of a.log is not consumed; that of b.log is.
    kept = judge.published_records(spark.read.parquet(topics), "judge-users")
    assert {r.seq for r in kept.collect()} == {0, 9}


def test_own_question_over_medal_views(spark, smallest):
    answer = medal_jobs.sql_over_views(
        spark, smallest, "SELECT country, count(*) AS n FROM athletes GROUP BY country", lambda found: found.agg(F.sum("n").alias("n"))
    )
    assert answer.first().n == spark.table("athletes").count() > 0
