"""Every job with a SQL statement of its result returns exactly those rows.

Runs over the smallest table folder and the folder of odd rows (nulls,
repeated rows and keys, malformed records).
"""

from __future__ import annotations

import os

import pytest

from podium.plans import judge_jobs, judge_sql, medal_jobs, medals_sql
from tests.conftest import data_root, duck_rows, spark_rows

CASES = [
    (medal_jobs.medal_report, medals_sql.MEDAL_REPORT),
    (medal_jobs.best_athlete_per_sport, medals_sql.BEST_ATHLETE_PER_SPORT),
    (medal_jobs.top_coaches_by_country, medals_sql.TOP_COACHES_BY_COUNTRY),
    (medal_jobs.top_coaches_all_countries, medals_sql.TOP_COACHES_ALL_COUNTRIES),
    (medal_jobs.concat_rankings, medals_sql.CONCAT_RANKINGS),
    (medal_jobs.medal_standings, medals_sql.MEDAL_STANDINGS),
    (medal_jobs.athlete_ranks, medals_sql.ATHLETE_RANKS),
    (medal_jobs.athlete_totals, medals_sql.ATHLETE_TOTALS),
    (medal_jobs.coach_totals, medals_sql.COACH_TOTALS),
    (medal_jobs.uppercase_strings, medals_sql.UPPERCASE_STRINGS),
    (medal_jobs.athlete_medals, medals_sql.ATHLETE_MEDALS),
    (medal_jobs.scored_medal_pairs, medals_sql.SCORED_MEDAL_PAIRS),
    (medal_jobs.coach_medals, medals_sql.COACH_MEDALS),
    (medal_jobs.country_medal_table, medals_sql.COUNTRY_MEDAL_TABLE),
    (medal_jobs.coach_medal_counts_by_edition, medals_sql.COACH_MEDAL_COUNTS_BY_EDITION),
    (medal_jobs.sql_over_views, medals_sql.RETURNING_MEDALLISTS),
    (medal_jobs.name_list_report, medals_sql.NAME_LIST_REPORT),
    (medal_jobs.medal_award_outcomes, medals_sql.MEDAL_AWARD_OUTCOMES),
    (judge_jobs.log_to_judge_reports, judge_sql.LOG_TO_JUDGE_REPORTS),
    (judge_jobs.competition_summary, judge_sql.COMPETITION_SUMMARY),
    (judge_jobs.user_activity, judge_sql.USER_ACTIVITY),
    (judge_jobs.decode_messages, judge_sql.DECODE_MESSAGES),
    (judge_jobs.until_eof, judge_sql.UNTIL_EOF),
    (judge_jobs.problem_events, judge_sql.PROBLEM_EVENTS),
    (judge_jobs.competition_events, judge_sql.COMPETITION_EVENTS),
    (judge_jobs.solution_events, judge_sql.SOLUTION_EVENTS),
    (judge_jobs.unified_submissions, judge_sql.UNIFIED_SUBMISSIONS),
    (judge_jobs.validate_submission_lines, judge_sql.VALIDATE_SUBMISSION_LINES),
    (judge_jobs.quarantine_bad_records, judge_sql.QUARANTINE_BAD_RECORDS),
    (judge_jobs.language_counts, judge_sql.LANGUAGE_COUNTS),
    (judge_jobs.category_pass_rates, judge_sql.CATEGORY_PASS_RATES),
    (judge_jobs.most_used_language, judge_sql.MOST_USED_LANGUAGE),
    (judge_jobs.most_difficult_category, judge_sql.MOST_DIFFICULT_CATEGORY),
    (judge_jobs.problem_stats_report, judge_sql.PROBLEM_STATS_REPORT),
    (judge_jobs.submission_points, judge_sql.SUBMISSION_POINTS),
    (judge_jobs.competition_totals, judge_sql.COMPETITION_TOTALS),
    (judge_jobs.competition_leaderboard, judge_sql.COMPETITION_LEADERBOARD),
    (judge_jobs.competition_winners, judge_sql.COMPETITION_WINNERS),
    (judge_jobs.competition_points_report, judge_sql.COMPETITION_POINTS_REPORT),
    (judge_jobs.contributor_upvotes, judge_sql.CONTRIBUTOR_UPVOTES),
    (judge_jobs.best_contributor, judge_sql.BEST_CONTRIBUTOR),
    (judge_jobs.rating_delta, judge_sql.RATING_DELTA),
    (judge_jobs.rating_totals, judge_sql.RATING_TOTALS),
    (judge_jobs.user_elo_rating, judge_sql.USER_ELO_RATING),
    (judge_jobs.key_ordered_results, judge_sql.KEY_ORDERED_RESULTS),
    (judge_jobs.user_report, judge_sql.USER_REPORT),
    (judge_jobs.route_submission_log, judge_sql.ROUTE_SUBMISSION_LOG),
    (judge_jobs.log_to_user_report, judge_sql.LOG_TO_USER_REPORT),
    (judge_jobs.log_to_competition_leaderboard, judge_sql.LOG_TO_COMPETITION_LEADERBOARD),
    (judge_jobs.log_to_problem_stats, judge_sql.LOG_TO_PROBLEM_STATS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    result = job(spark, tables_dir)
    columns, expected = duck_rows(sql, tables_dir)
    assert result.columns == columns
    assert spark_rows(result) == expected


@pytest.mark.parametrize(
    "job,ordered",
    [
        (judge_jobs.competition_leaderboard_unordered, judge_jobs.competition_leaderboard),
        (judge_jobs.user_elo_rating_unordered, judge_jobs.user_elo_rating),
    ],
)
def test_unordered_within_one(spark, smallest, job, ordered):
    def keyed(df):
        return {tuple(r[:-1]): r[-1] for r in df.collect()}

    fast, exact = keyed(job(spark, smallest)), keyed(ordered(spark, smallest))
    assert fast.keys() == exact.keys()
    assert all(abs(fast[k] - exact[k]) <= 1 for k in exact)
