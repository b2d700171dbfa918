"""Judge jobs over a folder of tables (``topic_records`` and
``submission_log`` as Parquet). Each takes ``(spark, tables_dir)``.

Topic jobs read what a consumer would read from a topic: its records up to
each partition's first end marker, in (partition, offset) order. Log jobs
start from the raw submission log, route it to the topics and consume it,
with each source file as one stream in seq order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from podium.plans import judge as j
from podium.plans import quality as q
from podium.rules import COMPETITIONS_TOPIC, PROBLEMS_TOPIC, USERS_TOPIC, CompetitionWeights, RatingRule, Routes
from podium.session import scratch_dir
from podium.sources import tables
from podium.sources.reports import read_report, write_report
from podium.sources.topics import as_topic_records, read_topic_table, write_missing, write_topics

COMPETITION_REPORT = StructType(
    [
        StructField("competition_id", StringType()),
        StructField("points", MapType(StringType(), LongType())),
    ]
)


def _consumer(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return j.consumer_records(tables.topic_records(spark, tables_dir), topic)


# ---------------------------------------------------------------- records


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's tokens, end markers and later records included."""
    return j.decode_records(tables.topic_records(spark, tables_dir)).select("topic", "partition", "offset", "tokens")


def until_eof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records before the first end marker of their partition."""
    records = j.decode_records(tables.topic_records(spark, tables_dir))
    return j.until_eof(records).select("topic", "partition", "offset", "timestamp", "value")


def problem_events(spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC) -> DataFrame:
    """Valid problem submissions on the problems topic, typed."""
    return j.problem_events(_consumer(spark, tables_dir, topic))


def competition_events(spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC) -> DataFrame:
    """Valid competition submissions on the competitions topic, typed."""
    return j.competition_events(_consumer(spark, tables_dir, topic))


def solution_events(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Valid solution posts on the users topic with their upvotes."""
    return j.solution_events(_consumer(spark, tables_dir, topic))


def unified_submissions(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Problem and competition submissions on the users topic in one shape."""
    return j.unified_submissions(_consumer(spark, tables_dir, topic))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split the topics for the consumers: records they cannot use go, with
    the first failing check, to ``<output>/quarantine``; the usable records
    before each partition's end marker go to ``<output>/clean`` for the
    consumers. Returns the quarantine table."""
    checked = q.quarantine_reasons(tables.topic_records(spark, tables_dir))
    target = output or scratch_dir(spark, "quarantine")
    write_report(checked.where(F.col("reason").isNotNull()), target.rstrip("/") + "/quarantine")
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    write_report(clean, target.rstrip("/") + "/clean")
    return read_report(spark, target.rstrip("/") + "/quarantine")


def validate_submission_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict and first failing check for every log line."""
    return q.validate_submission_lines(tables.submission_log(spark, tables_dir))


# ---------------------------------------------------------------- problems


def language_counts(spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC) -> DataFrame:
    """Valid problem submissions per language."""
    return j.language_counts(problem_events(spark, tables_dir, topic))


def category_pass_rates(spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC) -> DataFrame:
    """Passed, total and pass rate per problem category."""
    return j.category_pass_rates(problem_events(spark, tables_dir, topic))


def most_used_language(spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC) -> DataFrame:
    """The language(s) with the most problem submissions."""
    return j.most_used_language(problem_events(spark, tables_dir, topic))


def most_difficult_category(spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC) -> DataFrame:
    """The category or categories with the lowest pass rate."""
    return j.most_difficult_category(problem_events(spark, tables_dir, topic))


def problem_stats_report(
    spark: SparkSession, tables_dir: str, topic: str = PROBLEMS_TOPIC, output: str | None = None
) -> DataFrame:
    """The problem-statistics consumer: writes (report, item) rows, and the
    topic's records it had to skip, with the reason, to ``<output>/_quarantine``."""
    records = tables.topic_records(spark, tables_dir)
    report = j.problem_stats_report(j.problem_events(j.consumer_records(records, topic)))
    target = output or scratch_dir(spark, "problem-stats")
    write_report(report, target)
    skipped = q.quarantine_bad_records(records.where(F.col("topic") == F.lit(topic)))
    write_report(skipped, target.rstrip("/") + "/_quarantine")
    return read_report(spark, target)


# ---------------------------------------------------------------- competitions


def submission_points(
    spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC, rule: CompetitionWeights = CompetitionWeights()
) -> DataFrame:
    """Weights, speed bonus and points of every valid competition submission."""
    return j.submission_points(competition_events(spark, tables_dir, topic), rule=rule)


def competition_totals(spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC) -> DataFrame:
    """Unfloored points per competition and user, added in arrival order."""
    return j.competition_totals(submission_points(spark, tables_dir, topic))


def competition_leaderboard(spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC) -> DataFrame:
    """Floored points of every participant of every competition."""
    return j.floored_leaderboard(submission_points(spark, tables_dir, topic))


def competition_leaderboard_unordered(
    spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC
) -> DataFrame:
    """Leaderboard from a plain partial-aggregated sum (may differ by one)."""
    totals = j.competition_totals(submission_points(spark, tables_dir, topic), ordered=False)
    return j.competition_leaderboard(totals)


def competition_winners(spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC) -> DataFrame:
    """The winner or tied winners of each competition."""
    return j.competition_winners(competition_leaderboard(spark, tables_dir, topic))


def competition_summary(spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC) -> DataFrame:
    """Participation and top score of every competition."""
    events = competition_events(spark, tables_dir, topic)
    return j.competition_summary(events, j.floored_leaderboard(j.submission_points(events)))


def competition_points_report(
    spark: SparkSession, tables_dir: str, topic: str = COMPETITIONS_TOPIC, output: str | None = None
) -> DataFrame:
    """The competition consumer: a JSON report, one line per competition in
    key order, each a user -> points map in key order."""
    report = j.competition_points_report(competition_leaderboard(spark, tables_dir, topic))
    target = output or scratch_dir(spark, "competition-points")
    write_report(report, target, fmt="json", sort_by=["competition_id"])
    return read_report(spark, target, fmt="json", schema=COMPETITION_REPORT)


# ---------------------------------------------------------------- users


def contributor_upvotes(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Upvote total of every user with a valid solution."""
    return j.contributor_upvotes(solution_events(spark, tables_dir, topic))


def best_contributor(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """The user(s) with the most upvotes."""
    return j.best_contributor(solution_events(spark, tables_dir, topic))


def rating_delta(
    spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC, rule: RatingRule = RatingRule()
) -> DataFrame:
    """Rating change of every valid problem or competition submission."""
    return j.rating_delta(unified_submissions(spark, tables_dir, topic), rule=rule)


def rating_totals(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Unfloored rating per user: 1200 plus the deltas in arrival order."""
    return j.rating_totals(rating_delta(spark, tables_dir, topic))


def user_elo_rating(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Floored rating of every user with a valid submission."""
    return j.floored_ratings(rating_delta(spark, tables_dir, topic))


def user_elo_rating_unordered(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Ratings from a plain partial-aggregated sum (may differ by one)."""
    return j.user_elo_rating(j.rating_totals(rating_delta(spark, tables_dir, topic), ordered=False))


def key_ordered_results(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Ratings in user id order with their position."""
    return j.key_ordered_results(user_elo_rating(spark, tables_dir, topic))


def user_activity(spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC) -> DataFrame:
    """Per-user activity on the users topic with upvotes and rating."""
    return j.user_activity(_consumer(spark, tables_dir, topic))


def user_report(
    spark: SparkSession, tables_dir: str, topic: str = USERS_TOPIC, output: str | None = None
) -> DataFrame:
    """The users consumer: ratings and best contributors, written sorted by user."""
    report = j.user_report_from_scores(j.user_scores(_consumer(spark, tables_dir, topic)))
    target = output or scratch_dir(spark, "user-report")
    write_report(report, target, sort_by=["user_id"])
    return read_report(spark, target)


# ---------------------------------------------------------------- from the raw log


def route_submission_log(
    spark: SparkSession,
    tables_dir: str,
    routes: Routes = Routes(),
    output: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """The producer: tokenize every log line, publish one message per routed
    copy to a topic folder (value = UTF-8 JSON array of the tokens, key = the
    source file, file order kept within each topic partition), and return
    the routed copies (seq, topic, tokens)."""
    published = _publish(spark, tables_dir, routes, output, partitions)
    return j.decode_records(published).select(F.col("offset").alias("seq"), "topic", "tokens")


def _publish(spark: SparkSession, tables_dir: str, routes: Routes, output: str | None = None, partitions: int = 1) -> DataFrame:
    """Publish the log to a topic folder and return all messages there. In a folder of its own, a rerun adds only missing ones."""
    records = as_topic_records(j.topic_messages(tables.submission_log(spark, tables_dir), routes), partitions)
    target = output or scratch_dir(spark, "topics")
    if output:
        write_missing(records, target)
    else:
        write_topics(records, target)
    return read_topic_table(spark, target)


def _log_records(spark: SparkSession, tables_dir: str, topic: str, routes: Routes) -> DataFrame:
    return j.published_records(_publish(spark, tables_dir, routes), topic)


def rating_history(spark: SparkSession, tables_dir: str, rule: RatingRule = RatingRule()) -> DataFrame:
    """Each user's rating after every submission of the log."""
    return j.rating_history(j.unified_submissions(j.cut_log(tables.submission_log(spark, tables_dir)), j.LOG_ORDER), rule)


def resent_line_gains(spark: SparkSession, tables_dir: str, rule: RatingRule = RatingRule()) -> DataFrame:
    """Rating and upvotes that users gained from lines which the log holds more than once."""
    return j.resent_line_gains(j.cut_log(tables.submission_log(spark, tables_dir)), rule)


def log_to_judge_reports(
    spark: SparkSession, tables_dir: str, routes: Routes = Routes(), topics: str | None = None, output: str | None = None
) -> DataFrame:
    """The whole judge: publish the log once, run the three consumers on the topics, write their reports.

    Messages go to the folder ``topics``, where a rerun adds only missing
    ones, and the reports to ``problems``, ``competitions`` and ``users``
    under ``output``. Returns their entries as (report, competition_id, item,
    value).
    """
    messages = _publish(spark, tables_dir, routes, topics)
    target = output or scratch_dir(spark, "judge-reports")
    none, keep = F.lit(None), j.LOG_ORDER

    def entries(rows: DataFrame, report: Column, item: str, value: Column = none, competition: Column = none) -> DataFrame:
        return rows.select(
            report.alias("report"), competition.cast("string").alias("competition_id"), F.col(item).alias("item"), value.cast("long").alias("value")
        )

    stats = j.problem_stats_report(j.problem_events(j.published_records(messages, routes.problems), keep))
    submissions = j.competition_events(j.published_records(messages, routes.competitions), keep)
    board = j.floored_leaderboard(j.submission_points(submissions, keep), order=keep)
    users = j.user_report_from_scores(j.user_scores(j.published_records(messages, routes.users), order=keep))
    for name, report in (("problems", stats), ("competitions", board), ("users", users)):
        write_report(report, f"{target}/{name}")
    problems, competitions, users = (read_report(spark, f"{target}/{name}") for name in ("problems", "competitions", "users"))
    return (
        entries(problems, F.col("report"), "item")
        .unionByName(entries(competitions, F.lit("competition_points"), "user_id", F.col("points"), F.col("competition_id")))
        .unionByName(entries(users.where("best_contributor"), F.lit("best_contributor"), "user_id"))
        .unionByName(entries(users.where("rating IS NOT NULL"), F.lit("user_elo_rating"), "user_id", F.col("rating")))
    )


def log_to_user_report(
    spark: SparkSession, tables_dir: str, routes: Routes = Routes(), output: str | None = None
) -> DataFrame:
    """Raw log -> users topic -> ratings (seq order) and best contributors."""
    records = _log_records(spark, tables_dir, routes.users, routes)
    report = j.user_report_from_scores(j.user_scores(records, order=j.LOG_ORDER))
    target = output or scratch_dir(spark, "log-user-report")
    write_report(report, target, sort_by=["user_id"])
    return read_report(spark, target)


def log_to_competition_leaderboard(
    spark: SparkSession, tables_dir: str, routes: Routes = Routes(), output: str | None = None
) -> DataFrame:
    """Raw log -> competitions topic -> floored points per competition and user."""
    records = _log_records(spark, tables_dir, routes.competitions, routes)
    keep = j.LOG_ORDER
    board = j.floored_leaderboard(j.submission_points(j.competition_events(records, keep), keep), order=keep)
    target = output or scratch_dir(spark, "log-competitions")
    write_report(board, target, sort_by=["competition_id", "user_id"])
    return read_report(spark, target)


def log_to_problem_stats(
    spark: SparkSession, tables_dir: str, routes: Routes = Routes(), output: str | None = None
) -> DataFrame:
    """Raw log -> problems topic -> most used languages, most difficult categories."""
    records = _log_records(spark, tables_dir, routes.problems, routes)
    report = j.problem_stats_report(j.problem_events(records, j.LOG_ORDER))
    target = output or scratch_dir(spark, "log-problem-stats")
    write_report(report, target)
    return read_report(spark, target)
