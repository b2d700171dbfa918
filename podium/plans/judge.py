"""Coding-judge analytics as DataFrame plans.

The judge writes one log line per event; a producer routes each line, as a
JSON array of its tokens, to three topics. Three consumers each read one
topic up to its end marker:

* problems topic -> language usage and category pass rates;
* competitions topic -> points per competition and user;
* users topic -> upvotes per contributor and a rating per submitter.

Here every step is a column expression or a Spark operator over a table of
records, so the same plans serve batch tables, file-backed topics and
micro-batches of a stream. A record stream is a topic partition ordered by
offset, or a log file ordered by seq.

Strings are compared exactly and case-sensitively; unknown statuses score as
failures and unknown difficulties as the hardest.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.messages import decode_message, encode_message, token
from podium.functions.numbers import is_long, parse_long
from podium.functions.scoring import difficulty_weight, rating_delta as delta_expr, speed_bonus, status_weight
from podium.functions.scoring import submission_points as points_expr
from podium.functions.strings import tokenize
from podium.operators.folds import floored_fold_sum, fold_stats, ordered_fold_sum, running_sum, unordered_sum
from podium.operators.ranking import extremes, group_extremes, number_rows
from podium.operators.streams import cut_at_first_marker, is_end_marker, route, route_topics
from podium.rules import (
    COMPETITION,
    COMPETITION_FIELDS,
    MIN_TOKENS,
    PROBLEM,
    PROBLEM_FIELDS,
    SOLUTION,
    SOLUTION_FIELDS,
    CompetitionWeights,
    RatingRule,
    Routes,
)
from podium.session import checkpoint_dir

TOPIC_STREAM = ("topic", "partition")
TOPIC_ORDER = ("partition", "offset")
LOG_ORDER = ("seq",)


# ---------------------------------------------------------------- records


def decode_once(df: DataFrame, expr: Column, name: str = "tokens") -> DataFrame:
    """Adds ``name`` = ``expr``, evaluated once per row.

    Filters on a projected column are pushed below the projection with the
    expression substituted at every use; for a JSON parse used by several
    checks that would parse each record several times. A one-element
    ``explode`` is a generator, which predicates on its output do not cross,
    so the parse runs once and every later check reads the column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with their value decoded to ``tokens`` (null if not a
    JSON array of strings)."""
    return decode_once(records, decode_message(F.col("value")))


def _marker_prefilter(text: Column) -> Column:
    # A value whose first element decodes to EOF holds the letters as such
    # or as a JSON escape.
    return text.contains("EOF") | text.contains("\\")


def until_eof(records: DataFrame) -> DataFrame:
    """Topic records before the first end marker of their (topic, partition).

    Expects ``tokens``; the marker table has one row per topic partition.
    """
    return cut_at_first_marker(
        records,
        is_end_marker(F.col("tokens")),
        by=TOPIC_STREAM,
        order="offset",
        prefilter=_marker_prefilter(F.col("value").cast("string")),
    )


def consumer_records(records: DataFrame, topic: str) -> DataFrame:
    """What a consumer of ``topic`` sees: its decoded records up to the end
    marker of each partition. The topic filter reaches the Parquet scan."""
    scoped = records.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value")
    return until_eof(decode_records(scoped))


def tokenized_log(log: DataFrame) -> DataFrame:
    """Log lines with ``tokens`` (stripped, split on single spaces)."""
    return decode_once(log, tokenize(F.col("line")))


def routed_log(log: DataFrame, routes: Routes = Routes()) -> DataFrame:
    """One row per routed copy of each log line: seq, source_file, line,
    topic, tokens. Every line is routed, also after an end marker."""
    return route(tokenized_log(log), routes=routes).select("seq", "source_file", "line", "topic", "tokens")


def topic_messages(log: DataFrame, routes: Routes = Routes()) -> DataFrame:
    """``routed_log`` with each copy's message: ``value`` is the UTF-8 JSON array of the tokens, written once for all copies of a line."""
    lines = tokenized_log(log).withColumn("value", encode_message(F.col("tokens")))
    return route(lines, routes=routes).select("seq", "source_file", "line", "topic", "tokens", "value")


def cut_log(log: DataFrame) -> DataFrame:
    """Tokenized log lines before the first end-marker line of their file.

    An end marker is routed to every topic, so a file's first marker line is
    the first marker of that file's stream on each topic: cutting the lines
    before routing equals cutting each topic's copies, with a third of the
    rows and a marker table of one row per file.
    """
    lines = tokenized_log(log)
    return cut_at_first_marker(
        lines,
        is_end_marker(F.col("tokens")),
        by=["source_file"],
        order="seq",
        prefilter=F.col("line").contains("EOF"),
    )


def published_records(messages: DataFrame, topic: str) -> DataFrame:
    """What a consumer of ``topic`` sees of a published log: (seq, source_file, topic, tokens) up to each source file's
    first end marker. The messages' key names the file and their offset is the line's seq."""
    scoped = messages.where(F.col("topic") == F.lit(topic)).select(
        F.col("offset").alias("seq"), F.decode("key", "UTF-8").alias("source_file"), "topic", "value"
    )
    kept = cut_at_first_marker(
        decode_records(scoped),
        is_end_marker(F.col("tokens")),
        by=["source_file"],
        order="seq",
        prefilter=_marker_prefilter(F.col("value").cast("string")),
    )
    return kept.select("seq", "source_file", "topic", "tokens")


def log_consumer_records(log: DataFrame, topic: str, routes: Routes = Routes()) -> DataFrame:
    """What a consumer of ``topic`` sees when the log is routed: the copies on
    that topic, cut per source file at its first end-marker line.

    A line has at most one copy per topic, so the copies on one topic are the
    lines whose routes contain it; no row is multiplied and filtered again.
    """
    lines = cut_log(log)
    on_topic = lines.where(F.array_contains(route_topics(F.col("tokens"), routes), F.lit(topic)))
    return on_topic.select("seq", "source_file", "line", F.lit(topic).alias("topic"), "tokens")


# ---------------------------------------------------------------- typed events


def _valid_problem(tokens: Column) -> Column:
    runtime = token(tokens, 8)
    return (
        (token(tokens, 0) == F.lit(PROBLEM))
        & (F.size(tokens) >= MIN_TOKENS[PROBLEM])
        & is_long(runtime)
        & (parse_long(runtime) != 0)
    )


def _valid_competition(tokens: Column) -> Column:
    runtime = token(tokens, 9)
    return (
        (token(tokens, 0) == F.lit(COMPETITION))
        & (F.size(tokens) >= MIN_TOKENS[COMPETITION])
        & is_long(runtime)
        & is_long(token(tokens, 10))
        & (parse_long(runtime) != 0)
    )


def _valid_solution(tokens: Column) -> Column:
    return (
        (token(tokens, 0) == F.lit(SOLUTION))
        & (F.size(tokens) >= MIN_TOKENS[SOLUTION])
        & is_long(token(tokens, 4))
    )


def _fields(tokens: Column, names: Sequence[str], numeric: Sequence[str]) -> list[Column]:
    out = []
    for i, name in enumerate(names, start=1):
        value = token(tokens, i)
        out.append((parse_long(value) if name in numeric else value).alias(name))
    return out


def problem_events(records: DataFrame, keep: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Valid problem submissions, tokens 1-8 named; runtime as a long."""
    t = F.col("tokens")
    return records.where(F.coalesce(_valid_problem(t), F.lit(False))).select(
        *keep, *_fields(t, PROBLEM_FIELDS, ("runtime",))
    )


def competition_events(records: DataFrame, keep: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Valid competition submissions, tokens 1-10 named; runtime and time taken as longs."""
    t = F.col("tokens")
    return records.where(F.coalesce(_valid_competition(t), F.lit(False))).select(
        *keep, *_fields(t, COMPETITION_FIELDS, ("runtime", "time_taken"))
    )


def solution_events(records: DataFrame, keep: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Valid solution posts with their upvotes (may be negative)."""
    t = F.col("tokens")
    return records.where(F.coalesce(_valid_solution(t), F.lit(False))).select(
        *keep, *_fields(t, SOLUTION_FIELDS, ("upvotes",))
    )


def unified_submissions(records: DataFrame, keep: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Problem and competition submissions in one shape, in one pass.

    Columns: kind, user_id, status, difficulty, runtime.
    """
    t = F.col("tokens")
    kind = token(t, 0)
    is_problem = F.coalesce(_valid_problem(t), F.lit(False))
    is_competition = F.coalesce(_valid_competition(t), F.lit(False))

    def pick(problem_at: int, competition_at: int) -> Column:
        return F.when(is_problem, token(t, problem_at)).otherwise(token(t, competition_at))

    return records.where(is_problem | is_competition).select(
        *keep,
        kind.alias("kind"),
        pick(1, 2).alias("user_id"),
        pick(6, 7).alias("status"),
        pick(4, 5).alias("difficulty"),
        parse_long(pick(8, 9)).alias("runtime"),
    )


# ---------------------------------------------------------------- problems


def language_counts(problems: DataFrame) -> DataFrame:
    """Valid problem submissions per language, any status."""
    return problems.groupBy("language").agg(F.count(F.lit(1)).alias("submissions"))


def category_pass_rates(problems: DataFrame) -> DataFrame:
    """Passed, total and passed / total per category; zero-pass categories stay."""
    return (
        problems.groupBy("category")
        .agg(
            F.count_if(F.col("status") == F.lit("Passed")).alias("passed"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("pass_rate", F.col("passed").cast("double") / F.col("total").cast("double"))
    )


def most_used_language(problems: DataFrame) -> DataFrame:
    """Every language at the maximal submission count."""
    return extremes(language_counts(problems), "submissions", "max")


def most_difficult_category(problems: DataFrame) -> DataFrame:
    """Every category at the minimal pass rate (exact double equality)."""
    return extremes(category_pass_rates(problems), "pass_rate", "min")


def problem_stats(problems: DataFrame) -> DataFrame:
    """Submissions and passes per (language, category): one partial aggregate
    that the language and category reports both roll up."""
    return problems.groupBy("language", "category").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("status") == F.lit("Passed")).alias("passed"),
    )


def stats_report(stats: DataFrame) -> DataFrame:
    """(report, item) rows from per-(language, category) counts: every most
    used language and every most difficult category, ties kept."""
    languages = stats.groupBy("language").agg(F.sum("submissions").alias("submissions"))
    categories = (
        stats.groupBy("category")
        .agg(F.sum("passed").alias("passed"), F.sum("submissions").alias("total"))
        .withColumn("pass_rate", F.col("passed").cast("double") / F.col("total").cast("double"))
    )
    most_used = extremes(languages, "submissions", "max").select(
        F.lit("most_used_language").alias("report"), F.col("language").alias("item")
    )
    hardest = extremes(categories, "pass_rate", "min").select(
        F.lit("most_difficult_category").alias("report"), F.col("category").alias("item")
    )
    return most_used.unionByName(hardest)


def problem_stats_report(problems: DataFrame) -> DataFrame:
    """(report, item) rows: most used languages and most difficult categories.

    Both parts roll up the same (language, category) aggregate, so the
    records are read and shuffled once.
    """
    return stats_report(problem_stats(problems))


# ---------------------------------------------------------------- competitions


def submission_points(
    competitions: DataFrame, keep: Sequence[str] = TOPIC_ORDER, rule: CompetitionWeights = CompetitionWeights()
) -> DataFrame:
    """Status weight, difficulty weight, speed bonus and points per submission."""
    return competitions.select(
        *keep,
        "competition_id",
        "user_id",
        status_weight(F.col("status"), rule).alias("status_weight"),
        difficulty_weight(F.col("difficulty"), rule).alias("difficulty_weight"),
        speed_bonus(F.col("runtime"), F.col("time_taken"), rule).alias("bonus"),
        points_expr(F.col("status"), F.col("difficulty"), F.col("runtime"), F.col("time_taken"), rule).alias(
            "points"
        ),
    )


def competition_totals(
    points: DataFrame, order: Sequence[str] = TOPIC_ORDER, ordered: bool = True
) -> DataFrame:
    """Unfloored points per (competition_id, user_id): 0.0 plus the points in
    arrival ``order`` (or in any order with ``ordered=False``)."""
    keys = ["competition_id", "user_id"]
    if ordered:
        return ordered_fold_sum(points, keys, F.col("points"), order, seed=0.0, name="total")
    return unordered_sum(points, keys, F.col("points"), seed=0.0, name="total")


def competition_leaderboard(totals: DataFrame) -> DataFrame:
    """Floored points of every participant from unfloored totals; zeros included."""
    return totals.select("competition_id", "user_id", F.floor("total").cast("long").alias("points"))


def floored_leaderboard(points: DataFrame, order: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Floored points per (competition_id, user_id), the points added from 0
    in arrival order; only participants whose floor an any-order sum cannot
    settle are ordered (``floored_fold_sum``)."""
    return floored_fold_sum(
        points, ["competition_id", "user_id"], F.col("points"), order, seed=0.0, name="points"
    )


def competition_winners(leaderboard: DataFrame) -> DataFrame:
    """Per competition, every user at the maximal floored points."""
    return group_extremes(leaderboard, ["competition_id"], "points", "max")


def competition_summary(competitions: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Per competition: participants, submissions, passed submissions, the
    top floored points and how many participants share them."""
    activity = competitions.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("status") == F.lit("Passed")).alias("passed"),
    )
    # The leaderboard has one row per participant.
    standing = leaderboard.groupBy("competition_id", "points").agg(F.count(F.lit(1)).alias("_n"))
    top = standing.groupBy("competition_id").agg(
        F.sum("_n").alias("participants"), F.max("points").alias("top_points"), F.max_by("_n", "points").alias("winners")
    )
    return activity.join(top, on="competition_id", how="inner").select(
        "competition_id", "participants", "submissions", "passed", "top_points", "winners"
    )


def competition_points_report(leaderboard: DataFrame) -> DataFrame:
    """One row per competition: a user -> points map with users in key order.

    The map holds one entry per participant (not per submission): the
    per-user totals are aggregated before they are gathered.
    """
    entries = F.array_sort(F.collect_list(F.struct("user_id", "points")))
    return leaderboard.groupBy("competition_id").agg(F.map_from_entries(entries).alias("points"))


# ---------------------------------------------------------------- users


def contributor_upvotes(solutions: DataFrame) -> DataFrame:
    """Long sum of upvotes per user; repeats count again, negatives subtract."""
    return solutions.groupBy("user_id").agg(F.sum("upvotes").cast("long").alias("upvotes"))


def best_contributor(solutions: DataFrame) -> DataFrame:
    """Every user at the maximal upvote total."""
    return extremes(contributor_upvotes(solutions), "upvotes", "max")


def rating_delta(submissions: DataFrame, keep: Sequence[str] = TOPIC_ORDER, rule: RatingRule = RatingRule()) -> DataFrame:
    """Rating change of each problem or competition submission."""
    return submissions.select(
        *keep, "user_id", delta_expr(F.col("status"), F.col("difficulty"), F.col("runtime"), rule).alias("delta")
    )


def rating_totals(
    deltas: DataFrame, order: Sequence[str] = TOPIC_ORDER, rule: RatingRule = RatingRule(), ordered: bool = True
) -> DataFrame:
    """Unfloored rating per user: 1200.0 plus the deltas in arrival ``order``."""
    if ordered:
        return ordered_fold_sum(deltas, ["user_id"], F.col("delta"), order, seed=rule.initial, name="total")
    return unordered_sum(deltas, ["user_id"], F.col("delta"), seed=rule.initial, name="total")


def user_elo_rating(totals: DataFrame) -> DataFrame:
    """Floored rating per user from unfloored totals."""
    return totals.select("user_id", F.floor("total").cast("long").alias("rating"))


def floored_ratings(
    deltas: DataFrame, order: Sequence[str] = TOPIC_ORDER, rule: RatingRule = RatingRule()
) -> DataFrame:
    """Floored rating per user: 1200 plus the deltas in arrival order, with
    only the users whose floor is open ordered (``floored_fold_sum``)."""
    return floored_fold_sum(deltas, ["user_id"], F.col("delta"), order, seed=rule.initial, name="rating")


def key_ordered_results(ratings: DataFrame) -> DataFrame:
    """Ratings listed by user id (code-point order) with an explicit position."""
    numbered = number_rows(ratings, [F.col("user_id").asc_nulls_first()], name="position")
    return numbered.select(F.col("position").cast("long"), "user_id", "rating")


def _user_rows(records: DataFrame, order: Sequence[str], rule: RatingRule) -> DataFrame:
    """Valid records of the users topic as (order, user_id, _d, _u, _s, _k): the
    rating delta of a submission, the upvotes of a solution, whether the row
    is a submission, and its kind."""
    t = F.col("tokens")
    solution = F.coalesce(_valid_solution(t), F.lit(False))
    problem = F.coalesce(_valid_problem(t), F.lit(False))
    submission = problem | F.coalesce(_valid_competition(t), F.lit(False))
    user = F.when(solution | problem, token(t, 1)).otherwise(token(t, 2))
    status = F.when(problem, token(t, 6)).otherwise(token(t, 7))
    difficulty = F.when(problem, token(t, 4)).otherwise(token(t, 5))
    runtime = parse_long(F.when(problem, token(t, 8)).otherwise(token(t, 9)))
    return records.where(solution | submission).select(
        *order,
        user.alias("user_id"),
        F.when(submission, delta_expr(status, difficulty, runtime, rule)).alias("_d"),
        F.when(solution, parse_long(token(t, 4))).alias("_u"),
        submission.alias("_s"),
        token(t, 0).alias("_k"),
    )


def user_scores(records: DataFrame, order: Sequence[str] = TOPIC_ORDER, rule: RatingRule = RatingRule()) -> DataFrame:
    """Per user of the users topic: the floored rating (null without a valid
    submission) and the upvote total (null without a valid solution)."""
    return user_activity(records, order, rule).select("user_id", "rating", "upvotes")


def user_activity(records: DataFrame, order: Sequence[str] = TOPIC_ORDER, rule: RatingRule = RatingRule()) -> DataFrame:
    """Per user of the users topic: valid problem submissions, competition
    submissions and solutions, the upvote total and the floored rating
    (null when the user has no solution or no submission).

    One partial aggregate per user gives the counts, the upvotes and the bounds
    of the rating sum; only users whose floored rating it cannot settle have their
    submissions folded in order.
    """
    rows = _user_rows(records, order, rule)
    checkpoint_dir(records.sparkSession)
    stats = (
        rows.groupBy("user_id")
        .agg(
            *fold_stats(F.col("_d")),
            F.sum("_u").cast("long").alias("upvotes"),
            F.count_if(F.col("_k") == F.lit(PROBLEM)).alias("problems"),
            F.count_if(F.col("_k") == F.lit(COMPETITION)).alias("competitions"),
            F.count_if(F.col("_k") == F.lit(SOLUTION)).alias("solutions"),
        )
        .checkpoint()
    )
    ratings = floored_fold_sum(
        rows.where(F.col("_s")),
        ["user_id"],
        F.col("_d"),
        order,
        seed=rule.initial,
        name="rating",
        stats=stats.where(F.col("problems") + F.col("competitions") > 0),
    )
    return stats.join(ratings, on="user_id", how="left").select(
        "user_id", "problems", "competitions", "solutions", "upvotes", "rating"
    )


def rating_history(submissions: DataFrame, rule: RatingRule = RatingRule()) -> DataFrame:
    """(seq, user_id, rating): each user's unfloored rating after every submission, in seq order."""
    deltas = rating_delta(submissions, LOG_ORDER, rule)
    return running_sum(deltas, ["user_id"], "delta", "seq", seed=rule.initial, name="rating").select("seq", "user_id", "rating")


def resent_line_gains(records: DataFrame, rule: RatingRule = RatingRule()) -> DataFrame:
    """Per user: how many valid lines repeat an earlier one, and the rating and upvotes these added.

    Lines with the same tokens have the same user and gains, so each distinct
    line is counted (partly before the shuffle) and all copies but one are
    repeats; no copies are compared or gathered.
    """
    lines = _user_rows(records, ["tokens"], rule).groupBy("tokens", "user_id").agg(
        (F.count(F.lit(1)) - 1).alias("_n"), F.max("_d").alias("_d"), F.max("_u").alias("_u")
    )
    return lines.where(F.col("_n") > 0).groupBy("user_id").agg(
        F.sum("_n").alias("resent_lines"),
        F.coalesce(F.sum(F.col("_n") * F.col("_d")), F.lit(0.0)).alias("rating_gain"),
        F.coalesce(F.sum(F.col("_n") * F.col("_u")), F.lit(0)).cast("long").alias("upvote_gain"),
    )


def activity_by_day_and_user(records: DataFrame) -> DataFrame:
    """Submissions and passes per (UTC day, user) of the users topic, users with solutions only included.

    ``at`` is the records' time in microseconds since 1970, so the session's
    time zone plays no part.
    """
    t, day = F.col("tokens"), F.lit(86_400_000_000)
    solution = F.coalesce(_valid_solution(t), F.lit(False))
    problem = F.coalesce(_valid_problem(t), F.lit(False))
    submission = problem | F.coalesce(_valid_competition(t), F.lit(False))
    rows = records.where(solution | submission).select(
        F.date_from_unix_date(((F.col("at") - F.pmod("at", day)) / day).cast("int")).alias("day"),
        F.when(solution | problem, token(t, 1)).otherwise(token(t, 2)).alias("user_id"),
        submission.alias("_s"),
        (submission & (F.when(problem, token(t, 6)).otherwise(token(t, 7)) == F.lit("Passed"))).alias("_p"),
    )
    return rows.groupBy("day", "user_id").agg(F.count_if("_s").alias("submissions"), F.count_if("_p").alias("passed"))


def daily_activity(by_user: DataFrame) -> DataFrame:
    """Active users, submissions and passes per day, from one row per day and user."""
    return by_user.groupBy("day").agg(
        F.count("user_id").alias("active_users"), F.sum("submissions").alias("submissions"), F.sum("passed").alias("passed")
    )


def user_report_from_scores(scored: DataFrame) -> DataFrame:
    """The user report from ``user_scores``: floored ratings and the best
    contributors (every user at the maximal upvote total)."""
    best = extremes(scored.where(F.col("upvotes").isNotNull()), "upvotes", "max").select(
        "user_id", F.lit(True).alias("_best")
    )
    return (
        scored.join(best, on="user_id", how="left")
        .where(F.col("rating").isNotNull() | F.col("_best").isNotNull())
        .select("user_id", "rating", F.coalesce(F.col("_best"), F.lit(False)).alias("best_contributor"))
    )


def user_report(ratings: DataFrame, best: DataFrame) -> DataFrame:
    """Every rated user and every best contributor: floored rating (null for
    solution-only users) and whether the user is a best contributor.

    Both inputs come out of shuffles keyed by user_id, so the full outer join
    adds no exchange of the ratings.
    """
    flagged = best.select("user_id", F.lit(True).alias("_best"))
    return ratings.join(flagged, on="user_id", how="full_outer").select(
        "user_id", "rating", F.coalesce(F.col("_best"), F.lit(False)).alias("best_contributor")
    )
