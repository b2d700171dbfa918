"""Judge consumers on hand-built topic records."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.functions.messages import decode_message
from podium.plans import judge as j
from podium.plans import quality as q
from podium.rules import COMPETITIONS_TOPIC as C
from podium.rules import PROBLEMS_TOPIC as P
from podium.rules import USERS_TOPIC as U
from tests.builders import competition, log_lines, problem, solution, topic_records


def _users(spark, rows):
    return j.consumer_records(topic_records(spark, rows), U)


def _ratings(records):
    return {r.user_id: r.rating for r in j.user_elo_rating(j.rating_totals(j.rating_delta(j.unified_submissions(records)))).collect()}


def test_ratings_fold_in_order_from_1200(spark):
    rows = [(U, 0, i, problem("u1", "DP", "Easy", "Passed", "Go", "1000")) for i in range(5)]
    # 1200 + 19.6 five times, one at a time, is just below 1298
    assert _ratings(_users(spark, rows)) == {"u1": 1297}


def test_rating_examples(spark):
    rows = [
        (U, 0, 0, problem("a", "DP", "Hard", "Passed", "Go", "120")),
        (U, 0, 1, problem("b", "DP", "Hard", "Failed", "Go", "1994")),
        (U, 0, 2, problem("c", "DP", "Easy", "TLE", "Go", "2805")),
        (U, 0, 3, competition("c_1", "d", "Expert", "passed", "100", "5")),
    ]
    # unknown difficulty counts as hard and a mis-cased status as a failure
    assert _ratings(_users(spark, rows)) == {"a": 1315, "b": 1195, "c": 1205, "d": 1290}


def test_competition_points_examples(spark):
    rows = [
        (C, 0, 0, competition("c_1", "a", "Hard", "Passed", "756", "25")),
        (C, 0, 1, competition("c_1", "b", "Hard", "TLE", "2440", "32")),
        (C, 0, 2, competition("c_1", "c", "Hard", "TLE", "2076", "18")),
        (C, 0, 3, competition("c_1", "d", "Easy", "Passed", "411", "7")),
        (C, 0, 4, competition("c_1", "e", "Easy", "Failed", "411", "7")),
    ]
    records = j.consumer_records(topic_records(spark, rows), C)
    board = j.competition_leaderboard(j.competition_totals(j.submission_points(j.competition_events(records))))
    got = {r.user_id: r.points for r in board.collect()}
    assert got == {"a": 2393, "b": 60, "c": 79, "d": 2358, "e": 0}
    winners = j.competition_winners(board).collect()
    assert [(r.user_id, r.points) for r in winners] == [("a", 2393)]


def test_end_marker_cuts_each_partition(spark):
    rows = [
        (P, 0, 0, problem("u", "DP", "Easy", "Passed", "Go", "10")),
        (P, 0, 1, ["EOF"]),
        (P, 0, 2, problem("u", "DP", "Easy", "Passed", "Rust", "10")),
        (P, 0, 3, ["EOF"]),
        (P, 1, 0, problem("u", "DP", "Easy", "Passed", "C", "10")),
        (P, 1, 1, problem("u", "DP", "Easy", "Passed", "C", "10")),
        (U, 0, 0, ["EOF"]),
    ]
    records = j.consumer_records(topic_records(spark, rows), P)
    counts = {r.language: r.submissions for r in j.language_counts(j.problem_events(records)).collect()}
    assert counts == {"Go": 1, "C": 2}


def test_ties_are_all_returned(spark):
    rows = [
        (P, 0, 0, problem("u", "Trees", "Easy", "Passed", "Go", "10")),
        (P, 0, 1, problem("u", "Trees", "Easy", "Failed", "Rust", "10")),
        (P, 0, 2, problem("u", "DP", "Easy", "Passed", "Go", "10")),
        (P, 0, 3, problem("u", "DP", "Easy", "passed", "Rust", "10")),
        (P, 0, 4, problem("u", "DP", "Easy", "Passed", "C", "10")),
        (P, 0, 5, problem("u", "DP", "Easy", "TLE", "C", "10")),
        (P, 0, 6, problem("u", "Heaps", "Easy", "Passed", "C", "10")),
    ]
    problems = j.problem_events(j.consumer_records(topic_records(spark, rows), P))
    report = sorted(tuple(r) for r in j.problem_stats_report(problems).collect())
    # Trees 1/2 and DP 2/4 tie exactly ('passed' is a failure); C has 3 uses
    assert report == [
        ("most_difficult_category", "DP"),
        ("most_difficult_category", "Trees"),
        ("most_used_language", "C"),
    ]


def test_invalid_records_are_skipped_and_quarantined(spark):
    rows = [
        (P, 0, 0, problem("u", "DP", "Easy", "Passed", "Go", "0")),
        (P, 0, 1, problem("u", "DP", "Easy", "Passed", "Go", "abc")),
        (P, 0, 2, problem("u", "DP", "Easy", "Passed", "Go", "12.5")),
        (P, 0, 3, ["problem", "u", "p"]),
        (P, 0, 4, [""]),
        (P, 0, 5, '["problem", 1]'),
        (P, 0, 6, '["problem"] trailing'),
        (P, 0, 7, ["Problem", "u", "p", "DP", "Easy", "s", "Passed", "Go", "5"]),
        (P, 0, 8, problem("u", "DP", "Easy", "Passed", "Go", "99999999999999999999")),
        (P, 0, 9, problem("u", "DP", "Easy", "Passed", "Go", "-7")),
        (P, 0, 10, ["EOF"]),
        (P, 0, 11, problem("u", "DP", "Easy", "Passed", "Go", "0")),
    ]
    records = topic_records(spark, rows)
    valid = j.problem_events(j.consumer_records(records, P)).collect()
    assert [(r.offset, r.runtime) for r in valid] == [(9, -7)]
    reasons = {r.offset: r.reason for r in q.quarantine_bad_records(records).collect()}
    assert reasons == {
        0: "zero_runtime",
        1: "bad_number",
        2: "bad_number",
        3: "short_record",
        4: "unexpected_kind",
        5: "undecodable",
        6: "undecodable",
        7: "unexpected_kind",
        8: "bad_number",
    }


def test_user_report_covers_solution_only_and_failing_users(spark):
    rows = [
        (U, 0, 0, solution("s", "6")),
        (U, 0, 1, solution("s", "-1")),
        (U, 0, 2, solution("t", "4")),
        (U, 0, 3, problem("f", "DP", "Hard", "Failed", "Go", "10000")),
        (U, 1, 0, solution("t", "1")),
    ]
    records = _users(spark, rows)
    ratings = j.user_elo_rating(j.rating_totals(j.rating_delta(j.unified_submissions(records))))
    report = sorted(tuple(r) for r in j.user_report(ratings, j.best_contributor(j.solution_events(records))).collect())
    assert report == [("f", 1191, False), ("s", None, True), ("t", None, True)]


def test_empty_inputs_give_empty_results(spark):
    rows = [(U, 0, 0, problem("f", "DP", "Hard", "Failed", "Go", "100")), (P, 0, 0, ["EOF"])]
    records = topic_records(spark, rows)
    problems = j.problem_events(j.consumer_records(records, P))
    assert j.problem_stats_report(problems).count() == 0
    users = j.consumer_records(records, U)
    ratings = j.user_elo_rating(j.rating_totals(j.rating_delta(j.unified_submissions(users))))
    report = j.user_report(ratings, j.best_contributor(j.solution_events(users))).collect()
    assert [tuple(r) for r in report] == [("f", 1290, False)]


def test_decoding_resolves_escapes_and_rejects_non_strings(spark):
    rows = [
        (P, 0, 0, '["\\u00c1rvores", "", "x"]'),
        (P, 0, 1, '["a", null]'),
        (P, 0, 2, '{"a": "b"}'),
        (P, 0, 3, " [ \"a\" , \"b\" ] "),
        (P, 0, 4, "[]"),
    ]
    decoded = j.decode_records(topic_records(spark, rows)).orderBy("offset").select("tokens").collect()
    assert [r.tokens for r in decoded] == [["Árvores", "", "x"], None, None, ["a", "b"], []]


def test_values_that_are_not_utf8_have_no_tokens(spark):
    # Made-up values: the letter é in Latin-1, and half of a character.
    values = [b'["caf\xe9"]', b'["\xc3"]', '["café"]'.encode()]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    assert [r.t for r in df.select(decode_message(F.col("value")).alias("t")).collect()] == [None, None, ["café"]]


def test_log_routing_and_cut_per_file(spark):
    lines = [
        (1, "a.log", "problem u p DP Easy s Passed Go 10"),
        (2, "a.log", "  solution u p s 3\t\r"),
        (3, "b.log", ""),
        (4, "a.log", "EOF "),
        (5, "a.log", "solution u p s 100"),
        (6, "b.log", "solution  u p s 1"),
        (7, "b.log", "solution v p s 2"),
    ]
    log = log_lines(spark, lines)
    routed = sorted((r.seq, r.topic, tuple(r.tokens)) for r in j.routed_log(log).collect())
    assert (2, "judge-users", ("solution", "u", "p", "s", "3")) in routed
    assert [t for s, t, _ in routed if s == 3] == ["judge-competitions", "judge-problems", "judge-users"]
    assert [tok for s, _, tok in routed if s == 3][0] == ("",)
    assert [tok for s, _, tok in routed if s == 6][0] == ("solution", "", "u", "p", "s", "1")
    users = j.log_consumer_records(log, "judge-users")
    upvotes = {r.user_id: r.upvotes for r in j.contributor_upvotes(j.solution_events(users, ["seq"])).collect()}
    assert upvotes == {"u": 3, "v": 2}
    verdicts = {r.seq: r.reason for r in q.validate_submission_lines(log).collect()}
    assert verdicts == {1: None, 2: None, 3: "unknown_kind", 4: "eof", 5: "after_eof", 6: "bad_number", 7: None}


def test_strict_consumers_fail_on_unusable_records(spark):
    import pytest

    good = [(P, 0, 0, problem("u", "DP", "Easy", "Passed", "Go", "10")), (P, 0, 1, ["EOF"])]
    assert q.strict_consumer_records(topic_records(spark, good), P).count() == 1
    bad = good[:1] + [(P, 0, 1, problem("u", "DP", "Easy", "Passed", "Go", "0"))]
    with pytest.raises(Exception, match="offset 1: zero_runtime"):
        q.strict_consumer_records(topic_records(spark, bad), P).collect()


def test_a_line_is_the_same_message_on_all_its_topics(spark):
    copies = j.topic_messages(log_lines(spark, [(0, "a.log", 'problem u "q" é')])).collect()
    message = '["problem","u","\\"q\\"","é"]'.encode()
    assert sorted((r.topic, bytes(r.value)) for r in copies) == [("judge-problems", message), ("judge-users", message)]
