"""Periodic runs of words against a search of all periods."""

import random

from podium.llm.word_runs import collapse_runs, word_runs


def plain(words):
    """Try every period; a run of a smaller period is no run of a larger one."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                part = words[start : start + length]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Random words with repeated stretches, some of which repeat again as a whole."""
    words = []
    for _ in range(draw.randint(1, 5)):
        unit = [draw.choice(b"abcdefgh"[: draw.randint(1, 8)].decode()).encode() for _ in range(draw.randint(1, 12))]
        turns = unit * draw.randint(1, 9)
        words += turns[: draw.randint(1, len(turns))] * draw.choice([1, 1, 1, 4, 5])
    return words


def test_runs_match_a_search_of_all_periods():
    draw = random.Random(5)
    for _ in range(3000):
        words = made_up(draw)
        assert word_runs(words) == plain(words), words


def test_texts_keep_one_turn_of_each_run(spark):
    texts = ["x " + "a b c " * 5 + "y", None, "", " \n", "la " * 6, "la " * 5, "one two", "w1 w2 w3 " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, other string, length int")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [rows[i].text for i in range(8)] == ["x a b c y", "", "", "", "la", "la la la la la", "one two", "w1 w2 w3"]
    assert [(rows[i].n_runs, rows[i].start, rows[i].length, rows[i].period) for i in (0, 1, 4, 7)] == [(1, 1, 15, 3), (0, None, None, None), (1, 0, 6, 1), (1, 0, 150_000, 3)]
    assert {r.other for r in rows.values()} == {"kept"}
    assert collapse_runs(docs.limit(0)).count() == 0
