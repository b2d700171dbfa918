"""Model scores against a plain suffix tree that holds all counts in dictionaries (all texts are made up)."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm import language_model
from podium.llm.language_model import score_texts

END = "\n"


def plain_scores(texts: dict[int, str | None], training: set[int], least: int, depth: int, weight: float) -> dict[int, tuple]:
    """(tokens, known, training tokens, base score, score) by document."""
    tokens = {i: [w.lower() for w in (t or "").split()] + [END] for i, t in texts.items()}
    counts = Counter(w for i in training for w in tokens[i])
    total = sum(counts.values())
    base = lambda w: (counts[w] + 1) / (total + len(counts) + 1)

    def before(i: int, at: int, length: int) -> tuple | None:
        """The context of so many words; a text's beginning counts as one."""
        own = [END] + tokens[i]
        return tuple(own[at + 1 - length : at + 1]) if length <= at + 1 else None

    seen, together, kept = {}, {}, set()
    for length in range(1, depth + 1):
        for i in training:
            for at, word in enumerate(tokens[i]):
                if context := before(i, at, length):
                    together[context, word] = together.get((context, word), 0) + 1
                    seen[context] = seen.get(context, 0) + 1
    for i in training:  # every text's end stands for a beginning
        seen[(END,)] = counts[END]

    def score(i: int, at: int, longest: int) -> float:
        word, found = tokens[i][at], base(tokens[i][at])
        for length in range(1, longest + 1):
            context = before(i, at, length)
            if context in kept:
                found = (together.get((context, word), 0) + weight * found) / (seen[context] + weight)
        return found

    for length in range(1, depth + 1):
        gains = Counter()
        for i in training:
            for at, word in enumerate(tokens[i]):
                context = before(i, at, length)
                if context and followed(context, counts, together) >= least:
                    shorter = score(i, at, length - 1)
                    longer = (together[context, word] - 1 + weight * shorter) / (followed(context, counts, together) - 1 + weight)
                    gains[context] += round(1000 * math.log(longer / shorter))
        kept |= {c for c, gain in gains.items() if gain > 0}
    return {
        i: (len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10(base(w)) for w in own), sum(math.log10(score(i, at, depth)) for at in range(len(own))))
        for i, own in tokens.items()
    }


def followed(context: tuple, counts: Counter, together: dict) -> int:
    """How often a context occurs in training."""
    return counts[context[0]] if len(context) == 1 else together.get((context[:-1], context[-1]), 0)


@pytest.mark.parametrize("depth", [1, 4])
def test_scores_match_a_plain_tree(spark, depth):
    draw = random.Random(3)
    phrases = ["the cat sat on the mat", "The dog sat on a log", "a cat and a dog", "on the log the cat slept", "é 漢字 x"]
    texts = {i: " ".join(draw.choice(phrases) for _ in range(draw.randint(1, 6))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n\t", 63: texts[0], 64: "unknown words only", 65: "cat " * 500}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 7 != 2, least_count=5, depth=depth, weight=4.0).collect()}
    expected = plain_scores(texts, {i for i in texts if i % 7 != 2}, 5, depth, 4.0)
    assert found.keys() == expected.keys()
    for i, (size, known, total, base, score) in expected.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (size, known, total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)


def test_longer_contexts_tell_apart_what_two_words_do_not(spark):
    texts = ["one x y z red", "two x y z blue"] * 60 + ["one x y z red", "one x y z blue"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    by_depth = [{r.doc_id: r.score for r in score_texts(table, F.col("doc_id") < 120, depth=depth).collect()} for depth in (2, 4)]
    assert by_depth[0][120] == pytest.approx(by_depth[0][121]) and by_depth[1][120] > by_depth[1][121] + 0.1


def test_shards_follow_the_size_of_the_corpus(spark, monkeypatch):
    table = spark.createDataFrame([(i, f"the cat {i % 7} sat on ".ljust(92, "x")) for i in range(100)], "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 3 > 0, least_count=5).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "SHARD_BYTES", 1000)
    assert language_model.shards_for(table, "text") == 11
    assert scores() == pytest.approx(whole)
