"""Long ordered sums that many tasks share equal one-at-a-time addition, bit for bit."""

import random

import pytest
from pyspark.sql import functions as F

from podium.operators import folds
from podium.operators.folds import ordered_fold_sum


def one_at_a_time(values, seed):
    total = seed
    for value in values:
        total += value
    return total


def made_up():
    """Values by key: some whose sums often end half-way between two doubles, some that change size and sign."""
    draw = random.Random(11)
    rating = lambda: 32 * draw.choice([1.0, 0.2, -0.3]) * draw.choice([0.3, 0.7, 1.0]) + 10000 / draw.randint(1, 999)
    return {
        "ratings": [rating() for _ in range(4000)],
        "halves": [2.0**52] + [draw.choice([0.5, 1.5, 1.0, -0.5, 0.25]) for _ in range(3000)],
        "odd halves": [2.0**52 + 1] + [0.5] * 300 + [draw.choice([0.5, -0.5]) for _ in range(700)],
        "growing": [1.1**i for i in range(600)],
        "around zero": [draw.uniform(-3, 3) for _ in range(1500)],
        "falling": [-rating() for _ in range(3000)],
        "short": [19.6] * 5,
        "huge": [1e300, 1.0, -1e300, 3.0] * 40,
    }


@pytest.mark.parametrize("seed", [0.0, 1200.0])
def test_spans_add_up_to_the_sequential_sum(spark, seed):
    keys = made_up()
    rows = [(k, i // 100, i % 100, v) for k, values in keys.items() for i, v in enumerate(values)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, p long, o long, v double").repartition(4)
    found = {r.k: r.total for r in ordered_fold_sum(df, ["k"], F.col("v"), ["p", "o"], seed=seed, span=128).collect()}
    assert found == {k: one_at_a_time(values, seed) for k, values in keys.items()}


def test_most_spans_are_added_in_one_step(spark, monkeypatch):
    """Only spans in which the total changes its exponent are added row by row."""
    replayed = []
    plain = folds.fold_from

    def counted(starts, rows, *rest):
        replayed.append(rows.count())
        return plain(starts, rows, *rest)

    monkeypatch.setattr(folds, "fold_from", counted)
    df = spark.range(20_000).select(F.lit("u").alias("k"), "id", (F.lit(9.6) + 10000 / (F.col("id") % 97 + 1)).alias("v"))
    (row,) = ordered_fold_sum(df, ["k"], F.col("v"), ["id"], seed=1200.0, span=100).collect()
    assert row.total == one_at_a_time([9.6 + 10000 / (i % 97 + 1) for i in range(20_000)], 1200.0)
    assert sum(replayed) < 5_000
