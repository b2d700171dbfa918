"""Operators against brute-force versions on generated rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from podium.functions.strings import tokenize
from podium.operators.folds import floored_fold_sum, ordered_fold_sum, unordered_sum
from podium.operators.ranking import extremes, group_extremes, number_rows, top_k_per_group


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    # one hot group holds a third of the rows
    return [("hot" if i % 3 == 0 else f"g{rnd.randrange(20)}", rnd.randrange(50), i) for i in range(n)]


def test_number_rows_matches_a_window(spark):
    df = spark.createDataFrame(_rows(3000, 1), "g string, v int, id int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df, order, by=["g"], name="n", num_partitions=5)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "v", "id", "n").collect())) == sorted(
        map(tuple, expected.select("g", "v", "id", "n").collect())
    )
    overall = number_rows(df, order, name="n", num_partitions=6)
    ranked = sorted(((-v, i), n) for _, v, i, n in map(tuple, overall.select("g", "v", "id", "n").collect()))
    assert [n for _, n in ranked] == list(range(1, 3001))


def test_number_rows_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, v int")
    got = sorted(map(tuple, number_rows(df, [F.col("v")], by=["g"], name="n").collect()), key=str)
    assert got == sorted([(None, 1, 1), (None, 2, 2), ("a", 5, 1)], key=str)


def test_ordered_fold_equals_sequential_addition(spark):
    rnd = random.Random(7)
    data = [("hot" if i % 2 else f"k{i % 9}", rnd.randrange(4), i, rnd.choice([19.6, 0.1, 1e-9, 3.3, -2.7]))
            for i in range(4000)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "k string, p int, o int, x double").repartition(9)
    got = {r.k: r.total for r in ordered_fold_sum(df, ["k"], F.col("x"), ["p", "o"], seed=1200.0).collect()}
    expected = {}
    for k, p, o, x in sorted(data, key=lambda t: (t[0], t[1], t[2])):
        expected[k] = expected.get(k, 1200.0) + x
    assert got == expected
    loose = {r.k: r.total for r in unordered_sum(df, ["k"], F.col("x"), seed=1200.0).collect()}
    assert all(abs(loose[k] - expected[k]) < 1e-6 for k in expected)


def test_top_k_and_extremes(spark):
    df = spark.createDataFrame(_rows(500, 3), "g string, v int, id int")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3)
    by_group = {}
    for g, v, i in _rows(500, 3):
        by_group.setdefault(g, []).append((-v, i))
    expected = sorted((g, -v, i) for g, vals in by_group.items() for v, i in sorted(vals)[:3])
    assert sorted((r.g, r.v, r.id) for r in top.collect()) == expected
    best = {r.id for r in extremes(df, "v", "max").collect()}
    top_v = max(v for _, v, _ in _rows(500, 3))
    assert best == {i for _, v, i in _rows(500, 3) if v == top_v}
    per_group = {(r.g, r.id) for r in group_extremes(df, ["g"], "v", "min").collect()}
    mins = {}
    for g, v, _ in _rows(500, 3):
        mins[g] = min(mins.get(g, v), v)
    assert per_group == {(g, i) for g, v, i in _rows(500, 3) if v == mins[g]}


def test_tokenize_like_python_strip_and_split(spark):
    lines = ["", "   ", "a b", " a  b ", "\tx y\r", "　z ", "a b", "\x1cq\x1f"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(tokenize(F.col("line")).alias("t")).collect()]
    assert got == [s.strip().split(" ") for s in lines]


def test_floored_fold_settles_most_keys_and_orders_the_rest(spark):
    rnd = random.Random(11)
    data = []
    for k in range(60):
        n = 1 + k * 7
        # keys 0, 3, 6, ... hold values whose sum lands on an integer, where
        # only the one-at-a-time order decides the floor
        pool = [19.6, 0.1, 0.7, 0.2] if k % 3 == 0 else [rnd.uniform(-50, 50) for _ in range(5)]
        data += [(f"k{k}", rnd.randrange(3), i, rnd.choice(pool)) for i in range(n)]
    data += [("five", 0, i, 19.6) for i in range(5)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "k string, p int, o int, x double").repartition(6)
    got = {r.k: r.value for r in floored_fold_sum(df, ["k"], F.col("x"), ["p", "o"], seed=1200.0).collect()}
    expected = {}
    for k, p, o, x in sorted(data, key=lambda t: (t[0], t[1], t[2])):
        expected[k] = expected.get(k, 1200.0) + x
    assert got == {k: math.floor(v) for k, v in expected.items()}
    assert got["five"] == 1297


def test_ordered_fold_with_seed_rows_equals_first_row_seeding(spark):
    rnd = random.Random(5)
    data = [(f"k{i % 7}", rnd.randrange(3), i, rnd.choice([19.6, 0.1, -3.3, 1e-7])) for i in range(700)]
    df = spark.createDataFrame(data, "k string, p int, o int, x double").repartition(5)
    keys = df.groupBy("k").agg(F.count("*").alias("_fn"))
    with_rows = ordered_fold_sum(df, ["k"], F.col("x"), ["p", "o"], seed=1200.0, counts=keys)
    plain = ordered_fold_sum(df, ["k"], F.col("x"), ["p", "o"], seed=1200.0)
    assert sorted(map(tuple, with_rows.collect())) == sorted(map(tuple, plain.collect()))
