"""The bounds that spare comparisons of lines must not lose a similar pair."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from podium.llm.line_dedup import across, shingle_sets, similar, with_parity


def runs(line):
    return {line[i : i + 4] for i in range(max(1, len(line) - 3))}


def test_bounds_keep_every_similar_pair_of_a_band(spark):
    rng = random.Random(5)
    lines = ["a", "ab", "abcd", "\U0001f600bcde", "\u4f60\u597d\u4e16\u754c\u4f60\u597d"]
    for length in (12, 60, 300, 1500):
        base = [rng.choice("abcdefgh ") for _ in range(length)]
        for changes in (0, 1, 2, length // 60, length // 30, length // 10):
            own = base[:]
            for place in rng.sample(range(length), changes):
                own[place] = rng.choice("xyz")
            lines.append("".join(own))
    lines = sorted(set(lines))
    expected = set()
    for a, b in combinations(range(len(lines)), 2):
        x, y = runs(lines[a]), runs(lines[b])
        if len(x & y) >= 0.8 * len(x | y):
            expected.add((a, b))

    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    sets = shingle_sets(table.select("id"), table)
    members = table.select(F.lit(1).alias("band"), F.lit(3).alias("blocks"), "id", F.col("id").alias("component"))
    pairs = across(members, with_parity(sets), 0.8)
    assert {tuple(row) for row in similar(pairs, sets, 0.8).collect()} == expected
    assert len(expected) < pairs.count() + 1 < len(lines) * (len(lines) - 1) // 2


def test_tables_of_lines_are_not_gathered_for_a_broadcast(spark):
    lines = spark.createDataFrame([(1, "abcdefgh"), (2, "abcdefgh!")], "id long, line string")
    pairs = similar(spark.createDataFrame([(1, 2)], "a long, b long"), lines, 0.8)
    assert pairs.count() == 1
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
