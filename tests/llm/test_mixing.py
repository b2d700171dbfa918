"""Mixes of sources: targets against a plain calculation, and how near the draws come."""

import random

import pytest
from pyspark.sql import functions as F

from podium.llm.mixing import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight; full sources pass on what they cannot give."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        free = [s for s in names if s not in full]
        given = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if given[s] > most * sizes[s]}
        if not above:
            return full | given
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    names = ["web"] * 6 + ["books", "Ärzte", "a", "b", None]
    rows = [(i, "w " * draw.choice([1, 10, 50, 100, 0]), draw.choice(names), "x") for i in range(6000)]
    rows += [(6000, None, "web", "x"), (6001, "w " * 20_000, "books", "x"), (6002, "only", "tiny", "x"), (None, "no id", "web", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_each_source_comes_near_its_target(docs):
    found = mix_sources(docs)
    rows = {(r.doc_id): r for r in found.collect()}
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(rows) == found.count() == docs.count()
    sizes, taken = {}, {}
    for i, r in rows.items():
        assert r["size"] == len((texts[i].text or "").split()) and (r.taken == 0 or r.taken % r["size"] == 0) and r.taken <= 2 * r["size"]
        sizes[texts[i].source] = sizes.get(texts[i].source, 0) + r["size"]
        taken[texts[i].source] = taken.get(texts[i].source, 0) + r.taken
    targets = plain_targets(sizes)
    for i, r in rows.items():
        source = texts[i].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 1), source
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()} == {i: r.taken for i, r in rows.items()}


def test_appeal_decides_how_often_documents_are_taken(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'one two' AS text", "'s' AS source")
    found = mix_sources(docs, share=0.5, appeal=F.when(F.col("doc_id") < 10_000, 3.0).otherwise(1.0))
    liked, rest = (found.where(c).agg(F.sum("taken") / F.sum("size")).first()[0] for c in ("doc_id < 10000", "doc_id >= 10000"))
    assert liked == pytest.approx(0.75, abs=0.03) and rest == pytest.approx(0.25, abs=0.03)


def test_an_empty_table_gives_an_empty_mix(docs):
    assert mix_sources(docs.limit(0)).count() == 0
