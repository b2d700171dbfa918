"""Column expressions against their plain-Python definitions on generated
strings (hypothesis draws the samples; Spark evaluates them in one job)."""

from __future__ import annotations

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions.messages import decode_message
from podium.operators.folds import floored_fold_sum
from podium.functions.numbers import parse_long
from podium.functions.strings import tokenize

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0 　"
TEXT = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab EOF-09é\"\\")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_tokenize_is_python_strip_then_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(tokenize(F.col("line")).alias("t")).collect()]
    assert got == [s.strip().split(" ") for s in lines]


def _python_decode(text: str):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return value
    return None


TOKENS = st.lists(st.text(max_size=6), max_size=5)
JSONISH = st.one_of(
    TOKENS.map(json.dumps),
    TOKENS.map(lambda t: json.dumps(t, ensure_ascii=False)),
    TOKENS.map(lambda t: " " + json.dumps(t, separators=(",", ":")) + "\n"),
    st.text(alphabet=st.sampled_from(list('[]",\\ u0aE1{}:n')), max_size=10),
    st.lists(st.one_of(st.integers(), st.none(), st.text(max_size=3)), max_size=3).map(json.dumps),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(JSONISH, min_size=1, max_size=60))
def test_decoding_matches_json_loads_for_string_arrays(spark, values):
    # surrogate halves cannot be encoded to UTF-8 bytes, so they are left out
    values = [v for v in values if not re.search(r"[\ud800-\udfff]", v)]
    if not values:
        return
    df = spark.createDataFrame([(bytearray(v.encode("utf-8")),) for v in values], "value binary")
    got = [r.t for r in df.select(decode_message(F.col("value")).alias("t")).collect()]
    assert got == [_python_decode(v) for v in values]


def _python_long(text: str):
    if re.fullmatch(r"-?[0-9]+", text) is None:
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


NUMBERS = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.text(alphabet=st.sampled_from(list("-+0123456789 .e١")), max_size=22),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=80))
def test_integers_are_minus_and_ascii_digits_within_64_bits(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_long(F.col("t")).alias("n")).collect()]
    assert got == [_python_long(t) for t in texts]


VALUES = st.one_of(
    st.sampled_from([19.6, 0.1, 0.2, 0.7, 9.6, 1.92, -2.88, 0.5, 1.0, 100.0]),
    st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), VALUES), min_size=1, max_size=150), st.sampled_from([0.0, 1200.0]))
def test_floored_fold_equals_the_sequential_floor(spark, rows, seed):
    data = [(f"k{k}", i, x) for i, (k, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o int, x double").repartition(3)
    got = {r.k: r.value for r in floored_fold_sum(df, ["k"], F.col("x"), ["o"], seed=seed).collect()}
    expected = {}
    for k, _, x in data:
        expected[k] = expected.get(k, seed) + x
    assert got == {k: math.floor(v) for k, v in expected.items()}
