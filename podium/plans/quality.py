"""Record checks: a verdict per log line and a quarantine for topic records.

Consumers skip records they cannot use; these plans say which ones and why,
so bad input is reported instead of crashing a consumer or vanishing.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.messages import token
from podium.functions.numbers import is_long, parse_long
from podium.operators.joins import broadcast_if_small
from podium.operators.streams import cut_at_first_marker, is_end_marker
from podium.plans.judge import TOPIC_STREAM, _marker_prefilter, decode_records, tokenized_log
from podium.rules import (
    COMPETITION,
    COMPETITIONS_TOPIC,
    MIN_TOKENS,
    PROBLEM,
    PROBLEMS_TOPIC,
    SOLUTION,
    USERS_TOPIC,
)

# Kinds each topic's consumer expects.
EXPECTED_KINDS: Mapping[str, tuple[str, ...]] = {
    PROBLEMS_TOPIC: (PROBLEM,),
    COMPETITIONS_TOPIC: (COMPETITION,),
    USERS_TOPIC: (PROBLEM, COMPETITION, SOLUTION),
}

# Number tokens per kind: (position, must be non-zero).
NUMBER_TOKENS: Mapping[str, tuple[tuple[int, bool], ...]] = {
    PROBLEM: ((8, True),),
    COMPETITION: ((9, True), (10, False)),
    SOLUTION: ((4, False),),
}


def _layout_reason(tokens: Column) -> Column:
    """First failing layout check for a known kind, else null."""
    kind = token(tokens, 0)
    short = None
    bad = None
    zero = None
    for k, minimum in MIN_TOKENS.items():
        is_k = kind == F.lit(k)
        cond_short = is_k & (F.size(tokens) < minimum)
        short = cond_short if short is None else short | cond_short
        for pos, nonzero in NUMBER_TOKENS[k]:
            cond_bad = is_k & ~is_long(token(tokens, pos))
            bad = cond_bad if bad is None else bad | cond_bad
            if nonzero:
                cond_zero = is_k & (parse_long(token(tokens, pos)) == 0)
                zero = cond_zero if zero is None else zero | cond_zero
    return (
        F.when(short, F.lit("short_record"))
        .when(bad, F.lit("bad_number"))
        .when(F.coalesce(zero, F.lit(False)), F.lit("zero_runtime"))
    )


def validate_submission_lines(log: DataFrame) -> DataFrame:
    """One verdict per log line: seq, kind, valid, reason.

    Per source file the first line whose token 0 is ``EOF`` gets ``eof`` and
    every later line ``after_eof``. Other lines get the first failing check:
    ``unknown_kind``, ``short_record``, ``bad_number`` or ``zero_runtime``;
    a line that passes has a null reason and is valid.
    """
    lines = tokenized_log(log)
    marker = is_end_marker(F.col("tokens"))
    cuts = broadcast_if_small(
        lines.where(F.col("line").contains("EOF") & marker).groupBy("source_file").agg(F.min("seq").alias("_cut"))
    )
    kind = token(F.col("tokens"), 0)
    known = kind.isin(list(MIN_TOKENS))
    reason = (
        F.when(F.col("seq") == F.col("_cut"), F.lit("eof"))
        .when(F.col("seq") > F.col("_cut"), F.lit("after_eof"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_kind"))
        .otherwise(_layout_reason(F.col("tokens")))
    )
    return (
        lines.join(cuts, on="source_file", how="left")
        .select("seq", kind.alias("kind"), reason.alias("reason"))
        .select("seq", "kind", F.col("reason").isNull().alias("valid"), "reason")
    )


def quarantine_reasons(records: DataFrame, expected: Mapping[str, Sequence[str]] = EXPECTED_KINDS) -> DataFrame:
    """Records before their partition's end marker, each with the first
    failing check (null when usable): ``undecodable``, ``unexpected_kind``,
    ``short_record``, ``bad_number``, ``zero_runtime``."""
    decoded = decode_records(records.select("topic", "partition", "offset", "value"))
    kept = cut_at_first_marker(
        decoded,
        is_end_marker(F.col("tokens")),
        by=TOPIC_STREAM,
        order="offset",
        prefilter=_marker_prefilter(F.col("value").cast("string")),
    )
    kind = token(F.col("tokens"), 0)
    expected_here = None
    for topic, kinds in expected.items():
        cond = (F.col("topic") == F.lit(topic)) & kind.isin(list(kinds))
        expected_here = cond if expected_here is None else expected_here | cond
    reason = (
        F.when(F.col("tokens").isNull(), F.lit("undecodable"))
        .when(~F.coalesce(expected_here, F.lit(False)), F.lit("unexpected_kind"))
        .otherwise(_layout_reason(F.col("tokens")))
    )
    return kept.select("topic", "partition", "offset", "value", reason.alias("reason"))


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """The failing records with their reason."""
    return quarantine_reasons(records).where(F.col("reason").isNotNull())


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records for the consumers, failing records with reasons)."""
    checked = quarantine_reasons(records)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean, checked.where(F.col("reason").isNotNull())


def strict_consumer_records(records: DataFrame, topic: str) -> DataFrame:
    """What a consumer of ``topic`` sees, failing the job on the first record
    it cannot use instead of skipping it (the message names the record and
    the reason). Use where malformed input must stop a run.

    The check is part of the projection that hands each value on, above the
    end-marker cut, so records after a marker are never checked.
    """
    checked = quarantine_reasons(records.where(F.col("topic") == F.lit(topic)))
    failure = F.raise_error(
        F.concat(
            F.lit("unusable record on "),
            F.col("topic"),
            F.lit(" partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    guarded = checked.select(
        "topic", "partition", "offset", F.when(F.col("reason").isNull(), F.col("value")).otherwise(failure).alias("value")
    )
    return decode_records(guarded)
