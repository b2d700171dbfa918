"""Scoring formulas as column expressions (JVM-side, whole-stage codegen).

Arithmetic keeps the grouping of the published formulas so that doubles
round exactly as they do in the original per-record computation.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.rules import MEDAL_POINTS, MEDALS, CompetitionWeights, RatingRule


def lookup(value: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Exact, case-sensitive label lookup; anything else (null too) is ``default``."""
    expr = None
    for label, weight in mapping.items():
        expr = F.when(value == label, F.lit(weight)) if expr is None else expr.when(value == label, F.lit(weight))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def medal_points(
    year: Column, medal: Column, table: Mapping[int, tuple[int, int, int]] = MEDAL_POINTS
) -> Column:
    """Points of one medal: the edition's (gold, silver, bronze) value, else 0."""
    expr = None
    for edition, points in table.items():
        for word, value in zip(MEDALS, points):
            cond = (year == F.lit(edition)) & (medal == F.lit(word))
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def medal_flag(medal: Column, word: str) -> Column:
    """1 when the medal is exactly ``word`` (no trimming), else 0."""
    return F.when(medal == F.lit(word), F.lit(1)).otherwise(F.lit(0))


def status_weight(status: Column, rule: CompetitionWeights = CompetitionWeights()) -> Column:
    return lookup(status, rule.status, rule.status_default).cast("int")


def difficulty_weight(difficulty: Column, rule: CompetitionWeights = CompetitionWeights()) -> Column:
    return lookup(difficulty, rule.difficulty, rule.difficulty_default).cast("int")


def speed_bonus(runtime: Column, time_taken: Column, rule: CompetitionWeights = CompetitionWeights()) -> Column:
    """max(1, (1 + 10000 / runtime) - 0.25 * time_taken) in double."""
    raw = (F.lit(1.0) + F.lit(rule.runtime_scale) / runtime.cast("double")) - F.lit(
        rule.time_weight
    ) * time_taken.cast("double")
    return F.greatest(F.lit(rule.floor_bonus), raw)


def submission_points(
    status: Column,
    difficulty: Column,
    runtime: Column,
    time_taken: Column,
    rule: CompetitionWeights = CompetitionWeights(),
) -> Column:
    """(status weight * difficulty weight) * speed bonus."""
    weights = status_weight(status, rule) * difficulty_weight(difficulty, rule)
    return weights.cast("double") * speed_bonus(runtime, time_taken, rule)


def rating_delta(status: Column, difficulty: Column, runtime: Column, rule: RatingRule = RatingRule()) -> Column:
    """k * (status score * difficulty score) + 10000 / runtime in double.

    There is no opponent or expected score, and failures still earn the
    runtime term.
    """
    s = lookup(status, rule.status, rule.status_default).cast("double")
    d = lookup(difficulty, rule.difficulty, rule.difficulty_default).cast("double")
    return F.lit(rule.k) * (s * d) + F.lit(rule.runtime_scale) / runtime.cast("double")
