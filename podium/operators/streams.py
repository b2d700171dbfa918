"""Record-stream operators in batch form: end-marker cut and topic routing."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.messages import token
from podium.operators.joins import broadcast_if_small
from podium.rules import END_MARKER, Routes


def is_end_marker(tokens: Column) -> Column:
    """Token 0 is exactly the end marker."""
    return F.coalesce(token(tokens, 0) == F.lit(END_MARKER), F.lit(False))


def cut_at_first_marker(
    df: DataFrame,
    is_marker: Column,
    by: Sequence[str],
    order: str,
    prefilter: Column | None = None,
) -> DataFrame:
    """Keep only rows before the first marker row of their stream.

    A stream is a group ``by`` (a topic partition, a log file), ordered by
    ``order``. The first marker per stream is a small partial aggregate; the
    rows are then kept where no marker exists or ``order`` is smaller. Later
    markers and everything after the first are dropped; other streams are
    untouched.

    ``prefilter`` is a cheap necessary condition for a marker, evaluated
    before ``is_marker`` so only candidate rows are fully decoded. The marker
    table (one row per stream) is written once, so a query that reads the kept
    rows several times searches for markers once; it is broadcast only when
    it is small enough (``broadcast_if_small``).
    """
    candidates = df.where(prefilter & is_marker) if prefilter is not None else df.where(is_marker)
    markers = broadcast_if_small(candidates.groupBy(*by).agg(F.min(order).alias("_cut")))
    kept = df.join(markers, on=list(by), how="left").where(
        F.col("_cut").isNull() | (F.col(order) < F.col("_cut"))
    )
    return kept.select(*df.columns)


def route_topics(tokens: Column, routes: Routes = Routes()) -> Column:
    """The topics a record is published to, by its kind (token 0, exact).

    Kinds without a route - end markers, blank lines, unknown or mis-cased
    kinds - go to every topic.
    """
    kind = token(tokens, 0)
    expr = None
    for k, topics in routes.by_kind().items():
        arr = F.array(*[F.lit(t) for t in topics])
        expr = F.when(kind == F.lit(k), arr) if expr is None else expr.when(kind == F.lit(k), arr)
    everything = F.array(*[F.lit(t) for t in routes.all()])
    return expr.otherwise(everything)


def route(df: DataFrame, tokens: str = "tokens", routes: Routes = Routes()) -> DataFrame:
    """One row per routed copy: every input row once per topic it goes to."""
    return df.withColumn("topic", F.explode(route_topics(F.col(tokens), routes)))
