"""Per-key sums of doubles, in arrival order or in any order.

Floating-point addition is not associative: five deltas of 19.6 added one by
one to 1200.0 give 1297.9999999999995, while adding their sum gives 1298.0.
The ordered fold reproduces one-at-a-time accumulation exactly; the
unordered sum is a plain partial aggregate and may differ by one after
flooring.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import broadcast_if_small
from podium.operators.ranking import number_rows
from podium.session import checkpoint_dir


# Rows of a key that one task adds up; longer keys are split into spans of so many rows.
SPAN = 1 << 20


def fold_from(starts: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str], start: str, value: str, name: str = "total") -> DataFrame:
    """Each key's ``start`` from ``starts``, plus the ``value`` of its ``rows``, added one at a time in ``order``.

    Runs as a sort-based window: the start is a row before the key's others,
    and Spark's window sum updates its buffer row by row, which is exactly the
    sequential fold. Window buffers spill, so memory stays bounded. Keys
    without rows keep their start.
    """
    ks = [F.col(k) for k in keys]
    data = rows.select(*ks, *order, F.col(value).cast("double").alias("_x"), F.lit(False).alias("_seed"))
    seeds = starts.select(
        *ks,
        *[F.lit(None).cast(rows.schema[o].dataType).alias(o) for o in order],
        F.col(start).cast("double").alias("_x"),
        F.lit(True).alias("_seed"),
    )
    w = Window.partitionBy(*ks).orderBy(F.col("_seed").desc(), *order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return data.unionByName(seeds).withColumn(name, F.sum("_x").over(whole)).where(F.col("_seed")).select(*ks, F.col(name))


def ordered_fold_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[str],
    seed: float = 0.0,
    name: str = "total",
    counts: DataFrame | None = None,
    span: int | None = None,
) -> DataFrame:
    """``seed + v1 + v2 + ...`` per key, added one at a time in ``order`` (a total order within a key).

    Keys of up to ``span`` rows are folded by one task each (``fold_from``).
    Longer ones are split over many tasks with the same result, bit for bit
    (``split_fold_sum``). ``counts`` holds the keys and their number of rows
    (``_fn``), if these are at hand.
    """
    span = span or SPAN
    rows = df.select(*keys, *order, value.cast("double").alias("_v"))
    checkpoint_dir(df.sparkSession)
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_fn")).checkpoint()
    hot = counts.where(F.col("_fn") > span).select(*keys)
    starts = counts.select(*keys, F.lit(float(seed)).alias("_start"))
    if hot.isEmpty():
        return fold_from(starts, rows, keys, order, "_start", "_v", name)
    hot = broadcast_if_small(hot)
    short = fold_from(starts.join(hot, on=list(keys), how="left_anti"), rows.join(hot, on=list(keys), how="left_anti"), keys, order, "_start", "_v", name)
    return short.unionByName(split_fold_sum(rows.join(hot, on=list(keys), how="left_semi"), keys, order, seed, name, span))


def span_summaries(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What each span of rows adds to a running total, as long as the total keeps its binary exponent.

    ``spans`` has the keys, ``_span``, ``_at`` (order), ``_v`` and ``_start``,
    the span's rough starting total. A double of exponent ``e`` is a whole
    number of units ``2**(e - 52)``, and adding ``v`` adds the whole number of
    units next to ``v``. Only a ``v`` half-way between two of them depends on
    the total: the result is even. So it is known after the first such tie,
    and the first one depends on the start being even or odd.

    Columns: ``_scale`` (units in 1.0), ``_units`` (added in all, but for the
    first tie), ``_tied`` and ``_first`` (is there a tie, and the units up to
    it), ``_low`` and ``_high`` (bounds of the running sum of units).
    """
    by = [*keys, "_span"]
    scale = F.pow(F.lit(2.0), 52 - F.floor(F.log2(F.abs("_start"))))
    rows = spans.withColumn("_scale", scale).withColumn("_q", F.col("_v") * F.col("_scale"))
    # Beyond 2**53 units the exponent changes at once, which the bounds then tell.
    whole = F.floor(F.greatest(F.lit(-(2.0**54)), F.least(F.lit(2.0**54), F.col("_q"))))
    part = F.col("_q") - F.floor("_q")
    rows = rows.select(*by, "_at", "_scale", (part == 0.5).alias("_tie"), (whole + F.when(part > 0.5, 1).otherwise(0)).alias("_w"))
    far = F.abs("_w") >= 1 << 53
    so_far = Window.partitionBy(*by).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_sum", F.sum(F.when(far, 0).otherwise(F.col("_w"))).over(so_far)).withColumn("_far", far)
    rows = rows.withColumn("_part", F.sum(F.col("_tie").cast("long")).over(so_far) - F.col("_tie").cast("long"))
    # Parts end at ties. After a tie the total is even, so a part of odd units ends in a tie that goes up.
    parts = rows.groupBy(*by, "_part").agg(
        F.max("_scale").alias("_scale"), F.sum("_w").alias("_w"), F.max("_tie").alias("_tie"), F.max("_far").alias("_far"), F.min("_sum").alias("_min"), F.max("_sum").alias("_max")
    )
    up = F.when(F.col("_tie") & (F.col("_part") > 0), F.pmod("_w", F.lit(2))).otherwise(0)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("_up", up).withColumn("_ups", F.sum("_up").over(before))
    first = F.col("_part") == 0
    return parts.groupBy(*by).agg(
        F.when(F.max("_far"), F.lit(None)).otherwise(F.max("_scale")).alias("_scale"),
        F.sum(F.col("_w") + F.col("_up")).alias("_units"),
        F.coalesce(F.max(F.when(first, F.col("_tie"))), F.lit(False)).alias("_tied"),
        F.max(F.when(first, F.col("_w"))).alias("_first"),
        F.min(F.col("_min") + F.col("_ups") - F.col("_up")).alias("_low"),
        (F.max(F.col("_max") + F.col("_ups")) + 1).alias("_high"),
    )


def split_fold_sum(rows: DataFrame, keys: Sequence[str], order: Sequence[str], seed: float, name: str, span: int) -> DataFrame:
    """``seed`` plus the ``_v`` of each key's ``rows``, as if added one at a time in ``order``, with many tasks for each key.

    The rows are numbered and cut into spans of ``span`` rows. All spans are
    summed up at once (``span_summaries``), and a key's total then goes from
    span to span in one step each. Where it changes its exponent on the way,
    that span's rows are added one by one, for all keys together, before the
    total goes on. Keys whose totals keep doing so get longer and longer parts
    to add, so the number of such steps grows with the logarithm of their spans.
    """
    numbered = number_rows(rows, [F.col(o) for o in order], by=keys, name="_at")
    spans = numbered.select(*keys, "_at", "_v", F.floor((F.col("_at") - 1) / span).alias("_span")).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    rough = spans.groupBy(*keys, "_span").agg(F.sum("_v").alias("_s"))
    rough = rough.select(*keys, "_span", (F.lit(float(seed)) + F.coalesce(F.sum("_s").over(earlier), F.lit(0.0))).alias("_start"))
    steps = span_summaries(spans.join(broadcast_if_small(rough), on=[*keys, "_span"]), keys).checkpoint()
    fields = ["_span", "_scale", "_units", "_tied", "_first", "_low", "_high"]
    chains = steps.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_steps")).checkpoint()

    def onward(state: Column, step: Column) -> Column:
        """The total after one more span, if it has come so far and keeps its exponent."""
        at = state["total"] * step["_scale"]
        units = F.when(F.abs(at) < 2.0**53, at).cast("long")
        low, high = units + step["_low"], units + step["_high"]
        one_exponent = ((low > 1 << 52) & (high < 1 << 53)) | ((high < -(1 << 52)) & (low > -(1 << 53)))
        tie = F.when(step["_tied"], F.pmod(units + step["_first"], F.lit(2))).otherwise(0)
        after = (units + step["_units"] + tie).cast("double") / step["_scale"]
        go = (state["next"] == step["_span"]) & F.coalesce((F.abs(units) > 1 << 52) & one_exponent, F.lit(False))
        return F.when(go, F.struct(after.alias("total"), (state["next"] + 1).alias("next"))).otherwise(state)

    now = chains.select(*keys, F.struct(F.lit(float(seed)).alias("total"), F.lit(0).cast("long").alias("next")).alias("_state"))
    turn = 0
    while True:
        went = chains.join(now, on=list(keys)).select(*keys, F.size("_steps").alias("_n"), F.aggregate("_steps", F.col("_state"), onward).alias("_state")).checkpoint()
        stuck = went.where(F.col("_state.next") < F.col("_n"))
        if stuck.isEmpty():
            return went.select(*keys, F.col("_state.total").alias(name))
        reach = F.least(F.col("_n").cast("long"), F.col("_state.next") + (1 << turn // 4))
        open_keys = broadcast_if_small(stuck.select(*keys, F.col("_state.total").alias("_from"), F.col("_state.next").alias("_next"), reach.alias("_reach")))
        again = spans.join(open_keys, on=list(keys)).where((F.col("_span") >= F.col("_next")) & (F.col("_span") < F.col("_reach")))
        added = fold_from(open_keys, again, keys, ["_at"], "_from", "_v", "_total").join(open_keys, on=list(keys))
        moved = added.select(*keys, F.struct(F.col("_total").alias("total"), F.col("_reach").alias("next")).alias("_state"))
        now = moved.unionByName(went.where(F.col("_state.next") >= F.col("_n")).select(*keys, "_state"))
        turn += 1


def unordered_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    seed: float = 0.0,
    name: str = "total",
) -> DataFrame:
    """``seed + sum(values)`` per key with map-side partial aggregation.

    Any addition order; hot keys are combined in every task before the
    shuffle, so no task sees more than one partial per key and map task.
    """
    return df.groupBy(*keys).agg((F.lit(float(seed)) + F.sum(value.cast("double"))).alias(name))


def running_sum(
    df: DataFrame, keys: Sequence[str], value: str, order: str, seed: float = 0.0, name: str = "total", span: int = 1 << 20
) -> DataFrame:
    """``df`` with the sum of each row's ``value`` and all earlier ones of its key, starting from ``seed``.

    ``order`` is a column of unique integers. A key's rows are split into
    spans of ``span`` order values: each span is summed on its own and starts
    from the total of the spans before it. A task therefore gets at most
    ``span`` rows of a key, however many the key has; results may differ from
    one-at-a-time addition by rounding.
    """
    spans = df.withColumn("_span", F.floor(F.col(order) / span))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spans.groupBy(*keys, "_span")
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, "_span", (F.lit(float(seed)) + F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0))).alias("_start"))
    )
    so_far = Window.partitionBy(*keys, "_span").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = spans.withColumn("_within", F.sum(value).over(so_far)).join(starts, on=[*keys, "_span"])
    return summed.select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))


# Unit round-off of a double (round to nearest).
_U = 2.0**-53


def fold_stats(value: Column) -> list[Column]:
    """Partial aggregates that bound a one-at-a-time sum: the sum in any
    order, the sum of magnitudes and the count."""
    x = value.cast("double")
    return [F.sum(x).alias("_fs"), F.sum(F.abs(x)).alias("_fa"), F.count(x).alias("_fn")]


def floored_fold_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[str],
    seed: float = 0.0,
    name: str = "value",
    stats: DataFrame | None = None,
) -> DataFrame:
    """``floor(seed + v1 + v2 + ...)`` per key with the values added one at a
    time in ``order`` - exact, but without ordering most keys.

    A sum in any order differs from the one-at-a-time sum by at most
    ``E = 4 (n + 1) u (|seed| + sum |v|) + 4 u |seed + sum|`` (``u`` the unit
    round-off; every addition errs by at most ``u`` times its operands'
    magnitude, and the factor 4 covers both sums and the bound's own
    rounding). When ``seed + sum - E`` and ``seed + sum + E`` floor to the
    same integer, that integer is the answer; the partial aggregate gives it
    with map-side combining. Only keys whose floor is still open - values
    summing to within ``E`` of an integer, or keys so long that ``E``
    exceeds 1 - are folded in order by ``ordered_fold_sum``, after a semi-join
    with the (counted, usually broadcast) set of those keys.

    ``stats`` may hold ``fold_stats`` per key already (to share one
    aggregation with other per-key sums).
    """
    if stats is None:
        stats = df.groupBy(*keys).agg(*fold_stats(value))
    # one row per key, read by both branches: computed once, and for this query only
    checkpoint_dir(df.sparkSession)
    stats = stats.checkpoint()
    total = F.lit(float(seed)) + F.col("_fs")
    bound = F.lit(4 * _U) * (
        (F.col("_fn").cast("double") + F.lit(1.0)) * (F.lit(abs(float(seed))) + F.col("_fa")) + F.abs(total)
    )
    low, high = F.floor(total - bound), F.floor(total + bound)
    settled = stats.where(low == high).select(*keys, low.cast("long").alias(name))
    open_keys = broadcast_if_small(stats.where(low != high).select(*keys, "_fn"))
    ordered = ordered_fold_sum(
        df.join(open_keys, on=list(keys), how="left_semi"), keys, value, order, seed, "_t", counts=open_keys
    )
    return settled.unionByName(ordered.select(*keys, F.floor("_t").cast("long").alias(name)))
