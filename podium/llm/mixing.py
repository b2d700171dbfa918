"""Draw a mix of documents in which each source has a set share of the words.

Everything is expressed in DataFrame functions. Each source gets a target
number of words. A document's expected number of copies follows from its
source's target and its own appeal: whole copies are certain, and the rest is
the odds of one more. Pareto sampling settles these last copies: documents are
ranked by random odds divided by their inclusion odds, and the best ranks go
into the mix until the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import broadcast_if_small
from podium.operators.ranking import number_rows
from podium.session import checkpoint_dir

# Parts that ranks are cut into at each of two levels, before the last part is sorted.
PARTS = 4096
# A document this many times smaller than what is left to draw goes by rank; longer ones are drawn on their own first.
FINE = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): what each source gives to a mix of ``share`` times all words.

    Sources take the weights in turn, by code point order, null last. No
    source gives more than ``most`` times its size; what it would have given
    beyond that goes to the others by weight, until none is above.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(each, [F.col("source").asc_nulls_last()], name="number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    weighed = numbered.select("source", "source_size", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight"))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most))).checkpoint()
    wanted = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    by_weight, before = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(by_weight)
        given, left, count = weighed.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if not left or count == before:
            break
        before, by_weight = count, (wanted - (given or 0.0)) / left
    return weighed.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(by_weight)).alias("target"))


def first_parts(rows: DataFrame, part: Column, left: Column) -> DataFrame:
    """``rows`` (source, size, rank ...) with ``state``: are all rows up to their part within what is ``left`` (1), none (-1), or is it cut (0)?

    ``left`` becomes what is left before the row's part.
    """
    parts = rows.withColumn("part", part).groupBy("source", "part").agg(F.sum("size").alias("words"), F.min(left).alias("most"))
    so_far = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.select("source", "part", "words", (F.col("most") - so_far).alias("rest"))
    state = F.when(F.col("rest") <= 0, -1).when(F.col("words") <= F.col("rest"), 1).otherwise(0)
    placed = broadcast_if_small(placed.select(F.col("source").alias("of"), F.col("part").alias("at"), "rest", state.alias("state")))
    joined = rows.join(placed, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("at")))
    return joined.drop("left", "of", "at").withColumnRenamed("rest", "left")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 42,
    appeal: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, taken): how many words of each document go into the mix, repeats counted.

    ``weights``, ``share`` and ``most`` set the sources' targets, as in
    ``source_targets``. ``appeal`` is a positive number for each document;
    of documents of one source, one with twice the appeal is expected twice as
    often. Documents are taken whole, ``most`` times at the most, and each
    source's words come near its target.

    Words are runs without white space; a null or empty text has none and adds
    nothing. A null source is one of its own. Rows that share an id and a text
    are drawn together. The same table and ``seed`` give the same mix; an
    empty table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    random = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)), 12).cast("double")
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        size.alias("size"),
        ((random + 0.5) / F.lit(float(1 << 52))).alias("u"),
        F.coalesce((F.lit(1.0) if appeal is None else appeal).cast("double"), F.lit(1.0)).alias("appeal"),
    ).checkpoint()
    targets = source_targets(sizes, weights, share, most)
    mean = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("appeal")) / F.sum("size")).alias("mean"))
    targets = broadcast_if_small(targets.join(mean.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same"))).drop("same").withColumnRenamed("source", "of"))
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    copies = F.coalesce(F.least(F.lit(float(most)), F.col("target") / F.col("source_size") * F.col("appeal") / F.col("mean")), F.lit(0.0))
    known = known.withColumn("copies", copies).withColumn("certain", F.floor("copies")).withColumn("odds", F.col("copies") - F.col("certain"))
    # Random odds divided by inclusion odds; below 1, a draw of the document alone would take it.
    pareto = F.col("u") / (1 - F.col("u")) * (1 - F.col("odds")) / F.col("odds")
    rank = F.when(F.col("odds") > 0, pareto / (1 + pareto)).otherwise(F.lit(1.0))
    drawn = known.select("id", "source", "size", "source_size", "target", "certain", rank.alias("rank")).checkpoint()

    per_source = drawn.groupBy("source").agg((F.min("target") - F.sum(F.col("certain") * F.col("size"))).alias("open"))
    open_words = broadcast_if_small(per_source.withColumnRenamed("source", "of"))
    rows = drawn.join(open_words, F.col("source").eqNullSafe(F.col("of"))).drop("of").where((F.col("certain") < most) & (F.col("size") > 0))
    long = F.col("size") * FINE > F.col("open")
    alone = rows.where(long & (F.col("rank") < 0.5)).select("id", "source", "rank", "size")
    taken = broadcast_if_small(alone.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("gone")))
    fine = rows.where(~long).join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
    fine = fine.select("id", "source", "rank", "size", (F.col("open") - F.coalesce("gone", F.lit(0))).alias("left"))
    # Ranks are cut into parts, and the part in which a source's target is reached is cut again, so that only a few rows are sorted.
    coarse = first_parts(fine, F.floor(F.col("rank") * PARTS), F.col("left")).checkpoint()
    finer = first_parts(coarse.where("state = 0").drop("state"), F.floor(F.col("rank") * PARTS * PARTS), F.col("left")).checkpoint()
    in_order = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    last = finer.where("state = 0").withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    last = last.where(F.col("left") - F.col("before") >= F.col("size") / 2)
    more = [part.select("id", "source", "rank") for part in (alone, coarse.where("state = 1"), finer.where("state = 1"), last)]
    extra = more[0].union(more[1]).union(more[2]).union(more[3]).distinct().toDF("x_id", "x_source", "x_rank")
    same = F.col("id").eqNullSafe(F.col("x_id")) & F.col("source").eqNullSafe(F.col("x_source")) & (F.col("rank") == F.col("x_rank"))
    copies = F.col("certain") + F.when(F.col("x_rank").isNotNull(), 1).otherwise(0)
    return drawn.join(extra, same, "left").select(
        F.col("id").alias(id_col), "size", "source_size", F.col("target").cast("double").alias("target"), (copies * F.col("size")).cast("long").alias("taken")
    )
