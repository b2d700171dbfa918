"""Connected components of links between rows, with DataFrame joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component's name is its smallest node.

    Links are two columns of one orderable type. Each round points every
    neighbour at the smallest node it can see, first the larger neighbours and
    then the smaller ones, so that a component turns into a star after a
    number of rounds that grows with the logarithm of its width. Each round is
    checkpointed: a lost executor repeats one round, not all.

    Links with a null end and links from a node to itself are left out, as are
    nodes without any other link.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least(a, b).alias("v"), F.greatest(a, b).alias("u")
    # u > v in every link
    now = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.selectExpr("u AS node", "v AS component").union(now.selectExpr("v AS node", "v AS component").distinct())
        before = state
        both = now.union(now.select(F.col("v"), F.col("u")))
        # The small table of minima is checkpointed, so that Spark can split the join of a node with very many links.
        # It grows with the links, so it is never gathered in the driver for a broadcast.
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        larger = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.where("m < u").select("u", F.col("m").alias("v"))
        )
        larger = larger.where("u > v").distinct().checkpoint()
        least = larger.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        smaller = larger.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))
        )
        now = smaller.distinct().checkpoint()
