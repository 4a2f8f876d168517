"""Connected groups in a graph of any size and chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, leader) for every node of ``links`` (columns a and b); connected nodes share a leader.

    In each round every node joins the node around it, itself included, that
    comes first in an order drawn anew for the round.  A constant share of the
    nodes is thereby absorbed, so a chain of n nodes takes about log n rounds and
    the links left shrink from round to round.  The leaders of the rounds are
    then followed back from the last one.
    """
    checkpoint_root(links.sparkSession)
    left = links.filter("a != b").select("a", "b")
    left = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while left.take(1):
        def draw(node: str, turn: int = len(rounds)) -> F.Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("draw"), F.col(node).alias("node"))

        first = F.least(draw("a"), F.min(draw("b")))
        joined = left.groupBy("a").agg(first.alias("first")).select("a", F.col("first.node").alias("leader")).checkpoint()
        rounds.append(joined.withColumnRenamed("a", "node"))
        ends = joined.select(F.col("a").alias("b"), F.col("leader").alias("leader_b"))
        left = (left.join(joined, "a").join(ends, "b").filter("leader != leader_b")
                    .select(F.col("leader").alias("a"), F.col("leader_b").alias("b")).distinct().checkpoint())
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("leader"))
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("leader"), F.col("leader").alias("last"))
        groups = rounds.pop().join(later, "leader", "left").select("node", F.coalesce("last", "leader").alias("leader"))
    return groups
