"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm.storage import discard, materialize


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node reachable by the links a[i] - b[i]."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, component).

    ``links`` has two bigint columns, a and b, in any order and with repeats.
    Nodes without links are absent.  Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node it knows; the
    number of links never grows, no node's neighbours are gathered in one
    place, and stars, the final form, are reached after a few rounds.
    """
    lo, hi = F.least("a", "b"), F.greatest("a", "b")
    links = links.filter("a != b").select(hi.alias("a"), lo.alias("b")).distinct()
    links = written = materialize(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # larger neighbours point at the smallest node around
        links = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        # so do the smaller neighbours and the node itself
        near = links.join(low, "a")
        links = (near.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(links, "links")
        discard(written)
        written = links
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(roots)
