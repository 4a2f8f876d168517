"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions, shifted and cut into
steps; vectors with the same steps for all directions of a table share a
bucket.  Only vectors that share a bucket in some table are compared, by exact
cosine in double precision.

The number of directions grows with the logarithm of the number of vectors, so
that unrelated vectors rarely meet, and the number of tables follows from it so
that a pair right at the threshold is found with the probability ``RECALL``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.components import connected_components, smallest_reachable
from tabulary.llm.groups import in_blocks, runs
from tabulary.llm.storage import materialize

STEP = 2.0
RECALL = 0.97
#: Unrelated vectors expected in a vector's bucket.
STRANGERS = 8
#: Vectors of a bucket compared at once; larger buckets are split into blocks.
BLOCK = 1024


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that two vectors at this distance fall into the same step."""
    r = step / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def table_sizes(n: int, cosine: float) -> tuple[int, int]:
    """Directions per table and number of tables for ``n`` vectors."""
    directions = max(4, ceil(log(max(n / STRANGERS, 1)) / -log(same_step(sqrt(2)))))
    met = same_step(sqrt(2 - 2 * cosine)) ** directions
    return directions, ceil(log(1 - RECALL) / log(1 - met))


class Buckets:
    """Bucket numbers of vectors in every table; each size of vector has its own directions."""

    def __init__(self, directions: int, tables: int):
        self.shape = (tables, directions)
        self.size = -1

    def draw(self, size: int) -> None:
        """Make the directions for vectors of this size, the same on every worker."""
        tables, directions = self.shape
        rng = np.random.default_rng(20240229)
        self.ways = rng.standard_normal((size, directions * tables))
        self.shifts = rng.uniform(0, STEP, directions * tables)
        self.mixers = rng.integers(1, 2 ** 62, directions, dtype=np.int64) * 2 + 1
        self.size = size

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != self.size:
            self.draw(vectors.shape[1])
        steps = np.floor((vectors @ self.ways + self.shifts) / STEP).astype(np.int64)
        return (steps.reshape(len(vectors), *self.shape) * self.mixers).sum(axis=2)

    def of_all(self, column: pa.Array) -> np.ndarray:
        """Bucket numbers of vectors of any sizes."""
        sizes = column.value_lengths().to_numpy()
        out = np.empty((len(column), self.shape[0]), np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            out[at] = self(unit_vectors(column.take(pa.array(at))))
        return out


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compare(batches: Iterator[pa.RecordBatch], buckets: Buckets, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows (sorted by ``place``), linear in the rows.

    Gives (node, other, n): ``other`` connects the node with the smallest one
    it reaches within the group, ``n`` counts the vectors linked with it that it
    meets in no earlier table.
    """
    for group in runs(batches, "place"):
        if len(group) < 2:
            continue
        vectors = unit_vectors(group["vector"].combine_chunks())
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
        half = group["half"].to_numpy()
        crossing = (half[a] != half[b]) | (half[a] < 0)
        a, b = a[crossing], b[crossing]
        if not len(a):
            continue
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        table = group["table"][0].as_py()
        numbers = buckets(vectors)[:, :table]
        new = np.ones(len(a), bool)
        for t in range(table):
            new &= numbers[a, t] != numbers[b, t]
        found = (np.bincount(a[new], copies[b[new]], len(node)) + np.bincount(b[new], copies[a[new]], len(node)))
        order = np.argsort(node)
        rank = np.empty(len(node), np.int64)
        rank[order] = np.arange(len(node))
        low = node[order][smallest_reachable(rank[a], rank[b], len(node))[rank]]
        some = np.union1d(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(low[some]),
                                          pa.array(found[some].astype(np.int64))], names=["node", "other", "n"])


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.9) -> DataFrame:
    """Links and component of every vector.

    One row per row of ``vectors``: ``id_col``, n_links (other vectors at
    ``cosine`` or above), component_id (smallest id reachable by links, itself
    included) and kept (whether that is its own id).  Equal vectors are
    compared once and counted each.  Vectors of different sizes never link, nor
    does one that is null, empty, zero or holds null or non-finite components.
    """
    spark = vectors.sparkSession
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("v", lambda x: x != 0)
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                              .withColumn("v", F.when(F.coalesce(usable, F.lit(False)), F.col("v"))), "vectors")
    distinct = materialize(rows.filter("v is not null").groupBy("v").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
                               .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    buckets = Buckets(*table_sizes(distinct.count(), cosine))

    number = F.arrow_udf(lambda v: pa.array(buckets.of_all(v).tolist(), pa.list_(pa.int64())), "array<bigint>")
    placed = distinct.select("node", F.size("v").alias("size"), F.posexplode(number("v")).alias("table", "bucket"))
    placed = materialize(placed, "buckets")
    met = in_blocks(placed, ["size", "table", "bucket"], "node", BLOCK)
    together = (met.join(distinct.select("node", "copies", F.col("v").alias("vector")), "node")
                   .repartition("place").sortWithinPartitions("place"))
    found = materialize(together.mapInArrow(lambda batches: compare(batches, buckets, cosine),
                                            "node bigint, other bigint, n bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(links, "node", "left").join(component, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(named, "v", "left")
                .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        F.coalesce("component_id", "id").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def near_duplicate_vectors_job(spark: SparkSession, root: str, cosine: float = 0.9) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=cosine)
