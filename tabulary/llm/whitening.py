"""Whitening of embeddings: centred, turned to their principal axes and scaled to variance 1.

Vectors are first rounded down to whole steps, so that sums over any number of
them are exact.  Centred rows are reduced block by block to a triangular
matrix with the same singular values and axes (QR), triangles to fewer triangles, and
the last one is solved on the driver; it is as large as a vector is long, squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.singular import right_singular_vectors
from tabulary.llm.storage import discard, materialize

#: Steps per unit, and what is added to the step number.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
#: Rows reduced at once, and triangles that make one.
BLOCK_ROWS = 4096
TRIANGLES = 32
#: Step numbers are held within this bound; sums of millions of such entries still fit.
LARGEST = 1 << 40


@dataclass
class Whitening:
    """What whitens vectors of one length."""

    n: int
    sums: np.ndarray        # per dimension, exact
    variance: float         # of all dimensions together
    values: np.ndarray      # variance along each component
    directions: np.ndarray  # one column per component

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance to the mean, times n squared: exact, null where it exceeds 64 bits."""
        size = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        return pa.array(((self.n * x - self.sums) ** 2).sum(axis=1), mask=size > 2.0 ** 62)


def complete(column: str) -> Column:
    """Whether a vector has only finite entries and at least one."""
    return F.coalesce((F.size(column) > 0) & F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
                      F.lit(False))


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and steps of the vectors of each length, in blocks."""
    length = vectors.value_lengths().to_numpy()
    for d in np.unique(length):
        rows = np.flatnonzero(length == d)
        for start in range(0, len(rows), BLOCK_ROWS):
            own = rows[start:start + BLOCK_ROWS]
            entries = vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, d)
            yield own, np.clip(np.floor(entries * STEPS), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum per dimension, for each length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_length(batch.column(0)):
                own = np.append(x.sum(axis=0), len(x))
                total[x.shape[1]] = total.get(x.shape[1], 0) + own
        for d, own in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d + 1, d)), pa.array(np.arange(d + 1)), pa.array(own)],
                                             names=["length", "place", "total"])

    rows = (vectors.mapInArrow(add, "length bigint, place bigint, total bigint").groupBy("length", "place")
                   .agg(F.sum("total").alias("total")).orderBy("length", "place").collect())
    out = {}
    for d in {r.length for r in rows}:
        own = np.array([r.total for r in rows if r.length == d])
        out[d] = int(own[-1]), own[:-1]
    return out


def _triangle(blocks: list[np.ndarray]) -> np.ndarray:
    """The triangular factor of blocks of rows that stand below each other."""
    r = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


_TRIANGLE = "length bigint, part bigint, r array<double>"


def _triangle_rows(found: dict[int, np.ndarray], part: int) -> Iterator[pa.RecordBatch]:
    for d, r in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([d]), pa.array([part], pa.int64()), pa.array([r.ravel()])],
                                         names=["length", "part", "r"])


def _reduced(vectors: DataFrame, plain: dict[int, Whitening]) -> dict[int, np.ndarray]:
    """One triangle for all centred vectors of each length."""
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_length(batch.column(0)):
                d = x.shape[1]
                found[d] = _triangle([*([found[d]] if d in found else []), plain[d].centred(x)])
        yield from _triangle_rows(found, TaskContext.get().partitionId())

    def join(group: pa.Table) -> pa.Table:
        d = group["length"][0].as_py()
        r = _triangle([x.values.to_numpy().reshape(d, d) for x in group["r"]])
        return pa.Table.from_batches(_triangle_rows({d: r}, group["part"][0].as_py()))

    triangles = materialize(vectors.mapInArrow(reduce_rows, _TRIANGLE), "triangles")
    while triangles.groupBy("length").count().filter("count > 1").first():
        fewer = triangles.withColumn("part", F.floor(F.col("part") / TRIANGLES)).groupBy("length", "part")
        before, triangles = triangles, materialize(fewer.applyInArrow(join, _TRIANGLE), "triangles")
        discard(before)
    out = {row.length: np.array(row.r).reshape(row.length, -1) for row in triangles.collect()}
    discard(triangles)
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn the whitening of complete vectors (a single column array<double>), for each length.

    Components along which vectors do not differ have no whitening and are left out.
    """
    plain = {d: Whitening(n, sums, 0.0, np.zeros(0), np.zeros((d, 0))) for d, (n, sums) in _sums(vectors).items()}
    out = {}
    for d, r in _reduced(vectors, plain).items():
        values, directions = right_singular_vectors(r, components)
        n = plain[d].n
        out[d] = Whitening(n, plain[d].sums, float((r ** 2).sum() / n), values / n, directions)
    return out


def identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at most, for each length."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_length(batch.column(0)):
                w = models[x.shape[1]](x)
                total[x.shape[1]] = total.get(x.shape[1], 0) + w.T @ w
        for d, products in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(products.size, d)), pa.array(np.arange(products.size)),
                                              pa.array(products.ravel())], names=["length", "place", "total"])

    rows = (vectors.mapInArrow(multiply, "length bigint, place bigint, total double").groupBy("length", "place")
                   .agg(F.sum("total").alias("total")).collect())
    out = dict.fromkeys(models, 0.0)
    for row in rows:
        model = models[row.length]
        i, j = divmod(row.place, len(model.values))
        out[row.length] = max(out[row.length], abs(row.total / model.n - (i == j)))
    return out


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates: one row per vector and component.

    Gives ``id_col``, component (from 1, by falling variance), n, deviation
    (see ``Whitening.deviations``), whitened, explained (share of the variance)
    and identity_error.  Vectors that are null or empty or hold null or
    non-finite entries are left out.  Vectors of different lengths have nothing
    in common and are whitened apart.  Repeated rows count each; other columns
    are ignored.  Without any variance there are no components and no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(complete("v"))
    models = fit(rows.select("v"), components)
    errors = identity_errors(rows.select("v"), models)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in by_length(batch.column(1)):
                model = models[x.shape[1]]
                k = len(model.values)
                each = pa.array(np.repeat(np.arange(len(own)), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                     pa.array(np.full(len(each), model.n)), model.deviations(x).take(each), pa.array(model(x).ravel()),
                     pa.array(np.tile(model.values / model.variance if k else model.values, len(own))),
                     pa.array(np.full(len(each), errors[x.shape[1]]))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(whiten, f"id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                   "explained double, identity_error double").withColumnRenamed("id", id_col)


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened coordinates of all embeddings."""
    return whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
