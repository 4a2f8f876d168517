"""Rows that belong together, read from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Each run of rows with equal values in a bigint column, across batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        key = batch.column(column).to_numpy()
        if not len(key):
            continue
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if rest and key[start] != last:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
            last = key[start]
    if rest:
        yield pa.Table.from_batches(rest)


def in_blocks(rows: DataFrame, group: list[str], row: str, size: int) -> DataFrame:
    """Split groups for pairwise work so that no part holds more than about twice ``size`` rows.

    Every pair of rows of a group meets in exactly one part.  Rows of a group
    fall into blocks, and each pair of blocks is a part: a row is repeated once
    per block of its group.  Adds ``place``, the part, and ``half``, which tells
    the two blocks of a part apart and is -1 in a part of one block.  Groups of
    one row are dropped.
    """
    counts = rows.groupBy(*group).agg(F.count("*").alias("_n")).filter("_n > 1") \
                 .select(*group, F.ceil(F.col("_n") / size).cast("int").alias("_blocks"))
    own, other = F.col("_own"), F.col("_other")
    half: Column = F.when(own == other, -1).otherwise((own > other).cast("int"))
    return (rows.join(counts, group).withColumn("_own", F.pmod(F.xxhash64(row), "_blocks").cast("int"))
                .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                .withColumn("place", F.xxhash64(*group, F.least(own, other), F.greatest(own, other)))
                .withColumn("half", half).drop("_blocks", "_own", "_other"))
