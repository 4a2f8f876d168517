"""Consecutive numbering in a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.session import checkpoint_root


def dense_index(df: DataFrame, order: list[str | Column], name: str = "index",
                start: int | Column = 0) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` (which must be a total order).

    Rows are range-partitioned and sorted, the partition contents are fixed
    with a reliable checkpoint, each partition's size is counted (one row
    per partition reaches the driver side), and the running offsets are
    broadcast back.  No step gathers the rows into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ordered.join(F.broadcast(offsets), "_pid")
                   .withColumn(name, (start_col + F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
                   .drop("_pid", "_mid", "_first", "_off"))
