"""Validity intervals: the value valid on a day, and overlapping intervals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulary.session import checkpoint_root


def valid_on(day: F.Column, begin: F.Column, end: F.Column) -> F.Column:
    """``begin <= day <= end``, a NULL end meaning still valid."""
    return (begin <= day) & (end.isNull() | (end >= day))


def value_on_day(keys: DataFrame, key_col: str, day_col: str, versions: DataFrame,
                 version_key: str, value_col: str, begin_col: str, end_col: str) -> DataFrame:
    """For each distinct ``(key, day)`` in ``keys``, the value of the version valid
    that day with the latest begin (ties: the highest value); absent if none.

    Only distinct (key, day) pairs meet the version table, so a key ordered
    many times a day is looked up once; callers join the result back.
    """
    pairs = keys.select(key_col, day_col).distinct()
    v = versions.select(F.col(version_key).alias(key_col), F.col(value_col).alias("_value"),
                        F.col(begin_col).alias("_begin"), F.col(end_col).alias("_end"))
    cand = pairs.join(v, key_col).filter(valid_on(F.col(day_col), F.col("_begin"), F.col("_end")))
    best = cand.groupBy(key_col, day_col).agg(F.max(F.struct("_begin", "_value")).alias("_b"))
    return best.select(key_col, day_col, F.col("_b._value").alias(value_col))


def interval_overlaps(df: DataFrame, key: str, begin: str, end: str, tiebreak: list[str],
                      num_partitions: int | None = None) -> DataFrame:
    """Flag rows whose inclusive interval [begin, end] (NULL end: unbounded)
    shares a day with another row of the same ``key``.  Rows must be
    distinct and valid (end NULL or end >= begin); ``tiebreak`` columns
    complete the (begin, end) order.

    Sorted by (key, begin, end), a row overlaps an earlier one iff the
    running maximum end before it reaches its begin, and a later one iff
    the next begin is within its end.  Rows are range-partitioned on that
    order, so one key's rows may span many partitions (a hot key is split);
    the running values are computed per (partition, key) slice and carried
    across partitions through a per-(partition, key) summary that has at
    most one row per partition for any key.
    """
    checkpoint_root(df.sparkSession)
    end_key = F.coalesce(F.col(end), F.lit("9999-12-31").cast("date"))
    order = [key, begin, "_end", *tiebreak]
    ranged = df.withColumn("_end", end_key)
    ranged = (ranged.repartitionByRange(num_partitions, *order) if num_partitions
              else ranged.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    slice_ = Window.partitionBy("_pid", key).orderBy(begin, "_end", *tiebreak)
    local = ranged.select("*", F.max("_end").over(slice_.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
                          F.lead(begin).over(slice_).alias("_next_begin"))
    summary = ranged.groupBy("_pid", key).agg(F.max("_end").alias("_max_end"), F.min(begin).alias("_min_begin"))
    across = Window.partitionBy(key).orderBy("_pid")
    carried = summary.select(
        "_pid", key,
        F.max("_max_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_end"),
        F.min("_min_begin").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_begin"))
    j = local.join(carried, ["_pid", key])
    prev_end = F.greatest(F.col("_prev_end"), F.col("_carry_end"))
    next_begin = F.coalesce(F.col("_next_begin"), F.col("_carry_begin"))
    hit = F.coalesce(prev_end >= F.col(begin), F.lit(False)) | F.coalesce(next_begin <= F.col("_end"), F.lit(False))
    return j.withColumn("overlaps", hit).drop("_end", "_pid", "_prev_end", "_next_begin", "_carry_end", "_carry_begin")
