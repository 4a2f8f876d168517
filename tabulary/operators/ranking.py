"""Top-k per group and tied-extreme selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (a total order).

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so only ``k`` rows per group and map task move.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return out.withColumnRenamed("_rn", rank_col) if rank_col else out.drop("_rn")


def rows_at_extremes(df: DataFrame, value_col: str, maximum: bool = True,
                     minimum: bool = False) -> DataFrame:
    """Rows whose ``value_col`` equals the overall maximum and/or minimum, ties kept.

    The extremes come from a one-row aggregate, so the cross join is
    against exactly one row.
    """
    ext = df.agg(F.max(value_col).alias("_max"), F.min(value_col).alias("_min"))
    cond = F.lit(False)
    if maximum:
        cond = cond | (F.col(value_col) == F.col("_max"))
    if minimum:
        cond = cond | (F.col(value_col) == F.col("_min"))
    return df.crossJoin(F.broadcast(ext)).filter(cond).drop("_max", "_min")
