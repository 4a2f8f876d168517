"""Statement timing reports: the slowest statements, and what tuning did for each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.plans.delivery import wall_clock
from tabulary.sources.tables import read_table


def slowest_statements(log: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` statements by total run time, in milliseconds.

    Texts that differ in case, white space or a closing semicolon only are one
    statement, shown in its smallest spelling.  Failed calls, which have no
    run time, count as calls.
    """
    text = F.regexp_replace(F.trim(F.regexp_replace(F.lower("query"), r"\s+", " ")), r"[ ;]+$", "")
    per = log.groupBy(text.alias("_text")).agg(
        F.min("query").alias("query"), F.count("*").alias("calls"), F.sum("duration_us").alias("_total"),
        F.count("duration_us").alias("_timed"), F.max("duration_us").alias("_max"), F.sum("rows").alias("rows"))
    return (per.orderBy(F.desc_nulls_last("_total"), "_text").limit(k)
               .select("query", "calls", (F.col("_total") / 1000).alias("total_time"),
                       F.try_divide(F.col("_total") / 1000, "_timed").alias("avg_time"),
                       (F.col("_max") / 1000).alias("max_time"), "rows"))


def statement_tuning_effect(log: DataFrame, tuned_at: dt.datetime | str = "2021-08-15 00:00:00") -> DataFrame:
    """Calls and mean run time of every statement before and from ``tuned_at`` on.

    Spellings of one statement count together; failed calls, which have no run
    time, do not count.  A speedup above 1 means that it became faster.
    """
    text = F.regexp_replace(F.regexp_replace(F.lower("query"), r"(?U)\s+", " "), "^ +|[ ;]+$", "")
    before = F.col("started_at") < wall_clock(tuned_at)
    spans = {"before": F.when(before, F.col("duration_us")), "after": F.when(~before, F.col("duration_us"))}
    per = log.filter(F.col("duration_us").isNotNull()).groupBy(text.alias("statement")).agg(
        *[F.count(c).alias(f"calls_{k}") for k, c in spans.items()],
        *[(F.sum(c) / F.count_if(c.isNotNull()) / 1000).alias(f"mean_{k}_ms") for k, c in spans.items()])
    return per.withColumn("speedup", F.try_divide("mean_before_ms", "mean_after_ms"))


def slowest_statements_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return slowest_statements(read_table(spark, root, "statement_log"), k)


def statement_tuning_effect_job(spark: SparkSession, root: str,
                                tuned_at: dt.datetime | str = "2021-08-15 00:00:00") -> DataFrame:
    return statement_tuning_effect(read_table(spark, root, "statement_log"), tuned_at)
