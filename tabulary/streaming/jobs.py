"""Streaming jobs.

* :func:`stream_log_work` - timesheet entries validated as they arrive
  (stream-static join with projects), routed to accepted and rejected sinks.
* :func:`stream_rate_history` - rate changes folded per employee onto the
  last stored rate.
* :func:`stream_order_current_status` - a table of the latest status per
  order; late rows still count.
* :func:`stream_late_deliveries` - orders not closed in time, from the order
  and status streams together.
* :func:`stream_user_logs_dedup` - exact de-duplication by log id into the
  quarter layout.
* :func:`stream_city_daily_revenue` - running order count and revenue per
  city and day, late orders included.

Every sink is either Spark's file sink (exactly-once through its own log)
or a ``foreachBatch`` write keyed by the batch id, so replaying a batch
after a failure rewrites the same folder instead of appending twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators.folds import fold_rate_changes
from tabulary.plans.delivery import STATUS_CANCELLED, STATUS_DELIVERED, current_order_status, quarter_label
from tabulary.plans.workforce import RATE_FLOOR, log_work
from tabulary.sources.sinks import job_dir
from tabulary.sources.state import StreamTable
from tabulary.sources.tables import SCHEMAS, read_table, table_path


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root`` with its declared schema.

    ``<root>/<name>.parquet`` may be a file or a folder whose files arrive over
    time.  A stream source takes a pattern for either, but not a file's path."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- timesheets

def stream_log_work(entries: DataFrame, projects: DataFrame, out: str,
                    as_of: dt.date | str = "2023-12-20") -> DataFrame:
    """Validate streamed entries; accepted go to ``out/logs``, rejected with
    the reason to ``out/rejected``.  Returns every checked entry."""
    checked = log_work(projects, entries, as_of)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(_batch_path(f"{out}/checked", batch_id))
        batch.filter(F.col("outcome") == "accepted").select(
            "employee_id", "project_id", "work_date", "work_hours", "required_review",
            F.lit(False).alias("is_paid")).write.mode("overwrite").parquet(_batch_path(f"{out}/logs", batch_id))
        batch.filter(F.col("outcome") != "accepted").select(
            "employee_id", "project_id", "work_date", "work_hours", F.col("outcome").alias("reason")) \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/rejected", batch_id))
        batch.unpersist()

    _drain(checked.writeStream.foreachBatch(route).option("checkpointLocation", f"{out}/_checkpoint")
                  .trigger(availableNow=True).start())
    return checked.sparkSession.read.parquet(f"{out}/checked").drop("batch_id")


# ---------------------------------------------------------------- rate history

HISTORY_SCHEMA = "seq bigint, employee_id string, rate int, from_date date"
_RATE_SCHEMA = "employee_id string, rate int, last_seq bigint"


def _latest_rates(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("rate", "last_seq"), "last_seq").alias("last")
    return rows.groupBy("employee_id").agg(last).select("employee_id", "last.rate", "last.last_seq")


def stream_rate_history(changes: DataFrame, employees: DataFrame, out: str,
                        as_of: dt.date | str = "2024-01-15", floor: int = RATE_FLOOR) -> DataFrame:
    """Fold streamed changes (seq, employee_id, rate_change), in seq order, onto
    each employee's last stored rate; write one history row per change that
    alters it.

    The last rate and sequence number of everyone changed so far are a table
    that each batch starts from.  A batch is sorted by Spark and read row by row,
    so an employee with very many changes needs no more memory than others.  A
    change arriving behind an applied one is written to the rejected rows
    instead (see :func:`rejected_rate_changes`)."""
    spark = changes.sparkSession
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    rates = StreamTable(spark, f"{out}/rates", _RATE_SCHEMA, _latest_rates)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = rates.read(before=batch_id)
        tagged = batch.join(known.select("employee_id", "last_seq"), "employee_id", "left")
        behind = F.col("seq") <= F.coalesce("last_seq", F.lit(-1))
        tagged.filter(behind).select("seq", "employee_id").write.mode("overwrite") \
              .parquet(_batch_path(f"{out}/rejected", batch_id))
        stored = known.withColumnRenamed("rate", "last_rate")
        start = employees.select(F.col("id").alias("employee_id"), "rate").join(stored, "employee_id", "left").select(
            "employee_id", F.when(F.col("last_seq").isNull(), F.col("rate")).otherwise(F.col("last_rate")).alias("rate"))
        steps = fold_rate_changes(start, tagged.filter(~behind), floor).persist()
        steps.filter("changed").select("seq", "employee_id", "rate", F.lit(day).alias("from_date")) \
             .write.mode("overwrite").parquet(_batch_path(f"{out}/history", batch_id))
        rates.update(steps.filter("is_last").select("employee_id", "rate", F.col("seq").alias("last_seq")), batch_id)
        steps.unpersist()

    _drain(changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
                  .trigger(availableNow=True).start())
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history").select("seq", "employee_id", "rate", "from_date")


def rejected_rate_changes(spark: SparkSession, out: str) -> DataFrame:
    """Changes set aside by :func:`stream_rate_history` for arriving out of order."""
    return spark.read.schema("seq bigint, employee_id string").parquet(f"{out}/rejected").select("seq", "employee_id")


# ---------------------------------------------------------------- orders

def current_status_table(spark: SparkSession, out: str) -> StreamTable:
    """The table of current statuses that :func:`stream_order_current_status` keeps under ``out``."""
    return StreamTable(spark, f"{out}/current", SCHEMAS["order_statuses"], current_order_status)


def stream_order_current_status(statuses: DataFrame, out: str) -> DataFrame:
    """Keep each order's latest status (ties kept) current as rows stream in.

    Each batch adds the latest statuses among its own rows; late rows change
    nothing that is newer.
    """
    table = current_status_table(statuses.sparkSession, out)
    _drain(statuses.writeStream.foreachBatch(lambda batch, batch_id: table.update(current_order_status(batch), batch_id))
                   .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return table.read()


_PROGRESS_SCHEMA = ("order_id bigint, city_id int, order_dt timestamp_ntz, delivered_dt timestamp_ntz, "
                    "closed_dt timestamp_ntz")


def _order_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.max("city_id").alias("city_id"), F.max("order_dt").alias("order_dt"),
        F.min("delivered_dt").alias("delivered_dt"), F.min("closed_dt").alias("closed_dt"))


def late_deliveries(spark: SparkSession, out: str, limit: dt.timedelta = dt.timedelta(minutes=90)) -> DataFrame:
    """Orders neither delivered nor cancelled within ``limit``, as of the rows that
    :func:`stream_late_deliveries` has taken in under ``out``."""
    orders = StreamTable(spark, f"{out}/orders", _PROGRESS_SCHEMA, _order_progress).read()
    in_time = F.coalesce(F.col("closed_dt") <= F.col("order_dt") + F.lit(limit), F.lit(False))
    return orders.filter(F.col("order_dt").isNotNull() & ~in_time).select(
        "order_id", "city_id", "order_dt", "delivered_dt")


def stream_late_deliveries(orders: DataFrame, statuses: DataFrame, out: str,
                           limit: dt.timedelta = dt.timedelta(minutes=90)) -> DataFrame:
    """Follow orders and statuses as they arrive, in any order; return the late orders.

    Both streams become one of partial rows per order: when it was placed, first
    delivered, and first delivered or cancelled.  Merging them gives the same
    result whichever came first, so no row is too late to count.
    """
    table = StreamTable(orders.sparkSession, f"{out}/orders", _PROGRESS_SCHEMA, _order_progress)
    closed = statuses.filter(F.col("status_id").isin(STATUS_DELIVERED, STATUS_CANCELLED)).select(
        "order_id", F.when(F.col("status_id") == STATUS_DELIVERED, F.col("status_dt")).alias("delivered_dt"),
        F.col("status_dt").alias("closed_dt"))
    rows = orders.select("order_id", "city_id", "order_dt").unionByName(closed, allowMissingColumns=True)
    _drain(rows.writeStream.foreachBatch(lambda batch, batch_id: table.update(_order_progress(batch), batch_id))
               .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return late_deliveries(orders.sparkSession, out, limit)


# ---------------------------------------------------------------- log ingestion

LOG_COLUMNS = ["log_id", "visitor_uuid", "user_id", "event", "datetime", "page"]


def stream_user_logs_dedup(logs: DataFrame, out: str) -> DataFrame:
    """Drop repeated deliveries by log id (state keeps every id seen, so a
    repeat is caught however late) and write rows partitioned by quarter."""
    unique = logs.dropDuplicates(["log_id"]).withColumn("quarter", quarter_label(F.col("datetime")))
    _drain(unique.writeStream.format("parquet").partitionBy("quarter").option("path", f"{out}/user_logs")
                 .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
                 .trigger(availableNow=True).start())
    return logs.sparkSession.read.parquet(f"{out}/user_logs").select(*LOG_COLUMNS)


# ---------------------------------------------------------------- revenue

def stream_city_daily_revenue(orders: DataFrame, out: str) -> DataFrame:
    """Running orders and revenue per (day, city); the aggregate state is
    checkpointed, and each batch replaces the totals table with the
    complete, updated result (small: days x cities)."""
    totals = orders.filter(F.col("city_id").isNotNull()) \
        .groupBy(F.to_date("order_dt").alias("order_date"), "city_id") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").cast("decimal(28,2)").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals")

    _drain(totals.writeStream.foreachBatch(publish).outputMode("complete")
                 .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return orders.sparkSession.read.parquet(f"{out}/totals")


# ---------------------------------------------------------------- jobs

def stream_log_work_job(spark: SparkSession, root: str, as_of: dt.date | str = "2023-12-20") -> DataFrame:
    out = job_dir(spark, "stream_log_work", f"{root}|{as_of}")
    return stream_log_work(read_stream(spark, root, "work_logs"), read_table(spark, root, "projects"), out, as_of)


def stream_order_current_status_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_order_current_status(read_stream(spark, root, "order_statuses"),
                                       job_dir(spark, "stream_order_current_status", root))


def stream_late_deliveries_job(spark: SparkSession, root: str, limit_minutes: int = 90) -> DataFrame:
    return stream_late_deliveries(read_stream(spark, root, "food_orders"), read_stream(spark, root, "order_statuses"),
                                  job_dir(spark, "stream_late_deliveries", root), dt.timedelta(minutes=limit_minutes))


def stream_user_logs_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_user_logs_dedup(read_stream(spark, root, "user_logs"), job_dir(spark, "stream_user_logs", root))


def stream_city_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_city_daily_revenue(read_stream(spark, root, "food_orders"),
                                     job_dir(spark, "stream_city_daily_revenue", root))
