"""Streams read in several batches end where the batch jobs end, and a rerun
from the checkpoint adds nothing."""

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulary.plans import delivery, workforce
from tabulary.sources.sinks import published
from tabulary.sources.state import StreamTable
from tabulary.sources.tables import SCHEMAS, read_table
from tabulary.streaming import jobs
from tests.compare import same_rows


def split_table(spark, root, name, parts, order_col):
    """Write table ``name`` as ``parts`` files, in ``order_col`` order, one file per batch."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-", dir="/tmp")
    df = read_table(spark, root, name)
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order_col)).alias("_part"), *df.columns)
    for p in range(1, parts + 1):
        bounds.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}_part{p:02d}")
    return folder


def stream_of(spark, folder, name):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_log_work_stream_equals_batch(spark, sf001):
    src = split_table(spark, sf001, "work_logs", 4, "work_date")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    projects = read_table(spark, sf001, "projects")
    got = jobs.stream_log_work(stream_of(spark, src, "work_logs"), projects, out).collect()
    again = jobs.stream_log_work(stream_of(spark, src, "work_logs"), projects, out).collect()
    want = workforce.log_work(projects, read_table(spark, sf001, "work_logs"), "2023-12-20").collect()
    assert same_rows(got, want)[0] and same_rows(again, want)[0]
    assert spark.read.parquet(f"{out}/logs").count() + spark.read.parquet(f"{out}/rejected").count() == len(want)


def test_current_status_stream_handles_late_rows(spark, sf001):
    src = split_table(spark, sf001, "order_statuses", 5, "status_id")  # later statuses arrive first for some orders
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = jobs.stream_order_current_status(stream_of(spark, src, "order_statuses"), out).collect()
    want = delivery.current_order_status(read_table(spark, sf001, "order_statuses")).collect()
    assert same_rows(got, want)[0]


def test_user_logs_dedup_stream(spark, sf001):
    src = split_table(spark, sf001, "user_logs", 4, "log_id")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = jobs.stream_user_logs_dedup(stream_of(spark, src, "user_logs"), out).collect()
    again = jobs.stream_user_logs_dedup(stream_of(spark, src, "user_logs"), out).collect()
    want = read_table(spark, sf001, "user_logs").dropDuplicates(["log_id"]).collect()
    assert same_rows(got, want)[0] and len(again) == len(want)
    assert {r.quarter for r in spark.read.parquet(f"{out}/user_logs").select(
        F.col("quarter").cast("string")).distinct().collect()} == {"2021q2", "2021q3", "2021q4"}


def test_city_revenue_stream(spark, sf001):
    src = split_table(spark, sf001, "food_orders", 3, "order_id")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = jobs.stream_city_daily_revenue(stream_of(spark, src, "food_orders"), out).collect()
    orders = read_table(spark, sf001, "food_orders").filter("city_id is not null")
    want = orders.groupBy(F.to_date("order_dt").alias("order_date"), "city_id").agg(
        F.count(F.lit(1)), F.sum("final_cost")).collect()
    assert same_rows(got, want)[0]


def test_rate_history_stream_in_batches(spark):
    emp = spark.createDataFrame([("a", "A", 520), ("b", "B", 1000), ("c", "C", None)], "id string, name string, rate int")
    changes = [(0, "a", -10), (1, "b", 0), (2, "a", 10), (3, "zz", 5), (4, "c", 3), (5, "b", 10), (6, "a", 0)]
    src = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    for i in range(0, len(changes), 2):
        spark.createDataFrame(changes[i:i + 2], "seq bigint, employee_id string, rate_change int") \
            .coalesce(1).write.parquet(f"{src}/part{i:02d}")
    stream = (spark.readStream.schema("seq bigint, employee_id string, rate_change int")
              .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src))
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = sorted((r.seq, r.employee_id, r.rate) for r in jobs.stream_rate_history(stream, emp, out).collect())
    assert got == [(0, "a", 500), (2, "a", 550), (5, "b", 1100)]
    again = sorted((r.seq, r.employee_id, r.rate) for r in jobs.stream_rate_history(stream, emp, out).collect())
    assert again == got  # restarted from the checkpoint: nothing written twice


def test_rate_history_rejects_changes_behind_applied_ones(spark):
    emp = spark.createDataFrame([("a", "A", 1000)], "id string, name string, rate int")
    src = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    schema = "seq bigint, employee_id string, rate_change int"
    spark.createDataFrame([(0, "a", 10), (2, "a", 10)], schema).coalesce(1).write.parquet(f"{src}/part00")
    spark.createDataFrame([(1, "a", 50), (3, "a", -10)], schema).coalesce(1).write.parquet(f"{src}/part01")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = sorted((r.seq, r.rate) for r in jobs.stream_rate_history(stream, emp, out).collect())
    assert got == [(0, 1100), (2, 1210), (3, 1089)]
    assert [(r.seq, r.employee_id) for r in jobs.rejected_rate_changes(spark, out).collect()] == [(1, "a")]


def test_read_stream_from_a_table_folder(spark, sf001, tmp_path):
    root = tmp_path / "raw"
    read_table(spark, sf001, "food_orders").repartition(3).write.parquet(str(root / "food_orders.parquet"))
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = jobs.stream_city_daily_revenue(jobs.read_stream(spark, str(root), "food_orders"), out)
    want = jobs.stream_city_daily_revenue(jobs.read_stream(spark, sf001, "food_orders"),
                                          tempfile.mkdtemp(prefix="out-", dir="/tmp"))
    assert same_rows(got.collect(), want.collect())[0]


def test_streams_resume_with_new_files(spark, sf001):
    src = split_table(spark, sf001, "food_orders", 4, "order_id")
    parts = sorted(p for p in os.listdir(src) if p.startswith("food_orders_part"))
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    for p in parts[:2]:
        shutil.copytree(f"{src}/{p}", f"{live}/{p}")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    first = jobs.stream_city_daily_revenue(stream_of(spark, live, "food_orders"), out).collect()
    for p in parts[2:]:
        shutil.copytree(f"{src}/{p}", f"{live}/{p}")
    final = jobs.stream_city_daily_revenue(stream_of(spark, live, "food_orders"), out).collect()
    orders = read_table(spark, sf001, "food_orders").filter("city_id is not null")
    want = orders.groupBy(F.to_date("order_dt").alias("order_date"), "city_id").agg(
        F.count(F.lit(1)), F.sum("final_cost")).collect()
    assert len(first) < len(want) or sum(r.orders for r in first) < orders.count()
    assert same_rows(final, want)[0]


def test_stream_table_merges_and_replays(spark, tmp_path):
    def largest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = StreamTable(spark, str(tmp_path / "t"), "k int, v int", largest)
    assert table.read().collect() == []
    batches = [[(1, 1), (2, 5)], [(1, 3)], [(3, 1), (1, 2)], [(2, 9)], []]
    for i, rows in enumerate(batches):
        table.update(spark.createDataFrame(rows, "k int, v int"), i)
    assert dict(table.read().collect()) == {1: 3, 2: 9, 3: 1}
    assert dict(table.read(before=3).collect()) == {1: 3, 2: 5, 3: 1}
    versions = [int(m.batch_id) for m in published(spark, table.path)]
    assert versions and len(versions) < len(batches) - 1
    for i in (1, 3, 4):  # a batch that is run again starts from the same rows and changes nothing
        table.update(spark.createDataFrame(batches[i], "k int, v int"), i)
    assert dict(table.read().collect()) == {1: 3, 2: 9, 3: 1}


def test_late_deliveries_in_any_order_of_arrival(spark, sf001):
    orders, statuses = (split_table(spark, sf001, n, 3, c) for n, c in
                        (("food_orders", "order_id"), ("order_statuses", "status_id")))
    streams = [stream_of(spark, orders, "food_orders"), stream_of(spark, statuses, "order_statuses")]
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = jobs.stream_late_deliveries(*streams, out).collect()
    want = jobs.stream_late_deliveries(jobs.read_stream(spark, sf001, "food_orders"),
                                       jobs.read_stream(spark, sf001, "order_statuses"),
                                       tempfile.mkdtemp(prefix="out-", dir="/tmp")).collect()
    assert same_rows(got, want)[0] and got
    assert same_rows(jobs.stream_late_deliveries(*streams, out).collect(), want)[0]
