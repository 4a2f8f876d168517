"""Write guarantees: dated partitions replaced one by one, batches published
together or not at all, reruns idempotent, ids never reused."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tabulary.plans import delivery
from tabulary.sources.sinks import Batch, commit_batches, overwrite_partitions, published, read_committed
from tabulary.sources.tables import SCHEMAS


def test_overwrite_touches_only_given_dates(spark, tmp_path):
    path = str(tmp_path / "summary")

    def day(d):
        return dt.date(2021, 1, d)
    overwrite_partitions(spark.createDataFrame([(day(1), "a", 1), (day(2), "a", 2)], "report_date date, g string, v int"),
                         path, ["report_date"])
    overwrite_partitions(spark.createDataFrame([(day(2), "b", 20)], "report_date date, g string, v int"),
                         path, ["report_date"])
    got = sorted((r.report_date, r.g, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(day(1), "a", 1), (day(2), "b", 20)]


def test_batches_visible_only_when_committed(spark, tmp_path):
    root = str(tmp_path / "t")
    commit_batches(spark, root, "b1", {"x": spark.createDataFrame([(1,)], "v int"),
                                       "y": spark.createDataFrame([(10,)], "v int")})
    Batch(spark, root, "b2").write("x", spark.createDataFrame([(2,)], "v int"))  # data written, no marker yet
    assert [r.v for r in read_committed(spark, root, "x").collect()] == [1]
    commit_batches(spark, root, "b1", {"x": spark.createDataFrame([(5,)], "v int"),
                                       "y": spark.createDataFrame([(50,)], "v int")})  # rerun replaces b1
    assert sorted(r.v for r in read_committed(spark, root, "x").collect()) == [5]
    assert sorted(r.v for r in read_committed(spark, root, "y").collect()) == [50]


def test_a_rerun_that_breaks_off_leaves_the_old_batch_whole(spark, tmp_path):
    root = str(tmp_path / "t")

    def tables(v):
        return {name: spark.createDataFrame([(v,)], "v int") for name in ("x", "y", "z")}

    commit_batches(spark, root, "a b/c=1", tables(1))
    commit_batches(spark, root, "other", tables(5))
    for written in range(4):  # the rerun stops after so many tables
        rerun = Batch(spark, root, "a b/c=1")
        for name, df in list(tables(2).items())[:written]:
            assert rerun.write(name, df).first().v == 2
        for name in tables(0):
            assert sorted(tuple(r) for r in read_committed(spark, root, name, keep_batch=True).collect()) == [
                (1, "a b/c=1"), (5, "other")]
    rerun.publish()
    assert [[r.v for r in read_committed(spark, root, n, "a b/c=1").collect()] for n in tables(0)] == [[2]] * 3
    assert [m.batch_id for m in published(spark, root)] == ["a b/c=1", "other"]


def test_order_batches_never_reuse_ids(spark, tmp_path):
    root = tmp_path / "raw"
    root.mkdir()
    orders = spark.createDataFrame([(i, dt.datetime(2021, 5, 1), f"u{i}", "Mobile", 1, Decimal("1.00"), None,
                                     Decimal("1.00")) for i in (3, 9)], SCHEMAS["food_orders"])
    orders.write.parquet(str(root / "food_orders.parquet"))

    def new(users):
        return spark.createDataFrame([(u, u, dt.datetime(2022, 1, 1), "Mobile", 1, Decimal("1.00"), None,
                                       Decimal("1.00")) for u in users],
                                     "pos string, user_id string, order_dt timestamp_ntz, device_type string, "
                                     "city_id int, total_cost decimal(18,2), discount decimal(18,2), "
                                     "final_cost decimal(18,2)")
    out = str(tmp_path / "orders")
    first = delivery.append_orders_job(spark, str(root), new(["b", "a"]), "batch-1", out)
    assert sorted((r.user_id, r.order_id) for r in first.collect()) == [("a", 10), ("b", 11)]
    second = delivery.append_orders_job(spark, str(root), new(["c"]), "batch-2", out)
    assert [(r.user_id, r.order_id) for r in second.collect()] == [("c", 12)]
    again = delivery.append_orders_job(spark, str(root), new(["b", "a"]), "batch-1", out)  # rerun of batch 1
    assert sorted((r.user_id, r.order_id) for r in again.collect()) == [("a", 13), ("b", 14)]
    ids = [r.order_id for r in read_committed(spark, out, "orders_appended").collect()]
    assert len(ids) == len(set(ids)) and not set(ids) & {3, 9}


def test_payments_and_statuses_share_one_batch(spark, tmp_path):
    requests = spark.createDataFrame([(30, Decimal("5.00")), (10, Decimal("7.00"))], "order_id bigint, payment_sum decimal(18,2)")
    out = str(tmp_path / "pay")
    got = delivery.record_payments_job(spark, "unused", requests, "2022-01-01 12:00:00", 100, out)
    assert sorted((r.payment_id, r.order_id) for r in got.collect()) == [(100, 10), (101, 30)]
    st = read_committed(spark, out, "order_statuses_appended")
    assert sorted((r.order_id, r.status_id) for r in st.collect()) == [(10, 2), (30, 2)]
    assert st.select(F.countDistinct("status_dt")).first()[0] == 1


def test_sorted_layout_gives_disjoint_key_ranges(spark, sf001, tmp_path):
    out = str(tmp_path / "layout")
    summary = {r.table: (r.rows, r.files) for r in delivery.layout_for_lookups_job(spark, sf001, out, 4).collect()}
    assert summary["food_orders"][1] == 4
    orders = spark.read.parquet(f"{out}/food_orders.parquet")
    ranges = sorted((r.lo, r.hi) for r in orders.groupBy(F.input_file_name()).agg(
        F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    raw = delivery._t(spark, sf001, "food_orders")
    user = delivery.busiest(raw.select("user_id"), "user_id")
    assert orders.filter(F.col("user_id") == user).count() == raw.filter(F.col("user_id") == user).count()
    assert summary["order_statuses"][0] == delivery._t(spark, sf001, "order_statuses").count()


def test_cafe_load_writes_all_tables_and_reruns_replace(spark, sf001, tmp_path):
    from tabulary.plans import cafe
    out = str(tmp_path / "cafe")
    first = cafe.cafe_chain_load_job(spark, sf001, out).count()
    tables = published(spark, out)[0].tables
    assert set(tables) == {"restaurants", "managers", "restaurant_manager_work_dates", "sales", "rejected_report_rows",
                           "rejected_menus"}
    counts = {t: read_committed(spark, out, t).count() for t in tables}
    assert cafe.cafe_chain_load_job(spark, sf001, out).count() == first
    assert {t: read_committed(spark, out, t).count() for t in tables} == counts
    assert counts["restaurants"] == first and counts["sales"] > 0 and counts["rejected_report_rows"] > 0


def test_retype_quarantines_exactly_the_invalid_texts(spark, tmp_path):
    from tests.conftest import data_dir
    odd = str(data_dir() / "odd")
    out = str(tmp_path / "retype")
    users = delivery.retype_birth_dates_job(spark, odd, out)
    raw = delivery._t(spark, odd, "app_users")
    bad = spark.read.parquet(f"{out}/rejected_birth_dates")
    valid = raw.filter(F.col("birth_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                       & F.try_to_date("birth_date", "yyyy-MM-dd").isNotNull())
    assert users.count() == raw.count()
    assert bad.count() == raw.filter(F.col("birth_date").isNotNull()).count() - valid.count()
    assert users.filter(F.col("birth_date").isNotNull()).count() == valid.count()
