"""Jobs that build on earlier results, and exact rounding and parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tabulary.plans import delivery, sales, workforce
from tabulary.plans.cafe import menu_items
from tabulary.sources.sinks import commit_batches, overwrite_dates, published, read_committed
from tabulary.streaming.jobs import read_stream


def test_a_second_indexing_starts_from_the_first(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = workforce.index_salaries_job(spark, sf001, 5, out_dir=out)
    second = workforce.index_salaries_job(spark, sf001, 5, out_dir=out, employees=first)
    assert first.count() == second.count() == second.select("id").distinct().count()
    assert second.agg(F.sum("rate")).first()[0] > first.agg(F.sum("rate")).first()[0]
    history = read_committed(spark, out, "employee_rate_history", keep_batch=True)
    assert history.select("batch_id").distinct().count() == 2, "both runs of the day keep their history"
    rows = history.count()
    workforce.index_salaries_job(spark, sf001, 5, out_dir=out)
    assert read_committed(spark, out, "employee_rate_history").count() == rows, "a repeated call replaces its own"


def test_two_change_lists_of_one_day(spark, sf001, tmp_path):
    who = spark.read.parquet(f"{sf001}/employees.parquet").filter("rate > 1000").first()
    changes = f'[{{"employee_id": "{who.id}", "rate_change": 100}}]'
    employees = None
    for times in (2, 4, 8):
        employees = workforce.apply_rate_changes_job(spark, sf001, changes, out_dir=str(tmp_path), employees=employees)
        assert employees.filter(F.col("id") == who.id).first().rate == times * who.rate
    assert read_committed(spark, str(tmp_path), "employee_rate_history").count() == 3


def test_a_closed_project_stays_closed(spark, sf001, tmp_path):
    ids = [r.id for r in spark.read.parquet(f"{sf001}/projects.parquet").filter("is_active").orderBy("id").limit(2).collect()]
    projects = None
    for project in ids:
        requests = spark.createDataFrame([(0, project)], "pos bigint, project_id string")
        workforce.close_projects_job(spark, sf001, requests, out_dir=str(tmp_path), projects=projects)
        projects = read_committed(spark, str(tmp_path), "projects", published(spark, str(tmp_path))[-1].batch_id)
    assert projects.filter(F.col("id").isin(ids) & F.col("is_active")).count() == 0
    assert {r.outcome for r in read_committed(spark, str(tmp_path), "close_outcomes").collect()} == {"closed"}


def test_the_daily_rollup_sees_new_files(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")

    def add(order, dish):
        spark.sql(f"select {order}L order_id, timestamp_ntz'2021-09-01' order_dt, 'u' user_id").write.mode("append") \
             .parquet(f"{root}/food_orders.parquet")
        spark.sql(f"select {order}L order_id, {dish}L item, 1 count").write.mode("append").parquet(f"{root}/order_items.parquet")

    spark.sql("select 'u' user_id, '1990-01-01' birth_date").write.parquet(f"{root}/app_users.parquet")
    spark.sql("select * from values (1L, 1, 0, 0), (2L, 0, 1, 0) t(object_id, spicy, fish, meat)").write.parquet(
        f"{root}/dishes.parquet")
    for order, dish, spicy in ((1, 1, 100), (2, 2, 50)):
        add(order, dish)
        for _ in range(2):
            row = delivery.age_group_preferences_job(spark, root, "2021-10-01", out).collect()
            assert [(str(r.report_date), r.age_group, int(r.spicy_percentage)) for r in row] == [("2021-09-30", "30-40", spicy)]
    assert delivery.age_group_preferences_backfill_job(spark, root, "2021-10-01", "2021-10-03", out).count() == 3


def test_a_month_is_closed_on_the_state_of_the_last(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")
    # made-up people; the mean of the changed rates is 1250
    spark.sql("select * from values ('a', 'Ann', 1000), ('b', 'Bo', 1500), ('c', 'Cy', null) t(id, name, rate)") \
         .write.parquet(f"{root}/employees.parquet")
    spark.sql("select * from values ('p', 'P', 100, true), ('q', 'Q', 10, false) t(id, name, estimated_time, is_active)") \
         .write.parquet(f"{root}/projects.parquet")
    spark.sql("""select * from values ('a', 'p', date'2023-10-02', 60, false, false), ('b', 'p', date'2023-10-03', 20, false, false),
                 ('b', 'p', date'2023-09-03', 10, false, false) t(employee_id, project_id, work_date, work_hours, required_review, is_paid)""") \
         .write.parquet(f"{root}/work_logs.parquet")
    changes = '[{"employee_id": "a", "rate_change": 0}, {"rate_change": 7}]'
    requests = spark.createDataFrame([(0, "p"), (1, "q"), (2, "p")], "pos bigint, project_id string")

    def close(**more):
        pay = workforce.month_end_close_job(spark, root, changes, requests, out_dir=out, **more)
        return [tuple(r) for r in pay.orderBy("employee_id").collect()]

    # unused hours: 100 - 90, three quarters of them shared by two
    first = [("a", "Ann", 1070, 3, 63, 1070 * 63), ("b", "Bo", 1575, 3, 23, 1575 * 23)]
    second = [("a", "Ann", 1145, 3, 63, 1145 * 63), ("b", "Bo", 1654, 3, 23, 1654 * 23)]
    assert close() == first
    assert close() == second, "rates compound, no second bonus"
    assert close(run_id="run-0002") == second, "the last run can be repeated"
    with pytest.raises(ValueError):
        close(run_id="run-0001")
    runs = published(spark, out)
    assert [(r.batch_id, r.base) for r in runs] == [("run-0001", None), ("run-0002", "run-0001")]
    outcomes = [[r.outcome for r in read_committed(spark, out, "close_outcomes", r.batch_id).orderBy("pos").collect()] for r in runs]
    assert outcomes == [["closed", "already_closed", "already_closed"], ["already_closed"] * 3]
    assert read_committed(spark, out, "employee_rate_history").count() == 4
    assert read_committed(spark, out, "work_logs_bonus").count() == 2


def test_empty_batches_do_not_block_later_ones(spark, tmp_path):
    rows = spark.range(3)
    commit_batches(spark, str(tmp_path), "a", {"t": rows.limit(0)})
    assert read_committed(spark, str(tmp_path), "t").count() == 0
    commit_batches(spark, str(tmp_path), "b", {"t": rows})
    assert read_committed(spark, str(tmp_path), "t").count() == 3


def test_streams_read_a_folder_of_files(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/food_orders.parquet")
    orders.repartition(3).write.parquet(f"{tmp_path}/food_orders.parquet")
    query = read_stream(spark, str(tmp_path), "food_orders").writeStream.format("memory").queryName("folder_orders") \
        .trigger(availableNow=True).option("checkpointLocation", f"{tmp_path}/c").start()
    query.awaitTermination()
    assert spark.table("folder_orders").count() == orders.count()


def test_a_date_without_rows_loses_its_old_ones(spark, tmp_path):
    days = [dt.date(2021, 1, d) for d in (1, 2, 5)]
    rows = spark.createDataFrame([(d, d.day) for d in days], "day date, v int")
    overwrite_dates(rows, str(tmp_path / "t"), "day", days[0], days[2])
    overwrite_dates(rows.filter("v = 1"), str(tmp_path / "t"), "day", days[0], days[1])
    assert {r.v for r in spark.read.parquet(str(tmp_path / "t")).collect()} == {1, 5}


def test_order_intake_adds_the_payment_time_and_goes_on_numbering(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")
    spark.sql("select 7L order_id").write.parquet(f"{root}/food_orders.parquet")
    spark.sql("select 3L payment_id, 7L order_id, cast(5 as decimal(18,2)) payment_sum").write.parquet(f"{root}/payments.parquet")
    requests = spark.createDataFrame([(2, "b", None, 20), (1, "a", 4, 10)], "pos int, user_id string, city_id int, total_cost int")
    for batch, first in (("x", 8), ("x", 8), ("y", 10)):
        got = sales.order_intake_job(spark, root, requests, batch_id=batch, out_dir=out).orderBy("order_id").collect()
        assert [(r.order_id, r.user_id, r.payment_id, r.device_type) for r in got] == [
            (first, "a", first - 4, "Mobile"), (first + 1, "b", first - 3, "Mobile")]
    assert read_committed(spark, out, "payments").select("payment_id", "payment_timestamp").collect() == [(3, None)]
    assert sales.order_intake_job(spark, root, requests.limit(0), batch_id="none", out_dir=out).count() == 0


def test_rate_changes_as_one_json_array(spark, sf001, tmp_path):
    who = spark.read.parquet(f"{sf001}/employees.parquet").filter("rate > 1000").first()
    changes = f'[{{"employee_id": "{who.id}", "rate_change": 100}}, {{"rate_change": 5}}]'
    new = workforce.apply_rate_changes_job(spark, sf001, changes, out_dir=str(tmp_path))
    assert new.filter(F.col("id") == who.id).first().rate == 2 * who.rate
    assert read_committed(spark, str(tmp_path), "rejected_changes").count() == 1
