"""Physical plans: filters reach the Parquet scan, top-k limits before the
shuffle, no cartesian product except against one-row aggregates, and
results that do not depend on the number of shuffle partitions."""

import contextlib
import io

import pytest

from tabulary.plans import cafe, delivery


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job, expected", [
    (lambda s, r: delivery.order_by_id_job(s, r), "EqualTo(order_id,153)"),
    (lambda s, r: delivery.orders_since_midnight_job(s, r), "GreaterThan(order_dt,2021-12-30T00:00)"),
    (lambda s, r: delivery.logs_after_date_job(s, r), "GreaterThanOrEqual(datetime,2021-12-31T00:00)"),
    (lambda s, r: delivery.user_actions_job(s, r, "v-1"), "EqualTo(visitor_uuid,v-1)"),
    (lambda s, r: delivery.order_info_job(s, r, "u-1"), "EqualTo(user_id,u-1)"),
    (lambda s, r: delivery.user_order_count_job(s, r, "u-1"), "EqualTo(user_id,u-1)"),
    (lambda s, r: delivery.unpaid_orders_job(s, r), "EqualTo(status_id,2)"),
    (lambda s, r: delivery.cities_by_sales_job(s, r), "LessThan(order_dt,2021-06-02T00:00)"),
    (lambda s, r: delivery.salads_job(s, r), "StringStartsWith(name,salat)"),
    (lambda s, r: delivery.users_by_last_name_job(s, r, ["X", "Y"]), "In(last_name, [X,Y])"),
    (lambda s, r: delivery.average_dish_price_job(s, r, "ab"), "StringContains(rest_id,ab)"),
    (lambda s, r: cafe.yearly_avg_check_changes(cafe.fact_sales(delivery._t(s, r, "cafe_reports")),
                                                cafe.restaurants(delivery._t(s, r, "cafe_reports"))),
     "LessThan(report_date,2023-01-01)"),
])
def test_filters_are_pushed_to_the_scan(spark, sf001, job, expected):
    plan = plan_of(job(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any(expected in line for line in pushed), pushed


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(delivery.unpaid_orders_job(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert all("final_cost" not in s and "user_id" not in s for s in schemas), schemas


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(cafe.top_restaurants_by_avg_check_job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["current_order_status", "order_info", "age_group_preferences_backfill",
                                  "dishes_above_avg_sales", "order_line_prices", "unpaid_orders_by_city"])
def test_no_cartesian_products(spark, sf001, name):
    plan = plan_of(getattr(delivery, f"{name}_job")(spark, sf001))
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["current_order_status", "unpaid_orders_by_city", "order_line_prices",
                                  "user_order_summary", "dish_price_violations", "city_sales_by_day",
                                  "order_status_counts_by_city", "delivery_times_by_city", "daily_funnel"])
def test_results_ignore_partitioning(spark, sf001, name):
    job = getattr(delivery, f"{name}_job")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        many = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert one == many


def test_quarter_layout_prunes_partitions(spark, sf001, tmp_path):
    import datetime as dt
    path = str(tmp_path / "logs")
    delivery.partition_user_logs(delivery._t(spark, sf001, "user_logs"), path).collect()
    assert delivery.quarters_between(dt.datetime(2021, 6, 15), dt.datetime(2021, 7, 2)) == ["2021q2", "2021q3"]
    df = delivery.read_logs_between(spark, path, "2021-06-15 00:00:00", "2021-07-02 00:00:00")
    plan = plan_of(df)
    assert "PartitionFilters" in plan and "2021q4" not in plan.split("PartitionFilters")[1].splitlines()[0]
    raw = delivery._t(spark, sf001, "user_logs")
    want = raw.filter("datetime >= '2021-06-15' and datetime < '2021-07-02'").count()
    assert df.count() == want


@pytest.mark.parametrize("job, table, scans", [
    (delivery.order_info_job, "order_statuses", 1), (cafe.top_restaurants_by_avg_check_job, "cafe_reports", 2),
    (cafe.most_pizzas_job, "cafe_menus", 1)])
def test_tables_are_scanned_no_more_than_needed(spark, sf001, job, table, scans):
    assert plan_of(job(spark, sf001)).count(f"{table}.parquet") <= scans
