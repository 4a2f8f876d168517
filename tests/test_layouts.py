"""Tables laid out for joins and lookups: equal results from cheaper plans."""

import pytest
from pyspark.sql import functions as F

from tabulary.plans import delivery
from tabulary.sources.sinks import write_sorted
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def bucketed(spark, sf001, tmp_path_factory):
    tables = delivery.bucketed_order_tables(spark, sf001, str(tmp_path_factory.mktemp("buckets")), 8, "layout_test_")
    yield tables
    for name in tables:
        spark.sql(f"drop table layout_test_{name}")


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("query", [
    delivery.unpaid_status_rows, delivery.unpaid_orders, delivery.unpaid_orders_by_city,
    lambda orders, statuses: delivery.order_info(orders, statuses, orders.agg(F.max("user_id")).first()[0]),
    lambda orders, statuses: delivery.current_order_status(statuses)])
def test_order_joins_need_no_shuffle_on_buckets(spark, sf001, bucketed, large_tables, query):
    ours = query(bucketed["food_orders"], bucketed["order_statuses"])
    plain = query(delivery._t(spark, sf001, "food_orders"), delivery._t(spark, sf001, "order_statuses"))
    assert "hashpartitioning(order_id" in plan_of(plain) and "hashpartitioning(order_id" not in plan_of(ours)
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def rows_scanned(spark, df) -> int:
    """Rows that the only scan of a plan hands on, before its filter."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_bloom_filters_spare_lookups_the_other_files(spark, sf001, tmp_path):
    orders = delivery._t(spark, sf001, "food_orders")
    wanted = orders.agg(F.percentile_approx("order_id", 0.5)).first()[0]
    plain = write_sorted(orders, str(tmp_path / "plain"), ["user_id"], 8)
    bloom = write_sorted(orders, str(tmp_path / "bloom"), ["user_id"], 8, ["order_id"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        before, after = (rows_scanned(spark, t.filter(F.col("order_id") == wanted)) for t in (plain, bloom))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert after <= before / 4
    assert bloom.filter(F.col("order_id") == wanted).count() == 1


def test_join_layout_is_replaced_by_a_rerun(spark, sf001, tmp_path):
    want = sorted(map(tuple, delivery.unpaid_orders_by_city_job(spark, sf001).collect()), key=repr)
    for buckets in (4, 6):
        got = delivery.layout_for_joins_job(spark, sf001, str(tmp_path), buckets)
        assert sorted(map(tuple, got.collect()), key=repr) == want
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("orders_")]:
        spark.sql(f"drop table {name}")  # as in a new session: the files are there, the catalog is empty
    again = delivery.layout_for_joins_job(spark, sf001, str(tmp_path), 4)
    assert sorted(map(tuple, again.collect()), key=repr) == want
