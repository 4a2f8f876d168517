"""Reports checked by hand-made rows, brute force or measured accuracy."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulary.functions.geo import vincenty_np
from tabulary.operators.components import connected_groups
from tabulary.plans import cafe, sales
from tabulary.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def test_connected_groups_of_long_chains_and_stars(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(600)]
    star = [("hub", f"s{i}") for i in range(500)]
    links = spark.createDataFrame(chain[::-1] + star + [("x", "x"), ("y", "z"), ("z", "y")], "a string, b string")
    groups = {}
    for node, leader in connected_groups(links).collect():
        groups.setdefault(leader, []).append(node)
    assert sorted(len(g) for g in groups.values()) == [2, 501, 601]
    assert connected_groups(links.limit(0)).collect() == []


def _rounded_mean(values):
    values = [v for v in values if v is not None]
    return (sum(values) / len(values)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if values else None


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_restaurant_rivals_equal_all_pairs(spark, tables):
    reports = read_table(spark, str(data_dir() / tables), "cafe_reports")
    got = {r.restaurant_name: tuple(r)[1:] for r in cafe.restaurant_rivals(reports).collect()}
    main = {r.name: r.main_name for r in cafe.restaurant_aliases(reports).collect()}
    checks = {}
    for r in cafe.fact_sales(reports).collect():
        checks.setdefault(main[r.restaurant_name], []).append(r.avg_check)
    mean = {name: _rounded_mean(v) for name, v in checks.items()}
    rest = [r for r in cafe.restaurants(reports).collect() if main[r.name] == r.name]
    lon, lat = (np.array([np.nan if r[c] is None else r[c] for r in rest], float) for c in ("longitude", "latitude"))
    assert len(got) == len(rest)
    for i, r in enumerate(rest):
        near = vincenty_np(np.full(len(rest), lon[i]), np.full(len(rest), lat[i]), lon, lat) <= 3000
        rivals = [mean.get(o.name) for j, o in enumerate(rest)
                  if near[j] and j != i and o.restaurant_type == r.restaurant_type]
        own = mean.get(r.name)
        cheaper = sum(own is not None and v is not None and v < own for v in rivals)
        assert got[r.name] == (r.restaurant_type, own, len(rivals), _rounded_mean(rivals), cheaper)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_mean_at_each_hour(spark, tables):
    orders = read_table(spark, str(data_dir() / tables), "food_orders")
    start = dt.datetime(2021, 12, 4)
    forecast = sales.demand_forecast(orders).toPandas()
    placed = orders.filter("city_id is not null").select("city_id", "order_dt").toPandas()
    assert len(forecast) == placed[placed.order_dt < start].city_id.nunique() * 28 * 24
    assert forecast.expected_orders.ge(0).all() and not forecast.duplicated(["city_id", "hour_start"]).any()
    placed["hour_start"] = placed.order_dt.dt.floor("h")
    actual = placed.groupby(["city_id", "hour_start"]).size().rename("actual").reset_index()
    past = placed[(placed.order_dt < start) & (placed.order_dt >= start - dt.timedelta(84))]
    plain = (past.groupby(["city_id", past.order_dt.dt.hour.rename("hour")]).size() / 84).rename("plain").reset_index()
    both = (forecast.assign(hour=forecast.hour_start.dt.hour).merge(actual, "left", ["city_id", "hour_start"])
                    .merge(plain, "left", ["city_id", "hour"]).fillna(0))
    error, plain_error = (((both[c] - both.actual) ** 2).mean() for c in ("expected_orders", "plain"))
    assert error <= plain_error * 1.01, (error, plain_error)
    later = orders.filter(F.col("order_dt") < start)
    assert sales.demand_forecast(later).exceptAll(sales.demand_forecast(orders)).count() == 0


def test_late_orders_only_of_known_cities_are_forecast(spark):
    row = (1, dt.datetime(2021, 1, 1, 12), "u", None, 3, None, None, None)
    orders = spark.createDataFrame([row, (2, dt.datetime(2022, 1, 1), "u", None, 4, None, None, None),
                                    (3, dt.datetime(2021, 12, 1), "u", None, None, None, None, None)], SCHEMAS["food_orders"])
    rows = sales.demand_forecast(orders).collect()  # city 3 last ordered long ago: nothing is expected
    assert len(rows) == 672 and {(r.city_id, r.expected_orders) for r in rows} == {(3, 0.0)}
