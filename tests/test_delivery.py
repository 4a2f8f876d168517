"""Hand-computed cases for the food-delivery jobs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tabulary.plans import delivery as dl
from tabulary.sources.tables import SCHEMAS

T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def order(oid, user="u", city=1, cost="100.00", when=T(2021, 5, 1, 10)):
    return (oid, when, user, "Mobile", city, Decimal(cost), None, Decimal(cost))


def test_unpaid_counts_rows_versus_orders(spark):
    orders = frame(spark, "food_orders", [order(1), order(2), order(3), order(4, city=2)])
    st = frame(spark, "order_statuses", [(1, 1, T(2021, 5, 1, 11)), (1, 3, T(2021, 5, 1, 12)), (1, 6, T(2021, 5, 1, 13)),
                                         (3, 1, T(2021, 5, 1, 11)), (3, 2, T(2021, 5, 1, 12))])
    assert dl.unpaid_status_rows(orders, st, 1).first().n == 3
    assert dl.unpaid_orders(orders, st, 1).first().n == 2
    by_city = {r.city_id: (r.orders, r.unpaid_orders) for r in dl.unpaid_orders_by_city(orders, st).collect()}
    assert by_city == {1: (3, 2), 2: (1, 1)}


def test_order_info_keeps_latest_ties(spark):
    orders = frame(spark, "food_orders", [order(1), order(2, user="other")])
    t = T(2021, 5, 1, 12)
    st = frame(spark, "order_statuses", [(1, 1, T(2021, 5, 1, 11)), (1, 5, t), (1, 6, t), (1, 6, t), (2, 5, t)])
    got = sorted(r.status_id for r in dl.order_info(orders, st, "u").collect())
    assert got == [5, 6, 6]
    cur = sorted((r.order_id, r.status_id) for r in dl.current_order_status(st).collect())
    assert cur == [(1, 5), (1, 6), (2, 5)]


def test_category_means_keep_null_rows(spark):
    dishes = frame(spark, "dishes", [(1, "a", "r", 0, 1, 0), (2, "b", "r", None, 1, 1)])
    prices = frame(spark, "dishes_prices", [(1, Decimal("10.00"), dt.date(2020, 1, 1), None),
                                            (2, Decimal("20.00"), dt.date(2020, 1, 1), None),
                                            (3, Decimal("99.00"), dt.date(2020, 1, 1), None)])
    got = [(r.label, r.avg_price) for r in dl.avg_price_by_category(dishes, prices).collect()]
    assert got == [("average price with fish", 15.0), ("average price with meat", 20.0),
                   ("average price of spicy food", None)]
    assert dl.expensive_dishes(prices, "15").first().share == 2 / 3


USER = "user_id string, first_name string, last_name string, city_id int, gender string, birth_date string"


def test_age_bands_first_match(spark):
    as_of = dt.date(2021, 10, 1)
    # Made-up users; "1987-02-29" is a deliberately impossible date.
    births = {"u20": "2001-10-01", "u21": "2000-10-01", "u40": "1981-10-01", "u41": "1980-10-01",
              "unull": None, "ubad": "1987-02-29", "ufuture": "2022-09-30", "ufar": "2022-10-02"}
    users = spark.createDataFrame([(u, "F", "L", 1, "m", b) for u, b in births.items()], USER)
    band = {r.user_id: r.g for r in dl.users_with_birth_date(users).select(
        "user_id", dl.age_band(F.timestamp_diff("YEAR", F.col("birth_date"), F.lit(as_of))).alias("g")).collect()}
    assert band == {"u20": "0-20", "u21": "20-30", "u40": "30-40", "u41": "40-100", "unull": "40-100",
                    "ubad": "40-100", "ufuture": "0-20", "ufar": "40-100"}


def test_backfill_equals_daily_job(spark, sf001):
    from tabulary.sources.tables import read_table
    t = [read_table(spark, sf001, n) for n in ("food_orders", "app_users", "order_items", "dishes")]
    days = [dt.date(2021, 4, 2), dt.date(2021, 6, 30), dt.date(2021, 12, 31), dt.date(2022, 1, 1)]
    back = dl.age_group_preferences_backfill(*t, days[0], days[-1]).collect()
    by_day = {}
    for r in back:
        by_day.setdefault(r.report_date, set()).add(tuple(r))
    for d in days:
        daily = {tuple(r) for r in dl.age_group_preferences(*t, d).collect()}
        assert daily == by_day.get(d - dt.timedelta(days=1), set())


def test_birthday_window_crosses_new_year_and_leap_day(spark):
    users = spark.createDataFrame([
        ("jan1", "F", "L", 1, "m", "1990-01-01"), ("dec27", "F", "L", 1, "m", "1985-12-27"),
        ("leap", "F", "L", 1, "m", "2000-02-29"), ("far", "F", "L", 1, "m", "1990-06-01"),
        ("future", "F", "L", 1, "m", "2022-01-01"), ("other_city", "F", "L", 2, "m", "1990-12-30")], USER)
    got = {r.user_id: r.days_until for r in dl.birthday_window_users(users, 1, "2021-12-30").collect()}
    assert got == {"jan1": 2, "dec27": -3}
    leap = {r.user_id: r.days_until for r in dl.birthday_window_users(users, 1, "2023-03-01").collect()}
    assert leap == {"leap": -1}
    born = {r.user_id: r.days for r in dl.birthday_users(users, 1, "2021-12-30").collect()}
    assert born == {"future": -2}


def test_dishes_above_mean_exact(spark):
    items = frame(spark, "order_items", [(1, 1, 3), (2, 2, 2), (3, 3, 1), (4, 3, None), (5, 4, None)])
    dishes = frame(spark, "dishes", [(1, "soup", "r", 0, 0, 0), (2, "soup", "r", 0, 0, 0), (3, "cake", "r", 0, 0, 0)])
    # totals 3, 2, 1, NULL over 4 items: mean 6 / 4 = 1.5
    got = [(r.name, r.orders_quantity) for r in dl.dishes_above_avg_sales(items, dishes).collect()]
    assert got == [("soup", 5)]


def test_price_history_violations(spark):
    d = dt.date
    dishes = frame(spark, "dishes", [(1, "a", "r", 0, 0, 0), (2, "b", "r", 0, 0, 0)])
    prices = frame(spark, "dishes_prices", [
        (1, Decimal(1), d(2020, 1, 1), d(2020, 6, 30)), (1, Decimal(2), d(2020, 6, 30), None),
        (1, Decimal(3), d(2020, 8, 1), None), (1, Decimal(3), d(2020, 8, 1), None),
        (2, Decimal(1), d(2020, 5, 1), d(2020, 4, 1)), (9, Decimal(1), d(2020, 1, 1), None)])
    got = {(r.rule, r.dishes_id): r.n for r in dl.dish_price_violations(dishes, prices).collect()}
    assert got == {("several_open", 1): 2, ("overlap", 1): 3, ("repeated_row", 1): 1, ("no_open", 2): 1,
                   ("end_before_begin", 2): 1, ("unknown_dish", 9): 1}


def test_line_prices_use_valid_version(spark):
    orders = frame(spark, "food_orders", [order(1, when=T(2021, 3, 1, 9)), order(2, when=T(2021, 7, 1, 9))])
    items = frame(spark, "order_items", [(1, 7, 2), (2, 7, 1), (2, 7, 1), (2, 8, 1), (3, 7, 1)])
    prices = frame(spark, "dishes_prices", [(7, Decimal("5.00"), dt.date(2021, 1, 1), dt.date(2021, 6, 30)),
                                            (7, Decimal("6.00"), dt.date(2021, 7, 1), None),
                                            (7, Decimal("9.00"), dt.date(2021, 7, 1), None)])
    got = sorted((r.order_id, r.item, r.unit_price, r.line_total) for r in dl.order_line_prices(orders, items, prices).collect())
    assert got == [(1, 7, Decimal("5.00"), Decimal("10.00")), (2, 7, Decimal("9.00"), Decimal("9.00")),
                   (2, 7, Decimal("9.00"), Decimal("9.00")), (2, 8, None, None)]


def test_approx_jobs_within_bounds(spark, sf001):
    from tabulary.sources.tables import read_table
    logs = read_table(spark, sf001, "user_logs")
    exact = {r.day: r.n for r in logs.groupBy(F.to_date("datetime").alias("day"))
             .agg(F.count_distinct("visitor_uuid").alias("n")).collect()}
    est = {r.day: r.visitors_estimate for r in dl.approx_daily_visitors(logs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    orders = read_table(spark, sf001, "food_orders")
    q = {r.city_id: (r.p50, r.p90) for r in dl.approx_order_value_quantiles(orders).collect()}
    pdf = orders.filter("city_id is not null").select("city_id", F.col("final_cost").cast("double").alias("v")).toPandas()
    for city, g in pdf.groupby("city_id"):
        vals = sorted(g.v)
        n = len(vals)
        for qq, got in zip((0.5, 0.9), q[city]):
            rank = -(-qq * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n + 1e-9
