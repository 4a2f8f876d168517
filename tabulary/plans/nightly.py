"""The nightly close of the delivery service, on running totals.

Each night takes in the orders of one day only.  What earlier days amount to is
kept as totals: who has ordered before, revenue per city and day, and ordered
dish lines per birth date.  The totals, the day's sales report and its age-band
summary are published together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.plans.delivery import order_line_counts, preference_shares, wall_clock
from tabulary.sources.sinks import Batch, chain, job_dir, read_committed
from tabulary.sources.tables import read_table

DAY = dt.timedelta(days=1)
_FLAGS = ("lines", "spicy", "fish", "meat")


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def orders_between(orders: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Orders of the days from ``first`` (None: the beginning) to ``last``."""
    def midnight(day: dt.date) -> Column:
        return wall_clock(dt.datetime.combine(day, dt.time()))

    until = orders.filter(F.col("order_dt") < midnight(last + DAY))
    return until if first is None else until.filter(F.col("order_dt") >= midnight(first))


def city_report(orders: DataFrame, new_customers: DataFrame, earlier: DataFrame) -> DataFrame:
    """One day's sales and customers per city.

    ``orders`` are the day's, ``new_customers`` those who never ordered before,
    ``earlier`` has the revenue per city of the month's days before.
    """
    customers = orders.groupBy(F.to_date("order_dt").alias("report_date"), "city_id", "user_id").agg(
        F.count("*").alias("orders"), F.sum("final_cost").alias("revenue"))
    fresh = new_customers.select("user_id", F.lit(1).alias("is_new"))
    sales = customers.filter("city_id is not null").join(fresh, "user_id", "left").groupBy("report_date", "city_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count("*").alias("customers"), F.count("is_new").alias("new_customers"))
    before = earlier.groupBy("city_id").agg(F.sum("revenue").alias("before"))
    month = (F.col("revenue") + F.coalesce("before", F.lit(0))).cast("decimal(28,2)")
    return sales.join(before, "city_id", "left").select(
        "report_date", "city_id", "orders", "revenue", "customers", "new_customers", month.alias("month_revenue"))


def take_in(spark: SparkSession, root: str, out: str, first: dt.date | None, last: dt.date, history: list[str]) -> None:
    """Add the orders of ``first`` to ``last`` to the totals of the batches in
    ``history``, and publish the result as the batch of the day ``last``."""
    batch = Batch(spark, out, str(last), history[-1] if history else None)
    orders = orders_between(read_table(spark, root, "food_orders"), first, last)
    users = orders.select("user_id").distinct()
    if history:
        users = users.join(read_committed(spark, out, "customers", history), "user_id", "left_anti")
    users = batch.write("customers", users)

    revenue = orders.filter("city_id is not null").groupBy(F.to_date("order_dt").alias("day"), "city_id").agg(
        F.sum("final_cost").cast("decimal(28,2)").alias("revenue"))
    batch.write("city_revenue", revenue)

    # items carry no date, but their orders' ids lie close together
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    items = read_table(spark, root, "order_items").filter(F.col("order_id").between(low, high))
    counts = order_line_counts(orders, read_table(spark, root, "app_users"), items, read_table(spark, root, "dishes"))
    totals = counts.select("birth_date", *_FLAGS)
    if history:
        totals = totals.unionByName(read_committed(spark, out, "preference_totals", history[-1]))
    totals = batch.write("preference_totals", totals.groupBy("birth_date").agg(*[F.sum(f).alias(f) for f in _FLAGS]))
    batch.write("age_group_preferences", preference_shares(totals, last + DAY))

    if first == last:
        earlier = (read_committed(spark, out, "city_revenue", history).filter(F.col("day").between(last.replace(day=1), last))
                   if history else revenue.limit(0))
        batch.write("city_reports", city_report(orders, users, earlier))
    batch.publish()


def nightly_close_job(spark: SparkSession, root: str, from_date: dt.date | str = "2021-12-25",
                      to_date: dt.date | str = "2021-12-31", out_dir: str | None = None) -> DataFrame:
    """Close every day from ``from_date`` to ``to_date``, one after the other.

    Goes on from the last day closed before ``from_date``; orders of days in
    between, or of all earlier days on the first call, are taken in at once.
    Closing a day again replaces it; days after it then have to be closed
    again too.  Returns the sales report of the days asked for."""
    out = out_dir or job_dir(spark, "nightly_close", root)
    day, last = _date(from_date), _date(to_date)
    history = [m.batch_id for m in chain(spark, out) if m.batch_id < str(day)]
    if not history or history[-1] < str(day - DAY):
        begin = _date(history[-1]) + DAY if history else None
        take_in(spark, root, out, begin, day - DAY, history)
        history.append(str(day - DAY))
    closed = []
    while day <= last:
        take_in(spark, root, out, day, day, history)
        history.append(str(day))
        closed.append(str(day))
        day += DAY
    return read_committed(spark, out, "city_reports", closed)
