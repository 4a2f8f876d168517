"""Food delivery beyond single orders: taking orders in, settling payments,
partner statements, and how customers and visitors behave over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.operators.components import connected_groups
from tabulary.operators.intervals import value_on_day
from tabulary.operators.numbering import dense_index
from tabulary.operators.ranking import top_k_per_group
from tabulary.operators.tables import add_column, insert_with_defaults
from tabulary.plans.delivery import STATUS_PAID, order_line_prices, wall_clock
from tabulary.sources.sinks import commit_batches, job_dir, published, read_committed
from tabulary.sources.tables import read_table, schema_of, table_path

SESSION_GAP_MINUTES = 30
#: Days that sales are compared over before and after a price change.
PRICE_EFFECT_DAYS = 28
#: Days of orders that a forecast rests on, and days that it covers.
FORECAST_HISTORY_DAYS, FORECAST_DAYS = 84, 28


# ---------------------------------------------------------------- payments

def payment_reconciliation(orders: DataFrame, statuses: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: what is due, what was paid, and the first thing wrong with it.

    The three tables are stacked and aggregated once per order id, so each row
    is shuffled once at most and an order with very many rows is combined first.
    """
    stacked = (orders.select("order_id", F.col("final_cost").alias("due"), F.lit(True).alias("known"))
               .unionByName(payments.select("order_id", "payment_sum"), allowMissingColumns=True)
               .unionByName(statuses.filter(F.col("status_id") == STATUS_PAID)
                                    .select("order_id", F.lit(True).alias("marked")), allowMissingColumns=True))
    per_order = stacked.groupBy("order_id").agg(
        F.max("due").alias("due"), F.count("payment_sum").alias("payments"),
        F.coalesce(F.sum("payment_sum"), F.lit(0)).cast("decimal(28,2)").alias("paid"),
        (F.count("marked") > 0).alias("has_paid_status"), (F.count("known") > 0).alias("known"))
    received, marked = F.col("payments") > 0, F.col("has_paid_status")
    finding = (F.when(~F.col("known"), "unknown_order")
                .when(~received & ~marked, "unpaid")
                .when(~received, "missing_payment")
                .when(~marked, "missing_status")
                .when(F.col("paid") < F.col("due"), "underpaid")
                .when(F.col("paid") > F.col("due"), "overpaid")
                .otherwise("settled"))
    return per_order.filter(F.col("known") | received).select(
        "order_id", "due", "payments", "paid", "has_paid_status", finding.alias("finding"))


def order_intake(requests: DataFrame, last_order_id: int, last_payment_id: int,
                 as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, paid statuses, payments) for ``requests`` (pos, user_id, city_id, total_cost).

    Requests are numbered in ``pos`` order after the last ids; columns that a
    request omits take their defaults, and each order is paid at once."""
    stamp = wall_clock(as_of)
    numbered = dense_index(requests, ["pos"], "order_id", last_order_id + 1).drop("pos")
    orders = insert_with_defaults(None, numbered, schema_of("food_orders"), {
        "order_dt": stamp, "device_type": "Mobile", "final_cost": F.col("total_cost")})
    statuses = orders.select("order_id", F.lit(STATUS_PAID).alias("status_id"), stamp.alias("status_dt"))
    payments = orders.select((F.col("order_id") - last_order_id + last_payment_id).alias("payment_id"), "order_id",
                             F.col("final_cost").alias("payment_sum"), stamp.alias("payment_timestamp"))
    return orders, statuses, payments


# ---------------------------------------------------------------- partners and dishes

def partner_monthly_sales(lines: DataFrame, dishes: DataFrame, partners: DataFrame) -> DataFrame:
    """Orders, units and value per partner and month, from priced order lines."""
    sold = lines.join(dishes.select(F.col("object_id").alias("item"), F.col("rest_id").alias("partner_id")), "item")
    totals = sold.groupBy("partner_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("count"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("sales"),
        F.count_if(F.col("unit_price").isNull()).alias("unpriced_lines"))
    names = partners.select(F.col("id").alias("partner_id"), F.col("chain").alias("partner_name"))
    return totals.join(names, "partner_id", "left").select(
        "partner_id", "partner_name", "month", "orders", "units", "sales", "unpriced_lines")


def dish_companions(items: DataFrame, dishes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dishes most often ordered together with each dish.

    Each pair is counted in one direction only and mirrored after counting.
    """
    known = dishes.select(F.col("object_id").alias("item"))
    baskets = items.select("order_id", "item").join(known, "item", "left_semi").repartition("order_id").distinct()
    pairs = (baskets.join(baskets.withColumnRenamed("item", "other"), "order_id").filter(F.col("item") < F.col("other"))
                    .groupBy("item", "other").agg(F.count("*").alias("orders_together")))
    both = pairs.select("orders_together", F.explode(F.array(
        F.struct(F.col("item").alias("dish_id"), F.col("other").alias("companion_id")),
        F.struct(F.col("other").alias("dish_id"), F.col("item").alias("companion_id")))).alias("p")) \
        .select("p.*", "orders_together")
    top = top_k_per_group(both, ["dish_id"], [F.col("orders_together").desc(), F.col("companion_id")], k, "rank")
    ordered = baskets.groupBy(F.col("item").alias("dish_id")).agg(F.count("*").alias("orders"))
    return top.join(ordered, "dish_id").select("dish_id", "rank", "companion_id", "orders_together",
                                               (F.col("orders_together") / F.col("orders")).alias("share"))


def price_changes(prices: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Days on which a dish's valid price differs from the day before.

    A price can only change where a version begins or the day after one ends,
    so only those days are looked up."""
    days = prices.select(F.col("dishes_id").alias("dish_id"), F.explode(
        F.array("date_begin", F.date_add("date_end", 1))).alias("changed_on")).distinct() \
        .filter(F.col("changed_on").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    both = days.select("dish_id", F.explode(F.array("changed_on", F.date_sub("changed_on", 1))).alias("day"))
    valid = value_on_day(both, "dish_id", "day", prices, "dishes_id", "price", "date_begin", "date_end")
    new = valid.select("dish_id", F.col("day").alias("changed_on"), F.col("price").alias("new_price"))
    old = valid.select("dish_id", F.date_add("day", 1).alias("changed_on"), F.col("price").alias("old_price"))
    return days.join(new, ["dish_id", "changed_on"]).join(old, ["dish_id", "changed_on"]) \
               .filter("old_price != new_price").select("dish_id", "changed_on", "old_price", "new_price")


def price_change_effect(orders: DataFrame, items: DataFrame, prices: DataFrame,
                        from_date: dt.date | str = "2021-04-29", to_date: dt.date | str = "2021-12-04") -> DataFrame:
    """Units sold of a dish in the four weeks before and after each change of its price.

    Units are summed per dish and day first; a change then meets 56 days at most."""
    changes = price_changes(prices, from_date, to_date)
    day = F.to_date("order_dt")
    near = orders.filter((F.col("order_dt") >= F.date_sub(F.lit(from_date).cast("date"), PRICE_EFFECT_DAYS).cast("timestamp_ntz"))
                         & (F.col("order_dt") < F.date_add(F.lit(to_date).cast("date"), PRICE_EFFECT_DAYS).cast("timestamp_ntz")))
    sold = (items.join(near.select("order_id", day.alias("day")), "order_id")
                 .groupBy(F.col("item").alias("dish_id"), "day").agg(F.sum("count").alias("units")))
    window = sold.join(changes.select("dish_id", "changed_on"), "dish_id").filter(
        F.datediff("day", "changed_on").between(-PRICE_EFFECT_DAYS, PRICE_EFFECT_DAYS - 1))
    before = F.col("day") < F.col("changed_on")
    totals = window.groupBy("dish_id", "changed_on").agg(
        F.sum(F.when(before, F.col("units"))).alias("before"), F.sum(F.when(~before, F.col("units"))).alias("after"))
    return changes.join(totals, ["dish_id", "changed_on"], "left").select(
        "dish_id", "changed_on", "old_price", "new_price", F.coalesce("before", F.lit(0)).alias("units_before"),
        F.coalesce("after", F.lit(0)).alias("units_after"))


# ---------------------------------------------------------------- customers and visitors

def customer_identities(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Every visitor with the person it belongs to, through users logged in on several visitors.

    Each user links its visitors to the smallest of them only, so a user seen
    on very many visitors brings no pairs of them."""
    seen = logs.groupBy("visitor_uuid").agg(F.min("datetime").alias("first_seen"))
    logins = logs.filter(F.col("user_id").isNotNull()).select("visitor_uuid", "user_id").distinct()
    users = logins.groupBy("user_id").agg(F.min("visitor_uuid").alias("visitor_uuid"))
    groups = connected_groups(logins.join(users.withColumnRenamed("visitor_uuid", "b"), "user_id")
                                    .select(F.col("visitor_uuid").alias("a"), "b")) \
        .select(F.col("node").alias("visitor_uuid"), "leader")
    leader = F.coalesce("leader", "visitor_uuid").alias("leader")
    visitors = seen.join(groups, "visitor_uuid", "left").select("visitor_uuid", leader, "first_seen")
    placed = orders.groupBy("user_id").agg(F.count("*").alias("orders"))
    bought = (users.join(placed, "user_id", "left").join(groups, "visitor_uuid", "left").select(leader, "orders")
                   .groupBy("leader").agg(F.count("*").alias("users"), F.sum("orders").alias("orders")))
    people = visitors.groupBy("leader").agg(F.min("visitor_uuid").alias("person_id"), F.count("*").alias("visitors"),
                                            F.min("first_seen").alias("first_seen")).join(bought, "leader", "left")
    return visitors.select("visitor_uuid", "leader").join(people, "leader").select(
        "visitor_uuid", "person_id", "visitors", F.coalesce("users", F.lit(0)).alias("users"), "first_seen",
        F.coalesce("orders", F.lit(0)).alias("orders"))


def demand_forecast(orders: DataFrame, as_of: dt.datetime | str = "2021-12-04 00:00:00") -> DataFrame:
    """Expected orders per city and hour of the four weeks from ``as_of`` on.

    The city's mean at that hour of the day over the last twelve weeks, times
    how busy the weekday is across all cities: single cities have too few orders
    an hour to tell their own weekdays apart."""
    start = wall_clock(as_of)
    earlier = orders.filter((F.col("order_dt") < start) & F.col("city_id").isNotNull())
    recent = earlier.filter(F.col("order_dt") >= start - F.make_dt_interval(F.lit(FORECAST_HISTORY_DAYS)))
    counts = recent.groupBy("city_id", F.weekday("order_dt").alias("weekday"), F.hour("order_dt").alias("hour")) \
                   .agg(F.count("*").alias("n"))
    hourly = counts.groupBy("city_id", "hour").agg((F.sum("n") / FORECAST_HISTORY_DAYS).alias("mean"))
    weekdays = counts.groupBy("weekday").agg(F.sum("n").alias("n"))
    busy = weekdays.crossJoin(F.broadcast(weekdays.agg(F.sum("n").alias("all")))) \
                   .select("weekday", (F.col("n") * 7 / F.col("all")).alias("factor"))
    hours = F.transform(F.sequence(F.lit(0), F.lit(FORECAST_DAYS * 24 - 1)),
                        lambda h: F.date_trunc("hour", start).cast("timestamp_ntz") + F.make_dt_interval(hours=h))
    ahead = earlier.select("city_id").distinct().select("city_id", F.explode(hours).alias("hour_start")) \
                   .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    expected = F.coalesce("mean", F.lit(0.0)) * F.coalesce("factor", F.lit(0.0))
    return ahead.join(hourly, ["city_id", "hour"], "left").join(busy, "weekday", "left").select(
        "city_id", "hour_start", expected.alias("expected_orders"))


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of first order and months since.

    Orders are combined per customer and month first, so even the busiest
    customer has no more rows than months.
    """
    monthly = orders.groupBy("user_id", F.trunc("order_dt", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("final_cost").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    cohorts = (monthly.withColumn("cohort_month", first)
                      .groupBy("cohort_month", (_months(F.col("month")) - _months(F.col("cohort_month"))).alias("months_later"))
                      .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"),
                           F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    # everyone of a cohort ordered in its first month
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("customers") / size)


def visitor_sessions(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each visitor's events split where nothing happens for more than ``gap_minutes``.

    Events of one clock slot as long as the gap always belong together.  They
    are combined first, so that a crawler with a large share of the log has
    as few rows to put in order as there are slots.
    """
    slot = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("datetime"))
    slots = (logs.groupBy("visitor_uuid", (slot - F.pmod(slot, F.lit(gap_minutes * 60_000_000))).alias("slot"))
                 .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"),
                      F.count_distinct("log_id").alias("events")))
    in_order = Window.partitionBy("visitor_uuid").orderBy("slot")
    is_new = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    sessions = (slots.withColumn("is_new", F.coalesce(is_new.cast("int"), F.lit(0)))
                     .withColumn("session", F.sum("is_new").over(in_order))
                     .groupBy("visitor_uuid", "session")
                     .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                          F.sum("events").alias("events")))
    return sessions.select("visitor_uuid", "session_start", "session_end", "events",
                           F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).alias("duration_seconds"))


# ---------------------------------------------------------------- jobs

def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_reconciliation(*[read_table(spark, root, t) for t in ("food_orders", "order_statuses", "payments")])


def order_intake_job(spark: SparkSession, root: str, requests: DataFrame, as_of: dt.datetime | str = "2022-01-01 00:00:00",
                     batch_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Take in ``requests`` and publish their orders, paid statuses and payments together.

    Ids follow the largest ones stored or taken in before; repeating a batch
    replaces it.  A payments table without ``payment_timestamp`` is published
    once more, with that column, by the first batch.  Returns the new orders with their payments."""
    out = out_dir or job_dir(spark, "order_intake", root)
    batch = batch_id or f"intake-{as_of}".replace(":", "").replace(" ", "T")
    stored = spark.read.parquet(table_path(root, "payments"))

    def last_id(table: DataFrame, name: str, column: str) -> int:
        ids = table.select(column)
        if published(spark, out):
            earlier = read_committed(spark, out, name, keep_batch=True)
            ids = ids.unionByName(earlier.filter(F.col("batch_id") != batch).select(column))
        return ids.agg(F.max(column)).first()[0] or 0

    orders, statuses, payments = order_intake(
        requests, last_id(read_table(spark, root, "food_orders"), "food_orders_appended", "order_id"),
        last_id(stored, "payments_appended", "payment_id"), as_of)
    tables = {"food_orders_appended": orders, "order_statuses_appended": statuses, "payments_appended": payments}
    if "payment_timestamp" not in stored.columns and not any(
            "payments" in m.tables and m.batch_id != batch for m in published(spark, out)):
        tables["payments"] = add_column(stored, "payment_timestamp", "timestamp_ntz")
    commit_batches(spark, out, batch, tables)
    return read_committed(spark, out, "food_orders_appended", batch).join(
        read_committed(spark, out, "payments_appended", batch), "order_id")


def partner_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    lines = order_line_prices(*[read_table(spark, root, t) for t in ("food_orders", "order_items", "dishes_prices")])
    return partner_monthly_sales(lines, read_table(spark, root, "dishes"), read_table(spark, root, "partners"))


def dish_companions_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return dish_companions(read_table(spark, root, "order_items"), read_table(spark, root, "dishes"), k)


def customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(read_table(spark, root, "food_orders"))


def visitor_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_sessions(read_table(spark, root, "user_logs"))


def price_change_effect_job(spark: SparkSession, root: str, from_date: dt.date | str = "2021-04-29",
                            to_date: dt.date | str = "2021-12-04") -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("food_orders", "order_items", "dishes_prices")]
    return price_change_effect(*tables, from_date, to_date)


def customer_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_identities(read_table(spark, root, "user_logs"), read_table(spark, root, "food_orders"))


def demand_forecast_job(spark: SparkSession, root: str, as_of: dt.datetime | str = "2021-12-04 00:00:00") -> DataFrame:
    return demand_forecast(read_table(spark, root, "food_orders"), as_of)
