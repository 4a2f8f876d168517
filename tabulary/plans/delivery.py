"""Food delivery: orders, their status log, payments, dishes and prices,
users and the site activity log.

Point lookups and filters are written so Parquet can push them down
(ranges instead of functions of a column); joins against the status log
go through the small filtered side first; data-dependent defaults (the
busiest user, the busiest visitor) are resolved to one literal first so
the main scan filters on it directly.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import strict_date, whole_years
from tabulary.operators.intervals import interval_overlaps, value_on_day
from tabulary.operators.numbering import dense_index
from tabulary.operators.tables import Rule, constraint_violations
from tabulary.sources.sinks import (commit_batches, job_dir, overwrite_dates, published, read_committed,
                                    write_bucketed, write_snapshot, write_sorted)
from tabulary.sources.tables import read_table

# Order status ids.
STATUS_CREATED, STATUS_PAID, STATUS_COOKING, STATUS_DELIVERING, STATUS_DELIVERED, STATUS_CANCELLED = 1, 2, 3, 4, 5, 6

# Age bands in match order: (label, lowest age, highest age); other ages fall in the last.
AGE_BANDS = (("0-20", 0, 20), ("20-30", 20, 30), ("30-40", 30, 40))
OTHER_AGE_BAND = "40-100"

# Labels of the per-category price means.
CATEGORY_LABELS = (("fish", "average price with fish"), ("meat", "average price with meat"),
                   ("spicy", "average price of spicy food"))


def _d(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def wall_clock(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal.  Built from text, so neither the Python
    process's nor the session's time zone can shift it."""
    return F.lit(_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def _midnight(day: dt.date | str) -> Column:
    d = _d(day)
    return wall_clock(dt.datetime(d.year, d.month, d.day))


# ---------------------------------------------------------------- defaults

def busiest(df: DataFrame, key: str) -> str | None:
    """The ``key`` value with the most rows (ties: the smallest); one row reaches the driver."""
    top = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNotNull()) \
            .orderBy(F.col("n").desc(), key).select(key).first()
    return None if top is None else top[0]


# ---------------------------------------------------------------- status log

def paid_order_ids(statuses: DataFrame) -> DataFrame:
    return statuses.filter(F.col("status_id") == STATUS_PAID).select("order_id").distinct()


def latest_status_rows(statuses: DataFrame) -> DataFrame:
    """Status rows at their order's latest time (ties and repeats kept).

    The per-order maximum is a map-side combined aggregate, joined back on
    (order_id, status_dt); unlike a window, an order with very many rows is
    never sorted in one task, and adaptive execution can split it in the join.
    """
    latest = statuses.groupBy("order_id").agg(F.max("status_dt").alias("status_dt"))
    return statuses.join(latest, ["order_id", "status_dt"], "left_semi")


def current_order_status(statuses: DataFrame) -> DataFrame:
    """Distinct (status_id, status_dt) at each order's latest status time.

    The latest time per order and status is combined before the shuffle and
    leaves a handful of rows per order to compare.
    """
    latest = statuses.groupBy("order_id", "status_id").agg(F.max("status_dt").alias("status_dt"))
    return (latest.withColumn("_last", F.max("status_dt").over(Window.partitionBy("order_id")))
                  .filter(F.col("status_dt") == F.col("_last")).drop("_last")
                  .filter(F.col("order_id").isNotNull()))


def order_info(orders: DataFrame, statuses: DataFrame, user_id: str) -> DataFrame:
    """A user's orders with their latest status rows (ties and repeats kept).

    The status log is read once; ranks of 1 are cut out before rows are shuffled."""
    mine = orders.filter(F.col("user_id") == user_id).select("order_id", "order_dt", "final_cost")
    turn = F.rank().over(Window.partitionBy("order_id").orderBy(F.desc("status_dt")))
    return (statuses.join(mine, "order_id").withColumn("_turn", turn).filter("_turn = 1")
                    .select("order_id", "order_dt", "final_cost", "status_id"))


def _unpaid_city_orders(orders: DataFrame, statuses: DataFrame, city_id: int) -> DataFrame:
    city = orders.filter(F.col("city_id") == city_id).select("order_id")
    return city.join(paid_order_ids(statuses), "order_id", "left_anti")


def unpaid_status_rows(orders: DataFrame, statuses: DataFrame, city_id: int = 1) -> DataFrame:
    """Status rows of the city's never-paid orders (each repeated row counts)."""
    unpaid = _unpaid_city_orders(orders, statuses, city_id)
    return statuses.select("order_id").join(unpaid, "order_id", "left_semi") \
                   .agg(F.count(F.lit(1)).alias("n"))


def unpaid_orders(orders: DataFrame, statuses: DataFrame, city_id: int = 1) -> DataFrame:
    """The city's orders never paid, orders without any status included."""
    return _unpaid_city_orders(orders, statuses, city_id).agg(F.count(F.lit(1)).alias("n"))


def unpaid_orders_by_city(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    paid = paid_order_ids(statuses).withColumn("_paid", F.lit(True))
    j = orders.filter(F.col("city_id").isNotNull()).select("order_id", "city_id").join(paid, "order_id", "left")
    return j.groupBy("city_id").agg(F.count(F.lit(1)).alias("orders"),
                                    F.count_if(F.col("_paid").isNull()).alias("unpaid_orders"))


# ---------------------------------------------------------------- revenue

def _money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(28,2)")


def cities_by_sales(orders: DataFrame, from_ts: dt.datetime | str = "2021-06-01 00:00:00",
                    to_ts: dt.datetime | str = "2021-06-02 00:00:00") -> DataFrame:
    """Cities ranked by revenue of orders in [from_ts, to_ts).  The ranking
    window runs over the per-city aggregate, one row per city."""
    rows = orders.filter((F.col("order_dt") >= wall_clock(from_ts))
                         & (F.col("order_dt") < wall_clock(to_ts))
                         & F.col("city_id").isNotNull())
    totals = rows.groupBy("city_id").agg(_money_sum("final_cost").alias("total"))
    w = Window.orderBy(F.col("total").desc(), "city_id")
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "city_id", "total")


def city_sales_by_day(orders: DataFrame) -> DataFrame:
    """Per calendar day, cities ranked by revenue (ties by city id)."""
    totals = orders.filter(F.col("city_id").isNotNull()) \
        .groupBy(F.to_date("order_dt").alias("order_date"), "city_id") \
        .agg(_money_sum("final_cost").alias("total"))
    w = Window.partitionBy("order_date").orderBy(F.col("total").desc(), "city_id")
    return totals.select("order_date", "city_id", F.row_number().over(w).cast("int").alias("rank"), "total")


def user_order_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("final_cost").alias("spent"),
        F.min("order_dt").alias("first_order"), F.max("order_dt").alias("last_order"))
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "spent",
        "first_order", "last_order")


def user_order_count(orders: DataFrame, user_id: str) -> DataFrame:
    return orders.filter(F.col("user_id") == user_id).agg(F.count(F.lit(1)).alias("n"))


def max_min_payment(orders: DataFrame, payments: DataFrame, city_id: int = 2) -> DataFrame:
    """Largest and smallest payment received for a city's orders."""
    city = orders.filter(F.col("city_id") == city_id).select("order_id")
    return payments.join(city, "order_id", "left_semi").agg(
        F.max("payment_sum").alias("max_payment"), F.min("payment_sum").alias("min_payment"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of final cost per city (mergeable
    sketches, so a hot city is pre-combined on the map side)."""
    q = F.percentile_approx(F.col("final_cost").cast("double"), [0.5, 0.9], accuracy)
    return orders.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(q.alias("q")) \
                 .select("city_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- dishes and prices

def _current_prices(prices: DataFrame, dishes: DataFrame) -> DataFrame:
    return prices.filter(F.col("date_end").isNull()).select("dishes_id", "price") \
                 .join(dishes.select(F.col("object_id").alias("dishes_id"), "fish", "meat", "spicy"), "dishes_id")


def _mean_double(c: Column) -> Column:
    return (F.sum(c) / F.count(c)).cast("double")


def avg_price_by_category_wide(dishes: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean current price of fish, meat and spicy dishes, one pass, one row."""
    cur = _current_prices(prices, dishes)
    return cur.agg(*[_mean_double(F.when(F.col(flag) == 1, F.col("price"))).alias(f"avg_{flag}_price")
                     for flag in ("fish", "meat", "spicy")])


def avg_price_by_category(dishes: DataFrame, prices: DataFrame) -> DataFrame:
    """The same means as three labelled rows, ascending, NULL last."""
    wide = avg_price_by_category_wide(dishes, prices)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"avg_{flag}_price").alias("avg_price"))
        for flag, label in CATEGORY_LABELS])).alias("r")).select("r.*")
    return stacked.orderBy(F.col("avg_price").asc_nulls_last(), "label")


def expensive_dishes(prices: DataFrame, threshold: str | float = "1000.00") -> DataFrame:
    """Share (0-1) of current price rows above ``threshold``; NULL if none."""
    cur = prices.filter(F.col("date_end").isNull())
    thr = F.lit(str(threshold)).cast("decimal(18,2)")
    return cur.agg(F.try_divide(F.count_if(F.col("price") > thr).cast("double"),
                                F.count(F.lit(1)).cast("double")).alias("share"))


def average_dish_price(dishes: DataFrame, prices: DataFrame, rest: str | None,
                       as_of: dt.date | str = "2021-06-15") -> DataFrame:
    """Mean price valid on ``as_of`` of dishes whose partner id contains
    ``rest`` (None matches no partner)."""
    d = F.lit(_d(as_of))
    match = F.col("rest_id").contains(rest) if rest is not None else F.lit(False)
    partner = dishes.filter(match).select(F.col("object_id").alias("dishes_id"))
    valid = prices.filter((F.col("date_begin") <= d) & (F.col("date_end").isNull() | (F.col("date_end") >= d)))
    return valid.join(partner, "dishes_id").agg(_mean_double(F.col("price")).alias("avg_price"))


def salads(dishes: DataFrame, prefix: str = "salat") -> DataFrame:
    return dishes.filter(F.col("name").startswith(prefix)).select("object_id", "name")


def dishes_above_avg_sales(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Quantities of items selling above the mean per item, regrouped by dish name.

    One aggregation per item; the mean is a one-row aggregate compared in
    exact integer arithmetic (total * items > sum of totals)."""
    totals = items.groupBy("item").agg(F.sum("count").alias("total"))
    stats = totals.agg(F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_items"))
    above = totals.crossJoin(F.broadcast(stats)).filter(
        F.col("total").cast("decimal(38,0)") * F.col("_items") > F.col("_sum"))
    named = above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item")
    return named.groupBy("name").agg(F.sum("total").cast("bigint").alias("orders_quantity")) \
                .orderBy(F.col("orders_quantity").desc(), "name")


def partners_by_type(partners: DataFrame, cities: DataFrame, partner_type: str, city_name: str) -> DataFrame:
    """Partners of a type, whatever its case and outer spaces, in every city of that name."""
    wanted = cities.filter(F.col("city_name") == city_name)
    return (partners.filter(F.lower(F.trim("type")) == partner_type.strip().lower()).join(wanted, "city_id")
                    .select(F.col("id").alias("partner_id"), "chain", F.trim("type").alias("type"), "city_id", "city_name"))


def order_line_prices(orders: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Each order line priced at the dish price valid on the order's day."""
    lines = items.join(orders.select("order_id", F.to_date("order_dt").alias("order_date")), "order_id")
    unit = value_on_day(lines, "item", "order_date", prices, "dishes_id", "price", "date_begin", "date_end")
    return lines.join(unit, ["item", "order_date"], "left").select(
        "order_id", "item", "count", "order_date", F.col("price").alias("unit_price"),
        (F.col("price") * F.col("count")).cast("decimal(29,2)").alias("line_total"))


# ---------------------------------------------------------------- users

def users_with_birth_date(users: DataFrame) -> DataFrame:
    return users.withColumn("birth_date", strict_date("birth_date"))


def retype_birth_dates(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users with a DATE birth date, rejected non-null texts with user_id)."""
    typed = users.withColumn("birth", strict_date("birth_date"))
    rejected = typed.filter(F.col("birth_date").isNotNull() & F.col("birth").isNull()) \
                    .select("user_id", F.col("birth_date").alias("raw_birth_date"))
    good = typed.select("user_id", "first_name", "last_name", "city_id", "gender", F.col("birth").alias("birth_date"))
    return good, rejected


def birthdays_on_date(users: DataFrame, city_id: int = 4, day: int = 31, month: int = 12) -> DataFrame:
    u = users_with_birth_date(users).filter(F.col("city_id") == city_id)
    return u.filter((F.dayofmonth("birth_date") == day) & (F.month("birth_date") == month)) \
            .select("user_id", "first_name", "last_name", "city_id", "gender")


def birthday_users(users: DataFrame, city_id: int = 1, as_of: dt.date | str = "2021-12-30",
                   window: int = 3) -> DataFrame:
    """Users whose full birth date lies within ``window`` days of ``as_of``."""
    d = F.lit(_d(as_of))
    u = users_with_birth_date(users).filter(F.col("city_id") == city_id)
    return u.filter(F.col("birth_date").between(F.date_sub(d, window), F.date_add(d, window))) \
            .select("user_id", F.datediff(d, F.col("birth_date")).cast("int").alias("days"))


def birthday_window_users(users: DataFrame, city_id: int = 1, as_of: dt.date | str = "2021-12-30",
                          window: int = 3) -> DataFrame:
    """Users whose birthday (29 Feb on 28 Feb in other years) falls within
    ``window`` days of ``as_of``, across year ends."""
    day = _d(as_of)
    d = F.lit(day)
    u = users_with_birth_date(users).filter((F.col("city_id") == city_id) & (F.col("birth_date") <= d))
    deltas = [F.datediff(F.add_months("birth_date", (F.lit(day.year + k) - F.year("birth_date")) * 12), d)
              for k in (-1, 0, 1)]
    cands = F.filter(F.array(*[F.struct(F.abs(x).alias("a"), (-x).alias("neg"), x.alias("v")) for x in deltas]),
                     lambda s: s.a <= window)
    best = F.array_min(cands)
    return u.select("user_id", best.alias("b")).filter(F.col("b").isNotNull()) \
            .select("user_id", F.col("b.v").cast("int").alias("days_until"))


def users_by_last_name(users: DataFrame, names: list[str]) -> DataFrame:
    return users.filter(F.col("last_name").isin(list(names))).select("user_id", "first_name") \
                .orderBy(F.col("user_id").desc())


def age_band(age: Column) -> Column:
    """First matching band; NULL and negative ages fall in the last band."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_AGE_BAND)


# ---------------------------------------------------------------- age-band preferences

def order_line_counts(orders: DataFrame, users: DataFrame, items: DataFrame, dishes: DataFrame,
                      before: Column | None = None) -> DataFrame:
    """Per order: its buyer's birth date, its time, and how many of its lines
    name a known dish, and how many of those are spicy, fish or meat.

    Lines are counted per order straight after the dish lookup (a map-side
    combined aggregate), so the joins with orders and users carry one row
    per order instead of one per line.
    """
    flags = dishes.select(F.col("object_id").alias("item"), "spicy", "fish", "meat")
    per_order = items.select("order_id", "item").join(flags, "item").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(_flag_lines(f)).alias(f) for f in ("spicy", "fish", "meat")])
    o = orders.select("order_id", "user_id", "order_dt")
    if before is not None:
        o = o.filter(F.col("order_dt") < before)
    u = users_with_birth_date(users).select("user_id", "birth_date")
    return (per_order.join(o, "order_id").join(u, "user_id")
                     .select("order_id", "birth_date", "order_dt", "lines", "spicy", "fish", "meat"))


def _shares(n: Column, k: Column) -> Column:
    """``k`` of ``n`` in percent, rounded half up to 2 places from the exact ratio."""
    doubled, half_up = (n * 2).cast("bigint"), (k * 20000 + n).cast("bigint")
    return (F.round((half_up - half_up % doubled) / doubled).cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def _flag_lines(flag: str) -> Column:
    return F.when(F.col(flag) == 1, 1).otherwise(0)


def age_group_preferences(orders: DataFrame, users: DataFrame, items: DataFrame, dishes: DataFrame,
                          as_of: dt.date | str = "2021-10-01") -> DataFrame:
    """Share of order lines that are spicy, fish or meat per age band, over
    orders before ``as_of``, ages at ``as_of``, labelled the day before."""
    day = _d(as_of)
    per_order = order_line_counts(orders, users, items, dishes, _midnight(day))
    return preference_shares(per_order, day)


def preference_shares(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """Shares per age band at ``as_of`` from counts of lines by birth date."""
    banded = counts.withColumn("age_group", age_band(whole_years(F.col("birth_date"), F.lit(as_of))))
    agg = banded.groupBy("age_group").agg(
        F.sum("lines").alias("n"), *[F.sum(f).alias(f) for f in ("spicy", "fish", "meat")])
    return agg.select(F.lit(as_of - dt.timedelta(days=1)).alias("report_date"), "age_group",
                      *[_shares(F.col("n"), F.col(f)).alias(f"{f}_percentage") for f in ("spicy", "fish", "meat")])


def _band_threshold(birth: Column, years: int) -> Column:
    """First day on which a person born on ``birth`` is ``years`` whole years old
    (29 February birthdays turn on 1 March in other years)."""
    same_day = F.add_months(birth, 12 * years)
    return F.when(F.dayofmonth(same_day) != F.dayofmonth(birth), F.date_add(same_day, 1)).otherwise(same_day)


def age_group_preferences_backfill(orders: DataFrame, users: DataFrame, items: DataFrame, dishes: DataFrame,
                                   from_date: dt.date | str = "2021-04-02",
                                   to_date: dt.date | str = "2022-01-01") -> DataFrame:
    """The daily rollup for every ``as_of`` in [from_date, to_date] in one pass.

    A line counts for every as_of after its order day, in the band its
    buyer's age has on that as_of.  Per birth date the band is constant on
    at most five as_of intervals, so each (birth date, first day) aggregate
    becomes at most five +/- events; events are summed per (band, day),
    clipped to the range, and a running sum per band gives every day's
    totals.  The work is one aggregation of the lines, not one per day.
    """
    start, end = _d(from_date), _d(to_date)
    per_order = order_line_counts(orders, users, items, dishes, _midnight(end))
    cohorts = per_order.groupBy("birth_date", F.date_add(F.to_date("order_dt"), 1).alias("first_as_of")).agg(
        F.sum("lines").alias("n"), *[F.sum(f).alias(f) for f in ("spicy", "fish", "meat")])
    b = F.col("birth_date")
    far_past, far_future = F.lit(start), F.lit(end)  # spans are clipped to the range anyway
    t21, t31, t41 = (_band_threshold(b, y) for y in (21, 31, 41))
    last_negative = F.add_months(b, -12)
    bands = F.when(b.isNull(), F.array(F.struct(F.lit(OTHER_AGE_BAND).alias("g"), far_past.alias("lo"),
                                                far_future.alias("hi")))).otherwise(F.array(
        F.struct(F.lit(OTHER_AGE_BAND).alias("g"), far_past.alias("lo"), last_negative.alias("hi")),
        F.struct(F.lit("0-20").alias("g"), F.date_add(last_negative, 1).alias("lo"), F.date_sub(t21, 1).alias("hi")),
        F.struct(F.lit("20-30").alias("g"), t21.alias("lo"), F.date_sub(t31, 1).alias("hi")),
        F.struct(F.lit("30-40").alias("g"), t31.alias("lo"), F.date_sub(t41, 1).alias("hi")),
        F.struct(F.lit(OTHER_AGE_BAND).alias("g"), t41.alias("lo"), far_future.alias("hi"))))
    spans = cohorts.select("*", F.explode(bands).alias("s")).select(
        F.col("s.g").alias("age_group"),
        F.greatest(F.col("s.lo"), F.col("first_as_of"), F.lit(start)).alias("lo"),
        F.least(F.col("s.hi"), F.lit(end)).alias("hi"), "n", "spicy", "fish", "meat").filter(F.col("lo") <= F.col("hi"))
    measures = ("n", "spicy", "fish", "meat")
    events = spans.select("age_group", F.explode(F.array(
        F.struct(F.col("lo").alias("day"), *[F.col(m).alias(m) for m in measures]),
        F.struct(F.date_add("hi", 1).alias("day"), *[(-F.col(m)).alias(m) for m in measures]))).alias("e")) \
        .select("age_group", "e.*").filter(F.col("day") <= F.lit(end))
    deltas = events.groupBy("age_group", "day").agg(*[F.sum(m).alias(m) for m in measures])
    spark = orders.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    groups = spark.createDataFrame([(g,) for g in [b_[0] for b_ in AGE_BANDS] + [OTHER_AGE_BAND]], "age_group string")
    grid = groups.crossJoin(days).join(deltas, ["age_group", "day"], "left")
    running = Window.partitionBy("age_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.select("age_group", "day", *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).alias(m)
                                              for m in measures])
    return totals.filter(F.col("n") > 0).select(
        F.date_sub("day", 1).alias("report_date"), "age_group",
        *[_shares(F.col("n"), F.col(f)).alias(f"{f}_percentage") for f in ("spicy", "fish", "meat")])


def delivery_times_by_city(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per calendar day and city: delivered orders and the mean and longest
    minutes from order time to the first 'delivered' status.

    The first delivery time is a per-order minimum (map-side combined), so
    the join with orders carries one row per delivered order.
    """
    delivered = statuses.filter(F.col("status_id") == STATUS_DELIVERED) \
                        .groupBy("order_id").agg(F.min("status_dt").alias("delivered_at"))
    j = orders.filter(F.col("city_id").isNotNull()).select("order_id", "order_dt", "city_id") \
              .join(delivered, "order_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_dt"), F.col("delivered_at"))
    per_day = j.groupBy(F.to_date("order_dt").alias("order_date"), "city_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum(micros).alias("_total"), F.max(micros).alias("_max"))
    # Integer sums are exact in any order, so the mean does not depend on partitioning.
    return per_day.select("order_date", "city_id", "delivered_orders",
                          (F.col("_total") / F.col("delivered_orders") / 60e6).alias("avg_minutes"),
                          (F.col("_max") / 60e6).alias("max_minutes"))


# Status names, by status id, for per-status columns.
STATUS_NAMES = ((STATUS_CREATED, "created"), (STATUS_PAID, "paid"), (STATUS_COOKING, "cooking"),
                (STATUS_DELIVERING, "delivering"), (STATUS_DELIVERED, "delivered"),
                (STATUS_CANCELLED, "cancelled"))


def order_status_counts_by_city(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per calendar day and city: orders, and how many of them ever reached
    each status.  Per-order status flags are a map-side combined aggregate,
    so the join with orders carries one row per order."""
    flags = statuses.groupBy("order_id").agg(*[
        F.max(F.when(F.col("status_id") == sid, 1).otherwise(0)).alias(name) for sid, name in STATUS_NAMES])
    j = orders.filter(F.col("city_id").isNotNull()).select("order_id", "order_dt", "city_id") \
              .join(flags, "order_id", "left")
    return j.groupBy(F.to_date("order_dt").alias("order_date"), "city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(F.coalesce(F.col(name), F.lit(0))).cast("bigint").alias(name) for _, name in STATUS_NAMES])


# Funnel stages of the site activity log, in order.
FUNNEL_STAGES = ("view_menu", "add_to_cart", "checkout", "payment")


def daily_funnel(logs: DataFrame) -> DataFrame:
    """Per day: distinct visitors reaching each funnel stage.

    Distinct (day, stage, visitor) triples are formed first, so a visitor
    with very many events (a crawler) collapses map-side.
    """
    seen = logs.filter(F.col("event").isin(*FUNNEL_STAGES)) \
               .select(F.to_date("datetime").alias("day"), "event", "visitor_uuid").distinct()
    return seen.groupBy("day").agg(*[F.count_if(F.col("event") == st).alias(f"{st}_visitors")
                                     for st in FUNNEL_STAGES])


# ---------------------------------------------------------------- activity log

def user_actions(logs: DataFrame, visitor: str) -> DataFrame:
    return logs.filter(F.col("visitor_uuid") == visitor).select("event", "datetime").orderBy("datetime")


def logs_after_date(logs: DataFrame, as_of: dt.date | str = "2021-12-30") -> DataFrame:
    """Rows dated on a day after ``as_of`` (a range predicate Parquet can push down)."""
    return logs.filter(F.col("datetime") >= _midnight(_d(as_of) + dt.timedelta(days=1)))


def user_logs_duplicates(logs: DataFrame) -> DataFrame:
    return logs.groupBy("log_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def approx_daily_visitors(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (mergeable, map-side combined)."""
    return logs.groupBy(F.to_date("datetime").alias("day")).agg(
        F.approx_count_distinct("visitor_uuid", rsd).cast("double").alias("visitors_estimate"))


def quarter_label(ts: Column) -> Column:
    return F.concat(F.year(ts).cast("string"), F.lit("q"), F.quarter(ts).cast("string"))


def partition_user_logs(logs: DataFrame, path: str) -> DataFrame:
    """Write the log partitioned by quarter, sorted by (visitor, time) inside
    each partition; return rows per quarter as written.

    Range partitioning on (quarter, visitor, time) gives every task one
    contiguous slice, so files do not fragment and a hot visitor is split
    across tasks by time.
    """
    keyed = logs.withColumn("quarter", quarter_label(F.col("datetime")))
    (keyed.repartitionByRange("quarter", "visitor_uuid", "datetime")
          .sortWithinPartitions("quarter", "visitor_uuid", "datetime")
          .write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("quarter").parquet(path))
    written = logs.sparkSession.read.parquet(path)
    return written.groupBy(F.col("quarter").cast("string").alias("quarter")).agg(F.count(F.lit(1)).alias("rows"))


def quarters_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Quarter labels (yyyy'q'n) of every quarter that [start, end) touches."""
    labels, y, q = [], start.year, (start.month - 1) // 3 + 1
    last = (end - dt.timedelta(microseconds=1))
    while (y, q) <= (last.year, (last.month - 1) // 3 + 1):
        labels.append(f"{y}q{q}")
        y, q = (y + 1, 1) if q == 4 else (y, q + 1)
    return labels


def read_logs_between(spark: SparkSession, path: str, from_ts: dt.datetime | str,
                      to_ts: dt.datetime | str) -> DataFrame:
    """Rows of the quarter layout with from_ts <= datetime < to_ts.

    The quarter predicate is derived from the range, so only the partitions
    of the quarters it touches are listed and read.
    """
    start, end = _ts(from_ts), _ts(to_ts)
    logs = spark.read.parquet(path).withColumn("quarter", F.col("quarter").cast("string"))
    return logs.filter(F.col("quarter").isin(quarters_between(start, end))
                       & (F.col("datetime") >= wall_clock(start)) & (F.col("datetime") < wall_clock(end)))


# Lookup keys of the delivery tables: the columns point queries filter on.
LOOKUP_KEYS = {"food_orders": ["user_id", "order_id"], "order_statuses": ["order_id", "status_dt"],
               "user_logs": ["visitor_uuid", "datetime"], "order_items": ["order_id"]}

# Further columns that point queries filter on, served by Bloom filters.
BLOOM_KEYS = {"food_orders": ["order_id"], "user_logs": ["log_id"]}

# Tables that are joined on order_id.
ORDER_TABLES = ("food_orders", "order_statuses", "order_items", "payments")


def layout_for_lookups_job(spark, root, out_dir: str | None = None, num_files: int | None = None):
    """Rewrite the delivery tables sorted on their lookup keys under
    ``out_dir`` (same table names), with Bloom filters on other ids, so per-user,
    per-order and per-visitor lookups read a few files and row groups.  Returns (table, rows, files)."""
    out = out_dir or job_dir(spark, "lookup_layout", root)
    summary = []
    for name, keys in LOOKUP_KEYS.items():
        written = write_sorted(_t(spark, root, name), f"{out}/{name}.parquet", keys, num_files, BLOOM_KEYS.get(name, ()))
        summary.append((name, *written.agg(F.count("*"), F.count_distinct("_metadata.file_path")).first()))
    return spark.createDataFrame(summary, "table string, rows bigint, files bigint")


def bucketed_order_tables(spark, root, out_dir: str, buckets: int, prefix: str = "") -> dict[str, DataFrame]:
    """Orders and everything joined to them, bucketed by order_id under ``out_dir``
    and registered in the catalog as ``<prefix><table>``.

    Passed to the transforms of this module, they are joined without a shuffle.
    """
    return {name: write_bucketed(_t(spark, root, name), f"{prefix}{name}", f"{out_dir}/{name}", "order_id", buckets)
            for name in ORDER_TABLES}


def layout_for_joins_job(spark, root, out_dir: str | None = None, buckets: int | None = None):
    """Lay the order tables out by order_id, then report per city its orders and
    how many were never paid, read from that layout: (city_id, orders, unpaid_orders).

    ``buckets`` defaults to the number of shuffle partitions.  The tables stay
    in the catalog under names that are the same for equal ``root`` only.
    """
    out = out_dir or job_dir(spark, "join_layout", root)
    tables = bucketed_order_tables(spark, root, out, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   f"orders_{hashlib.md5(root.encode()).hexdigest()[:12]}_")
    return unpaid_orders_by_city(tables["food_orders"], tables["order_statuses"])


# ---------------------------------------------------------------- quality reports

def _multiplicity(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("m"))


def _rule(df: DataFrame, rule: str, key: Column, n: Column) -> DataFrame:
    return df.groupBy(key.cast("string").alias("key")).agg(n.alias("n")).select(
        F.lit(rule).alias("rule"), "key", F.col("n").cast("bigint"))


def order_integrity_violations(orders: DataFrame, statuses: DataFrame, items: DataFrame,
                               dishes: DataFrame, users: DataFrame) -> DataFrame:
    """(rule, key, n) for orphan status and item rows, unknown dishes and users,
    orders without status, bad quantities and repeated rows."""
    st = _multiplicity(statuses)
    it = _multiplicity(items)
    order_ids = orders.select("order_id")
    st_ids = statuses.select("order_id").distinct()
    parts = [
        _rule(st.join(order_ids, "order_id", "left_anti"), "orphan_status", F.col("order_id"), F.sum("m")),
        _rule(it.join(order_ids, "order_id", "left_anti"), "orphan_item", F.col("order_id"), F.sum("m")),
        _rule(it.join(dishes.select(F.col("object_id").alias("item")), "item", "left_anti"),
              "unknown_dish", F.col("item"), F.sum("m")),
        _rule(orders.select("user_id").join(users.select("user_id"), "user_id", "left_anti"),
              "unknown_user", F.col("user_id"), F.count(F.lit(1))),
        _rule(order_ids.join(st_ids, "order_id", "left_anti"), "order_without_status", F.col("order_id"),
              F.count(F.lit(1))),
        _rule(it.filter(F.col("count").isNull() | (F.col("count") < 1)), "bad_count", F.col("order_id"), F.sum("m")),
        _rule(st.filter(F.col("m") > 1), "repeated_status_row", F.col("order_id"), F.sum(F.col("m") - 1)),
        _rule(it.filter(F.col("m") > 1), "repeated_item_row", F.col("order_id"), F.sum(F.col("m") - 1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def dish_price_violations(dishes: DataFrame, prices: DataFrame) -> DataFrame:
    """(rule, dishes_id, n) for broken price histories, over distinct rows."""
    rows = _multiplicity(prices)
    open_ = F.col("date_end").isNull()
    per_dish = rows.groupBy("dishes_id").agg(F.count_if(open_).alias("open_rows"))
    valid = rows.filter(open_ | (F.col("date_end") >= F.col("date_begin"))).drop("m")
    overlaps = interval_overlaps(valid, "dishes_id", "date_begin", "date_end", ["price"]) \
        .select("dishes_id", F.col("overlaps").alias("hit"))

    def rule(df: DataFrame, name: str, n: Column) -> DataFrame:
        return df.groupBy("dishes_id").agg(n.alias("n")).select(F.lit(name).alias("rule"), "dishes_id",
                                                                F.col("n").cast("bigint"))
    parts = [
        per_dish.filter(F.col("open_rows") > 1).select(F.lit("several_open").alias("rule"), "dishes_id",
                                                         F.col("open_rows").cast("bigint").alias("n")),
        per_dish.filter(F.col("open_rows") == 0).select(F.lit("no_open").alias("rule"), "dishes_id",
                                                          F.lit(1).cast("bigint").alias("n")),
        rule(rows.filter(F.col("date_end") < F.col("date_begin")), "end_before_begin", F.count(F.lit(1))),
        rule(overlaps.filter("hit"), "overlap", F.count(F.lit(1))),
        rule(rows.join(dishes.select(F.col("object_id").alias("dishes_id")), "dishes_id", "left_anti"),
             "unknown_dish", F.count(F.lit(1))),
        rule(rows.filter(F.col("m") > 1), "repeated_row", F.sum(F.col("m") - 1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


# Device types an order may carry.
DEVICE_TYPES = ("Mobile", "Desktop", "Tablet")
# Status ids the status log may carry.
STATUS_IDS = (STATUS_CREATED, STATUS_PAID, STATUS_COOKING, STATUS_DELIVERING, STATUS_DELIVERED, STATUS_CANCELLED)


def delivery_constraint_violations(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Declared constraints of the order and status tables checked with the
    generic rule report: (table, rule, key, n)."""
    order_rules = [Rule("order_id_unique", "unique", ["order_id"]),
                   Rule("city_id_not_null", "not_null", ["city_id"]),
                   Rule("device_type_known", "in_set", ["device_type"], values=list(DEVICE_TYPES))]
    status_rules = [Rule("status_id_known", "in_set", ["status_id"], values=list(STATUS_IDS)),
                    Rule("order_exists", "foreign_key", ["order_id"], reference=orders,
                         reference_columns=["order_id"])]
    o = constraint_violations(orders.select("order_id", "city_id", "device_type"), order_rules)
    s = constraint_violations(statuses, status_rules)
    return o.select(F.lit("food_orders").alias("table"), "*").unionByName(
        s.select(F.lit("order_statuses").alias("table"), "*"))


# ---------------------------------------------------------------- appends

def number_new_orders(orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Give ``new_orders`` (ordered by their ``pos`` column) ids after the
    current largest order id (1, 2, ... for an empty table)."""
    top = orders.agg(F.max("order_id")).first()[0]
    start = (top or 0) + 1
    numbered = dense_index(new_orders, ["pos"], "order_id", start)
    return numbered.select("order_id", "order_dt", "user_id", "device_type", "city_id",
                           "total_cost", "discount", "final_cost")


def payment_rows(requests: DataFrame, as_of: dt.datetime | str, first_payment_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """(payments, paid status rows) for requests (order_id, payment_sum), in
    order_id order, all stamped with one timestamp."""
    ts = wall_clock(as_of)
    numbered = dense_index(requests, ["order_id"], "payment_id", first_payment_id)
    payments = numbered.select("payment_id", "order_id", F.col("payment_sum").cast("decimal(18,2)"),
                               ts.alias("payment_timestamp"))
    statuses = numbered.select("order_id", F.lit(STATUS_PAID).alias("status_id"), ts.alias("status_dt"))
    return payments, statuses


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current_order_status_job(spark, root):
    return current_order_status(_t(spark, root, "order_statuses"))


def order_info_job(spark, root, user_id: str | None = None):
    orders = _t(spark, root, "food_orders")
    user_id = user_id or busiest(orders.select("user_id"), "user_id")
    return order_info(orders, _t(spark, root, "order_statuses"), user_id)


def unpaid_status_rows_job(spark, root, city_id: int = 1):
    return unpaid_status_rows(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"), city_id)


def unpaid_orders_job(spark, root, city_id: int = 1):
    return unpaid_orders(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"), city_id)


def unpaid_orders_by_city_job(spark, root):
    return unpaid_orders_by_city(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"))


def cities_by_sales_job(spark, root, from_ts="2021-06-01 00:00:00", to_ts="2021-06-02 00:00:00"):
    return cities_by_sales(_t(spark, root, "food_orders"), from_ts, to_ts)


def city_sales_by_day_job(spark, root):
    return city_sales_by_day(_t(spark, root, "food_orders"))


def user_order_summary_job(spark, root):
    return user_order_summary(_t(spark, root, "app_users"), _t(spark, root, "food_orders"))


def user_order_count_job(spark, root, user_id: str | None = None):
    orders = _t(spark, root, "food_orders")
    user_id = user_id or busiest(orders.select("user_id"), "user_id")
    return user_order_count(orders, user_id)


def max_min_payment_job(spark, root, city_id: int = 2):
    return max_min_payment(_t(spark, root, "food_orders"), _t(spark, root, "payments"), city_id)


def approx_order_value_quantiles_job(spark, root):
    return approx_order_value_quantiles(_t(spark, root, "food_orders"))


def avg_price_by_category_job(spark, root):
    return avg_price_by_category(_t(spark, root, "dishes"), _t(spark, root, "dishes_prices"))


def avg_price_by_category_wide_job(spark, root):
    return avg_price_by_category_wide(_t(spark, root, "dishes"), _t(spark, root, "dishes_prices"))


def expensive_dishes_job(spark, root, threshold="1000.00"):
    return expensive_dishes(_t(spark, root, "dishes_prices"), threshold)


def average_dish_price_job(spark, root, rest: str | None = None, as_of="2021-06-15"):
    dishes = _t(spark, root, "dishes")
    if rest is None:
        first = dishes.filter(F.col("object_id") == 1).select("rest_id").first()
        rest = first[0] if first else None
    return average_dish_price(dishes, _t(spark, root, "dishes_prices"), rest, as_of)


def salads_job(spark, root, prefix: str = "salat"):
    return salads(_t(spark, root, "dishes"), prefix)


def dishes_above_avg_sales_job(spark, root):
    return dishes_above_avg_sales(_t(spark, root, "order_items"), _t(spark, root, "dishes"))


def partners_by_type_job(spark, root, partner_type: str = "Кафе", city_name: str | None = None):
    """Partners of a type in the named city, by default the city with the smallest id."""
    cities = _t(spark, root, "cities")
    if city_name is None:
        city_name = cities.agg(F.min_by("city_name", "city_id")).first()[0] or ""
    return partners_by_type(_t(spark, root, "partners"), cities, partner_type, city_name)


def order_line_prices_job(spark, root):
    return order_line_prices(_t(spark, root, "food_orders"), _t(spark, root, "order_items"),
                             _t(spark, root, "dishes_prices"))


def retype_birth_dates_job(spark, root, out_dir: str | None = None):
    """Write the retyped users table and the rejected birth-date texts."""
    out = out_dir or job_dir(spark, "retype_birth_dates", root)
    good, rejected = retype_birth_dates(_t(spark, root, "app_users"))
    write_snapshot(rejected, f"{out}/rejected_birth_dates")
    return write_snapshot(good, f"{out}/users")


def birthdays_on_date_job(spark, root, city_id: int = 4, day: int = 31, month: int = 12):
    return birthdays_on_date(_t(spark, root, "app_users"), city_id, day, month)


def birthday_users_job(spark, root, city_id: int = 1, as_of="2021-12-30"):
    return birthday_users(_t(spark, root, "app_users"), city_id, as_of)


def birthday_window_users_job(spark, root, city_id: int = 1, as_of="2021-12-30", window: int = 3):
    return birthday_window_users(_t(spark, root, "app_users"), city_id, as_of, window)


def users_by_last_name_job(spark, root, names: list[str] | None = None):
    users = _t(spark, root, "app_users")
    if names is None:
        first = users.orderBy("user_id").limit(20).select("last_name").collect()
        names = sorted({r[0] for r in first if r[0] is not None})
    return users_by_last_name(users, names)


def _preference_inputs(spark, root):
    return (_t(spark, root, "food_orders"), _t(spark, root, "app_users"),
            _t(spark, root, "order_items"), _t(spark, root, "dishes"))


def age_group_preferences_job(spark, root, as_of="2021-10-01", out_dir: str | None = None):
    """Write the day's rows into the summary table's report_date partition
    (other dates untouched) and return that partition."""
    out = out_dir or job_dir(spark, "age_group_preferences", root)
    rows = age_group_preferences(*_preference_inputs(spark, root), as_of)
    reported = _d(as_of) - dt.timedelta(days=1)
    return overwrite_dates(rows, out, "report_date", reported, reported)


def age_group_preferences_backfill_job(spark, root, from_date="2021-04-02", to_date="2022-01-01",
                                       out_dir: str | None = None):
    """Rebuild the summary for every day of the range; only those days'
    partitions are replaced."""
    out = out_dir or job_dir(spark, "age_group_preferences", root)
    rows = age_group_preferences_backfill(*_preference_inputs(spark, root), from_date, to_date)
    day = dt.timedelta(days=1)
    return overwrite_dates(rows, out, "report_date", _d(from_date) - day, _d(to_date) - day)


def delivery_times_by_city_job(spark, root):
    return delivery_times_by_city(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"))


def order_status_counts_by_city_job(spark, root):
    return order_status_counts_by_city(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"))


def daily_funnel_job(spark, root):
    return daily_funnel(_t(spark, root, "user_logs"))


def user_actions_job(spark, root, visitor: str | None = None):
    logs = _t(spark, root, "user_logs")
    visitor = visitor or busiest(logs.select("visitor_uuid"), "visitor_uuid")
    return user_actions(logs, visitor)


def logs_after_date_job(spark, root, as_of="2021-12-30"):
    return logs_after_date(_t(spark, root, "user_logs"), as_of)


def user_logs_duplicates_job(spark, root):
    return user_logs_duplicates(_t(spark, root, "user_logs"))


def approx_daily_visitors_job(spark, root):
    return approx_daily_visitors(_t(spark, root, "user_logs"))


def partition_user_logs_job(spark, root, out_dir: str | None = None):
    out = out_dir or job_dir(spark, "user_logs_by_quarter", root)
    return partition_user_logs(_t(spark, root, "user_logs"), out)


def order_by_id_job(spark, root, order_id: int = 153):
    return _t(spark, root, "food_orders").filter(F.col("order_id") == order_id).select("order_dt")


def orders_since_midnight_job(spark, root, as_of="2021-12-30"):
    return _t(spark, root, "food_orders").filter(F.col("order_dt") > _midnight(as_of)).select("order_id")


def order_integrity_violations_job(spark, root):
    return order_integrity_violations(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"),
                                      _t(spark, root, "order_items"), _t(spark, root, "dishes"),
                                      _t(spark, root, "app_users"))


def delivery_constraint_violations_job(spark, root):
    return delivery_constraint_violations(_t(spark, root, "food_orders"), _t(spark, root, "order_statuses"))


def dish_price_violations_job(spark, root):
    return dish_price_violations(_t(spark, root, "dishes"), _t(spark, root, "dishes_prices"))


def append_orders_job(spark, root, new_orders: DataFrame, batch_id: str, out_dir: str | None = None):
    """Append ``new_orders`` (with a ``pos`` order column) to the orders table
    (raw orders plus committed appends), numbering them after the largest id.
    Rerunning a batch replaces it and never reuses an id."""
    out = out_dir or job_dir(spark, "orders", root)
    existing = _t(spark, root, "food_orders").select("order_id")
    if published(spark, out):
        earlier = read_committed(spark, out, "orders_appended", keep_batch=True)
        existing = existing.unionByName(earlier.filter(F.col("batch_id") != batch_id).select("order_id"))
    commit_batches(spark, out, batch_id, {"orders_appended": number_new_orders(existing, new_orders)})
    return read_committed(spark, out, "orders_appended", batch_id)


def record_payments_job(spark, root, requests: DataFrame, as_of="2022-01-01 12:00:00", first_payment_id: int = 1,
                        out_dir: str | None = None):
    """Append paid status rows and payment rows for ``requests`` as one batch:
    both become visible together or not at all."""
    out = out_dir or job_dir(spark, "payments", root)
    payments, statuses = payment_rows(requests, as_of, first_payment_id)
    batch = f"payments-{_ts(as_of):%Y%m%dT%H%M%S}-{first_payment_id}"
    commit_batches(spark, out, batch, {"payments": payments, "order_statuses_appended": statuses})
    return read_committed(spark, out, "payments", batch)
