"""Cafe chain: normalise the flat daily report feed and raw menus into
restaurant, manager, tenure and sales tables, then report on them.

A *restaurant* is a distinct cafe name (exact text) with at least one
eligible report row: a non-null name and a type that is exactly one of the
four venue types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import exact_mean, round_money, stable_uuid
from tabulary.functions.menus import is_json_object, json_map, object_keys, price_value
from tabulary.operators.ranking import rows_at_extremes, top_k_per_group
from tabulary.operators.spatial import closest_pair, pairs_within, points_in_polygons
from tabulary.operators.tables import update_from
from tabulary.sources.sinks import Batch, job_dir, write_snapshot
from tabulary.sources.tables import read_table

# Venue types, in their declared order (used for display order).
VENUE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")
# Menu category that lists pizzas.
PIZZA_CATEGORY = "Пицца"


# ---------------------------------------------------------------- dimensions

def eligible_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("cafe_name").isNotNull() & F.col("type").isin(*VENUE_TYPES))


def restaurant_names(reports: DataFrame) -> DataFrame:
    """Distinct names of restaurants (one column, ``cafe_name``)."""
    return eligible_reports(reports).select("cafe_name").distinct()


def restaurants(reports: DataFrame) -> DataFrame:
    """One row per restaurant: type and point from its earliest eligible report
    (NULL dates last; ties by type, longitude, latitude, NULLs last)."""
    first = F.min(F.struct(
        F.col("report_date").isNull().alias("k0"), F.col("report_date").alias("k1"),
        F.col("type").alias("k2"), F.col("longitude").isNull().alias("k3"),
        F.col("longitude").alias("k4"), F.col("latitude").isNull().alias("k5"),
        F.col("latitude").alias("k6")))
    best = eligible_reports(reports).groupBy("cafe_name").agg(first.alias("b"))
    return best.select(stable_uuid("cafe_name").alias("restaurant_uuid"),
                       F.col("cafe_name").alias("name"),
                       F.col("b.k2").alias("restaurant_type"),
                       F.col("b.k4").alias("longitude"), F.col("b.k6").alias("latitude"))


def menu_documents(menus: DataFrame, names: DataFrame) -> DataFrame:
    """Menu documents attached to restaurants: exact name match and a JSON object."""
    valid = menus.filter(F.col("cafe_name").isNotNull() & is_json_object(F.col("menu")))
    return valid.join(names, "cafe_name", "left_semi")


def rejected_menus(menus: DataFrame, names: DataFrame) -> DataFrame:
    """Menu documents left out, with the reason."""
    flagged = menus.join(names.withColumn("_known", F.lit(True)), "cafe_name", "left")
    reason = (F.when(F.col("cafe_name").isNull(), "null_name")
               .when(~F.coalesce(is_json_object(F.col("menu")), F.lit(False)), "not_a_json_object")
               .when(F.col("_known").isNull(), "unknown_restaurant"))
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_known")


def attach_menus(rest: DataFrame, docs: DataFrame) -> DataFrame:
    """Restaurants with their menu documents in ascending text order; [] if none.

    Every restaurant starts with an empty list, which is then updated from
    the per-restaurant document lists."""
    per_name = docs.groupBy(F.col("cafe_name").alias("name")) \
                   .agg(F.sort_array(F.collect_list("menu")).alias("menu"))
    empty = rest.withColumn("menu", F.array().cast("array<string>"))
    return update_from(empty, per_name, ["name"], {"menu": "menu"}) \
        .select("restaurant_uuid", "name", "restaurant_type", "longitude", "latitude", "menu")


def managers(reports: DataFrame) -> DataFrame:
    """One row per distinct (manager, phone) pair."""
    pairs = reports.filter(F.col("manager").isNotNull() & F.col("manager_phone").isNotNull()) \
                   .select(F.col("manager").alias("name"), F.col("manager_phone").alias("phone")).distinct()
    return pairs.select(stable_uuid("name", "phone").alias("manager_uuid"), "name", "phone")


def manager_tenure(reports: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """First and last report date of each manager at each restaurant (stints merged).

    ``names`` (column cafe_name) may pass restaurant names already computed."""
    names = restaurant_names(reports) if names is None else names
    rows = reports.filter(F.col("manager").isNotNull() & F.col("manager_phone").isNotNull()) \
                  .join(names, "cafe_name", "left_semi")
    return rows.groupBy(F.col("cafe_name").alias("restaurant_name"),
                        F.col("manager").alias("manager_name"), "manager_phone") \
               .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"))


def manager_stints(reports: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Every continuous stint of a manager at a restaurant.

    Numbering a restaurant's report dates and each manager's own ones, the two
    numbers keep their distance until a date comes that is only another
    manager's: that ends a stint, while days without reports do not.
    """
    names = restaurant_names(reports) if names is None else names
    keys = ("restaurant_name", "manager_name", "manager_phone")
    days = (reports.filter(F.col("manager").isNotNull() & F.col("manager_phone").isNotNull()
                           & F.col("report_date").isNotNull())
                   .join(names, "cafe_name", "left_semi")
                   .select(F.col("cafe_name").alias("restaurant_name"), F.col("manager").alias("manager_name"),
                           "manager_phone", "report_date").distinct())
    of_all = F.dense_rank().over(Window.partitionBy("restaurant_name").orderBy("report_date"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("report_date"))
    return (days.withColumn("_stint", of_all - own).groupBy(*keys, "_stint")
                .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date")).drop("_stint"))


def _sales_keys(reports: DataFrame, names: DataFrame | None = None, every_name: bool = False) -> DataFrame:
    cand = reports.filter(F.col("cafe_name").isNotNull() & F.col("report_date").isNotNull())
    if not every_name:
        cand = cand.join(restaurant_names(reports) if names is None else names, "cafe_name", "left_semi")
    return cand.groupBy("report_date", "cafe_name").agg(
        F.min("avg_check").alias("lo"), F.max("avg_check").alias("hi"),
        F.count("avg_check").alias("filled"), F.count(F.lit(1)).alias("n"))


def _consistent() -> F.Column:
    return (F.col("filled") == 0) | ((F.col("filled") == F.col("n")) & (F.col("lo") == F.col("hi")))


def fact_sales(reports: DataFrame, names: DataFrame | None = None, every_name: bool = False) -> DataFrame:
    """Daily sales per restaurant; keys with conflicting checks are left out.

    ``every_name`` keeps names that are no restaurant too, for callers that
    join the restaurants anyway: it saves a scan of the feed."""
    return _sales_keys(reports, names, every_name).filter(_consistent()).select(
        F.col("report_date").alias("date"), F.col("cafe_name").alias("restaurant_name"),
        F.col("lo").alias("avg_check"))


def rejected_sales_rows(reports: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Report rows kept out of the sales fact, with the reason."""
    names = restaurant_names(reports) if names is None else names
    conflicts = _sales_keys(reports, names).filter(~_consistent()) \
        .select("report_date", "cafe_name", F.lit(True).alias("_conflict"))
    tagged = reports.join(names.withColumn("_known", F.lit(True)), "cafe_name", "left") \
                    .join(conflicts, ["report_date", "cafe_name"], "left")
    reason = (F.when(F.col("cafe_name").isNull(), "null_cafe_name")
               .when(F.col("_known").isNull(), "unknown_restaurant")
               .when(F.col("report_date").isNull(), "null_report_date")
               .when(F.col("_conflict"), "conflicting_avg_check"))
    return tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_known", "_conflict")


# ---------------------------------------------------------------- reports

def _with_type(fact: DataFrame, rest: DataFrame) -> DataFrame:
    return fact.join(rest.select(F.col("name").alias("restaurant_name"), "restaurant_type"), "restaurant_name")


def top_restaurants_by_avg_check(fact: DataFrame, rest: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` restaurants per type by unrounded mean check (NULL means first)."""
    means = fact.groupBy("restaurant_name").agg(
        exact_mean(F.sum("avg_check"), F.count("avg_check")).alias("mean"))
    typed = _with_type(means, rest)
    top = top_k_per_group(typed, ["restaurant_type"],
                          [F.col("mean").desc_nulls_first(), F.col("restaurant_name")], k, "rank")
    order = F.array_position(F.array(*[F.lit(t) for t in VENUE_TYPES]), F.col("restaurant_type"))
    return top.orderBy(order, "rank").select("restaurant_name", "restaurant_type",
                                              round_money(F.col("mean")).alias("avg_check"))


def _percent_change(new: F.Column, old: F.Column) -> F.Column:
    return F.when(old != 0, F.round((new - old) / old * 100, 2)).cast("decimal(18,2)")


def yearly_avg_check_changes(fact: DataFrame, rest: DataFrame, excluded_year: int = 2023) -> DataFrame:
    """Yearly mean check per restaurant and percent change against its previous
    year present (computed from the rounded means)."""
    # A date range rather than year(date): it is pushed down to the file scan.
    outside = (F.col("date") < F.make_date(F.lit(excluded_year), F.lit(1), F.lit(1))) | \
              (F.col("date") >= F.make_date(F.lit(excluded_year + 1), F.lit(1), F.lit(1)))
    yearly = (_with_type(fact.filter(outside), rest).withColumn("year", F.year("date"))
              .groupBy("year", "restaurant_name", "restaurant_type")
              .agg(round_money(exact_mean(F.sum("avg_check"), F.count("avg_check"))).alias("avg_check")))
    prev = F.lag("avg_check").over(Window.partitionBy("restaurant_name").orderBy("year"))
    yearly = yearly.withColumn("prev_year_avg_check", prev)
    change = _percent_change(F.col("avg_check"), F.col("prev_year_avg_check"))
    return yearly.select(F.col("year").cast("int"), "restaurant_name", "restaurant_type", "avg_check",
                         "prev_year_avg_check", change.alias("avg_check_change_percentage"))


def manager_change_effect(reports: DataFrame) -> DataFrame:
    """Mean check of each stint against the restaurant's stint before.

    A stint starts and ends on report dates, so its sum is the difference of
    two running sums, looked up by date.
    """
    names = restaurant_names(reports)
    check = F.coalesce(F.when(_consistent(), F.col("lo")), F.lit(0))
    filled = (_consistent() & F.col("lo").isNotNull()).cast("int")
    upto = Window.partitionBy("restaurant_name").orderBy("report_date")
    running = _sales_keys(reports, names).withColumnRenamed("cafe_name", "restaurant_name").select(
        "restaurant_name", "report_date", check.alias("check"), filled.alias("filled"),
        F.sum(check).over(upto).alias("sum"), F.sum(filled).over(upto).alias("n"))
    before = running.select("restaurant_name", F.col("report_date").alias("start_date"),
                            (F.col("sum") - F.col("check")).alias("sum_before"), (F.col("n") - F.col("filled")).alias("n_before"))
    after = running.select("restaurant_name", F.col("report_date").alias("end_date"), "sum", "n")
    means = (manager_stints(reports, names).join(before, ["restaurant_name", "start_date"])
             .join(after, ["restaurant_name", "end_date"]).withColumn("n", F.col("n") - F.col("n_before"))
             .withColumn("avg_check", F.when(F.col("n") > 0, round_money(
                 exact_mean(F.col("sum") - F.col("sum_before"), F.col("n"))))))
    in_order = Window.partitionBy("restaurant_name").orderBy("start_date", "end_date", "manager_name", "manager_phone")
    previous = [F.lag(c).over(in_order).alias(f"prev_{c}") for c in ("manager_name", "manager_phone", "avg_check")]
    return means.select("*", *previous).filter(F.col("prev_manager_name").isNotNull()).select(
        "restaurant_name", "manager_name", "manager_phone", "start_date", "prev_manager_name", "prev_manager_phone",
        "avg_check", "prev_avg_check",
        _percent_change(F.col("avg_check"), F.col("prev_avg_check")).alias("change_percentage"))


def restaurant_aliases(reports: DataFrame) -> DataFrame:
    """Each restaurant name with the main one of its spellings: the most reported
    among names that differ in case and white space only."""
    names = (reports.groupBy(F.col("cafe_name").alias("name"))
                    .agg(F.count("*").alias("reports"), F.count_if(F.col("type").isin(*VENUE_TYPES)).alias("eligible"))
                    .filter(F.col("name").isNotNull() & (F.col("eligible") > 0)))
    spelling = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    main = F.first("name").over(Window.partitionBy(spelling).orderBy(F.desc("reports"), "name"))
    return names.select("name", main.alias("main_name"), "reports")


def manager_turnover(tenure: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` restaurants with the most distinct managers (ties by name)."""
    counts = tenure.groupBy("restaurant_name").agg(
        F.count_distinct("manager_name", "manager_phone").alias("manager_changes"))
    return counts.orderBy(F.col("manager_changes").desc(), "restaurant_name").limit(k)


def cafe_constraint_violations(reports: DataFrame) -> DataFrame:
    """(rule, key, n) for missing keys, bad or missing types, repeated rows and
    conflicting sales keys.  One aggregation of the feed into distinct rows
    with their multiplicity feeds every rule."""
    rows = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("m"))
    name_key = F.coalesce(F.col("cafe_name"), F.lit(""))
    row_rules = F.array(
        F.when(F.col("cafe_name").isNull(), F.struct(F.lit("null_cafe_name").alias("rule"), F.lit("").alias("key"))),
        F.when(F.col("report_date").isNull(), F.struct(F.lit("null_report_date").alias("rule"), name_key.alias("key"))),
        F.when(F.col("type").isNotNull() & ~F.col("type").isin(*VENUE_TYPES),
               F.struct(F.lit("bad_type").alias("rule"), F.col("type").alias("key"))),
        F.when(F.col("type").isNull(), F.struct(F.lit("null_type").alias("rule"), name_key.alias("key"))))
    per_row = (rows.select(F.explode(F.filter(row_rules, lambda r: r.isNotNull())).alias("r"), "m")
                   .groupBy(F.col("r.rule").alias("rule"), F.col("r.key").alias("key"))
                   .agg(F.sum("m").alias("n")))
    repeated = (rows.filter(F.col("m") > 1).groupBy(name_key.alias("key"))
                    .agg(F.sum(F.col("m") - 1).alias("n")).select(F.lit("repeated_row").alias("rule"), "key", "n"))
    keyed = rows.filter(F.col("cafe_name").isNotNull() & F.col("report_date").isNotNull()) \
        .groupBy("cafe_name", "report_date").agg(
            F.min("avg_check").alias("lo"), F.max("avg_check").alias("hi"),
            F.sum(F.when(F.col("avg_check").isNotNull(), F.col("m")).otherwise(0)).alias("filled"),
            F.sum("m").alias("n"))
    conflicting = keyed.filter(~_consistent()).select(
        F.lit("conflicting_check").alias("rule"),
        F.concat_ws("|", "cafe_name", F.date_format("report_date", "yyyy-MM-dd")).alias("key"), "n")
    return per_row.unionByName(repeated).unionByName(conflicting) \
                  .select("rule", "key", F.col("n").cast("bigint")).filter(F.col("n") > 0)


def menu_items(docs: DataFrame) -> DataFrame:
    """One row per (document, category, dish) entry with the numeric price."""
    cats = docs.select(F.col("cafe_name").alias("restaurant_name"),
                       object_keys(F.col("menu")).alias("objects"),
                       F.explode(json_map(F.col("menu"))).alias("category", "body"))
    dishes = cats.filter(F.array_contains("objects", F.col("category"))).select(
        "restaurant_name", "category", F.explode(json_map(F.col("body"))).alias("dish", "raw"))
    return dishes.select("restaurant_name", "category", "dish", price_value(F.col("raw")).alias("price"))


def _pizzas(items: DataFrame, rest: DataFrame) -> DataFrame:
    pizzerias = rest.filter(F.col("restaurant_type") == "pizzeria").select(F.col("name").alias("restaurant_name"))
    return items.filter(F.col("category") == PIZZA_CATEGORY).join(pizzerias, "restaurant_name", "left_semi")


def most_pizzas(items: DataFrame, rest: DataFrame) -> DataFrame:
    """Pizzerias listing the most pizzas; tied leaders all kept."""
    counts = _pizzas(items, rest).groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("pizza_count"))
    turn = F.rank().over(Window.orderBy(F.desc("pizza_count")))
    return counts.withColumn("_turn", turn).filter("_turn = 1").drop("_turn")


def priciest_pizza(items: DataFrame, rest: DataFrame) -> DataFrame:
    """The dearest pizza per pizzeria (NULL prices last, ties by name)."""
    best = _pizzas(items, rest).groupBy("restaurant_name").agg(F.min(F.struct(
        F.col("price").isNull().alias("k0"), (-F.col("price")).alias("k1"), F.col("dish").alias("k2"),
        F.col("price").alias("price"))).alias("b"))
    return best.select("restaurant_name", F.lit(PIZZA_CATEGORY).alias("dish_type"),
                       F.col("b.k2").alias("pizza_name"), F.col("b.price").alias("price"))


def closest_same_type_pair(rest: DataFrame) -> DataFrame:
    """The nearest pair of differently named restaurants of one type, in metres."""
    pts = rest.select("name", F.col("restaurant_type").alias("group_key"),
                      F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    return closest_pair(pts).select(F.col("name_1").alias("restaurant_1"), F.col("name_2").alias("restaurant_2"),
                                    F.col("group_key").alias("restaurant_type"), "distance")


def restaurant_rivals(reports: DataFrame, radius: float = 3000.0) -> DataFrame:
    """Every restaurant's mean check beside that of its rivals: those of its type within ``radius`` metres.

    Spellings of one name are one restaurant, with the point and type of the main one."""
    aliases = restaurant_aliases(reports).select(F.col("name").alias("restaurant_name"), "main_name")
    means = fact_sales(reports, every_name=True).join(aliases, "restaurant_name").groupBy(F.col("main_name").alias("name")) \
        .agg(round_money(exact_mean(F.sum("avg_check"), F.count("avg_check"))).alias("avg_check"))
    main = aliases.select(F.col("main_name").alias("name")).distinct()
    rest = restaurants(reports).join(main, "name", "left_semi")
    points = rest.select("name", F.col("restaurant_type").alias("group_key"), F.col("longitude").alias("lon"),
                         F.col("latitude").alias("lat"))
    pairs = pairs_within(points, radius).select(F.explode(F.array(
        F.struct(F.col("name_1").alias("name"), F.col("name_2").alias("rival")),
        F.struct(F.col("name_2").alias("name"), F.col("name_1").alias("rival")))).alias("p")).select("p.*")
    theirs = means.select(F.col("name").alias("rival"), F.col("avg_check").alias("rival_check"))
    against = pairs.join(theirs, "rival", "left").join(means, "name", "left").groupBy("name").agg(
        F.count("*").alias("rivals"),
        round_money(exact_mean(F.sum("rival_check"), F.count("rival_check"))).alias("rivals_avg_check"),
        F.count_if(F.col("rival_check") < F.col("avg_check")).alias("cheaper_rivals"))
    return rest.select("name", "restaurant_type").join(means, "name", "left").join(against, "name", "left").select(
        F.col("name").alias("restaurant_name"), "restaurant_type", "avg_check",
        F.coalesce("rivals", F.lit(0)).alias("rivals"), "rivals_avg_check",
        F.coalesce("cheaper_rivals", F.lit(0)).alias("cheaper_rivals"))


def default_districts() -> list[tuple[str, list[list[tuple[float, float]]]]]:
    """A 5 x 5 grid of 0.12 x 0.08 degree districts from (37.30 E, 55.50 N)."""
    out = []
    for i in range(5):
        for j in range(5):
            x0, x1 = round(37.30 + 0.12 * i, 6), round(37.30 + 0.12 * (i + 1), 6)
            y0, y1 = round(55.50 + 0.08 * j, 6), round(55.50 + 0.08 * (j + 1), 6)
            out.append((f"district_{i}_{j}", [[(x0, y0), (x1, y0), (x1, y1), (x0, y1)]]))
    return out


def district_counts(rest: DataFrame, districts: Sequence | None = None) -> DataFrame:
    """Restaurants strictly inside each district; districts without any show 0."""
    spark = rest.sparkSession
    districts = list(districts or default_districts())
    pts = rest.select("name", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    inside = points_in_polygons(pts, districts)
    counts = inside.groupBy(F.col("poly_name").alias("district_name")).agg(
        F.count_distinct("name").alias("restaurant_count"))
    names = spark.createDataFrame([(n,) for n in sorted({d[0] for d in districts})], "district_name string")
    return names.join(counts, "district_name", "left").select(
        "district_name", F.coalesce("restaurant_count", F.lit(0)).cast("bigint").alias("restaurant_count"))


def district_extremes(counts: DataFrame) -> DataFrame:
    """Districts at the highest or lowest count, ties kept, highest first."""
    return rows_at_extremes(counts, "restaurant_count", maximum=True, minimum=True) \
        .orderBy(F.col("restaurant_count").desc(), "district_name")


# ---------------------------------------------------------------- jobs

def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cafe_reports")


def cafe_chain_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the feed: write restaurants (with menus), managers, tenure,
    sales and the two quarantine tables and publish them together; a rerun
    replaces them all at once.  Returns the restaurant table read back."""
    batch = Batch(spark, out_dir or job_dir(spark, "cafe_chain", root), "load")
    reports = _reports(spark, root)
    menus = read_table(spark, root, "cafe_menus")
    derived = restaurant_names(reports)
    rest = batch.write("restaurants", attach_menus(restaurants(reports), menu_documents(menus, derived)))
    names = rest.select(F.col("name").alias("cafe_name"))  # read back: later tables reuse it
    batch.write("managers", managers(reports))
    batch.write("restaurant_manager_work_dates", manager_tenure(reports, names))
    batch.write("sales", fact_sales(reports, names))
    batch.write("rejected_report_rows", rejected_sales_rows(reports, names))
    batch.write("rejected_menus", rejected_menus(menus, names))
    batch.publish()
    return rest


def dim_restaurants_job(spark: SparkSession, root: str) -> DataFrame:
    """The restaurant dimension alone (id, name, type, point)."""
    return restaurants(_reports(spark, root))


def attach_menus_job(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with their valid menu documents attached (nothing written)."""
    reports = _reports(spark, root)
    docs = menu_documents(read_table(spark, root, "cafe_menus"), restaurant_names(reports))
    return attach_menus(restaurants(reports), docs)


def dim_managers_job(spark: SparkSession, root: str) -> DataFrame:
    return managers(_reports(spark, root))


def manager_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_tenure(_reports(spark, root))


def manager_stints_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_stints(_reports(spark, root))


def manager_change_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_change_effect(_reports(spark, root))


def restaurant_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_aliases(_reports(spark, root))


def restaurant_rivals_job(spark: SparkSession, root: str, radius: float = 3000.0) -> DataFrame:
    return restaurant_rivals(_reports(spark, root), radius)


def fact_sales_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The sales fact; report rows kept out of it are written with their reason."""
    reports = _reports(spark, root)
    write_snapshot(rejected_sales_rows(reports), f"{out_dir or job_dir(spark, 'fact_sales', root)}/rejected_report_rows")
    return fact_sales(reports)


def top_restaurants_by_avg_check_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    reports = _reports(spark, root)
    return top_restaurants_by_avg_check(fact_sales(reports, every_name=True), restaurants(reports), k)


def yearly_avg_check_changes_job(spark: SparkSession, root: str, excluded_year: int = 2023,
                                 out_dir: str | None = None) -> DataFrame:
    """Yearly changes, kept as a snapshot table (rerun replaces it)."""
    reports = _reports(spark, root)
    out = out_dir or job_dir(spark, "yearly_avg_check_changes", root)
    return write_snapshot(
        yearly_avg_check_changes(fact_sales(reports, every_name=True), restaurants(reports), excluded_year), out)


def manager_turnover_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return manager_turnover(manager_tenure(_reports(spark, root)), k)


def cafe_constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return cafe_constraint_violations(_reports(spark, root))


def _items(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reports = _reports(spark, root)
    docs = menu_documents(read_table(spark, root, "cafe_menus"), restaurant_names(reports))
    return menu_items(docs), restaurants(reports)


def menu_items_job(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)[0]


def most_pizzas_job(spark: SparkSession, root: str) -> DataFrame:
    return most_pizzas(*_items(spark, root))


def priciest_pizza_job(spark: SparkSession, root: str) -> DataFrame:
    return priciest_pizza(*_items(spark, root))


def closest_same_type_pair_job(spark: SparkSession, root: str) -> DataFrame:
    return closest_same_type_pair(restaurants(_reports(spark, root)))


def district_counts_job(spark: SparkSession, root: str, districts: Sequence | None = None) -> DataFrame:
    return district_counts(restaurants(_reports(spark, root)), districts)


def district_extremes_job(spark: SparkSession, root: str, districts: Sequence | None = None) -> DataFrame:
    return district_extremes(district_counts(restaurants(_reports(spark, root)), districts))
