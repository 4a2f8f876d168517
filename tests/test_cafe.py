"""Hand-computed cases for the cafe chain jobs."""

import datetime as dt
from decimal import Decimal

from tabulary.plans import cafe

REPORT_SCHEMA = ("report_date date, cafe_name string, type string, avg_check decimal(18,2), manager string, "
                 "manager_phone string, longitude double, latitude double")


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def D(x):
    return Decimal(str(x))


def test_restaurant_takes_earliest_eligible_row(spark):
    r = reports(spark, [
        (dt.date(2020, 1, 2), "A", "bar", D(1), None, None, 37.5, 55.6),
        (dt.date(2020, 1, 1), "A", "Bar", D(1), None, None, 37.1, 55.1),   # ineligible type
        (None, "A", "pizzeria", D(1), None, None, 37.2, 55.2),             # null date sorts last
        (dt.date(2020, 1, 3), "B ", "restaurant", D(1), None, None, 37.3, 55.3),
        (dt.date(2020, 1, 3), None, "restaurant", D(1), None, None, 37.3, 55.3)])
    got = {r_.name: (r_.restaurant_type, r_.longitude) for r_ in cafe.restaurants(r).collect()}
    assert got == {"A": ("bar", 37.5), "B ": ("restaurant", 37.3)}


def test_fact_sales_drops_conflicts_and_keeps_null_checks(spark):
    d = dt.date(2021, 5, 1)
    r = reports(spark, [
        (d, "A", "bar", D(10), None, None, 1.0, 1.0), (d, "A", "bar", D(10), None, None, 1.0, 1.0),
        (d, "B", "bar", D(10), None, None, 1.0, 1.0), (d, "B", "bar", D(11), None, None, 1.0, 1.0),
        (d, "C", "bar", None, None, None, 1.0, 1.0), (d, "C", "bar", None, None, None, 1.0, 1.0),
        (d, "E", "bar", D(5), None, None, 1.0, 1.0), (d, "E", "bar", None, None, None, 1.0, 1.0),
        (d, "X", "nightclub", D(10), None, None, 1.0, 1.0)])
    got = {(r_.restaurant_name, r_.avg_check) for r_ in cafe.fact_sales(r).collect()}
    assert got == {("A", D(10)), ("C", None)}
    reasons = {(r_.cafe_name, r_.reason) for r_ in cafe.rejected_sales_rows(r).collect()}
    assert reasons == {("B", "conflicting_avg_check"), ("E", "conflicting_avg_check"), ("X", "unknown_restaurant")}


def test_yearly_change_uses_previous_present_year(spark):
    rows = []
    for year, check in ((2022, 100), (2023, 150), (2024, 110)):
        rows.append((dt.date(year, 3, 1), "A", "bar", D(check), None, None, 1.0, 1.0))
    r = reports(spark, rows)
    got = {x.year: (x.prev_year_avg_check, x.avg_check_change_percentage)
           for x in cafe.yearly_avg_check_changes(cafe.fact_sales(r), cafe.restaurants(r)).collect()}
    assert got == {2022: (None, None), 2024: (D("100.00"), D("10.00"))}


def test_top_restaurants_rank_unrounded_mean(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    r = reports(spark, [
        (d1, "A", "bar", D("10.004"), None, None, 1.0, 1.0), (d1, "B", "bar", D("10.00"), None, None, 1.0, 1.0),
        (d1, "C", "bar", None, None, None, 1.0, 1.0), (d1, "D", "bar", D(1), None, None, 1.0, 1.0),
        (d1, "P", "pizzeria", D("1.005"), None, None, 1.0, 1.0), (d2, "P", "pizzeria", D("1.00"), None, None, 1.0, 1.0)])
    got = [(x.restaurant_name, x.avg_check) for x in
           cafe.top_restaurants_by_avg_check(cafe.fact_sales(r), cafe.restaurants(r)).collect()]
    # NULL mean ranks first; bars before pizzerias (declared type order)
    assert got == [("C", None), ("A", D("10.00")), ("B", D("10.00")), ("P", D("1.01"))]


MENU_SCHEMA = "cafe_name string, menu string"


def test_menu_prices_and_pizza_leaders(spark):
    # Restaurants, menus and prices below are made up for the test.
    r = reports(spark, [(dt.date(2021, 1, 1), n, "pizzeria", D(1), None, None, 1.0, 1.0) for n in ("P1", "P2", "P3")])
    menus = spark.createDataFrame([
        ("P1", '{"Пицца": {"a": 450, "b": "450.005", "c": " 12.345 ", "d": true, "e": {"x": 1}, "f": null}}'),
        ("P2", '{"Пицца": {"a": 10, "b": 20}, "Салат": {"s": 1}}'),
        ("P2", '{"Пицца": {"c": 30, "d": 40}'),        # made-up truncated document: not a JSON object
        ("P3", '{"Пицца": "not an object", "Напитки": {"x": 1}}'),
        ("P3", '{"Напитки": {"junk": 1}} trailing text'),  # made-up invalid document: text after the object
        ("Nobody", '{"Пицца": {"z": 1}}')], MENU_SCHEMA)
    docs = cafe.menu_documents(menus, cafe.restaurant_names(r))
    items = cafe.menu_items(docs)
    prices = {(x.restaurant_name, x.dish): x.price for x in items.collect()}
    assert prices[("P1", "a")] == D("450.00") and prices[("P1", "b")] == D("450.01")
    assert prices[("P1", "c")] == D("12.35")
    assert prices[("P1", "d")] is None and prices[("P1", "e")] is None and prices[("P1", "f")] is None
    assert ("Nobody", "z") not in prices and ("P3", "x") in prices and ("P3", "junk") not in prices
    rest = cafe.restaurants(r)
    leaders = {(x.restaurant_name, x.pizza_count) for x in cafe.most_pizzas(items, rest).collect()}
    assert leaders == {("P1", 6)}
    dearest = {x.restaurant_name: (x.pizza_name, x.price) for x in cafe.priciest_pizza(items, rest).collect()}
    assert dearest == {"P1": ("b", D("450.01")), "P2": ("b", D("20.00"))}
    attached = {x.name: x.menu for x in cafe.attach_menus(rest, docs).collect()}
    assert len(attached["P1"]) == 1 and len(attached["P2"]) == 1 and attached["P3"] != [] and "Nobody" not in attached


def test_tied_pizza_leaders_both_kept(spark):
    r = reports(spark, [(dt.date(2021, 1, 1), n, "pizzeria", D(1), None, None, 1.0, 1.0) for n in ("P1", "P2")])
    menus = spark.createDataFrame([("P1", '{"Пицца": {"a": 1, "b": 2}}'), ("P2", '{"Пицца": {"a": 1}}'),
                                   ("P2", '{"Пицца": {"b": 1}}')], MENU_SCHEMA)
    items = cafe.menu_items(cafe.menu_documents(menus, cafe.restaurant_names(r)))
    assert {x.restaurant_name for x in cafe.most_pizzas(items, cafe.restaurants(r)).collect()} == {"P1", "P2"}


def test_district_boundaries_and_empty_districts(spark):
    d = dt.date(2021, 1, 1)
    r = reports(spark, [
        (d, "inside", "bar", D(1), None, None, 37.35, 55.55),
        (d, "edge", "bar", D(1), None, None, 37.42, 55.55),      # on the line between two districts
        (d, "corner", "bar", D(1), None, None, 37.30, 55.50),
        (d, "outside", "bar", D(1), None, None, 30.0, 50.0)])
    counts = {x.district_name: x.restaurant_count for x in cafe.district_counts(cafe.restaurants(r)).collect()}
    assert len(counts) == 25 and counts["district_0_0"] == 1 and sum(counts.values()) == 1
    ext = {x.district_name for x in cafe.district_extremes(cafe.district_counts(cafe.restaurants(r))).collect()}
    assert ext == set(counts)  # one district at the max, the 24 others at the min


def test_constraint_violations(spark):
    d = dt.date(2021, 1, 1)
    r = reports(spark, [
        (d, "A", "bar", D(1), None, None, 1.0, 1.0), (d, "A", "bar", D(1), None, None, 1.0, 1.0),
        (d, "A", "bar", D(1), None, None, 1.0, 1.0), (d, "A", "bar", D(2), None, None, 1.0, 1.0),
        (None, None, None, None, None, None, None, None), (d, "B", "Bar ", D(1), None, None, 1.0, 1.0)])
    got = {(x.rule, x.key): x.n for x in cafe.cafe_constraint_violations(r).collect()}
    assert got == {("repeated_row", "A"): 2, ("conflicting_check", "A|2021-01-01"): 4, ("null_cafe_name", ""): 1,
                   ("null_report_date", ""): 1, ("null_type", ""): 1, ("bad_type", "Bar "): 1}


def test_yearly_change_with_zero_or_missing_previous_mean(spark):
    rows = [(dt.date(2019, 5, 1), "A", "bar", D(0), None, None, 1.0, 1.0),
            (dt.date(2020, 5, 1), "A", "bar", D(50), None, None, 1.0, 1.0),
            (dt.date(2019, 5, 1), "B", "bar", None, None, None, 1.0, 1.0),
            (dt.date(2020, 5, 1), "B", "bar", D(70), None, None, 1.0, 1.0)]
    r = reports(spark, rows)
    got = {(x.restaurant_name, x.year): (x.avg_check, x.prev_year_avg_check, x.avg_check_change_percentage)
           for x in cafe.yearly_avg_check_changes(cafe.fact_sales(r), cafe.restaurants(r)).collect()}
    assert got[("A", 2020)] == (D("50.00"), D("0.00"), None)
    assert got[("B", 2019)] == (None, None, None) and got[("B", 2020)] == (D("70.00"), None, None)
