"""Small helpers: quarter ranges, wall-clock literals, menu quarantine reasons."""

import datetime as dt

from tabulary.plans import cafe, delivery


def test_quarters_between_crosses_year_end():
    assert delivery.quarters_between(dt.datetime(2021, 12, 15), dt.datetime(2022, 1, 5)) == ["2021q4", "2022q1"]
    assert delivery.quarters_between(dt.datetime(2021, 4, 1), dt.datetime(2021, 7, 1)) == ["2021q2"]
    assert delivery.quarters_between(dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)) == [
        "2021q1", "2021q2", "2021q3", "2021q4"]


def test_wall_clock_literal_keeps_the_written_time(spark):
    row = spark.range(1).select(delivery.wall_clock("2021-03-28 02:30:00").alias("t"),
                                delivery.wall_clock(dt.datetime(2021, 12, 31, 23, 59, 59, 123456)).alias("u")).first()
    assert row.t == dt.datetime(2021, 3, 28, 2, 30) and row.u == dt.datetime(2021, 12, 31, 23, 59, 59, 123456)


def test_rejected_menus_give_reasons(spark):
    names = spark.createDataFrame([("A",)], "cafe_name string")
    # Made-up menu documents, two of them deliberately broken.
    menus = spark.createDataFrame([("A", '{"x": {"y": 1}}'), ("A", '{"x": '), (None, '{"x": {}}'),
                                   ("Z", '{"x": {}}'), ("A", '[1, 2]')], "cafe_name string, menu string")
    got = sorted((r.cafe_name or "", r.reason) for r in cafe.rejected_menus(menus, names).collect())
    assert got == [("", "null_name"), ("A", "not_a_json_object"), ("A", "not_a_json_object"),
                   ("Z", "unknown_restaurant")]
