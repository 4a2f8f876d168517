"""Jobs bounded by wall-clock times give the same rows whatever the session
time zone (timestamps are stored without zone)."""

import pytest

from tabulary.plans import delivery

JOBS = ["orders_since_midnight", "logs_after_date", "cities_by_sales", "city_sales_by_day",
        "age_group_preferences", "delivery_times_by_city", "approx_daily_visitors"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_other_time_zones(spark, sf001, name):
    job = getattr(delivery, f"{name}_job")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    try:
        for tz in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(map(tuple, job(spark, sf001).collect()), key=repr) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
