"""The nightly close gives the same figures however its days are split."""

import datetime as dt

import pytest

from tabulary.plans import delivery, nightly
from tabulary.sources.sinks import chain, read_committed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_days_may_be_split_and_repeated(spark, sf001, tmp_path):
    out, other = str(tmp_path / "a"), str(tmp_path / "b")
    at_once = rows(nightly.nightly_close_job(spark, sf001, "2021-12-29", "2021-12-31", out))
    assert len(at_once) > 10
    parts = [rows(nightly.nightly_close_job(spark, sf001, *days, other)) for days in (
        ("2021-12-29", "2021-12-29"), ("2021-12-31", "2021-12-31"), ("2021-12-31", "2021-12-31"))]
    assert parts[1] == parts[2] == [r for r in at_once if r[0] == dt.date(2021, 12, 31)]
    assert parts[0] == [r for r in at_once if r[0] == dt.date(2021, 12, 29)]
    assert [m.batch_id for m in chain(spark, other)] == ["2021-12-28", "2021-12-29", "2021-12-30", "2021-12-31"]

    summary = read_committed(spark, other, "age_group_preferences", "2021-12-31")
    assert rows(summary) == rows(delivery.age_group_preferences_job(spark, sf001, "2022-01-01", str(tmp_path / "c")))


def test_a_night_that_breaks_off_changes_nothing(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path)
    before = rows(nightly.nightly_close_job(spark, sf001, "2021-12-30", "2021-12-30", out))

    def fail(*_):
        raise RuntimeError

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(nightly, "city_report", fail)
        nightly.nightly_close_job(spark, sf001, "2021-12-30", "2021-12-31", out)
    assert [m.batch_id for m in chain(spark, out)] == ["2021-12-29", "2021-12-30"]
    assert rows(read_committed(spark, out, "city_reports", "2021-12-30")) == before


def test_a_night_reads_the_orders_of_its_day_only(spark, sf001):
    day = dt.date(2021, 12, 31)
    plan = nightly.orders_between(delivery._t(spark, sf001, "food_orders"), day, day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_dt,2021-12-31" in plan and "LessThan(order_dt,2022-01-01" in plan
