"""Results stay exact when one key holds a third of the rows and adaptive
execution splits the hot join partitions."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tabulary.plans import delivery as dl
from tabulary.sources.tables import SCHEMAS


@pytest.fixture
def skew_settings(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_in_status_log(spark, skew_settings):
    rng = random.Random(1)
    t0 = dt.datetime(2021, 5, 1)
    rows = [(7, rng.choice([1, 3, 4, 5]), t0 + dt.timedelta(minutes=rng.randrange(50))) for _ in range(3000)]
    rows += [(o, rng.choice([1, 2, 3, 5]), t0 + dt.timedelta(minutes=rng.randrange(50)))
             for o in range(100, 1100) for _ in range(6)]
    st = spark.createDataFrame(rows, SCHEMAS["order_statuses"])
    latest = {}
    for o, s, t in rows:
        latest[o] = max(latest.get(o, t), t)
    want = {(o, s, t) for o, s, t in rows if t == latest[o]}
    got = {(r.order_id, r.status_id, r.status_dt) for r in dl.current_order_status(st).collect()}
    assert got == want
    orders = spark.createDataFrame(
        [(o, t0, "u", "Mobile", 1, Decimal("1.00"), None, Decimal("1.00")) for o in [7] + list(range(100, 1100))],
        SCHEMAS["food_orders"])
    paid = {o for o, s, _ in rows if s == 2}
    assert dl.unpaid_status_rows(orders, st, 1).first().n == sum(1 for o, _, _ in rows if o not in paid)
