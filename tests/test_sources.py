"""Typed loading: every format is read under the declared schema, not inferred."""

import datetime as dt
from decimal import Decimal

from tabulary.sources.tables import SCHEMAS, load_typed, read_table, schema_of


def test_load_csv_and_json_under_declared_schema(spark, tmp_path):
    csv = tmp_path / "orders.csv"
    csv.write_text("order_id,order_dt,user_id,device_type,city_id,total_cost,discount,final_cost\n"
                   "7,2021-05-01 10:00:00,u,Mobile,1,100.50,,100.50\n", encoding="utf-8")
    got = load_typed(spark, str(csv), SCHEMAS["food_orders"], "csv", header="true").first()
    assert got.order_id == 7 and got.order_dt == dt.datetime(2021, 5, 1, 10) and got.final_cost == Decimal("100.50")
    assert got.discount is None
    js = tmp_path / "emp.json"
    js.write_text('{"id": "a", "name": "A", "rate": 700}\n{"id": "b", "name": "B"}\n', encoding="utf-8")
    rows = load_typed(spark, str(js), SCHEMAS["employees"], "json").orderBy("id").collect()
    assert [(r.id, r.rate) for r in rows] == [("a", 700), ("b", None)]


def test_every_raw_table_reads_with_its_schema(spark, sf001):
    for name in SCHEMAS:
        df = read_table(spark, sf001, name)
        assert df.schema == schema_of(name)
        df.limit(1).collect()
