"""Table-maintenance operators on small built tables."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulary.operators.tables import Rule, add_column, constraint_violations, insert_with_defaults, update_from


def test_insert_with_defaults_fills_missing_columns(spark):
    schema = StructType.fromDDL("id bigint, name string, active boolean, note string")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    first = insert_with_defaults(None, rows, schema, {"active": True})
    more = insert_with_defaults(first, spark.createDataFrame([(3, "c", False)], "id int, name string, active boolean"),
                                schema)
    assert sorted(tuple(r) for r in more.collect()) == [(1, "a", True, None), (2, "b", True, None), (3, "c", False, None)]


def test_update_from_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "k string, v int, w string")
    source = spark.createDataFrame([("a", 10), ("c", 30), ("q", 99)], "k string, v int")
    got = update_from(target, source, ["k"], {"v": "v", "w": F.concat(F.lit("new-"), F.col("w"))})
    assert sorted(tuple(r) for r in got.collect()) == [("a", 10, "new-x"), ("b", 2, "y"), ("c", 30, "new-z")]


def test_add_column_reads_null_for_old_rows(spark):
    df = spark.createDataFrame([(1,)], "payment_id bigint")
    out = add_column(df, "payment_timestamp", "timestamp_ntz")
    assert out.columns == ["payment_id", "payment_timestamp"] and out.first().payment_timestamp is None
    assert add_column(out, "payment_timestamp", "timestamp_ntz").columns == out.columns


def test_constraint_violations(spark):
    df = spark.createDataFrame([(1, "bar", "r1"), (1, "bar", "r1"), (2, "Bar", "r9"), (None, None, "r2")],
                               "id int, type string, ref string")
    ref = spark.createDataFrame([("r1",), ("r2",)], "rid string")
    got = {(r.rule, r.key): r.n for r in constraint_violations(df, [
        Rule("pk", "unique", ["id"]), Rule("id_not_null", "not_null", ["id"]),
        Rule("type_enum", "in_set", ["type"], values=["bar", "pizzeria"]),
        Rule("ref_fk", "foreign_key", ["ref"], reference=ref, reference_columns=["rid"])]).collect()}
    assert got == {("pk", "1"): 2, ("id_not_null", ""): 1, ("type_enum", "Bar"): 1, ("ref_fk", "r9"): 1}
