"""Declared schemas of the raw tables and a typed loader.

Reading under a declared schema (instead of inferring one) keeps every job's
types fixed whatever the files hold, and lets Parquet prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

# Column lists of the raw tables, as DDL strings.
SCHEMAS: dict[str, str] = {
    # cafe chain
    "cafe_reports": (f"report_date date, cafe_name string, type string, avg_check {MONEY}, "
                     "manager string, manager_phone string, longitude double, latitude double"),
    "cafe_menus": "cafe_name string, menu string",
    # workforce
    "employees": "id string, name string, rate int",
    "projects": "id string, name string, estimated_time int, is_active boolean",
    "work_logs": ("employee_id string, project_id string, work_date date, work_hours int, "
                  "required_review boolean, is_paid boolean"),
    # food delivery
    "app_users": ("user_id string, first_name string, last_name string, city_id int, "
                  "gender string, birth_date string"),
    "food_orders": (f"order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, "
                    f"city_id int, total_cost {MONEY}, discount {MONEY}, final_cost {MONEY}"),
    "order_statuses": "order_id bigint, status_id int, status_dt timestamp_ntz",
    "order_items": "order_id bigint, item bigint, count int",
    "dishes": "object_id bigint, name string, rest_id string, spicy int, fish int, meat int",
    "dishes_prices": f"dishes_id bigint, price {MONEY}, date_begin date, date_end date",
    "user_logs": ("log_id bigint, visitor_uuid string, user_id string, event string, "
                  "datetime timestamp_ntz, page string"),
    "payments": f"payment_id bigint, order_id bigint, payment_sum {MONEY}, payment_timestamp timestamp_ntz",
    "cities": "city_id bigint, city_name string",
    "partners": "id string, chain string, type string, city_id bigint",
    # database statements, one row per call
    "statement_log": "call_id bigint, started_at timestamp_ntz, query string, duration_us bigint, rows bigint",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_typed(spark: SparkSession, path: str, schema: str | StructType,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Load ``path`` in format ``fmt`` under a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return load_typed(spark, table_path(root, name), SCHEMAS[name])
