"""Table maintenance on immutable DataFrames: insert with defaults, update
from another relation, add a column, and report constraint violations.

Parquet has no UPDATE or constraints; these return the new table state (or
the violations) and the caller writes a new snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _as_col(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def insert_with_defaults(target: DataFrame | None, rows: DataFrame, schema: StructType,
                         defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Append ``rows`` to ``target`` (or to an empty table of ``schema``),
    filling columns ``rows`` lacks from ``defaults`` (NULL otherwise)."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(_as_col(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    shaped = rows.select(*cols)
    if target is None:
        return shaped
    return target.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).unionByName(shaped)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, str | Column]) -> DataFrame:
    """Rows of ``target`` matching ``source`` on ``keys`` take the assigned
    values (source column names, or expressions over ``src_<column>``);
    other rows are kept.  ``source`` must have at most one row per key."""
    src_cols = [c for c in source.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in src_cols], F.lit(True).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    out = []
    for c in target.columns:
        if c in assignments:
            v = assignments[c]
            new = F.col(f"src_{v}") if isinstance(v, str) else v
            out.append(F.when(F.col("_matched"), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_column(df: DataFrame, name: str, dtype: str, default: Any = None) -> DataFrame:
    """Add a nullable column; existing rows read ``default`` (NULL by default)."""
    if name in df.columns:
        return df
    return df.withColumn(name, _as_col(default).cast(dtype))


@dataclass
class Rule:
    """A constraint: kind is one of unique, not_null, in_set, foreign_key."""
    name: str
    kind: str
    columns: Sequence[str]
    values: Sequence[Any] = ()
    reference: DataFrame | None = None
    reference_columns: Sequence[str] = field(default_factory=tuple)


def _key(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def constraint_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule, key, n) per violated rule and key, n > 0.

    The table is aggregated once into distinct rows with their multiplicity;
    every rule reads that aggregate.  unique counts rows sharing a key,
    not_null and in_set count offending rows (in_set ignores NULLs),
    foreign_key counts rows whose non-null key is missing from the referenced table.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    parts = []
    for r in rules:
        cols = list(r.columns)
        if r.kind == "unique":
            part = rows.groupBy(*cols).agg(F.sum("_m").alias("n")).filter(F.col("n") > 1)
        elif r.kind == "not_null":
            cond = F.lit(False)
            for c in cols:
                cond = cond | F.col(c).isNull()
            part = rows.filter(cond).groupBy(*cols).agg(F.sum("_m").alias("n"))
        elif r.kind == "in_set":
            part = rows.filter(F.col(cols[0]).isNotNull() & ~F.col(cols[0]).isin(list(r.values))) \
                       .groupBy(*cols).agg(F.sum("_m").alias("n"))
        elif r.kind == "foreign_key":
            ref = r.reference.select(*[F.col(a).alias(b) for a, b in zip(r.reference_columns, cols)]).distinct()
            present = rows
            for c in cols:
                present = present.filter(F.col(c).isNotNull())
            part = present.join(ref, cols, "left_anti").groupBy(*cols).agg(F.sum("_m").alias("n"))
        else:
            raise ValueError(f"unknown rule kind {r.kind!r}")
        parts.append(part.select(F.lit(r.name).alias("rule"), _key(cols).alias("key"), F.col("n").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
