"""Ordered per-key folds: percent rate changes applied in sequence."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD_SCHEMA = "employee_id string, seq bigint, rate_before int, rate int, changed boolean, is_last boolean"


def next_rate(current: int | None, change: int | None, floor: int) -> int | None:
    """One step: ``current * (1 + change/100)``, raised to ``floor``, rounded half up."""
    if current is None or change is None:
        return None
    scaled = current * (100 + change)  # exact: the new rate times 100
    if scaled < floor * 100:
        return floor
    return (scaled + 50) // 100


def _fold_batches(floor: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rate, started = None, None, False
        pending: list[tuple] = []
        for pdf in batches:
            out = []
            ids = pdf["employee_id"].tolist()
            seqs = pdf["seq"].tolist()
            rates = pdf["rate"].tolist()
            changes = pdf["rate_change"].tolist()
            starts = pdf["is_start"].tolist()
            for eid, seq, r, ch, st in zip(ids, seqs, rates, changes, starts):
                if eid != key:
                    if pending:
                        last = pending[-1]
                        pending[-1] = last[:5] + (True,)
                        out.extend(pending)
                        pending = []
                    key, started, rate = eid, False, None
                if st:
                    started, rate = True, (None if pd.isna(r) else int(r))
                    continue
                if not started:
                    continue  # change for an unknown employee: no effect
                ch = None if pd.isna(ch) else int(ch)
                new = next_rate(rate, ch, floor)
                if pending:
                    out.extend(pending)
                    pending = []
                pending.append((eid, int(seq), rate, new, new != rate, False))
                rate = new
            if out:
                yield pd.DataFrame(out, columns=["employee_id", "seq", "rate_before", "rate", "changed", "is_last"]) \
                    .astype({"rate_before": "Int32", "rate": "Int32"})
        if pending:
            last = pending[-1]
            pending[-1] = last[:5] + (True,)
            yield pd.DataFrame(pending, columns=["employee_id", "seq", "rate_before", "rate", "changed", "is_last"]) \
                .astype({"rate_before": "Int32", "rate": "Int32"})
    return fold


def fold_rate_changes(start_rates: DataFrame, changes: DataFrame, floor: int = 500) -> DataFrame:
    """Apply ``changes`` (employee_id, seq, rate_change) to ``start_rates``
    (employee_id, rate) in ``seq`` order per employee.

    Returns one row per applied change: the rate before and after, whether
    the stored rate changed (NULL-safe), and whether it is the employee's
    last change.  Rows are hash-partitioned by employee and sorted by
    (employee, seq); each task streams its sorted rows once, so an employee
    with very many changes costs time, not memory.  Changes for unknown
    employees have no start row and are skipped.  Sequence numbers must be
    unique per employee, so a recomputed task (after a lost executor) folds
    in the same order.
    """
    ch = changes.select("employee_id", F.col("seq").cast("bigint"),
                        F.lit(None).cast("int").alias("rate"),
                        F.col("rate_change").cast("int"), F.lit(False).alias("is_start"))
    touched = start_rates.join(changes.select("employee_id").distinct(), "employee_id", "left_semi")
    st = touched.select("employee_id", F.lit(-1).cast("bigint").alias("seq"), F.col("rate").cast("int"),
                        F.lit(None).cast("int").alias("rate_change"), F.lit(True).alias("is_start"))
    events = (st.unionByName(ch).repartition("employee_id")
                .sortWithinPartitions("employee_id", "seq"))
    return events.mapInPandas(_fold_batches(floor), FOLD_SCHEMA)
