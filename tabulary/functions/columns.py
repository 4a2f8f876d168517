"""Small column helpers: strict dates, whole years, rounding, exact means, stable ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(text: Column | str) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` (10 characters), else NULL.

    Other layouts, surrounding white space and impossible days such as
    1987-02-29 all give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def whole_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``, truncated toward zero
    (2000-02-29 to 2023-02-28 is 22)."""
    return F.timestamp_diff("YEAR", start, end)


def round_money(c: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places as decimal(18, scale)."""
    return F.round(c, scale).cast(f"decimal(18,{scale})")


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` in exact decimal arithmetic; NULL when ``n`` is 0."""
    return F.when(n > 0, total / n.cast("decimal(20,0)"))


def stable_uuid(*parts: Column | str) -> Column:
    """A uuid-shaped id hashed from the natural key, the same on every run."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("\u0000")) for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
