"""Spans found in texts: their column type and the report columns derived from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points, end exclusive; ``plain`` marks
#: spans found by a pattern in the text as it stands.
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

Span = tuple[str, int, int]


def span_column(text: Column, find: Callable[[str], tuple[list[Span], list[Span]]], kinds: Sequence[str]) -> Column:
    """Apply ``find`` (text -> plain spans, further spans) to a text column.

    Spans are ordered by start, then by the order of ``kinds``.  A null text
    counts as empty.
    """
    rank = {kind: i for i, kind in enumerate(kinds)}

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            plain, more = find(t.as_py() or "")
            rows = [(*s, True) for s in plain] + [(*s, False) for s in more]
            rows.sort(key=lambda s: (s[1], rank[s[0]]))
            out.append([dict(zip(("kind", "start", "end", "plain"), s)) for s in rows])
        return pa.array(out, _ARROW)

    return found(text.cast("string"))


def span_report(found: DataFrame, id_col: str, spans_col: str, plain_kinds: Sequence[str]) -> DataFrame:
    """Per row: the number of plain spans of each kind, a SHA-256 digest of the
    plain spans and the list of all spans, each written kind:start:end."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.plain & (s.kind == kind))).cast("bigint").alias(f"n_{kind}")

    spans = F.col(spans_col)
    return found.select(
        id_col, *[count(kind) for kind in plain_kinds],
        F.sha2(written(F.filter(spans, lambda s: s.plain)), 256).alias("base_sha256"),
        written(spans).alias("spans"))
