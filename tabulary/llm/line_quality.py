"""Quality rules: repetition within a document and lines shared across a host.

Lines are normalised (case folded, digits made alike, white space ignored),
hashed and counted over the distinct documents of each host.  A line on more
than a few documents is boilerplate and is removed; a document that has too few
words left is rejected.

Copied documents share nearly all their lines without being boilerplate.  A
group of copies therefore counts as one document: copies are left for duplicate
removal to thin out.  A document's group is named by its rarest line, the few
words that an edited copy may have of its own left aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.storage import discard, divided, keyed, materialize, unused

#: A document with fewer words, before or after lines are removed, is rejected.
MIN_WORDS = 10
#: Largest part of a document, in percent, that repeated five-word windows may cover.
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate if more documents of its host hold it, each group of copies counted once.
MAX_DOCUMENTS = 10
#: Copies differ in at most this part of their words.
MAX_EDITED_SHARE = 0.1

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_FOLD = T.LOWER.copy()
_FOLD[48:58] = 48

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def normalised_lines(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of words and normalised hash of each line with a word."""
    starts, _ = chunk.lines()
    first = np.searchsorted(chunk.starts, starts)
    counts = np.diff(np.append(first, len(chunk.starts)))
    some = counts > 0
    return starts[some], counts[some], T.segment_hash(chunk.words_as(_FOLD), first[some])


def repeated_words(chunk: T.Chunk, size: int = 5) -> np.ndarray:
    """Per document, the words in windows of ``size`` words that it holds twice or more."""
    keys, first = T.windows(chunk, size)
    first = first[T.repeats(T.within(keys, chunk.document_of_words()[first]))]
    n = len(chunk.words) + 1
    edges = np.bincount(first, minlength=n) - np.bincount(first + size, minlength=n)
    return T.per_document(np.cumsum(edges)[:-1] > 0, chunk.word_bounds)


def measure(chunk: T.Chunk) -> list[pa.Array]:
    """The measures of each document, its distinct lines and the words in them."""
    starts, hashes = chunk.lines()
    with_word = np.diff(np.append(np.searchsorted(chunk.starts, starts), len(chunk.starts))) > 0
    starts, hashes = starts[with_word], hashes[with_word]
    document = np.searchsorted(chunk.bounds, starts, "right") - 1
    _, once = np.unique(T.within(hashes, document), return_index=True)
    duplicates = np.bincount(document, minlength=len(chunk)) - np.bincount(document[once], minlength=len(chunk))

    starts, words, lines = normalised_lines(chunk)
    document = np.searchsorted(chunk.bounds, starts, "right") - 1
    _, first, which = np.unique(T.within(lines, document), return_index=True, return_inverse=True)
    total = np.bincount(which, weights=words, minlength=len(first)).astype(np.int32)
    order = np.argsort(document[first], kind="stable")
    offsets = pa.array(np.searchsorted(document[first][order], np.arange(len(chunk) + 1)).astype(np.int32))

    letters = chunk.in_word & ((chunk.data & 0xC0) != 0x80)
    columns = [np.diff(chunk.word_bounds), T.per_document(letters, chunk.bounds),
               T.per_document(_IS_SYMBOL[chunk.data], chunk.bounds), duplicates, repeated_words(chunk)]
    return [pa.array(c.astype(np.int64)) for c in columns] + [
        pa.ListArray.from_arrays(offsets, pa.array(lines[first][order].view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(total[order]))]


def measured(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per row of ``documents``: its number ``row``, id, host, measures and lines."""
    def measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column("text")):
                part = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), part.column("host"), *measure(chunk)],
                    names=["row", "id", "host", *_MEASURES, "lines", "line_words"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                            F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure_all, f"row bigint, id {kind}, host string, "
                           + ", ".join(f"{m} bigint" for m in _MEASURES)
                           + ", lines array<bigint>, line_words array<int>")


def boilerplate(rows: DataFrame) -> DataFrame:
    """Lines to remove per row: (row, removed array<bigint>, removed_words).

    ``rows`` has the columns row, host, n_words, lines and line_words.  Rows
    that lose nothing are absent.
    """
    held = rows.select("row", "host", "n_words", F.explode(F.arrays_zip("lines", "line_words")).alias("l")) \
               .select("row", "host", "n_words", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    shared = held.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    found = materialize(held.join(shared, ["host", "line"]), "shared-lines")

    common = found.filter(F.col("n") > MAX_DOCUMENTS)
    spread = (common.join(copy_groups(found), "row").select("host", "line", "copy_of").distinct()
                    .groupBy("host", "line").count().filter(F.col("count") > MAX_DOCUMENTS).select("host", "line"))
    return (common.join(spread, ["host", "line"]).groupBy("row")
                  .agg(F.collect_set("line").alias("removed"), F.sum("words").alias("removed_words")))


def copy_groups(found: DataFrame) -> DataFrame:
    """The group of copies that each row belongs to: (row, copy_of).

    ``found`` has the lines that rows share with others of their host, and on
    how many rows (n) each is.  From the rarest line on, lines are passed over
    until they and the row's own lines make up more words than an edit may
    change.  The line reached names the group; a row whose own lines are
    enough is a group of its own.
    """
    lines = found.groupBy("row").agg(F.first("n_words").alias("n_words"), F.sum("words").alias("shared"),
                                     F.sort_array(F.collect_list(F.struct("n", "line", "words"))).alias("lines"))
    edited = F.col("n_words") * MAX_EDITED_SHARE
    own = F.col("n_words") - F.col("shared")
    start = F.struct(own.cast("bigint").alias("passed"), F.lit(None).cast("bigint").alias("line"))

    def step(state: Column, x: Column) -> Column:
        passed = state["passed"] + x["words"]
        return F.struct(passed.alias("passed"),
                        F.coalesce(state["line"], F.when(passed > edited, x["line"])).alias("line"))

    reached = F.aggregate("lines", start, step, lambda state: state["line"])
    return lines.select("row", F.when(own > edited, F.struct(F.lit(True).alias("alone"), F.col("row").alias("key")))
                                .otherwise(F.struct(F.lit(False).alias("alone"), reached.alias("key"))).alias("copy_of"))


def _verdict(rows: DataFrame, removed: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (rows.join(removed, "row", "left").withColumn("base_failed", failed)
                .withColumn("kept", ~failed & (left >= MIN_WORDS)))


def quality_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source") -> DataFrame:
    """Measures and verdict per document.

    One row per row of ``documents``; a repeated row counts as a document of
    its own.  A null text has no words and is rejected; a null host is the
    host "".  Other columns are ignored.
    """
    rows = materialize(measured(documents, id_col, text_col, host_col), "line-quality")
    return _verdict(rows.drop("lines", "line_words"), boilerplate(rows)).select(
        F.col("id").alias(id_col), *_MEASURES, "base_failed", "kept",
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"))


def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose normalised hash is in its list."""
    out = texts.to_pylist()
    drop = removed.to_pylist()
    for chunk in T.chunks(texts):
        starts, _, hashes = normalised_lines(chunk)
        cuts = np.searchsorted(starts, chunk.bounds)
        for i in range(len(chunk)):
            if drop[chunk.first + i]:
                data = chunk.data[chunk.bounds[i]:chunk.bounds[i + 1]].tobytes()
                lines = data.split(b"\n")
                begin = np.cumsum([0] + [len(x) + 1 for x in lines[:-1]]) + chunk.bounds[i]
                gone = starts[cuts[i]:cuts[i + 1]][np.isin(hashes[cuts[i]:cuts[i + 1]].view(np.int64),
                                                           drop[chunk.first + i])]
                out[chunk.first + i] = b"\n".join(
                    x for x, g in zip(lines, np.isin(begin, gone)) if not g).decode()
    return pa.array(out, pa.string())


def apply_quality_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """The documents that pass, all their columns kept, without boilerplate lines."""
    whole, key = keyed(documents, text_col)
    plain = whole.select(F.col(key).alias("doc"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    rows = materialize(measured(plain, "doc", "text", "host"), "line-quality")
    lines = unused(documents, "removed_lines")
    changed = materialize(_verdict(rows, boilerplate(rows)).filter(~F.col("kept") | F.col("removed").isNotNull())
                          .select(F.col("id").alias(key), F.col("kept").alias(f"{lines}_kept"), F.col("removed").alias(lines)), "verdicts")
    discard(rows)
    touched, untouched = divided(whole, key, changed)
    touched = touched.join(changed, key, "left").filter(F.coalesce(f"{lines}_kept", F.lit(True)))
    clean = F.arrow_udf(without_lines, "string")
    touched = touched.withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col))
                                            .otherwise(clean(F.col(text_col), F.col(lines))))
    return untouched.select(documents.columns).unionByName(touched.select(documents.columns))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"))
