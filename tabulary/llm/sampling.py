"""Bounded samples of labelled documents, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_held_out(id_col: str, folds: int, fold: int = 2) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id, written as
    text, leaves the remainder ``fold``.  False for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """``documents`` with their label, at most ``per_label`` ids of each.

    Ids are taken in the order of a hash.  Repeated ids add no rows beyond
    ``per_label`` times the number of labels.
    """
    turn = F.row_number().over(Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                    .select(id_col, label_col).withColumn("_turn", turn).filter(F.col("_turn") <= per_label)
                    .select(F.col(id_col).alias("_id"), F.col(label_col).alias("label")))
    rows = chosen.collect()
    if not rows:
        return documents.withColumn("label", F.lit(None)).limit(0)
    chosen = documents.sparkSession.createDataFrame(rows, chosen.schema)  # a few thousand rows
    return documents.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).drop("_id").limit(len(rows))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of a written table with the highest counts ``n``, at most ``most``.

    Rows are grouped by the size of their count and as many whole groups are
    taken as fit, so no task and not the driver has to sort more than it keeps.
    """
    size = F.floor(F.log2("n") * 64)
    least, held = None, 0
    for group, n in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = group
    return counts.filter(F.lit(False) if least is None else size >= least)
