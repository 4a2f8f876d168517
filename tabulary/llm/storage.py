"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.session import checkpoint_root


#: The folder of each table that was written here and is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session within the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query that ends within the block."""
    return setting(spark, _REMOVE_SHUFFLES, "true")


def materialize(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from the written rows, also when executors are
    lost, and the shuffle files behind them are deleted at once.  The folder is
    new for each call and removed by ``discard`` or when the session ends.
    Python functions get ``batch_rows`` rows at once, fewer than usual for wide rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tabulary-{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark), setting(spark, _BATCH_ROWS, str(batch_rows)) if batch_rows else nullcontext():
        df.write.option("compression", "zstd").parquet(path)
    files, folder = _located(spark, path)
    files.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of a folder, and the folder as it names it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        files, folder = _located(table.sparkSession, _folders.pop(table))
        files.delete(folder, True)


def unused(documents: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column is called so."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keyed(documents: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """``documents`` with a key per row that is the same on every read, and the key's name.

    Keys sort by the text's hash, then by file and place in it; rows that come
    from no file are written to one first.
    """
    name = unused(documents, "row_key")
    place = F.concat_ws(":", F.hex(F.xxhash64(F.col(text_col))), F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
    try:
        return documents.withColumn(name, place), name
    except AnalysisException:
        return materialize(documents, "keyed").withColumn(name, place), name


#: Bits that tell which rows a step changes; a row too many is only joined in vain.
MARK_BITS = 1 << 26


def divided(rows: DataFrame, key: str, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have their key in ``marked`` and those
    that surely have not, so that only the first need to be joined with it."""
    flag = unused(rows, "bits")
    slot = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    bits = (marked.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias(f"{flag}_at"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias(flag)))  # 2 ** 20 rows at most
    found = rows.join(F.broadcast(bits), F.shiftright(slot, 6) == F.col(f"{flag}_at"), "left").withColumn(
        flag, F.coalesce(F.getbit(flag, slot % 64), F.lit(0)) == 1)
    return tuple(found.filter(F.col(flag) == x).select(rows.columns) for x in (True, False))
