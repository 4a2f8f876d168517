"""Sinks: snapshots, dated partitions and batches of tables published together.

Parquet has no UPDATE or transactions, so jobs never rewrite a path they
read.  Each attempt to write a batch fills folders of its own; a marker written
after all of them names those folders.  Until then readers see what was there
before, and a rerun that breaks off changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabulary.session import warehouse_root


# Version of the written-table layout; raised whenever a sink's columns or a
# stream's state change, so new code never resumes from an older layout.
LAYOUT_VERSION = 6


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for a job's written tables; keyed by its source when given,
    so runs over different inputs never mix."""
    base = f"{warehouse_root(spark)}/tabulary/v{LAYOUT_VERSION}/{job}"
    if source is not None:
        base += "/" + hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return base


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sorted(df: DataFrame, path: str, keys: list[str], num_files: int | None = None,
                 bloom: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``keys`` (replacing ``path``)
    and return it read back.

    Each file then covers its own key range and row groups are sorted, so
    Parquet min/max statistics let a lookup on the keys skip the other files
    and row groups: the layout does for point lookups what an index does.
    Columns in ``bloom``, on which the files are not sorted, get a Bloom filter
    per row group, so a lookup by one of them skips nearly all row groups too.
    """
    ranged = df.repartitionByRange(num_files, *keys) if num_files else df.repartitionByRange(*keys)
    writer = ranged.sortWithinPartitions(*keys).write.mode("overwrite")
    for column in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` hashed on ``key`` into ``buckets`` files, register it in the
    catalog as ``table`` (replacing both) and return that table.

    Joins and groupings on ``key`` between tables with equally many buckets need
    no shuffle.  Readers must use the catalog's table: the files alone do not
    tell Spark how they are laid out.
    """
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
       .option("path", path).saveAsTable(table, format="parquet"))
    return df.sparkSession.table(table)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         num_tasks: int | None = None) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rows are hash-partitioned on the partition columns into ``num_tasks``
    writers (default: the cluster's parallelism), so each partition value is
    one file and the files are written in parallel.  An explicit count keeps
    adaptive execution from merging a small result into a single writer.
    """
    n = num_tasks or df.sparkSession.sparkContext.defaultParallelism
    (df.repartition(n, *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def stored_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that the table at ``path`` has partition folders for; no file is read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return set()
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return {n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")}


def overwrite_dates(df: DataFrame, path: str, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the partitions of ``path`` dated ``first`` to ``last`` and return
    them read back; a date that ``df`` has no rows for becomes empty."""
    spark = df.sparkSession
    before = {d for d in stored_partitions(spark, path, column) if str(first) <= d <= str(last)}
    df.persist()
    try:
        overwrite_partitions(df, path, [column])
        now = {str(r[0]) for r in df.select(column).distinct().collect()} if before else set()
    finally:
        df.unpersist()  # kept any longer, a later call would get these rows again
    for day in sorted(before - now):
        write_snapshot(spark.createDataFrame([], df.drop(column).schema), f"{path}/{column}={day}")
    return spark.read.schema(df.schema).parquet(path).filter(F.col(column).between(first, last)).select(df.columns)


_MARKER = "batch_id string, base string, at bigint, tables map<string,struct<folder:string,columns:string>>"


class Batch:
    """Tables that are written one after the other and published together.

    ``batch_id`` names the batch under ``root``.  Publishing it again replaces
    its tables; ``base`` notes the batch whose state it started from.
    """

    def __init__(self, spark: SparkSession, root: str, batch_id: str | int, base: str | None = None):
        self.spark, self.root, self.batch_id, self.base = spark, root, str(batch_id), base
        self.attempt = uuid.uuid4().hex
        self.tables: dict[str, tuple[str, str]] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the batch and return it read back, unseen by others so far."""
        folder = f"{name}/batch_id={quote(self.batch_id, safe='')}/attempt={self.attempt}"
        df.write.parquet(f"{self.root}/{folder}")
        self.tables[name] = folder, df.schema.json()
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def publish(self) -> None:
        """Make all tables visible at once."""
        marker = self.spark.createDataFrame([(self.batch_id, self.base, time.time_ns(), self.tables)], _MARKER)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


def commit_batches(spark: SparkSession, root: str, batch_id: str | int, tables: dict[str, DataFrame]) -> None:
    """Write one batch of several tables under ``root`` and publish them together."""
    batch = Batch(spark, root, batch_id)
    for name, df in tables.items():
        batch.write(name, df)
    batch.publish()


def published(spark: SparkSession, root: str) -> list[Row]:
    """The marker of each batch under ``root``, its latest attempt only, in the
    order in which the batches were first published."""
    path = f"{root}/_commits"
    if not has_table(spark, path):
        return []
    latest: dict[str, Row] = {}
    for marker in sorted(spark.read.schema(_MARKER).parquet(path).collect(), key=lambda m: m["at"]):
        latest[marker.batch_id] = marker  # a batch keeps its place when it is replaced
    return list(latest.values())


def chain(spark: SparkSession, root: str) -> list[Row]:
    """The markers that the batch published last builds on, itself included, oldest first."""
    markers = {m.batch_id: m for m in published(spark, root)}
    out, at = [], max(markers.values(), key=lambda m: m["at"], default=None)
    while at:
        out.append(at)
        at = markers.get(at.base)
    return out[::-1]


def read_committed(spark: SparkSession, root: str, name: str, batch_id: str | Iterable[str] | None = None,
                   keep_batch: bool = False) -> DataFrame:
    """Rows of table ``name`` from published batches (those given, by default all).

    The columns are those of the latest batch, so a table whose batches are
    all empty reads as an empty table.
    """
    wanted = {str(batch_id)} if isinstance(batch_id, (str, int)) else batch_id and set(batch_id)
    markers = [m for m in published(spark, root) if name in m.tables and (wanted is None or m.batch_id in wanted)]
    if not markers:
        raise LookupError(f"no published batch of {root} has a table {name}")
    columns = StructType.fromJson(json.loads(markers[-1].tables[name].columns))
    rows = (spark.read.schema(StructType([*columns, StructField("batch_id", StringType())]))
                 .option("basePath", f"{root}/{name}").parquet(*[f"{root}/{m.tables[name].folder}" for m in markers]))
    return rows.select(*columns.names, *(["batch_id"] if keep_batch else []))


def batch_name(prefix: str, *inputs: DataFrame | object) -> str:
    """A batch id that is the same for equal inputs only, so that repeating a
    call replaces its batch and any other call makes a new one."""
    digest = hashlib.md5()
    for x in inputs:
        if isinstance(x, DataFrame):
            x = x.agg(F.count("*"), F.sum(F.xxhash64(*x.columns).cast("decimal(38,0)")),
                      F.sum(F.xxhash64(F.lit(1), *x.columns).cast("decimal(38,0)"))).first()
        digest.update(f"{x}|".encode())
    return f"{prefix}-{digest.hexdigest()[:16]}"


def has_table(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
