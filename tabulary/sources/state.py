"""Tables that a stream keeps current: one merged row set, updated batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabulary.sources.sinks import Batch, published, read_committed, stored_partitions


class StreamTable:
    """A table under ``path`` that takes in the updates of one micro-batch after the other.

    ``merge`` turns stored rows and later updates, in one DataFrame, into the
    current rows.  It must not depend on their order, nor on whether some of
    them were merged before.  Each batch writes its updates to a folder of its
    own, so replaying it changes nothing.  Once the updates outnumber the rows
    merged last, they are merged into a new version: what a reader reads stays in
    proportion to the table, however many batches there were.  Older versions
    stay, since a batch may be replayed from them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _versions(self, before: int | None) -> list[int]:
        return sorted(int(m.batch_id) for m in published(self.spark, self.path)
                      if before is None or int(m.batch_id) < before)

    def _parts(self, before: int | None) -> tuple[DataFrame | None, DataFrame | None]:
        """The version merged last and the updates after it."""
        version = next(reversed(self._versions(before)), None)
        merged = None if version is None else read_committed(self.spark, self.path, "merged", version)
        later = sorted(b for b in map(int, stored_partitions(self.spark, f"{self.path}/updates", "batch_id"))
                       if (version is None or b > version) and (before is None or b < before))
        folders = [f"{self.path}/updates/batch_id={b}" for b in later]
        return merged, self.spark.read.schema(self.schema).parquet(*folders) if folders else None

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that batch ``before`` started from."""
        parts = [p for p in self._parts(before) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Take in the updates of one batch, merging those of earlier batches when they are many."""
        merged, later = self._parts(batch_id)
        if later is not None and later.count() > (merged.count() if merged is not None else 0):
            version = Batch(self.spark, self.path, batch_id - 1)
            version.write("merged", self.read(batch_id))
            version.publish()
        rows.write.mode("overwrite").parquet(f"{self.path}/updates/batch_id={batch_id}")
