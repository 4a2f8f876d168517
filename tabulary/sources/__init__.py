"""Typed readers for the raw tables and the sinks jobs write to."""

from tabulary.sources.tables import SCHEMAS, load_typed, read_table
from tabulary.sources.sinks import (Batch, commit_batches, job_dir,
                                    overwrite_partitions, read_committed,
                                    write_snapshot)

__all__ = ["SCHEMAS", "load_typed", "read_table", "Batch", "commit_batches",
           "job_dir", "overwrite_partitions", "read_committed", "write_snapshot"]
