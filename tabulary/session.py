"""Session helpers: building a session and locating the folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tabulary.warehouse.dir"

# Settings every job assumes: UTC wall-clock timestamps, adaptive execution
# (runtime broadcast decisions from measured sizes, skew-join splitting,
# partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen log ids, per-order status, per-employee rate) can
    # outgrow memory; RocksDB keeps it on local disk, checkpointed remotely.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tabulary",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``tabulary.warehouse.dir`` wins; otherwise Spark's own
    ``spark.sql.warehouse.dir``, which a cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    # Unset (local runs and tests): keep checkpoints beside the written tables.
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback
