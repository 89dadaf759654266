"""Session settings, table loading and scratch locations.

Jobs that write intermediate data (streaming checkpoints, sinks, saved models, numbered
tables) put it under the cluster's checkpoint folder, read from the session: either the
folder set with ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir`` setting.
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` can use it."""
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    root = ensure_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)")
    return "/".join([root.rstrip("/"), "quarry", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write rows that several steps read to a fresh scratch folder, and return the written ones."""
    path = scratch_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
