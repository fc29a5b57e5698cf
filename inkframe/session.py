"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with skew
# splitting, UTC for any timestamp rendering, and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "inkframe", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    On a cluster, pass the cluster's master and let ``spark.checkpoint.dir``
    come from the cluster configuration; locally a scratch folder is used.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.master.startswith("local"):
        checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and quarantines
    below it so that lost executors can be recovered from shared storage.  On
    a local master with no setting, a scratch folder is created and set; on a
    cluster the setting must come from the cluster configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="inkframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a result feeds several consumers or ends a long lineage: it is
    computed once, and a lost executor re-reads it instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of 8 MB; this holds for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as it ends; else they stay until Spark's driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def store(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Unlike a checkpoint, readers take only the columns they need, and joins are planned
    by the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
