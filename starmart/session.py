"""Spark session settings and the shared folders jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    Cluster settings given at submit time win over these defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder, and return it.

    Jobs cut long lineages with checkpoints. The folder is the one the
    cluster names in ``spark.checkpoint.dir``; when that is unset, a
    ``_checkpoints`` folder under the warehouse root (a shared location on a
    cluster) is used instead, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which warehouse tables are written.

    ``spark.starmart.warehouse.dir`` if set, else Spark's own
    ``spark.sql.warehouse.dir``.
    """
    path = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the warehouse root for one run of a job."""
    return os.path.join(warehouse_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
