"""Session helpers: a local session for tests and the shared work folder for written tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("foldwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local test session), one is set below the SQL warehouse
    folder, which is the other location every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_foldwise_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def data_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's written table (or stream checkpoint) below the shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "foldwise", *parts])
