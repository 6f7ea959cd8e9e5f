"""Session helpers: a builder for command-line runs and shared work folders.

Jobs that must cut lineage or stage output use the folder the cluster names
in ``spark.checkpoint.dir``; it has to be on shared storage.  Only when the
setting is absent (a local run or a test) is a fresh local folder taken.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "gudang", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="gudang-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's staged tables, next to the checkpoints."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "gudang-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other paths are returned unchanged)."""
    return path[len("file:"):] if path.startswith("file:") else path


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold inside a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(df: DataFrame, path: str, batch_rows: int = 1000, group_rows: int | None = None) -> DataFrame:
    """Write one step's table and read it back, which cuts its lineage.

    Spark deletes the step's shuffle files as soon as the table is complete,
    so that a job of many steps holds only those of one.  Python functions in
    the step get ``batch_rows`` rows at a time; give fewer if rows are large.
    A later reader decodes up to 4,096 rows of a Parquet row group together;
    ``group_rows`` limits the rows of a group, and so the reader's memory.
    """
    spark = df.sparkSession
    options = {"parquet.block.row.count.limit": str(group_rows)} if group_rows else {}
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}):
        df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that the running job stored in its own work folder and no longer needs."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
