"""Locations a job may write to, read from the session's own settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage; a job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or stream"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for tables and models that jobs write from ``tables_dir``.

    Lives under ``spark.sql.warehouse.dir`` and is keyed by a digest of the
    input folder, so jobs over different inputs never share outputs.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{warehouse}/blotter/{key}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
