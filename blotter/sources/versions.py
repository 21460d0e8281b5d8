"""Results that jobs can replace while others read them.

Each result goes to a new folder below a root and ends with a marker file.
Readers take the newest marked folder, so they never see half a result, and
two jobs that write at once don't touch each other's files. Older versions
stay until someone deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from blotter.session import path_exists

COMPLETE = "_COMPLETE"


def new_version(root: str) -> str:
    """A folder below ``root`` that sorts after all earlier ones."""
    return f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str, name: str = COMPLETE) -> None:
    """Let readers use what ``folder`` holds."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """The complete folders below ``root``, oldest first."""
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    folders = sorted(x.getPath().toString() for x in found if x.isDirectory())
    return [x for x in folders if path_exists(spark, f"{x}/{COMPLETE}")]


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete folder below ``root``; None if there is none."""
    return next(reversed(complete_versions(spark, root)), None)
