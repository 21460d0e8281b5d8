"""Readers for the other tables a deployment keeps next to the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.severity import SeverityTaxonomy
from blotter.session import table_path
from blotter.sources.incidents import read_incidents


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, checking and selecting ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df.select(*columns)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned incident feed of ``tables_dir``."""
    return read_incidents(spark, table_path(tables_dir, "incident_feed"))


# Taxonomies already read, keyed by table path and the sizes and times of its
# files, so a changed table is read again.
_TAXONOMIES: dict[tuple, SeverityTaxonomy] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((str(st.getPath()), st.getLen(), st.getModificationTime()) for st in fs.listStatus(p)))


def content_state(spark: SparkSession, path: str) -> tuple:
    """Bytes, number of files and time of change of a table, to notice that it was replaced or extended."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(target)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(target).getModificationTime()


def taxonomy(spark: SparkSession, tables_dir: str) -> SeverityTaxonomy:
    """The severity taxonomy stored in ``severity_levels`` (read once per table version)."""
    path = table_path(tables_dir, "severity_levels")
    key = (path, _fingerprint(spark, path))
    if key not in _TAXONOMIES:
        _TAXONOMIES[key] = SeverityTaxonomy.from_table(read_table(spark, tables_dir, "severity_levels"))
    return _TAXONOMIES[key]


def dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved dashboard selections: view id, name and four nullable lists."""
    return read_table(
        spark, tables_dir, "dashboard_views",
        ["view_id", "view_name", "years", "districts", "categories", "levels"],
    )


def prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions typed by users to be classified."""
    return read_table(spark, tables_dir, "prediction_requests", ["request_id", "requested_at", "description"])


def entered_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New incidents entered on the map form, coordinates in the right order."""
    return read_table(
        spark, tables_dir, "entered_points",
        ["point_id", "entered_at", "latitude", "longitude", "category", "description"],
    )


def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored directory listing of report documents: path, time, length, bytes."""
    return read_table(spark, tables_dir, "report_files", ["path", "modification_time", "length", "content"])


def filed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report documents written about incidents, numbered by file."""
    return read_table(spark, tables_dir, "filed_reports", ["file_id", "path", "content"])


def scanned_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper reports read by machine, numbered by file; addresses and times are rough."""
    return read_table(spark, tables_dir, "scanned_reports", ["file_id", "path", "content"])


def archived_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly numbers of incidents from before the feed began; several rows of a cell add up."""
    return read_table(spark, tables_dir, "archived_totals", ["year_month", "district", "category", "incidents"])
