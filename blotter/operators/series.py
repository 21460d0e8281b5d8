"""Series of incidents at one address, kept up to date as incidents arrive and change.

A series ends once its address has been quiet for a week. Each batch is booked as
incidents added to or taken out of a time at an address. Then the series of the
addresses it touched are worked out anew, so a late incident can join two series and
a correction can split one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import plain_address
from blotter.operators.running_counts import cell_changes
from blotter.operators.versions import changes_path, hash_buckets, latest_versions, merge_rows
from blotter.sources.versions import complete_versions, mark_complete, new_version

QUIET_DAYS = 7


def find_series(incidents: DataFrame) -> DataFrame:
    """Series of two or more among ``n`` incidents per ``address``, ``ts`` and ``severity``.

    Incidents in the same seven days always belong together. They are added up
    first, so an address with very many incidents brings one row for each week to
    the task that orders them.
    """
    week = F.floor(F.unix_date(F.col("ts").cast("date")) / QUIET_DAYS)
    weeks = incidents.groupBy("address", week.alias("week")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("n").alias("incidents"), F.sum(F.col("n") * F.col("severity")).alias("severity_sum"),
    )
    in_order = Window.partitionBy("address").orderBy("week")
    quiet_until = F.lag("last_ts").over(in_order) + F.make_dt_interval(F.lit(QUIET_DAYS))
    started = weeks.withColumn("starts", F.coalesce(F.col("first_ts") > quiet_until, F.lit(True)).cast("int"))
    numbered = started.withColumn("series", F.sum("starts").over(in_order))
    series = numbered.groupBy("address", "series").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("incidents").alias("incidents"), F.sum("severity_sum").alias("severity_sum"),
    )
    return series.where("incidents > 1").select(
        "address", "first_ts", "last_ts", "incidents", (F.col("severity_sum") / F.col("incidents")).alias("avg_severity")
    )


def _changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    changes = cell_changes(stored, batch, ["address", "ts", "severity"]).where("address IS NOT NULL AND ts IS NOT NULL")
    return changes.withColumn("part", hash_buckets()(F.col("address")))


def merge_series(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Bring the series at ``path`` up to date with enriched ``batch``.

    Batches may come in any order and more than once. What a merge that broke off
    left undone is done by the next. Merges into one store must not run side by side.
    """
    rows = batch.select("incident_id", "received_at", plain_address("address").alias("address"), "ts", "severity")
    merge_rows(spark, path, rows, "incident_id", hash_buckets(), latest_versions, _changes)
    _renew(spark, path)


def _series_path(path: str) -> str:
    return f"{path}-series"


def _renew(spark: SparkSession, path: str) -> None:
    """Store the series anew for all parts that were changed since the last time."""
    kinds = "address string, ts timestamp_ntz, severity int, n long, part long, merge string"
    booked = spark.read.schema(kinds).parquet(changes_path(path))
    # Merges and stored series are named by time, so those booked since sort after the last folder.
    done = [x.rsplit("/", 1)[1] for x in complete_versions(spark, _series_path(path))]
    changed = booked.where(F.col("merge") > max(done, default="")).select("part").distinct()
    parts = [x.part for x in changed.collect()]
    if not parts:
        return
    folder = new_version(_series_path(path))
    counts = booked.where(F.col("part").isin(parts)).groupBy("address", "ts", "severity").agg(F.sum("n").alias("n")).where("n > 0")
    series = find_series(counts).withColumn("part", hash_buckets()(F.col("address")))
    # A row without an address says that a part was renewed, even if no series is left in it.
    renewed = spark.createDataFrame([(x,) for x in parts], "part long")
    series.unionByName(renewed, allowMissingColumns=True).withColumn("renewed", F.lit(folder.rsplit("/", 1)[1])).write.parquet(folder)
    mark_complete(spark, folder)


def stored_series(spark: SparkSession, path: str) -> DataFrame:
    """The series at ``path``: address, first and last time, number of incidents and their mean severity."""
    columns = "address string, first_ts timestamp_ntz, last_ts timestamp_ntz, incidents long, avg_severity double"
    folders = complete_versions(spark, _series_path(path))
    if not folders:
        return spark.createDataFrame([], columns)
    stored = spark.read.schema(f"{columns}, part long, renewed string").parquet(*folders)
    newest = stored.groupBy("part").agg(F.max("renewed").alias("renewed"))
    return stored.join(F.broadcast(newest), ["part", "renewed"]).where("address IS NOT NULL").drop("part", "renewed")
