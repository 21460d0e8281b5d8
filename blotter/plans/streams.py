"""Streaming jobs over a tables folder's incident feed, and the current-version table.

Each streaming job reads ``incident_feed`` as a stream, runs until
everything present is processed, and returns its sink as a table. Sinks
live under the warehouse (:func:`blotter.session.output_root`, keyed by the
input folder) and checkpoints under ``spark.checkpoint.dir``, keyed by the
sink, so running a job again resumes from its checkpoint: rows already
counted are not counted twice.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.enrich import ENRICHED_COLUMNS
from blotter.operators.running_counts import chart_counts, merge_counts
from blotter.operators.series import merge_series, stored_series
from blotter.operators.versions import merge_batch, merge_history, read_store, version_history
from blotter.plans.common import enriched_incidents
from blotter.session import checkpoint_root, output_root, path_exists, table_path
from blotter.sources import tables
from blotter.streaming import incidents as streams

# Bumped when a job's state or sink layout changes, so old checkpoints are not reused.
LAYOUT = "v3"


def _locations(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Sink and checkpoint of a job.

    The name of the sink is kept beside the checkpoint. A stream whose
    checkpoint is elsewhere or gone reads its source from the start, so it gets
    a new sink instead of one that holds its first batches and would skip them.
    """
    outputs = output_root(spark, tables_dir)
    folder = f"{checkpoint_root(spark)}/blotter-streams/{hashlib.sha1(outputs.encode()).hexdigest()[:16]}/{name}-{LAYOUT}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/sinks")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, f"{folder}/sinks"):
        files.mkdirs(path.suffix(f"/{uuid.uuid4().hex[:12]}"))
    sink = min(x.getPath().getName() for x in files.listStatus(path))
    return f"{outputs}/streams/{name}-{LAYOUT}-{sink}", f"{folder}/checkpoint"


def _source(tables_dir: str) -> str:
    return table_path(tables_dir, "incident_feed")


def latest_incident_versions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the enriched feed into the stored current-version table and return the table.

    The table keeps one row per incident id, the one with the latest
    ``received_at``. Merging is idempotent, so running this again, or
    merging the same rows in several batches, gives the same table.
    """
    enriched = enriched_incidents(spark, tables_dir)
    store = path or f"{output_root(spark, tables_dir)}/latest_incidents-{LAYOUT}"
    merge_batch(spark, store, enriched)
    return read_store(spark, store, enriched)


def incident_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Add the enriched feed to the stored history and return every version with its period of validity.

    A version holds from ``valid_from``, when it was received, until the next
    one was (``valid_to``, null for the current version), so figures can be
    restated as of any moment.
    """
    enriched = enriched_incidents(spark, tables_dir)
    store = path or f"{output_root(spark, tables_dir)}/incident_history-{LAYOUT}"
    merge_history(spark, store, enriched)
    values = [c for c in ENRICHED_COLUMNS if c not in ("incident_id", "received_at")]
    return read_store(spark, store, version_history(enriched)).select(
        "incident_id", "version", F.col("received_at").alias("valid_from"), "valid_to", *values
    )


def corrected_dashboard_counts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Book the enriched feed in the stored dashboard counts and return them.

    Records that were booked before change nothing, and a corrected incident
    leaves the cells it was counted in. To start anew after a feed was replaced by
    another, give another ``path``.
    """
    store = path or f"{output_root(spark, tables_dir)}/dashboard_counts-{LAYOUT}"
    merge_counts(spark, store, enriched_incidents(spark, tables_dir))
    return chart_counts(spark, store)


def incident_series(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bring the stored series up to date with the enriched feed and return them.

    A series is a run of incidents at one address, each within a week of the one
    before. It ends once the address has been quiet for longer.
    """
    store = path or f"{output_root(spark, tables_dir)}/incident_series-{LAYOUT}"
    merge_series(spark, store, enriched_incidents(spark, tables_dir))
    return stored_series(spark, store)


def stream_enriched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record, enriched, appended exactly once to a Parquet sink."""
    sink, checkpoint = _locations(spark, tables_dir, "enriched_incidents")
    streams.append_enriched(spark, _source(tables_dir), sink, checkpoint, tables.taxonomy(spark, tables_dir))
    like = enriched_incidents(spark, tables_dir)
    return spark.read.schema(like.schema).parquet(sink).select(*ENRICHED_COLUMNS)


def stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incident counts kept up to date from the stream, late records included."""
    sink, checkpoint = _locations(spark, tables_dir, "monthly_counts")
    streams.monthly_counts(spark, _source(tables_dir), sink, checkpoint, tables.taxonomy(spark, tables_dir))
    return spark.read.parquet(sink).select("year_month", "incidents").orderBy("year_month")


def stream_district_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running incident count and mean severity per district from the stream."""
    sink, checkpoint = _locations(spark, tables_dir, "district_severity")
    streams.district_severity(spark, _source(tables_dir), sink, checkpoint, tables.taxonomy(spark, tables_dir))
    return spark.read.parquet(sink).select(
        "district", "incidents", (F.col("severity_sum") / F.col("incidents")).cast("double").alias("avg_severity")
    ).orderBy("district")


def stream_hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-hour window: incidents received within 30 days of its end, and those later."""
    sink, checkpoint = _locations(spark, tables_dir, "hourly_window_counts")
    streams.hourly_window_counts(spark, _source(tables_dir), sink, checkpoint, tables.taxonomy(spark, tables_dir))
    return (
        spark.read.parquet(sink)
        .where(F.col("incidents") > 0)
        .select("window_start", "incidents", "late_dropped")
        .orderBy("window_start")
    )


def stream_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-version table maintained by upserting each micro-batch."""
    sink, checkpoint = _locations(spark, tables_dir, "latest_versions")
    streams.latest_versions(spark, _source(tables_dir), sink, checkpoint, tables.taxonomy(spark, tables_dir))
    return read_store(spark, sink, enriched_incidents(spark, tables_dir))
