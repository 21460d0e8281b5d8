"""Structured Streaming jobs over the incident feed.

Each job reads feed files as a stream with the feed's fixed schema,
enriches every record exactly as the batch loader does, and keeps its
progress in a checkpoint, so a stopped job resumes where it left off:
files already committed are not read again and sinks are written exactly
once. Run with ``trigger(availableNow=True)`` they process everything
present and stop, which suits scheduled runs; with a processing-time
trigger they run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.enrich import enrich
from blotter.operators.versions import merge_batch
from blotter.session import path_exists
from blotter.sources.incidents import FEED_SCHEMA, clean_feed

# Records may arrive this long after the end of their event-time window
# and still count in it.
LATE_ALLOWANCE = "30 days"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob that only it matches."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed at ``source`` (a folder, file or glob) as a stream, fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def enriched_stream(spark: SparkSession, source: str, taxonomy: SeverityTaxonomy,
                    files_per_batch: int | None = None) -> DataFrame:
    """Cleaned and enriched feed records as a stream."""
    return enrich(clean_feed(feed_stream(spark, source, files_per_batch)), taxonomy)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_enriched(spark: SparkSession, source: str, sink: str, checkpoint: str, taxonomy: SeverityTaxonomy,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Append every enriched record to a Parquet sink exactly once.

    The file sink's own commit log, with the checkpoint, makes replays after
    a failure invisible to readers. A sink skips the batches it already
    holds, so one whose checkpoint is gone is refused rather than left short.
    """
    if path_exists(spark, f"{sink}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"the sink {sink} holds rows, but its checkpoint {checkpoint} is gone; start a new sink")
    stream = enriched_stream(spark, source, taxonomy, files_per_batch)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(writer.outputMode("append"), available_now)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def monthly_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, taxonomy: SeverityTaxonomy,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Running incidents per ``year_month``, late records included.

    The state holds one row per month, so no watermark is needed to bound
    it and nothing is dropped as late; each micro-batch rewrites the small
    result table.
    """
    counts = (
        enriched_stream(spark, source, taxonomy, files_per_batch)
        .where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(_overwrite_each_batch(sink)), available_now)


def district_severity(spark: SparkSession, source: str, sink: str, checkpoint: str, taxonomy: SeverityTaxonomy,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Running count and mean severity per district; state is one row per district."""
    agg = (
        enriched_stream(spark, source, taxonomy, files_per_batch)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("severity").alias("severity_sum"))
    )
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(_overwrite_each_batch(sink)), available_now)


def hourly_window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         taxonomy: SeverityTaxonomy, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Incidents per one-hour event-time window, and those that arrived too late.

    A record counts in its window when it was received at most 30 days
    after the window's end; later records are tallied as ``late_dropped``.
    The rule depends only on the record, so the result is the same however
    the stream is cut into micro-batches. State is one row per hour window.
    """
    rows = enriched_stream(spark, source, taxonomy, files_per_batch).where(F.col("ts").isNotNull())
    windowed = rows.withColumn("w", F.window("ts", "1 hour"))
    in_time = F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {LATE_ALLOWANCE}")
    agg = windowed.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count_if(in_time).alias("incidents"), F.count_if(~in_time).alias("late_dropped")
    )
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(_overwrite_each_batch(sink)), available_now)


def latest_versions(spark: SparkSession, source: str, store: str, checkpoint: str, taxonomy: SeverityTaxonomy,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Upsert each micro-batch into the stored current-version table by incident id.

    The merge keeps the latest ``received_at`` per id, so an older record
    never replaces a newer one and a replayed micro-batch changes nothing.
    """
    stream = enriched_stream(spark, source, taxonomy, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, store, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)
