"""Current versions and streaming jobs: reference SQL, batch merges, stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.enrich import ENRICHED_COLUMNS, enrich
from blotter.operators.versions import hash_buckets, id_ranges, latest_versions, merge_batch, read_store
from blotter.plans import streams
from blotter.plans.common import enriched_incidents
from blotter.sources.incidents import clean_feed
from blotter.streaming import incidents as jobs
from tests.oracle import spark_rows

STREAM_JOBS = ["latest_incident_versions", "stream_enriched_incidents", "stream_monthly_counts",
               "stream_district_severity", "stream_hourly_window_counts", "stream_latest_versions"]


def test_rerun_does_not_double_count(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    first = spark_rows(streams.stream_monthly_counts(spark, tables_dir))
    assert spark_rows(streams.stream_monthly_counts(spark, tables_dir)) == first
    enriched = spark_rows(streams.stream_enriched_incidents(spark, tables_dir))
    assert spark_rows(streams.stream_enriched_incidents(spark, tables_dir)) == enriched


def _arrival_batches(spark, data_root, parts=4):
    """The odd feed cut into files by arrival time, oldest first."""
    feed = spark.read.parquet(f"{data_root}/odd/incident_feed.parquet")
    ordered = feed.withColumn("_t", F.col("received_at").cast("timestamp").cast("double"))
    cuts = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    return [ordered.where((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t") for lo, hi in zip(edges, edges[1:])]


def test_merging_batches_equals_one_pass_and_is_idempotent(spark, data_root):
    tax = SeverityTaxonomy.default()
    batches = _arrival_batches(spark, data_root)
    root = tempfile.mkdtemp(prefix="merge-")
    like = enrich(clean_feed(batches[0]), tax)
    once = spark_rows(latest_versions(enriched_incidents(spark, f"{data_root}/odd")))
    for name, partitioner in [("hash", hash_buckets(8)), ("ranges", id_ranges(5000))]:
        store = os.path.join(root, name)
        for b in batches:
            merge_batch(spark, store, enrich(clean_feed(b), tax), partitioner=partitioner)
        assert spark_rows(read_store(spark, store, like)) == once
        merge_batch(spark, store, enrich(clean_feed(batches[2]), tax), partitioner=partitioner)
        assert spark_rows(read_store(spark, store, like)) == once


def test_stream_resumes_after_stop(spark, data_root):
    tax = SeverityTaxonomy.default()
    batches = _arrival_batches(spark, data_root)
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "in")
    for i, b in enumerate(batches[:2]):
        b.coalesce(1).write.parquet(os.path.join(source, f"part={i}"))
    sinks = {n: (os.path.join(root, n), os.path.join(root, f"ck-{n}")) for n in ["append", "monthly", "latest"]}

    def run_all():
        jobs.append_enriched(spark, source, *sinks["append"], tax, files_per_batch=1)
        jobs.monthly_counts(spark, source, *sinks["monthly"], tax, files_per_batch=1)
        jobs.latest_versions(spark, source, *sinks["latest"], tax, files_per_batch=1)

    run_all()
    for i, b in enumerate(batches[2:], start=2):
        b.coalesce(1).write.parquet(os.path.join(source, f"part={i}"))
    run_all()
    run_all()
    whole = enriched_incidents(spark, f"{data_root}/odd")
    appended = spark.read.schema(whole.schema).parquet(sinks["append"][0]).select(*ENRICHED_COLUMNS)
    assert spark_rows(appended) == spark_rows(whole)
    monthly = spark.read.parquet(sinks["monthly"][0]).select("year_month", "incidents")
    expect = whole.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(F.count("*").alias("incidents"))
    assert spark_rows(monthly) == spark_rows(expect)
    latest = read_store(spark, sinks["latest"][0], whole)
    assert spark_rows(latest) == spark_rows(latest_versions(whole))
