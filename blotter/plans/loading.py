"""Loading jobs: read the raw feed, parse times, swap coordinates, write the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import FEED_FORMATS, date_part_columns, parse_timestamp
from blotter.operators.aggregates import arrival_delays
from blotter.operators.faults import with_faults
from blotter.plans.common import enriched_incidents, stored_incidents_root
from blotter.session import output_root
from blotter.sources import tables
from blotter.sources.sinks import store_result


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with a fixed schema, bound by name, missing tokens and NaN nulled."""
    return tables.feed(spark, tables_dir)


def parse_incident_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's time text and its parsed timestamp (null when it does not parse)."""
    feed = tables.feed(spark, tables_dir)
    return feed.select("incident_id", "dates", parse_timestamp(F.col("dates"), FEED_FORMATS).alias("ts"))


def incident_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, hour, minute, weekday name and month key of each row's time."""
    timed = parse_incident_times(spark, tables_dir)
    parts = date_part_columns(F.col("ts"))
    return timed.select("incident_id", "ts", *[c.alias(n) for n, c in parts.items()])


def swap_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected coordinates of every row: latitude from ``longitude_x`` and vice versa."""
    feed = tables.feed(spark, tables_dir)
    return feed.select("incident_id", F.col("longitude_x").alias("latitude"), F.col("latitude_y").alias("longitude"))


def load_enriched_incidents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Enrich the raw feed, write it partitioned by year, and return the written table.

    Without a ``path``, row-level jobs over the default view read the written
    table until the feed changes. Year partitions let year filters read only
    the folders they need; within a year, rows are clustered by district and
    category (the writer sorts by year anyway), so Parquet row-group
    statistics let district and category filters skip row groups.
    """
    # Dealt out first, so that a sort never holds all that one task read.
    dealt = enriched_incidents(spark, tables_dir).hint("rebalance", "year", "district")
    enriched = dealt.sortWithinPartitions("year", "district", "category")
    return store_result(enriched, stored_incidents_root(spark, tables_dir), path, ["year"])


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: rows, rows received over 30 days late, mean and longest delay."""
    return arrival_delays(enriched_incidents(spark, tables_dir))


def screen_incident_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Set aside feed records that charts or maps would miss or misfile, with their faults, for correction.

    Writes all columns of the faulty records to ``<path>/faulty`` and the
    records without faults to ``<path>/sound``; returns the faulty ones.
    Without a ``path``, each run writes new versions below ``screened_feed``.
    """
    root = f"{output_root(spark, tables_dir)}/screened_feed"
    screened = with_faults(tables.read_table(spark, tables_dir, "incident_feed"))
    sound = screened.where(F.size("faults") == 0).drop("faults")
    store_result(sound, f"{root}/sound", path and f"{path}/sound")
    faulty = store_result(screened.where(F.size("faults") > 0), f"{root}/faulty", path and f"{path}/faulty")
    return faulty.select("incident_id", "received_at", "dates", "faults")
