"""Profiling jobs over the incident table as read and as enriched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import profile
from blotter.operators.enrich import swap_coordinates
from blotter.plans.common import enriched_incidents
from blotter.sources import tables


def incident_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows as read, by incident id then arrival time."""
    return profile.preview(tables.feed(spark, tables_dir), 5, ["incident_id", "received_at"])


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the table as read."""
    return profile.null_counts(tables.feed(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the table as read."""
    return profile.shape(tables.feed(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched column with its SQL type."""
    return profile.column_types(enriched_incidents(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric enriched column."""
    return profile.describe_numeric(enriched_incidents(spark, tables_dir))


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of each text enriched column."""
    return profile.describe_text(enriched_incidents(spark, tables_dir))


def column_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of the main categorical columns."""
    return profile.cardinalities(enriched_incidents(spark, tables_dir))


def approx_column_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the categorical and address columns."""
    return profile.approx_cardinalities(enriched_incidents(spark, tables_dir))


def approx_coordinate_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of the numeric enriched columns."""
    return profile.approx_quartiles(enriched_incidents(spark, tables_dir))


def incident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's profile, before and after the coordinate swap, as one long table.

    Rows are ``(stage, section, column, statistic, value)``: the first five
    rows, shape, missing values and types are given for the table as read; numeric and text summaries and
    cardinalities for the enriched table, whose coordinates are given both
    unswapped ("as read") and swapped ("enriched").
    """
    raw = tables.feed(spark, tables_dir)
    enriched = enriched_incidents(spark, tables_dir)
    unswapped = swap_coordinates(enriched)
    parts = [
        profile.preview_values("as read", incident_preview(spark, tables_dir)),
        profile.long_form("shape", "as read", profile.shape(raw).withColumn("table", F.lit("incidents")), "table"),
        profile.long_form("nulls", "as read", profile.null_counts(raw), "column"),
        profile.long_form("types", "as read", profile.column_types(raw).drop("position"), "column"),
        profile.long_form("numeric", "as read", profile.describe_numeric(unswapped, ["latitude", "longitude"]),
                          "column"),
        profile.long_form("numeric", "enriched", profile.describe_numeric(enriched), "column"),
        profile.long_form("text", "enriched", profile.describe_text(enriched), "column"),
        profile.long_form("cardinality", "enriched", profile.cardinalities(enriched), "column"),
    ]
    return reduce(DataFrame.unionByName, parts)
