"""Inputs shared by the jobs: the enriched incidents of a tables folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.enrich import enrich
from blotter.operators.filters import default_view, default_view_counts
from blotter.session import output_root, table_path
from blotter.sources import tables
from blotter.sources.sinks import read_table_like
from blotter.sources.versions import newest_version


def enriched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of ``tables_dir``, cleaned and enriched with its severity taxonomy."""
    return enrich(tables.feed(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def stored_incidents_root(spark: SparkSession, tables_dir: str) -> str:
    """Where enriched tables of the present feed and taxonomy are kept; a changed input has another place."""
    state = [tables.content_state(spark, table_path(tables_dir, name)) for name in ("incident_feed", "severity_levels")]
    return f"{output_root(spark, tables_dir)}/enriched_incidents/{hashlib.sha1(repr(state).encode()).hexdigest()[:12]}"


def default_view_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched incidents under the dashboard's default selection.

    Reads the stored enriched table if the present feed has one, and of it
    only the latest years; otherwise the feed itself.
    """
    enriched = enriched_incidents(spark, tables_dir)
    stored = newest_version(spark, stored_incidents_root(spark, tables_dir))
    return default_view(read_table_like(spark, stored, enriched) if stored else enriched)


def default_view_totals(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The default view as counts ``n`` per year, district, severity and ``columns``; reads the feed once."""
    return default_view_counts(enriched_incidents(spark, tables_dir), *columns)
