"""Dashboard jobs: each reads a tables folder and returns one result.

The folder holds ``incident_feed``, ``severity_levels`` and, for saved
views, ``dashboard_views`` as Parquet tables. "Default view" means the
dashboard's opening selection (latest two years, named districts, levels
1 to 5); "whole table" means every enriched incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.display import thousands, two_decimals
from blotter.operators import aggregates as agg
from blotter.operators import breaks, filters
from blotter.operators import totals as daily_totals
from blotter.operators.enrich import ENRICHED_COLUMNS
from blotter.operators.versions import latest_versions
from blotter.operators.views import charts_per_view, metrics_per_view
from blotter.plans.common import default_view_incidents, default_view_totals, enriched_incidents
from blotter.session import output_root
from blotter.sources import tables
from blotter.sources.sinks import store_result


def flagship_district_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by mean severity under the default view, from the raw feed."""
    return agg.severity_by_district(default_view_totals(spark, tables_dir), "n").select("district", "incidents", "avg_severity", "rank")


def default_view_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents kept by the default view, unchanged."""
    return default_view_incidents(spark, tables_dir).select(*ENRICHED_COLUMNS)


def default_view_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean severity and most frequent district of the default view."""
    return agg.header_metrics(default_view_totals(spark, tables_dir), "n")


def display_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-view header metrics as display text."""
    m = default_view_metrics(spark, tables_dir)
    return m.select(
        thousands("total_incidents").alias("total_text"),
        two_decimals("avg_severity").alias("avg_text"),
        "top_district",
    )


def dashboard_metrics_per_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header metrics for every saved dashboard view at once."""
    return metrics_per_view(enriched_incidents(spark, tables_dir), tables.dashboard_views(spark, tables_dir))


def dashboard_charts_per_view(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every chart of every saved view, written with one folder per view, so that opening a view scans no incidents."""
    charts = charts_per_view(
        enriched_incidents(spark, tables_dir), tables.dashboard_views(spark, tables_dir), tables.taxonomy(spark, tables_dir)
    )
    return store_result(charts.hint("rebalance", "view_id"), f"{output_root(spark, tables_dir)}/view_charts", path, ["view_id"])


def counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per hour of day in the default view."""
    return agg.counts_by_hour(default_view_totals(spark, tables_dir, "hour"), "n")


def counts_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per stored weekday, Monday to Sunday, in the default view."""
    return agg.counts_by_weekday(default_view_totals(spark, tables_dir, "day_of_week"), "n")


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per calendar month in the default view."""
    return agg.monthly_trend(default_view_totals(spark, tables_dir, "year_month"), "n")


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per severity level, labelled, in the default view."""
    return agg.severity_distribution(default_view_totals(spark, tables_dir), tables.taxonomy(spark, tables_dir), "n")


def severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each severity level's percentage of the whole table."""
    return agg.severity_share(enriched_incidents(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def severity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity per hour of day over the whole table."""
    return agg.severity_by_hour(enriched_incidents(spark, tables_dir))


def severity_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity per district over the whole table, ranked."""
    return agg.severity_by_district(enriched_incidents(spark, tables_dir))


def hour_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by stored-weekday counts over the whole table."""
    return agg.hour_weekday_matrix(enriched_incidents(spark, tables_dir))


def district_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts against the five most frequent categories of the default view."""
    # Written once: the counts are used to find the categories and again to count them.
    return agg.district_top_categories(default_view_totals(spark, tables_dir, "category").checkpoint(), 5, "n")


def district_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every district against every category over the whole table."""
    return agg.district_category_matrix(enriched_incidents(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent categories of the default view."""
    return agg.ranked_values(default_view_totals(spark, tables_dir, "category"), "category", 10, "n")


def district_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every district ranked by incident count over the whole table."""
    return agg.ranked_values(enriched_incidents(spark, tables_dir), "district")


def top_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent resolutions over the whole table."""
    return agg.ranked_values(enriched_incidents(spark, tables_dir), "resolution", k=10)


def weekday_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten stored weekday values ranked by count over the whole table."""
    return agg.ranked_values(enriched_incidents(spark, tables_dir), "day_of_week", k=10)


def district_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts and mean severity per district in the default view."""
    return agg.district_monthly_trend(default_view_totals(spark, tables_dir, "year_month"), "n")


def district_resolution_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and within-district shares per (district, resolution), whole table."""
    return agg.district_resolution_counts(enriched_incidents(spark, tables_dir))


def yearly_category_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked within each year over the whole table."""
    return agg.yearly_category_ranks(enriched_incidents(spark, tables_dir))


def category_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct category value with its severity level and row count."""
    return agg.category_severity(enriched_incidents(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def severity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each severity present in the four display forms of its label."""
    return agg.severity_labels(enriched_incidents(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def severity_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each severity present with its map colour."""
    return agg.severity_colours(enriched_incidents(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted year, district and category choices from the unfiltered table."""
    return filters.filter_options(enriched_incidents(spark, tables_dir))


def latest_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two latest years present, with their row counts."""
    return filters.latest_years(enriched_incidents(spark, tables_dir)).orderBy("year")


def filter_years(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2015, 2017)) -> DataFrame:
    """Incidents of the listed years (by default a sample selection, 2015 and 2017)."""
    return filters.filter_years(enriched_incidents(spark, tables_dir), years)


def filter_districts(
    spark: SparkSession, tables_dir: str, districts: Sequence[str] = ("HARBOR", "OLD TOWN")
) -> DataFrame:
    """Incidents of the listed districts (by default a sample selection)."""
    return filters.filter_districts(enriched_incidents(spark, tables_dir), districts)


def filter_categories(
    spark: SparkSession, tables_dir: str, categories: Sequence[str] = ("ROBBERY", "ARSON", "ASSAULT")
) -> DataFrame:
    """Incidents of the listed categories (by default a sample selection)."""
    return filters.filter_categories(enriched_incidents(spark, tables_dir), categories)


def filter_severities(spark: SparkSession, tables_dir: str, levels: Sequence[int] = (4, 5)) -> DataFrame:
    """Incidents of the listed severity levels (by default the two highest)."""
    return filters.filter_severities(enriched_incidents(spark, tables_dir), levels)


def located_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that have both coordinates."""
    return filters.with_coordinates(enriched_incidents(spark, tables_dir))


def district_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per district and category over the whole table."""
    return agg.district_category_trend(enriched_incidents(spark, tables_dir))


def address_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten addresses with the most incidents in each district, whole table."""
    return agg.address_hotspots(enriched_incidents(spark, tables_dir), k=10)


def district_severity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly incidents and mean severity of each district with their change from the year before, whole table."""
    return agg.district_severity_change(enriched_incidents(spark, tables_dir))


def arrest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest share of incidents per year and category, whole table."""
    return agg.arrest_rates(enriched_incidents(spark, tables_dir))


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of steady level in the monthly incidents of each district and category, over the archive and the feed.

    Names count without surrounding spaces and in upper case.
    """
    current = latest_versions(enriched_incidents(spark, tables_dir).select("incident_id", "received_at", "year_month", "district", "category"))
    columns = ["year_month", "district", "category"]
    counts = current.groupBy(*columns).agg(F.count(F.lit(1)).alias("incidents")).union(tables.archived_totals(spark, tables_dir).select(*columns, "incidents"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.upper(F.trim(F.col(k))).alias("value")) for k in ("district", "category")])
    series = counts.select("year_month", "incidents", F.explode(kinds).alias("series")).select("series.*", "year_month", "incidents")
    return breaks.trend_breaks(series)


def incident_totals(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Records, incidents and addresses per month, district and category with all subtotals.

    Reads only records that arrived since the last day that is stored. To start anew
    after a feed was replaced by another, give another ``path``.
    """
    root = path or f"{output_root(spark, tables_dir)}/incident_totals"
    incidents = enriched_incidents(spark, tables_dir)
    known = daily_totals.last_day(spark, root)
    new = incidents.where(F.col("received_at") >= F.lit(known).cast("timestamp_ntz")) if known else incidents
    daily_totals.add_days(spark, root, new)
    return daily_totals.totals(spark, root)
