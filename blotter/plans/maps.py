"""Map jobs: every layer of the default dashboard view, and entered points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import geo
from blotter.operators.enrich import ENRICHED_COLUMNS
from blotter.operators.hotspots import hotspot_places, hotspot_summary, in_hotspots
from blotter.operators.nearby import incidents_near
from blotter.operators.known import known_around
from blotter.operators.repeats import near_repeat_risk
from blotter.operators.sampling import sample_rows
from blotter.operators.versions import latest_versions, version_history
from blotter.plans.common import default_view_incidents, enriched_incidents
from blotter.session import output_root
from blotter.sources import tables
from blotter.sources.sinks import store_result

# Rows equal in these are copies, so a sample is drawn by them.
INCIDENT_KEY = ("incident_id", "received_at")


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean location of the default view."""
    return geo.map_center(default_view_incidents(spark, tables_dir))


def heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located incident of the default view with weight 1."""
    return geo.heat_points(default_view_incidents(spark, tables_dir))


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat weight per 15-pixel cell at zoom 12 for the default view."""
    return geo.density_grid(default_view_incidents(spark, tables_dir))


def marker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and centroid per 80-pixel cell at zoom 12, over all located default-view rows."""
    return geo.marker_clusters(default_view_incidents(spark, tables_dir))


def sample_incidents(spark: SparkSession, tables_dir: str, n: int = geo.MARKER_SAMPLE, seed: int = 42) -> DataFrame:
    """An exact-size seeded sample of the default view, drawn before the coordinate check."""
    return sample_rows(default_view_incidents(spark, tables_dir).select(*ENRICHED_COLUMNS), n, seed, "markers", INCIDENT_KEY)


def incident_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker rows for the located part of the 5,000-row sample."""
    return geo.incident_markers(sample_incidents(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def severity_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled markers split into five severity layers with their cluster cells."""
    taxonomy = tables.taxonomy(spark, tables_dir)
    return geo.severity_layers(geo.incident_markers(sample_incidents(spark, tables_dir), taxonomy), taxonomy)


def annotate_entered_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity, colour, label and display circle of every entered point."""
    return geo.annotate_points(tables.entered_points(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def nearby_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, mean severity and most frequent category of the incidents inside each entered point's circle.

    Each incident counts once, by its current version.
    """
    current = latest_versions(enriched_incidents(spark, tables_dir).select("incident_id", "received_at", "latitude", "longitude", "category", "severity"))
    return incidents_near(tables.entered_points(spark, tables_dir), current, geo.CIRCLE_RADIUS_M)


def crime_hotspots(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Number, mean severity and centre of the incidents of each hotspot.

    The hotspot of each incident in one is stored for the map to draw
    (``incident_id``, ``hotspot_id``, ``latitude``, ``longitude``, ``severity``).
    """
    current = latest_versions(enriched_incidents(spark, tables_dir).select("incident_id", "received_at", "latitude", "longitude", "severity"))
    members = in_hotspots(current, hotspot_places(current)).select("incident_id", "hotspot_id", "latitude", "longitude", "severity")
    return hotspot_summary(store_result(members, f"{output_root(spark, tables_dir)}/hotspots", path))


def known_around_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was on record inside each entered point's circle when it was entered; later corrections don't count."""
    versions = version_history(enriched_incidents(spark, tables_dir)).withColumnRenamed("received_at", "valid_from")
    return known_around(tables.entered_points(spark, tables_dir), versions, geo.CIRCLE_RADIUS_M)


def repeat_risk_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether incidents of a category are followed by others nearby within two weeks more often than by chance."""
    return near_repeat_risk(latest_versions(
        enriched_incidents(spark, tables_dir).select("incident_id", "received_at", "latitude", "longitude", "category", "ts")
    ))


def build_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All layers of the default view's map as one long table.

    Rows are ``(layer, latitude, longitude, weight, colour, label, cell_x,
    cell_y)``: one ``center`` row; a ``heat`` row per located incident; a
    ``density`` row per grid cell (weight = points); a ``marker`` row per
    sampled located incident; a ``cluster``
    row per 80-pixel cell; and a ``severity`` row per (severity layer, cell)
    with the layer name as label.
    """
    taxonomy = tables.taxonomy(spark, tables_dir)
    view = default_view_incidents(spark, tables_dir)
    sample = sample_rows(view.select(*ENRICHED_COLUMNS), geo.MARKER_SAMPLE, 42, "markers", INCIDENT_KEY)
    markers = geo.incident_markers(sample, taxonomy)
    empty_cell = F.lit(None).cast("long")
    center = geo.map_center(view).select(
        F.lit("center").alias("layer"), "latitude", "longitude", F.lit(None).cast("long").alias("weight"),
        F.lit(None).cast("string").alias("colour"), F.lit(None).cast("string").alias("label"),
        empty_cell.alias("cell_x"), empty_cell.alias("cell_y"),
    )
    heat = geo.heat_points(view).select(
        F.lit("heat").alias("layer"), "latitude", "longitude", F.col("weight").cast("long"),
        F.lit(None).cast("string").alias("colour"), F.lit(None).cast("string").alias("label"),
        empty_cell.alias("cell_x"), empty_cell.alias("cell_y"),
    )
    density = geo.density_grid(view).select(
        F.lit("density").alias("layer"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), "weight", F.lit(None).cast("string").alias("colour"),
        F.lit(None).cast("string").alias("label"), "cell_x", "cell_y",
    )
    marker_rows = markers.select(
        F.lit("marker").alias("layer"), "latitude", "longitude", F.lit(1).cast("long").alias("weight"), "colour",
        F.concat_ws(" | ", "category", "description", "time_text", "day_of_week", "district", "resolution",
                    taxonomy.level_text(F.col("severity"))).alias("label"),
        empty_cell.alias("cell_x"), empty_cell.alias("cell_y"),
    )
    clusters = geo.marker_clusters(view).select(
        F.lit("cluster").alias("layer"), "latitude", "longitude", F.col("markers").alias("weight"),
        F.lit(None).cast("string").alias("colour"), F.lit(None).cast("string").alias("label"), "cell_x", "cell_y",
    )
    layered = geo.layer_clusters(geo.severity_layers(markers, taxonomy)).select(
        F.lit("severity").alias("layer"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.col("markers").alias("weight"),
        taxonomy.colour(F.col("layer")).alias("colour"), F.col("layer_name").alias("label"), "cell_x", "cell_y",
    )
    return reduce(DataFrame.unionByName, [center, heat, density, marker_rows, clusters, layered])
