"""The data behind map layers: centre, heat points, grids, markers and clusters.

Grid layers aggregate points into Web Mercator cells with partial
(map-side) aggregation, so a single hot location, such as a station that
holds a tenth of all rows, is summed within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.display import minute_text
from blotter.functions.geo import mercator_cell
from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.filters import with_coordinates

# Map settings of the dashboard: zoom level, heat-layer cell size and marker
# cluster radius in pixels, marker sample size, new-incident circle radius.
ZOOM = 12
HEAT_CELL_PX = 15
CLUSTER_CELL_PX = 80
MARKER_SAMPLE = 5000
CIRCLE_RADIUS_M = 200


def map_center(df: DataFrame) -> DataFrame:
    """Mean latitude and mean longitude, each skipping only its own nulls."""
    return df.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def heat_points(df: DataFrame) -> DataFrame:
    """Every located row as ``(incident_id, latitude, longitude, weight=1)``; not sampled."""
    return with_coordinates(df).select("incident_id", "latitude", "longitude", F.lit(1).alias("weight"))


def _cells(df: DataFrame, cell_px: int, zoom: int = ZOOM) -> DataFrame:
    x, y = mercator_cell(F.col("latitude"), F.col("longitude"), zoom, cell_px)
    return df.withColumns({"cell_x": x, "cell_y": y})


def density_grid(df: DataFrame, zoom: int = ZOOM, cell_px: int = HEAT_CELL_PX) -> DataFrame:
    """Heat weight (number of located points) per grid cell holding at least one."""
    return (
        _cells(with_coordinates(df), cell_px, zoom)
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def marker_clusters(df: DataFrame, zoom: int = ZOOM, cell_px: int = CLUSTER_CELL_PX) -> DataFrame:
    """Count and centroid of located rows per cluster cell, over all rows."""
    return (
        _cells(with_coordinates(df), cell_px, zoom)
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("markers"), F.avg("latitude").alias("latitude"),
             F.avg("longitude").alias("longitude"))
    )


def incident_markers(sample: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Marker rows for sampled incidents that have both coordinates.

    Caption fields stay separate plain-text columns; the time is shown to
    the minute and the colour follows the row's severity.
    """
    return with_coordinates(sample).select(
        "incident_id", "latitude", "longitude", "category", "description",
        minute_text("ts").alias("time_text"),
        "day_of_week", "district", "resolution", "severity",
        taxonomy.colour(F.col("severity")).alias("colour"),
    )


def severity_layers(markers: DataFrame, taxonomy: SeverityTaxonomy, zoom: int = ZOOM,
                    cell_px: int = CLUSTER_CELL_PX) -> DataFrame:
    """Markers assigned to five severity layers, with their cluster cell.

    Level 0 joins layer 1 but keeps its gray colour; clusters are counted
    per (layer, cell) by :func:`layer_clusters`.
    """
    layer = F.when(F.col("severity").between(1, 5), F.col("severity")).otherwise(F.lit(1)).cast("int")
    with_layer = markers.withColumn("layer", layer)
    return _cells(with_layer, cell_px, zoom).select(
        "incident_id", "layer", taxonomy.severity_text(F.col("layer")).alias("layer_name"), "colour",
        "cell_x", "cell_y",
    )


def layer_clusters(layers: DataFrame) -> DataFrame:
    """Marker count per (layer, cell) of :func:`severity_layers` output."""
    return layers.groupBy("layer", "layer_name", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("markers"))


def annotate_points(points: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Severity, colour, ``Level N`` label and a 200 m circle for entered points, as entered."""
    level = taxonomy.level(F.col("category"))
    return points.select(
        "point_id", "latitude", "longitude", "category",
        level.alias("severity"),
        taxonomy.colour(level).alias("colour"),
        taxonomy.level_text(level).alias("label"),
        F.lit(CIRCLE_RADIUS_M).cast("int").alias("radius_m"),
    )
