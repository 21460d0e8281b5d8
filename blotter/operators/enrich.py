"""Turning the cleaned feed into the enriched incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.functions.times import FEED_FORMATS, date_part_columns, parse_timestamp

# Column order of the enriched incident table.
ENRICHED_COLUMNS = [
    "incident_id", "ts", "category", "description", "day_of_week", "district", "resolution",
    "address", "latitude", "longitude", "received_at", "year", "month", "day", "hour", "minute",
    "day_name", "year_month", "severity",
]


def swap_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Exchange two coordinate columns on every row, in one projection."""
    return df.withColumns({lat: F.col(lon), lon: F.col(lat)})


def enrich(feed: DataFrame, taxonomy: SeverityTaxonomy | None = None, swap: bool = True) -> DataFrame:
    """Cleaned feed to the enriched table: parsed time, date parts, coordinates, severity.

    The feed stores the longitude under ``latitude_y`` and the latitude under
    ``longitude_x``; ``swap=True`` (the default) corrects that, ``swap=False``
    serves files whose names are right. A single narrow projection: no shuffle.
    """
    tax = taxonomy or SeverityTaxonomy.default()
    ts = parse_timestamp(F.col("dates"), FEED_FORMATS)
    lat, lon = ("longitude_x", "latitude_y") if swap else ("latitude_y", "longitude_x")
    parts = date_part_columns(F.col("ts"))
    return (
        feed.select(
            "incident_id",
            ts.alias("ts"),
            "category",
            "description",
            "day_of_week",
            "district",
            "resolution",
            "address",
            F.col(lat).alias("latitude"),
            F.col(lon).alias("longitude"),
            "received_at",
        )
        .select("*", *[c.alias(n) for n, c in parts.items()], tax.level(F.col("category")).alias("severity"))
        .select(*ENRICHED_COLUMNS)
    )
