"""Hotspots: areas of any shape in which incidents crowd together.

An incident is dense if a given share of all incidents lies near it. Dense incidents
near each other belong together, also through others, and take the incidents near
them along. Incidents are counted by place first, so that an address with very many
of them is compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.nearby import map_cells, places_near, usable_location

RADIUS_M = 200.0
# An incident is dense if at least one in so many of all incidents is near it.
DENSE_ONE_IN = 1000


def _joined_cells(links: list[tuple]) -> dict[tuple, tuple]:
    """The first of the cells that each cell is linked to, also through others."""
    first: dict[tuple, tuple] = {}

    def top(cell: tuple) -> tuple:
        while first.setdefault(cell, cell) != cell:
            first[cell] = first[first[cell]]
            cell = first[cell]
        return cell

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        first[b] = a
    return {cell: top(cell) for cell in first}


def hotspot_places(incidents: DataFrame, radius_m: float = RADIUS_M, one_in: int = DENSE_ONE_IN) -> DataFrame:
    """``(latitude, longitude, hotspot_id)`` of each place in a hotspot; incidents of one place share its hotspot.

    ``incidents`` has one row per incident. ``hotspot_id`` is the lowest ``incident_id``
    of the hotspot's dense incidents. A place that isn't dense goes to its closest
    dense place (ties: the lowest ``hotspot_id``).
    """
    spark = incidents.sparkSession
    located = usable_location(incidents)
    places = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.min("incident_id").alias("lowest")).checkpoint()
    total = places.agg(F.sum("n")).first()[0] or 0
    spots = places.select("latitude", "longitude")
    around = places_near(spots, places, radius_m).groupBy("_lat", "_lon").agg(F.sum("n").alias("near"))
    dense = around.where(F.col("near") * one_in >= total).select(F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))
    # All places of a cell are near each other, so cells stand for their dense places. Each dense cell has a
    # fixed share of all incidents within reach, which leaves a few dozen times `one_in` cells at most.
    dense = dense.join(places, ["latitude", "longitude"]).withColumn("cell", map_cells(radius_m)).checkpoint()
    ends = dense.select("latitude", "longitude", F.col("cell").alias("other"))
    links = places_near(ends, dense.select("latitude", "longitude", "cell"), radius_m).select("cell", "other").distinct()
    joined = _joined_cells([(tuple(x.cell), tuple(x.other)) for x in links.where("cell <= other").collect()])
    groups = spark.createDataFrame([(list(k), list(v)) for k, v in joined.items()], "cell array<long>, area array<long>")
    whole = Window.partitionBy("area")
    by_cell = dense.groupBy("cell").agg(F.min("lowest").alias("lowest")).join(F.broadcast(groups), "cell")
    by_cell = by_cell.select("cell", F.min("lowest").over(whole).alias("hotspot_id"))
    core = dense.join(F.broadcast(by_cell), "cell").select("latitude", "longitude", "hotspot_id").checkpoint()

    fringe = places_near(spots.join(core, ["latitude", "longitude"], "left_anti"), core, radius_m)
    closest = fringe.groupBy("_lat", "_lon").agg(F.min(F.struct("distance", "hotspot_id"))["hotspot_id"].alias("hotspot_id"))
    return core.union(closest)


def in_hotspots(incidents: DataFrame, places: DataFrame) -> DataFrame:
    """The incidents at places of a hotspot, each with its ``hotspot_id``."""
    return incidents.join(places, ["latitude", "longitude"])


def hotspot_summary(members: DataFrame) -> DataFrame:
    """Number, mean severity and mean position of the incidents of each hotspot."""
    return members.groupBy("hotspot_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("severity").alias("avg_severity"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
    )
