"""Incidents within a given distance of points on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres on a sphere (haversine formula)."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def _on_earth(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def usable_location(df: DataFrame) -> DataFrame:
    """Rows with a place on earth that isn't the source's mark for an unknown one."""
    return _on_earth(df).where(~((F.col("latitude") == 90) & (F.col("longitude") == -120.5)))


def _position() -> list[Column]:
    """Metres from the centre of the earth along three axes, so that cells need no care at the poles or the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.lit(EARTH_RADIUS_M) * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def map_cells(radius_m: float) -> Column:
    """The cube that holds a row's place, so small that all places in it are within ``radius_m`` of each other."""
    side = radius_m * 0.999 / 3**0.5
    return F.array(*[F.floor(p / side).cast("long") for p in _position()])


def places_near(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """Every row of ``points`` with every row of ``places`` within ``radius_m`` of it, and their ``distance``.

    Both have ``latitude`` and ``longitude``, which come out as ``_lat`` and ``_lon``
    for points; other columns must differ in name. Places lie in cubes of twice
    the radius; a point meets only those in the cubes that its circle can reach.
    Give each place once, however many incidents it has.
    """
    side, margin = 2 * radius_m, radius_m * 1.001
    axes = ["_x", "_y", "_z"]
    placed = _on_earth(places).select("*", *[F.floor(p / side).alias(a) for a, p in zip(axes, _position())])
    kept = [c for c in points.columns if c not in ("latitude", "longitude")]
    reach = _on_earth(points).select(*kept, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *[
        F.sequence(F.floor((p - margin) / side), F.floor((p + margin) / side)).alias(a) for a, p in zip(axes, _position())
    ])
    for axis in axes:
        reach = reach.withColumn(axis, F.explode(axis))
    distance = distance_m(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    return reach.join(placed, axes).drop(*axes).withColumn("distance", distance).where(F.col("distance") <= radius_m)


def incidents_near(points: DataFrame, incidents: DataFrame, radius_m: float) -> DataFrame:
    """Per ``point_id``: number, mean severity and most frequent category of the incidents within ``radius_m``.

    A point with nothing near has 0, 0.0 and ``N/A``. Incidents are first
    counted per place and category, so an address with a large share of all
    incidents is one place to compare.
    """
    places = incidents.groupBy("latitude", "longitude", "category", "severity").agg(F.count(F.lit(1)).alias("n"))
    near = places_near(points.select("point_id", "latitude", "longitude"), places, radius_m)
    per_category = near.groupBy("point_id", "category").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("severity")).alias("severity")
    )
    top = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("order"), "category")))
    summary = per_category.groupBy("point_id").agg(
        F.sum("n").alias("n"), F.sum("severity").alias("severity"), top["category"].alias("top")
    )
    return points.select("point_id").join(summary, "point_id", "left").select(
        "point_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("incidents"),
        F.coalesce(F.col("severity") / F.col("n"), F.lit(0.0)).alias("avg_severity"),
        F.coalesce("top", F.lit("N/A")).alias("top_category"),
    )
