"""Near-repeat risk: whether incidents are followed by others nearby more often than chance would have it.

All pairs of incidents count, but none is formed: running totals in order of time tell
how many others lie within the period of each incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.nearby import places_near, usable_location

_PLACE = ["latitude", "longitude"]


def _pairs_in_time(moments: DataFrame, days: int) -> DataFrame:
    """Per category, how often two of its incidents are at most ``days`` apart, met from both sides; ``n`` happened at each ``ts``."""
    clock = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.expr("extract(SECOND FROM ts)")
    rows = moments.select("category", F.unix_date(F.col("ts").cast("date")).alias("day"), clock.alias("clock"), "n")
    daily = rows.groupBy("category", "day").agg(F.sum("n").alias("n"))
    around = Window.partitionBy("category").orderBy("day").rangeBetween(1 - days, days - 1)
    inside = daily.select("category", (F.col("n") * F.sum("n").over(around)).alias("pairs"))
    # On the last day the others count up to the same time of day; the first day mirrors it.
    none = F.lit(0).cast("long")
    own = rows.select("category", "day", "clock", F.col("n").alias("own"), none.alias("other"))
    last = own.union(rows.select("category", F.col("day") - days, "clock", none, "n"))
    until = Window.partitionBy("category", "day").orderBy("clock").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = last.select("category", (2 * F.col("own") * F.sum("other").over(until)).alias("pairs"))
    return inside.union(edge).groupBy("category").agg(F.sum("pairs").alias("pairs"))


def _repeats(events: DataFrame, near: DataFrame, nearby: DataFrame, days: int) -> DataFrame:
    """Per category, how often two incidents are near and at most ``days`` apart, met from both sides.

    Running totals count the near incidents up to ``days`` after each one. The pairs
    left out are those further apart, and as many lie too far before as after.
    ``nearby`` has the number of all near ones per category and place.
    """
    none = F.lit(0).cast("long")
    own = events.select("category", *_PLACE, (F.col("ts") + F.expr(f"INTERVAL '{days}' DAY")).alias("ts"), F.col("n").alias("own"), none.alias("other"))
    others = events.join(near, _PLACE).select("category", "_lat", "_lon", "ts", none, "n")
    until = Window.partitionBy("category", *_PLACE).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = own.union(others).select("category", (F.col("own") * F.sum("other").over(until)).alias("pairs"))
    before = counted.groupBy("category").agg(F.sum("pairs").alias("before"))
    every = nearby.groupBy("category").agg(F.sum(F.col("n") * F.col("near")).alias("every"))
    return before.join(every, "category").select("category", (2 * F.col("before") - F.col("every")).alias("repeats"))


def near_repeat_risk(incidents: DataFrame, radius_m: float = 200.0, days: int = 14) -> DataFrame:
    """Pairs of incidents of each category that are near, soon after each other, and both, against chance.

    ``incidents`` has one row per incident; those without time, category or usable
    place are left out, as are categories with a single one.
    """
    usable = usable_location(incidents).where("ts IS NOT NULL AND category IS NOT NULL")
    events = usable.groupBy("category", *_PLACE, "ts").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spots = events.select(*_PLACE).distinct()
    # Each place with all places near it, itself included.
    near = places_near(spots, spots, radius_m).drop("distance").checkpoint()

    place = ["category", *_PLACE]
    counts = events.groupBy(*place).agg(F.sum("n").alias("n"))
    around = counts.join(near, _PLACE).groupBy("category", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))
    nearby = counts.join(around.agg(F.sum("n").alias("near")), place)
    totals = nearby.groupBy("category").agg(F.sum("n").alias("incidents"), F.sum(F.col("n") * F.col("near")).alias("near"))
    moments = events.groupBy("category", "ts").agg(F.sum("n").alias("n"))
    soon = _pairs_in_time(moments, days).withColumnRenamed("pairs", "soon")
    repeats = _repeats(events, near, nearby, days)
    # Each pair was met from both sides, and each incident met itself.
    pairs = {f"{x}_pairs": ((F.col(c) - F.col("incidents")) / 2).cast("long") for x, c in (("near", "near"), ("soon", "soon"), ("repeat", "repeats"))}
    found = totals.join(soon, "category").join(repeats, "category").where("incidents > 1").withColumns(pairs)
    n = F.col("incidents").cast("double")
    expected = F.col("near_pairs").cast("double") * F.col("soon_pairs") / (n * (n - 1) / 2)
    return found.withColumn("expected_pairs", expected).select(
        "category", "incidents", *pairs, "expected_pairs",
        F.when(F.col("expected_pairs") > 0, F.col("repeat_pairs") / F.col("expected_pairs")).alias("ratio"),
    )
