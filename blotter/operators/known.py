"""What was on record around a point at a given moment.

Versions of incidents are valid for a period. To sum up those valid at a moment
without going through all of them, periods are cut into blocks of days: single days,
pairs, fours and so on, each block twice the size of the one before. Figures are added
up per place and block. A moment lies in one block of each size, so a few rows
answer for all versions that are valid the whole day; only versions that begin or end on
that very day are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.nearby import places_near

# Blocks of 1 to 2**20 days, counted from the year 1.
_SIZES = 20
_FIRST_DAY = -719_162
_PLACE = ["latitude", "longitude"]


def _day(moment: str) -> Column:
    return F.unix_date(F.col(moment).cast("date")) - _FIRST_DAY


def _with_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for every block of its days from ``first`` to before ``end``; as few blocks as cover them."""
    sized = rows.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(_SIZES))))
    low = F.expr("shiftright(first + shiftleft(1, size) - 1, size)")
    sized = sized.withColumns({"low": low, "high": F.expr("shiftright(end, size)")}).where("low < high")
    edges = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    return sized.withColumn("block", F.explode(F.array_compact(edges))).drop("low", "high", "first", "end")


def known_around(points: DataFrame, versions: DataFrame, radius_m: float) -> DataFrame:
    """Incidents on record within ``radius_m`` of each point at its ``entered_at``.

    ``versions`` has a row per version of an incident with its place, ``valid_from``,
    ``valid_to`` (null: no end), ``severity``, ``resolution`` and ``ts``. Returns
    ``known``, ``unresolved`` (resolution ``NONE``), ``avg_severity`` (0.0 without any)
    and ``last_ts`` per ``point_id``.
    """
    unresolved = F.coalesce((F.col("resolution") == "NONE").cast("long"), F.lit(0).cast("long"))
    versions = versions.select(*_PLACE, "valid_from", "valid_to", "severity", unresolved.alias("open"), "ts")
    versions = versions.withColumns({"starts": _day("valid_from"), "ends": _day("valid_to")})
    asked = places_near(points.select("point_id", "entered_at", *_PLACE), versions.select(*_PLACE).distinct(), radius_m)
    asked = asked.select("point_id", "entered_at", *_PLACE, _day("entered_at").alias("day")).checkpoint()

    figures = [F.count(F.lit(1)).alias("known"), F.sum("open").alias("open"), F.sum("severity").alias("severity"), F.max("ts").alias("last_ts")]
    sums = [F.sum("known").alias("known"), F.sum("open").alias("open"), F.sum("severity").alias("severity"), F.max("last_ts").alias("last_ts")]
    whole_days = versions.groupBy(*_PLACE, (F.col("starts") + 1).alias("first"), F.coalesce("ends", F.lit(1 << _SIZES)).alias("end")).agg(*figures)
    blocks = _with_blocks(whole_days).groupBy(*_PLACE, "size", "block").agg(*sums)
    sizes = asked.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(_SIZES)))).withColumn("block", F.expr("shiftright(day, size)"))
    all_day = sizes.join(blocks, [*_PLACE, "size", "block"]).groupBy("point_id").agg(*sums)

    changing = versions.withColumn("day", F.explode(F.array_distinct(F.array_compact(F.array("starts", "ends")))))
    that_day = asked.join(changing, [*_PLACE, "day"]).where("valid_from <= entered_at AND (valid_to IS NULL OR entered_at < valid_to)")
    found = all_day.union(that_day.groupBy("point_id").agg(*figures)).groupBy("point_id").agg(*sums)
    none = F.lit(0).cast("long")
    return points.select("point_id").join(found, "point_id", "left").select(
        "point_id", F.coalesce("known", none).alias("known"), F.coalesce("open", none).alias("unresolved"),
        F.coalesce(F.col("severity") / F.col("known"), F.lit(0.0)).alias("avg_severity"), "last_ts",
    )
