"""Finding feed records that charts and maps would miss or misfile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.missing import null_missing, null_nan
from blotter.functions.times import FEED_FORMATS, day_name, parse_timestamp
from blotter.operators.aggregates import WEEKDAYS

# Latitude and longitude with which the source marks an unknown place.
UNKNOWN_PLACE = (90.0, -120.5)


def _badly_written(value: Column) -> Column:
    """Missing, or not in upper case without surrounding spaces."""
    return value.isNull() | (value != F.upper(F.trim(value)))


def with_faults(feed: DataFrame) -> DataFrame:
    """The raw feed with ``faults``: which of time, weekday, category, district and location need correction."""
    ts = parse_timestamp(null_missing(F.col("dates")), FEED_FORMATS)
    weekday = null_missing(F.col("day_of_week"))
    # The feed's coordinate columns are named the wrong way round.
    latitude, longitude = null_nan(F.col("longitude_x")), null_nan(F.col("latitude_y"))
    unknown = (latitude == UNKNOWN_PLACE[0]) & (longitude == UNKNOWN_PLACE[1])
    checks = {
        "time": ts.isNull(),
        "weekday": weekday.isNull() | ~weekday.isin(WEEKDAYS) | (weekday != day_name(ts)),
        "category": _badly_written(null_missing(F.col("category"))),
        "district": _badly_written(null_missing(F.col("pd_district"))),
        "location": latitude.isNull() | longitude.isNull() | unknown,
    }
    return feed.withColumn("faults", F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in checks.items()])))
