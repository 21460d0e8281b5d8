"""Linking filed reports to the incidents they describe.

A report and an incident belong together when they name the same minute and
the same address, however the address is spaced and cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import strip_ws


def event_key(ts: Column, address: Column) -> Column:
    """Minute and address as one text; null when either is missing."""
    place = F.lower(F.regexp_replace(strip_ws(address), r"(?U)\s+", " "))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm"), F.lit(" "), place)


def _keyed(reports: DataFrame) -> DataFrame:
    # A report without time or address gets a key of its own that no incident
    # has, so such reports don't meet in one task.
    own = F.concat(F.lit("report "), F.col("file_id").cast("string"))
    return reports.withColumn("_event", F.coalesce(event_key(F.col("ts"), F.col("address")), own))


def _events(incidents: DataFrame) -> DataFrame:
    keyed = incidents.select("incident_id", event_key(F.col("ts"), F.col("address")).alias("_event"))
    return keyed.where(F.col("_event").isNotNull())


def link_reports(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each report with each incident it matches, or with a null ``incident_id``, and its number of ``matches``.

    ``incidents`` holds one row per incident.
    """
    linked = _keyed(reports).join(_events(incidents), "_event", "left").drop("_event")
    return linked.withColumn("matches", F.count("incident_id").over(Window.partitionBy("file_id")))


def unlinked_reports(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """The reports that match no incident."""
    return _keyed(reports).join(_events(incidents), "_event", "left_anti").drop("_event")


# How far a scanned report may be off.
MAX_EDITS = 3
MAX_MINUTES = 10


def _rough_event(rows: DataFrame) -> DataFrame:
    """Adds the address in plain form, its digits, and the minute; rows without time or address have nulls."""
    place = F.upper(F.regexp_replace(strip_ws("address"), r"(?U)\s+", " "))
    minute = F.unix_date(F.col("ts").cast("date")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    return rows.select("*", place.alias("_place"), F.regexp_replace(place, "[^0-9]", "").alias("_digits"), minute.alias("_minute"))


def link_scanned_reports(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each report with the incident it most likely describes, the ``edits`` between their addresses and ``minutes_apart``.

    Misread letters and rough times are forgiven, misread digits are not: a house
    number tells addresses apart. So only incidents with the same digits and in the
    same few minutes are compared. The best match has the fewest edits, then the
    fewest minutes, then the lowest id; without one all three are null.
    """
    width = MAX_MINUTES + 1
    asked = _rough_event(reports.select("file_id", "ts", "address")).drop("ts", "address")
    spans = F.sequence(F.floor((F.col("_minute") - MAX_MINUTES) / width), F.floor((F.col("_minute") + MAX_MINUTES) / width))
    asked = asked.where("_place IS NOT NULL AND _minute IS NOT NULL").withColumn("_span", F.explode(spans))
    known = _rough_event(incidents.select("incident_id", "ts", "address")).select(
        "incident_id", F.col("_place").alias("place"), "_digits", F.col("_minute").alias("minute"), F.floor(F.col("_minute") / width).alias("_span")
    )
    pairs = asked.join(known, ["_digits", "_span"]).withColumns({
        "minutes_apart": F.abs(F.col("minute") - F.col("_minute")), "edits": F.levenshtein("place", "_place", MAX_EDITS),
    })
    near = pairs.where((F.col("minutes_apart") <= MAX_MINUTES) & (F.col("edits") >= 0))
    best = near.groupBy("file_id").agg(F.min(F.struct("edits", "minutes_apart", "incident_id")).alias("best"))
    return reports.join(best, "file_id", "left").select(reports["*"], "best.incident_id", "best.edits", "best.minutes_apart")
