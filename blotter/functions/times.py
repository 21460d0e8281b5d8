"""Incident time parsing and the date parts the dashboard groups by.

Times are wall-clock values with no zone, so everything here produces and
consumes ``TIMESTAMP_NTZ`` and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each accepted layout: a strict shape check, and a rewrite into the ISO form
# "yyyy-MM-dd HH:mm:ss" that a cast to TIMESTAMP_NTZ reads. A value must match
# the whole shape; the cast then rejects impossible dates and times.
_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", None),
    "yyyy-MM-dd'T'HH:mm:ss": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", None),
    "yyyy-MM-dd HH:mm": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z", "$0:00"),
    "MM/dd/yyyy HH:mm": (
        r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z",
        "$3-$1-$2 $4:$5:00",
    ),
}

# Layouts found in the incident feed.
FEED_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy HH:mm"]

# Layouts found on the "Date & Time" line of report documents.
REPORT_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm"]


def supported_formats() -> list[str]:
    """Datetime layouts :func:`parse_timestamp` understands."""
    return list(_LAYOUTS)


def parse_timestamp(col: Column | str, formats: list[str] = FEED_FORMATS) -> Column:
    """Text to ``TIMESTAMP_NTZ`` using the first layout that fits, else null.

    Never raises on bad text: values in no layout, impossible dates such as
    month 13, and nulls all give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    unknown = [f for f in formats if f not in _LAYOUTS]
    if unknown:
        raise ValueError(f"unsupported datetime layouts {unknown}; use {supported_formats()}")
    branches = None
    for fmt in formats:
        shape, rewrite = _LAYOUTS[fmt]
        iso = c if rewrite is None else F.regexp_replace(c, shape, rewrite)
        parsed = iso.try_cast("timestamp_ntz")
        cond = c.rlike(shape)
        branches = F.when(cond, parsed) if branches is None else branches.when(cond, parsed)
    return branches.otherwise(F.lit(None).cast("timestamp_ntz"))


def day_name(col: Column | str) -> Column:
    """Full English weekday name, e.g. ``Friday``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "EEEE")


def year_month(col: Column | str) -> Column:
    """Month key such as ``2015-05``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def date_part_columns(ts: Column | str = "ts") -> dict[str, Column]:
    """Year, month, day, hour, minute, weekday name and month key of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "day_name": day_name(c),
        "year_month": year_month(c),
    }
