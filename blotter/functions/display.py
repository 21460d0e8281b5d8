"""Display formatting for header metrics and captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(col: Column | str) -> Column:
    """Whole number with ',' between groups of three digits: ``1,234,567``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("long"), 0)


def two_decimals(col: Column | str) -> Column:
    """Exactly two decimals, half-to-even on the exact binary value (2.125 -> 2.12)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("double"), 2)


def minute_text(col: Column | str) -> Column:
    """A time shown to the minute: ``2015-05-13 23:53``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm")


def four_decimals(col: Column | str) -> Column:
    """Exactly four decimals, as the classifier report shows scores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("double"), 4)


def percent_text(col: Column | str) -> Column:
    """A percentage with one decimal and a percent sign: ``12.5%``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.format_number(c.cast("double"), 1), F.lit("%"))
