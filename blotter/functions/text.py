"""Text helpers that behave the same on any line ending."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, CR and tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def plain_address(col: Column | str) -> Column:
    """An address in upper case with single spaces, so that differently typed ones compare equal."""
    return F.upper(F.regexp_replace(strip_ws(col), r"(?U)\s+", " "))


def empty_to_null(col: Column) -> Column:
    """Null for the empty string, else the value."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
