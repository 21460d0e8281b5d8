"""Missing-value rules for raw feed text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value text tokens that mean "missing" in the incident feed. Matching
# is case-sensitive: "NONE" is a real resolution and stays.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def null_missing(col: Column | str) -> Column:
    """Null when the whole text equals a missing-value token; no trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_nan(col: Column | str) -> Column:
    """Turn a floating-point NaN into null, so averages skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
