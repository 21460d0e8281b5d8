"""Column-level building blocks: cleaning, time parsing, severity, display, grid cells."""

from blotter.functions.display import thousands, two_decimals, minute_text
from blotter.functions.geo import mercator_cell
from blotter.functions.missing import MISSING_TOKENS, null_missing, null_nan
from blotter.functions.severity import DEFAULT_LEVELS, SeverityTaxonomy
from blotter.functions.text import strip_ws
from blotter.functions.times import (
    day_name,
    parse_timestamp,
    year_month,
)

__all__ = [
    "DEFAULT_LEVELS",
    "MISSING_TOKENS",
    "SeverityTaxonomy",
    "day_name",
    "mercator_cell",
    "minute_text",
    "null_missing",
    "null_nan",
    "parse_timestamp",
    "strip_ws",
    "thousands",
    "two_decimals",
    "year_month",
]
