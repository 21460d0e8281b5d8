"""The severity taxonomy: category to level 0-5, with labels and map colours."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The built-in taxonomy, used when no severity table is supplied: level,
# label, colour and the exact, case-sensitive category names at that level.
DEFAULT_LEVELS = [
    (1, "Minor", "green", ["NON-CRIMINAL", "SUSPICIOUS OCC", "MISSING PERSON", "RUNAWAY", "RECOVERED VEHICLE"]),
    (2, "Low", "blue", ["WARRANTS", "OTHER OFFENSES", "VANDALISM", "TRESPASS", "DISORDERLY CONDUCT", "BAD CHECKS"]),
    (3, "Medium", "orange", ["LARCENY/THEFT", "VEHICLE THEFT", "FORGERY/COUNTERFEITING", "DRUG/NARCOTIC",
                             "STOLEN PROPERTY", "FRAUD", "BRIBERY", "EMBEZZLEMENT"]),
    (4, "High", "red", ["ROBBERY", "WEAPON LAWS", "BURGLARY", "EXTORTION"]),
    (5, "Critical", "darkred", ["KIDNAPPING", "ARSON"]),
]

# Level, label and colour of any category outside the taxonomy, null included.
UNKNOWN_LEVEL = 0
UNKNOWN_LABEL = "Unknown"
UNKNOWN_COLOUR = "gray"


def _literal_map(pairs: dict) -> Column:
    if not pairs:
        return F.create_map()
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


@dataclass(frozen=True)
class SeverityTaxonomy:
    """Category levels plus per-level labels and colours.

    The lookups compile to literal map expressions, so applying the taxonomy
    is a projection inside whole-stage codegen: no join and no shuffle.
    """

    levels: dict[str, int]
    labels: dict[int, str] = field(default_factory=dict)
    colours: dict[int, str] = field(default_factory=dict)

    @classmethod
    def default(cls) -> "SeverityTaxonomy":
        levels, labels, colours = {}, {}, {}
        for level, label, colour, categories in DEFAULT_LEVELS:
            labels[level] = label
            colours[level] = colour
            for c in categories:
                levels[c] = level
        return cls(levels, labels, colours)

    @classmethod
    def from_table(cls, table: DataFrame) -> "SeverityTaxonomy":
        """Read ``(category, level, label, colour)`` rows of a severity table."""
        rows = table.select("category", "level", "label", "colour").collect()
        levels, labels, colours = {}, {}, {}
        for r in rows:
            if r["category"] is None or r["level"] is None:
                continue
            levels[r["category"]] = int(r["level"])
            if r["label"] is not None:
                labels[int(r["level"])] = r["label"]
            if r["colour"] is not None:
                colours[int(r["level"])] = r["colour"]
        return cls(levels, labels, colours)

    def level(self, category: Column | str) -> Column:
        """Level of an exact category match, else 0 (null included)."""
        c = F.col(category) if isinstance(category, str) else category
        return F.coalesce(F.try_element_at(_literal_map(self.levels), c), F.lit(UNKNOWN_LEVEL)).cast("int")

    def label(self, level: Column | str) -> Column:
        """Label of a level, ``Unknown`` for 0 or any other value."""
        c = F.col(level) if isinstance(level, str) else level
        return F.coalesce(F.try_element_at(_literal_map(self.labels), c), F.lit(UNKNOWN_LABEL))

    def colour(self, level: Column | str) -> Column:
        """Map colour of a level, ``gray`` for 0 or any other value."""
        c = F.col(level) if isinstance(level, str) else level
        return F.coalesce(F.try_element_at(_literal_map(self.colours), c), F.lit(UNKNOWN_COLOUR))

    def level_text(self, level: Column | str) -> Column:
        """``Level 3``."""
        c = F.col(level) if isinstance(level, str) else level
        return F.concat(F.lit("Level "), c.cast("string"))

    def level_label(self, level: Column | str) -> Column:
        """``Level 3: Medium``."""
        c = F.col(level) if isinstance(level, str) else level
        return F.concat(F.lit("Level "), c.cast("string"), F.lit(": "), self.label(c))

    def severity_text(self, level: Column | str) -> Column:
        """``Severity 3: Medium``."""
        c = F.col(level) if isinstance(level, str) else level
        return F.concat(F.lit("Severity "), c.cast("string"), F.lit(": "), self.label(c))
