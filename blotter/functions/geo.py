"""Web Mercator grid cells for heat and cluster layers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mercator is undefined at the poles; tiles stop at this latitude.
MAX_MERCATOR_LAT = 85.0511


def mercator_cell(lat: Column | str, lon: Column | str, zoom: int, cell_px: int) -> tuple[Column, Column]:
    """``(cell_x, cell_y)`` of a point on a grid of ``cell_px`` pixels at ``zoom``.

    With ``s = 256 * 2**zoom / cell_px`` cells across the world,
    ``x = floor(s * (lon + 180) / 360)`` and
    ``y = floor(s * (1 - asinh(tan(lat)) / pi) / 2)``, latitude clamped to
    +/-85.0511 degrees.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    s = 256.0 * (2 ** zoom) / cell_px
    clamped = F.least(F.greatest(la, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT))
    x = F.floor(F.lit(s) * (lo + F.lit(180.0)) / F.lit(360.0)).cast("long")
    y = F.floor(
        F.lit(s) * (F.lit(1.0) - F.asinh(F.tan(F.radians(clamped))) / F.lit(math.pi)) / F.lit(2.0)
    ).cast("long")
    return x, y
