"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is sent to every executor if it has at most so many rows, and so many characters as JSON.
BROADCAST_ROWS = 100_000
BROADCAST_CHARS = 64_000_000


def join_checked(rows: DataFrame, side: DataFrame, on, how: str) -> DataFrame:
    """Join ``rows`` with ``side``, without moving ``rows`` if ``side`` proves small.

    ``side`` is written to the checkpoint folder first, so measuring it costs no
    second computation. A larger one is joined by a sort and a merge, where
    adaptive execution splits hot keys and a task that is run again gives its
    rows in the same order.
    """
    side = side.checkpoint()
    chars = side.select(F.length(F.to_json(F.struct(*side.columns))).alias("chars")).limit(BROADCAST_ROWS + 1)
    size = chars.agg(F.count("*").alias("rows"), F.coalesce(F.sum("chars"), F.lit(0)).alias("chars")).first()
    small = size["rows"] <= BROADCAST_ROWS and size["chars"] <= BROADCAST_CHARS
    return rows.join(F.broadcast(side) if small else side.hint("merge"), on, how)
