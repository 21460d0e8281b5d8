"""Breaks in a trend: the months in which the usual number of incidents changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months of a stretch, at least.
LEAST_MONTHS = 6
# Cuttings that cost so little more than the cheapest one count as equally good.
_ALIKE = 1e-6


def stretches(counts: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """First positions of the stretches that ``counts`` falls into.

    Each month costs its squared distance from its stretch's mean, and each cut a
    price that grows with the spread between neighbouring months, so that chance
    ups and downs make no cut. Of equally good cuttings the one with the fewest cuts
    counts, then the one with the earliest cuts.
    """
    size = len(counts)
    if size < 2 * least:
        return [0]
    price = 1.5 * np.mean(np.diff(counts) ** 2) * np.log(size)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts - counts.mean(), (counts - counts.mean()) ** 2))
    start, end = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    months = end - start
    spread = np.maximum(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(months, 1), 0)
    alone = np.where(months >= least, spread, np.inf)
    # Least cost from each position to the end, by the number of cuts still to make.
    rest = [alone[:, size]]
    while len(rest) < size // least:
        rest.append((alone + price + rest[-1][None, :]).min(axis=1))
    limit = min(x[0] for x in rest) * (1 + _ALIKE) + 1e-9
    cuts = next(k for k, x in enumerate(rest) if x[0] <= limit)
    found, spent = [0], 0.0
    for left in range(cuts, 0, -1):
        total = spent + alone[found[-1]] + price + rest[left - 1]
        cut = int(np.argmax(total <= limit))
        spent += alone[found[-1], cut] + price
        found.append(cut)
    return found


def trend_breaks(counts: DataFrame, least: int = LEAST_MONTHS) -> DataFrame:
    """Stretches of steady level in each series of ``counts(kind, value, year_month, incidents)``.

    All series cover the months from the first to the last one in ``counts``; months
    without a row have no incidents. A task takes one series, a number a month.
    Rows without a ``value`` only tell which months there are.
    """
    number = F.left("year_month", F.lit(4)).cast("int") * 12 + F.right("year_month", F.lit(2)).cast("int") - 1
    monthly = counts.where("year_month IS NOT NULL").groupBy("kind", "value", number.alias("month")).agg(F.sum("incidents").alias("incidents"))
    monthly = monthly.checkpoint()
    first, last = monthly.agg(F.min("month"), F.max("month")).first()

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(last - first + 1)
        values[series["month"].to_numpy() - first] = series["incidents"]
        starts = stretches(values, least)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "kind": series["kind"].iloc[0], "value": series["value"].iloc[0],
            "from_month": [_month(first + a) for a in starts], "to_month": [_month(first + b - 1) for b in ends],
            "avg_incidents": means, "change": [None, *np.diff(means)],
        })

    schema = "kind string, value string, from_month string, to_month string, avg_incidents double, change double"
    return monthly.where("value IS NOT NULL").groupBy("kind", "value").applyInPandas(cut, schema)


def _month(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"
