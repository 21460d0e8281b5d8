"""Table profiles: preview, missing values, shape, types and column summaries.

Summaries unfold the profiled columns into ``(column, value)`` rows with a
narrow projection, then aggregate per column, so one scan serves every
column and the work is spread by column and value rather than held per
column in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numeric and text columns of the enriched table that summaries cover.
NUMERIC_COLUMNS = ["latitude", "longitude", "year", "month", "day", "hour", "minute", "severity"]
TEXT_COLUMNS = ["category", "description", "day_of_week", "district", "resolution", "address"]
CATEGORICAL_COLUMNS = ["category", "description", "day_of_week", "district", "resolution"]

QUARTILES = [0.25, 0.5, 0.75]

# Distinct values of a column that one task puts in order.
ORDERED_VALUES = 200_000
# Ranges that more values are cut into to find exact quartiles.
RANGES = 256


def _unfold(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    """``(column, value)`` rows, one per input row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def _ordered(df: DataFrame, columns: list[str], counts: list[str] | None = None) -> DataFrame:
    """One row for each of ``columns``, in their order; without input rows ``counts`` are 0 and the rest null."""
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("position", "column"))
    return names.join(df, "column", "left").fillna(0, counts or []).orderBy("position").select(*df.columns)


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (default ``incident_id``), with a 1-based ``rank``.

    A top-n: each partition keeps ``n`` rows before the merge.
    """
    keys = [F.col(c) for c in (order or ["incident_id"])]
    top = df.orderBy(*keys).limit(n)
    # The window spans the n kept rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return ranked.select("rank", *df.columns).orderBy("rank")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in column order, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return counts.select(F.inline(rows))


def shape(df: DataFrame) -> DataFrame:
    """Row count (0 when empty) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def column_types(df: DataFrame) -> DataFrame:
    """Position (from 1), name and SQL type name of each column; reads no data."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, data_type string")


def describe_numeric(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max per column.

    Over non-null values; ``std`` is null below two values and everything but
    ``count`` is null for an all-null column.
    """
    # All figures follow from the number of rows of each value, so the table is read once.
    values = _unfold(df, columns, "double").where(F.col("value").isNotNull())
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("column").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    # One row per profiled column.
    apart = F.col("value") - F.col("mean")
    stats = counts.join(F.broadcast(totals), "column").groupBy("column", "count", "mean", "min", "max").agg(
        F.sqrt(F.sum(F.col("n") * apart * apart) / F.nullif(F.col("count") - 1, F.lit(0))).alias("std")
    )
    # A task puts the values of a column in order; those of columns with very many are cut into ranges first.
    several = [r["column"] for r in counts.groupBy("column").count().where(F.col("count") > ORDERED_VALUES).collect()]
    places = F.transform(F.array(*[F.lit(q) for q in QUARTILES]), lambda q: q * (F.col("count") - 1))
    whole = counts.where(~F.col("column").isin(several)).join(F.broadcast(totals.select("column", places.alias("places"))), "column")
    quartiles = _quartiles_in_ranges(whole.select("*", F.lit(0).alias("range"), F.lit(0).cast("long").alias("before")))
    if several:
        quartiles = quartiles.unionByName(_exact_quartiles(counts.where(F.col("column").isin(several))))
    out = stats.join(quartiles, "column").select(
        "column",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        *[F.col("q")[i].alias(f"q{int(q * 100)}") for i, q in enumerate(QUARTILES)],
        "max",
    )
    return _ordered(out, columns, ["count"])


def _exact_quartiles(counts: DataFrame) -> DataFrame:
    """``(column, q)`` from the number ``n`` of each ``(column, value)``.

    Approximate quantiles cut each column's distinct values into ranges.
    Counting rows per range shows which ranges hold the quartiles, and only
    those are sorted, each in a task of its own.
    """
    cuts = counts.groupBy("column").agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    # One row per profiled column.
    ranged = counts.join(F.broadcast(cuts), "column").select(
        "column", "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range")
    )
    column = Window.partitionBy("column")
    sizes = ranged.groupBy("column", "range").agg(F.sum("n").alias("rows")).select(
        "column", "range", "rows", (F.sum("rows").over(column.orderBy("range")) - F.col("rows")).alias("before"),
        F.transform(F.array(*[F.lit(q) for q in QUARTILES]), lambda q: q * (F.sum("rows").over(column) - 1)).alias("places"),
    )
    holds = F.exists("places", lambda x: (F.ceil(x) >= F.col("before")) & (F.floor(x) < F.col("before") + F.col("rows")))
    # At most two ranges per quartile.
    return _quartiles_in_ranges(ranged.join(F.broadcast(sizes.where(holds)), ["column", "range"]))


def _quartiles_in_ranges(chosen: DataFrame) -> DataFrame:
    """``(column, q)`` from the values in ranges that hold the ``places`` of quartiles, with the rows ``before`` each range."""
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))

    def value_at(place):
        return F.min(F.when(F.col("upto") > place, F.col("value")))

    ends = [F.struct(value_at(F.floor(F.col("places")[i])).alias("low"), value_at(F.ceil(F.col("places")[i])).alias("high"))
            for i in range(len(QUARTILES))]
    found = chosen.withColumn("upto", upto).groupBy("column", "places").agg(F.array(*ends).alias("ends"))
    between = F.zip_with("ends", "places", lambda end, x: F.when(end["low"] == end["high"], end["low"]).otherwise(
        end["low"] * (F.ceil(x) - x) + end["high"] * (x - F.floor(x))))
    return found.select("column", between.alias("q"))


def approx_quartiles(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per column from a bounded-memory sketch.

    Each value's rank is within ``n / accuracy`` of the exact quartile rank.
    """
    values = _unfold(df, columns, "double")
    stats = values.groupBy("column").agg(
        F.percentile_approx("value", [*QUARTILES], accuracy).alias("q"), F.count("value").alias("n")
    )
    out = stats.select(
        "column",
        *[F.when(F.col("n") > 0, F.col("q")[i]).alias(f"q{int(q * 100)}") for i, q in enumerate(QUARTILES)],
    )
    return _ordered(out, columns)


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, value), null values included as their own group."""
    return _unfold(df, columns, "string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_text(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per column.

    Ties for the most frequent value go to the lowest in code-point order.
    A column with no values gets count 0, unique 0, top null and freq 0.
    """
    counts = _value_counts(df, columns)
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value"))))
    out = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").alias("unique"),
        top.alias("top"),
    )
    return _ordered(
        out.select(
            "column", "count", "unique", F.col("top.value").alias("top"),
            F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long").alias("freq"),
        ),
        columns,
        ["count", "unique", "freq"],
    )


def cardinalities(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Exact number of distinct non-null values per column (exact text)."""
    counts = _value_counts(df, columns)
    return _ordered(counts.groupBy("column").agg(F.count("value").alias("distinct")), columns, ["distinct"])


def approx_cardinalities(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS + ["address"],
                         lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of distinct non-null values per column, in one pass.

    Uses Apache DataSketches HLL with ``2**lg_k`` buckets: a fixed 16 KB per
    column at the default (about 0.8% relative error), exact for small
    counts, and mergeable across partitions before the final estimate.
    """
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"a{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"a{i}").alias("approx_distinct")) for i, c in enumerate(columns)]
    )
    return est.select(F.inline(rows))


def long_form(section: str, stage: str, df: DataFrame, key: str) -> DataFrame:
    """A profile table as ``(stage, section, column, statistic, value)`` text rows."""
    stats = [c for c in df.columns if c != key]
    pairs = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("string").alias("value")) for s in stats])
    return df.select(
        F.lit(stage).alias("stage"), F.lit(section).alias("section"), F.col(key).cast("string").alias("column"),
        F.inline(pairs),
    )


def preview_values(stage: str, rows: DataFrame) -> DataFrame:
    """The result of :func:`preview` in the form of :func:`long_form`, with ``row <rank>`` as statistic."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.format_string("row %d", "rank").alias("statistic"), F.col(c).cast("string").alias("value"))
                       for c in rows.columns if c != "rank"])
    return rows.select(F.lit(stage).alias("stage"), F.lit("preview").alias("section"), F.inline(values))
