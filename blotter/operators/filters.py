"""Dashboard filters: list filters, the default view and filter choices.

List arguments follow one rule everywhere: ``None`` means the dashboard's
default for that filter, ``[]`` means no filter, and a non-empty list keeps
rows whose value equals a member exactly (a null value never matches).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Levels the dashboard selects by default; level 0 (unmapped) is not offered.
DEFAULT_LEVELS = [1, 2, 3, 4, 5]

# How many of the latest years the default view shows.
DEFAULT_YEAR_COUNT = 2


def _in_list(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    if values is None or len(values) == 0:
        return df
    return df.where(F.col(column).isin(list(values)))


def filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep rows whose year is listed; ``[]`` keeps every row."""
    return _in_list(df, "year", years)


def filter_districts(df: DataFrame, districts: Sequence[str]) -> DataFrame:
    """Keep rows whose district is listed; ``[]`` keeps every row."""
    return _in_list(df, "district", districts)


def filter_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Keep rows whose category is listed; ``[]`` keeps every row."""
    return _in_list(df, "category", categories)


def filter_severities(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Keep rows whose severity is listed; ``[]`` keeps every row."""
    return _in_list(df, "severity", levels)


def latest_years(df: DataFrame, n: int = DEFAULT_YEAR_COUNT) -> DataFrame:
    """The ``n`` largest distinct non-null years (all if fewer) and their row counts.

    A grouped count with map-side combine, then a top-n: the result has at
    most ``n`` rows whatever the input size.
    """
    return (
        df.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("year").desc())
        .limit(n)
    )


def keep_latest_years(df: DataFrame, reference: DataFrame | None = None, n: int = DEFAULT_YEAR_COUNT) -> DataFrame:
    """Rows of ``df`` in the ``n`` latest years of ``reference`` (default ``df``).

    The at most ``n`` years are computed first and inlined as a literal
    list, so on a table partitioned by year the scan reads only those
    partitions (and finding them reads partition metadata alone).
    """
    ref = df if reference is None else reference
    years = [r["year"] for r in latest_years(ref, n).select("year").collect()]
    return df.where(F.col("year").isin(years)) if years else df.where(F.lit(False))


def apply_filters(
    df: DataFrame,
    years: Sequence[int] | None = None,
    districts: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    levels: Sequence[int] | None = None,
    reference: DataFrame | None = None,
) -> DataFrame:
    """The dashboard selection: all four filters combined with AND.

    Defaults (``None``): the two latest years of ``reference`` (the unfiltered
    table, ``df`` itself by default), every non-null district, every category
    and levels 1 to 5.
    """
    out = keep_latest_years(df, reference) if years is None else filter_years(df, years)
    out = out.where(F.col("district").isNotNull()) if districts is None else filter_districts(out, districts)
    if categories is not None:
        out = filter_categories(out, categories)
    out = filter_severities(out, DEFAULT_LEVELS if levels is None else levels)
    return out


def default_view(df: DataFrame) -> DataFrame:
    """The dashboard's opening view: latest two years, named districts, levels 1-5."""
    return apply_filters(df)


def default_view_counts(df: DataFrame, *columns: str) -> DataFrame:
    """The default view as counts ``n`` per year, district, severity and ``columns``, from one scan of ``df``.

    The latest years are found among the counts, whose number depends on the
    distinct values only.
    """
    counts = df.groupBy("year", "district", "severity", *columns).agg(F.count(F.lit(1)).alias("n"))
    age = F.dense_rank().over(Window.orderBy(F.col("year").desc_nulls_last()))
    latest = counts.withColumn("_age", age).where(F.col("year").isNotNull() & (F.col("_age") <= DEFAULT_YEAR_COUNT))
    return latest.drop("_age").where(F.col("district").isNotNull() & F.col("severity").isin(DEFAULT_LEVELS))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Rows having both latitude and longitude; no range check."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_options(df: DataFrame) -> DataFrame:
    """Sorted distinct years, districts and categories offered as filter choices.

    One row per distinct non-null value: ``kind``, ``value`` as text and its
    1-based ``position`` within the kind (years numerically, text by code
    point). One scan: the three columns are unfolded into (kind, value)
    pairs, made distinct, and numbered by a window per kind that spans only
    that kind's distinct values.
    """
    pairs = F.array(
        F.struct(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"),
                 F.col("year").cast("long").alias("num")),
        F.struct(F.lit("district").alias("kind"), F.col("district").alias("value"),
                 F.lit(None).cast("long").alias("num")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value"),
                 F.lit(None).cast("long").alias("num")),
    )
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    # Spark strings compare by UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("kind").orderBy(F.col("num"), F.col("value"))
    return values.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))
