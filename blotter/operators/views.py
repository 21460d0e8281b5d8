"""Header metrics and charts for many saved dashboard selections in one job.

A saved view holds four nullable lists (years, districts, categories,
levels) with the usual rule: null is the default, empty is no filter, and a
non-empty list keeps exact matches. Running one filtered query per view
would scan the incidents once per view. Instead the incidents are first
aggregated into a cube over the four filter dimensions, whose size depends
on the number of distinct value combinations and not on the row count. Each
cube row and each view are then turned into match keys per dimension, so
that "value in list", "no filter" and "any non-null value" all become plain
equality; one equi-join pairs views with the cube rows they select.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.aggregates import WEEKDAYS
from blotter.operators.filters import DEFAULT_LEVELS, latest_years

# What a view filters by.
DIMENSIONS = ["year", "district", "category", "severity"]

# Match keys: "=value" matches that exact value, "*" matches every row
# (null values included) and "+" matches any non-null value.
_ANY = "*"
_NON_NULL = "+"


def _exact(value: Column) -> Column:
    return F.concat(F.lit("="), value.cast("string"))


def _cube_keys(value: Column, non_null_key: bool) -> Column:
    keys = [_exact(value), F.lit(_ANY)]
    if non_null_key:
        keys.append(F.when(value.isNotNull(), F.lit(_NON_NULL)))
    return F.array(*keys)


def _view_keys(values: Column, default: Column) -> Column:
    exact = F.transform(values, lambda v: _exact(v))
    chosen = F.when(values.isNull(), default).when(F.size(values) == 0, F.array(F.lit(_ANY))).otherwise(exact)
    return F.array_distinct(chosen)


def _selected(cube: DataFrame, views: DataFrame) -> DataFrame:
    """``view_id`` with each row of ``cube`` that the view selects.

    ``cube`` holds counts of all incidents per year, district, category and
    severity. Default years are its two latest (collected: at most two values).
    """
    latest = [r["year"] for r in latest_years(cube).collect()]
    keyed = (
        cube.withColumn("k_year", F.explode(_cube_keys(F.col("year"), False)))
        .withColumn("k_district", F.explode(_cube_keys(F.col("district"), True)))
        .withColumn("k_category", F.explode(_cube_keys(F.col("category"), False)))
        .withColumn("k_level", F.explode(_cube_keys(F.col("severity"), False)))
        .where(F.col("k_district").isNotNull())
    )
    default_years = F.array(*[_exact(F.lit(y)) for y in latest]) if latest else F.array().cast("array<string>")
    view_keys = (
        views.select(
            "view_id",
            _view_keys(F.col("years"), default_years).alias("ky"),
            _view_keys(F.col("districts"), F.array(F.lit(_NON_NULL))).alias("kd"),
            _view_keys(F.col("categories"), F.array(F.lit(_ANY))).alias("kc"),
            _view_keys(F.col("levels"), F.array(*[_exact(F.lit(v)) for v in DEFAULT_LEVELS])).alias("kl"),
        )
        .withColumn("k_year", F.explode("ky"))
        .withColumn("k_district", F.explode("kd"))
        .withColumn("k_category", F.explode("kc"))
        .withColumn("k_level", F.explode("kl"))
        .select("view_id", "k_year", "k_district", "k_category", "k_level")
    )
    return keyed.join(view_keys, ["k_year", "k_district", "k_category", "k_level"]).select("view_id", *cube.columns)


def metrics_per_view(incidents: DataFrame, views: DataFrame) -> DataFrame:
    """``view_id``, ``total_incidents``, ``avg_severity``, ``top_district`` for every view.

    Every view gets a row; one that selects nothing gets 0, 0.0 and ``N/A``.
    """
    # Written once, so that finding the default years needs no second scan.
    cube = incidents.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n"), F.sum("severity").alias("sev")).checkpoint()
    per_district = _selected(cube, views).groupBy("view_id", "district").agg(F.sum("n").alias("n"), F.sum("sev").alias("sev"))
    top = F.min(F.when(F.col("district").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("district"))))
    per_view = per_district.groupBy("view_id").agg(
        F.sum("n").alias("n"), F.sum("sev").alias("sev"), top["district"].alias("top")
    )
    return (
        views.select("view_id")
        .join(per_view, "view_id", "left")
        .select(
            "view_id",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_incidents"),
            F.coalesce(F.col("sev") / F.col("n"), F.lit(0.0)).cast("double").alias("avg_severity"),
            F.coalesce(F.col("top"), F.lit("N/A")).alias("top_district"),
        )
        .orderBy("view_id")
    )


def charts_per_view(incidents: DataFrame, views: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Every plotted value of every view's charts, as ``(view_id, chart, item, series, value)``.

    Charts: incidents per ``hour``, ``weekday`` and ``month``, the ten most
    frequent values of ``category``, each district's share of the five most
    frequent categories (``district_category``, with the category as series),
    incidents per ``severity`` and mean severity per district
    (``district_severity``). Weekdays and district-category pairs without
    incidents have 0, but a view that selects nothing has no rows.

    The incidents are read once, into counts whose number depends on the
    distinct values and not on the rows.
    """
    time_items = {"hour": "hour", "weekday": "day_of_week", "month": "year_month"}
    plotted = [F.struct(F.lit(chart).alias("chart"), F.col(c).cast("string").alias("item")) for chart, c in time_items.items()]
    total = F.struct(F.lit("total").alias("chart"), F.lit(None).cast("string").alias("item"))
    counts = incidents.select(*DIMENSIONS, F.inline(F.array(*plotted, total))).groupBy(*DIMENSIONS, "chart", "item").agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint()

    totals = _selected(counts.where(F.col("chart") == "total").drop("chart", "item"), views).checkpoint()
    chosen = totals.select("view_id", *[F.col(c).alias(f"view_{c}") for c in DIMENSIONS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"view_{c}")) for c in DIMENSIONS])
    times = counts.where((F.col("chart") != "total") & F.col("item").isNotNull()).join(chosen, same)
    times = times.where((F.col("chart") != "weekday") | F.col("item").isin(WEEKDAYS)).select("view_id", "chart", "item", "n")
    no_day = totals.select("view_id").distinct().select(
        "view_id", F.lit("weekday").alias("chart"), F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("item"), F.lit(0).alias("n")
    )
    times = times.unionByName(no_day).groupBy("view_id", "chart", "item").agg(F.sum("n").alias("value"))

    most_first = Window.partitionBy("view_id").orderBy(F.col("value").desc(), "category")
    ranked = (
        totals.where(F.col("category").isNotNull()).groupBy("view_id", "category").agg(F.sum("n").alias("value"))
        .withColumn("rank", F.row_number().over(most_first))
    )
    in_district = totals.where(F.col("district").isNotNull())
    pairs = in_district.select("view_id", "district").distinct().join(
        ranked.where(F.col("rank") <= 5).select("view_id", "category"), "view_id"
    ).join(
        in_district.groupBy("view_id", "district", "category").agg(F.sum("n").alias("value")),
        ["view_id", "district", "category"], "left",
    )
    levels = totals.groupBy("view_id", "severity").agg(F.sum("n").alias("value"))
    means = in_district.groupBy("view_id", "district").agg((F.sum(F.col("n") * F.col("severity")) / F.sum("n")).alias("value"))

    def rows(df: DataFrame, chart: Column, item: Column, series: Column = F.lit("")) -> DataFrame:
        value = F.coalesce(F.col("value").cast("double"), F.lit(0.0))
        return df.select("view_id", chart.alias("chart"), item.alias("item"), series.alias("series"), value.alias("value"))

    return reduce(DataFrame.unionByName, [
        rows(times, F.col("chart"), F.col("item")),
        rows(ranked.where(F.col("rank") <= 10), F.lit("category"), F.col("category")),
        rows(pairs, F.lit("district_category"), F.col("district"), F.col("category")),
        rows(levels, F.lit("severity"), taxonomy.level_label(F.col("severity"))),
        rows(means, F.lit("district_severity"), F.col("district")),
    ])
