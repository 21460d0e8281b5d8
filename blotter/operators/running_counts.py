"""Dashboard counts that follow corrections: each batch is booked as changes, and the counts are their sums.

A new incident adds one to its cells. A later version takes the earlier one out of
the cells it was counted in and enters those it belongs to now. So incidents are
never counted again, and the counts don't depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import WEEKDAYS
from blotter.operators.versions import changes_path, hash_buckets, latest_versions, merge_rows

# What is kept of each incident: enough to take it out of the counts again.
_CELL = ["year", "district", "category", "severity", "hour", "day_of_week", "year_month"]
COUNT_COLUMNS = ["chart", "year", "district", "category", "item", "severity", "incidents"]


def cell_changes(stored: DataFrame | None, batch: DataFrame, cell: list[str]) -> DataFrame:
    """Incidents ``n`` to add to each ``cell``, or to take out, when ``batch`` joins the ``stored`` incidents."""
    new = latest_versions(batch).select("incident_id", "received_at", F.struct(*cell).alias("new"))
    if stored is None:
        booked = new.select(F.struct(F.lit(1).alias("n"), "new.*").alias("entry"))
    else:
        old = stored.select("incident_id", F.col("received_at").alias("known"), F.struct(*cell).alias("old"))
        later = new.join(old, "incident_id", "left").where("known IS NULL OR received_at > known")
        entered = F.struct(F.lit(1).alias("n"), "new.*")
        withdrawn = F.when(F.col("known").isNotNull(), F.struct(F.lit(-1).alias("n"), "old.*"))
        booked = later.select(F.explode(F.array_compact(F.array(entered, withdrawn))).alias("entry"))
    return booked.select("entry.*").groupBy(*cell).agg(F.sum("n").alias("n")).where("n <> 0")


def _changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Counts to add to each chart cell, negative ones included, when ``batch`` joins the ``stored`` incidents."""
    cells = cell_changes(stored, batch, _CELL)
    weekday = F.when(F.col("day_of_week").isin(WEEKDAYS), F.col("day_of_week"))
    items = {"hour": F.col("hour").cast("string"), "weekday": weekday, "month": F.col("year_month"), "all": F.lit("")}
    charts = F.explode(F.array(*[F.struct(F.lit(k).alias("chart"), c.alias("item")) for k, c in items.items()]))
    per_chart = cells.select("year", "district", "category", "severity", "n", charts.alias("c")).where("c.item IS NOT NULL")
    keys = ["c.chart", "year", "district", "category", "c.item", "severity"]
    return per_chart.groupBy(*keys).agg(F.sum("n").alias("incidents")).where("incidents <> 0").select(*COUNT_COLUMNS)


def merge_counts(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Book enriched ``batch`` in the counts at ``path``.

    Batches may come in any order and more than once. A merge that breaks off is
    finished by the next one, so nothing is counted twice or left out.
    """
    rows = batch.select("incident_id", "received_at", *_CELL)
    merge_rows(spark, path, rows, "incident_id", hash_buckets(), latest_versions, _changes)


def chart_counts(spark: SparkSession, path: str) -> DataFrame:
    """Incidents per chart, year, district, category and item; the counts of any selection are sums of these rows."""
    kinds = "chart string, year int, district string, category string, item string, severity int, incidents long"
    booked = spark.read.schema(kinds).parquet(changes_path(path))
    return booked.groupBy(*COUNT_COLUMNS[:-1]).agg(F.sum("incidents").alias("incidents")).where("incidents <> 0")
