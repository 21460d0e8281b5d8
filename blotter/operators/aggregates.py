"""Dashboard and notebook aggregates over an incident DataFrame.

Each takes whatever view the caller passes (the default view, a saved view
or the whole table) and drops null group keys. All are grouped aggregates
with map-side partial combine; the few windows run over already-aggregated
rows whose count is bounded by a dimension's cardinality, not by the data.

Where a function takes ``n``, the rows may be counts instead of incidents:
``n`` then names the column that says how many incidents a row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy

# Weekday names as the feed stores them, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _count(n: str | None = None, where: Column | None = None) -> Column:
    """Number of incidents, or of those that fulfil ``where``."""
    each = F.lit(1) if n is None else F.col(n)
    return F.coalesce(F.sum(each if where is None else F.when(where, each)), F.lit(0)).cast("long")


def _sum(column: str, n: str | None = None) -> Column:
    """Sum of ``column`` over incidents."""
    return F.sum(F.col(column) if n is None else F.col(column) * F.col(n))


def _mean(column: str, n: str | None = None) -> Column:
    """Mean of ``column`` over incidents."""
    return _sum(column, n) / _count(n)


def header_metrics(df: DataFrame, n: str | None = None) -> DataFrame:
    """One row: ``total_incidents``, ``avg_severity`` and ``top_district``.

    Empty input gives 0, 0.0 and ``N/A``. The most frequent district breaks
    ties toward the lowest name. One scan: counts and severity sums per
    district (null district included), then a tiny global aggregate.
    """
    per_district = df.groupBy("district").agg(_count(n).alias("incidents"), _sum("severity", n).alias("sev"))
    top = F.min(F.when(F.col("district").isNotNull(), F.struct((-F.col("incidents")).alias("neg"), F.col("district"))))
    return per_district.agg(
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("long").alias("total_incidents"),
        F.coalesce(F.sum("sev") / F.sum("incidents"), F.lit(0.0)).cast("double").alias("avg_severity"),
        F.coalesce(top["district"], F.lit("N/A")).alias("top_district"),
    )


def counts_by_hour(df: DataFrame, n: str | None = None) -> DataFrame:
    """Incidents per non-null hour present, by hour."""
    return (
        df.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(_count(n).alias("incidents"))
        .orderBy("hour")
    )


def counts_by_weekday(df: DataFrame, n: str | None = None) -> DataFrame:
    """Seven rows, Monday to Sunday, counting the stored weekday text exactly.

    One aggregate of seven conditional counts, unfolded into rows: no join,
    and a day with no rows still appears with 0.
    """
    counts = df.agg(*[_count(n, F.col("day_of_week") == F.lit(d)).alias(f"d{i}") for i, d in enumerate(WEEKDAYS)])
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("day_of_week"), F.lit(i + 1).alias("position"), F.col(f"d{i}").alias("incidents"))
            for i, d in enumerate(WEEKDAYS)
        ]
    )
    return counts.select(F.inline(rows))


def monthly_trend(df: DataFrame, n: str | None = None) -> DataFrame:
    """Incidents per ``year_month`` present, ascending; no gap filling."""
    return (
        df.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(_count(n).alias("incidents"))
        .orderBy("year_month")
    )


def severity_distribution(df: DataFrame, taxonomy: SeverityTaxonomy, n: str | None = None) -> DataFrame:
    """Incidents per severity present, labelled ``Level N: LABEL``."""
    return (
        df.groupBy("severity")
        .agg(_count(n).alias("incidents"))
        .select("severity", taxonomy.level_label(F.col("severity")).alias("label"), "incidents")
        .orderBy("severity")
    )


def severity_share(df: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Each severity's count and percentage of all rows, labelled ``Level N``."""
    counts = df.groupBy("severity").agg(_count().alias("incidents"))
    # The window spans one row per severity level present: at most a handful.
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.select(
        "severity",
        taxonomy.level_text(F.col("severity")).alias("label"),
        "incidents",
        (F.lit(100.0) * F.col("incidents") / total).alias("percent"),
    ).orderBy("severity")


def with_rank(counts: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    return counts.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def severity_by_district(df: DataFrame, n: str | None = None) -> DataFrame:
    """Mean severity and count per non-null district, ranked by mean descending."""
    agg = (
        df.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(_mean("severity", n).cast("double").alias("avg_severity"), _count(n).alias("incidents"))
    )
    return with_rank(agg, [F.col("avg_severity").desc(), F.col("district")]).orderBy("rank")


def severity_by_hour(df: DataFrame) -> DataFrame:
    """Mean severity and count per non-null hour."""
    return (
        df.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.avg("severity").cast("double").alias("avg_severity"), _count().alias("incidents"))
        .orderBy("hour")
    )


def hour_weekday_matrix(df: DataFrame) -> DataFrame:
    """Per non-null hour, one count column per stored weekday; empty cells are 0."""
    return (
        df.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(*[F.count_if(F.col("day_of_week") == F.lit(d)).alias(d.lower()) for d in WEEKDAYS])
        .orderBy("hour")
    )


def ranked_values(df: DataFrame, column: str, k: int | None = None, n: str | None = None) -> DataFrame:
    """Non-null values of ``column`` with their counts, most frequent first.

    ``rank`` is 1..n by count descending, ties by value ascending (code
    point). With ``k`` only the first ``k`` are kept, via a top-k that keeps
    ``k`` rows per partition before merging.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(_count(n).alias("incidents"))
    order = [F.col("incidents").desc(), F.col(column)]
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    return with_rank(counts, order).orderBy("rank")


def _cross_counts(df: DataFrame, row_key: str, ranked: list[str], value_col: str, n: str | None = None) -> DataFrame:
    """Long-form counts of every ``row_key`` against each of ``ranked`` values, zeros kept.

    One grouped aggregate of conditional counts, like a pivot on known
    values, then unfolded into one row per (key, value).
    """
    if not ranked:
        schema = f"{row_key} string, {value_col} string, {value_col}_rank int, incidents bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.where(F.col(row_key).isNotNull()).groupBy(row_key).agg(
        *[_count(n, F.col(value_col) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(ranked)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias(value_col),
                F.lit(i + 1).cast("int").alias(f"{value_col}_rank"),
                F.col(f"c{i}").alias("incidents"),
            )
            for i, v in enumerate(ranked)
        ]
    )
    return counts.select(row_key, F.inline(rows))


def district_top_categories(df: DataFrame, k: int = 5, n: str | None = None) -> DataFrame:
    """Each non-null district against the ``k`` most frequent categories of ``df``.

    Categories are ranked over ``df`` as a whole; a district with none of
    them keeps ``k`` zero rows. Only the ``k`` names reach the driver.
    """
    top = [r["category"] for r in ranked_values(df, "category", k, n).collect()]
    return _cross_counts(df, "district", top, "category", n)


def district_category_matrix(df: DataFrame) -> DataFrame:
    """Every non-null district against every non-null category, zeros kept.

    ``category_rank`` orders categories by total rows, ties by name. Rows are
    counted once per (district, category); names and zeros come from those
    counts, so any number of categories works. The cross join pairs distinct
    names only and makes exactly the rows of the result.
    """
    counts = df.groupBy("district", "category").agg(_count().alias("incidents")).checkpoint()
    totals = counts.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("incidents").alias("incidents"))
    categories = with_rank(totals, [F.col("incidents").desc(), F.col("category")]).select(
        "category", F.col("rank").cast("int").alias("category_rank")
    )
    districts = counts.where(F.col("district").isNotNull()).select("district").distinct()
    return districts.crossJoin(categories).join(counts, ["district", "category"], "left").select(
        "district", "category", "category_rank", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )


def district_monthly_trend(df: DataFrame, n: str | None = None) -> DataFrame:
    """Incidents and mean severity per (district, month) present."""
    return (
        df.where(F.col("district").isNotNull() & F.col("year_month").isNotNull())
        .groupBy("district", "year_month")
        .agg(_count(n).alias("incidents"), _mean("severity", n).cast("double").alias("avg_severity"))
        .orderBy("district", "year_month")
    )


def district_resolution_counts(df: DataFrame) -> DataFrame:
    """Incidents per (district, resolution), with each one's share of its district."""
    counts = (
        df.where(F.col("district").isNotNull() & F.col("resolution").isNotNull())
        .groupBy("district", "resolution")
        .agg(_count().alias("incidents"))
    )
    # The window covers one district's resolutions: bounded by their number.
    share = F.col("incidents") / F.sum("incidents").over(Window.partitionBy("district"))
    return counts.withColumn("share", share.cast("double")).orderBy("district", "resolution")


def yearly_category_ranks(df: DataFrame) -> DataFrame:
    """Categories ranked within each year by count, ties by name."""
    counts = (
        df.where(F.col("year").isNotNull() & F.col("category").isNotNull())
        .groupBy("year", "category")
        .agg(_count().alias("incidents"))
    )
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc(), F.col("category"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("year", "rank")


def category_severity(df: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Each distinct category (null as one row), its level and its row count."""
    return (
        df.groupBy("category")
        .agg(_count().alias("rows"))
        .select("category", taxonomy.level(F.col("category")).alias("severity"), "rows")
        .orderBy("category")
    )


def severity_labels(df: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Each severity present with its label in the four display forms."""
    levels = df.select("severity").distinct()
    s = F.col("severity")
    return levels.select(
        "severity",
        taxonomy.label(s).alias("label"),
        taxonomy.level_text(s).alias("level_text"),
        taxonomy.level_label(s).alias("level_label"),
        taxonomy.severity_text(s).alias("severity_text"),
    ).orderBy("severity")


def severity_colours(df: DataFrame, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Each severity present with its map colour and row count."""
    return (
        df.groupBy("severity")
        .agg(_count().alias("rows"))
        .select("severity", taxonomy.colour(F.col("severity")).alias("colour"), "rows")
        .orderBy("severity")
    )


def district_category_trend(df: DataFrame) -> DataFrame:
    """Incidents per (district, category, month) present, all three non-null."""
    return (
        df.where(F.col("district").isNotNull() & F.col("category").isNotNull() & F.col("year_month").isNotNull())
        .groupBy("district", "category", "year_month")
        .agg(_count().alias("incidents"))
        .orderBy("district", "category", "year_month")
    )


def arrival_delays(df: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long records take to arrive, per event month.

    For rows with a parsed time: ``rows``, ``late_rows`` (received more than
    ``late_after_days`` days after the event), mean delay in hours and the
    longest delay in whole days. Informs the lateness allowance of streams.
    """
    delay_s = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))
    timed = df.where(F.col("ts").isNotNull() & F.col("received_at").isNotNull()).select(
        "year_month", (delay_s / F.lit(1_000_000.0)).alias("delay_s")
    )
    return (
        timed.groupBy("year_month")
        .agg(
            _count().alias("rows"),
            F.count_if(F.col("delay_s") > F.lit(late_after_days * 86400.0)).alias("late_rows"),
            (F.avg("delay_s") / F.lit(3600.0)).alias("mean_delay_hours"),
            F.floor(F.max("delay_s") / F.lit(86400.0)).cast("long").alias("max_delay_days"),
        )
        .orderBy("year_month")
    )


def address_hotspots(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most incidents in each district, ranked.

    Counts per (district, address) are combined within each task before the
    shuffle, so an address holding a large share of all rows (such as a
    station where reports are filed) is reduced early; the per-district
    top-k is a window over those counts whose limit Spark applies before its
    own shuffle. Ties go to the lower address.
    """
    counts = (
        df.where(F.col("district").isNotNull() & F.col("address").isNotNull())
        .groupBy("district", "address")
        .agg(_count().alias("incidents"))
    )
    w = Window.partitionBy("district").orderBy(F.col("incidents").desc(), F.col("address"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .orderBy("district", "rank")
    )


def district_severity_change(df: DataFrame) -> DataFrame:
    """Incidents and mean severity per (district, year), and their change from the year before.

    The changes are null when the district has no rows in the year before. The
    window spans the yearly figures of one district only.
    """
    yearly = df.where(F.col("district").isNotNull() & F.col("year").isNotNull()).groupBy("district", "year").agg(
        _count().alias("incidents"), F.avg("severity").cast("double").alias("avg_severity")
    )
    year_before = Window.partitionBy("district").orderBy("year").rangeBetween(-1, -1)
    before, severity_before = F.max("incidents").over(year_before), F.max("avg_severity").over(year_before)
    change = F.col("incidents") - before
    return yearly.select(
        "*",
        change.alias("incidents_change"),
        (F.lit(100.0) * change / before).alias("incidents_change_pct"),
        (F.col("avg_severity") - severity_before).alias("severity_change"),
    )


def arrest_rates(df: DataFrame) -> DataFrame:
    """Per (year, category): incidents, those resolved by an arrest, and their share.

    A resolution counts as an arrest when it starts with ``ARREST``
    (``ARREST, BOOKED``, ``ARREST, CITED``); rows with a null resolution
    count in ``incidents`` only.
    """
    arrested = F.col("resolution").startswith("ARREST")
    return (
        df.where(F.col("year").isNotNull() & F.col("category").isNotNull())
        .groupBy("year", "category")
        .agg(_count().alias("incidents"), F.count_if(arrested).alias("arrests"))
        .withColumn("arrest_rate", (F.col("arrests") / F.col("incidents")).cast("double"))
        .orderBy("year", "category")
    )
