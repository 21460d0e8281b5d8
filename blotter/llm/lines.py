"""Removal of boilerplate lines by how many of a site's pages carry them.

A line that recurs on a good part of one site's pages is furniture of that site
(notices, slogans, licence lines), while the same line on one page is content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.sizes import join_checked
from blotter.session import table_path

# A line is boilerplate when more than this share of its site's pages hold it ...
MAX_SHARE = 0.02
# ... and at least so many of them, so that small sites need real repetition.
MIN_PAGES = 5


def boilerplate_lines(docs: DataFrame, text: str, site: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with boilerplate: ``site`` and the hashes of its boilerplate lines.

    Counts cover all pages, but pages with the same lines count once: the lines of a
    page that its site holds many times are no boilerplate for that. A site has at most (lines per page) / ``max_share``
    such lines, however many pages it has.
    """
    pages = docs.filter(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    page = F.xxhash64(F.transform(F.split("text", "\n"), lambda line: F.trim(line)))
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line))))
    # The null hash counts the site's pages in the same pass.
    hashes = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(lines, F.array().cast("array<long>")))
    counts = pages.select("site", page.alias("page"), F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("count"))
    frequent = counts.filter((F.col("count") >= min_pages) & F.col("line").isNotNull())
    totals = counts.filter(F.col("line").isNull()).select("site", F.col("count").alias("pages"))
    return (
        frequent.join(totals, "site")
        .filter(F.col("count") > max_share * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    text: str = "text",
    site: str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``; rows and other columns stay.

    Lines are compared without the spaces around them. Blank lines are never
    boilerplate. A null text or site leaves the row as it is. A page of nothing
    but boilerplate becomes empty.
    """
    found = boilerplate_lines(docs, text, site, max_share, min_pages).select(
        F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate")
    )
    joined = join_checked(docs, found, docs[site] == F.col("__site"), "left")
    kept = F.array_join(
        F.filter(F.split(docs[text], "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains("__boilerplate", F.xxhash64(F.trim(line)))), "\n"
    )
    cleaned = F.when(F.col("__boilerplate").isNotNull(), kept).otherwise(docs[text])
    return joined.select(*[cleaned.alias(c) if c == text else docs[c] for c in docs.columns])


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many characters that took."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text", F.length("text").alias("before"))
    return drop_boilerplate_lines(docs).select("doc_id", "text", (F.col("before") - F.length("text")).alias("removed_chars"))
