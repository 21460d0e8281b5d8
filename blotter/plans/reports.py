"""Report jobs: decode report files, extract fields, classify, map, and write the table.

``report_files`` is a stored directory listing (path, modification time,
length, bytes), as a binary-file scan of the report folder produces; use
:func:`blotter.operators.reports.scan_report_folder` to scan a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import reports as rep
from blotter.operators.classify import classify
from blotter.operators.links import link_reports, link_scanned_reports, unlinked_reports
from blotter.operators.versions import latest_versions
from blotter.plans.classifier import incident_classifier
from blotter.plans.common import enriched_incidents
from blotter.session import output_root
from blotter.sources import tables
from blotter.sources.sinks import store_result

CLASSIFIED_COLUMNS = rep.EXTRACTED_COLUMNS + ["predicted_category", "severity"]


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.decode_text_pages(rep.keep_pdf_paths(tables.report_files(spark, tables_dir)))


def decode_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per ``.pdf`` file; undecodable files get a null text and an error."""
    return _decoded(spark, tables_dir)


def extract_report_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled fields of every decoded report as one structured row."""
    return rep.extract_fields(_decoded(spark, tables_dir))


def classify_extracted(spark: SparkSession, tables_dir: str, extracted: DataFrame) -> DataFrame:
    out = classify(extracted, incident_classifier(spark, tables_dir), tables.taxonomy(spark, tables_dir))
    return out.select(*CLASSIFIED_COLUMNS)


def classify_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted reports with the saved classifier's category and its severity."""
    return classify_extracted(spark, tables_dir, extract_report_fields(spark, tables_dir))


def report_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map marker per located report, with ``N/A`` for missing text."""
    reports = classify_reports(spark, tables_dir)
    taxonomy = tables.taxonomy(spark, tables_dir)
    level = F.coalesce(F.col("severity"), F.lit(0))
    na = F.lit("N/A")
    return reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "path",
        "latitude",
        "longitude",
        F.coalesce("report_number", na).alias("report_number"),
        F.coalesce("date_text", na).alias("date_text"),
        F.coalesce("predicted_category", na).alias("predicted_category"),
        level.cast("int").alias("severity"),
        F.coalesce("description", na).alias("description"),
        taxonomy.colour(level).alias("colour"),
    )


def process_report_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Scan, decode, extract and classify every ``.pdf`` report, then write the table.

    A file that cannot be decoded gives a row with null fields and an
    error; it never fails the job. Returns the written table.
    """
    reports = classify_reports(spark, tables_dir)
    return store_result(reports, f"{output_root(spark, tables_dir)}/reports", path)


def report_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report files per month of their file time and outcome, to watch the folder's quality."""
    status = rep.file_status(tables.report_files(spark, tables_dir))
    return (
        status.groupBy(F.date_format("modification_time", "yyyy-MM").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy("month", "status")
    )


def _filed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted fields of the filed ``.pdf`` reports, with ``file_id`` and a digest of the content."""
    files = rep.keep_pdf_paths(tables.filed_reports(spark, tables_dir)).withColumn("digest", F.sha2("content", 256))
    keep = ["file_id", "digest"]
    return rep.extract_fields(rep.decode_text_pages(files, keep), keep)


def report_incident_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filed report with the current incidents of the same minute and address.

    ``matches`` is 0 for a report without an incident and above 1 when the
    link is ambiguous.
    """
    linked = link_reports(_filed_reports(spark, tables_dir), latest_versions(enriched_incidents(spark, tables_dir)))
    return linked.select("file_id", "path", "report_number", "ts", "address", "incident_id", "matches")


def scanned_report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned ``.pdf`` report with the current incident it most likely describes."""
    files = rep.keep_pdf_paths(tables.scanned_reports(spark, tables_dir))
    fields = rep.extract_fields(rep.decode_text_pages(files, ["file_id"]), ["file_id"])
    # Written down, since linking reads the reports twice and each field takes several regular expressions.
    found = fields.select("file_id", "report_number", "ts", "address").checkpoint()
    linked = link_scanned_reports(found, latest_versions(enriched_incidents(spark, tables_dir)))
    return linked.select("file_id", "report_number", "address", "incident_id", "edits", "minutes_apart")


COMBINED_COLUMNS = ["source", "source_id", "ts", "category", "severity", "description", "district", "address",
                    "latitude", "longitude"]


def combined_incidents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One table of the feed's current incidents, reports about other incidents, and points entered on the map.

    A report that matches an incident of the feed is left out, as is one
    without any field; of reports with the same content the lowest ``file_id``
    stays. Reports get their category and severity from the classifier.
    """
    taxonomy = tables.taxonomy(spark, tables_dir)
    incidents = latest_versions(enriched_incidents(spark, tables_dir))
    feed = incidents.select(F.lit("feed").alias("source"), F.col("incident_id").alias("source_id"), *COMBINED_COLUMNS[2:])

    fields = [F.col(c).cast("string") for c in rep.EXTRACTED_COLUMNS if c not in ("path", "error")]
    unlinked = unlinked_reports(_filed_reports(spark, tables_dir), incidents).where(F.coalesce(*fields).isNotNull())
    copies = Window.partitionBy("digest").orderBy("file_id")
    distinct = unlinked.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    reports = classify(distinct, incident_classifier(spark, tables_dir), taxonomy).select(
        F.lit("report").alias("source"), F.col("file_id").alias("source_id"), "ts",
        F.col("predicted_category").alias("category"), *COMBINED_COLUMNS[4:],
    )

    none = F.lit(None).cast("string")
    points = tables.entered_points(spark, tables_dir).select(
        F.lit("point").alias("source"), F.col("point_id").alias("source_id"), F.col("entered_at").alias("ts"), "category",
        taxonomy.level("category").alias("severity"), "description", none.alias("district"), none.alias("address"),
        "latitude", "longitude",
    )
    combined = feed.unionByName(reports).unionByName(points)
    return store_result(combined, f"{output_root(spark, tables_dir)}/combined_incidents", path)
