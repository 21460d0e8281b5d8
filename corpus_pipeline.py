"""From raw documents to training sequences, as stages that each read what the one before wrote.

A stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import fingerprints, lines, packing, quality, templates
from blotter.session import checkpoint_root, table_path


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are probably of the lowest quality grade."""
    model = quality.fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.filter(quality.accepted(quality.grade_text(F.col("text"), model)))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that a source repeats on many of its documents, and count characters anew."""
    cleaned = lines.drop_boilerplate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return fingerprints.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return docs.filter(F.size(templates.benchmark_items(F.col("text"), benchmark)) == 0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's result is written to the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
