"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents a model is fitted on, at most. Scoring always covers all documents.
SAMPLE_DOCS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE_DOCS) -> DataFrame:
    """Texts and labels (``text``, ``label``) of up to ``size`` labelled documents, chosen by a hash of the id.

    Rows without an id, text or label are left out. The chosen ids are at most
    ``size``, so they are broadcast and the texts stay where they are.
    """
    chosen = labels.select(F.col("doc_id"), F.col(label).cast("double").alias("label")).dropna()
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("text", "label")
