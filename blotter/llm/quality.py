"""Quality grading by ordinal regression on hashed text features.

The model is a cumulative-link (proportional odds) model: one weight per hashed
feature, shared by all grades, and one ordered threshold between neighbouring
grades. It gives the expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.labelled import SAMPLE_DOCS, labelled_sample
from blotter.session import table_path

FEATURES = 4096
_SHAPES = FEATURES // 2

# Letters become `a` or `A`, digits `0` and white space a space; other characters stay.
_SHAPE = bytes(
    ord("A") if chr(b).isupper() and b < 128 else ord("a") if b >= 128 or chr(b).isalpha() else ord("0") if chr(b).isdigit() else 32 if b < 33 else b
    for b in range(256)
)


class _WordBuckets(dict):
    """Feature of each word seen so far; it starts anew when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = bucket = _SHAPES + zlib.crc32(word) % (FEATURES - _SHAPES)
        return bucket


_BUCKETS = _WordBuckets()


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-character shapes and of hashed words."""
    data = text.encode("utf-8", "surrogatepass")
    shape = np.frombuffer(data.translate(_SHAPE), dtype=np.uint8).astype(np.uint32)
    triples = (shape[:-2] * 961 + shape[1:-1] * 31 + shape[2:]) * np.uint32(2654435761) >> np.uint32(16)
    found = np.bincount(triples % _SHAPES, minlength=_SHAPES)[:_SHAPES] / max(1, len(triples))
    buckets = np.fromiter(map(_BUCKETS.__getitem__, data.lower().split()), dtype=np.int64)
    words = np.bincount(buckets - _SHAPES, minlength=FEATURES - _SHAPES) / max(1, len(buckets))
    return np.sqrt(np.concatenate((found, words))).astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights shared by all grades, and the threshold below each grade but the lowest."""

    grades: tuple[float, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or a higher one; a row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (features @ self.weights)[:, None], -500, 500)))


def fit_ordinal(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 400, rate: float = 0.05) -> OrdinalModel:
    """Maximum-likelihood fit with an L2 penalty, by full-batch Adam steps.

    Thresholds stay ordered because the gaps between them are exponentials.
    With a single grade every text gets that grade.
    """
    grades = np.unique(labels)
    count = len(grades) - 1
    if count < 1:
        return OrdinalModel(tuple(grades), np.zeros(features.shape[1], np.float32), np.zeros(0))
    level = np.searchsorted(grades, labels)
    shares = np.array([(level > k).mean() for k in range(count)])
    cuts = np.log((1 - shares) / shares)
    values = np.concatenate((np.zeros(features.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))))
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(level))
    for step in range(1, steps + 1):
        weights, gaps = values[:-count], np.exp(values[len(values) - count + 1:])
        thresholds = values[-count] + np.concatenate(([0.0], np.cumsum(gaps)))
        tails = 1 / (1 + np.exp(np.clip(thresholds - (features @ weights.astype(np.float32))[:, None], -60, 60)))
        padded = np.column_stack((np.ones(len(level)), tails, np.zeros(len(level))))
        slope = padded * (1 - padded)
        chance = np.maximum(padded[rows, level] - padded[rows, level + 1], 1e-12)
        by_cut = np.zeros_like(padded)
        by_cut[rows, level] += slope[rows, level] / chance
        by_cut[rows, level + 1] -= slope[rows, level + 1] / chance
        by_cut = by_cut[:, 1:-1]  # of the log-likelihood, by score minus threshold
        by_score = by_cut.sum(axis=1)
        by_threshold = by_cut.mean(axis=0)
        gradient = np.concatenate((
            penalty * weights - (by_score.astype(np.float32) @ features) / len(level),
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
        ))
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(values[len(values) - count + 1:])
    return OrdinalModel(tuple(grades), values[:-count].astype(np.float32), values[-count] + np.concatenate(([0.0], np.cumsum(gaps))))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", size: int = SAMPLE_DOCS) -> OrdinalModel | None:
    """The model of ``label`` fitted on up to ``size`` labelled documents; None if there are none.

    Features are computed by the executors, and only their non-zero values travel.
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(x.as_py()) for x in batch.column(0)]
            at = [np.flatnonzero(x).astype(np.uint16) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([x.tobytes() for x in at], pa.binary()), pa.array([x[i].tobytes() for x, i in zip(rows, at)], pa.binary())],
                ["label", "at", "value"],
            )

    rows = labelled_sample(docs, labels, label, size).mapInArrow(sparse, "label double, at binary, value binary").toArrow()
    if not rows.num_rows:
        return None
    features = np.zeros((rows.num_rows, FEATURES), dtype=np.float32)
    for k, (at, value) in enumerate(zip(rows.column("at"), rows.column("value"))):
        features[k, np.frombuffer(at.as_py(), np.uint16)] = np.frombuffer(value.as_py(), np.float32)
    return fit_ordinal(features, rows.column("label").to_numpy())


def grade_text(text: Column, model: OrdinalModel | None) -> Column:
    """A struct of ``expected_grade`` and ``tail_probability`` for each text.

    The tail probability is that of any grade above the lowest. A null text is
    graded like an empty one. Without a model both values are null.
    """
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail_probability"))
    steps = np.diff(model.grades)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = np.vstack([model.tails(text_features(x or "")[None, :]) for x in texts]) if len(texts) else np.zeros((0, len(steps)))
        above = tails[:, 0] if len(steps) else np.ones(len(texts))
        return pd.DataFrame({"expected_grade": model.grades[0] + tails @ steps, "tail_probability": above})

    return graded(text)


def accepted(grade: Column, least: float = 0.5) -> Column:
    """Whether a graded text is likely enough above the lowest grade; ungraded texts are accepted."""
    return F.coalesce(grade["tail_probability"] >= least, F.lit(True))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it passes selection."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    graded = docs.select("doc_id", grade_text(F.col("text"), model).alias("grade"))
    return graded.select("doc_id", "grade.expected_grade", "grade.tail_probability", accepted(F.col("grade")).alias("accepted"))
