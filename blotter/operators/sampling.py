"""Seeded, partition-independent sampling and per-category examples.

Both rank rows by a hash of a seed and the row's own values, so the same
input and seed give the same rows however the data is partitioned, with no
driver-side loop and no per-group collection of unbounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading bits of a hash by which rows are counted to find where a sample ends.
COUNTED_BITS = 20


def row_hash(df: DataFrame, seed: int, salt: str, columns: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of the seed, a per-use salt and the row's ``columns``, all by default."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(c) for c in columns or df.columns])


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, salt: str = "sample",
                key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement.

    Rows are ordered by a hash of ``key`` (all columns by default), then by
    their values, and the first ``n`` kept. Rows are first counted by the
    leading bits of the hash, which reads only ``key``; that shows how far the
    sample reaches, so only about ``n`` rows go to the final merge, from
    however many partitions. A repeated row appears at most as often as in
    the input.
    """
    rows = df.withColumn("_key", row_hash(df, seed, salt, key))
    prefix = F.shiftright("_key", 64 - COUNTED_BITS)
    left, last = n, None
    for found in rows.groupBy(prefix.alias("prefix")).count().orderBy("prefix").limit(n).collect():
        left, last = left - found["count"], found["prefix"]
        if left <= 0:
            break
    if last is not None:
        rows = rows.where(prefix <= last)
    return rows.orderBy("_key", *df.columns).limit(n).drop("_key")


def category_examples(df: DataFrame, n: int = 5, seed: int = 42, key: str = "category",
                      value: str = "incident_id") -> DataFrame:
    """Up to ``n`` distinct ``value``s per non-null ``key``, as ``(key, examples)``.

    Values are ranked by a seeded hash, and Spark applies the limit within
    each task before the shuffle by key, so a frequent key sends few rows.
    """
    pairs = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    w = Window.partitionBy(key).orderBy(F.xxhash64(F.lit(f"examples:{seed}"), F.col(value)), F.col(value))
    top = pairs.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return top.groupBy(key).agg(F.sort_array(F.collect_set(value)).alias("examples"))


def readable_examples(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """``(category, examples)``: up to ``n`` incidents of each category with time, description, district and resolution.

    Incidents are chosen by a seeded hash of their id, within each task before
    the shuffle, so a frequent category costs little. An id with several rows
    of a category shows one of them.
    """
    ranked = Window.partitionBy("category").orderBy(F.xxhash64(F.lit(f"examples:{seed}"), F.col("incident_id")), "incident_id")
    chosen = df.where(F.col("category").isNotNull() & F.col("incident_id").isNotNull()).select(
        "category", "incident_id", F.date_format("ts", "yyyy-MM-dd HH:mm").alias("time_text"), "description", "district", "resolution"
    )
    chosen = chosen.withColumn("rank", F.dense_rank().over(ranked)).where(F.col("rank") <= n)
    row = F.min(F.struct("incident_id", "time_text", "description", "district", "resolution")).alias("row")
    return chosen.groupBy("category", "incident_id").agg(row).groupBy("category").agg(F.sort_array(F.collect_list("row")).alias("examples"))


def example_rows(df: DataFrame, n: int = 5, seed: int = 42, key: str = "category",
                 columns: tuple[str, ...] = ("ts", "description", "district", "resolution")) -> DataFrame:
    """Up to ``n`` seeded-random rows per non-null ``key``, with the listed columns.

    Shows what incidents of a category look like: the rows are ranked by a
    hash of the seed and their values, and the per-key limit is applied
    within each partition before the shuffle by key, so a hot key costs
    only ``n`` rows per partition downstream.
    """
    rows = df.where(F.col(key).isNotNull()).select(key, *columns)
    h = row_hash(rows, seed, "examples")
    w = Window.partitionBy(key).orderBy(h, *[F.col(c) for c in columns])
    return rows.withColumn("example", F.row_number().over(w)).where(F.col("example") <= n)


def examples_for(predictions: DataFrame, examples: DataFrame, key: str = "category",
                 predicted: str = "predicted_category") -> DataFrame:
    """Attach example rows to each prediction by its predicted key.

    A prediction whose key has no rows keeps one row with null example columns.
    """
    return predictions.join(examples, predictions[predicted] == examples[key], "left").drop(key)
