"""Writing result tables so later jobs can reuse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.versions import mark_complete, new_version


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned.

    Partitioning by a low-cardinality column such as ``year`` lets later
    filters on it skip whole folders.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_table` back with ``like``'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store_result(df: DataFrame, root: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table.

    It becomes the newest version below ``root``, so a run never disturbs
    readers of an earlier one; an explicit ``path`` is overwritten instead.
    """
    spark = df.sparkSession
    target = path or new_version(root)
    write_table(df, target, partition_by)
    if not path:
        mark_complete(spark, target)
    return read_table_like(spark, target, df)
