"""Current versions of incidents, and merging new batches into a stored table.

The feed resends an incident when it changes: same ``incident_id``, later
``received_at``. The current version is the row with the latest
``received_at``; rows equal in both are exact copies.

The stored table is partitioned by a function of ``incident_id`` alone, so
every version of an id lands in the same partition. A merge reads only the
partitions a batch touches, keeps the latest row per id over the stored and
new rows, stages the result beside the table (so the final write no longer reads
the files it replaces), and overwrites just those partitions. If a merge breaks
off while it overwrites, the next one finishes it first, from the staged rows.
Keeping the latest row is idempotent, so merging a batch twice, or replaying it
after a failure, leaves the table unchanged.

Two partitioners are provided. :func:`hash_buckets` assumes nothing about
ids and spreads them evenly, but a batch with many more ids than buckets
touches every bucket. :func:`id_ranges` groups consecutive ids; when ids
grow over time, as source-system incident numbers do, a batch of new
arrivals touches only the newest ranges and a merge rewrites a small part
of a large table.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import path_exists
from blotter.sources.versions import complete_versions, mark_complete, new_version

BUCKET = "bucket"

# Marks staged rows that were moved into their table.
PUBLISHED = "_PUBLISHED"

# Number of id buckets in a stored table; each merge rewrites only touched
# buckets, so more buckets mean smaller rewrites for small batches.
DEFAULT_BUCKETS = 64

# Buckets are merged in slices, so that a task needn't hold a whole one.
_SLICE, _SLICES = "_slice", 8

# Rows of a slice at most, on average; larger merges get more slices and tasks.
_SLICE_ROWS = 100_000


def latest_versions(df: DataFrame, key: str | list[str] = "incident_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Unless ``df`` comes dealt out by its keys, Spark keeps only the first row of each id
    within a task before it shuffles, so an id with a very large number of versions
    costs one row per task.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_newest", F.row_number().over(newest_first)).where(F.col("_newest") == 1).drop("_newest")


def version_history(df: DataFrame, key: str | list[str] = "incident_id", order: str = "received_at") -> DataFrame:
    """Every version of each ``key``, numbered from 1 by ``order``, with the ``order`` of the next one.

    Adds ``version`` and ``valid_to`` (null for the last version). Rows equal
    in ``key`` and ``order`` are copies and count once. Copies lie side by side
    in the order of versions, so rows are shuffled and sorted once.
    """
    oldest_first = Window.partitionBy(key).orderBy(order)
    numbered = df.withColumns({
        "version": F.dense_rank().over(oldest_first).cast("int"),
        "_next": F.lead(F.struct(order)).over(oldest_first),
    })
    last_copy = F.col("_next").isNull() | ~F.col("_next")[order].eqNullSafe(F.col(order))
    return numbered.where(last_copy).withColumn("valid_to", F.col("_next")[order]).drop("_next")


def hash_buckets(buckets: int = DEFAULT_BUCKETS):
    """Partition ids into ``buckets`` hash buckets."""
    def partition(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("long")
    return partition


def id_ranges(width: int = 1_000_000):
    """Partition ids into ranges of ``width`` consecutive values."""
    def partition(key: Column) -> Column:
        return F.floor(key / F.lit(width)).cast("long")
    return partition


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_store(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table with ``like``'s columns (the bucket column dropped)."""
    schema = like.withColumn(BUCKET, F.lit(0).cast("long")).schema
    return spark.read.schema(schema).parquet(path).select(*like.columns)


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, key: str = "incident_id",
                order: str = "received_at", partitioner: Callable[[Column], Column] | None = None) -> None:
    """Merge ``batch`` into the table at ``path``: per ``key``, the latest ``order`` wins.

    ``partitioner`` maps the key column to a partition number (default
    :func:`hash_buckets`); a table must always be merged with the same one.
    """
    merge_rows(spark, path, batch, key, partitioner or hash_buckets(), lambda rows, keys: latest_versions(rows, keys, order))


def merge_history(spark: SparkSession, path: str, batch: DataFrame, key: str = "incident_id",
                  order: str = "received_at", partitioner: Callable[[Column], Column] | None = None) -> None:
    """Add ``batch`` to the history at ``path`` and renumber the versions of its ids.

    Batches may come in any order and more than once: a version that arrives
    late takes its place between those already stored.
    """
    merge_rows(spark, path, batch, key, partitioner or hash_buckets(), lambda rows, keys: version_history(rows, keys, order))


def merge_rows(spark: SparkSession, path: str, batch: DataFrame, key: str, part: Callable[[Column], Column],
           reduce: Callable[[DataFrame, list[str]], DataFrame], changes: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions that ``batch`` touches with ``reduce`` of their stored and new rows.

    ``reduce`` also gets the columns to group by: the key, after those by which rows are
    dealt out. So rows are shuffled and sorted once, for grouping and for writing.
    ``changes`` makes a table from the stored rows of these partitions (none at
    first) and the batch. It is added to :func:`changes_path` together with the merge:
    either both take effect or neither.
    """
    finish_merges(spark, path)
    stored = None
    if path_exists(spark, f"{path}/_SUCCESS"):
        # Partition numbers touched by one batch are few (bounded by the bucket
        # count, or by the id span of the batch); collecting them lets the
        # stored side be read with partition pruning.
        touched = [r[0] for r in batch.select(part(F.col(key))).distinct().collect()]
        if not touched:
            return
        schema = batch.withColumn(BUCKET, F.lit(0).cast("long")).schema
        stored = spark.read.schema(schema).parquet(path).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    rows = (batch if stored is None else stored.unionByName(batch)).withColumn(BUCKET, part(F.col(key)))
    merged = reduce(_by_slice(rows, key), [BUCKET, _SLICE, key]).drop(_SLICE)
    if stored is None and changes is None:
        # Nothing is lost if this breaks off: without its mark of success the table counts as absent.
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        return
    staging = new_version(f"{path}-merges")
    merged.write.parquet(f"{staging}/rows")
    if changes:
        changes(stored, batch).write.parquet(f"{staging}/changes")
    mark_complete(spark, staging)
    _publish(spark, path, staging)
    _delete(spark, staging)


def _by_slice(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by slices of their buckets; more rows get more slices and tasks, so a task's share stays the same."""
    sizes = [r["count"] for r in rows.groupBy(BUCKET).count().collect()]
    slices = max(_SLICES, ceil(max(sizes, default=0) / _SLICE_ROWS))
    tasks = ceil(sum(sizes) / _SLICE_ROWS)
    sliced = rows.withColumn(_SLICE, F.pmod(F.hash(key), F.lit(slices)))
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return sliced.repartition(tasks, BUCKET, _SLICE)
    return sliced.repartition(BUCKET, _SLICE)


def changes_path(path: str) -> str:
    """Where the changes that merges into ``path`` made are kept, a partition for each merge."""
    return f"{path}-changes"


def finish_merges(spark: SparkSession, path: str) -> None:
    """Publish what a merge into ``path`` staged before it broke off. Merges into one table must not run side by side."""
    for staging in complete_versions(spark, f"{path}-merges"):
        if not path_exists(spark, f"{staging}/{PUBLISHED}"):
            _publish(spark, path, staging)
            mark_complete(spark, staging, PUBLISHED)


def _publish(spark: SparkSession, path: str, staging: str) -> None:
    """Move staged rows into their table; doing it again changes nothing."""
    if path_exists(spark, f"{staging}/changes"):
        name = staging.rstrip("/").rsplit("/", 1)[1]
        spark.read.parquet(f"{staging}/changes").write.mode("overwrite").parquet(f"{changes_path(path)}/merge={name}")
    (
        _by_bucket(spark.read.parquet(f"{staging}/rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    # Overwriting single partitions leaves no mark of success on a new table.
    mark_complete(spark, path, "_SUCCESS")


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Rows gathered by bucket for writing; adaptive execution gives a large bucket several tasks and files."""
    return rows.hint("rebalance", BUCKET)
