"""Nearest neighbours by randomly rotated one-bit codes.

A vector is centred, rotated at random and kept as the signs of its components, one bit
each, with two numbers: its length, and how well the signs stand for its direction.
From the bits follows an estimate of the distance to any query and how far the estimate
may be off. Only vectors that may still be among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import table_path

NEIGHBOURS = 10
# Standard deviations that an estimate may be off before a neighbour is missed. At 4 that befalls one in 30,000.
DEVIATIONS = 4.0
# Vectors of each length that give the centre and a first idea of how near neighbours are, at most. All are searched.
SAMPLE_VECTORS = 2_000
# Queries that are answered in one pass over the codes.
QUERY_BLOCK = 16_384
_QUERIES, _MEMBERS = 256, 4_096


def sound_vector(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@cache
def _rotation(size: int) -> np.ndarray:
    """The same random rotation of vectors of ``size`` components wherever it is asked for."""
    turned, upper = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return turned * np.sign(np.diag(upper))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of the rotated rows, their distances from ``centre``, and the cosines between rows and signs."""
    turned = (vectors - centre) @ _rotation(len(centre))
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(len(centre))
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


@dataclass(frozen=True)
class Queries:
    """Queries of one length, and within which distance each has its neighbours for certain."""

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    within: np.ndarray


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries - vectors) ** 2).sum(axis=1))


def _least(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` nearest of each query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    ordered = query[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < count]


def possible_neighbours(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], within: np.ndarray, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a coded vector whose distance may be ``within`` that of the query.

    ``queries`` are centred and rotated.
    """
    bits, length, fit = codes
    size = queries.shape[1]
    own = np.linalg.norm(queries, axis=1)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32)
    direction = (queries / np.maximum(own, 1e-300)[:, None]).astype(np.float32)
    product = (2 * direction @ signs.T - direction.sum(axis=1)[:, None]) / np.sqrt(size)
    error = deviations * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1))
    cosine = np.minimum((product + error.astype(np.float32) + 1e-5) / fit.astype(np.float32), 1)
    least = own[:, None] ** 2 + length**2 - 2 * own[:, None] * length * cosine
    return np.nonzero(least <= (within**2 * (1 + 1e-6))[:, None] + 1e-9)


def _first_bounds(ids: np.ndarray, vectors: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, count: int) -> np.ndarray:
    """Distance of each query to its ``count``-th nearest of the sample, or infinity."""
    within = np.full(len(ids), np.inf)
    for at in range(0, len(ids), _QUERIES):
        block = vectors[at : at + _QUERIES]
        squares = (block**2).sum(axis=1)[:, None] - 2 * block @ sample.T + (sample**2).sum(axis=1)
        squares[ids[at : at + _QUERIES, None] == sample_ids] = np.inf
        if len(sample_ids) >= count:
            bound = np.partition(squares, count - 1, axis=1)[:, count - 1]
            slack = 1e-9 * ((block**2).sum(axis=1) + (sample**2).sum(axis=1).max())
            within[at : at + _QUERIES] = np.sqrt(np.maximum(bound, 0) + slack)
    return within


def _rows(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, size)


def _search(batches: Iterator[pa.RecordBatch], asked: dict[int, Queries], count: int, deviations: float) -> Iterator[pa.RecordBatch]:
    """The nearest of one partition's vectors to each query; the bounds tighten as neighbours are found."""
    names = ["query_id", "vec_id", "score"]
    turned = {size: (x.vectors - x.centre) @ _rotation(size) for size, x in asked.items()}
    within = {size: x.within.copy() for size, x in asked.items()}
    best = {size: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for size in asked}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for size in set(batch.column(1).to_pylist()) & set(asked):
            queries = asked[size]
            members = table.filter(pa.compute.equal(table.column("size"), size))
            for start in range(0, members.num_rows, _MEMBERS):
                part = members.slice(start, _MEMBERS)
                ids, vectors = part.column("vec_id").to_numpy(), _rows(part.column("vector"), size)
                bits = np.frombuffer(b"".join(part.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
                codes = bits, part.column("length").to_numpy(), part.column("fit").to_numpy()
                found = [best[size]]
                for at in range(0, len(queries.ids), _QUERIES):
                    query, member = possible_neighbours(turned[size][at : at + _QUERIES], codes, within[size][at : at + _QUERIES], deviations)
                    query = query + at
                    other = queries.ids[query] != ids[member]
                    query, member = query[other], member[other]
                    # Few pairs at a time, however many may be near.
                    for k in range(0, len(query), 100_000):
                        q, m = query[k : k + 100_000], member[k : k + 100_000]
                        distance = _exact(queries.vectors[q], vectors[m])
                        near = _least(q, distance, ids[m], count)
                        found.append((q[near], ids[m][near], distance[near]))
                query, ids, distance = (np.concatenate(x) for x in zip(*found))
                kept = _least(query, distance, ids, count)
                query, ids, distance = best[size] = query[kept], ids[kept], distance[kept]
                full = np.bincount(query, minlength=len(queries.ids)) == count
                farthest = np.zeros(len(queries.ids))
                np.maximum.at(farthest, query, distance)
                within[size][full] = np.minimum(within[size], farthest)[full]
    for size, (query, ids, distance) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(asked[size].ids[query]), pa.array(ids), pa.array(distance)], names)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, deviations: float = DEVIATIONS, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` rows nearest to each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance in
    double precision. Ties go to the smaller id, and a row is not its own neighbour. Rows
    without an id, with an unsound embedding (see :func:`sound_vector`) or of another
    length than the query take no part. Of rows that repeat a query's id one is asked;
    rows that repeat another id may each be a neighbour.

    The codes are computed once. Each pass over them answers ``block`` queries, and
    every task returns no more than its own nearest.
    """
    sound = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asked")).where(F.col("vec_id").isNotNull() & sound_vector(F.col("embedding")))
    sound = sound.select("vec_id", F.size("embedding").alias("size"), F.col("embedding").cast("array<double>").alias("vector"), "asked")
    samples = {x["size"]: x["sample"] for x in _samples(sound).collect()}
    known = {size: (np.array([x.vec_id for x in rows]), np.array([x.vector for x in rows])) for size, rows in samples.items()}
    centres = {size: found.mean(axis=0) for size, (_, found) in known.items()}

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size in set(batch.column(1).to_pylist()):
                part = table.filter(pa.compute.equal(table.column("size"), size)).combine_chunks()
                bits, length, fit = encode(_rows(part.column("vector"), size), centres[size])
                part = part.append_column("bits", pa.array([x.tobytes() for x in bits], pa.binary())).append_column("length", pa.array(length))
                yield from part.append_column("fit", pa.array(fit)).to_batches()

    codes = sound.mapInArrow(coded, "vec_id long, size int, vector array<double>, asked boolean, bits binary, length double, fit double").checkpoint()
    queries = codes.where("asked").dropDuplicates(["vec_id"]).select("vec_id", "size", "vector")
    blocks = max(1, -(-queries.count() // block))
    results = []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        asked = {}
        for size in sorted(set(rows.column("size").to_pylist())):
            own = rows.filter(pa.compute.equal(rows.column("size"), size))
            ids, found = own.column("vec_id").to_numpy(), _rows(own.column("vector"), size)
            asked[size] = Queries(ids, found, centres[size], _first_bounds(ids, found, *known[size], count))

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            return _search(batches, asked, count, deviations)

        members = codes.select("vec_id", "size", "vector", "bits", "length", "fit")
        results.append(members.mapInArrow(search, "query_id long, vec_id long, score double").checkpoint())
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _samples(sound: DataFrame, size: int = SAMPLE_VECTORS) -> DataFrame:
    """Up to ``size`` vectors of each length, chosen by a hash of the id."""
    order = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = sound.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return chosen.groupBy("size").agg(F.collect_list(F.struct("vec_id", "vector")).alias("sample"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
