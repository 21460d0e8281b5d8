"""Near-duplicate embeddings by product quantisation.

Coarse centroids split the vectors into inverted lists. What is left after taking
off the centroid is coded as one small codebook entry per subspace. A query sums
its distances to codebook entries from a table instead of computing them, and only
vectors that may be close enough are compared exactly.

Two bounds make the search complete rather than approximate. A query probes every
list whose border lies within reach: a vector in another list can't be close. And
each code carries its own error, so a table distance rules a vector out only when
its true distance must be too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.session import table_path

MIN_COSINE = 0.98
# Vectors the centroids and codebooks are fitted on, at most. Every vector is indexed.
SAMPLE_VECTORS = 20_000
MAX_LISTS = 1024
SUBSPACES = 8
CODES = 256
# Members or queries of a list that one task compares; longer lists are split both ways.
CELL = 4096


@dataclass(frozen=True)
class Index:
    """Coarse centroids, and for each subspace the dimensions it takes and its codebook."""

    centroids: np.ndarray
    parts: list[np.ndarray]
    books: list[np.ndarray]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``residuals``, and how far each lies from what its codes stand for."""
        codes = np.column_stack([_nearest(residuals[:, part], book) for part, book in zip(self.parts, self.books)]).astype(np.uint8)
        rebuilt = np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], axis=1)
        return codes, np.linalg.norm(residuals[:, np.concatenate(self.parts)] - rebuilt, axis=1)


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1), 0)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(rows, centres).argmin(axis=1)


def _centres(rows: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Centres of up to ``count`` clusters, by k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(steps):
        own = _nearest(rows, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_index(unit: np.ndarray, lists: int) -> Index:
    """Index of ``lists`` inverted lists fitted on vectors of length one."""
    centroids = _centres(unit, lists)
    residuals = unit - centroids[_nearest(unit, centroids)]
    parts = [x for x in np.array_split(np.arange(unit.shape[1]), SUBSPACES) if len(x)]
    return Index(centroids, parts, [_centres(residuals[:, part], CODES) for part in parts])


def _matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Equally long binary values as rows."""
    data = b"".join(x.as_py() for x in column)
    return np.frombuffer(data, kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``count`` is linked to, through others too."""
    group = np.arange(count)
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group != group[group]).any():
            group = group[group]
    return group


def compare_cell(index: Index, members: pa.Table, queries: pa.Table, centroid: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the queries and members of a part of one list.

    Returns the copies that each query links to, and for all ids (queries, then
    members) another id in the same group of links.
    """
    reach = np.sqrt(2 - 2 * min_cosine)
    theirs, ours = _unit(_matrix(members.column("vector"), "<f8")), _unit(_matrix(queries.column("vector"), "<f8"))
    codes, error = _matrix(members.column("codes"), "u1"), members.column("error").to_numpy()
    copies = members.column("copies").to_numpy()
    ids = np.concatenate((queries.column("id").to_numpy(), members.column("id").to_numpy()))
    links, ends = np.zeros(len(ours), dtype=np.int64), []
    for at in range(0, len(ours), 256):
        block = ours[at : at + 256]
        tables = [_squares((block - centroid)[:, part], book) for part, book in zip(index.parts, index.books)]
        squares = sum(table[:, codes[:, k]] for k, table in enumerate(tables))
        query, member = np.nonzero(np.sqrt(squares) <= reach + error + 1e-6)
        cosine = np.einsum("ij,ij->i", block[query], theirs[member])
        near = (cosine >= min_cosine) & (ids[at + query] != ids[len(ours) + member])
        query, member = query[near] + at, member[near]
        links += np.bincount(query, copies[member], minlength=len(ours)).astype(np.int64)
        # A group found so far is as good as all its links.
        found = _groups(len(ids), *np.concatenate([*ends, np.stack((query, member + len(ours)))], axis=1)) if len(query) else None
        if found is not None:
            moved = np.flatnonzero(found != np.arange(len(ids)))
            ends = [np.stack((moved, found[moved]))]
    other = np.arange(len(ids))
    if ends:
        other[ends[0][0]] = ends[0][1]
    return links, ids, ids[other], np.arange(len(ids)) < len(ours)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE_VECTORS, cell: int = CELL) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label are linked at a cosine of ``min_cosine`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable by links. Without a label, and with a null, empty or
    zero embedding, or one with null or non-finite components, a vector links with
    nothing. Vectors of each length have an index of their own. Equal vectors of a
    label are compared with others once, however many there are.
    """
    largest = F.lit(float("inf"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < largest)) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.filter(F.col("label").isNotNull() & sound)
    sizes = [x.size for x in valid.select(F.size("embedding").alias("size")).distinct().orderBy("size").collect()]
    if not sizes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = reduce(DataFrame.unionByName, [_linked_classes(valid.filter(F.size("embedding") == x), min_cosine, sample, cell) for x in sizes])
    return vectors.select("vec_id", "label", "embedding").join(result, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _linked_classes(valid: DataFrame, min_cosine: float, sample: int, cell: int) -> DataFrame:
    """``(label, embedding, n_links, component_id)`` for the distinct vectors of one length."""
    classes = valid.groupBy("label", "embedding")
    classes = classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    count = classes.count()
    fitted = classes.orderBy(F.xxhash64("id")).limit(sample).select(F.col("embedding").cast("array<double>").alias("vector")).toArrow()
    unit = _unit(np.array(fitted.column("vector").to_pylist(), dtype=float))
    index = fit_index(unit, min(MAX_LISTS, max(1, int(count**0.5) // 2)))
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-6

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = index.centroids
        apart = np.sqrt(_squares(centres, centres))
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            rows = _unit(raw)
            squares = _squares(rows, centres)
            own = squares.argmin(axis=1)
            codes, error = index.encode(rows - centres[own])
            border = (squares - squares[np.arange(len(rows)), own][:, None]) / (2 * np.maximum(apart[own], 1e-12))
            border[np.arange(len(rows)), own] = 0
            probes = [np.flatnonzero(x <= reach) for x in border]
            columns = [pa.array(own), pa.array(probes, pa.list_(pa.int64())), pa.array([x.tobytes() for x in raw]), pa.array([x.tobytes() for x in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["label", "id", "copies", "list", "probes", "vector", "codes", "error"])

    kind = dict(classes.dtypes)["label"]
    schema = f"label {kind}, id long, copies long, list long, probes array<long>, vector binary, codes binary, error double"
    indexed = classes.select("label", "id", "copies", F.col("embedding").cast("array<double>")).mapInArrow(assign, schema).checkpoint()

    queries = indexed.select("label", "id", F.explode("probes").alias("list"), "vector")
    # A member queries its own list, so the number of queries bounds both sides.
    long = queries.groupBy("label", "list").count().filter(F.col("count") > cell).select("label", "list", F.ceil(F.col("count") / cell).alias("splits"))
    long = long.checkpoint()

    def dealt(rows: DataFrame, own: str, others: str) -> DataFrame:
        splits = F.coalesce("splits", F.lit(1))
        rows = rows.join(long, ["label", "list"], "left").withColumn(own, F.pmod(F.xxhash64("id"), splits))
        return rows.withColumn(others, F.explode(F.sequence(F.lit(0).cast("long"), splits - 1))).drop("splits")

    none = {"copies": F.lit(None).cast("long"), "codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("double")}
    sides = dealt(indexed.drop("probes"), "m", "q").unionByName(dealt(queries.withColumns(none), "q", "m"))

    def compare(table: pa.Table) -> pa.Table:
        members = table.filter(table.column("codes").is_valid())
        queries = table.filter(table.column("codes").is_null())
        if not members.num_rows or not queries.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("id", "links", "other")})
        links, ids, other, asked = compare_cell(index, members, queries, index.centroids[table.column("list")[0].as_py()], min_cosine)
        links = np.concatenate((links, np.zeros(len(ids) - len(links), dtype=np.int64)))
        kept = (links > 0) | (other != ids)
        return pa.table({"id": ids[kept], "links": links[kept], "other": other[kept]})

    found = sides.groupBy("label", "list", "m", "q").applyInArrow(compare, "id long, links long, other long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return classes.join(links, "id", "left").join(groups, "id", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one to keep of its group."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
