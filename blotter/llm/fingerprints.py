"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles, so texts that differ little have fingerprints that differ
in few bits. Finding all pairs within a few bits works on distinct fingerprints:

* Upper nodes group fingerprints that agree on a masked part of their bits. The
  64 bits are cut into one part more than the bits that may differ, so a pair
  within reach agrees on at least one part and meets in that part's node. A node
  with too many members is divided again by the bits it doesn't fix yet.
* Within a node the members are sorted by Gray rank, which puts fingerprints
  with few differing bits side by side. Runs of them share masked bit patterns,
  which form the levels of a tree. A search adds up the differences to the
  patterns on its way down and leaves a branch once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.sizes import join_checked
from blotter.session import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Members of an upper node that one search may hold; larger nodes are divided.
NODE_SIZE = 1024
# Children of a tree node.
FAN = 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: lower-case A-Z, split on ASCII white space, hash each run of ``words`` words.

    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` for every row; the 64 bits of ``print`` are those of a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py() or b"", words) for x in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(hashed, "doc_id long, print long")


def gray_order(prints: np.ndarray) -> np.ndarray:
    """Positions of ``prints`` in the order of their ranks in the Gray code."""
    ranks = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return np.argsort(ranks, kind="stable")


def near_pairs(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of positions of all pairs of ``prints`` (in Gray order) within ``distance`` differing bits."""
    pattern, shared = [prints], [np.full(len(prints), _ALL)]
    while len(pattern[-1]) > 1:
        starts = np.arange(0, len(pattern[-1]), FAN)
        first = pattern[-1][starts]
        differing = ~shared[-1] | (pattern[-1] ^ np.repeat(first, FAN)[: len(pattern[-1])])
        pattern.append(first)
        shared.append(~np.bitwise_or.reduceat(differing, starts))
    for at in range(0, len(prints), 256):
        query = np.arange(at, min(at + 256, len(prints)))
        node = np.zeros(len(query), dtype=np.int64)
        gone = np.bitwise_count((prints[query] ^ pattern[-1][0]) & shared[-1][0]).astype(np.int64)
        for level in range(len(pattern) - 2, -1, -1):
            child = (node[:, None] * FAN + np.arange(FAN)).ravel()
            parent, query, gone = (np.repeat(x, FAN) for x in (node, query, gone))
            # Beyond the last child, or only members before the query: each pair is met once.
            kept = (child < len(pattern[level])) & ((child + 1) * FAN**level > query + 1)
            child, parent, query, gone = child[kept], parent[kept], query[kept], gone[kept]
            own = shared[level][child] & ~shared[level + 1][parent]
            gone = gone + np.bitwise_count((prints[query] ^ pattern[level][child]) & own)
            kept = gone <= distance
            node, query, gone = child[kept], query[kept], gone[kept]
        yield query, node


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as all pairs within ``distance``, one per member at most."""
    prints = prints[gray_order(prints)]
    group = np.arange(len(prints))
    for a, b in near_pairs(prints, distance):
        while len(a) and (group[a] != group[b]).any():
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, group[a], low)
            np.minimum.at(group, group[b], low)
            while (group != group[group]).any():
                group = group[group]
    linked = group != np.arange(len(prints))
    return prints[linked], prints[group[linked]]


def _parts(mask: int, count: int) -> list[int]:
    """``mask`` extended by each of ``count`` parts of the bits that it leaves open."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in free[len(free) * k // count : len(free) * (k + 1) // count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``print`` values within ``distance`` bits of each other.

    No node holds more than ``node_size`` members in one task, and no pair is
    lost: a divided node passes all its members on to nodes that fix more bits.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spanning_links(x.values.to_numpy().view(np.uint64), distance) for x in batch.column(0)]
            ends = [np.concatenate([x[k] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    links, masks = None, [0]
    members = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        parts = {mask: _parts(mask, distance + 1) for mask in masks}
        masks = sorted({x for found in parts.values() for x in found})
        deeper: Column = F.lit(None).cast("array<long>")
        for mask, found in parts.items():
            deeper = F.when(F.col("mask") == _signed(mask), F.array(*[F.lit(_signed(x)) for x in found])).otherwise(deeper)
        members = members.select("print", F.explode(deeper).alias("mask")).withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
        crowded = members.groupBy("mask", "bits").count().filter(F.col("count") > node_size).select("mask", "bits").checkpoint()
        last = crowded.isEmpty()
        nodes = members if last else members.join(crowded, ["mask", "bits"], "left_anti")
        nodes = nodes.groupBy("mask", "bits").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
        found = nodes.select("prints").mapInArrow(search, "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        members = members.join(crowded, ["mask", "bits"], "left_semi").select("print", "mask").checkpoint()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, print, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable by links. Null and empty
    texts have fingerprint 0 and link like any other. A row without an id keeps
    its place in the result and doesn't name a component. Copies share one
    fingerprint, so however many there are, they are searched once.
    """
    found = document_fingerprints(docs, key, text, words).checkpoint()
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(near_links(prints, distance)).withColumnRenamed("id", "print")
    prints = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(prints.join(first, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near-duplicates; all columns stay.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and stay.
    """
    found = near_duplicates(docs, words=words, distance=distance)
    kept = join_checked(docs, found.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = join_checked(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_checked(kept, repeated, "doc_id", "left_anti").unionByName(once)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
