"""Removal of passages that occur more than once in a corpus, by fixed-block anchors.

Every text is cut into non-overlapping reference blocks, and every window of the
same length, at any word, looks for an equal block elsewhere. Blocks are half as
long as the shortest repeat, so any repeat contains a whole block and is met. Hits
are then extended: all windows of the full length around them are compared, and
their union is the maximal exact repeats.

Window hashes are shipped packed, one binary value per slice of the corpus and
bucket. A slice sends an equal window once, however often it holds it, so neither
copied documents nor a common passage gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.sizes import join_checked
from blotter.session import table_path

# Words of the shortest passage that counts as a repeat.
REPEAT_WORDS = 35
# Words whose windows are packed together before they are shipped.
SLICE_WORDS = 1_000_000
# Characters of the corpus whose windows meet in one task; larger executors can take more.
BUCKET_CHARS = 24_000_000

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_FLAG = np.uint32(1 << 31)
_PACKED = "bucket long, slice long, hashes binary, places binary, keys binary, starts binary"


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a UTF-8 text; words are split on ASCII white space."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), dtype=np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, built from runs of one, two, four and so on."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left[: len(right)] * _FIRST
        mixed ^= mixed >> np.uint64(31)
        mixed += right
        mixed *= _SECOND
        return mixed ^ mixed >> np.uint64(29)

    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    found, covered, run, size = None, 0, words, 1
    while True:
        if length & size:
            found = run if found is None else joined(found, run[covered:])
            covered += size
        size *= 2
        if size > length:
            return found[: len(words) - length + 1]
        run = joined(run, run[size // 2 :])


def _planes(values: np.ndarray) -> bytes:
    """Bytes of rising 32-bit ``values``, lowest bytes first: the others hardly change and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _ranges(starts: np.ndarray, length: int) -> list[int]:
    """Union of the runs of ``length`` words from each of ``starts`` (rising), as begin, end, begin, end, ..."""
    breaks = np.flatnonzero(np.diff(starts) > length)
    return np.column_stack((starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + length)).ravel().tolist()


def _near(count: int, length: int, ranges: np.ndarray, overlap: int) -> np.ndarray:
    """Which windows of ``length`` words share at least ``overlap`` words with one of ``ranges``."""
    change = np.zeros(count + 1, dtype=np.int64)
    for begin, end in ranges.reshape(-1, 2):
        np.add.at(change, [min(count, max(0, begin + overlap - length)), min(count, end - overlap + 1)], [1, -1])
    return np.cumsum(change[:-1]) > 0


def _windows_elsewhere(texts: DataFrame, length: int, step: int, exact: bool, buckets: int, overlap: int = 0) -> DataFrame:
    """``(key, ranges)``: the words of each text covered by windows that also occur elsewhere.

    ``texts`` has ``key``, ``text`` as binary, and with ``overlap`` also the
    ``ranges`` near which windows are compared. Only windows at every ``step``-th
    word can be found, while all look for them. Without ``exact`` hashes are
    shortened, and a few windows may be reported that have no equal.
    """
    kind = np.dtype("<u8" if exact else "<u4")

    def pack(number: int, keys: list[int], words: list[np.ndarray], near: list[np.ndarray | None]) -> pa.RecordBatch:
        starts = np.concatenate(([0], np.cumsum([len(x) for x in words])))
        hashes, places = [], []
        for begin, own, ranges in zip(starts, words, near):
            found = window_hashes(own, length)
            at = np.arange(len(found), dtype=np.uint32)
            at[at % step == 0] |= _FLAG
            if ranges is not None:
                kept = _near(len(found), length, ranges, overlap)
                found, at = found[kept], at[kept]
            hashes.append(found)
            places.append(at + np.uint32(begin))
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(hashes)))
        here = np.sort(places[np.repeat(counts > 1, counts)] & ~_FLAG)  # found within the slice
        flags = np.bitwise_or.reduceat(places, first) & _FLAG if len(first) else places
        hashes, places = hashes[first], places[first] & ~_FLAG | flags
        bucket = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
        order = np.lexsort((places & ~_FLAG, bucket))
        hashes, places, bucket = hashes[order], places[order], bucket[order]
        if not exact:
            hashes = hashes >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        rows = [
            (k, number, hashes[a:b].astype(kind).tobytes(), _planes(places[a:b]), None, None) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
        ]
        rows.append((-1 - number, number, b"", _planes(here), np.array(keys, "<i8").tobytes(), starts[:-1].astype("<u4").tobytes()))
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["bucket", "slice", "hashes", "places", "keys", "starts"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, words, near, total = [], [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                own = word_hashes(batch.column(1)[row].as_py())
                if len(own) < length:
                    continue
                keys.append(batch.column(0)[row].as_py())
                words.append(own)
                near.append(np.array(batch.column(2)[row].as_py()) if overlap else None)
                total += len(own)
                if total >= SLICE_WORDS:
                    yield pack(number, keys, words, near)
                    keys, words, near, total, number = [], [], [], 0, number + 1
        if keys:
            yield pack(number, keys, words, near)

    def probe(table: pa.Table) -> pa.Table:
        """Of the windows of one bucket, those that another slice has as a reference block."""
        if table.column("bucket")[0].as_py() < 0:
            return table.drop_columns("hashes")
        hashes = np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column("hashes")])
        places = [_unplaned(x.as_py()) for x in table.column("places")]
        flags = np.concatenate(places) & _FLAG != 0
        order = np.argsort(hashes)
        group = np.zeros(len(hashes), dtype=np.int64)
        group[order] = np.cumsum(np.append(False, hashes[order][1:] != hashes[order][:-1]))
        hit = np.bincount(group, flags)[group] > flags
        cuts = np.cumsum([len(x) for x in places])[:-1]
        found = [_planes(x[y] & ~_FLAG) for x, y in zip(places, np.split(hit, cuts))]
        at = table.column_names.index("places")
        return table.set_column(at, "places", pa.array(found, pa.binary())).drop_columns("hashes")

    def gather(table: pa.Table) -> pa.Table:
        """The hits of one slice, by text."""
        own = next(k for k, x in enumerate(table.column("keys")) if x.is_valid)
        keys = np.frombuffer(table.column("keys")[own].as_py(), "<i8")
        starts = np.frombuffer(table.column("starts")[own].as_py(), "<u4").astype(np.int64)
        places = np.unique(np.concatenate([_unplaned(x.as_py()) for x in table.column("places")])).astype(np.int64)
        text = np.searchsorted(starts, places, "right") - 1
        cuts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else []
        found = [(int(keys[text[a]]), _ranges(places[a:b] - starts[text[a]], length)) for a, b in zip(cuts, [*cuts[1:], len(text)])]
        return pa.table({"key": pa.array([x for x, _ in found], pa.int64()), "ranges": pa.array([x for _, x in found], pa.list_(pa.int32()))})

    answers = "bucket long, slice long, places binary, keys binary, starts binary"
    found = texts.mapInArrow(packed, _PACKED).groupBy("bucket").applyInArrow(probe, answers)
    return found.groupBy("slice").applyInArrow(gather, "key long, ranges array<int>").dropDuplicates(["key"])


def repeated_ranges(docs: DataFrame, text: str = "text", length: int = REPEAT_WORDS, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """``(key, ranges)`` for each text with repeats: ``key`` is its ``xxhash64``, ``ranges`` the repeated words as begin, end, begin, end, ...

    A repeat is a run of at least ``length`` words that also starts elsewhere in
    ``docs``, in the same text or another. Null and shorter texts have none.
    """
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("text")).filter(F.col("text").isNotNull())
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 + chars // bucket_chars
    block = (length + 1) // 2
    anchors = _windows_elsewhere(texts, block, block, exact=False, buckets=buckets)
    near = join_checked(texts, anchors, "key", "inner").select("key", "text", "ranges")
    return _windows_elsewhere(near, length, 1, exact=True, buckets=buckets, overlap=block)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = REPEAT_WORDS, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """``docs`` with the struct ``without_repeats``: ``text`` (kept words, one space between), ``n_words`` and ``n_removed``.

    All occurrences of a repeat go, judged on the texts as they are. A null text
    becomes an empty one without words. Repeated rows are repeats of each other.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for value, repeated in zip(texts, ranges):
            words = (value or b"").split()
            kept = words
            if repeated is not None:
                kept, at = [], 0
                for begin, end in np.asarray(repeated).reshape(-1, 2):
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
            rows.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    found = repeated_ranges(docs, text, length, bucket_chars).select(F.col("key").alias("__key"), F.col("ranges").alias("__ranges"))
    joined = join_checked(docs, found, F.xxhash64(docs[text]) == F.col("__key"), "left")
    return joined.select(*[docs[c] for c in docs.columns], cut(docs[text].cast("binary"), F.col("__ranges")).alias("without_repeats"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to passages found elsewhere, and a digest of the others."""
    docs = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    kept = F.col("without_repeats")
    return docs.select("doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"), F.sha2(kept["text"], 256).alias("kept_sha256"))
