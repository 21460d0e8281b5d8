"""Packing of tokenized documents into sequences of fixed length, wasting as little as possible.

Documents are tokenized where they lie; only piece lengths and checksums move on.
Groups of pieces are then packed independently: best fit first, then a local search
that exchanges or moves pieces between underfull sequences. Each exchange makes a
fuller sequence fuller still, so the sum of squared fills rises until the emptiest
sequences have nothing left.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import table_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Pieces packed together. Each group leaves at most about one sequence partly empty.
GROUP_PIECES = 50_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Pieces of text whose ids a worker remembers, about 40 MB.
_REMEMBERED = 200_000

# What a byte-level tokenizer encodes one by one: a word, number or run of marks with the space before it, or white space.
_PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 256)} - {173}
    others = [x for x in range(256) if x not in visible]
    return {x: 256 + k for k, x in enumerate(others)}


class _PieceIds(dict):
    """Token ids, as little-endian 32-bit bytes, of each piece seen lately.

    When it grows large, pieces that weren't needed since the last time are forgotten.
    """

    def __init__(self, model):
        self.model, self.characters = model, _byte_characters()
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            # Of visible ASCII text only the spaces have other characters.
            plain = piece.isascii() and piece.isprintable()
            letters = piece.replace(" ", self._space) if plain else piece.encode().decode("latin-1").translate(self.characters)
            found = [x.id for x in self.model.tokenize(letters)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= _REMEMBERED // 2:
            self.earlier = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    _space = chr(_byte_characters()[32])


class TextTokenizer:
    """A byte-level BPE tokenizer that encodes a piece of text once while it is remembered.

    The ids are those of the tokenizer itself. It also takes texts that hold one of its
    special tokens, such as an end-of-text mark, and texts of another kind of vocabulary.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        self.by_piece = plain and not parts.get("normalizer")
        self.special = [x["content"] for x in parts.get("added_tokens", [])]
        self.pieces = _PieceIds(self.tokenizer.model)

    def ids(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit bytes."""
        if not self.by_piece or any(x in text for x in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, _PRE_TOKENS.findall(text)))


@cache
def _tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer per worker process, so that what it has seen serves later tasks."""
    return TextTokenizer(definition)


def cut(ids: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, crc32)`` of the pieces of ``ids``: all of ``size`` tokens but the first, which takes what is left."""
    count = len(ids) // 4
    start, end = 0, (count - 1) % size + 1
    while start < count:
        yield start, end - start, zlib.crc32(ids[4 * start : 4 * end])
        start, end = end, end + size


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces of every row's ``text`` (null: empty) with ``end_token`` after its last token.

    ``definition`` is the content of a tokenizer file, so executors need no such file.
    """
    last = np.array([end_token], dtype="<u4").tobytes()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            rows = [
                (doc_id, piece, *found)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for piece, found in enumerate(cut(tokenizer.ids(text.as_py() or "") + last, size))
            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenized, _PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions of ``lengths`` by bin: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some bin has room r
    for at in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        length = lengths[at]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = size, len(bins)
            bins.append([])
        bins[k].append(at)
        by_room[room - length].append(k)
        rooms |= 1 << room - length
    return bins


def _best_exchange(source: list[int], target: list[int], lengths: list[int], room: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """What to give from ``source`` for what of ``target`` to fill ``target`` most: a move, or one or two pieces for one or two."""
    give = [(x,) for x in source] + list(combinations(source, 2))
    take = [()] + [(x,) for x in target] + list(combinations(target, 2))
    weigh = lambda pieces: sum(lengths[x] for x in pieces)
    gains = [(weigh(a) - weigh(b), a, b) for a in give for b in take if len(a) + len(b) < 4]
    fitting = [x for x in gains if 0 < x[0] <= room]
    return max(fitting)[1:] if fitting else None


def empty_bins(bins: list[list[int]], lengths: list[int], size: int, neighbours: int = 50) -> list[list[int]]:
    """``bins`` after local search: emptier bins give to fuller ones, until some are empty.

    Underfull bins are taken by fill, ``neighbours`` at a time: the emptiest first, and
    the next ones where these are stuck, until all have been tried. Only exchanges into a
    fuller bin are made, which raise the sum of squared fills, so the search ends:
    when no exchange is left, or when no packing could use fewer bins.
    """
    least = -(-sum(lengths) // size)
    fill = [sum(lengths[x] for x in found) for found in bins]
    count, moved = len(bins), True
    while moved and count > least:
        moved = False
        order = sorted((k for k in range(len(bins)) if 0 < fill[k] < size), key=lambda k: fill[k])
        for first in range(0, len(order), neighbours):
            near = order[first : first + neighbours]
            for place, source in enumerate(near):
                for target in near[place + 1 :]:
                    while 0 < fill[source] <= fill[target] < size:
                        found = _best_exchange(bins[source], bins[target], lengths, size - fill[target])
                        if not found:
                            break
                        given, taken = found
                        gain = sum(lengths[x] for x in given) - sum(lengths[x] for x in taken)
                        bins[source] = [x for x in bins[source] if x not in given] + list(taken)
                        bins[target] = [x for x in bins[target] if x not in taken] + list(given)
                        fill[source], fill[target], moved = fill[source] - gain, fill[target] + gain, True
                count -= not bins[source]
            if moved:
                break
    return [found for found in bins if found]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Every piece gets a place, offsets of a sequence have no gaps, and no sequence
    exceeds ``size``. Pieces are dealt into groups of about ``group`` by a hash,
    so the number of long documents or equal lengths doesn't matter.
    """
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [x for x in batches if x.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        # The same order however rows arrived, so a repeated task packs them alike.
        table = table.sort_by([("group", "ascending"), ("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(empty_bins(best_fit(lengths, size), lengths, size)):
            at = 0
            for x in members:
                sequence[x], offset[x] = number, at
                at += lengths[x]
        sequence += table.column("group")[0].as_py() << 32
        yield from table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    dealt = pieces.repartition(groups, "doc_id", "piece").withColumn("group", F.spark_partition_id().cast("long"))
    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All ``docs`` in sequences of at most ``size`` tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to ``$TOKENIZER_DIR``.
    Null and empty texts are one end token. Rows that repeat an id are packed each.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return pack_pieces(token_pieces(docs, definition, size), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
