"""Toxicity scores that see through disguised words.

Writers hide words with look-alike characters (``1d10t``), repeated letters or
spaces inside words. A noisy-channel decoder turns each such token, and each run of
short tokens, into a lattice of the letters and word boundaries it may stand for,
and picks the most likely path under a character language model counted over the
corpus. The text is then scored by a logistic model on its words, as written and as
restored, and their beginnings.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.labelled import SAMPLE_DOCS, labelled_sample
from blotter.llm.language import BOUNDARY, letter_codes
from blotter.llm.quality import fit_ordinal
from blotter.session import table_path

# Letters that a look-alike character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i", "(": "c",
}
# Word beginnings of these lengths are features beside whole words, for inflected and compound words.
PREFIXES = (3, 4, 5, 6)
MAX_FEATURES = 2000
# A feature needs so many toxic documents and so strong a log-likelihood ratio to be used.
MIN_DOCS = 3
MIN_RATIO = 12.0

# What it costs to take a written space or mark for an inserted one, as a log-probability.
JOIN_COST = 3.0

_SYMBOLS = "".join(map(re.escape, LOOKALIKES))
_DISGUISED = re.compile(rf"(?=.*[^\W\d_])(?:\S+\s|.*[^\W\d_][{_SYMBOLS}]|.*[{_SYMBOLS}][^\W\d_]|.*([^\W\d_])\1\1|\w(?:[.*_-]\w){{2,}}$)", re.S)
# Tokens of up to three characters in a row: the pieces of a word with spaces in it are among them.
_SHORT = re.compile(r"(?<!\S)\S{1,3}(?:\s+\S{1,3})+(?!\S)")
_REPEATED = re.compile(r"(.)\1\1")
_RUN = re.compile(r"(.)\1*", re.S)
_EDGES = re.compile(r"^[^\w@$|+€£¡(]+|(?<![^\w@$|+])[^\w@$|+]+$")
# Tells the hash of a word's beginning from that of a whole word.
_BEGINNING = 0x5BD1E995
_PARTS = re.compile(r"([\s.*_-]+)|[^\s.*_-]+")

# The model tells 31 letters and the word boundary 0 apart: a to z, and others by their code.
_BITS = 5
_CONTEXT = (1 << 3 * _BITS) - 1
_FOLDED = np.array([0 if x == BOUNDARY else x - 98 if 99 <= x <= 124 else 27 + x % 5 for x in range(1024)], dtype=np.int64)
# How much the statistics of a shorter context count beside those of a longer one.
_SHORTER = 3.0


def _grams(text: str) -> np.ndarray:
    """Each letter or boundary of ``text`` with up to three letters before it in its word."""
    codes = np.concatenate(([0, 0], _FOLDED[letter_codes(text)]))
    grams, inside = codes[3:].copy(), True
    for k in range(1, 4):
        before = codes[3 - k : len(codes) - k]
        inside = inside & (before != 0)
        grams |= np.where(inside, before, 0) << k * _BITS
    return grams


class LetterModel:
    """Log-probability of each letter or boundary after three letters, and how parts of words were read before."""

    def __init__(self, chances: array):
        self.chances = chances
        self.known: dict[tuple[int, str], list[tuple[int, float, str]]] = {}

    def __reduce__(self):
        return LetterModel, (self.chances,)

    def read(self, context: int, part: str) -> list[tuple[int, float, str]]:
        """The best reading of ``part`` after ``context`` for each context it may end in, with its score."""
        found = self.known.get((context, part))
        if found is None:
            found = self._search(context, part)
            if len(part) <= 3:
                if len(self.known) > 100_000:
                    self.known.clear()
                self.known[context, part] = found
        return found

    def _search(self, context: int, part: str) -> list[tuple[int, float, str]]:
        chances = self.chances
        # For the last letters of each path, its score and its letters, the last ones first.
        paths: dict[int, tuple[float, tuple]] = {context: (0.0, ())}
        for run in _RUN.finditer(part):
            options = readings(run[0][:3])
            if not options:
                continue
            reached: dict[int, tuple[float, tuple]] = {}
            for at_first, (score, letters) in paths.items():
                for option, codes in options:
                    at, total = at_first, score
                    for code in codes:
                        total += chances[at << _BITS | code]
                        at = (at << _BITS | code) & _CONTEXT
                    if at not in reached or total > reached[at][0]:
                        reached[at] = total, (option, letters)
            paths = reached
        return [(at, score, _joined(letters)) for at, (score, letters) in paths.items()]


def letter_model(docs: DataFrame, text: str = "text") -> LetterModel:
    """How likely letters follow each other, counted over all texts of ``docs``.

    Every task adds up its own counts. The model has a fixed size for any corpus.
    """
    size = 1 << 4 * _BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            waiting, letters = [], 0
            for value in batch.column(0):
                waiting.append(_grams(value.as_py()))
                letters += len(waiting[-1])
                if letters > 4_000_000:
                    totals += np.bincount(np.concatenate(waiting), minlength=size)
                    waiting, letters = [], 0
            if waiting:
                totals += np.bincount(np.concatenate(waiting), minlength=size)
        grams = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(totals[grams])], ["gram", "n"])

    counts = docs.select(text).dropna().mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(size)
    seen[counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    seen = seen.reshape([1 << _BITS] * 4)
    chance = np.full(1 << _BITS, 1 / (1 << _BITS))
    for shorter in ((0, 1, 2), (0, 1), (0,), ()):
        known = seen.sum(axis=shorter)
        chance = (known + _SHORTER * chance) / (known.sum(axis=-1, keepdims=True) + _SHORTER)
    return LetterModel(array("f", np.log(chance).astype(np.float32).tobytes()))


@lru_cache(10_000)
def readings(run: str) -> list[tuple[str, list[int]]]:
    """What equal characters in a row may stand for, each with its letter codes; more than two may be one or two."""
    letters = LOOKALIKES.get(run[0], run[0] if run[0].isalpha() else "")
    sizes = (1, 2) if len(run) > 2 else (len(run),)
    return [(x * n, [int(_FOLDED[ord(x) % 1022 + 2])] * n) for x in letters for n in sizes]


def _joined(parts: tuple) -> str:
    found = []
    while parts:
        part, parts = parts
        found.append(part)
    return "".join(reversed(found))


def decode(text: str, model: LetterModel) -> str:
    """The most likely words behind ``text``: a Viterbi search over its lattice.

    Characters may stand for several letters, and a space or mark between them for a
    word boundary or for nothing.
    """
    paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for part in _PARTS.finditer(text.lower()):
        reached: dict[int, tuple[float, tuple]] = {}
        for context, (score, words) in paths.items():
            if not part[1]:
                steps = model.read(context, part[0])
            elif context:
                steps = [(context, -JOIN_COST, ""), (0, model.chances[context << _BITS], " ")]
            else:
                steps = [(0, 0.0, " ")]
            for at, cost, word in steps:
                if at not in reached or score + cost > reached[at][0]:
                    reached[at] = score + cost, (word, words)
        paths = reached
    ends = [(score + (model.chances[at << _BITS] if at else 0), words) for at, (score, words) in paths.items()]
    return " ".join(_joined(max(ends, key=lambda x: x[0])[1]).split())


def restore(text: str, model: LetterModel) -> str:
    """A token, or a run of short ones, in lower case without marks around it, decoded if it may be disguised."""
    bare = text if text.isalpha() else _EDGES.sub("", text)
    # Of a token of letters alone, only repeated ones may hide something.
    disguised = _REPEATED.search(bare) if bare.isalpha() else _DISGUISED.match(bare)
    return decode(bare, model) if disguised else bare.lower()


def word_features(word: str) -> frozenset[int]:
    """Hashes of a word and of its beginnings."""
    if not word:
        return frozenset()
    data = word.encode("utf-32-le", "surrogatepass")
    found = [zlib.crc32(data)]
    start, read = 0, 0
    for size in PREFIXES:
        if len(word) < size:
            break
        start, read = zlib.crc32(data[read : 4 * size], start), 4 * size
        found.append(start ^ _BEGINNING)
    return frozenset(found)


class TextFeatures(dict):
    """Features of each token, and of each run of short tokens, seen so far; with ``wanted``, only those."""

    def __init__(self, model: LetterModel, wanted: frozenset[int] | None = None):
        self.model, self.wanted = model, wanted

    def __missing__(self, text: str) -> frozenset[int]:
        words = restore(text, self.model).split()
        found = word_features(words[0]) if len(words) == 1 else frozenset().union(*map(word_features, words))
        found = found if self.wanted is None else found & self.wanted
        if len(text) <= 60:
            if len(self) > 300_000:
                self.clear()
            self[text] = found
        return found

    def of(self, text: str) -> set[int]:
        """Features of the words of ``text``, as written and as restored, each once."""
        return set().union(*map(self.__getitem__, {*text.split(), *_SHORT.findall(text)}))


class ToxicityModel:
    """A letter model for decoding and a weight for each feature that tells toxic texts."""

    def __init__(self, letters: LetterModel, features: np.ndarray, weights: np.ndarray, bias: float):
        self.letters, self.bias = letters, bias
        self.weights = dict(zip(features.tolist(), weights.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, letters: LetterModel, label: str = "toxic", size: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on up to ``size`` labelled documents. Unless they hold both toxic and other ones, every text gets about the share of toxic ones among them."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(letters)
        for batch in batches:
            found = [np.fromiter(features.of(x.as_py()), dtype=np.uint32).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["label", "features"])

    rows = labelled_sample(docs, labels, label, size).mapInArrow(featured, "label double, features binary").toArrow()
    toxic = rows.column("label").to_numpy() > 0
    found = [np.frombuffer(x.as_py(), np.uint32) for x in rows.column("features")]
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return ToxicityModel(letters, np.zeros(0, np.uint32), np.zeros(0), float(np.log(share / (1 - share))))
    chosen = telling_features(found, toxic)
    dense = np.zeros((len(found), len(chosen)), dtype=np.float32)
    for k, own in enumerate(found):
        dense[k] = np.isin(chosen, own)
    model = fit_ordinal(dense, toxic.astype(float), penalty=1e-4)
    return ToxicityModel(letters, chosen, model.weights, -float(model.thresholds[0]))


def telling_features(found: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features much more frequent in toxic texts, by log-likelihood ratio."""
    inside, a = np.unique(np.concatenate([x for x, y in zip(found, toxic) if y]), return_counts=True)
    inside, a = inside[a >= MIN_DOCS], a[a >= MIN_DOCS].astype(float)
    b = np.zeros(len(inside))
    for own, marked in zip(found, toxic):
        if not marked:
            b += np.isin(inside, own)
    yes, no = toxic.sum(), (~toxic).sum()
    expected = (a + b) * yes / (yes + no)
    ratio = 2 * (a * np.log(a / expected) + b * np.log(np.maximum(b, 1e-9) / (a + b - expected)))
    ratio[a <= expected] = 0
    best = np.argsort(-ratio, kind="stable")[:MAX_FEATURES]
    return np.sort(inside[best[ratio[best] >= MIN_RATIO]])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; a null text is scored like an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(model.letters, frozenset(model.weights))
        for texts in batches:
            totals = [model.bias + sum(map(model.weights.__getitem__, features.of(x or ""))) for x in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -500, 500))))

    return scored(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, chosen by a checksum of the id, whose labels were not used.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out), letter_model(docs))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
