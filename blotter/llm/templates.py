"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a name or a unit turns into a placeholder of its
type, and other words into their lower-case letters. A document holds a question
when they share a long enough run of template words and equal values in the question
are equal in the document. Questions too short for that are found by their whole
template if they hold a number and enough plain words, and word for word in any case.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import table_path

# Template words looked up at once.
WINDOW = 8
# Words in a row that a document must share with a question, or the whole question if it is shorter.
MIN_RUN = 13
# Plain words that a short question needs to be found by its whole template; they must also be half of it.
MIN_PLAIN = 3
# Question words searched for in one pass over a text; more are split into several passes.
PASS_WORDS = 1_000_000

# Measures and currencies whose exchange leaves the question the same.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons ml l liter liters litre litres"
    " gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros"
    " percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres".split()
)
NUMBER, UNIT, NAME = 1, 2, 3

_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_TITLE, _STOP = np.uint64(1 << 62), np.uint64(1 << 63)
_CODE = np.uint64((1 << 62) - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordCodes(dict):
    """Code of each word seen so far: its placeholder or hash, and whether it is capitalised or ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        plain = _EDGES.sub("", word)
        lower = plain.lower()
        if not plain:
            code = 0
        elif _NUMBER.fullmatch(plain):
            code = NUMBER
        elif lower in UNITS:
            code = UNIT
        else:
            data = lower.encode("utf-8", "surrogatepass")
            code = zlib.crc32(data) << 29 | zlib.crc32(data[::-1], 77) >> 3 | 4
            if len(plain) > 1 and plain[0].isupper() and plain[1:].islower():
                code |= 1 << 62
        if word[-1] in ".!?:":
            code |= 1 << 63
        self[word] = code
        return code


_CODES = _WordCodes()


class _ExactCodes(dict):
    """Hash of each word seen so far, without case and the marks around it; 0 if nothing else is left."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        data = _EDGES.sub("", word).lower().encode("utf-8", "surrogatepass")
        self[word] = code = (zlib.crc32(data) << 32 | zlib.crc32(data[::-1], 77)) if data else 0
        return code


_EXACT = _ExactCodes()


def exact_codes(words: list[str]) -> np.ndarray:
    """Hashes of ``words`` without those that have no letters or digits."""
    codes = np.fromiter(map(_EXACT.__getitem__, words), dtype=np.uint64, count=len(words))
    return codes[codes != 0]


def template(text: str, starts: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Template codes of ``text``, the position of each in the list of its words, and that list.

    A capitalised word is a name. So is the first word of a sentence in any case, as it
    can't be told from one; without ``starts`` it is a plain word. Tokens without letters
    or digits are left out.
    """
    words = text.split()
    codes = np.fromiter(map(_CODES.__getitem__, words), dtype=np.uint64, count=len(words))
    first = np.ones(len(codes), dtype=bool)
    first[1:] = codes[:-1] & _STOP != 0
    named = np.where(first, starts & (codes & _CODE > NAME), codes & _TITLE != 0)
    codes = np.where(named, np.uint64(NAME), codes & _CODE)
    at = np.flatnonzero(codes)
    return codes[at], at, words


def window_hashes(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Hash of every run of ``size`` codes."""
    count = max(0, len(codes) - size + 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        hashes = (hashes ^ codes[k : k + count]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _consistent(theirs: list[str], ours: list[str]) -> bool:
    """Whether equal values of the question are equal in the document."""
    pairs = {(_EDGES.sub("", a).lower(), _EDGES.sub("", b).lower()) for a, b in zip(theirs, ours)}
    return len({a for a, _ in pairs}) == len(pairs)


class _WholeQuestions:
    """Questions that a text must hold from the first to the last word, looked up by their first words."""

    def __init__(self) -> None:
        self.known: dict[int, dict[int, list[tuple[int, np.ndarray, list[str]]]]] = defaultdict(lambda: defaultdict(list))

    def add(self, key: int, codes: np.ndarray, values: list[str]) -> None:
        """Add a question by its codes; ``values`` are its numbers, names and units."""
        size = min(len(codes), WINDOW)
        self.known[size][int(window_hashes(codes[:size], size)[0])].append((key, codes, values))

    def within(self, codes: np.ndarray, words: list[str]) -> set[int]:
        """Ids of the questions among ``codes``, which stand for ``words``."""
        found = set()
        for size, questions in self.known.items():
            hashes = window_hashes(codes, size)
            for place in np.flatnonzero(np.isin(hashes, np.fromiter(questions, dtype=np.uint64, count=len(questions)))):
                for key, question, values in questions[int(hashes[place])]:
                    if key not in found and np.array_equal(codes[place : place + len(question)], question):
                        if not values or _consistent(values, [words[place + k] for k in np.flatnonzero(question <= NAME)]):
                            found.add(key)
        return found


class _Questions:
    """Templates of some questions and the sorted hashes of their windows.

    Windows made mostly of values aren't looked up, as they fit too many texts.
    """

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [k for k, _ in rows]
        self.texts = [template(text) for _, text in rows]
        entries = [
            (int(value), item, at)
            for item, (codes, _, _) in enumerate(self.texts)
            for at, value in enumerate(window_hashes(codes))
            if (codes[at : at + WINDOW] <= NAME).sum() * 2 <= WINDOW
        ]
        entries.sort()
        self.hashes = np.array([x[0] for x in entries], dtype=np.uint64)
        self.places = np.array([x[1:] for x in entries], dtype=np.int64).reshape(-1, 2)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.hashes >> np.uint64(44)] = True
        # The first word's code depends on what stands before it, so a window that starts there isn't enough.
        covered = {item for _, item, at in entries if at and len(self.texts[item][0]) > MIN_RUN}
        self.exact, self.short = _WholeQuestions(), _WholeQuestions()
        for item, (key, text) in enumerate(rows):
            if item in covered:
                continue
            if len(codes := exact_codes(text.split())):
                self.exact.add(key, codes, [])
            codes, at, words = template(text, starts=False)
            values = np.flatnonzero(codes <= NAME)
            # With another name alone, a short question asks for something else.
            if (codes == NUMBER).any() and len(codes) - len(values) >= max(MIN_PLAIN, len(values)):
                self.short.add(key, codes, [words[at[x]] for x in values])

    def within(self, text: str) -> list[int]:
        """Ids of the questions that ``text`` holds, in order."""
        codes, at, words = template(text)
        hashes = window_hashes(codes)
        runs: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place in np.flatnonzero(self.known[hashes >> np.uint64(44)]):
            low, high = np.searchsorted(self.hashes, hashes[place], "left"), np.searchsorted(self.hashes, hashes[place], "right")
            for item, start in self.places[low:high]:
                runs[int(item), int(place - start)].append(int(start))
        found = {self.ids[item] for (item, shift), starts in runs.items() if self._holds(item, shift, starts, codes, at, words)}
        if self.exact.known:
            found |= self.exact.within(exact_codes(words), [])
        if self.short.known:
            codes, at, words = template(text, starts=False)
            found |= self.short.within(codes, [words[x] for x in at])
        return sorted(found)

    def _holds(self, item: int, shift: int, starts: list[int], codes: np.ndarray, at: np.ndarray, words: list[str]) -> bool:
        theirs, their_at, their_words = self.texts[item]
        needed = min(MIN_RUN, len(theirs))
        first = max(0, -shift)
        last = min(len(theirs), len(codes) - shift)
        breaks = first + np.flatnonzero(theirs[first:last] != codes[first + shift : last + shift])
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > WINDOW) + 1):
            # All equal words around the run, else those of its windows alone.
            after = np.searchsorted(breaks, run[0])
            widest = (breaks[after - 1] + 1 if after else first, breaks[after] if after < len(breaks) else last)
            for low, high in (widest, (run[0], run[-1] + WINDOW)):
                span = np.arange(low, high)
                slots = span[theirs[span] <= NAME]
                if len(span) >= needed and _consistent([their_words[their_at[x]] for x in slots], [words[at[x + shift]] for x in slots]):
                    return True
        return False


def _look_up(questions: _Questions, text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([questions.within(x) if x else [] for x in texts], dtype=object)

    return held(text)


def benchmark_items(text: Column, benchmark: DataFrame, key: str = "item_id", question: str = "text", pass_words: int = PASS_WORDS) -> Column:
    """Ids of the questions of ``benchmark`` that each text holds, as a sorted array.

    Null ids and questions are left out. Null texts hold nothing. A question of few
    words is held by every text with these words in a row, however common they are, also
    with other numbers if enough plain words are among them. The questions
    are sent to the executors in blocks of about ``pass_words`` words, each of
    which is looked up in every text.
    """
    rows = benchmark.select(F.col(key).cast("long").alias("key"), F.col(question).alias("question")).dropna().distinct()
    total = rows.agg(F.sum(F.size(F.split("question", r"\s+")))).first()[0] or 0
    blocks = -(-total // pass_words)
    found = F.array().cast("array<long>")
    for block in range(blocks):
        questions = _Questions([tuple(x) for x in rows.filter(F.pmod(F.xxhash64("key", "question"), F.lit(blocks)) == block).orderBy("key", "question").collect()])
        found = F.array_union(found, _look_up(questions, text))
    return F.array_sort(found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark questions each document holds."""
    found = benchmark_items(F.col("text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", found.alias("item_ids"))
    return docs.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")
