"""Spelling variants of words: which words differ by one letter from a much more frequent one.

The vocabulary is an acceptor, a graph whose paths spell the words, with equal endings
kept once. Composed with a transducer that makes one edit, and with the acceptor again,
it accepts exactly the pairs of words that are one edit apart. Only states from which
such a pair can still be completed are followed, so no pair is tried in vain.

Two words with an edit near their end begin alike, and with one near their start end
alike. So the machine is cut by its first states: one task for each beginning, and one
for each ending, where words are read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
# Words of one beginning or ending that one task takes; more are split into parts that meet in pairs.
PART_WORDS = 50_000
_HELD_WORDS = 200_000

# Letters of Latin-1, which have no upper-case ASCII ones once these are lowered.
_RUN = re.compile("[a-zÀ-ÿ]+")


def letter_runs(text: str) -> list[str]:
    """Maximal runs of basic and Latin-1 letters, with A to Z in lower case."""
    return _RUN.findall(text.encode().lower().decode())


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` letters occurs in the whole ``text`` column.

    Words that occur less than ``min_count`` times overall are left out. Null texts
    have no words; rows that repeat count each time. Counts are added up within
    tasks before they are shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > _HELD_WORDS:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        long = [x for x in counts.items() if len(x[0]) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    words = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic acceptor of some distinct words.

    ``arcs[state]`` leads from letters to states and ``final[state]`` tells whether a
    word may end there. States come after all states they lead to; the last one is the first
    of every path.
    """

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [])]
        before = ""

        def settle(length: int) -> None:
            while len(path) > length + 1:
                arcs, ends = path.pop()
                path[-1][0][before[len(path) - 1]] = self._state(known, arcs, bool(ends))

        for word in sorted(words):
            shared = 0
            while shared < len(before) and shared < len(word) and word[shared] == before[shared]:
                shared += 1
            settle(shared)
            path += [({}, []) for _ in word[shared:]]
            path[-1][1].append(True)
            before = word
        settle(0)
        self._state({}, path[0][0], bool(path[0][1]))

    def _state(self, known: dict[tuple, int], arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in known:
            known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return known[key]


class OneEdit:
    """The composition of an acceptor, a transducer that makes one edit, and the acceptor again."""

    def __init__(self, acceptor: Acceptor):
        self.arcs, self.final = acceptor.arcs, acceptor.final
        # Of two states: whether both may end, and the letters by which both can go on to an end.
        self._after: dict[tuple[int, int], tuple[bool, list[tuple[str, tuple[int, int]]]]] = {}
        self.edits = [list(self._edits(state)) for state in range(len(self.arcs))]
        self.leads = []
        for state, arcs in enumerate(self.arcs):
            self.leads.append(bool(self.edits[state]) or any(self.leads[to] for to in arcs.values()))

    def _common(self, pair: tuple[int, int]) -> tuple[bool, list[tuple[str, tuple[int, int]]]]:
        """How both states of ``pair`` go on alike, once the edit is made."""
        open_pairs = [pair]
        while open_pairs:
            a, b = top = open_pairs[-1]
            if top in self._after:
                open_pairs.pop()
                continue
            ours, theirs = self.arcs[a], self.arcs[b]
            if len(ours) > len(theirs):
                ours, theirs = theirs, ours
            ways = [(x, (min(to, theirs[x]), max(to, theirs[x]))) for x, to in ours.items() if x in theirs]
            if unknown := [to for _, to in ways if to not in self._after]:
                open_pairs += unknown
                continue
            self._after[top] = self.final[a] and self.final[b], [(x, to) for x, to in ways if any(self._after[to])]
            open_pairs.pop()
        return self._after[pair]

    def _edits(self, state: int) -> Iterator[tuple[str, str, tuple[int, int]]]:
        """Letters ``(a, b)`` that one word and the other read next, where both can then end alike; ``b`` may be none."""
        arcs = sorted(self.arcs[state].items())
        for at, (a, to) in enumerate(arcs):
            for b, other in arcs[at + 1 :]:
                pair = min(to, other), max(to, other)
                if any(self._common(pair)):
                    yield a, b, pair
            pair = min(to, state), max(to, state)
            ends, ways = self._common(pair)
            # Of several equal letters in a row the last one counts as lost.
            if ends or any(x != a for x, _ in ways):
                yield a, "", pair

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Every two words that are one edit apart, once."""
        open_states = [("", len(self.arcs) - 1)]
        while open_states:
            start, state = open_states.pop()
            for a, b, pair in self.edits[state]:
                for end in self._endings(pair, "" if b else a):
                    yield start + a + end, start + b + end
            open_states += [(start + x, to) for x, to in self.arcs[state].items() if self.leads[to]]

    def _endings(self, pair: tuple[int, int], not_first: str) -> Iterator[str]:
        open_pairs = [("", pair)]
        while open_pairs:
            end, pair = open_pairs.pop()
            ends, ways = self._after[pair]
            if ends:
                yield end
            open_pairs += [(end + x, to) for x, to in ways if end or x != not_first]


def _near_words(words: DataFrame, shared: int, part_words: int) -> DataFrame:
    """``(word, n_near, form)`` for words with near ones; ``form`` holds the negative count and the text of the most frequent."""
    ends = [
        words.select("word", "n", F.lit(False).alias("backwards"), F.left("word", F.lit(shared)).alias("edge")),
        words.select("word", "n", F.lit(True).alias("backwards"), F.right("word", F.lit(shared)).alias("edge")),
    ]
    dealt = ends[0].unionByName(ends[1])
    large = dealt.groupBy("backwards", "edge").count().where(F.col("count") > part_words)
    large = large.select("backwards", "edge", F.ceil(F.col("count") / part_words).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.join(large, ["backwards", "edge"], "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compose(table: pa.Table) -> pa.Table:
        backwards, across = table.column("backwards")[0].as_py(), table.column("low")[0] != table.column("high")[0]
        counts = dict(zip(table.column("word").to_pylist(), table.column("n").to_pylist()))
        part = dict(zip(counts, table.column("part").to_pylist())) if across else None
        near, best = Counter(), {}
        for pair in OneEdit(Acceptor(x[::-1] for x in counts) if backwards else Acceptor(counts)).pairs():
            a, b = (x[::-1] for x in pair) if backwards else pair
            # Words that begin alike meet there; parts of a large group meet themselves once.
            if backwards and a[:shared] == b[:shared] or across and part[a] == part[b]:
                continue
            for word, other in ((a, b), (b, a)):
                near[word] += 1
                best[word] = min(best.get(word, (0, "")), (-counts[other], other))
        return pa.table({
            "word": pa.array(near.keys(), pa.string()), "near": pa.array(near.values(), pa.int64()),
            "order": pa.array([best[x][0] for x in near], pa.int64()), "form": pa.array([best[x][1] for x in near], pa.string()),
        })

    groups = dealt.select("backwards", "edge", "low", "high", "part", "word", "n").groupBy("backwards", "edge", "low", "high")
    found = groups.applyInArrow(compose, "word string, near long, order long, form string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("order", "form")).alias("form"))


def _roots(links: DataFrame) -> DataFrame:
    """``(word, root)`` from ``links(word, form)``: the last of the forms that follow one another.

    Each round doubles how far a link reaches. Forms are several times as frequent as
    their variants, so few rounds are needed however large the vocabulary is.
    """
    reached = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_ratio: int = MIN_RATIO, part_words: int = PART_WORDS) -> DataFrame:
    """Form and root of every word of ``words(word, n)``, each of which has at least ``min_length`` letters and stands once.

    Two words are near if one letter was inserted, deleted or replaced. ``form`` is the
    near word with the largest ``n`` (``form_n``; ties: the first in code-point order)
    if it is at least ``min_ratio`` times as frequent, else null. ``root`` follows the
    forms to the last one. ``n_near`` counts near words.
    """
    words = words.select("word", "n").checkpoint()
    near = _near_words(words, min_length // 2, part_words)
    frequent = -F.col("form.order") >= min_ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("form.form")).alias("form"), F.when(frequent, -F.col("form.order")).alias("form_n"),
    ).checkpoint()
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
