"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams (one to three letters,
with word boundaries) in rank order. A text gets the language whose profile
ranks the text's own most frequent n-grams most alike: each n-gram adds the
distance between its two ranks, or the profile length when it is absent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import table_path

UNDETERMINED = "und"
PROFILE_GRAMS = 400

# A letter takes ten bits of an n-gram's code and a word boundary is the letter 1.
# Letters 1022 code points apart share a code, which blurs no two letters of one alphabet.
LETTER_BITS = 10
BOUNDARY = 1


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_codes(text: str) -> np.ndarray:
    """Codes of the lower-case letters of ``text``, with one boundary around each word."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[points]
    codes = np.where(letter, points % 1022 + 2, BOUNDARY).astype(np.uint32)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.concatenate(([BOUNDARY], codes[kept], [BOUNDARY])).astype(np.uint32)


def gram_codes(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters within words, repeats included."""
    codes = letter_codes(text)
    pairs = codes[:-1] << LETTER_BITS | codes[1:]
    triples = pairs[:-1] << LETTER_BITS | codes[2:]
    inner = codes[1:-1] != BOUNDARY
    return np.concatenate((codes[codes != BOUNDARY], pairs[(codes[:-1] != BOUNDARY) | (codes[1:] != BOUNDARY)], triples[inner]))


def ranked_grams(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of ``text``, most frequent first, ties by code."""
    grams, counts = np.unique(gram_codes(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """The n-grams of each language in rank order, counted over all labelled texts of ``docs``.

    Rows without a text or a language are left out. Each task adds up its own
    counts, so the shuffle carries one row per language, n-gram and task. What
    returns is bounded by ``size`` for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(language: str, codes: list[np.ndarray]) -> None:
            grams, counts = np.unique(np.concatenate(codes), return_counts=True)
            if language in totals:
                before = totals[language]
                grams, place = np.unique(np.concatenate((before[0], grams)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((before[1], counts))).astype(np.int64)
            totals[language] = grams, counts

        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            sizes: dict[str, int] = {}
            for value, language in zip(batch.column(0), batch.column(1).to_pylist()):
                codes = gram_codes(value.as_py())
                waiting.setdefault(language, []).append(codes)
                sizes[language] = sizes.get(language, 0) + len(codes)
                if sizes[language] > 4_000_000:
                    add(language, waiting.pop(language))
                    sizes[language] = 0
            for language, codes in waiting.items():
                add(language, codes)
        for language, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"]
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def detect_language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    A text that is null or holds no letter, or an empty set of profiles, gives
    ``und`` and 0. Of languages at the same distance the first in order wins.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], dtype=np.int64) for x in names])) if names else np.array([], dtype=np.int64)
    longest = max(map(len, profiles.values()), default=1)
    ranks = np.full((len(names), len(known) + 1), -1, dtype=np.int64)
    for k, name in enumerate(names):
        ranks[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def detect(value: str | None) -> tuple[str, float]:
        grams = ranked_grams(value, longest) if value and names else []
        if not len(grams):
            return UNDETERMINED, 0.0
        place = np.searchsorted(known, grams)
        place[(place == len(known)) | (known[np.minimum(place, len(known) - 1)] != grams)] = len(known)
        theirs = ranks[:, place]
        distance = np.where(theirs < 0, longest, np.minimum(np.abs(theirs - np.arange(len(grams))), longest)).sum(axis=1)
        best = int(distance.argmin())
        return names[best], float(1 - distance[best] / (longest * len(grams)))

    @F.pandas_udf("lang string, score double")
    def detected(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([detect(x) for x in values], columns=["lang", "score"])

    return detected(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, chosen by a checksum of the id, whose labels
    were not used and on which accuracy can be measured.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = detect_language(F.col("text"), language_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
