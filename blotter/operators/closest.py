"""Recorded descriptions that read most like a typed one, by the cosine of their weighted terms.

An inverted index leads from terms to descriptions. A first round looks only at the
descriptions in which a term weighs most; it settles how similar the best few are at
least. After that, terms and entries that can't lift a description over that mark are
skipped, which are mostly the terms that nearly every description has. So the
result is the same as comparing everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.classify import terms

MATCHES = 5
# Descriptions per term that the first round looks at.
_HEAVIEST = 20
# Similarities are rounded to 9 decimals, so bounds leave as much room.
_ROOM = 1e-8


def _term_counts(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, F.explode(terms("text")).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def _unit_weights(counts: DataFrame, frequencies: DataFrame, texts: int, key: str) -> DataFrame:
    """``(key, term, weight)``: TF-IDF weights, each text's of length one. Terms without a frequency count too."""
    rarity = F.log((1.0 + texts) / (1.0 + F.coalesce("df", F.lit(0)))) + 1
    weighted = counts.join(frequencies, "term", "left").select(key, "term", (F.col("n") * rarity).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    return weighted.withColumn("weight", F.col("weight") / length)


def _scored(pairs: DataFrame, typed: DataFrame, recorded: DataFrame) -> DataFrame:
    """Similarity of each pair ``(typed, recorded)``, rounded to 9 decimals."""

    def vectors(weights: DataFrame, key: str) -> DataFrame:
        return weights.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(f"{key}_weights"))

    both = pairs.join(vectors(typed, "typed"), "typed").join(vectors(recorded, "recorded"), "recorded")
    shared = F.map_zip_with("typed_weights", "recorded_weights", lambda _, a, b: F.coalesce(a * b, F.lit(0.0)))
    total = F.aggregate(F.map_values(shared), F.lit(0.0), lambda a, b: a + b)
    return both.select("typed", "recorded", F.round(total, 9).alias("similarity")).where("similarity > 0")


def closest_texts(typed: DataFrame, recorded: DataFrame, count: int = MATCHES) -> DataFrame:
    """``(typed, rank, recorded, similarity)``: the ``count`` most similar recorded texts of each typed one.

    ``typed(typed, text)`` and ``recorded(recorded, text)`` hold distinct texts with a
    number each. Ties go to the text that comes first; texts without a common term
    don't match.
    """
    total = recorded.count()
    counts = _term_counts(recorded, "recorded").checkpoint()
    frequencies = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    entries = _unit_weights(counts, frequencies, total, "recorded").checkpoint()
    asked = _unit_weights(_term_counts(typed, "typed"), frequencies, total, "typed").checkpoint()

    heaviest = Window.partitionBy("term").orderBy(F.col("weight").desc(), "recorded")
    heavy = entries.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= _HEAVIEST).checkpoint()
    first = _scored(asked.select("typed", "term").join(heavy.select("term", "recorded"), "term").select("typed", "recorded").distinct(), asked, entries)
    best = Window.partitionBy("typed").orderBy(F.col("similarity").desc())
    marks = first.withColumn("place", F.row_number().over(best)).where(F.col("place") == count).select("typed", F.col("similarity").alias("mark"))

    # The most that a term can add to the similarity with any text, and that it and more frequent terms can add together.
    tops = heavy.where("place = 1").select("term", F.col("weight").alias("top")).join(frequencies, "term")
    frequent_first = Window.partitionBy("typed").orderBy(F.col("df").desc(), "term")
    bounds = asked.join(tops, "term").withColumn("most", F.col("weight") * F.col("top"))
    bounds = bounds.withColumn("together", F.sum("most").over(frequent_first.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = bounds.withColumn("others", F.sum("most").over(Window.partitionBy("typed")) - F.col("most"))
    needed = bounds.join(marks, "typed", "left").withColumn("mark", F.coalesce("mark", F.lit(0.0)) - _ROOM).where("together >= mark")
    possible = needed.withColumnRenamed("weight", "own").join(entries, "term").where("own * weight + others >= mark")
    scored = _scored(possible.select("typed", "recorded").distinct(), asked, entries).join(recorded, "recorded")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("typed").orderBy(F.col("similarity").desc(), "text")))
    return ranked.where(F.col("rank") <= count).select("typed", "rank", "recorded", "similarity")


def closest_descriptions(requests: DataFrame, incidents: DataFrame, count: int = MATCHES) -> DataFrame:
    """The recorded descriptions most like each distinct ``description`` of ``requests``.

    ``incidents`` has one row per incident. Case doesn't matter. Each ``match`` comes
    with its number of ``incidents`` and the highest ``incident_id`` of these.
    """
    numbered = F.monotonically_increasing_id()
    recorded = incidents.where("description IS NOT NULL").groupBy(F.lower("description").alias("text"))
    recorded = recorded.agg(F.count(F.lit(1)).alias("incidents"), F.max("incident_id").alias("incident_id")).withColumn("recorded", numbered).checkpoint()
    asked = requests.where("description IS NOT NULL").select("description", F.lower("description").alias("text")).distinct()
    typed = asked.select("text").distinct().withColumn("typed", numbered).checkpoint()
    found = closest_texts(typed, recorded.select("recorded", "text"), count)
    matches = found.join(recorded.withColumnRenamed("text", "match"), "recorded").join(typed, "typed")
    return asked.join(matches, "text").select("description", F.col("rank").cast("int").alias("rank"), "match", "similarity", "incidents", "incident_id")
