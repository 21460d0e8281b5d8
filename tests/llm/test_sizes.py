"""Results don't depend on whether the small side of a join is broadcast."""

import pytest
from pyspark.sql import functions as F

from blotter.llm import lines, repeats, sizes


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_CHARS"])
def test_large_sides_are_merged(spark, data_root, monkeypatch, limit):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "source", "text")

    def results():
        cleaned = lines.drop_boilerplate_lines(docs, min_pages=2)
        cut = repeats.remove_repeats(docs).select("doc_id", F.col("without_repeats.text"), "without_repeats.n_removed")
        return [cleaned, cut], [sorted(map(repr, x.collect())) for x in (cleaned, cut)]

    plans, expected = results()
    assert all("BroadcastHashJoin" in _plan(x) for x in plans)
    monkeypatch.setattr(sizes, limit, -1)
    plans, found = results()
    assert all("SortMergeJoin" in _plan(x) and "BroadcastHashJoin" not in _plan(x) for x in plans)
    assert found == expected
