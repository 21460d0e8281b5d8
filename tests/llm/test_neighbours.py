"""Nearest neighbours against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def by_comparing_all(rows, asked, count=10):
    """Neighbours of each asked id over sound vectors of its length."""
    sound = [(k, np.array(v, np.float32).astype(float)) for k, v in rows if v and None not in v]
    sound = [(k, v) for k, v in sound if np.isfinite(v).all() and v.any()]
    found = {}
    for query, vector in sound:
        if asked(query):
            near = sorted((float(np.sqrt(((vector - v) ** 2).sum())), k) for k, v in sound if k != query and len(v) == len(vector))
            found[query] = near[:count]
    return found


def as_lists(table):
    found = {}
    for x in table.orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.score, x.vec_id))
        assert x["rank"] == len(found[x.query_id])
    return found


def same(found, want):
    assert {k: [i for _, i in v] for k, v in found.items()} == {k: [i for _, i in v] for k, v in want.items() if v}
    for k, v in found.items():
        assert np.allclose([d for d, _ in v], [d for d, _ in want[k]], rtol=1e-12, atol=1e-12)


def test_neighbours_equal_all_comparisons(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24)) * 3
    rows = [(k, (centres[k % 30] + rng.normal(size=24) * rng.choice([0, 0.3, 1])).tolist()) for k in range(900)]
    rows += [(900 + k, rng.normal(size=5).tolist()) for k in range(6)] + [(910 + k, [2.0]) for k in range(2)]
    rows += [(920 + k, x) for k, x in enumerate([None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf"), *[1.0] * 23]])]
    table = spark.createDataFrame([(*x, "extra") for x in rows], SCHEMA)
    want = by_comparing_all(rows, lambda k: k % 10 == 0)
    for block in (16_384, 20):
        same(as_lists(nearest_neighbours(table, F.col("vec_id") % 10 == 0, block=block)), want)
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_copies_and_repeated_ids(spark):
    rows = [(k, [1.0, 2.0, 3.0], None) for k in range(3000)] + [(0, [1.0, 2.0, 3.0], None), (None, [1.0, 2.0, 3.0], None)]
    found = as_lists(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0))
    assert found == {0: [(0.0, k) for k in range(1, 11)]}


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_recall_on_the_tables(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    rows = [(x.vec_id, x.embedding) for x in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    same(as_lists(embedding_neighbours(spark, folder)), by_comparing_all(rows, lambda k: k % 100 == 0))
