"""Series of incidents at one address, stored and brought up to date batch by batch."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators import series
from blotter.operators.enrich import enrich
from blotter.plans import streams
from blotter.plans.sql import oracle_query
from blotter.sources.incidents import clean_feed
from tests.oracle import assert_same, spark_rows

START = datetime(2018, 1, 1)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_series_match_reference_sql(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    assert_same(streams.incident_series(spark, folder), folder, oracle_query("incident_series"))


def test_series_do_not_depend_on_batches(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    feed = spark.read.parquet(f"{folder}/incident_feed.parquet")
    cut = F.pmod(F.xxhash64("received_at", "incident_id"), F.lit(3))
    order = [0, 1, 2, 1]
    random.Random(5).shuffle(order)
    for k in order:
        series.merge_series(spark, str(tmp_path / "store"), enrich(clean_feed(feed.where(cut == k)), SeverityTaxonomy.default()))
    once = streams.incident_series(spark, folder, str(tmp_path / "once"))
    assert spark_rows(series.stored_series(spark, str(tmp_path / "store"))) == spark_rows(once)


def _merge(spark, store, *incidents):
    """Merge made-up incidents: id, days after the start, version and address."""
    rows = [(key, START + timedelta(days=version), START + timedelta(days=days), place, 2) for key, days, version, place in incidents]
    kinds = "incident_id long, received_at timestamp_ntz, ts timestamp_ntz, address string, severity int"
    series.merge_series(spark, store, spark.createDataFrame(rows, kinds))
    found = series.stored_series(spark, store).orderBy("address", "first_ts").collect()
    return [(x.address, (x.first_ts - START).days, (x.last_ts - START).days, x.incidents) for x in found]


def test_late_incidents_join_series_and_corrections_split_them(spark, tmp_path):
    store = str(tmp_path / "series")
    # Exactly seven days apart still belong together.
    assert _merge(spark, store, (1, 0, 0, "1 Oak St"), (2, 7, 0, " 1  OAK st "), (3, 20, 0, "1 Oak St"), (4, 21, 0, "1 Oak St"), (5, 1, 0, None)) == [("1 OAK ST", 0, 7, 2), ("1 OAK ST", 20, 21, 2)]
    assert _merge(spark, store, (6, 14, 0, "1 Oak St")) == [("1 OAK ST", 0, 21, 5)]
    assert _merge(spark, store, (6, 14, 1, "2 Elm St")) == [("1 OAK ST", 0, 7, 2), ("1 OAK ST", 20, 21, 2)]
    assert _merge(spark, store, (2, 7, 1, None), (4, 21, 1, None)) == []


def test_series_left_behind_by_a_broken_merge_are_renewed_by_the_next(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "series")
    _merge(spark, store, (1, 0, 0, "a"), (2, 1, 0, "a"))

    def lost(*_):
        raise OSError("lost connection")

    with monkeypatch.context() as broken:
        broken.setattr(series, "_renew", lost)
        with pytest.raises(OSError):
            _merge(spark, store, (3, 2, 0, "a"))
    assert _merge(spark, store, (3, 2, 0, "a")) == [("A", 0, 2, 3)]
