"""Stored counts and versions: corrections, batches in any order, and merges that break off."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators import versions
from blotter.operators.enrich import enrich
from blotter.operators.running_counts import chart_counts, merge_counts
from blotter.plans import streams
from blotter.plans.common import enriched_incidents
from blotter.plans.sql import oracle_query
from blotter.sources.incidents import clean_feed
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    assert_same(streams.corrected_dashboard_counts(spark, folder), folder, oracle_query("corrected_dashboard_counts"))


def _batches(spark, folder, parts=4):
    feed = spark.read.parquet(f"{folder}/incident_feed.parquet")
    cut = F.pmod(F.xxhash64("received_at", "incident_id"), F.lit(parts))
    return [enrich(clean_feed(feed.where(cut == k)), SeverityTaxonomy.default()) for k in range(parts)]


def test_counts_do_not_depend_on_batches(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    once = spark_rows(streams.corrected_dashboard_counts(spark, folder, str(tmp_path / "once")))
    batches = _batches(spark, folder)
    order = [0, 1, 2, 3, 1, 3]
    random.Random(3).shuffle(order)
    store = str(tmp_path / "store")
    for k in order:
        merge_counts(spark, store, batches[k])
    assert spark_rows(chart_counts(spark, store)) == once


def test_a_correction_moves_an_incident(spark, tmp_path):
    # Made-up versions of one incident; the oldest arrives last.
    feed = [(7, "2018-01-02 03:04:05", "ROBBERY", "NORTH", "2018-01-03"), (7, "2018-01-02 03:04:05", "ARSON", None, "2018-02-01"), (7, "2018-01-02 03:04:05", "FRAUD", "EAST", "2018-01-01")]
    store = str(tmp_path / "counts")
    for incident_id, dates, category, district, received in feed:
        raw = spark.sql(f"""SELECT {incident_id}L incident_id, '{dates}' dates, '{category}' category, 'x' descript, 'Tuesday' day_of_week,
            {f"'{district}'" if district else 'CAST(NULL AS STRING)'} pd_district, 'NONE' resolution, 'a' address, 1D latitude_y, 2D longitude_x, TIMESTAMP_NTZ'{received}' received_at""")
        merge_counts(spark, store, enrich(clean_feed(raw), SeverityTaxonomy.default()))
    assert [tuple(x) for x in chart_counts(spark, store).orderBy("chart").collect()] == [
        ("all", 2018, None, "ARSON", "", 5, 1), ("hour", 2018, None, "ARSON", "3", 5, 1),
        ("month", 2018, None, "ARSON", "2018-01", 5, 1), ("weekday", 2018, None, "ARSON", "Tuesday", 5, 1),
    ]


@pytest.mark.parametrize("overwriting", [False, True])
def test_a_merge_that_breaks_off_is_finished_by_the_next(spark, data_root, tmp_path, monkeypatch, overwriting):
    folder = f"{data_root}/odd"
    batches = _batches(spark, folder, 3)
    stores = {name: str(tmp_path / name) for name in ("latest", "counts")}
    merges = {"latest": versions.merge_batch, "counts": merge_counts}
    for name, merge in merges.items():
        merge(spark, stores[name], batches[0])

    def lost(session, path, staging):
        if overwriting:  # some of the stored rows are already gone
            shutil.rmtree(f"{path}/bucket=5")
        raise OSError("lost connection")

    with monkeypatch.context() as broken:
        broken.setattr(versions, "_publish", lost)
        for name, merge in merges.items():
            with pytest.raises(OSError):
                merge(spark, stores[name], batches[1])
    for name, merge in merges.items():
        merge(spark, stores[name], batches[2])
        merge(spark, stores[name], batches[0])
    enriched = enriched_incidents(spark, folder)
    assert spark_rows(versions.read_store(spark, stores["latest"], enriched)) == spark_rows(versions.latest_versions(enriched))
    want = streams.corrected_dashboard_counts(spark, folder, str(tmp_path / "once"))
    assert spark_rows(chart_counts(spark, stores["counts"])) == spark_rows(want)
