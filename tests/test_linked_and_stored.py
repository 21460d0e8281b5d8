"""Version history, screened records, nearby incidents, charts per view, and reports linked to incidents."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.enrich import enrich
from blotter.operators.nearby import incidents_near
from blotter.operators.versions import latest_versions, merge_history, read_store, version_history
from blotter.plans import dashboard, loading, maps, reports, streams
from blotter.plans.common import enriched_incidents
from blotter.plans.sql import oracle_query
from blotter.sources.incidents import clean_feed
from tests.oracle import assert_same, spark_rows
from tests.reports_reference import decode, extract


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,module", [
    ("incident_history", streams), ("screen_incident_feed", loading), ("nearby_incidents", maps),
    ("dashboard_charts_per_view", dashboard),
])
def test_matches_reference_sql(spark, data_root, table_set, name, module):
    tables_dir = f"{data_root}/{table_set}"
    assert_same(getattr(module, name)(spark, tables_dir), tables_dir, oracle_query(name))


def test_history_does_not_depend_on_batches(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/incident_feed.parquet")
    once = version_history(enriched_incidents(spark, f"{data_root}/sf0.001"))
    store = os.path.join(tempfile.mkdtemp(prefix="history-"), "store")
    for part in (2, 0, 1, 0):
        batch = feed.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == part)
        merge_history(spark, store, enrich(clean_feed(batch), SeverityTaxonomy.default()))
    assert spark_rows(read_store(spark, store, once)) == spark_rows(once)


def test_screened_feed_is_split_in_two(spark, data_root, tmp_path):
    loading.screen_incident_feed(spark, f"{data_root}/odd", str(tmp_path))
    feed = spark.read.parquet(f"{data_root}/odd/incident_feed.parquet")
    parts = spark.read.parquet(f"{tmp_path}/faulty").drop("faults").unionByName(spark.read.parquet(f"{tmp_path}/sound"))
    assert parts.exceptAll(feed).isEmpty() and feed.exceptAll(parts).isEmpty()


def test_near_across_the_date_line_and_at_the_pole(spark):
    points = spark.createDataFrame([(1, 0.0, 180.0), (2, 90.0, 0.0), (3, 91.0, 0.0), (4, None, 0.0), (5, 10.0, 10.0)],
                                   "point_id long, latitude double, longitude double")
    incidents = spark.createDataFrame(
        [(0.0, -179.999, "B", 2), (0.0, 179.999, "A", 4), (0.0, 179.99, "A", 5), (89.999, 120.0, None, 0), (91.0, 0.0, "A", 1)],
        "latitude double, longitude double, category string, severity int")
    found = incidents_near(points, incidents, 200).orderBy("point_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 3.0, "A"), (2, 1, 0.0, "N/A"), (3, 0, 0.0, "N/A"), (4, 0, 0.0, "N/A"), (5, 0, 0.0, "N/A"),
    ]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_reports_link_by_minute_and_address(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"

    def event(row):
        if row["ts"] is None or row["address"] is None:
            return None
        return row["ts"].replace(second=0), " ".join(row["address"].split()).lower()

    incidents = defaultdict(list)
    for row in latest_versions(enriched_incidents(spark, tables_dir)).select("incident_id", "ts", "address").collect():
        incidents[event(row)].append(row["incident_id"])
    want, other, contents = set(), set(), set()
    files = spark.read.parquet(f"{tables_dir}/filed_reports.parquet").orderBy("file_id").collect()
    for row in files:
        if not row["path"].endswith(".pdf"):
            continue
        fields = extract(*decode(bytes(row["content"])))
        key = event(fields)
        ids = incidents.get(key, []) if key else []
        want |= {(row["file_id"], i, len(ids)) for i in ids or [None]}
        filled = any(v is not None for k, v in fields.items() if k != "error")
        if not ids and filled and bytes(row["content"]) not in contents:
            contents.add(bytes(row["content"]))
            other.add(row["file_id"])
    links = reports.report_incident_links(spark, tables_dir).collect()
    assert len(links) == len(want) and {(r["file_id"], r["incident_id"], r["matches"]) for r in links} == want
    if table_set == "odd":
        combined = reports.combined_incidents(spark, tables_dir)
        assert {r[0] for r in combined.where("source = 'report'").select("source_id").collect()} == other
        sizes = dict(combined.groupBy("source").count().collect())
        assert sizes["point"] == spark.read.parquet(f"{tables_dir}/entered_points.parquet").count()
        assert sizes["feed"] == sum(len(x) for x in incidents.values())


def test_taxonomies_may_be_large(spark):
    levels = spark.range(12000).selectExpr("concat('C', id) category", "cast(id % 5 + 1 as int) level", "'x' label", "'y' colour")
    taxonomy = SeverityTaxonomy.from_table(levels)
    rows = spark.createDataFrame([("C0",), ("C11999",), ("c1",), (None,)], "category string")
    assert [r[0] for r in rows.select(taxonomy.level("category")).collect()] == [1, 5, 0, 0]


def test_flagship_reads_the_feed_once(spark, data_root):
    plan = dashboard.flagship_district_severity(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
