"""Trend breaks, daily totals and links of scanned reports against plain versions."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.operators.breaks import stretches
from blotter.operators.links import link_scanned_reports
from blotter.operators.versions import latest_versions
from blotter.plans import dashboard, reports
from blotter.plans.common import enriched_incidents
from tests.reports_reference import decode, extract


def plain_stretches(counts, least):
    """The best cutting among all of them."""
    size = len(counts)
    price = 1.5 * np.mean(np.diff(counts) ** 2) * np.log(size)
    options = []
    for cuts in range(size // least):
        for inner in combinations(range(least, size), cuts):
            starts = [0, *inner, size]
            if min(np.diff(starts)) >= least:
                cost = sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(starts, starts[1:])) + cuts * price
                options.append((cost, cuts, starts[:-1]))
    limit = min(options)[0] * (1 + 1e-6) + 1e-9
    return min((cuts, starts) for cost, cuts, starts in options if cost <= limit)[1]


def test_cuttings_equal_a_search_through_all():
    rng = np.random.default_rng(3)
    for case in range(150):
        counts = np.concatenate([rng.poisson(rng.integers(1, 60), rng.integers(3, 9)) for _ in range(rng.integers(2, 4))]).astype(float)
        assert stretches(counts, 3) == (plain_stretches(counts, 3) if len(counts) >= 6 else [0]), counts
    assert stretches(np.full(60, 7.0)) == [0]
    assert stretches(np.array([5.0, 6] * 12 + [50, 51] * 12)) == [0, 24]
    assert stretches(np.array([1.0, 90] * 5)) == [0]


def test_trends_cover_archive_and_feed(spark, data_root):
    rows = dashboard.trend_breaks(spark, f"{data_root}/odd").collect()
    series = defaultdict(list)
    for x in sorted(rows, key=lambda x: x.from_month):
        series[x.kind, x.value].append(x)
    months = {(found[0].from_month, found[-1].to_month) for found in series.values()}
    assert len(months) == 1 and {k for k, _ in series} == {"district", "category"}
    for found in series.values():
        assert found[0].change is None
        for a, b in zip(found, found[1:]):
            assert b.change == pytest.approx(b.avg_incidents - a.avg_incidents) and a.to_month < b.from_month


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_scanned_reports_find_their_incident(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"

    def minute(ts):
        return int(ts.replace(second=0, microsecond=0).timestamp() // 60)

    def digits(text):
        return "".join(c for c in text if c in "0123456789")

    known = defaultdict(list)
    for x in latest_versions(enriched_incidents(spark, folder)).select("incident_id", "ts", "address").where("ts IS NOT NULL AND address IS NOT NULL").collect():
        known[minute(x.ts)].append((x.incident_id, " ".join(x.address.split()).upper()))
    want = {}
    for x in spark.read.parquet(f"{folder}/scanned_reports.parquet").collect():
        if not x.path.endswith(".pdf"):
            continue
        fields = extract(*decode(bytes(x.content)))
        options = []
        if fields["ts"] and fields["address"]:
            place, at = " ".join(fields["address"].split()).upper(), minute(fields["ts"])
            for apart in range(-10, 11):
                for incident_id, other in known[at + apart]:
                    if digits(place) == digits(other) and (n := edits(place, other)) <= 3:
                        options.append((n, abs(apart), incident_id))
        n, apart, incident_id = min(options, default=(None, None, None))
        want[x.file_id] = (fields["report_number"], fields["address"], incident_id, n, apart)
    found = {x.file_id: tuple(x)[1:] for x in reports.scanned_report_links(spark, folder).collect()}
    assert found == want and sum(x[2] is not None for x in want.values()) > len(want) / 2


def test_misread_addresses_are_mostly_linked(spark):
    # Made-up incidents, and reports of them with a letter misread and a rough time.
    rng = random.Random(2)
    streets = ["MISSION ST", "MARKET ST", "VALENCIA ST", "CIVIC CENTER WY", "GEARY BL"]
    rows = [(k, f"{rng.randrange(1, 90) * 100} Block of {rng.choice(streets)}", k * 7) for k in range(400)]
    incidents = spark.createDataFrame(rows, "incident_id long, address string, at long").withColumn("ts", F.expr("TIMESTAMP_NTZ'2018-01-01' + make_interval(0,0,0,0,0,at)")).drop("at")

    def misread(text):
        at = rng.choice([k for k, c in enumerate(text) if c.isalpha()])
        return text[:at] + rng.choice(["", "X", text[at] * 2]) + text[at + 1 :]

    scans = spark.createDataFrame([(k, misread(a), at + rng.randrange(-8, 9)) for k, a, at in rows], "file_id long, address string, at long")
    scans = scans.withColumn("ts", F.expr("TIMESTAMP_NTZ'2018-01-01' + make_interval(0,0,0,0,0,at)")).drop("at")
    linked = link_scanned_reports(scans, incidents)
    right, all_links = linked.where("file_id = incident_id").count(), linked.where("incident_id IS NOT NULL").count()
    assert right / len(rows) > 0.97 and right / all_links > 0.97
