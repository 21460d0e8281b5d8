"""Trend, lateness and report-quality jobs."""

from collections import Counter

import pytest

from blotter.plans import dashboard, loading, reports
from blotter.plans.sql import oracle_query
from tests.oracle import assert_same
from tests.reports_reference import decode, extract


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module", [
    ("district_category_trend", dashboard), ("late_arrival_profile", loading),
    ("address_hotspots", dashboard), ("arrest_rates", dashboard),
])
def test_matches_reference_sql(spark, data_root, table_set, name, module):
    tables_dir = f"{data_root}/{table_set}"
    assert_same(getattr(module, name)(spark, tables_dir), tables_dir, oracle_query(name))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_report_error_summary_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    files = spark.read.parquet(f"{tables_dir}/report_files.parquet").collect()
    want = Counter()
    for r in files:
        month = r["modification_time"].strftime("%Y-%m")
        if not r["path"].endswith(".pdf"):
            want[(month, "skipped")] += 1
            continue
        text, err = decode(bytes(r["content"]))
        fields = extract(text, err)
        if text is None:
            status = "undecodable"
        elif fields["error"] is None:
            status = "ok"
        elif not any(fields[k] is not None for k in fields if k != "error") and "Coordinates" not in text:
            status = "no labels"
        else:
            status = "bad coordinates"
        want[(month, status)] += 1
    got = {(r["month"], r["status"]): r["files"] for r in reports.report_error_summary(spark, tables_dir).collect()}
    assert got == dict(want)
