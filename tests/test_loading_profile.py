"""Loading and profiling jobs against reference SQL, plus checks for the sketch-based ones."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import profile
from blotter.plans import loading, profiling
from blotter.plans.sql import oracle_query
from tests.oracle import duck

LOADING = ["read_incidents", "parse_incident_times", "incident_date_parts", "swap_coordinates",
           "load_enriched_incidents"]
PROFILING = ["incident_preview", "null_counts", "table_shape", "column_types", "describe_numeric",
             "describe_text", "column_cardinalities"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_cardinalities_within_tolerance(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    got = {r["column"]: r["approx_distinct"] for r in profiling.approx_column_cardinalities(spark, tables_dir).collect()}
    exact = duck(tables_dir, oracle_query("column_cardinalities"))
    exact = dict(zip(exact["column"], exact["distinct"]))
    enriched = profiling.enriched_incidents(spark, tables_dir)
    exact["address"] = enriched.select("address").where(F.col("address").isNotNull()).distinct().count()
    assert set(got) == set(exact)
    for column, n in exact.items():
        if n < 100:
            assert abs(got[column] - n) <= 2, (column, got[column], n)
        else:
            assert abs(got[column] - n) <= 0.05 * n, (column, got[column], n)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    enriched = profiling.enriched_incidents(spark, tables_dir)
    got = {r["column"]: r for r in profiling.approx_coordinate_quartiles(spark, tables_dir).collect()}
    pdf = enriched.select(*profile.NUMERIC_COLUMNS).toPandas()
    for column in profile.NUMERIC_COLUMNS:
        values = sorted(pdf[column].dropna().astype(float))
        n = len(values)
        for q, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got[column][key]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (column, q, v)


def test_missing_column_fails(spark, tmp_path):
    # Made-up feed missing most of its columns.
    bad = spark.createDataFrame([(1, "x")], "incident_id long, dates string")
    bad.write.parquet(str(tmp_path / "incident_feed.parquet"))
    with pytest.raises(ValueError, match="lacks required columns"):
        loading.read_incidents(spark, str(tmp_path))


def test_enriched_table_is_partitioned_by_year(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    out = loading.load_enriched_incidents(spark, tables_dir)
    plan = out.where(F.col("year") == 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan


def test_incident_profile_has_every_section(spark, data_root):
    out = profiling.incident_profile(spark, f"{data_root}/sf0.001")
    sections = {(r["stage"], r["section"]) for r in out.select("stage", "section").distinct().collect()}
    assert sections == {
        ("as read", "preview"), ("as read", "shape"), ("as read", "nulls"), ("as read", "types"), ("as read", "numeric"),
        ("enriched", "numeric"), ("enriched", "text"), ("enriched", "cardinality"),
    }
