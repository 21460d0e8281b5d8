"""Map layers: reference SQL where the output is fixed, properties where it is seeded."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators import geo
from blotter.operators.sampling import sample_rows
from blotter.plans import maps
from blotter.plans.common import default_view_incidents
from blotter.plans.sql import oracle_query
from tests.oracle import assert_same

FIXED = ["map_center", "heat_points", "density_grid", "marker_clusters", "annotate_entered_points"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FIXED)
def test_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = f"{data_root}/{table_set}"
    assert_same(getattr(maps, name)(spark, tables_dir), tables_dir, oracle_query(name))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_sample_is_exact_uniform_and_stable(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    view = default_view_incidents(spark, tables_dir)
    sample = maps.sample_incidents(spark, tables_dir)
    rows = view.count()
    got = sample.collect()
    assert len(got) == min(5000, rows)
    again = sample_rows(view.repartition(13), 5000, 42, "markers", maps.INCIDENT_KEY).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)
    in_view = {}
    for r in view.collect():
        in_view[tuple(r)] = in_view.get(tuple(r), 0) + 1
    seen = {}
    for r in got:
        seen[tuple(r)] = seen.get(tuple(r), 0) + 1
    assert all(in_view.get(k, 0) >= v for k, v in seen.items())
    share_in = {r["district"]: r["n"] / rows for r in view.groupBy("district").agg(F.count("*").alias("n")).collect()}
    for d, share in share_in.items():
        s = sum(1 for r in got if r["district"] == d) / len(got)
        assert abs(s - share) <= 0.03, d


def test_small_sample_takes_every_row(spark):
    # Made-up rows, one repeated.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "incident_id long, district string")
    assert sorted(map(tuple, sample_rows(df, 10).collect())) == [(1, "a"), (1, "a"), (2, "b")]


def test_markers_and_layers(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    sample_ids = {r[0] for r in maps.sample_incidents(spark, tables_dir).select("incident_id").collect()}
    markers = maps.incident_markers(spark, tables_dir).collect()
    assert markers and all(m["incident_id"] in sample_ids for m in markers)
    assert all(m["latitude"] is not None and m["longitude"] is not None for m in markers)
    colours = {1: "green", 2: "blue", 3: "orange", 4: "red", 5: "darkred"}
    assert all(m["colour"] == colours.get(m["severity"], "gray") for m in markers)
    layers = maps.severity_layers(spark, tables_dir).collect()
    assert len(layers) == len(markers)
    assert all(1 <= r["layer"] <= 5 and r["layer_name"].startswith(f"Severity {r['layer']}: ") for r in layers)


def test_grid_weights_sum_to_located_rows(spark, data_root):
    tables_dir = f"{data_root}/odd"
    located = geo.heat_points(default_view_incidents(spark, tables_dir)).count()
    assert maps.density_grid(spark, tables_dir).agg(F.sum("weight")).first()[0] == located
    assert maps.marker_clusters(spark, tables_dir).agg(F.sum("markers")).first()[0] == located


def test_entered_point_example(spark):
    # Made-up entered points.
    pts = spark.createDataFrame(
        [(1, 37.78, -122.41, "ROBBERY"), (2, 1.0, 2.0, "Robbery"), (3, None, None, None)],
        "point_id long, latitude double, longitude double, category string",
    )
    rows = {r["point_id"]: r for r in geo.annotate_points(pts, SeverityTaxonomy.default()).collect()}
    assert (rows[1]["severity"], rows[1]["colour"], rows[1]["label"], rows[1]["radius_m"]) == (4, "red", "Level 4", 200)
    assert (rows[2]["severity"], rows[2]["colour"]) == (0, "gray") and rows[3]["label"] == "Level 0"


def test_build_map_layers(spark, data_root):
    out = maps.build_map_layers(spark, f"{data_root}/sf0.001")
    layers = {r["layer"]: r["rows"] for r in out.groupBy("layer").agg(F.count("*").alias("rows")).collect()}
    assert set(layers) == {"center", "heat", "density", "marker", "cluster", "severity"}
    assert layers["heat"] == maps.heat_points(spark, f"{data_root}/sf0.001").count()


def test_example_rows_are_bounded_seeded_and_from_the_category(spark, data_root):
    from blotter.operators.sampling import example_rows, examples_for
    from blotter.plans.common import enriched_incidents

    incidents = enriched_incidents(spark, f"{data_root}/odd")
    ex = example_rows(incidents, 5, 42)
    per_cat = {r["category"]: r["n"] for r in ex.groupBy("category").count().withColumnRenamed("count", "n").collect()}
    totals = {r["category"]: r["n"] for r in incidents.where("category IS NOT NULL").groupBy("category")
              .count().withColumnRenamed("count", "n").collect()}
    assert set(per_cat) == set(totals)
    assert all(per_cat[c] == min(5, totals[c]) for c in totals)
    again = example_rows(incidents.repartition(7), 5, 42)
    assert sorted(map(repr, ex.collect())) == sorted(map(repr, again.collect()))
    # Made-up predictions, one for a category that has no incidents.
    preds = spark.createDataFrame([(1, "ROBBERY"), (2, "NO SUCH CATEGORY")], "request_id long, predicted_category string")
    joined = examples_for(preds, ex).collect()
    assert sum(1 for r in joined if r["request_id"] == 1) == min(5, totals.get("ROBBERY", 0))
    assert [r["description"] for r in joined if r["request_id"] == 2] == [None]
