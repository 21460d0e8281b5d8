"""Yearly changes per district, and readable examples for typed descriptions."""

from pyspark.sql import functions as F

from blotter.operators.aggregates import district_severity_change
from blotter.operators.sampling import readable_examples
from blotter.plans import classifier


def test_changes_compare_with_the_year_before(spark):
    rows = [("A", 2014, 1), ("A", 2014, 3), ("A", 2015, 5), ("A", 2017, 0), ("B", 2015, 2), (None, 2015, 2), ("B", None, 2)]
    found = district_severity_change(spark.createDataFrame(rows, "district string, year int, severity int")).orderBy("district", "year")
    assert [tuple(x) for x in found.collect()] == [
        ("A", 2014, 2, 2.0, None, None, None),
        ("A", 2015, 1, 5.0, -1, -50.0, 3.0),
        ("A", 2017, 1, 0.0, None, None, None),
        ("B", 2015, 1, 2.0, None, None, None),
    ]


def test_examples_have_different_ids(spark):
    rows = [(k % 7, "X", None, f"d{k}", "A", None) for k in range(70)] + [(1, "Y", None, None, None, None), (2, None, None, "z", None, None)]
    table = spark.createDataFrame(rows, "incident_id long, category string, ts timestamp_ntz, description string, district string, resolution string")
    found = {x.category: x.examples for x in readable_examples(table).collect()}
    assert len({x.incident_id for x in found["X"]}) == len(found["X"]) == 5 and len(found["Y"]) == 1


def test_similar_incidents_per_request(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = classifier.similar_incidents(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/prediction_requests.parquet").count()
    blank = F.coalesce(F.col("description"), F.lit("")) == ""
    assert found.filter(blank & (F.col("predicted_category").isNotNull() | F.col("examples").isNotNull())).isEmpty()
    assert found.filter(~blank & (F.size("examples") == 0)).isEmpty()
