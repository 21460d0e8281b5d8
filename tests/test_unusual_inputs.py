"""Inputs at the edge of what jobs accept: empty feeds, odd numbers, many categories, half-saved models."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import parse_timestamp
from blotter.operators import aggregates, classify, profile
from blotter.operators.reports import extract_fields


def test_times_with_more_after_them_are_null(spark):
    texts = ["2015-05-13 23:53:00", "2015-05-13 23:53:00\n", "05/13/2015 23:53\n"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_timestamp("t").alias("x")).collect()
    assert [x.x is None for x in rows] == [False, True, True]


def test_report_fields_with_blank_values_and_odd_numbers(spark):
    # Report texts made up for the test.
    texts = ["Report Number: \n", "Coordinates: (37.5d, 1f)\n", "Coordinates: (-37.5, .5)\n", "nothing here\n"]
    rows = spark.createDataFrame([(str(k), x, None) for k, x in enumerate(texts)], "path string, text string, error string")
    found = extract_fields(rows).orderBy("path").select("latitude", "longitude", "error").collect()
    assert found[0].error is None
    assert found[1].latitude is None and found[1].error == "coordinates are not numbers"
    assert tuple(found[2]) == (-37.5, 0.5, None)
    assert found[3].error == "no labelled field found"


def test_profiles_of_an_empty_table_keep_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a double, b double")
    numbers = profile.describe_numeric(empty, ["b", "a"]).collect()
    assert [(x["column"], x["count"], x["mean"]) for x in numbers] == [("b", 0, None), ("a", 0, None)]
    texts = profile.describe_text(empty, ["a"]).first()
    assert (texts["count"], texts["unique"], texts["top"], texts["freq"]) == (0, 0, None, 0)
    assert profile.cardinalities(empty, ["a", "b"]).collect() == [("a", 0), ("b", 0)]
    assert profile.approx_quartiles(empty, ["a"]).count() == 1


def test_matrix_of_many_categories(spark):
    names = spark.range(10_050).select(F.lit("A").alias("district"), F.format_string("c%05d", "id").alias("category"))
    more = spark.createDataFrame([("B", "c00007"), ("B", None), (None, "c00007"), ("C", None)], "district string, category string")
    found = aggregates.district_category_matrix(names.union(more))
    assert found.count() == 3 * 10_050
    first = found.filter("category_rank = 1").orderBy("district").collect()
    assert [(x.district, x.category, x.incidents) for x in first] == [("A", "c00007", 1), ("B", "c00007", 1), ("C", "c00007", 0)]


def test_quartiles_of_many_values_are_exact(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("CAST(id * id % 4999 AS DOUBLE) / 7 AS many", "CAST(id % 3 AS DOUBLE) AS few")
    whole = profile.describe_numeric(rows, ["many", "few"]).collect()
    monkeypatch.setattr(profile, "ORDERED_VALUES", 100)
    assert profile.describe_numeric(rows, ["many", "few"]).collect() == whole
    values = sorted(k * k % 4999 / 7 for k in range(5000))
    assert whole[0]["q25"] == pytest.approx(0.25 * values[1249] + 0.75 * values[1250] if values[1249] != values[1250] else values[1250])
