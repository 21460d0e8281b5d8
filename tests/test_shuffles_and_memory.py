"""Jobs over the whole feed shuffle and sort its rows as seldom as they can."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import classify, repeats, versions
from blotter.plans import loading


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weights_do_not_shuffle_rows(spark):
    # Made-up descriptions for the test.
    rows = spark.createDataFrame([(1, "GRAND THEFT"), (2, "PETTY THEFT"), (2, None)], "incident_id long, description string")
    weights = classify.tfidf_weights(rows)
    assert "Exchange hashpartitioning" not in _plan(weights)
    assert {(r[0], r[1]) for r in weights.collect()} == {(1, "grand"), (1, "theft"), (1, "grand theft"), (2, "petty"), (2, "theft"), (2, "petty theft")}
    assert classify.tfidf_weights(rows.where("description IS NULL")).count() == 0


def test_history_shuffles_rows_once_and_drops_copies(spark):
    # Made-up versions for the test: incident 1 has a copy and two versions, incident 2 no time.
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 9, "b"), (2, None, "c")], "incident_id long, received_at int, text string")
    history = versions.version_history(rows)
    assert _plan(history).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, history.select("incident_id", "version", "received_at", "valid_to", "text").collect())) == [
        (1, 1, 5, 9, "a"), (1, 2, 9, None, "b"), (2, 1, None, None, "c")
    ]


def test_merged_rows_are_sorted_once(spark, tmp_path):
    # Made-up versions for the test.
    rows = spark.range(100).select((F.col("id") % 40).alias("incident_id"), F.col("id").alias("received_at"))
    plans = []

    def newest(found, keys):
        plans.append(_plan(versions.latest_versions(found, keys)))
        return versions.latest_versions(found, keys)

    versions.merge_rows(spark, str(tmp_path / "store"), rows, "incident_id", versions.hash_buckets(), newest)
    assert plans[0].count("Exchange") == 1 and plans[0].count("Sort [") == 1
    stored = versions.read_store(spark, str(tmp_path / "store"), rows)
    assert sorted(r["received_at"] for r in stored.collect()) == list(range(60, 100))


def test_larger_merges_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions, "_SLICE_ROWS", 100)
    rows = spark.range(20_000).select(F.col("id").alias("incident_id"), (F.col("id") % 2).alias(versions.BUCKET))
    tasks = versions._by_slice(rows, "incident_id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 20_000 and max(r["count"] for r in tasks) < 1_000


def test_forest_gets_few_equal_rows_that_weigh_as_much(spark):
    # Made-up descriptions for the test.
    rows = spark.createDataFrame([("THEFT", "A")] * 25 + [("theft", "A")] * 5 + [("ARSON", "B")] * 3, "description string, category string")
    given = classify._forest_rows(classify._counted(rows, "category"), most=10)
    found = {r["category"]: (r["rows"], round(r["weight"], 9)) for r in given.groupBy("category").agg(F.count("*").alias("rows"), F.sum("weight").alias("weight")).collect()}
    assert found == {"A": (10, 30.0), "B": (3, 3.0)}


def test_few_rows_of_a_forest_stay_in_one_task(spark, monkeypatch, tmp_path):
    # Made-up descriptions for the test.
    rows = spark.createDataFrame([("THEFT", "A")] * 25 + [("ARSON", "B")] * 30, "description string, category string")
    counted = classify._counted(rows, "category")
    assert classify._forest_rows(counted).rdd.getNumPartitions() == 1
    classify.fit_classifier(rows, "random_forest").write().save(str(tmp_path / "model"))
    forest = classify.load_model(str(tmp_path / "model")).stages[4]
    assert (forest.getNumTrees, len(forest.trees), forest.getOrDefault("maxDepth"), forest.numClasses) == (100, 100, 30, 2)
    monkeypatch.setattr(classify, "FOREST_TASK_ROWS", 5)
    assert classify._forest_rows(counted).rdd.getNumPartitions() == 4


def test_classifier_is_fitted_on_different_descriptions(spark):
    # Made-up descriptions for the test.
    rows = spark.createDataFrame([("THEFT", "A")] * 5 + [("ARSON", "B")] * 3, "description string, category string")
    assert sorted(map(tuple, classify._counted(rows, "category").collect())) == [("A", 5, ["theft"]), ("B", 3, ["arson"])]
    assert classify.fit_classifier(rows).stages[4].theta.toArray().shape == (2, 2)


@pytest.mark.parametrize("estimator", ["naive_bayes", "random_forest"])
def test_classifier_reads_its_rows_once(spark, estimator):
    # Made-up descriptions for the test.
    rows = spark.createDataFrame([("ARSON", "B")] * 3 + [("FRAUD", "A")] * 3 + [("THEFT", "C")] * 5, "description string, category string")
    read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    model = classify.fit_classifier(rows.mapInArrow(counting, rows.schema), estimator)
    assert read.value == 11 and classify.model_labels(model) == ["C", "A", "B"]


def test_repeats_count_the_last_moment_of_the_period(spark):
    # Made-up incidents for the test: two exactly 14 days apart, one a second later, all at one place.
    times = ["2020-01-01 00:00:00", "2020-01-15 00:00:00", "2020-01-15 00:00:01"]
    events = spark.createDataFrame([("A", 1.0, 2.0, t, 1) for t in times], "category string, latitude double, longitude double, ts string, n long")
    events = events.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    near = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0)], "_lat double, _lon double, latitude double, longitude double")
    nearby = spark.createDataFrame([("A", 3, 3)], "category string, n long, near long")
    # Each incident with itself, and two pairs from both sides.
    assert [tuple(r) for r in repeats._repeats(events, near, nearby, 14).collect()] == [("A", 7)]


def test_enriched_table_has_few_files(spark, tmp_path):
    # Made-up incidents for the test, read by six tasks.
    feed = spark.range(60).select(
        F.col("id").alias("incident_id"), F.lit("2014-03-01 10:00:00").alias("dates"), F.lit("ARSON").alias("category"),
        *[F.lit("x").alias(c) for c in ("descript", "day_of_week", "pd_district", "resolution", "address")],
        F.lit(1.0).alias("latitude_y"), F.lit(2.0).alias("longitude_x"), F.lit("2014-03-02").cast("timestamp_ntz").alias("received_at"),
    )
    feed.repartition(6).write.parquet(str(tmp_path / "tables/incident_feed.parquet"))
    levels = spark.createDataFrame([("ARSON", 4, "High", "red")], "category string, level int, label string, colour string")
    levels.write.parquet(str(tmp_path / "tables/severity_levels.parquet"))
    with_files = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        assert loading.load_enriched_incidents(spark, str(tmp_path / "tables"), str(tmp_path / "out")).count() == 60
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_files)
    assert len(list((tmp_path / "out/year=2014").glob("*.parquet"))) == 1
