"""Scores, previews and markers that depend on a fitted classifier: every clause that holds whatever it predicts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators.sampling import sample_rows
from blotter.plans import classifier, loading, maps, reports, streams
from blotter.plans.common import default_view_incidents, enriched_incidents
from blotter.streaming.incidents import append_enriched, stream_path
from tests.oracle import spark_rows

LEVELS = SeverityTaxonomy.default()


def _level(category):
    return None if category is None else LEVELS.levels.get(category, 0)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def incident_ids(spark, folder):
    ids = defaultdict(set)
    for row in enriched_incidents(spark, folder).select("category", "incident_id").collect():
        ids[row.category].add(row.incident_id)
    return ids


def test_accuracy_and_preview_describe_the_test_rows(spark, folder):
    split = classifier.split_rows(spark, folder).where("split = 'test'")
    test = split.select("incident_id", "description", "category").collect()
    found = classifier.classifier_accuracy(spark, folder).first()
    assert found.test_rows == len(test) and found.accuracy == found.correct / found.test_rows > 0.5
    preview = classifier.prediction_preview(spark, folder).collect()
    assert [x["rank"] for x in preview] == list(range(1, min(100, len(test)) + 1))
    assert [x.incident_id for x in preview] == sorted(x.incident_id for x in test)[: len(preview)]
    assert not Counter((x.incident_id, x.description, x.category) for x in preview) - Counter(map(tuple, test))
    assert all(x.severity == _level(x.predicted_category) for x in preview)


def test_every_description_gets_a_known_category(spark, folder, incident_ids):
    requests = spark.read.parquet(f"{folder}/prediction_requests.parquet").collect()
    plain = classifier.classify_descriptions(spark, folder).collect()
    assert Counter(x.request_id for x in plain) == Counter(x.request_id for x in requests)
    scored = classifier.score_prediction_requests(spark, folder).collect()
    blank = Counter((x.request_id, x.requested_at) for x in requests if not x.description)
    assert Counter((x.request_id, x.requested_at) for x in scored if x.predicted_category is None) == blank
    assert Counter((x.request_id, x.requested_at) for x in scored) == Counter((x.request_id, x.requested_at) for x in requests)
    for row in plain + scored:
        assert row.severity == _level(row.predicted_category)
        assert row.predicted_category is None or row.predicted_category in incident_ids
    for row in scored:
        if row.predicted_category is None:
            assert row.examples is None
        else:
            ids = incident_ids[row.predicted_category]
            assert len(set(row.examples)) == len(row.examples) == min(5, len(ids)) and set(row.examples) <= ids


def test_reports_are_classified_stored_and_marked(spark, folder):
    extracted = {x.path: x for x in reports.extract_report_fields(spark, folder).collect()}
    classified = reports.classify_reports(spark, folder)
    rows = {x.path: x for x in classified.collect()}
    assert set(rows) == set(extracted)
    for path, row in rows.items():
        assert (row.predicted_category is None) == (not extracted[path].description)
        assert row.severity == _level(row.predicted_category)
    assert spark_rows(reports.process_report_files(spark, folder)) == spark_rows(classified)
    assert any(x.error is not None for x in rows.values())
    markers = {x.path: x for x in reports.report_markers(spark, folder).collect()}
    assert set(markers) == {k for k, x in rows.items() if x.latitude is not None and x.longitude is not None}
    for path, marker in markers.items():
        row = rows[path]
        for name in ("report_number", "date_text", "predicted_category", "description"):
            assert marker[name] == ("N/A" if row[name] is None else row[name])
        assert marker.severity == (row.severity or 0) and marker.colour == LEVELS.colours.get(marker.severity, "gray")


def test_keywords_are_ranked_terms_of_the_forest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    words = classifier.top_keywords(spark, folder).orderBy("rank").collect()
    terms = {x.term for x in classifier.term_vocabulary(spark, folder).collect()}
    assert [x["rank"] for x in words] == list(range(1, 21)) and {x.term for x in words} <= terms
    assert [x.importance for x in words] == sorted((x.importance for x in words), reverse=True)


def test_stored_incidents_serve_the_default_view_until_the_feed_changes(spark, data_root, tmp_path):
    for name in ("incident_feed", "severity_levels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    fresh = default_view_incidents(spark, str(tmp_path))
    assert "incident_feed" in fresh.inputFiles()[0]
    first = loading.load_enriched_incidents(spark, str(tmp_path))
    stored = default_view_incidents(spark, str(tmp_path))
    assert "enriched_incidents" in stored.inputFiles()[0] and spark_rows(stored) == spark_rows(fresh)
    # A second run leaves the table that others may be reading.
    loading.load_enriched_incidents(spark, str(tmp_path))
    assert first.count() == spark.read.parquet(f"{tmp_path}/incident_feed.parquet").count()
    spark.read.parquet(f"{data_root}/odd/incident_feed.parquet").write.mode("append").parquet(f"{tmp_path}/incident_feed.parquet")
    assert "incident_feed" in default_view_incidents(spark, str(tmp_path)).inputFiles()[0]


def test_sample_is_the_same_from_many_rows_with_one_key(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("k"), "id")
    found = sample_rows(rows, 1500, key=["k"])
    assert found.count() == found.distinct().count() == 1500
    assert spark_rows(found) == spark_rows(sample_rows(rows.repartition(7), 1500, key=["k"]))
    assert sample_rows(rows.limit(0)).count() == 0


def test_sink_without_its_checkpoint_is_refused_or_replaced(spark, data_root, tmp_path):
    source = str(tmp_path / "in")
    feed = spark.read.parquet(f"{data_root}/odd/incident_feed.parquet")
    feed.limit(100).write.parquet(source)
    append_enriched(spark, source, f"{tmp_path}/sink", f"{tmp_path}/first", LEVELS)
    with pytest.raises(ValueError, match="checkpoint"):
        append_enriched(spark, source, f"{tmp_path}/sink", f"{tmp_path}/second", LEVELS)
    assert spark.read.parquet(f"{tmp_path}/sink").count() == 100
    sink, checkpoint = streams._locations(spark, str(tmp_path), "enriched_incidents")
    assert streams._locations(spark, str(tmp_path), "enriched_incidents") == (sink, checkpoint)


def test_stream_of_one_file_ignores_its_neighbours(spark, tmp_path):
    for name in ("feed.parquet", "feed.parquet.bak"):
        (tmp_path / name).write_bytes(b"")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stream_path(spark, f"{tmp_path}/feed.parquet"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    assert [x.getPath().getName() for x in found] == ["feed.parquet"]


def test_map_layers_share_one_sample(spark, folder):
    layers = maps.build_map_layers(spark, folder)
    assert layers.where("layer = 'marker'").count() == maps.incident_markers(spark, folder).count()
