"""Classifier features, training, persistence and evaluation."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.operators import classify as clf
from blotter.plans import classifier


def _word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat[0] in "LM" or cat in ("Nd", "Nl", "Pc")


def brute_terms(text):
    if text is None:
        return []
    tokens, cur = [], []
    for ch in text.lower() + " ":
        if _word_char(ch):
            cur.append(ch)
        else:
            if len(cur) >= 2:
                tokens.append("".join(cur))
            cur = []
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def test_terms_examples(spark):
    # Made-up descriptions for the test.
    df = spark.createDataFrame([("ARSON OF A CAR",), ("Café A/C don't x_1 $20",), (None,)], "description string")
    got = [r[0] for r in df.select(clf.terms("description")).collect()]
    assert got[0] == ["arson", "of", "car", "arson of", "of car"]
    assert got[1][:4] == ["café", "don", "x_1", "20"]
    assert got[2] == []


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_description_terms_match_brute_force(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    enriched = classifier.enriched_incidents(spark, tables_dir).select("description").collect()
    got = classifier.description_terms(spark, tables_dir).select("terms").collect()
    assert len(got) == len(enriched)
    for (text,), (terms,) in zip(enriched, got):
        assert terms == brute_terms(text), text


def test_vocabulary_matches_brute_force(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    train = classifier.split_rows(spark, tables_dir).where(F.col("split") == "train").select("description").collect()
    counts = Counter(t for (d,) in train for t in brute_terms(d))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5000]
    got = classifier.term_vocabulary(spark, tables_dir).collect()
    assert [(r["term"], r["corpus_count"], r["position"]) for r in got] == [
        (t, c, i) for i, (t, c) in enumerate(want)
    ]


def test_tfidf_example(spark):
    # Made-up three-row corpus for the test.
    df = spark.createDataFrame(
        [(1, "GRAND THEFT"), (2, "PETTY THEFT"), (3, "ARSON OF A CAR")], "incident_id long, description string"
    )
    vocab = clf.vocabulary(df)
    assert vocab.count() == 10
    rows = {r["term"]: r["weight"] for r in clf.tfidf_weights(df, vocab).where("incident_id = 1").collect()}
    assert set(rows) == {"theft", "grand", "grand theft"}
    assert rows["theft"] == pytest.approx(0.473630, abs=1e-6)
    assert rows["grand"] == pytest.approx(0.622766, abs=1e-6)
    assert rows["grand theft"] == pytest.approx(0.622766, abs=1e-6)


def test_tfidf_matches_brute_force(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    train = classifier.split_rows(spark, tables_dir).where(F.col("split") == "train").select(
        "incident_id", "description").collect()
    docs = [(i, brute_terms(d)) for i, d in train]
    counts = Counter(t for _, ts in docs for t in ts)
    vocab = {t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5000]}
    n = len(docs)
    df = Counter(t for _, ts in docs for t in set(ts))
    want = []
    for i, ts in docs:
        tf = Counter(t for t in ts if t in vocab)
        raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want += [(i, t, round(v / norm, 9)) for t, v in raw.items()]
    got = [(r[0], r[1], round(r[2], 9)) for r in classifier.tfidf_weights(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)


def test_train_save_reload_and_floor(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.01"
    path = str(tmp_path / "model")
    summary = classifier.train_incident_classifier(spark, tables_dir, path=path).first()
    assert summary["accuracy"] >= 0.85
    assert summary["train_rows"] > 0 and summary["test_rows"] > 0 and summary["classes"] > 20
    reloaded = PipelineModel.load(path)
    tax = SeverityTaxonomy.default()
    test = classifier.split_rows(spark, tables_dir).where(F.col("split") == "test")
    a = clf.classify(test, reloaded, tax).select("incident_id", "predicted_category").collect()
    b = clf.classify(test, PipelineModel.load(path), tax).select("incident_id", "predicted_category").collect()
    assert a == b


def test_classify_without_model(spark):
    # Made-up requests for the test.
    df = spark.createDataFrame([(1, "a fight"), (2, ""), (3, None)], "request_id long, description string")
    rows = {r["request_id"]: r for r in clf.classify(df, None, SeverityTaxonomy.default()).collect()}
    assert (rows[1]["predicted_category"], rows[1]["severity"]) == ("Unknown", 0)
    assert rows[2]["predicted_category"] is None and rows[3]["severity"] is None


def test_classification_report_worked_example(spark):
    # Made-up labels and predictions for the test.
    scored = spark.createDataFrame(
        [("A", "A"), ("A", "B"), ("B", "B"), ("C", "D")], "category string, predicted_category string"
    )
    rows = {r["label"]: r for r in clf.classification_report(scored).collect()}
    expect = {
        "A": (1.0, 0.5, 0.666667, 2), "B": (0.5, 1.0, 0.666667, 1), "C": (0.0, 0.0, 0.0, 1), "D": (0.0, 0.0, 0.0, 0),
        "accuracy": (0.5, 0.5, 0.5, 4), "macro avg": (0.375, 0.375, 0.333333, 4),
        "weighted avg": (0.625, 0.5, 0.5, 4),
    }
    assert set(rows) == set(expect)
    for label, (p, r, f1, s) in expect.items():
        got = rows[label]
        assert (round(got["precision"], 6), round(got["recall"], 6), round(got["f1"], 6), got["support"]) == (
            p, r, f1, s), label
    acc = clf.accuracy(scored).first()
    assert (acc["test_rows"], acc["correct"], acc["accuracy"]) == (4, 2, 0.5)
    empty = clf.accuracy(scored.where("false")).first()
    assert (empty["test_rows"], empty["accuracy"]) == (0, 0.0)


def test_forest_meets_floor_and_explains(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.01"
    row = classifier.train_forest_classifier(spark, tables_dir, path=str(tmp_path / "forest")).first()
    assert (row["trees"], row["max_depth"]) == (100, 30)
    assert row["accuracy"] >= 0.70
    model = PipelineModel.load(str(tmp_path / "forest"))
    top = clf.feature_importances(model, 20)
    vocab = set(clf.model_vocabulary(model))
    assert len(top) == 20 and all(t in vocab and v >= 0 for t, v in top)
    assert [v for _, v in top] == sorted((v for _, v in top), reverse=True)
    assert abs(sum(model.stages[4].featureImportances.toArray()) - 1.0) < 1e-9
