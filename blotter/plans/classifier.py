"""Classifier jobs: split, features, training, evaluation and scoring.

Models live under the warehouse (see :func:`blotter.session.output_root`):
``incident_classifier`` is fitted on the training split by
:func:`train_incident_classifier`; ``incident_forest`` is the 100-tree
random forest of :func:`train_forest_classifier`; ``incident_classifier_all``
is fitted on the whole table when requests must be scored and no trained
model exists. Jobs that need a model load the saved one, or fit and save it
first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import classify as clf
from blotter.operators import closest
from blotter.operators.sampling import category_examples, readable_examples
from blotter.operators.versions import latest_versions
from blotter.plans.common import enriched_incidents
from blotter.session import output_root
from blotter.sources import tables
from blotter.sources.models import newest_model, publish_model
from blotter.sources.sinks import store_result

# Estimator behind the saved incident classifier.
DEFAULT_ESTIMATOR = "naive_bayes"

# Part of every model folder name; bumped when the pipeline's stages change,
# so a model saved by an older layout is never loaded by newer code.
MODEL_LAYOUT = "v2"


def model_path(spark: SparkSession, tables_dir: str, name: str = "incident_classifier") -> str:
    return f"{output_root(spark, tables_dir)}/models/{name}-{MODEL_LAYOUT}"


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clf.split_train_test(enriched_incidents(spark, tables_dir))


def _side(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    return split_rows(spark, tables_dir).where(F.col("split") == side)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled incidents with a seeded, unstratified 70/30 ``split`` column."""
    return split_rows(spark, tables_dir)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows, test rows and number of classes."""
    return clf.split_summary(split_rows(spark, tables_dir))


def description_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigrams and bigrams of every enriched incident's description."""
    return enriched_incidents(spark, tables_dir).select("incident_id", clf.terms("description").alias("terms"))


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5,000 most frequent training terms, with counts and positions."""
    return clf.vocabulary(_side(spark, tables_dir, "train")).orderBy("position")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every vocabulary term in every training row."""
    return clf.tfidf_weights(_side(spark, tables_dir, "train"))


def _fit_and_save(spark: SparkSession, train: DataFrame, root: str, path: str | None, estimator: str) -> PipelineModel | None:
    """Fit and save, as a new version below ``root`` or to ``path`` if given; None without labelled rows."""
    model = clf.fit_classifier(train, estimator=estimator)
    if model is not None and path:
        model.write().overwrite().save(path)
    elif model is not None:
        publish_model(spark, model, root)
    return model


def _test_accuracy(spark: SparkSession, tables_dir: str, model: PipelineModel | None) -> DataFrame:
    scored = clf.classify(_side(spark, tables_dir, "test"), model, tables.taxonomy(spark, tables_dir))
    return clf.accuracy(scored)


def train_incident_classifier(spark: SparkSession, tables_dir: str, estimator: str = DEFAULT_ESTIMATOR,
                              path: str | None = None) -> DataFrame:
    """Fit the TF-IDF classifier on the training split, save it, and score the test split.

    Returns one row: train rows, test rows, distinct training labels and
    test accuracy. Fitting is eager, so the row holds computed figures.
    """
    train = _side(spark, tables_dir, "train")
    model = _fit_and_save(spark, train, model_path(spark, tables_dir), path, estimator)
    acc = _test_accuracy(spark, tables_dir, model).first()
    sizes = train.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("category").alias("classes")).first()
    return spark.createDataFrame(
        [(sizes["rows"], acc["test_rows"], sizes["classes"], acc["accuracy"])],
        "train_rows bigint, test_rows bigint, classes bigint, accuracy double",
    )


def incident_classifier(spark: SparkSession, tables_dir: str) -> PipelineModel | None:
    """The saved incident classifier, fitted and saved first if there is none; None without labelled rows."""
    root = model_path(spark, tables_dir)
    return newest_model(spark, root) or _fit_and_save(
        spark, _side(spark, tables_dir, "train"), root, None, DEFAULT_ESTIMATOR
    )


def train_forest_classifier(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit the 100-tree random forest on the training split, save it, report test accuracy."""
    root = model_path(spark, tables_dir, "incident_forest")
    model = _fit_and_save(spark, _side(spark, tables_dir, "train"), root, path, "random_forest")
    if model is None:
        raise ValueError("no labelled rows to fit the forest on")
    forest = model.stages[4]
    acc = _test_accuracy(spark, tables_dir, model)
    return acc.select(
        F.lit(forest.getNumTrees).cast("int").alias("trees"),
        F.lit(forest.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        "accuracy",
    )


def forest_classifier(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved random forest, fitted and saved first if there is none."""
    root = model_path(spark, tables_dir, "incident_forest")
    found = newest_model(spark, root)
    if found is None:
        train_forest_classifier(spark, tables_dir)
        found = newest_model(spark, root)
    return found


def scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clf.classify(_side(spark, tables_dir, "test"), incident_classifier(spark, tables_dir),
                        tables.taxonomy(spark, tables_dir))


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows, correct predictions and accuracy of the saved classifier."""
    return clf.accuracy(scored_test_rows(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of the saved classifier on the test split."""
    return clf.classification_report(scored_test_rows(spark, tables_dir))


def prediction_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Description, true and predicted category and severity of the first ``n`` test rows."""
    order = [F.col("incident_id"), F.col("description"), F.col("category")]
    first = _side(spark, tables_dir, "test").orderBy(*order).limit(n)
    scored = clf.classify(first, incident_classifier(spark, tables_dir), tables.taxonomy(spark, tables_dir))
    # The window spans the n kept rows only.
    ranked = scored.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "incident_id", "description", "category", "predicted_category", "severity").orderBy(
        "rank"
    )


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vocabulary terms with the highest random-forest importance."""
    pairs = clf.feature_importances(forest_classifier(spark, tables_dir), k)
    rows = [(t, v, i + 1) for i, (t, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "term string, importance double, rank int")


def classify_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category and severity for every typed description."""
    requests = tables.prediction_requests(spark, tables_dir).select("request_id", "description")
    return clf.classify(requests, incident_classifier(spark, tables_dir), tables.taxonomy(spark, tables_dir))


def scoring_model(spark: SparkSession, tables_dir: str) -> PipelineModel | None:
    """The saved classifier, else one fitted on the whole table and kept for next time."""
    kept = model_path(spark, tables_dir, "incident_classifier_all")
    return newest_model(spark, model_path(spark, tables_dir)) or newest_model(spark, kept) or _fit_and_save(
        spark, clf.labelled(enriched_incidents(spark, tables_dir)), kept, None, DEFAULT_ESTIMATOR
    )


def score_prediction_requests(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Classify every request, attach up to five example incidents of its category, write the result.

    Examples come from the whole unfiltered table. The per-category example
    table has one row per category the model can predict (a bounded label
    set), which Spark broadcasts when it is small.
    """
    model = scoring_model(spark, tables_dir)
    taxonomy = tables.taxonomy(spark, tables_dir)
    requests = tables.prediction_requests(spark, tables_dir)
    scored = clf.classify(requests, model, taxonomy)
    labels = spark.createDataFrame([(lbl,) for lbl in clf.model_labels(model)], "category string")
    examples = category_examples(enriched_incidents(spark, tables_dir).join(labels, "category", "left_semi"))
    out = scored.join(examples, scored["predicted_category"] == examples["category"], "left").select(
        "request_id",
        "requested_at",
        "predicted_category",
        "severity",
        F.when(F.col("predicted_category").isNotNull(), F.coalesce("examples", F.array().cast("array<bigint>")))
        .alias("examples"),
    )
    return store_result(out, f"{output_root(spark, tables_dir)}/scored_requests", path)


def similar_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed description with its predicted category and up to five readable incidents of that category.

    Examples come from the whole unfiltered table. A null or empty description
    has neither a category nor examples.
    """
    model = scoring_model(spark, tables_dir)
    scored = clf.classify(tables.prediction_requests(spark, tables_dir), model, tables.taxonomy(spark, tables_dir))
    examples = readable_examples(enriched_incidents(spark, tables_dir)).withColumnRenamed("category", "predicted_category")
    none = F.array().cast(examples.schema["examples"].dataType)
    return scored.join(examples, "predicted_category", "left").select(
        "request_id",
        "requested_at",
        "description",
        "predicted_category",
        F.when(F.col("predicted_category").isNotNull(), F.coalesce("examples", none)).alias("examples"),
    )


def closest_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five recorded descriptions that read most like each typed one, whatever their category."""
    incidents = latest_versions(enriched_incidents(spark, tables_dir).select("incident_id", "received_at", "description"))
    return closest.closest_descriptions(tables.prediction_requests(spark, tables_dir), incidents)
