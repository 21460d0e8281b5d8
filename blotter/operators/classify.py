"""Text classification of incident descriptions: terms, TF-IDF, fit, score, evaluate.

Features: lower-cased unigrams (maximal runs of two or more Unicode word
characters) plus adjacent-pair bigrams; a vocabulary of the most frequent
training terms; TF-IDF weights ``tf * (ln((1+N)/(1+df)) + 1)`` normalised to
unit length per row. The fitted model is an MLlib ``PipelineModel`` whose
first stage computes terms from the ``description`` column, so it scores any
DataFrame with that column and is saved and loaded with Spark ML persistence.
"""

from __future__ import annotations

from math import ceil
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.severity import SeverityTaxonomy
from blotter.session import path_exists

# Terms of a description as one SQL expression: tokens are maximal runs of at
# least two Unicode word characters of the lower-cased text, followed by each
# pair of adjacent tokens joined by a space. A null description has no terms.
_TOKENS_SQL = r"regexp_extract_all(lower(coalesce(description, '')), '(?U)\\w{2,}', 0)"
# The tokens are bound to ``t``, so each description is tokenised once.
TERMS_SQL = (
    f"element_at(transform(array({_TOKENS_SQL}), t -> concat(t, CASE WHEN size(t) >= 2 THEN "
    "zip_with(slice(t, 1, size(t) - 1), slice(t, 2, size(t) - 1), (a, b) -> concat(a, ' ', b)) "
    "ELSE CAST(array() AS array<string>) END)), 1)"
)

VOCABULARY_SIZE = 5000
# Equal training rows that a forest is given one by one; more are weighted.
FOREST_COPIES = 10
# Rows that a task of a forest gets before there is another, and parts of a forest that grow side by side on one task's rows.
FOREST_TASK_ROWS = 30_000
FOREST_PARTS = 10
SPLIT_SEED = 42
# A row is a test row when the first 8 hex digits of its split hash are below
# this bound, which is 30% of the 32-bit range.
TEST_BOUND = "4ccccccd"

UNKNOWN_CATEGORY = "Unknown"


def terms(description: Column | str = "description") -> Column:
    """Unigrams then bigrams of a description column, as :data:`TERMS_SQL` computes them."""
    return _terms_of(F.col(description) if isinstance(description, str) else description)


def _terms_of(description: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(F.coalesce(description, F.lit(""))), F.lit(r"(?U)\w{2,}"), F.lit(0))

    def with_pairs(t: Column) -> Column:
        pairs = F.zip_with(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(t, F.when(F.size(t) >= 2, pairs).otherwise(F.array().cast("array<string>")))

    return F.element_at(F.transform(F.array(tokens), with_pairs), 1)


def split_column(incident_id: Column | str = "incident_id", seed: int = SPLIT_SEED) -> Column:
    """``'test'`` for about 30% of incident ids, else ``'train'``; every row of an id lands on one side.

    The side depends only on the id and the seed, never on partitioning.
    """
    c = F.col(incident_id) if isinstance(incident_id, str) else incident_id
    digest = F.md5(F.concat(F.lit(f"split:{seed}:"), c.cast("string")))
    return F.when(F.substring(digest, 1, 8) < F.lit(TEST_BOUND), F.lit("test")).otherwise(F.lit("train"))


def labelled(incidents: DataFrame) -> DataFrame:
    """Rows usable for training: non-null description and category."""
    return incidents.where(F.col("description").isNotNull() & F.col("category").isNotNull())


def split_train_test(incidents: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """``(incident_id, description, category, split)`` for every labelled row."""
    return labelled(incidents).select("incident_id", "description", "category", split_column("incident_id", seed).alias("split"))


def split_summary(split: DataFrame) -> DataFrame:
    """Train rows, test rows and distinct categories over both sides."""
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_distinct("category").alias("classes"),
    )


def _counted(rows: DataFrame, *columns: str) -> DataFrame:
    """Different descriptions with their ``terms``, the ``columns`` and the number ``n`` of such rows.

    Incident systems offer set descriptions, so each is usually broken into terms once for many rows.
    """
    counted = rows.groupBy("description", *columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*columns, "n", _terms_of(F.col("description")).alias("terms"))


def _top_terms(counted: DataFrame, size: int) -> DataFrame:
    counts = counted.select(F.explode("terms").alias("term"), "n").groupBy("term").agg(F.sum("n").alias("corpus_count"))
    order = [F.col("corpus_count").desc(), F.col("term")]
    top = counts.orderBy(*order).limit(size)
    # The window spans the `size` kept terms only.
    return top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def vocabulary(train: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the highest corpus count over ``train``'s terms.

    Ties go to the lower term in code-point order; ``position`` is 0-based.
    A grouped count with map-side combine, then a top-k of ``size`` rows.
    """
    return _top_terms(_counted(train), size)


def _tfidf_stages(counted: DataFrame, vocab: list[str]) -> list:
    """Stages that turn ``terms`` into ``features``: counts of ``vocab``'s terms, weighted by TF-IDF over all rows, at unit length."""
    n_rows = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    known = F.broadcast(counted.sparkSession.createDataFrame([(t,) for t in vocab], "term string"))
    present = counted.select(F.explode(F.array_distinct("terms")).alias("term"), "n").join(known, "term")
    idf = F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.sum("n"))) + F.lit(1.0)
    found = {r["term"]: r["idf"] for r in present.groupBy("term").agg(idf.alias("idf")).collect()}
    return [
        CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="tf"),
        ElementwiseProduct(scalingVec=Vectors.dense([found.get(t, 1.0) for t in vocab]), inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ]


def tfidf_weights(train: DataFrame, vocab: DataFrame | None = None, row_id: str = "incident_id",
                  size: int = VOCABULARY_SIZE) -> DataFrame:
    """``(row_id, term, weight)`` for every training row and vocabulary term in it.

    Long-form TF-IDF for inspection, with the features the classifier is
    fitted on. Each row is weighted where it lies: only counts per term are
    shuffled. The vocabulary (``vocab``, or the top ``size`` terms by total
    count) is collected; its size is bounded.
    """
    counted = _counted(train)
    chosen = [r["term"] for r in (_top_terms(counted, size) if vocab is None else vocab.select("term").distinct()).collect()]
    rows = train.select(F.col(row_id), _terms_of(F.col("description")).alias("terms"))
    if not chosen:
        return rows.select(row_id, F.explode("terms").alias("term"), F.lit(0.0).alias("weight")).where("false")
    positions = train.sparkSession.createDataFrame(list(enumerate(chosen)), "position int, term string")
    weighted = PipelineModel(stages=_tfidf_stages(counted, chosen)).transform(rows)
    vector = weighted.select(row_id, F.unwrap_udt("features").alias("vector"))
    entries = vector.select(row_id, F.inline(F.arrays_zip(F.col("vector.indices").alias("position"), F.col("vector.values").alias("weight"))))
    return entries.join(F.broadcast(positions), "position").select(row_id, "term", "weight").where(F.col("weight") > 0)


def _terms_stage() -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {TERMS_SQL} AS terms FROM __THIS__")


def make_estimator(kind: str, seed: int = SPLIT_SEED):
    """The classifier to fit on TF-IDF features.

    ``naive_bayes`` (default: one aggregation pass, so it scales with the
    data), ``logistic_regression``, or ``random_forest`` (100 trees, Gini,
    bootstrap, square-root feature subsets, depth 30, the deepest MLlib
    allows).
    """
    if kind == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", modelType="multinomial", smoothing=0.1)
    if kind == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=30, regParam=1e-4,
                                  family="multinomial")
    if kind == "random_forest":
        return RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight", numTrees=100, maxDepth=30, impurity="gini",
            featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=seed, maxMemoryInMB=1024,
        )
    raise ValueError(f"unknown estimator {kind!r}")


def fit_classifier(train: DataFrame, estimator: str = "naive_bayes", vocabulary_size: int = VOCABULARY_SIZE,
                   seed: int = SPLIT_SEED) -> PipelineModel | None:
    """Fit terms -> TF-IDF -> classifier on ``(description, category)`` rows; None if they hold no terms.

    Equal rows are put together first and weigh as much as they are, and these are kept while the model is
    fitted. So ``train`` is read once, however many passes there are (vocabulary, document frequencies, estimator).
    The vocabulary (at most ``vocabulary_size`` terms) and the label list are
    the only things collected to the driver; both are bounded model metadata.
    """
    counted = _counted(train, "category").persist()
    try:
        vocab = [r["term"] for r in _top_terms(counted, vocabulary_size).collect()]
        if not vocab:
            return None
        features = _tfidf_stages(counted, vocab)
        labels = _labels(counted)
        indexer = StringIndexerModel.from_labels(labels, inputCol="category", outputCol="label")
        prepared = PipelineModel(stages=[*features, indexer])
        if estimator == "random_forest":
            clf = _fit_forest(prepared.transform(_forest_rows(counted)), seed)
        else:
            clf = make_estimator(estimator, seed).fit(prepared.transform(counted.withColumn("weight", F.col("n").cast("double"))))
    finally:
        counted.unpersist()
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=[_terms_stage(), *features, clf, to_label])


def _labels(counted: DataFrame) -> list[str]:
    """The categories, the most frequent first, ties by name."""
    sizes = counted.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("n").alias("n"))
    return [r["category"] for r in sizes.orderBy(F.col("n").desc(), "category").collect()]


def _forest_rows(counted: DataFrame, most: int = FOREST_COPIES) -> DataFrame:
    """One row for each counted one, but at most ``most`` equal ones, whose ``weight`` adds up to the number of all.

    A forest holds every vocabulary term of every row in memory, present or not.
    Bootstrap samples draw the rows one by one.
    """
    grouped = counted.groupBy("category", "terms").agg(F.sum("n").alias("n"))
    kept = F.least("n", F.lit(most))
    copies = grouped.select("category", "terms", (F.col("n") / kept).alias("weight"), F.explode(F.sequence(F.lit(1).cast("long"), kept)).alias("copy"))
    size = grouped.agg(F.coalesce(F.sum(kept), F.lit(0))).first()[0]
    tasks = min(counted.sparkSession.sparkContext.defaultParallelism, max(1, ceil(size / FOREST_TASK_ROWS)))
    # In a fixed order, so that a seed gives the same forest each time.
    return copies.repartition(tasks, "category", "terms", "copy").sortWithinPartitions("category", "terms", "copy").drop("copy")


def _fit_forest(rows: DataFrame, seed: int) -> RandomForestClassificationModel:
    """The forest of :func:`make_estimator`, its trees grown in parts side by side when ``rows`` keep few tasks busy.

    At each level a task counts categories for every node of all trees, however few rows it has. So
    dealing out few rows multiplies that work, while dealing out the trees divides it.
    """
    forest = make_estimator("random_forest", seed)
    parts = max(1, FOREST_PARTS // rows.rdd.getNumPartitions())
    ends = [forest.getNumTrees() * i // parts for i in range(parts + 1)]
    growing = [forest.copy({forest.numTrees: end - start, forest.seed: seed + i}) for i, (start, end) in enumerate(zip(ends, ends[1:]))]
    with ThreadPool(parts) as pool:
        grown = pool.map(inheritable_thread_target(rows.sparkSession)(lambda part: part.fit(rows)), growing)
    return grown[0] if parts == 1 else _one_forest(forest, grown)


def _one_forest(forest: RandomForestClassifier, parts: list[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """A model with the trees of all ``parts`` and the settings of ``forest``."""
    package = SparkSession.active().sparkContext._jvm.org.apache.spark.ml.classification
    trees = JavaWrapper._new_java_array([t for p in parts for t in p._java_obj.trees()], package.DecisionTreeClassificationModel)
    model = package.RandomForestClassificationModel(trees, parts[0].numFeatures, parts[0].numClasses)
    return forest._copyValues(RandomForestClassificationModel(model))


def load_model(path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None when nothing is saved there.

    Scoring with None gives every described row ``Unknown`` and level 0. A
    damaged model raises.
    """
    return PipelineModel.load(path) if path_exists(SparkSession.active(), path) else None


def model_labels(model: PipelineModel | None) -> list[str]:
    return [] if model is None else list(model.stages[-1].getLabels())


def model_vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)


def classify(df: DataFrame, model: PipelineModel | None, taxonomy: SeverityTaxonomy) -> DataFrame:
    """Add ``predicted_category`` and ``severity`` to rows with a ``description``.

    A null or empty description gets nulls. Without a fitted model every
    other row gets ``Unknown`` and 0. Scoring is a narrow map over the rows.
    """
    described = F.col("description").isNotNull() & (F.col("description") != F.lit(""))
    if model is None:
        predicted = F.when(described, F.lit(UNKNOWN_CATEGORY))
        return df.select("*", predicted.alias("predicted_category"),
                         F.when(described, F.lit(0)).cast("int").alias("severity"))
    scored = model.transform(df)
    predicted = F.when(described, F.col("predicted_label"))
    return scored.select(
        *[F.col(c) for c in df.columns],
        predicted.alias("predicted_category"),
        F.when(described, taxonomy.level(F.col("predicted_label"))).cast("int").alias("severity"),
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Test rows, correct predictions and their share (0 when there are no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("category") == F.col("predicted_category")).alias("correct"),
    ).withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct"), F.col("test_rows")), F.lit(0.0)).cast("double")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted means.

    Labels are every true or predicted value; any 0/0 is 0. Each scored row
    emits one record for its true label and one for its predicted label, so
    a single grouped aggregate gives every label's support, predictions and
    hits; the three summary rows come from one aggregate over those
    per-label rows (every row has one true label, so supports add up to the
    row count and hits to the correct count).
    """
    hit = (F.col("category") == F.col("predicted_category")).cast("long")
    records = scored.select(F.inline(F.array(
        F.struct(F.col("category").alias("label"), F.lit(1).cast("long").alias("t"),
                 F.lit(0).cast("long").alias("p"), hit.alias("h")),
        F.struct(F.col("predicted_category").alias("label"), F.lit(0).cast("long").alias("t"),
                 F.lit(1).cast("long").alias("p"), F.lit(0).cast("long").alias("h")),
    )))
    per_label = records.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.sum("t").alias("support"), F.sum("p").alias("predicted"), F.coalesce(F.sum("h"), F.lit(0)).alias("hit")
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    p = ratio(F.col("hit"), F.col("predicted"))
    r = ratio(F.col("hit"), F.col("support"))
    labels = per_label.select("label", p.alias("precision"), r.alias("recall"), "support", "hit").withColumn(
        "f1", ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    w = F.col("support").cast("double")
    summary = labels.agg(
        F.coalesce(F.sum("support"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("hit"), F.lit(0)).alias("c"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("mp"),
        F.coalesce(F.avg("recall"), F.lit(0.0)).alias("mr"),
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("mf"),
        ratio(F.sum(F.col("precision") * w), F.sum(w)).alias("wp"),
        ratio(F.sum(F.col("recall") * w), F.sum(w)).alias("wr"),
        ratio(F.sum(F.col("f1") * w), F.sum(w)).alias("wf"),
    )
    acc = ratio(F.col("c"), F.col("n"))

    def row(label: str, precision: Column, recall: Column, f1: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), F.col("n").alias("support"))

    summary_rows = summary.select(F.inline(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
    )))
    cols = ["label", "precision", "recall", "f1", "support"]
    return labels.select(*cols).unionByName(summary_rows.select(*cols)).select(
        "label", *[F.col(c).cast("double") for c in ["precision", "recall", "f1"]], F.col("support").cast("long")
    )


def feature_importances(model: PipelineModel, k: int = 20) -> list[tuple[str, float]]:
    """The ``k`` vocabulary terms with the highest forest importance, ties by term."""
    clf = model.stages[4]
    if not hasattr(clf, "featureImportances"):
        raise ValueError("the model's classifier has no feature importances; fit a random_forest")
    vocab = model_vocabulary(model)
    imp = clf.featureImportances.toArray()
    pairs = sorted(((float(imp[i]), t) for i, t in enumerate(vocab)), key=lambda x: (-x[0], x[1]))
    return [(t, v) for v, t in pairs[:k]]

