"""Model training and scoring with ``pyspark.ml``.

Trainers return fitted models.  Each estimator gets an explicit seed where it
has randomness, so runs repeat.  Training data is persisted while a fit
iterates over it and released afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


class _Persisted:
    """Keep a frame persisted for the duration of a fit."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def fit_elastic_net(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 10,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
):
    """Penalised linear regression with intercept on standardised features."""
    lr = LinearRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio
    )
    with _Persisted(df) as d:
        return lr.fit(d)


def fit_least_squares(df: DataFrame, cols: Sequence[str], label: str = "label") -> PipelineModel:
    """Assembler then unpenalised least squares with intercept (normal equations)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(cols), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal"),
        ]
    )
    with _Persisted(df) as d:
        return pipeline.fit(d)


def fit_logistic(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    reg: float = 0.0,
    l1_ratio: float = 0.0,
    threshold: float = 0.5,
):
    """Binary logistic regression (unpenalised by default)."""
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        threshold=threshold,
        family="binomial",
    )
    with _Persisted(df) as d:
        return lr.fit(d)


def fit_logistic_elastic_net(
    df: DataFrame, features: str = "features", label: str = "label", max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.8
):
    """Penalised binary logistic regression."""
    return fit_logistic(df, features, label, max_iter, reg, l1_ratio)


def fit_linear_svm(
    df: DataFrame, features: str = "features", label: str = "label", max_iter: int = 100, reg: float = 0.01
):
    """Hinge-loss linear classifier, L2 penalty, no intercept, no scaling."""
    svm = LinearSVC(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        fitIntercept=False,
        standardization=False,
    )
    with _Persisted(df) as d:
        return svm.fit(d)


def fit_plain_tree(df: DataFrame, features: str = "features", label: str = "label", max_depth: int = 3, seed: int = 7):
    """Gini decision tree on numeric labels and features."""
    tree = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, impurity="gini", seed=seed)
    with _Persisted(df) as d:
        return tree.fit(d)


def fit_decision_tree(
    all_rows: DataFrame,
    train: DataFrame,
    label: str = "label",
    features: str = "features",
    max_depth: int = 3,
    max_categories: int = 4,
) -> PipelineModel:
    """Fit the indexers on all rows and the tree on the training rows.

    Returns a pipeline model that adds ``prediction`` (an index) and
    ``predictedLabel`` (the original label text).
    """
    label_model = StringIndexer(inputCol=label, outputCol="indexedLabel", stringOrderType="frequencyDesc").fit(all_rows)
    slot_model = VectorIndexer(inputCol=features, outputCol="indexedFeatures", maxCategories=max_categories).fit(all_rows)
    tree = DecisionTreeClassifier(
        labelCol="indexedLabel", featuresCol="indexedFeatures", maxDepth=max_depth, impurity="gini", seed=7
    )
    with _Persisted(slot_model.transform(label_model.transform(train))) as d:
        tree_model = tree.fit(d)
    decode = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_model.labels)
    return PipelineModel(stages=[label_model, slot_model, tree_model, decode])


def tree_rules(model) -> list[str]:
    """The split rules of a fitted tree, one line each, without the header line."""
    tree = model.stages[-2] if isinstance(model, PipelineModel) else model
    lines = tree.toDebugString.splitlines()
    return [line.rstrip() for line in lines[1:] if line.strip()]


def fit_random_forest(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    seed: int = 42,
    num_trees: int = 20,
    max_depth: int = 5,
):
    """Gini random forest with Spark's defaults (20 trees, depth 5), seeded."""
    rf = RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, impurity="gini", seed=seed
    )
    with _Persisted(df) as d:
        return rf.fit(d)


def fit_kmeans(df: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1, features: str = "features"):
    """Euclidean k-means (k-means|| start), seeded."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, distanceMeasure="euclidean")
    with _Persisted(df) as d:
        return km.fit(d)


def text_classifier_pipeline(text: str = "text", label: str = "label", num_features: int = 1000) -> Pipeline:
    """Tokenizer, hashed term frequencies, logistic regression (10 iterations, L2 0.001)."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text, outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            LogisticRegression(labelCol=label, maxIter=10, regParam=0.001),
        ]
    )


def fit_text_classifier(df: DataFrame, text: str = "text", label: str = "label", num_features: int = 1000) -> PipelineModel:
    """Fit the tokenize, hash and logistic pipeline on labelled text rows."""
    with _Persisted(df) as d:
        return text_classifier_pipeline(text, label, num_features).fit(d)


def score_pipeline(model, df: DataFrame) -> DataFrame:
    """Apply fitted stages to new rows."""
    return model.transform(df)


def save_and_load_model(model: PipelineModel, path: str, pipeline: Pipeline | None = None) -> PipelineModel:
    """Save a fitted pipeline (and optionally its unfitted form) and reload the fitted one."""
    model.write().overwrite().save(f"{path}/fitted")
    if pipeline is not None:
        pipeline.write().overwrite().save(f"{path}/unfitted")
    return PipelineModel.load(f"{path}/fitted")


def cross_validated(rows: DataFrame, fits: Mapping[str, Callable[[DataFrame], Any]], fold: str, label: str = "label") -> DataFrame:
    """``model, label, prediction`` of every row for every model, each fitted without the row's own fold.

    ``fits`` maps names to functions from training rows to a fitted model.  Where the other folds
    hold one label only, that label is the prediction; without other folds there is none.
    """
    with _Persisted(rows) as data:
        found = data.groupBy(fold).agg(F.collect_set(label).alias("labels")).collect()
        labels = {r[fold]: set(r["labels"]) for r in found}
        parts = []
        for part in labels:
            others = set().union(*(own for name, own in labels.items() if name != part))
            held, train = data.where(F.col(fold) == part), data.where(F.col(fold) != part)
            for name, fit in fits.items():
                scored = fit(train).transform(held) if len(others) > 1 else held.withColumn("prediction", F.lit(next(iter(others), None)).cast("double"))
                parts.append(scored.select(F.lit(name).alias("model"), label, "prediction"))
        empty = data.limit(0).select(F.lit("").alias("model"), label, F.lit(0.0).alias("prediction"))
        return reduce(DataFrame.unionByName, parts, empty).checkpoint(eager=True)
