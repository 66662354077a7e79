"""Queries over measured crabs: feature vectors, keyed split, linear age models."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.features import keyed_share
from sparkworks.operators.metrics import regression_metrics, training_history
from sparkworks.operators.models import fit_elastic_net, fit_kmeans, fit_least_squares
from sparkworks.session import new_scratch_path, read_table

MEASUREMENTS = [
    "length",
    "diameter",
    "height",
    "weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
]


def crabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crab table."""
    return read_table(spark, data_dir, "crabs")


def crab_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crab_id``, integer age label and the seven measurements as a list."""
    return crabs(spark, data_dir).select(
        "crab_id",
        F.col("age").cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in MEASUREMENTS]).alias("features"),
    )


CRAB_FEATURE_VECTORS_SQL = (
    "SELECT crab_id, CAST(trunc(age) AS INTEGER) AS label, ["
    + ", ".join(f"{c}::DOUBLE" for c in MEASUREMENTS)
    + "] AS features FROM crabs"
)


def crab_keyed_split(spark: SparkSession, data_dir: str, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    """'train' or 'test' per crab from a hash of ``'<seed>:<crab_id>'``."""
    share = keyed_share("crab_id", seed)
    return crabs(spark, data_dir).select(
        "crab_id", F.when(share < F.lit(train_share), "train").otherwise("test").alias("part")
    )


CRAB_KEYED_SPLIT_SQL = """
SELECT crab_id,
       CASE WHEN ('0x' || substr(md5('42:' || crab_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS part
FROM crabs
"""


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = crabs(spark, data_dir).select("crab_id", F.col("age").cast("int").cast("double").alias("label"), *MEASUREMENTS)
    return rows


def _term_rows(spark: SparkSession, items) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in items], "term string, value double")


def least_squares_model(spark: SparkSession, data_dir: str):
    """The fitted assembler-plus-regression pipeline and its training rows."""
    rows = _training_rows(spark, data_dir)
    return fit_least_squares(rows, MEASUREMENTS, "label"), rows


def crab_least_squares(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Intercept, seven weights, then R squared and RMSE on the training rows.

    The fitted pipeline is kept: saved to ``model_path`` (by default a new
    folder under the checkpoint root) for later scoring.
    """
    model, rows = least_squares_model(spark, data_dir)
    model.write().save(model_path or new_scratch_path(spark, "crab-least-squares"))
    lr = model.stages[-1]
    metrics = regression_metrics(model.transform(rows), "label", "prediction").collect()[0]
    items = [("intercept", lr.intercept)]
    items += list(zip(MEASUREMENTS, lr.coefficients.toArray()))
    items += [("r2", metrics["r2"]), ("rmse", metrics["rmse"])]
    return _term_rows(spark, items)


def crab_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of each crab under the least-squares fit."""
    model, rows = least_squares_model(spark, data_dir)
    return model.transform(rows).select(
        "crab_id",
        "label",
        "prediction",
        (F.col("label") - F.col("prediction")).alias("residual"),
    )


def elastic_net_model(spark: SparkSession, data_dir: str):
    """The fitted penalised age model and its training vectors."""
    vectors = crab_feature_vectors(spark, data_dir).select(
        "crab_id", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    return fit_elastic_net(vectors, "features", "label", max_iter=10, reg=0.3, l1_ratio=0.8), vectors


def crab_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, fit metrics and iteration count of the penalised age model."""
    model, vectors = elastic_net_model(spark, data_dir)
    metrics = regression_metrics(model.transform(vectors), "label", "prediction").collect()[0]
    items = [("intercept", model.intercept)]
    items += list(zip(MEASUREMENTS, model.coefficients.toArray()))
    items += [("r2", metrics["r2"]), ("rmse", metrics["rmse"]), ("iterations", model.summary.totalIterations)]
    return _term_rows(spark, items)


def crab_elastic_net_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value of the penalised age model after each iteration."""
    model, _ = elastic_net_model(spark, data_dir)
    return training_history(spark, model)


def cluster_vectors(vectors: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Assign each row's ``features`` vector to the nearest of ``k`` k-means centres.

    Returns ``features, cluster, centre, cost``, where the cost is the squared
    distance to the centre.  Equal vectors get equal rows; ties go to the first
    centre.  Without vectors the result is empty.
    """
    rows = vectors.select(vector_to_array("features").alias("features"))
    if vectors.isEmpty():
        centres = []
    else:
        centres = [[float(x) for x in c] for c in fit_kmeans(vectors, k=k, max_iter=max_iter, seed=seed).clusterCenters()]
    choices = F.array(*[F.struct(_squared_distance("features", c).alias("cost"), F.lit(i).alias("cluster"), _numbers(c).alias("centre")) for i, c in enumerate(centres)])
    if not centres:
        choices = choices.cast("array<struct<cost:double,cluster:int,centre:array<double>>>")
    nearest = rows.select("features", F.array_min(choices).alias("best"))
    return nearest.select("features", "best.cluster", "best.centre", "best.cost")


def _numbers(values: list[float]) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def _squared_distance(col: str, centre: list[float]) -> F.Column:
    return sum(((F.get(col, F.lit(i)) - F.lit(v)) * (F.get(col, F.lit(i)) - F.lit(v)) for i, v in enumerate(centre)), F.lit(0.0))
