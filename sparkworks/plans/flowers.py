"""Queries over measured flowers: a fixed species rule, centres, k-means, PCA, a forest."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.features import assemble_features, project_pca, train_test_split
from sparkworks.operators.metrics import accuracy, clustering_cost, weighted_f1
from sparkworks.operators.models import fit_kmeans, fit_random_forest
from sparkworks.session import read_table

MEASUREMENTS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flower table."""
    return read_table(spark, data_dir, "flowers")


def _measured(df: DataFrame) -> DataFrame:
    keep = F.lit(True)
    for c in MEASUREMENTS:
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep)


def petal_rule(petal_length: str = "petal_length_cm") -> F.Column:
    """Species from petal length: below 2.5 is 0, below 4.85 is 1, else 2."""
    p = F.col(petal_length)
    return F.when(p < 2.5, 0).when(p < 4.85, 1).otherwise(2)


def _rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        flowers(spark, data_dir)
        .filter(F.col("label").isNotNull() & F.col("petal_length_cm").isNotNull())
        .select("label", petal_rule().alias("prediction"))
    )


def flower_rule_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of the petal-length species rule."""
    return weighted_f1(_rule_rows(spark, data_dir), "label", "prediction")


_RULE_ROWS_SQL = """
WITH r AS (
  SELECT label, CASE WHEN petal_length_cm < 2.5 THEN 0 WHEN petal_length_cm < 4.85 THEN 1 ELSE 2 END AS prediction
  FROM flowers WHERE label IS NOT NULL AND petal_length_cm IS NOT NULL
)
"""

FLOWER_RULE_WEIGHTED_F1_SQL = _RULE_ROWS_SQL + """
, k AS (
  SELECT label AS c, count(*) AS actual,
         (SELECT count(*) FROM r r2 WHERE r2.prediction = r.label) AS predicted,
         count(*) FILTER (WHERE prediction = label) AS tp
  FROM r GROUP BY label
), f AS (
  SELECT actual,
         CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS p,
         tp::DOUBLE / actual AS rc
  FROM k
)
SELECT sum(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0.0 END * actual) / sum(actual) AS weighted_f1,
       sum(actual)::BIGINT AS n
FROM f
"""


def flower_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error of the petal-length species rule."""
    return accuracy(_rule_rows(spark, data_dir), "label", "prediction")


FLOWER_RULE_ACCURACY_SQL = _RULE_ROWS_SQL + """
SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS error
FROM r
"""


def flower_centre_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the rows against their per-species mean centres.

    The centres (one short row per species) are the only thing brought to
    the driver; the cost is one aggregate over the rows.
    """
    rows = _measured(flowers(spark, data_dir)).filter(F.col("label").isNotNull())
    centres = rows.groupBy("label").agg(*[F.avg(c).alias(c) for c in MEASUREMENTS]).collect()
    return clustering_cost(rows, MEASUREMENTS, [[r[c] for c in MEASUREMENTS] for r in centres])


FLOWER_CENTRE_COST_SQL = """
WITH f AS (
  SELECT * FROM flowers WHERE label IS NOT NULL AND sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL
    AND petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL
), c AS (
  SELECT label, avg(sepal_length_cm) a, avg(sepal_width_cm) b, avg(petal_length_cm) d, avg(petal_width_cm) e
  FROM f GROUP BY label
), m AS (
  SELECT f.flower_id,
         min((f.sepal_length_cm - c.a) ** 2 + (f.sepal_width_cm - c.b) ** 2
             + (f.petal_length_cm - c.d) ** 2 + (f.petal_width_cm - c.e) ** 2) AS d2
  FROM f, c GROUP BY f.flower_id
)
SELECT sum(d2) AS cost, count(*) AS n FROM m
"""


def flower_kmeans(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Centres, sizes and total cost of a seeded k-means run."""
    data = assemble_features(_measured(flowers(spark, data_dir)), MEASUREMENTS)
    model = fit_kmeans(data, k=k, max_iter=max_iter, seed=seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    cost = clustering_cost(data, MEASUREMENTS, centres).collect()[0]["cost"]
    sizes = model.transform(data).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size")
    )
    centre_rows = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centres)], "cluster int, c1 double, c2 double, c3 double, c4 double"
    )
    return (
        centre_rows.join(sizes, "cluster", "left")
        .select("cluster", "c1", "c2", "c3", "c4", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .withColumn("cost", F.lit(float(cost)))
    )


def flower_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Raw measurements projected on the top ``k`` principal components."""
    data = assemble_features(_measured(flowers(spark, data_dir)), MEASUREMENTS)
    model = project_pca(data, k, "features", "pca")
    arr = vector_to_array("pca")
    return model.transform(data).select("flower_id", *[F.get(arr, i).alias(f"pc{i + 1}") for i in range(k)])


def flower_random_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forest on a keyed 70/30 split; one predicted species per test flower."""
    rows = _measured(flowers(spark, data_dir)).filter(F.col("label").isNotNull())
    data = assemble_features(rows, MEASUREMENTS)
    train, test = train_test_split(data, [0.7, 0.3], seed, key="flower_id")
    model = fit_random_forest(train, "features", "label", seed=seed)
    return model.transform(test).select("flower_id", "label", F.col("prediction").cast("int").alias("prediction"))
