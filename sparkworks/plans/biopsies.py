"""Queries over tumour biopsies: cleaning, label index, a fixed rule, logistic models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.features import assemble_features, keyed_fold, label_index_table, train_test_split
from sparkworks.operators.metrics import area_under_roc, confusion_counts
from sparkworks.operators.models import cross_validated, fit_logistic, fit_logistic_elastic_net, fit_plain_tree, fit_random_forest
from sparkworks.operators.tables import drop_marked, drop_sentinel_rows
from sparkworks.session import checkpoint_root, read_table
from sparkworks.sources.delimited import parse_whitespace_table

SCORES = [
    "clump_thickness",
    "unif_cell_size",
    "unif_cell_shape",
    "marg_adhesion",
    "single_epith_cell_size",
    "bare_nuclei",
    "bland_chrom",
    "norm_nucleoli",
    "mitoses",
]
TABLE_COLUMNS = ["id", *SCORES, "class"]
MALIGNANT = 4


def biopsies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The biopsy table."""
    return read_table(spark, data_dir, "biopsies")


def biopsy_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values as text, indexed by frequency (most frequent gets 0.0)."""
    return label_index_table(biopsies(spark, data_dir), "class")


BIOPSY_LABEL_INDEX_SQL = """
SELECT value, freq, (row_number() OVER (ORDER BY freq DESC, value) - 1)::DOUBLE AS idx
FROM (SELECT CAST(class AS VARCHAR) AS value, count(*) AS freq FROM biopsies GROUP BY 1)
"""


def prepare_biopsies(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop '?' rows and every column not in ``keep``; scores as doubles; label 1.0 for malignant."""
    kept = drop_marked(df, "bare_nuclei", "?")
    return kept.select(
        *keep,
        *[F.col(c).try_cast("double").alias(c) for c in SCORES],
        F.when(F.col("class") == MALIGNANT, 1.0).otherwise(0.0).alias("label"),
    )


def biopsy_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biopsies ready for learning: no '?' rows, no id, double scores, 0/1 label."""
    return prepare_biopsies(biopsies(spark, data_dir))


BIOPSY_PREPARE_SQL = "SELECT " + ", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in SCORES) + """,
       CASE WHEN class = 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM biopsies WHERE bare_nuclei IS DISTINCT FROM '?'
"""


def biopsy_rule_confusion(spark: SparkSession, data_dir: str, min_thickness: int = 6) -> DataFrame:
    """Confusion counts of the rule 'clump_thickness >= 6 means malignant'."""
    rows = biopsies(spark, data_dir).select(
        F.when(F.col("class") == MALIGNANT, 1).otherwise(0).alias("label"),
        F.when(F.col("clump_thickness") >= min_thickness, 1).otherwise(0).alias("prediction"),
    )
    return confusion_counts(rows, "label", "prediction", 1)


BIOPSY_RULE_CONFUSION_SQL = """
WITH r AS (
  SELECT CASE WHEN class = 4 THEN 1 ELSE 0 END AS label,
         CASE WHEN clump_thickness >= 6 THEN 1 ELSE 0 END AS prediction FROM biopsies
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label <> prediction) AS wrong,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) END AS correct_ratio,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label <> prediction))::DOUBLE / count(*) END AS wrong_ratio
FROM r
"""


def read_aligned_biopsies(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Space-aligned biopsy text (with '.' for a missing score) to clean doubles.

    Every field becomes a double, '.' or blank becomes -1, and rows holding
    -1 or less in any column are dropped.
    """
    table = parse_whitespace_table(lines, TABLE_COLUMNS, line_col, sentinel=-1.0, marker=".")
    return drop_sentinel_rows(table, TABLE_COLUMNS, floor=-1.0)


def _metric_rows(spark: SparkSession, items: Sequence[tuple[str, float]], name: str = "metric") -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in items], f"{name} string, value double")


def logistic_biopsy_model(prepared: DataFrame, seed: int = 5043) -> tuple:
    """Penalised logistic model on a 70/30 split: (model, train, test)."""
    data = assemble_features(prepared, SCORES)
    train, test = train_test_split(data, [0.7, 0.3], seed)
    model = fit_logistic_elastic_net(train, "features", "label", max_iter=10, reg=0.3, l1_ratio=0.8)
    return model, train, test


def biopsy_logistic(spark: SparkSession, data_dir: str, seed: int = 5043) -> DataFrame:
    """Exact test ROC area, confusion cells, split sizes and weights of the model."""
    model, train, test = logistic_biopsy_model(biopsy_prepare(spark, data_dir), seed)
    scored = model.transform(test).select(
        "label",
        F.get(vector_to_array("probability"), 1).alias("score"),
        F.col("prediction"),
    )
    auc = area_under_roc(scored, "label", "score", 1.0).collect()[0]["auc"]
    cells = confusion_counts(scored, "label", "prediction", 1.0).collect()[0]
    items = [
        ("auc", auc),
        ("tp", cells["tp"]),
        ("tn", cells["tn"]),
        ("fp", cells["fp"]),
        ("fn", cells["fn"]),
        ("test_rows", cells["total"]),
        ("train_rows", train.count()),
        ("intercept", model.intercept),
    ]
    items += [(c, w) for c, w in zip(SCORES, model.coefficients.toArray())]
    return _metric_rows(spark, items)


def logistic_training_accuracy(table: DataFrame, feature_cols: Sequence[str], label_col: str = "class") -> DataFrame:
    """Unpenalised logistic model scored on its own rows: accuracy, rows, iterations.

    The label is 1.0 for the malignant class and 0.0 otherwise.
    """
    spark = table.sparkSession
    data = assemble_features(
        table.withColumn("label", F.when(F.col(label_col) == MALIGNANT, 1.0).otherwise(0.0)), feature_cols
    )
    model = fit_logistic(data, "features", "label", max_iter=100)
    scored = model.transform(data)
    acc = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    items = [("accuracy", acc["a"]), ("rows", acc["n"]), ("iterations", model.summary.totalIterations)]
    return _metric_rows(spark, items)


def biopsy_model_choice(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Confusion counts and accuracy of three malignancy models under cross-validation, and which to use.

    Samples of one patient code share a fold, so a re-examined sample is never judged by a model
    that has seen it.  The model of highest accuracy is chosen (ties: first name).
    """
    checkpoint_root(spark)
    table = biopsies(spark, data_dir)
    data = assemble_features(prepare_biopsies(table, keep=["id"]), SCORES)
    rows = data.select("features", "label", keyed_fold("id", seed, folds).alias("fold"))
    fits = {
        "logistic": lambda train: fit_logistic_elastic_net(train, "features", "label", max_iter=10, reg=0.3, l1_ratio=0.8),
        "tree": lambda train: fit_plain_tree(train, "features", "label", max_depth=3),
        "forest": lambda train: fit_random_forest(train, "features", "label", seed=seed),
    }
    scored = cross_validated(rows, fits, "fold")
    cell = lambda predicted, label: F.count_if((F.col("prediction") == predicted) & (F.col("label") == label))
    counts = scored.groupBy("model").agg(
        cell(1, 1).alias("tp"), cell(0, 0).alias("tn"), cell(1, 0).alias("fp"), cell(0, 1).alias("fn"), F.count(F.lit(1)).alias("n")
    )
    measured = counts.select("model", "tp", "tn", "fp", "fn", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))
    # Three rows at most.
    place = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), "model"))
    return measured.withColumn("chosen", place == 1)
