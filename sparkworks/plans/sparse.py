"""Queries over LIBSVM lines: parsing, categorical slots, SVM, tree, neighbours."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.features import categorical_slots, project_pca, train_test_split
from sparkworks.operators.models import fit_decision_tree, fit_linear_svm, tree_rules
from sparkworks.operators.neighbours import approximate_neighbours, nearest_neighbours
from sparkworks.session import checkpoint_root, new_scratch_path, read_table
from sparkworks.sources.libsvm import parse_libsvm, with_feature_vector


def sparse_libsvm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines parsed into label, width and sparse 0-based entries."""
    return parse_libsvm(read_table(spark, data_dir, "sparse_lines"), "line", "line_id")


SPARSE_LIBSVM_PARSE_SQL = """
WITH t AS (
  SELECT line_id, regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS s FROM sparse_lines
), k AS (
  SELECT line_id, regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]+') AS p FROM t
  WHERE s <> '' AND NOT starts_with(s, '#')
), e AS (
  SELECT line_id, p[1]::DOUBLE AS label,
         list_transform(p[2:], lambda x: split_part(x, ':', 1)::INTEGER - 1) AS indices,
         list_transform(p[2:], lambda x: split_part(x, ':', 2)::DOUBLE) AS "values"
  FROM k
)
SELECT line_id, label, (SELECT max(list_max(indices)) + 1 FROM e)::INTEGER AS size, indices, "values" FROM e
"""


def sparse_categorical_slots(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Slots with at most ``max_categories`` values and their category numbers."""
    parsed = sparse_libsvm_parse(spark, data_dir)
    size = parsed.select("size").first()
    width = 0 if size is None else size["size"]
    return categorical_slots(parsed, width, max_categories).select("slot", "value", "category")


SPARSE_CATEGORICAL_SLOTS_SQL = """
WITH parsed AS (""" + SPARSE_LIBSVM_PARSE_SQL + """),
e AS (SELECT unnest(indices) AS slot, unnest("values") AS value FROM parsed),
rows_n AS (SELECT count(*) AS n FROM parsed),
width AS (SELECT max(size) AS size FROM parsed),
slots AS (SELECT range::INTEGER AS slot FROM range(0, (SELECT coalesce(size, 0) FROM width))),
explicit AS (SELECT slot, value, count(*) AS c FROM e GROUP BY slot, value),
present AS (SELECT slot, sum(c) AS p FROM explicit GROUP BY slot),
vals AS (
  SELECT slot, value FROM explicit
  UNION
  SELECT s.slot, 0.0 FROM slots s LEFT JOIN present p ON p.slot = s.slot
  WHERE coalesce(p.p, 0) < (SELECT n FROM rows_n)
),
kept AS (SELECT slot FROM vals GROUP BY slot HAVING count(*) <= 4)
SELECT slot, value,
       (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INTEGER AS category
FROM vals WHERE slot IN (SELECT slot FROM kept)
"""


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with an ML ``features`` vector."""
    return with_feature_vector(sparse_libsvm_parse(spark, data_dir))


def sparse_linear_svm(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Linear SVM on a keyed 60/40 split; raw margins of the test lines."""
    data = sparse_vectors(spark, data_dir)
    train, test = train_test_split(data, [0.6, 0.4], seed, key="line_id")
    model = fit_linear_svm(train, "features", "label", max_iter=100, reg=0.01)
    margin = F.get(vector_to_array("rawPrediction"), 1)
    return model.transform(test).select(
        "line_id",
        "label",
        margin.alias("margin"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def decision_tree_model(spark: SparkSession, data_dir: str, seed: int = 2024):
    """Indexers fitted on all lines, a depth-3 tree on a keyed 70/30 split."""
    data = sparse_vectors(spark, data_dir).withColumn("label_text", F.col("label").cast("string"))
    train, test = train_test_split(data, [0.7, 0.3], seed, key="line_id")
    model = fit_decision_tree(data, train, label="label_text", features="features", max_depth=3, max_categories=4)
    return model, test


def sparse_decision_tree(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Decoded tree predictions for the test lines.

    The tree's split rules are written as text, one rule per line, to
    ``rules_path`` (by default a new folder under the checkpoint root).
    """
    model, test = decision_tree_model(spark, data_dir)
    rules = spark.createDataFrame([(r,) for r in tree_rules(model)], "value string")
    rules.coalesce(1).write.mode("errorifexists").text(rules_path or new_scratch_path(spark, "tree-rules"))
    return model.transform(test).select(
        "line_id", F.col("label_text").alias("label"), F.col("predictedLabel").alias("predicted_label")
    )


def sparse_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split rules of the sparse-line decision tree, one per row in tree order."""
    model, _ = decision_tree_model(spark, data_dir)
    return spark.createDataFrame(list(enumerate(tree_rules(model), start=1)), "rule_no int, rule string")


def projected_split(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Keyed 70/30 split, projected on ``k`` components fitted on the training rows.

    Returns ``(train, test)`` as ``id, label, vec`` rows.
    """
    checkpoint_root(spark)
    # Frozen once: fitting and projecting read the parsed lines several times.
    data = sparse_vectors(spark, data_dir).checkpoint(eager=True)
    train, test = train_test_split(data, [0.7, 0.3], seed, key="line_id")
    model = project_pca(train, k, "features", "pca")

    def points(df: DataFrame) -> DataFrame:
        # Frozen once: the searches read the projected points several times.
        projected = model.transform(df).select(F.col("line_id").alias("id"), "label", vector_to_array("pca").alias("vec"))
        return projected.checkpoint(eager=True)

    return points(train), points(test)


def _knn_rows(test: DataFrame, found: DataFrame) -> DataFrame:
    return test.select(F.col("id").alias("line_id"), "label").join(
        found.withColumnRenamed("qid", "line_id"), "line_id", "inner"
    )


def sparse_pca_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1-nearest-neighbour labels in the 50-component projection."""
    train, test = projected_split(spark, data_dir)
    found = nearest_neighbours(test, train)
    return _knn_rows(test, found).select("line_id", "label", "neighbour_id", "distance", "prediction")


def sparse_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate neighbour labels from bucketed candidates (exact for rows without one)."""
    train, test = projected_split(spark, data_dir)
    found = approximate_neighbours(test, train)
    return _knn_rows(test, found).select("line_id", "neighbour_id", "distance", "prediction")
