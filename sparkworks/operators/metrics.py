"""Model evaluation as DataFrame aggregates.

Metrics take a table of labels and predictions (or scores), so they work on
any model's output and on fixed rules alike.  Each returns a small DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.ranking import running_sums


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rmse = sqrt(SSE / n)`` and ``r2 = 1 - SSE / SST`` in one pass."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = pred.agg(
        F.sum(err * err).alias("sse"),
        F.count(F.lit(1)).alias("n"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    return agg.select(
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"),
    )


def residuals(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Adds ``residual = label - prediction``."""
    return pred.withColumn("residual", F.col(label).cast("double") - F.col(prediction).cast("double"))


def training_history(spark: SparkSession, model) -> DataFrame:
    """``iteration, objective`` of a fitted linear or logistic model."""
    history = list(model.summary.objectiveHistory)
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double"
    )


def coefficient_table(
    spark: SparkSession, model, cols: Sequence[str], intercept_term: str = "intercept"
) -> DataFrame:
    """``term, weight``: the intercept, then one weight per feature column."""
    rows = [(intercept_term, float(model.intercept))]
    rows += [(c, float(w)) for c, w in zip(cols, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by each class's share of labels, plus ``n``.

    Rows are first reduced to one count per (label, prediction) cell, so all
    later work is on a table of at most classes-squared rows.
    """
    cells = pred.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    actual = cells.groupBy(F.col("l").alias("k")).agg(F.sum("c").alias("actual"))
    predicted = cells.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    hits = cells.filter(F.col("l") == F.col("p")).select(F.col("l").alias("k"), F.col("c").alias("tp"))
    per_class = actual.join(predicted, "k", "left").join(hits, "k", "left").fillna(0, ["predicted", "tp"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.agg(
        (F.sum(f1 * F.col("actual")) / F.sum("actual")).alias("weighted_f1"),
        F.sum("actual").cast("long").alias("n"),
    )


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, and its complement."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return pred.agg(F.avg(hit).alias("accuracy")).select(
        "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error")
    )


def confusion_counts(
    pred: DataFrame, label: str = "label", prediction: str = "prediction", positive=1
) -> DataFrame:
    """Total, correct, wrong, the four confusion cells and two ratios, one pass."""
    l_pos = F.col(label) == F.lit(positive)
    p_pos = F.col(prediction) == F.lit(positive)
    agg = pred.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
        F.count_if(F.col(label) != F.col(prediction)).alias("wrong"),
        F.count_if(p_pos & l_pos).alias("tp"),
        F.count_if(~p_pos & ~l_pos).alias("tn"),
        F.count_if(p_pos & ~l_pos).alias("fp"),
        F.count_if(~p_pos & l_pos).alias("fn"),
    )
    return agg.select(
        "*",
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("correct_ratio"),
        F.try_divide(F.col("wrong").cast("double"), F.col("total")).alias("wrong_ratio"),
    )


def _score_cells(scored: DataFrame, label: str, score: str, positive) -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    rows = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == F.lit(positive)).cast("double").alias("pos"),
        F.count_if(F.col(label) != F.lit(positive)).cast("double").alias("neg"),
    )


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """Exact ROC area (ties count one half), with ``n_pos`` and ``n_neg``.

    Rows collapse to one per distinct score; running negative counts in score
    order come from a distributed sort with per-partition offsets.  The area is
    ``sum(pos * (negatives below + neg / 2)) / (P * N)``, null when a class is
    empty.
    """
    cells = _score_cells(scored, label, score, positive)
    ordered = running_sums(cells, [F.col("s").asc()], ["neg"])
    contrib = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)
    agg = ordered.agg(
        F.sum(contrib).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
    )
    return agg.select(
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("u") / (F.col("p") * F.col("q"))).alias("auc"),
        F.coalesce(F.col("p"), F.lit(0.0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("q"), F.lit(0.0)).cast("long").alias("n_neg"),
    )


def area_under_pr(scored: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """Exact trapezoid area under precision against recall.

    Thresholds are the distinct scores, highest first; the curve starts at
    recall 0 with the precision of the first threshold.  Each threshold's
    previous point is its own cumulative counts minus its own cell, so no
    lag across rows is needed.
    """
    cells = _score_cells(scored, label, score, positive)
    total_pos = cells.agg(F.sum("pos")).collect()[0][0] or 0.0
    if total_pos == 0:
        return cells.sparkSession.createDataFrame([(None,)], "pr_auc double")
    ordered = running_sums(cells, [F.col("s").desc()], ["pos", "neg"])
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    precision0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(precision)
    area = (tp - tp0) / F.lit(total_pos) * (precision + precision0) / 2.0
    return ordered.agg(F.sum(area).alias("pr_auc"))


def clustering_cost(df: DataFrame, feature_cols: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Sum of squared distances to the nearest centre, and the row count.

    ``centers`` are model parameters (k short lists), inlined as literals, so
    each row is scored without a join.
    """
    dists = [
        sum(
            ((F.col(c).cast("double") - F.lit(float(v))) ** 2 for c, v in zip(feature_cols, center)),
            F.lit(0.0),
        )
        for center in centers
    ]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return df.agg(F.sum(nearest).alias("cost"), F.count(F.lit(1)).alias("n"))
