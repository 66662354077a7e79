"""Queries over exoplanet transit signals: features, exact curve areas, a forest, candidates."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.features import assemble_features, keyed_fold, train_test_split
from sparkworks.operators.metrics import area_under_pr, area_under_roc
from sparkworks.operators.models import fit_random_forest
from sparkworks.session import read_table


def exoplanets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exoplanet signal table."""
    return read_table(spark, data_dir, "exoplanets")


def prepare_exoplanets(df: DataFrame) -> DataFrame:
    """Integer label and three single-precision features; incomplete rows dropped."""
    out = df.select(
        "loc_rowid",
        F.col("koi_disposition").cast("int").alias("label"),
        F.col("koi_duration").cast("float").alias("x1"),
        F.col("koi_depth").cast("float").alias("x2"),
        F.col("koi_model_snr").cast("float").alias("x3"),
    )
    keep = F.col("label").isNotNull()
    for c in ("x1", "x2", "x3"):
        keep = keep & F.col(c).isNotNull() & ~F.isnan(c)
    return out.filter(keep)


def exoplanet_features_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete exoplanet rows with an integer label and three float features."""
    return prepare_exoplanets(exoplanets(spark, data_dir))


EXOPLANET_FEATURES_PREPARE_SQL = """
SELECT loc_rowid, koi_disposition::INTEGER AS label, koi_duration::FLOAT AS x1,
       koi_depth::FLOAT AS x2, koi_model_snr::FLOAT AS x3
FROM exoplanets
WHERE koi_disposition IS NOT NULL
  AND koi_duration IS NOT NULL AND NOT isnan(koi_duration::FLOAT)
  AND koi_depth IS NOT NULL AND NOT isnan(koi_depth::FLOAT)
  AND koi_model_snr IS NOT NULL AND NOT isnan(koi_model_snr::FLOAT)
"""


def _snr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        exoplanets(spark, data_dir)
        .filter(F.col("koi_disposition").isNotNull() & F.col("koi_model_snr").isNotNull())
        .select(
            F.when(F.col("koi_disposition") == 1, 1).otherwise(0).alias("label"),
            F.col("koi_model_snr").alias("score"),
        )
    )


def exoplanet_snr_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of signal-to-noise as a score for confirmed planets."""
    return area_under_roc(_snr_scores(spark, data_dir), "label", "score", 1)


_SNR_CELLS = """
WITH r AS (
  SELECT CASE WHEN koi_disposition = 1 THEN 1 ELSE 0 END AS l, koi_model_snr AS s
  FROM exoplanets WHERE koi_disposition IS NOT NULL AND koi_model_snr IS NOT NULL
), g AS (
  SELECT s, sum(l)::DOUBLE AS pos, sum(1 - l)::DOUBLE AS neg FROM r GROUP BY s
)
"""

EXOPLANET_SNR_ROC_AUC_SQL = _SNR_CELLS + """
, c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg
FROM c
"""


def exoplanet_snr_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area of signal-to-noise for confirmed planets."""
    return area_under_pr(_snr_scores(spark, data_dir), "label", "score", 1)


EXOPLANET_SNR_PR_AUC_SQL = _SNR_CELLS + """
, c AS (
  SELECT pos, neg,
         sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS p_all
  FROM g
), pts AS (
  SELECT tp, fp, tp - pos AS tp0, fp - neg AS fp0, p_all, tp / (tp + fp) AS prec FROM c
)
SELECT sum((tp - tp0) / p_all * (prec + CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) ELSE prec END) / 2.0) AS pr_auc
FROM pts
"""


def exoplanet_random_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forest on a keyed 60/40 split; one prediction per test signal."""
    data = assemble_features(exoplanet_features_prepare(spark, data_dir), ["x1", "x2", "x3"])
    train, test = train_test_split(data, [0.6, 0.4], seed, key="loc_rowid")
    model = fit_random_forest(train, "features", "label", seed=seed)
    return model.transform(test).select("loc_rowid", "label", F.col("prediction").cast("int").alias("prediction"))


MEASUREMENTS = ["koi_duration", "koi_depth", "koi_model_snr"]


def exoplanet_candidates(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """How likely each signal is a planet, learned from the decided ones.

    Undecided signals are scored by a forest over all decided ones.  Each decided signal is
    scored by a forest that left its fold out, so its score shows how far the others can be
    trusted.  A missing measurement is marked as such.  Where only one outcome, or none, is
    there to learn from, every signal takes that share of planets (one half without any).
    """
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    rows = exoplanets(spark, data_dir).select(
        "loc_rowid",
        "koi_disposition",
        (F.col("koi_disposition") == 1).cast("int").alias("label"),
        F.when(F.col("koi_disposition").isNull(), -1).otherwise(keyed_fold("loc_rowid", seed, folds)).alias("fold"),
        *[F.coalesce(value(c), F.lit(0.0)).alias(c) for c in MEASUREMENTS],
        *[value(c).isNull().cast("double").alias(f"no_{c}") for c in MEASUREMENTS],
    )
    data = assemble_features(rows, [*MEASUREMENTS, *[f"no_{c}" for c in MEASUREMENTS]])
    # One row for each fold.
    sizes = {r["fold"]: r for r in rows.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("planets")).collect()}
    scored = []
    for fold in sorted(sizes):
        others = [r for f, r in sizes.items() if f not in (fold, -1)]
        n, planets = sum(r["n"] for r in others), sum(r["planets"] for r in others)
        own = data.where(F.col("fold") == fold)
        if planets in (0, n):
            probability = F.lit(planets / n if n else 0.5)
        else:
            own = fit_random_forest(data.where((F.col("fold") != fold) & (F.col("fold") != -1)), "features", "label", seed=seed).transform(own)
            probability = F.get(vector_to_array("probability"), 1)
        scored.append(own.select("loc_rowid", "koi_disposition", probability.alias("probability")))
    return reduce(DataFrame.unionAll, scored or [rows.select("loc_rowid", "koi_disposition", F.lit(0.5).alias("probability"))])
