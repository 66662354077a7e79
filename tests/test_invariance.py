"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparkworks.operators.graph import cheapest_paths, connected_components, degrees, pagerank
from sparkworks.operators.metrics import area_under_pr, area_under_roc, weighted_f1
from sparkworks.operators.ranking import global_rank, top_k_per_group
from sparkworks.plans.feed import word_count
from tests.helpers import rows_of


def _edges(spark, parts):
    rnd = random.Random(21)
    rows = [(rnd.randrange(80), rnd.randrange(80), float(rnd.randint(1, 9))) for _ in range(400)]
    return spark.createDataFrame(rows, "src long, dst long, fare double").repartition(parts)


@pytest.mark.parametrize(
    "build",
    [
        lambda e: degrees(e),
        lambda e: connected_components(e),
        lambda e: pagerank(e).select("id", F.round("rank", 9).alias("rank")),
        lambda e: cheapest_paths(e, e.select(F.col("src").alias("id")).distinct(), 0),
        lambda e: global_rank(e.distinct(), [F.col("fare").desc(), F.col("src"), F.col("dst")]),
    ],
    ids=["degrees", "components", "pagerank", "cheapest_paths", "global_rank"],
)
def test_graph_and_ranking_results_ignore_partitioning(spark, build):
    assert rows_of(build(_edges(spark, 1))) == rows_of(build(_edges(spark, 7)))


def test_text_and_metric_results_ignore_partitioning(spark):
    rnd = random.Random(5)
    lines = [(i, " ".join(rnd.choice(["a", "B", "b", "c,", "Ü"]) for _ in range(rnd.randint(0, 6)))) for i in range(300)]
    scores = [(rnd.randint(0, 1), float(rnd.randint(0, 9)), rnd.randint(0, 2)) for _ in range(300)]
    for parts in (1, 7):
        text = spark.createDataFrame(lines, "line_id long, line string").repartition(parts)
        s = spark.createDataFrame(scores, "label int, score double, prediction int").repartition(parts)
        out = (
            rows_of(word_count(text)),
            rows_of(area_under_roc(s)),
            rows_of(area_under_pr(s)),
            rows_of(weighted_f1(s)),
            rows_of(top_k_per_group(s, ["label"], [F.col("score").desc(), F.col("prediction")], 3).select("label", "rank", "score")),
        )
        if parts == 1:
            first = out
    assert out == first
