"""Metrics and ordering helpers against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparkworks.operators.metrics import (
    accuracy,
    area_under_pr,
    area_under_roc,
    clustering_cost,
    confusion_counts,
    regression_metrics,
    weighted_f1,
)
from sparkworks.operators.ranking import global_rank, running_sums, top_k_per_group
from sparkworks.operators.tables import arg_max, describe_columns


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_pr(rows):
    p_all = sum(1 for l, _ in rows if l == 1)
    thresholds = sorted({s for _, s in rows}, reverse=True)
    pts = []
    for t in thresholds:
        tp = sum(1 for l, s in rows if s >= t and l == 1)
        fp = sum(1 for l, s in rows if s >= t and l == 0)
        pts.append((tp / p_all, tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return area


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_curve_areas(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 25))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(5)
    roc = area_under_roc(df).collect()[0]
    assert roc["auc"] == pytest.approx(brute_auc(rows))
    assert roc["n_pos"] + roc["n_neg"] == 400
    assert area_under_pr(df).collect()[0]["pr_auc"] == pytest.approx(brute_pr(rows))


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert area_under_roc(df).collect()[0]["auc"] is None


def test_weighted_f1_accuracy_and_confusion(spark):
    rows = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 2), (2, 3)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    f1 = weighted_f1(df).collect()[0]
    per_class = {0: (1.0, 0.5), 1: (2 / 4, 1.0), 2: (1.0, 1 / 3)}
    weights = {0: 2, 1: 2, 2: 3}
    want = sum(2 * p * r / (p + r) * weights[c] for c, (p, r) in per_class.items()) / 7
    assert f1["weighted_f1"] == pytest.approx(want) and f1["n"] == 7
    acc = accuracy(df).collect()[0]
    assert acc["accuracy"] == pytest.approx(4 / 7) and acc["error"] == pytest.approx(3 / 7)
    binary = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    c = confusion_counts(binary).collect()[0]
    assert (c["tp"], c["tn"], c["fp"], c["fn"], c["correct"], c["wrong"]) == (1, 2, 1, 1, 3, 2)


def test_regression_metrics_and_cost(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    m = regression_metrics(df).collect()[0]
    assert m["rmse"] == pytest.approx((0.5 / 3) ** 0.5)
    assert m["r2"] == pytest.approx(1 - 0.5 / 2.0)
    pts = spark.createDataFrame([(0.0, 0.0), (0.2, 0.0), (9.0, 9.0)], "x double, y double")
    cost = clustering_cost(pts, ["x", "y"], [[0.1, 0.0], [9.0, 9.0]]).collect()[0]
    assert cost["cost"] == pytest.approx(0.02) and cost["n"] == 3


def test_global_rank_and_running_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "rank").collect()
    expect = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r["id"]: r["rank"] for r in ranked} == expect
    sums = running_sums(df, [F.col("id").asc()], ["v"]).collect()
    acc, want = 0, {}
    for i, v in sorted(rows):
        acc += v
        want[i] = acc
    assert {r["id"]: r["cum_v"] for r in sums} == want


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", f"w{i % 300}", i % 17) for i in range(3000)] + [("cold", "a", 1), ("cold", "b", 2)]
    df = spark.createDataFrame(rows, "g string, word string, n long").groupBy("g", "word").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("word").asc()], 3, "rank").collect()
    local = {}
    for r in df.collect():
        local.setdefault(r["g"], []).append((-r["n"], r["word"]))
    want = {(g, i + 1): w for g, items in local.items() for i, (_, w) in enumerate(sorted(items)[:3])}
    assert {(r["g"], r["rank"]): r["word"] for r in got} == want


def test_arg_max_and_describe(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (2, 4.0), (4, None)], "id long, v double")
    assert arg_max(df, "id", "v").collect()[0]["id"] == 1
    d = describe_columns(df, ["v"]).collect()[0]
    assert (d["n"], d["min"], d["max"]) == (3, 4.0, 5.0)
    assert d["stddev"] == pytest.approx(0.5773502691896257)
