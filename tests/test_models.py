"""Model queries: properties on the sf0.01 tables and brute-force checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparkworks.operators.features import assemble_features
from sparkworks.operators.metrics import area_under_roc, weighted_f1
from sparkworks.operators.models import fit_kmeans
from sparkworks.operators.neighbours import approximate_neighbours, nearest_neighbours
from sparkworks.plans import biopsies, crabs, documents, exoplanets, feed, flowers, sparse

from tests.helpers import rows_of


def table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_least_squares_matches_numpy(spark, sf001):
    got = {r["term"]: r["value"] for r in crabs.crab_least_squares(spark, sf001).collect()}
    df = table(sf001, "crabs")
    x = np.column_stack([np.ones(len(df))] + [df[c].to_numpy() for c in crabs.MEASUREMENTS])
    y = np.trunc(df["age"].to_numpy())
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    for c, w in zip(crabs.MEASUREMENTS, coef[1:]):
        assert got[c] == pytest.approx(w, rel=1e-6, abs=1e-6)
    resid = y - x @ coef
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(resid**2)), rel=1e-6)
    assert got["r2"] == pytest.approx(1 - np.sum(resid**2) / np.sum((y - y.mean()) ** 2), rel=1e-6)
    res = crabs.crab_residuals(spark, sf001).agg(F.sum("residual"), F.count(F.lit(1))).collect()[0]
    assert abs(res[0]) < 1e-6 and res[1] == len(df)


def test_elastic_net_properties(spark, sf001):
    net = {r["term"]: r["value"] for r in crabs.crab_elastic_net(spark, sf001).collect()}
    ls = {r["term"]: r["value"] for r in crabs.crab_least_squares(spark, sf001).collect()}
    assert net["iterations"] <= 10
    assert 0 <= net["r2"] <= ls["r2"] + 1e-9
    assert net["rmse"] >= ls["rmse"] - 1e-9
    assert any(abs(net[c]) > 0 for c in crabs.MEASUREMENTS)
    model, _ = crabs.elastic_net_model(spark, sf001)
    history = list(model.summary.objectiveHistory)
    assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))


def test_keyed_split_is_stable_under_repartitioning(spark, sf001):
    a = crabs.crab_keyed_split(spark, sf001)
    b = crabs.crabs(spark, sf001).repartition(7)
    from sparkworks.operators.features import keyed_share

    b = b.select("crab_id", F.when(keyed_share("crab_id", 42) < 0.7, "train").otherwise("test").alias("part"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_biopsy_logistic_quality(spark, sf001):
    m = {r["metric"]: r["value"] for r in biopsies.biopsy_logistic(spark, sf001).collect()}
    n = biopsies.biopsy_prepare(spark, sf001).count()
    assert m["auc"] >= 0.9
    assert m["train_rows"] + m["test_rows"] == n
    assert 0.25 * n <= m["test_rows"] <= 0.35 * n
    assert m["tp"] + m["tn"] + m["fp"] + m["fn"] == m["test_rows"]


def test_flower_kmeans_properties(spark, sf001):
    out = flowers.flower_kmeans(spark, sf001).collect()
    df = table(sf001, "flowers").dropna(subset=flowers.MEASUREMENTS)
    assert sum(r["size"] for r in out) == len(df)
    data = assemble_features(flowers._measured(flowers.flowers(spark, sf001)), flowers.MEASUREMENTS)
    best = min(fit_kmeans(data, k=2, max_iter=20, seed=s).summary.trainingCost for s in range(10, 20))
    assert out[0]["cost"] <= 1.05 * best
    pts = df[flowers.MEASUREMENTS].to_numpy()
    centres = np.array([[r["c1"], r["c2"], r["c3"], r["c4"]] for r in sorted(out, key=lambda r: r["cluster"])])
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    for i, c in enumerate(centres):
        assert np.allclose(pts[nearest == i].mean(axis=0), c, atol=1e-6)


def test_flower_pca_matches_numpy_up_to_sign(spark, sf001):
    got = flowers.flower_pca(spark, sf001).toPandas().sort_values("flower_id")
    df = table(sf001, "flowers").dropna(subset=flowers.MEASUREMENTS).sort_values("flower_id")
    x = df[flowers.MEASUREMENTS].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    proj = x @ vecs[:, order]
    for i in range(3):
        ours = got[f"pc{i + 1}"].to_numpy()
        sign = np.sign(ours @ proj[:, i])
        assert np.allclose(ours, sign * proj[:, i], rtol=1e-6, atol=1e-6)


def test_forests_beat_their_thresholds(spark, sf001):
    fl = flowers.flower_random_forest(spark, sf001)
    assert weighted_f1(fl).collect()[0]["weighted_f1"] >= 0.8
    ex = exoplanets.exoplanet_random_forest(spark, sf001)
    n = exoplanets.exoplanet_features_prepare(spark, sf001).count()
    assert weighted_f1(ex).collect()[0]["weighted_f1"] >= 0.65
    assert 0.3 * n <= ex.count() <= 0.5 * n


def test_linear_svm_auc(spark, sf001):
    out = sparse.sparse_linear_svm(spark, sf001)
    n = sparse.sparse_libsvm_parse(spark, sf001).count()
    assert area_under_roc(out, "label", "margin", 1.0).collect()[0]["auc"] >= 0.9
    assert 0.3 * n <= out.count() <= 0.5 * n


def test_decision_tree_beats_majority(spark, sf001):
    out = sparse.sparse_decision_tree(spark, sf001).toPandas()
    acc = (out["label"] == out["predicted_label"]).mean()
    assert acc > out["label"].value_counts(normalize=True).max()
    assert set(out["predicted_label"]) <= {"0.0", "1.0"}
    rules = sparse.sparse_tree_rules(spark, sf001).collect()
    assert rules and any("If (feature" in r["rule"] for r in rules)


def test_categorical_slots_brute_force(spark, sf001):
    parsed = sparse.sparse_libsvm_parse(spark, sf001).toPandas()
    size = int(parsed["size"].iloc[0])
    dense = np.zeros((len(parsed), size))
    for i, (idx, vals) in enumerate(zip(parsed["indices"], parsed["values"])):
        dense[i, list(idx)] = vals
    want = set()
    for slot in range(size):
        values = sorted(set(dense[:, slot]))
        if len(values) <= 4:
            ordered = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
            want |= {(slot, v, c) for c, v in enumerate(ordered)}
    got = {(r["slot"], r["value"], r["category"]) for r in sparse.sparse_categorical_slots(spark, sf001).collect()}
    assert got == want


def test_neighbours_exact_and_approximate(spark, sf001):
    train, test = sparse.projected_split(spark, sf001)
    exact = {r["line_id"]: r for r in sparse.sparse_pca_knn(spark, sf001).collect()}
    tr = train.toPandas()
    te = test.toPandas()
    a = np.stack(tr["vec"].to_numpy())
    ids = tr["id"].to_numpy()
    for _, q in te.iterrows():
        d = np.sqrt(((a - np.asarray(q["vec"])) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))
        assert exact[q["id"]]["neighbour_id"] == ids[order[0]]
        assert exact[q["id"]]["distance"] == pytest.approx(d[order[0]], rel=1e-9)
    unbounded = {r["qid"]: r["neighbour_id"] for r in nearest_neighbours(test, train).collect()}
    assert unbounded == {k: v["neighbour_id"] for k, v in exact.items()}
    approx = {r["line_id"]: r for r in sparse.sparse_knn_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    close = sum(approx[k]["distance"] <= 1.1 * exact[k]["distance"] + 1e-12 for k in exact)
    assert close >= 0.95 * len(exact)
    labels = {r["id"]: r["label"] for r in te.to_dict("records")}
    acc_exact = np.mean([exact[k]["prediction"] == labels[k] for k in exact])
    acc_approx = np.mean([approx[k]["prediction"] == labels[k] for k in exact])
    assert abs(acc_exact - acc_approx) <= 0.02
    majority = pd.Series(list(labels.values())).value_counts(normalize=True).max()
    assert acc_exact > majority


def test_text_classifier_reload_and_quality(spark, sf001, scratch):
    from sparkworks.operators.features import train_test_split
    from sparkworks.operators.models import fit_text_classifier, save_and_load_model

    labelled, unlabelled = documents.labelled_documents(spark, sf001)
    train, held = train_test_split(labelled, [0.8, 0.2], 7, key="doc_id")
    model = fit_text_classifier(train)
    reloaded = save_and_load_model(model, os.path.join(scratch, "m"))
    p1 = model.transform(held).select("doc_id", F.get(vector_to_array("probability"), 1).alias("p"))
    p2 = reloaded.transform(held).select("doc_id", F.get(vector_to_array("probability"), 1).alias("q"))
    both = p1.join(p2, "doc_id").collect()
    assert all(abs(r["p"] - r["q"]) < 1e-12 for r in both)
    scored = model.transform(held).select("label", F.get(vector_to_array("probability"), 1).alias("score"))
    assert area_under_roc(scored, "label", "score", 1.0).collect()[0]["auc"] >= 0.8
    out = documents.document_text_classifier(spark, sf001)
    assert out.count() == unlabelled.count()


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain 32-bit MurmurHash3 (x86 variant), returned as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_term_hashing_matches_murmur3(spark, sf001):
    tokens = feed.feed_tokenize(spark, sf001).collect()
    want = {}
    for r in tokens:
        for t in r["tokens"]:
            key = (r["line_id"], murmur3_32(t.encode("utf-8")) % 1000)
            want[key] = want.get(key, 0.0) + 1.0
    got = {(r["line_id"], r["bucket"]): r["tf"] for r in feed.feed_term_hashing(spark, sf001).collect()}
    assert got == want


def test_tree_rules_and_least_squares_model_are_written(spark, sf001, scratch):
    from pyspark.ml import PipelineModel

    rules_dir = os.path.join(scratch, "rules")
    sparse.sparse_decision_tree(spark, sf001, rules_path=rules_dir)
    lines = [r["value"] for r in spark.read.text(rules_dir).collect()]
    assert lines and all(line.strip() for line in lines)
    model_dir = os.path.join(scratch, "ls")
    crabs.crab_least_squares(spark, sf001, model_path=model_dir)
    reloaded = PipelineModel.load(model_dir)
    out = reloaded.transform(crabs._training_rows(spark, sf001)).select("prediction").count()
    assert out == len(table(sf001, "crabs"))


def test_exact_neighbours_for_far_queries(spark):
    import random

    rnd = random.Random(3)
    train_rows = [(i, float(i % 2), [rnd.uniform(0, 1) for _ in range(4)]) for i in range(300)]
    # The first query lies far outside the training range.
    test_rows = [(1000, 0.0, [50.0, -40.0, 3.0, 9.0]), (1001, 1.0, [0.5, 0.5, 0.5, 0.5])]
    train = spark.createDataFrame(train_rows, "id long, label double, vec array<double>")
    test = spark.createDataFrame(test_rows, "id long, label double, vec array<double>")
    got = {r["qid"]: r for r in nearest_neighbours(test, train).collect()}
    for qid, _, q in test_rows:
        d = sorted(((sum((a - b) ** 2 for a, b in zip(q, v)) ** 0.5, i) for i, _, v in train_rows))
        assert got[qid]["neighbour_id"] == d[0][1]
        assert got[qid]["distance"] == pytest.approx(d[0][0])


@pytest.mark.parametrize("n", [1_000, 10_000])
def test_neighbours_stay_close_as_training_rows_grow(spark, n):
    rng = np.random.default_rng(n)
    spread = np.geomspace(10, 0.5, 20)
    points = rng.normal(size=(n, 20)) * spread
    points[0] = 1e6  # an outlier
    points[1 : n // 4] = points[1]  # many equal rows
    asked = rng.normal(size=(200, 20)) * spread
    schema = "id long, label double, vec array<double>"
    frame = lambda a: spark.createDataFrame([(k, 0.0, v) for k, v in enumerate(a.tolist())], schema)
    train, test = frame(points), frame(asked)
    gaps = np.array([np.linalg.norm(points - q, axis=1) for q in asked])
    exact = {r.qid: r for r in nearest_neighbours(test, train).collect()}
    assert [exact[k].neighbour_id for k in range(200)] == gaps.argmin(axis=1).tolist()
    near = {r.qid: r.distance for r in approximate_neighbours(test, train).collect()}
    assert np.mean([near[k] <= 1.1 * gaps[k].min() for k in range(200)]) >= 0.95


def test_exact_neighbours_meet_in_bounded_groups(spark, monkeypatch):
    """In many dimensions most points stay in reach; they meet in blocks, and ties still go to the smaller id."""
    from sparkworks.operators import neighbours

    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 50)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 100)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 9, (600, 30)).astype(float)
    points[1::2] = -points[::2]
    asked = np.concatenate([np.zeros((1, 30)), rng.integers(-9, 9, (150, 30)).astype(float)])
    schema = "id long, label double, vec array<double>"
    train = spark.createDataFrame([(i, float(i % 2), v.tolist()) for i, v in enumerate(points)], schema)
    test = spark.createDataFrame([(i, 0.0, v.tolist()) for i, v in enumerate(asked)], schema)
    squared = ((asked[:, None] - points) ** 2).sum(axis=2)
    got = {r.qid: (r.neighbour_id, r.distance) for r in nearest_neighbours(test, train).collect()}
    assert got == {i: (int(row.argmin()), float(np.sqrt(row.min()))) for i, row in enumerate(squared)}
    blocks = neighbours._blocks(points[:40], np.full(40, 30))
    assert sorted(np.concatenate(blocks)) == list(range(40)) and max(map(len, blocks)) <= 3


def test_neighbours_without_training_rows(spark):
    schema = "id long, label double, vec array<double>"
    test, train = spark.createDataFrame([(1, 0.0, [1.0]), (2, 0.0, None)], schema), spark.createDataFrame([], schema)
    assert nearest_neighbours(test, train).count() == approximate_neighbours(test, train).count() == 0


@pytest.mark.parametrize("n", [10_000, 200_000])
def test_rows_scored_per_query_grow_with_the_square_root(spark, n):
    from sparkworks.operators.neighbours import NEAR_CELLS, deal_to_cells

    # A third of the rows lie in one dense spot.
    dense = F.when(F.col("id") % 3 == 0, 0.01).otherwise(1.0)
    frame = lambda rows, seed: spark.range(rows, numPartitions=8).select(
        "id", F.lit(0.0).alias("label"), F.array(*[F.randn(seed + k) * dense for k in range(20)]).alias("vec")
    )
    train, test = frame(n, 1).checkpoint(), frame(200, 100).checkpoint()
    cells = deal_to_cells(train)
    sizes = np.zeros(len(cells.centres))
    for cell, size in cells.points.groupBy("cell").count().collect():
        sizes[cell] = size
    assert sizes.sum() == n and sizes.max() <= 2 * math.sqrt(n) + 2
    asked = np.array([r[0] for r in test.select("vec").collect()])
    gaps = np.linalg.norm(asked[:, None] - cells.centres, axis=2)
    scored = sizes[np.argsort(gaps, axis=1)[:, :NEAR_CELLS]].sum(axis=1)
    assert scored.mean() < 1.3 * NEAR_CELLS * math.sqrt(n)
    points = train.select("vec").toArrow()["vec"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    exact = np.array([np.linalg.norm(points - q, axis=1).min() for q in asked])
    found = {r.qid: r.distance for r in approximate_neighbours(test, train).collect()}
    ids = [r[0] for r in test.select("id").collect()]
    close = [found[k] <= 1.1 * best + 1e-12 for k, best in zip(ids, exact, strict=True)]
    assert np.mean(close) >= 0.95


def test_model_choice_counts_every_sample_once(spark, sf001):
    prepared = biopsies.biopsy_prepare(spark, sf001)
    total, malignant = prepared.count(), prepared.where("label = 1").count()
    rows = {r.model: r for r in biopsies.biopsy_model_choice(spark, sf001).collect()}
    assert set(rows) == {"logistic", "tree", "forest"}
    for r in rows.values():
        assert r.tp + r.tn + r.fp + r.fn == total and r.tp + r.fn == malignant
        assert r.accuracy == pytest.approx((r.tp + r.tn) / total)
    (chosen,) = [r for r in rows.values() if r.chosen]
    assert chosen.accuracy == max(r.accuracy for r in rows.values()) > max(malignant, total - malignant) / total


def test_cross_validation_never_learns_from_the_own_fold(spark):
    from sparkworks.operators.models import cross_validated

    class Seen:
        """Predicts how many of its training rows had a row's fold."""

        def __init__(self, train):
            self.folds = [r.fold for r in train.select("fold").collect()]

        def transform(self, rows):
            return rows.withColumn("prediction", F.when(F.col("fold").isin(self.folds), 1.0).otherwise(0.0))

    rows = spark.createDataFrame([(k % 3, float(k % 2)) for k in range(12)], "fold int, label double")
    found = cross_validated(rows, {"a": Seen, "b": Seen}, "fold")
    assert found.count() == 24 and found.where("prediction > 0").count() == 0
    # One label in the other folds, and no other fold at all.
    one_sided = spark.createDataFrame([(0, 1.0), (1, 0.0), (1, 0.0)], "fold int, label double")
    assert rows_of(cross_validated(one_sided, {"a": Seen}, "fold").select("label", "prediction")) == [(0.0, 1.0), (0.0, 1.0), (1.0, 0.0)]
    assert rows_of(cross_validated(rows.where("fold = 0"), {"a": Seen}, "fold").select("prediction").distinct()) == [(None,)]
    assert cross_validated(rows.limit(0), {"a": Seen}, "fold").count() == 0


def test_late_forecast_scores_every_later_flight(spark, data_root):
    from sparkworks.plans.late_flights import flight_late_forecast

    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        if not os.path.isdir(data_dir):
            continue
        scored = flight_late_forecast(spark, data_dir).cache()
        flights = table(data_dir, "flights").drop_duplicates()
        days = pd.to_numeric(flights["dofm"], errors="coerce")
        later = flights[(days > 21) & flights["arrdelay"].notna()]
        assert scored.count() == len(later)
        assert scored.where("late = 1").count() == (later["arrdelay"] >= 15).sum()
        assert scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
        assert area_under_roc(scored, "late", "probability", 1).first()["auc"] >= 0.8


def test_candidates_score_every_signal(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        if not os.path.isdir(data_dir):
            continue
        scored = exoplanets.exoplanet_candidates(spark, data_dir).cache()
        assert sorted(r[0] for r in scored.select("loc_rowid").collect()) == sorted(table(data_dir, "exoplanets")["loc_rowid"])
        assert scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
        decided = scored.where("koi_disposition IS NOT NULL").withColumn("label", (F.col("koi_disposition") == 1).cast("int"))
        assert area_under_roc(decided, "label", "probability", 1).first()["auc"] >= 0.75


def test_candidates_without_two_outcomes(spark, scratch):
    schema = "loc_rowid int, koi_disposition int, koi_duration double, koi_depth double, koi_model_snr double"
    for name, outcome, share in (("none", None, 0.5), ("planets", 1, 1.0)):
        rows = [(k, outcome if k else None, 1.0 * k, None, float("nan")) for k in range(6)]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/exoplanets.parquet")
        found = exoplanets.exoplanet_candidates(spark, f"{scratch}/{name}").collect()
        assert len(found) == 6 and {r["probability"] for r in found} == {share}
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/exoplanets.parquet")
    assert exoplanets.exoplanet_candidates(spark, f"{scratch}/empty").count() == 0
