"""Whitening must equal NumPy's on exact integers, whatever the split into tasks."""

import math

import numpy as np

from sparkworks.llm.whitening import cross_products, whitened

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def scaled_by_hand(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def test_bit_planes_count_products_exactly():
    rng = np.random.default_rng(5)
    for rows, width, top in ((1, 1, 1), (63, 3, 2), (130, 7, 1000), (70, 2, 1 << 45)):
        x = rng.integers(0, top, (rows, width))
        exact = x.astype(object)
        assert (cross_products(x) == exact.T @ exact).all()
    assert (cross_products(np.zeros((5, 2), np.int64)) == 0).all()


def test_whitened_components(spark):
    rng = np.random.default_rng(11)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    usable = vectors + vectors[:40] + [[0.0] * 20]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = [(k, v, "c", 1) for k, v in enumerate(usable + odd)] + [(None, vectors[0], "c", 1)]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(found) == (len(usable) + 1) * 16
    x = np.array([scaled_by_hand(v) for v in usable])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    own = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 17):
        got = np.array([own[k, component].whitened for k in range(len(usable))])
        want = expected[:, component - 1]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert math.isclose(own[0, component].explained, values[component - 1] / values.sum(), rel_tol=1e-9)
    for k, row in enumerate(x.tolist()):
        assert int(own[k, 1].deviation) == sum((n * c - int(s)) ** 2 for c, s in zip(row, sums, strict=True))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert own[None, 1].whitened == own[0, 1].whitened


def test_tables_without_variance_or_rows(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, None, "c", 1), (2, [], "c", 1)], SCHEMA)).count() == 0
    alike = whitened(spark.createDataFrame([(1, [0.5, 1.0], "c", 1), (2, [0.5, 1.0], "c", 1)], SCHEMA)).collect()
    assert {(r.vec_id, r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in alike} == {
        (v, c, 1, 0, None, 0.0) for v in (1, 2) for c in (1, 2)
    }
    # The largest float and a vector that is one entry short.
    large = whitened(spark.createDataFrame([(1, [3e38, 1.0], "c", 1), (2, [1.0], "c", 1), (3, [-3e38, 0.0], "c", 1)], SCHEMA)).collect()
    assert len(large) == 6 and all(r.n == 3 and int(r.deviation) > 0 for r in large)
