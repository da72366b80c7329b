import numpy as np
from pyspark.sql import functions as F
import pytest

from kestrel.ml import models
from tests.conftest import rows_of


def _points(spark, folder):
    rows = models.load_points(spark, folder).collect()
    ids = np.array([r.point_id for r in rows])
    X = np.array([r.features for r in rows], dtype=float)
    y = np.array([r.label for r in rows])
    t = np.array([np.nan if r.target is None else r.target for r in rows])
    return ids, X, y, t


def test_kmeans_stable(spark, sf001):
    ids, X, _, _ = _points(spark, sf001)
    fit = {r.cluster: (np.array(r.centre), r.size) for r in models.kmeans_fit(spark, sf001).collect()}
    assert sum(s for _, s in fit.values()) == len(X)
    got = {r.point_id: (r.cluster, r.dist2) for r in models.kmeans_assign(spark, sf001).collect()}
    centres = {c: m for c, (m, _) in fit.items()}
    for pid, x in zip(ids, X):
        c, d2 = got[pid]
        own = np.sum((x - centres[c]) ** 2)
        assert abs(own - d2) <= 1e-6 * max(1.0, own)
        assert all(own <= np.sum((x - m) ** 2) * (1 + 1e-6) + 1e-9 for m in centres.values())
    for c, m in centres.items():
        members = X[[got[p][0] == c for p in ids]]
        assert np.allclose(members.mean(axis=0), m, rtol=1e-6, atol=1e-9)


def test_kmeans_cost_is_sum_of_distances(spark, sf001):
    ids, X, _, _ = _points(spark, sf001)
    fit = [np.array(r.centre) for r in models.kmeans_fit(spark, sf001).collect()]
    brute = sum(min(np.sum((x - m) ** 2) for m in fit) for x in X)
    row = models.kmeans_cost(spark, sf001).first()
    assert row.points == len(X) and row.clusters == len(fit)
    assert abs(row.cost - brute) <= 1e-6 * max(1.0, brute)


def test_segment_locations_stable(spark, sf001):
    rows = models.segment_locations(spark, sf001).collect()
    P = np.array([[r.qty, r.amount] for r in rows], dtype=float)
    lab = np.array([r.cluster for r in rows])
    assert len(set(lab)) >= 2
    means = {c: P[lab == c].mean(axis=0) for c in set(lab)}
    for p, c in zip(P, lab):
        own = np.sum((p - means[c]) ** 2)
        assert all(own <= np.sum((p - m) ** 2) * (1 + 1e-6) + 1e-9 for m in means.values())


def test_linear_regression_predict_exact(spark, sf001):
    _, X, _, t = _points(spark, sf001)
    ok = ~np.isnan(t)
    a, b = np.linalg.lstsq(X[ok][:, :2], t[ok], rcond=None)[0]
    r = models.linear_regression_predict(spark, sf001).first()
    assert np.allclose([r.a, r.b, r.prediction], [a, b, a + 3 * b], rtol=1e-8)


@pytest.mark.parametrize("penalty", ["l2", "l1", "none"])
def test_linear_regression_regularized_optimal(spark, sf001, penalty):
    ids, X, _, t = _points(spark, sf001)
    ok = ~np.isnan(t)
    test = (ids % 5 == 0) & ok
    train = (ids % 5 != 0) & ok
    r = models.linear_regression_regularized(spark, sf001, penalty=penalty).first()
    w = np.array(r.weights)
    Xt, yt, n = X[train], t[train], train.sum()

    def obj(v):
        base = np.sum((yt - Xt @ v) ** 2) / (2 * n)
        if penalty == "l2":
            return base + 0.005 * v @ v
        if penalty == "l1":
            return base + 0.01 * np.abs(v).sum()
        return base
    rng = np.random.default_rng(0)
    for _ in range(50):
        assert obj(w) <= obj(w + rng.normal(scale=1e-3, size=w.shape)) + 1e-12
    assert r.n_train == n and r.n_test == test.sum()
    assert np.isclose(r.test_rmse, np.sqrt(np.mean((t[test] - X[test] @ w) ** 2)))


def test_logistic_gradient_descent_matches_numpy(spark, sf001):
    _, X, y, _ = _points(spark, sf001)
    yy = np.where(y == 1, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    want = []
    for t in range(1, 6):
        s = 1 / (1 + np.exp(-yy * (X @ w)))
        w = w - (X * (yy * (s - 1))[:, None]).sum(axis=0)
        want.append(w.copy())
    got = models.logistic_gradient_descent(spark, sf001).collect()
    for r in got:
        ref = want[r.iteration - 1]
        assert abs(r.weight - ref[r.dim]) <= 1e-9 * max(1.0, np.abs(ref).max())


def test_logistic_regression_optimal(spark, sf001):
    ids, X, y, _ = _points(spark, sf001)
    tr = ids % 10 < 7
    w = np.zeros(X.shape[1])
    for _ in range(100):  # Newton's method on the mean logistic loss
        p = 1 / (1 + np.exp(-X[tr] @ w))
        g = X[tr].T @ (p - y[tr])
        h = (X[tr] * (p * (1 - p))[:, None]).T @ X[tr]
        w -= np.linalg.solve(h, g)
    got = {r.point_id: r.probability for r in models.logistic_regression(spark, sf001).collect()}
    for pid, x in zip(ids[~tr], X[~tr]):
        ref = 1 / (1 + np.exp(-x @ w))
        assert abs(got[pid] - ref) <= 1e-3 * ref


def test_trees_laws(spark, sf001):
    ids, X, y, _ = _points(spark, sf001)
    major = max(np.mean(y), 1 - np.mean(y))
    for fn in (models.decision_tree, models.random_forest):
        got = {r.point_id: r.prediction for r in fn(spark, sf001).collect()}
        acc = np.mean([got[p] == lab for p, lab in zip(ids, y)])
        assert acc >= major
    tree = {r.point_id: r.prediction for r in models.decision_tree(spark, sf001).collect()}
    regions = {tuple(x): tree[p] for p, x in zip(ids, X)}
    assert len(set(regions.values())) <= 2


def test_pca_and_svd(spark, sf001):
    ids, X, _, _ = _points(spark, sf001)
    cov = np.cov(X, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    comps = vecs[:, np.argsort(vals)[::-1][:3]]
    got = {r.point_id: np.array(r.pc) for r in models.pca_project(spark, sf001).collect()}
    ref = X @ comps
    for i, pid in enumerate(ids):
        assert np.allclose(np.abs(got[pid]), np.abs(ref[i]), rtol=1e-6, atol=1e-6)
    s = np.linalg.svd(X, compute_uv=False)
    rows = sorted(models.svd(spark, sf001).collect(), key=lambda r: r.idx)
    assert np.allclose([r.sigma for r in rows], s[:2], rtol=1e-9)


def test_chi_square_matches_brute_force(spark, sf001):
    import pandas as pd
    ids, X, y, _ = _points(spark, sf001)
    want = {}
    for j in range(X.shape[1]):
        table = pd.crosstab(X[:, j] / 2, y).to_numpy().astype(float)
        e = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / table.sum()
        want[j] = (((table - e) ** 2) / e).sum()
    scores = models.chi_square_scores(models.load_points(spark, sf001))
    for j, stat, dof, log_p in scores:
        assert np.isclose(stat, want[j], rtol=1e-9)
        assert dof == (len(np.unique(X[:, j] / 2)) - 1) * (len(np.unique(y)) - 1)
        assert 0.0 <= np.exp(log_p) <= 1.0
    chosen = sorted(j for j, _, _, _ in sorted(scores, key=lambda s: (s[3], s[0]))[:2])
    rows = {r.point_id: r.selected for r in models.chi_square_select(spark, sf001).collect()}
    for pid, x in zip(ids, X):
        assert np.allclose(rows[pid], x[chosen] / 2)


def test_split_random_repeatable(spark, sf001):
    a = {r.point_id: r.part for r in models.split_random(spark, sf001).collect()}
    b = {r.point_id: r.part for r in models.split_random(spark, sf001).repartition(7).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.8) <= 4 * np.sqrt(0.16 / n)


def test_frequent_itemsets_brute_force(spark, sf001):
    import itertools
    import math
    det = spark.read.parquet(f"{sf001}/stock_details.parquet").collect()
    baskets = {}
    for r in det:
        baskets.setdefault(r.order_id, set()).add(r.item_id)
    need = math.ceil(0.05 * len(baskets))
    counts = {}
    for b in baskets.values():
        for size in (1, 2):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] = counts.get(combo, 0) + 1
    want = {k: v for k, v in counts.items() if v >= need}
    got = {tuple(r.items): r.freq for r in models.frequent_itemsets(spark, sf001, 0.05).collect()}
    assert {k: v for k, v in got.items() if len(k) <= 2} == want


def test_libsvm_roundtrip_exact(spark, sf001):
    got = rows_of(models.libsvm_roundtrip(spark, sf001))
    pts = models.load_points(spark, sf001).select(
        F.col("label").cast("double"), F.transform("features", lambda v: v + 0.0).alias("features"))
    assert got == rows_of(pts)


def test_svd_left_factor(spark, sf001, tmp_path):
    ids, X, _, _ = _points(spark, sf001)
    out = str(tmp_path / "u")
    rows = sorted(models.svd(spark, sf001, out=out).collect(), key=lambda r: r.idx)
    U, s, Vt = np.linalg.svd(X, full_matrices=False)
    u = {r.point_id: (r.u1, r.u2) for r in spark.read.parquet(out).collect()}
    for i, r in enumerate(rows):
        v = np.array(r.v)
        assert np.isclose(abs(v @ Vt[i]), 1.0, atol=1e-8)
        col = np.array([u[p][i] for p in ids])
        assert np.isclose(abs(col @ U[:, i]), 1.0, atol=1e-6)
