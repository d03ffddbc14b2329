"""Grouped fits against brute-force NumPy solutions on rows built here."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators import least_squares as ls


def _frame(spark, groups):
    rows = [(g, float(y), [float(v) for v in x]) for g, (X, Y) in groups.items() for x, y in zip(X, Y)]
    return spark.createDataFrame(rows, "g bigint, label double, features array<double>")


def _objective(X, y, b, b0, lam=0.3, alpha=0.8):
    s = X.std(axis=0)
    sy = y.std()
    r = y - b0 - X @ b
    return (r @ r) / (2 * len(y)) + lam * alpha * np.sum(s * np.abs(b)) + lam * (1 - alpha) / (2 * sy) * np.sum((s * b) ** 2)


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(7)
    groups = {}
    # A large group, small groups, a constant feature, a collinear pair, an exact line.
    X = rng.normal(size=(3000, 3)) * [1, 100, 0.01] + [0, 5e4, 3]
    groups[1] = (X, X @ [2.0, -0.01, 40.0] + 7 + rng.normal(size=3000))
    X2 = np.column_stack([rng.normal(size=50), np.ones(50)])
    groups[2] = (X2, 3 * X2[:, 0] + 1 + rng.normal(size=50) * 0.1)
    x3 = rng.normal(size=40)
    groups[3] = (np.column_stack([x3, x3]), 2 * x3 - 1)
    groups[4] = (np.arange(-2, 3, dtype=float)[:, None], 3 * np.arange(-2, 3) - 1.0)
    groups[5] = (np.ones((10, 1)), np.arange(10, dtype=float))
    got = {r.g: r for r in ls.fit_grouped(_frame(spark, groups), ["g"]).collect()}
    for g, (X, y) in groups.items():
        r = got[g]
        assert r.n_rows == len(y)
        fitted = r.intercept + X @ np.array(r.coefficients)
        A = np.column_stack([np.ones(len(y)), X])
        best, *_ = np.linalg.lstsq(A, y, rcond=None)
        np.testing.assert_allclose(fitted, A @ best, rtol=1e-7, atol=1e-6 * np.abs(y).max())
    np.testing.assert_allclose(got[4].coefficients, [3.0], rtol=1e-12)
    assert got[4].intercept == pytest.approx(-1.0)
    assert got[2].coefficients[1] == 0.0
    assert got[5].coefficients == [0.0] and got[5].intercept == pytest.approx(4.5)


def test_elastic_net_is_the_minimiser(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 3)) * [1, 5, 0.2]
    y = X @ [1.5, -0.3, 0.0] + 2 + rng.normal(size=400)
    line = np.arange(-2, 3, dtype=float)[:, None]
    groups = {1: (X, y), 2: (line, 3 * line[:, 0] - 1), 3: (X[:20], np.full(20, 4.0))}
    got = {r.g: r for r in ls.fit_grouped(_frame(spark, groups), ["g"], method="elastic_net").collect()}
    assert got[2].coefficients[0] == pytest.approx(2.790826, rel=1e-6)
    assert got[2].intercept == pytest.approx(-1.0)
    assert got[3].coefficients == [0.0, 0.0, 0.0] and got[3].intercept == pytest.approx(4.0)
    b = np.array(got[1].coefficients)
    best = _objective(X, y, b, got[1].intercept)
    for _ in range(200):
        db = rng.normal(size=3) * 1e-3
        assert _objective(X, y, b + db, y.mean() - (b + db) @ X.mean(axis=0)) >= best - 1e-12
    hist = {}
    for r in ls.objective_history(_frame(spark, groups), ["g"]).collect():
        hist.setdefault(r.g, []).append((r.iteration, r.objective))
    values = [v for _, v in sorted(hist[1])]
    assert all(a >= b - 1e-12 for a, b in zip(values, values[1:]))
    assert values[-1] == pytest.approx(best, rel=1e-9)


def _least(X, y):
    """Minimiser over both coefficients by trying every choice of signs."""
    s, sy = X.std(axis=0), y.std()
    z = (X - X.mean(axis=0)) / s
    q, r = z.T @ z / len(y) + 0.06 / sy * np.eye(2), z.T @ (y - y.mean()) / len(y)
    best = (0.0, np.zeros(2))
    for sign in itertools.product([-1, 0, 1], repeat=2):
        on = np.flatnonzero(sign)
        w = np.zeros(2)
        w[on] = np.linalg.solve(q[np.ix_(on, on)], r[on] - 0.24 * np.array(sign)[on])
        if (np.sign(w) == sign).all():
            best = min(best, (w @ q @ w / 2 - r @ w + 0.24 * np.abs(w).sum(), w), key=lambda v: v[0])
    return best[1] / s


def test_elastic_net_of_nearly_equal_features(spark):
    # Labels around 10,000 make the penalty too weak to part the features quickly.
    rng = np.random.default_rng(11)
    x = rng.normal(size=200)
    near = np.column_stack([x, x + rng.normal(size=200) * 0.01])
    y = 10_000 + 5_000 * x + rng.normal(size=200) * 100
    equal = np.column_stack([x, x])
    groups = {1: (near, y), 2: (near * [1, -1], y), 3: (equal, y), 4: (near[:, :1], x)}
    got = {r.g: r for r in ls.fit_grouped(_frame(spark, groups), ["g"], method="elastic_net").collect()}
    for g in (1, 2):
        np.testing.assert_allclose(got[g].coefficients, _least(*groups[g]), rtol=1e-3)
    np.testing.assert_allclose(got[3].coefficients, [got[3].coefficients[0]] * 2, rtol=1e-3)
    assert got[4].n_rows == 200


@pytest.mark.parametrize("seed", range(30))
def test_exact_steps_reach_the_minimum_from_anywhere(seed):
    rng = np.random.default_rng(seed)
    k = int(rng.integers(1, 9))
    base = rng.normal(size=(k, int(rng.integers(1, k + 2))))
    q = base @ base.T + 10.0 ** -rng.integers(1, 9) * np.eye(k)
    problem = ls.Penalised(q, rng.normal(size=k) * 5, 0.5)
    w, values = problem.finish(rng.normal(size=k) * rng.integers(0, 2, k))
    assert all(a > b for a, b in zip(values, values[1:]))
    slope = q @ w - problem.r
    # At the minimum every slope is balanced by the penalty.
    np.testing.assert_allclose(slope[w != 0], -0.5 * np.sign(w[w != 0]), atol=1e-4)
    assert (np.abs(slope[w == 0]) <= 0.5 + 1e-4).all()


def test_simple_fits_and_errors(spark):
    rows = [(1, float(x), 2.0 * x + 1.0 + (0.5 if x % 2 else -0.5)) for x in range(10)] + [(2, 1.0, float(v)) for v in range(5)]
    df = spark.createDataFrame(rows, "g bigint, x double, y double")
    m = ls.simple_moments(df, ["g"], "x", "y")
    fits = {r.g: r for r in ls.simple_ols(m).collect()}
    assert fits[1].coefficient == pytest.approx(np.polyfit(range(10), [r[2] for r in rows[:10]], 1)[0])
    assert fits[2].coefficient == 0.0 and fits[2].intercept == pytest.approx(2.0)
    scored = df.join(ls.simple_ols(m).select("g", "coefficient", "intercept"), "g").withColumn(
        "p", F.col("intercept") + F.col("coefficient") * F.col("x"))
    err = {r.g: r for r in ls.error_metrics(scored, ["g"], "y", "p").collect()}
    assert err[2].r2 == 0.0
    const = spark.createDataFrame([(1, 5.0, 1.0), (1, 5.0, 2.0)], "g bigint, y double, p double")
    assert ls.error_metrics(const, ["g"], "y", "p").first().r2 is None


def test_many_lag_fit_blocks(spark, monkeypatch):
    monkeypatch.setattr(ls, "LAG_BLOCK", 16)
    rng = np.random.default_rng(5)
    n, h = 300, 5
    y = np.zeros(n)
    for i in range(n):
        y[i] = 0.5 + sum(c * y[i - j - 1] for j, c in enumerate([0.3, -0.2, 0.1, 0.05, 0.02]) if i - j - 1 >= 0) + rng.normal()
    df = spark.createDataFrame([(1, i + 1, float(v), h) for i, v in enumerate(y)], "k bigint, idx bigint, v double, h int")
    r = ls.fit_lagged(df, "k", "idx", "v", "h").first()
    A = np.column_stack([np.ones(n - h)] + [y[h - j:n - j] for j in range(1, h + 1)])
    best, *_ = np.linalg.lstsq(A, y[h:], rcond=None)
    assert r.n_rows == n - h
    np.testing.assert_allclose([r.intercept, *r.coefficients], best, rtol=1e-8, atol=1e-10)


def test_many_features_and_one_long_group(spark):
    k, rng = 50, np.random.default_rng(5)
    weights = rng.normal(size=k)
    x = rng.normal(size=(3000, k)) + 1000
    df = spark.createDataFrame([(1 if i % 10 else 2, v.tolist(), float(v @ weights + 7)) for i, v in enumerate(x)], "g long, features array<double>, label double")
    df = df.repartition(6)
    fits = ls.fit_grouped(df, ["g"])
    # No row is multiplied before it is summed up.
    assert "Generate" not in fits._jdf.queryExecution().executedPlan().toString()
    got = {r.g: r for r in fits.collect()}
    assert {g: r.n_rows for g, r in got.items()} == {1: 2700, 2: 300}
    for r in got.values():
        np.testing.assert_allclose(r.coefficients, weights, atol=1e-7)
        assert abs(r.intercept - 7) < 1e-3
