"""Fits and metrics against independent NumPy computations and planted effects."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from stumpline.models import metrics as M
from stumpline.operators.cleanse import spell_table
from stumpline.plans import studies
from stumpline.sources.tables import read_table
from stumpline.stats.linear import logit, ols
from stumpline.stats.mixed import fit_mixed


def test_ols_matches_numpy(spark, sf_mid):
    spells = spell_table(read_table(spark, sf_mid, "bowling")).select("economy", "overs", "overs_sq")
    fit = ols(spells, "economy", ["overs", "overs_sq"])
    a = np.array(spells.collect(), dtype=float)
    y, x = a[:, 0], np.column_stack([np.ones(len(a)), a[:, 1:]])
    beta, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(fit.coef, beta, atol=1e-8)
    n, p = x.shape
    se = np.sqrt(np.diag(rss[0] / (n - p) * np.linalg.inv(x.T @ x)))
    assert np.allclose(fit.std_err, se, rtol=1e-6)
    assert math.isclose(fit.aic, n * math.log(2 * math.pi * rss[0] / n) + n + 2 * (p + 1), rel_tol=1e-9)


def _numpy_logit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (mu * (1 - mu))[:, None])
        b = b + np.linalg.solve(h, x.T @ (y - mu))
    mu = 1 / (1 + np.exp(-x @ b))
    h = x.T @ (x * (mu * (1 - mu))[:, None])
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    return b, np.sqrt(np.diag(np.linalg.inv(h))), ll


def test_logit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x1, x2 = rng.normal(size=400), rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + 1.2 * x1 - 0.7 * x2)))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y int, a double, b double")
    fit = logit(df, "y", ["a", "b"])
    b, se, ll = _numpy_logit(np.column_stack([np.ones(400), x1, x2]), y)
    assert fit.converged
    assert np.allclose(fit.coef, b, atol=1e-6) and np.allclose(fit.std_err, se, atol=1e-6)
    assert math.isclose(fit.loglik, ll, rel_tol=1e-9)
    assert math.isclose(fit.aic, 6 - 2 * ll, rel_tol=1e-9)


def test_random_intercepts_recover_planted_variance(spark):
    rng = np.random.default_rng(3)
    rows = []
    effects = rng.normal(0, 2.0, size=150)
    for g, e in enumerate(effects):
        for _ in range(8):
            x = rng.uniform(1, 10)
            rows.append((f"g{g}", float(x), float(3.0 + 0.5 * x + e + rng.normal(0, 1.0))))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fit = fit_mixed(df, "g", "y", fixed=["x"])
    assert fit.converged
    assert abs(fit.beta[1] - 0.5) < 0.05
    assert abs(fit.sigma2 - 1.0) < 0.2 and abs(fit.g[0, 0] - 4.0) < 1.2
    est = {r.g: r.Intercept for r in fit.effects.collect()}
    corr = np.corrcoef([est[f"g{i}"] for i in range(150)], effects)[0, 1]
    assert corr > 0.95


def test_random_slopes_recover_planted_slopes(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(200):
        b0, b1 = rng.normal(0, 3.0), rng.normal(0, 1.5)
        for grade in (1, 2, 3, 4):
            rows.append((f"p{g}", float(grade), float(20 + b0 + (2.0 + b1) * grade + rng.normal(0, 1.0))))
    df = spark.createDataFrame(rows, "p string, grade_num double, avg double")
    fit = fit_mixed(df, "p", "avg", fixed=["grade_num"], random=["grade_num"])
    assert abs(fit.beta[1] - 2.0) < 0.3
    assert abs(fit.g[1, 1] - 2.25) < 0.8 and abs(fit.g[0, 0] - 9.0) < 3.0


def test_pca_matches_numpy(spark, sf_mid):
    out = studies.player_pca(read_table(spark, sf_mid, "batting"), read_table(spark, sf_mid, "bowling"))
    from stumpline.operators.players import BATTER_METRICS, batter_profiles, standardize

    z = standardize(batter_profiles(read_table(spark, sf_mid, "batting")).select("player", "grade", *BATTER_METRICS),
                    BATTER_METRICS)
    zr = {(r.player, r.grade): np.array(r[2:], dtype=float) for r in z.collect()}
    keys = sorted(zr)
    m = np.array([zr[k] for k in keys])
    vals, vecs = np.linalg.eigh(np.cov(m.T, bias=True))
    v = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    expect = {k: (m[i] - m.mean(0)) @ v for i, k in enumerate(keys)}
    got = {(r.player, r.grade): (r.pc1, r.pc2) for r in out.where(out.kind == "batter").collect()}
    assert set(got) == set(expect)
    for k in keys:
        assert np.allclose(got[k], expect[k], atol=1e-8)


def test_roc_and_metrics_match_brute_force(spark):
    rng = np.random.default_rng(11)
    label = rng.integers(0, 2, 300)
    score = np.round(np.clip(label * 0.3 + rng.random(300) * 0.7, 0, 1), 2)  # rounded: many tied scores
    pred = (score >= 0.5).astype(int)
    df = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(label, pred, score)],
                               "label int, prediction int, score double")
    pos, neg = score[label == 1], score[label == 0]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert math.isclose(M.auc(df), brute, rel_tol=1e-9)
    m = M.classification_metrics(df)
    tp = int(((pred == 1) & (label == 1)).sum())
    assert math.isclose(m["precision"], tp / pred.sum()) and math.isclose(m["recall"], tp / label.sum())
    assert math.isclose(m["accuracy"], float((pred == label).mean()))
    pts = {r.threshold: (r.tpr, r.fpr) for r in M.roc_points(df).collect()}
    for t in (0.2, 0.5, 0.8):
        if t in pts:
            assert math.isclose(pts[t][0], float((pos >= t).mean())) and math.isclose(pts[t][1], float((neg >= t).mean()))


def test_one_class_auc_is_half(spark):
    df = spark.createDataFrame([(1, 1, 0.7), (1, 0, 0.2)], "label int, prediction int, score double")
    assert M.auc(df) == 0.5


def test_spell_regression_rows(spark, sf_small):
    out = studies.spell_regression(read_table(spark, sf_small, "bowling"))
    assert sorted((r.model, r.term) for r in out.collect()) == [
        ("linear", "Intercept"), ("linear", "overs"), ("quadratic", "Intercept"), ("quadratic", "overs"),
        ("quadratic", "overs_sq")]


def test_dismissal_qq_matches_numpy(spark, sf_mid):
    from stumpline.plans.studies import dismissal_residual_qq, dismissal_residuals

    sc, bat = read_table(spark, sf_mid, "scores"), read_table(spark, sf_mid, "batting")
    res = np.array([r.residual for r in dismissal_residuals(sc, bat).collect()])
    qq = dismissal_residual_qq(sc, bat, points=9).collect()
    probs = [r.probability for r in qq]
    assert np.allclose([r.sample for r in qq], np.quantile(res, probs), atol=1e-9)
    assert abs(res.mean()) < 1e-6  # least squares with an intercept


def test_slope_histogram_counts_every_player(spark, monkeypatch):
    from stumpline.plans import studies as S

    rows = [("batting", "p1", 0.5), ("batting", "p2", -1.0), ("batting", "p3", 2.0), ("bowling", "q1", 1.0)]
    fake = spark.createDataFrame([(b, "effect", "slope", p, v) for b, p, v in rows],
                                 "board string, component string, name string, player string, estimate double")
    monkeypatch.setattr(S, "grade_random_slopes", lambda *a, **k: fake)
    out = {(r.board, r.bucket): r.players for r in S.slope_histogram(None, None, bins=3).collect()}
    assert out == {("batting", 0): 1, ("batting", 1): 1, ("batting", 2): 1, ("bowling", 0): 1}
