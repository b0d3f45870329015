"""Linear mixed models with per-group random effects, fitted by profiled REML on group sums.

Model: ``y = X beta + Z b_g + e`` with ``b_g ~ N(0, G)`` per group and ``e ~ N(0, s2)``.
Each group is reduced once to its cross-product sums (``n``, ``X'X``, ``X'Z``, ``Z'Z``,
``X'y``, ``Z'y``, ``y'y``), held in a checkpointed table with one row per group.

Write the relative covariance ``G / s2 = L L'`` (``L`` lower triangular, 1x1 or 2x2).
For a given ``L`` the Woodbury identity turns each group's share of ``X'V^-1 X``,
``X'V^-1 y``, ``y'V^-1 y`` and ``log|V|`` into closed-form expressions of its sums, so
``beta``, ``s2`` and the restricted log-likelihood follow from one aggregate.  Every
Spark job scores a whole grid of candidate ``L`` at once (each group row is exploded
over the candidates and summed per candidate); the grid is then narrowed around the
best candidate for a few rounds.  A fit therefore takes about ten jobs whatever the
number of groups, and the driver only holds the per-candidate sums.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.stats.linear import INTERCEPT

ZERO_LOG = -30.0  # log of a factor that stands for a zero variance


def _sym(prefix, i, j):
    return f"{prefix}_{min(i, j)}_{max(i, j)}"


@dataclass
class MixedFit:
    fixed_terms: list
    beta: np.ndarray
    sigma2: float
    g: np.ndarray
    loglik: float
    iterations: int
    converged: bool
    groups: int
    n: int
    effects: DataFrame  # group key plus one column per random term


def group_sums(frame: DataFrame, group: str, y: str, fixed, random) -> DataFrame:
    """One row per group with the cross-product sums the likelihood needs."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in fixed]
    zs = [F.lit(1.0)] + [F.col(c).cast("double") for c in random]
    yv = F.col(y).cast("double")
    p, q = len(xs), len(zs)
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(yv * yv).alias("yy")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(xs[i] * zs[j]).alias(f"xz_{i}_{j}") for i in range(p) for j in range(q)]
    aggs += [F.sum(zs[i] * zs[j]).alias(f"zz_{i}_{j}") for i in range(q) for j in range(i, q)]
    aggs += [F.sum(xs[i] * yv).alias(f"xy_{i}") for i in range(p)]
    aggs += [F.sum(zs[i] * yv).alias(f"zy_{i}") for i in range(q)]
    cols = list(dict.fromkeys([group, y, *fixed, *random]))
    return frame.select(*cols).na.drop().groupBy(group).agg(*aggs)


# ---- small matrices of column expressions ---------------------------------------------

def _mm(a, b):
    return [[sum((a[i][k] * b[k][j] for k in range(len(b))), F.lit(0.0)) for j in range(len(b[0]))]
            for i in range(len(a))]


def _t(a):
    return [list(r) for r in zip(*a)]


def _inv(a):
    if len(a) == 1:
        return [[F.lit(1.0) / a[0][0]]], a[0][0]
    det = a[0][0] * a[1][1] - a[0][1] * a[1][0]
    return [[a[1][1] / det, -a[0][1] / det], [-a[1][0] / det, a[0][0] / det]], det


def _woodbury(frame: DataFrame, L, p, q):
    """Add each group's terms for relative factor ``L`` (a q x q matrix of columns).

    Intermediate results are added as named columns step by step, so every expression
    stays small.  Returns the frame and the names of ``X'V^-1X`` (p x p), ``X'V^-1y``
    (p), ``y'V^-1y``, ``log|A|`` and ``A^-1`` (q x q).
    """
    zz = [[F.col(_sym("zz", i, j)) for j in range(q)] for i in range(q)]
    xz = [[F.col(f"xz_{i}_{j}") for j in range(q)] for i in range(p)]
    zy = [[F.col(f"zy_{j}")] for j in range(q)]
    frame = frame.withColumns({f"_l_{i}_{j}": L[i][j] for i in range(q) for j in range(q)})
    Lc = [[F.col(f"_l_{i}_{j}") for j in range(q)] for i in range(q)]
    lt = _t(Lc)
    a = _mm(lt, _mm(zz, Lc))
    frame = frame.withColumns({f"_a_{i}_{j}": a[i][j] + (F.lit(1.0) if i == j else F.lit(0.0))
                               for i in range(q) for j in range(q)})
    ac = [[F.col(f"_a_{i}_{j}") for j in range(q)] for i in range(q)]
    ainv, det = _inv(ac)
    frame = frame.withColumns({f"_ai_{i}_{j}": ainv[i][j] for i in range(q) for j in range(q)})
    frame = frame.withColumn("_logdet", F.log(det))
    ai = [[F.col(f"_ai_{i}_{j}") for j in range(q)] for i in range(q)]
    ux = _mm(lt, _t(xz))  # q x p
    uy = _mm(lt, zy)      # q x 1
    frame = frame.withColumns({**{f"_ux_{k}_{i}": ux[k][i] for k in range(q) for i in range(p)},
                               **{f"_uy_{k}": uy[k][0] for k in range(q)}})
    uxc = [[F.col(f"_ux_{k}_{i}") for i in range(p)] for k in range(q)]
    uyc = [[F.col(f"_uy_{k}")] for k in range(q)]
    # w = A^-1 u for each right-hand side
    wx = _mm(ai, uxc)
    wy = _mm(ai, uyc)
    frame = frame.withColumns({**{f"_wx_{k}_{i}": wx[k][i] for k in range(q) for i in range(p)},
                               **{f"_wy_{k}": wy[k][0] for k in range(q)}})
    wxc = [[F.col(f"_wx_{k}_{i}") for i in range(p)] for k in range(q)]
    wyc = [F.col(f"_wy_{k}") for k in range(q)]
    cols = {}
    for i in range(p):
        for j in range(i, p):
            cols[f"_xvx_{i}_{j}"] = F.col(_sym("xx", i, j)) - sum((uxc[k][i] * wxc[k][j] for k in range(q)), F.lit(0.0))
        cols[f"_xvy_{i}"] = F.col(f"xy_{i}") - sum((uxc[k][i] * wyc[k] for k in range(q)), F.lit(0.0))
    cols["_yvy"] = F.col("yy") - sum((uyc[k][0] * wyc[k] for k in range(q)), F.lit(0.0))
    return frame.withColumns(cols), ai


def _factor(q, params):
    if q == 1:
        return [[F.exp(params[0])]]
    return [[F.exp(params[0]), F.lit(0.0)], [params[1], F.exp(params[2])]]


def _score(sums: DataFrame, candidates, p: int, q: int, n: float):
    """Restricted log-likelihood, beta and s2 of every candidate, from one aggregate."""
    arr = F.array(*[F.struct(F.lit(i).alias("cid"), *[F.lit(float(v)).alias(f"t{k}") for k, v in enumerate(c)])
                    for i, c in enumerate(candidates)])
    x = sums.withColumn("_c", F.explode(arr))
    L = _factor(q, [F.col(f"_c.t{k}") for k in range(len(candidates[0]))])
    x, _ = _woodbury(x, L, p, q)
    aggs = [F.sum(f"_xvx_{i}_{j}").alias(f"a_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(f"_xvy_{i}").alias(f"b_{i}") for i in range(p)]
    aggs += [F.sum("_yvy").alias("c"), F.sum("_logdet").alias("d")]
    out = {}
    for r in x.groupBy(F.col("_c.cid").alias("cid")).agg(*aggs).collect():
        m = np.array([[r[_sym("a", i, j)] for j in range(p)] for i in range(p)])
        b = np.array([r[f"b_{i}"] for i in range(p)])
        try:
            beta = np.linalg.solve(m, b)
            sign, logdet_m = np.linalg.slogdet(m)
        except np.linalg.LinAlgError:
            continue
        resid = r["c"] - beta @ b
        dof = n - p
        if resid <= 0 or sign <= 0 or dof <= 0:
            continue
        s2 = resid / dof
        ll = -0.5 * (dof * math.log(2 * math.pi * s2) + r["d"] + logdet_m + dof)
        out[r["cid"]] = (ll, beta, s2)
    return out


def fit_mixed(frame: DataFrame, group: str, y: str, fixed=(), random=(), rounds: int = 8) -> MixedFit:
    """Fit ``y ~ 1 + fixed`` with a random intercept (plus slopes on ``random``) per ``group`` by REML."""
    fixed, random = list(fixed), list(random)
    p, q = 1 + len(fixed), 1 + len(random)
    sums = group_sums(frame, group, y, fixed, random).checkpoint()
    tot = sums.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("m")).first()
    n, m = tot["n"], tot["m"]
    if not n or not m or n <= p:
        raise ValueError("no complete rows to fit")
    if q == 1:
        grid = [np.linspace(-8.0, 4.0, 25)]
        center, span, steps = np.array([0.0]), np.array([6.0]), 9
    else:
        grid = [np.linspace(-6.0, 3.0, 7), np.linspace(-4.0, 4.0, 7), np.linspace(-6.0, 3.0, 7)]
        center, span, steps = np.array([0.0, 0.0, 0.0]), np.array([4.5, 4.0, 4.5]), 5
    log_dims = [0] if q == 1 else [0, 2]
    candidates = [tuple(c) for c in itertools.product(*grid)]
    # candidates that stand for zero variance of each random term
    candidates += [tuple(ZERO_LOG if k in log_dims else 0.0 for k in range(len(center)))]
    best = None
    it = 0
    for it in range(1, rounds + 1):
        scored = _score(sums, candidates, p, q, n)
        for cid, val in scored.items():
            if best is None or val[0] > best[0]:
                best = (val[0], np.array(candidates[cid]), val[1], val[2])
        if best is None:
            raise ValueError("no candidate covariance gives a proper fit")
        center = best[1]
        span = span / 2.0
        axes = [np.linspace(c - s, c + s, steps) if c > ZERO_LOG else np.array([ZERO_LOG])
                for c, s in zip(center, span)]
        candidates = [tuple(c) for c in itertools.product(*axes)]
    ll, theta, beta, s2 = best
    if q == 1:
        lnum = np.array([[math.exp(theta[0])]])
    else:
        lnum = np.array([[math.exp(theta[0]), 0.0], [theta[1], math.exp(theta[2])]])
    g = s2 * lnum @ lnum.T
    # posterior mean of each group's effects: L A^-1 L' Z'(y - X beta)
    L = [[F.lit(float(v)) for v in row] for row in lnum]
    staged, ainv = _woodbury(sums, L, p, q)
    r = [[F.col(f"zy_{j}") - sum((F.lit(float(beta[i])) * F.col(f"xz_{i}_{j}") for i in range(p)), F.lit(0.0))]
         for j in range(q)]
    b = _mm(L, _mm(ainv, _mm(_t(L), r)))
    names = [INTERCEPT] + random
    effects = staged.select(group, *[b[i][0].alias(names[i]) for i in range(q)])
    return MixedFit([INTERCEPT] + fixed, beta, float(s2), g, float(ll), it, True, int(m), int(n), effects)


def fit_summary(spark, fit: MixedFit, random_terms) -> DataFrame:
    """Fixed effects, variance components and fit details as a small table."""
    rows = [("fixed", t, float(v)) for t, v in zip(fit.fixed_terms, fit.beta)]
    names = [INTERCEPT] + list(random_terms)
    for i in range(len(names)):
        for j in range(i, len(names)):
            label = f"var({names[i]})" if i == j else f"cov({names[i]}, {names[j]})"
            rows.append(("variance", label, float(fit.g[i, j])))
    rows += [("variance", "residual", fit.sigma2), ("fit", "reml_loglik", fit.loglik),
             ("fit", "search_rounds", float(fit.iterations)), ("fit", "groups", float(fit.groups)),
             ("fit", "rows", float(fit.n))]
    return spark.createDataFrame(rows, "component string, name string, estimate double")
