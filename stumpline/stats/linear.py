"""Least-squares and logistic regression from aggregated cross-products."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "Intercept"


def _design(xs):
    return [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]


def cross_products(frame: DataFrame, xs, y: str, weight: Column | None = None):
    """``X'WX``, ``X'Wy`` and ``n`` of a design with intercept, as one aggregate row."""
    cols = _design(xs)
    yv = F.col(y).cast("double")
    w = weight if weight is not None else F.lit(1.0)
    k = len(cols)
    aggs = [F.sum(w * cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(w * cols[i] * yv).alias(f"xy_{i}") for i in range(k)]
    aggs += [F.count(F.lit(1)).alias("n"), F.sum(yv).alias("sy"), F.sum(yv * yv).alias("syy")]
    row = frame.agg(*aggs).first().asDict()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return xtx, xty, row


def _linear_predictor(beta, xs) -> Column:
    out = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        out = out + F.lit(float(b)) * F.col(x).cast("double")
    return out


@dataclass
class OlsFit:
    terms: list
    coef: np.ndarray
    std_err: np.ndarray
    n: int
    rss: float
    r_squared: float
    aic: float
    xs: list = field(default_factory=list)

    @property
    def t_values(self):
        return self.coef / self.std_err

    def fitted(self) -> Column:
        return _linear_predictor(self.coef, self.xs)


def ols(frame: DataFrame, y: str, xs) -> OlsFit:
    """Ordinary least squares ``y ~ 1 + xs`` (rows with nulls in the model are dropped).

    Pass 1 aggregates the cross-products; pass 2 the residual sum of squares at the
    solution (exact, rather than from the cross-products).  Gaussian AIC counts the
    coefficients and the variance: ``n ln(2 pi RSS / n) + n + 2 (p + 1)``.
    """
    xs = list(xs)
    data = frame.select(y, *xs).na.drop()
    xtx, xty, row = cross_products(data, xs, y)
    n = int(row["n"])
    beta = np.linalg.solve(xtx, xty)
    resid = F.col(y).cast("double") - _linear_predictor(beta, xs)
    rss = float(data.agg(F.sum(resid * resid)).first()[0])
    p = len(beta)
    sigma2 = rss / (n - p) if n > p else float("nan")
    cov = sigma2 * np.linalg.inv(xtx)
    tss = row["syy"] - row["sy"] ** 2 / n
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    aic = n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1) if rss > 0 else float("-inf")
    return OlsFit([INTERCEPT] + xs, beta, np.sqrt(np.diag(cov)), n, rss, r2, aic, xs)


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_1_upper(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


@dataclass
class LogitFit:
    terms: list
    coef: np.ndarray
    std_err: np.ndarray
    loglik: float
    n: int
    iterations: int
    converged: bool

    @property
    def aic(self) -> float:
        return 2 * len(self.coef) - 2 * self.loglik

    @property
    def z(self):
        return self.coef / self.std_err

    @property
    def p_values(self):
        return np.array([normal_two_sided_p(z) for z in self.z])


def _softplus(eta: Column) -> Column:
    return F.when(eta > 30, eta).otherwise(F.log1p(F.exp(eta)))


def logit(frame: DataFrame, y: str, xs, max_iter: int = 50, tol: float = 1e-10) -> LogitFit:
    """Unpenalised maximum-likelihood logistic regression ``y ~ 1 + xs`` by Newton steps.

    Every step is one aggregate of ``X'WX``, the score and the log-likelihood at the
    current coefficients.  Standard errors come from the inverse observed information.
    Perfect separation shows as ``converged = False`` (coefficients diverge).
    """
    xs = list(xs)
    data = frame.select(y, *xs).na.drop().persist()
    cols = _design(xs)
    k = len(cols)
    yv = F.col(y).cast("double")
    beta = np.zeros(k)
    loglik_prev = None
    converged = False
    it = 0
    info = np.eye(k)
    loglik = float("nan")
    n = 0
    for it in range(1, max_iter + 1):
        eta = _linear_predictor(beta, xs)
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = mu * (F.lit(1.0) - mu)
        aggs = [F.sum(w * cols[i] * cols[j]).alias(f"h_{i}_{j}") for i in range(k) for j in range(i, k)]
        aggs += [F.sum((yv - mu) * cols[i]).alias(f"g_{i}") for i in range(k)]
        aggs += [F.sum(yv * eta - _softplus(eta)).alias("ll"), F.count(F.lit(1)).alias("n")]
        row = data.agg(*aggs).first().asDict()
        n = int(row["n"])
        info = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = row[f"h_{i}_{j}"]
        grad = np.array([row[f"g_{i}"] for i in range(k)])
        loglik = float(row["ll"])
        if loglik_prev is not None and abs(loglik - loglik_prev) < tol * (1 + abs(loglik)) \
                and np.max(np.abs(grad)) < 1e-6 * max(1, n):
            converged = True
            break
        loglik_prev = loglik
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError:
            break
        beta = beta + step
        if not np.all(np.isfinite(beta)) or np.max(np.abs(beta)) > 1e8:
            break
    data.unpersist()
    try:
        cov = np.linalg.inv(info)
        se = np.sqrt(np.clip(np.diag(cov), 0, None))
    except np.linalg.LinAlgError:
        se = np.full(k, float("nan"))
    return LogitFit([INTERCEPT] + xs, beta, se, loglik, n, it, converged)
