"""Classifiers for win prediction on MLlib, with cross-validated model search.

Features are assembled from plain columns; scaling is fitted on training rows only.
Folds come from ``stratified_folds`` (a fold column), so the search is reproducible and
independent of partitioning.  Defaults follow the study settings: 200-tree forests over
depths {unlimited, 5, 10, 15, 20} (30 stands for unlimited).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.models.forest import Forest, Grower

UNLIMITED_DEPTH = 30
FOREST_DEPTHS = (UNLIMITED_DEPTH, 5, 10, 15, 20)
SEED = 42


def assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def scaling(train: DataFrame, features) -> dict:
    """Means and population deviations of ``features`` on training rows (deviation 1 when 0)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first().asDict()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 1.0) for c in features}


def apply_scaling(frame: DataFrame, stats: dict) -> DataFrame:
    return frame.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def probability_of_win(frame: DataFrame, col: str = "probability") -> DataFrame:
    return frame.withColumn("score", vector_to_array(F.col(col))[1])


@dataclass
class SearchResult:
    model: object
    best_param: object
    metrics: list
    params: list


def _cv(estimator, grid, evaluator, data, fold_col, parallelism=4) -> SearchResult:
    """Fit every parameter map without each fold in turn, and the one with the best mean metric on all rows.

    The fits run side by side. Each thread of the pool has job properties of its own, so one
    fit never clears what Spark keeps there for another.
    """
    folds = range(int(data.agg(F.max(fold_col)).first()[0]) + 1)

    def measure(task):
        params, fold = task
        model = estimator.copy(params).fit(data.where(F.col(fold_col) != fold))
        return evaluator.evaluate(model.transform(data.where(F.col(fold_col) == fold)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = np.array(list(pool.map(measure, [(p, f) for p in grid for f in folds])))
    metrics = found.reshape(len(grid), len(folds)).mean(1).tolist()
    best = int(np.argmax(metrics))
    return SearchResult(estimator.copy(grid[best]).fit(data), grid[best], metrics, grid)


def tuned_forest(train: DataFrame, features, label: str = "won", fold_col: str = "fold", weight: str | None = None,
                 depths=FOREST_DEPTHS, trees: int = 200, keys=None):
    """Forest of ``trees`` trees with depth chosen by cross-validated accuracy (first best wins).

    A tree of each depth is the top of the deepest one, so each fold's trees are grown once.
    ``keys`` tell the rows apart.  Returns the refit forest, the chosen depth and the (depth, accuracy) list.
    """
    grower = Grower(train, features, label, keys, fold_col, weight)
    right = [F.avg(((F.col("chances")[i] > 0.5) == (F.col("won") == 1)).cast("double") * F.col("times")) / F.avg("times") for i in range(len(depths))]
    by_fold = grower.held_out(trees, depths).groupBy("fold").agg(*right).orderBy("fold").collect()
    found = np.array([r[1:] for r in by_fold]).mean(0)
    depth = depths[int(np.argmax(found))]
    return grower.forest(trees, depth), depth, list(zip(depths, found.tolist()))


def forest_importances(model: Forest, features) -> list:
    """(feature, Gini importance) pairs of a forest."""
    return list(zip(features, model.importances))


def logistic_model(train: DataFrame, features, label="won", weight=None, c: float = 1.0):
    """L2 logistic regression with inverse strength ``c`` on standardised features.

    MLlib minimises mean loss + regParam/2 * |w|^2, so ``regParam = 1 / (c n)`` solves
    the summed-loss objective with ``C = c``.  Returns (pipeline model, scaling).
    """
    stats = scaling(train, features)
    data = apply_scaling(train, stats)
    n = data.count()
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-9)
    if weight:
        lr = lr.setWeightCol(weight)
    model = Pipeline(stages=[assembler(features), lr]).fit(data)
    return model, stats


# ---- random Fourier features for an approximate RBF kernel ----------------------------

def fourier_weights(n_features: int, gamma: float, components: int = 128, seed: int = SEED):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def fourier_features(frame: DataFrame, features, w: np.ndarray, b: np.ndarray, out: str = "features") -> DataFrame:
    """Random Fourier features ``sqrt(2/D) cos(W x + b)`` (Rahimi and Recht, 2007).

    Computed per Arrow batch with NumPy (one matrix product per batch).
    """
    scale = math.sqrt(2.0 / len(b))

    @F.pandas_udf("array<double>")
    def rff(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[1]))
        z = scale * np.cos(m @ w.T + b)
        return pd.Series(list(z))

    return frame.withColumn(out, array_to_vector(rff(F.array(*[F.col(c).cast("double") for c in features]))))


def kernel_classifier(train: DataFrame, features, label="won", fold_col="fold", weight=None,
                      cs=(0.1, 1.0, 10.0), gammas=("scale", "auto"), components: int = 128):
    """Approximate RBF-kernel classifier: logistic regression on random Fourier features.

    ``gamma`` is ``scale`` (1 / (features * variance of all scaled values)) or ``auto``
    (1 / features); ``C`` and ``gamma`` are chosen by cross-validated accuracy.  Returns
    a scorer (frame -> frame with ``prediction`` and ``score``) and the search table.
    """
    stats = scaling(train, features)
    data = apply_scaling(train, stats).persist()
    p = len(features)
    var = data.select(F.explode(F.array(*[F.col(c) for c in features])).alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma_values = {"scale": 1.0 / (p * var), "auto": 1.0 / p}
    n = data.count()
    table = []
    best = None
    for g in gammas:
        w, b = fourier_weights(p, gamma_values[g], components)
        feats = fourier_features(data, features, w, b).select("features", label, fold_col,
                                                              *([weight] if weight else [])).persist()
        lr = LogisticRegression(labelCol=label, featuresCol="features", elasticNetParam=0.0, standardization=False,
                                maxIter=200)
        if weight:
            lr = lr.setWeightCol(weight)
        grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * max(n, 1)) for c in cs]).build()
        ev = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")
        res = _cv(lr, grid, ev, feats, fold_col)
        for c, m in zip(cs, res.metrics):
            table.append((g, float(c), float(m)))
            if best is None or m > best[0]:
                best = (m, g, c, res, w, b)
        feats.unpersist()
    data.unpersist()
    _, g, c, res, w, b = best
    lr_model = res.model

    def score(frame: DataFrame) -> DataFrame:
        scaled = apply_scaling(frame, stats)
        return probability_of_win(lr_model.transform(fourier_features(scaled, features, w, b)))

    return score, {"gamma": g, "C": c}, table


def tree_depth_search(train: DataFrame, features, label="win", fold_col="fold", depths=range(2, 9)):
    """Decision tree with depth chosen by cross-validated accuracy (first best wins), refit."""
    dt = DecisionTreeClassifier(labelCol=label, featuresCol="features", seed=SEED)
    data = assembler(features).transform(train).select("features", label, fold_col).persist()
    grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).build()
    ev = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")
    res = _cv(dt, grid, ev, data, fold_col)
    data.unpersist()
    model = PipelineModel(stages=[assembler(features), res.model])
    return model, res.best_param[dt.maxDepth], list(zip(list(depths), res.metrics))


def cv_auc(estimator, data: DataFrame, label: str, fold_col: str, k: int, parallelism: int = 8):
    """Per-fold AUC of ``estimator`` on assembled ``data`` and a refit on all rows.

    The ``k`` fold fits and the refit are independent, so they are submitted together
    from driver threads and Spark runs
    their jobs side by side.  Returns (fold AUCs, refit model).
    """
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")

    def fold(f):
        model = estimator.copy().fit(data.where(F.col(fold_col) != f))
        return float(ev.evaluate(model.transform(data.where(F.col(fold_col) == f))))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k + 1))) as pool:
        full = pool.submit(lambda: estimator.copy().fit(data))
        aucs = list(pool.map(fold, range(k)))
        return aucs, full.result()


def gbt(label: str, max_iter: int = 100, depth: int = 6, step: float = 0.3) -> GBTClassifier:
    return GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=depth, stepSize=step,
                         seed=SEED)
