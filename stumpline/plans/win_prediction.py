"""Win-prediction job: labels, features, temporal split, forest-based feature selection,
model comparison and the saved model.

The feature table is one lazy plan persisted once; every model search then reads the
cached training rows.  Scores reported on the held-out round are descriptive: features
are selected on that same round, and the features describe whole matches.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.keys import TEAM_KEY
from stumpline.models import metrics as M
from stumpline.models.classifiers import (forest_importances, kernel_classifier, logistic_model, probability_of_win,
                                          tuned_forest)
from stumpline.models.forest import Forest
from stumpline.models.permutation import permutation_importance
from stumpline.models.split import class_weights, fold_count, stratified_folds, temporal_split
from stumpline.operators.features import BASE_FEATURES, DERIVED_FEATURES, add_derived_features, team_match_features
from stumpline.session import run_folder
from stumpline.sources.sinks import table_exists
from stumpline.sources.tables import read_table, table_version

TARGET_ACCURACY = 0.80
MIN_IMPORTANCE = 0.0002
MAX_ITERATIONS = 5
FAR_FROM_BALANCED = 0.10


class WinData:
    """Team-match features with derived pairs, split into weighted, folded training rows and the test round."""

    def __init__(self, scores, batting, bowling, overs):
        tmf = add_derived_features(team_match_features(scores, batting, bowling, overs))
        # The model searches run many small jobs over these rows, so the feature plan is
        # cut from its lineage once (reliable checkpoints survive lost executors).
        split = temporal_split(tmf).checkpoint()
        train = class_weights(split.where(F.col("split") == "train"), "won", FAR_FROM_BALANCED)
        self.k = fold_count(train, "won")
        self.train = stratified_folds(train, "won", TEAM_KEY, self.k).checkpoint()
        self.test = split.where(F.col("split") == "test").checkpoint()
        row = self.train.agg(F.avg("weight").alias("w"), F.stddev_pop("weight").alias("s")).first()
        self.weight = "weight" if row.s and row.s > 0 else None

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "WinData":
        """Training data of a folder; the queries of one application share it while its files stay the same."""
        names = ("scores", "batting", "bowling", "overs")
        key = (spark.sparkContext.applicationId, base_dir, *(table_version(spark, base_dir, n) for n in names))
        if key not in _SHARED:
            _SHARED.clear()
            _SHARED[key] = cls(*[read_table(spark, base_dir, n) for n in names])
        return _SHARED[key]


# The training data last used, and the models fitted to it.
_SHARED: dict = {}


def base_forest(data: WinData, trees: int = 200):
    """The tuned forest on the base features (shared per training data)."""
    key = ("forest", id(data), trees)
    if key not in _SHARED:
        _SHARED[key] = tuned_forest(data.train, list(BASE_FEATURES), "won", "fold", data.weight, trees=trees, keys=TEAM_KEY)
    return _SHARED[key]


def _holdout(model, test: DataFrame) -> DataFrame:
    return probability_of_win(model.transform(test)).select(*TEAM_KEY, F.col("won").alias("label"),
                                                            "prediction", "score")


def _accuracy(pred: DataFrame) -> float:
    return float(pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] or 0.0)


def select_features(data: WinData, trees: int = 200, depths=None, repeats: int = 10,
                    max_iterations: int = MAX_ITERATIONS):
    """Feature selection (see ``_select_features``), shared per training data and settings."""
    key = ("select", id(data), trees, tuple(depths or ()), repeats, max_iterations)
    if key not in _SHARED:
        _SHARED[key] = _select_features(data, trees, depths, repeats, max_iterations)
    return _SHARED[key]


def _select_features(data: WinData, trees: int, depths, repeats: int, max_iterations: int):
    """Up to ``max_iterations`` rounds of forest fits; keep the strictly best hold-out accuracy.

    Stops once hold-out accuracy reaches 0.80; otherwise drops features whose
    permutation importance is at most 0.0002 and adds the next derived pair.
    Returns (trace rows, best features, best model).
    """
    from stumpline.models.classifiers import FOREST_DEPTHS

    depths = depths or FOREST_DEPTHS
    features = list(BASE_FEATURES)
    trace, best = [], None
    for it in range(1, max_iterations + 1):
        if features == list(BASE_FEATURES) and tuple(depths) == tuple(FOREST_DEPTHS):
            model, depth, search = base_forest(data, trees)
        else:
            model, depth, search = tuned_forest(data.train, features, "won", "fold", data.weight, depths, trees, TEAM_KEY)
        acc = _accuracy(_holdout(model, data.test))
        cv_acc = max(m for _, m in search)
        improved = best is None or acc > best[0]
        if improved:
            best = (acc, list(features), model, it)
        trace.append((it, len(features), int(depth), float(cv_acc), acc, improved, ",".join(features)))
        if acc >= TARGET_ACCURACY or it == max_iterations:
            break
        imp = permutation_importance(model, data.train, features, "won", TEAM_KEY, repeats)
        weak = {r.feature for r in imp.where(F.col("importance_mean") <= MIN_IMPORTANCE).collect()}
        features = [f for f in features if f not in weak]
        features += [f for f in DERIVED_FEATURES.get(it + 1, []) if f not in features]
    return trace, best


TRACE_SCHEMA = ("iteration int, n_features int, depth int, cv_accuracy double, holdout_accuracy double, "
                "best_so_far boolean, features string")


def feature_selection(spark: SparkSession, data: WinData, **kw) -> DataFrame:
    trace, _ = select_features(data, **kw)
    return spark.createDataFrame(trace, TRACE_SCHEMA)


def tuned_forest_report(spark: SparkSession, data: WinData, features=None, trees: int = 200) -> DataFrame:
    """Depth search (cross-validated accuracy per depth), chosen depth and Gini importances."""
    features = list(features or BASE_FEATURES)
    if features == list(BASE_FEATURES):
        model, depth, search = base_forest(data, trees)
    else:
        model, depth, search = tuned_forest(data.train, features, "won", "fold", data.weight, trees=trees, keys=TEAM_KEY)
    rows = [("cv_accuracy", f"depth {d}", float(m)) for d, m in search]
    rows.append(("chosen_depth", "depth", float(depth)))
    rows += [("importance", f, v) for f, v in forest_importances(model, features)]
    return spark.createDataFrame(rows, "section string, name string, value double")


def importance_ranking(spark: SparkSession, importances, registry: DataFrame) -> DataFrame:
    """Features ranked by importance with shares of total and maximum and their registry entries.

    Features missing from the registry are in group ``Unlisted``.
    """
    imp = spark.createDataFrame([(f, float(v)) for f, v in importances], "feature string, importance double")
    total = sum(v for _, v in importances) or 1.0
    top = max((v for _, v in importances), default=0.0) or 1.0
    ranked = imp.join(registry, "feature", "left").select(
        "feature", "importance", (F.col("importance") / total).alias("share_total"),
        (F.col("importance") / top).alias("share_max"),
        F.coalesce("feature_group", F.lit("Unlisted")).alias("feature_group"), "description", "rationale", "iteration")
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def compare_models(spark: SparkSession, data: WinData, features, forest_model=None, trees: int = 200) -> DataFrame:
    """Training accuracy and hold-out metrics of the logistic, forest and kernel models; flags ties for best."""
    rows = []
    lr, stats = logistic_model(data.train, features, "won", data.weight)
    from stumpline.models.classifiers import apply_scaling

    def lr_score(frame):
        return probability_of_win(lr.transform(apply_scaling(frame, stats)))

    if forest_model is None:
        forest_model, _, _ = tuned_forest(data.train, features, "won", "fold", data.weight, trees=trees, keys=TEAM_KEY)

    def rf_score(frame):
        return probability_of_win(forest_model.transform(frame))

    kern, _, _ = kernel_classifier(data.train, features, "won", "fold", data.weight)
    for name, scorer in (("logistic", lr_score), ("forest", rf_score), ("kernel", kern)):
        tr = scorer(data.train).select(F.col("won").alias("label"), "prediction", "score")
        te = scorer(data.test).select(F.col("won").alias("label"), "prediction", "score")
        m = M.classification_metrics(te)
        rows.append((name, _accuracy(tr), m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"], m["n"]))
    best = max(r[2] for r in rows)
    out = [r + (r[2] == best,) for r in rows]
    return spark.createDataFrame(out, "model string, train_accuracy double, accuracy double, precision double, "
                                      "recall double, f1 double, auc double, n bigint, best boolean")


def save_model(model: Forest | PipelineModel, features, path: str) -> None:
    """Save a forest or a fitted pipeline, and its ordered feature list beside it."""
    if isinstance(model, Forest):
        model.save(os.path.join(path, "forest"))
    else:
        model.write().overwrite().save(os.path.join(path, "model"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(list(features)),)], "features string").coalesce(1) \
        .write.mode("overwrite").json(os.path.join(path, "features"))


def load_model(spark: SparkSession, path: str):
    forest = os.path.join(path, "forest")
    model = Forest.load(spark, forest) if table_exists(spark, forest) else PipelineModel.load(os.path.join(path, "model"))
    features = json.loads(spark.read.json(os.path.join(path, "features")).first().features)
    return model, features


def model_roundtrip(spark: SparkSession, data: WinData, path: str, trees: int = 200) -> DataFrame:
    """Save the tuned forest with its feature list, reload both and score the held-out round.

    ``same_as_saved`` tells whether the reloaded copy reproduces the original prediction.
    """
    features = list(BASE_FEATURES)
    model, _, _ = base_forest(data, trees)
    before = _holdout(model, data.test).select(*TEAM_KEY, F.col("score").alias("_s0"))
    save_model(model, features, path)
    reloaded, feats = load_model(spark, path)
    after = _holdout(reloaded, data.test.select(*TEAM_KEY, "won", *feats))
    return after.join(before, TEAM_KEY).withColumn("same_as_saved", F.abs(F.col("score") - F.col("_s0")) < 1e-12) \
        .drop("_s0")


def heldout_predictions(data: WinData, trees: int = 200) -> DataFrame:
    """Held-out-round predictions of the tuned forest on the base features."""
    model, _, _ = base_forest(data, trees)
    return _holdout(model, data.test)


def win_prediction_training(spark: SparkSession, data: WinData, registry: DataFrame, out_path: str,
                            trees: int = 200) -> DataFrame:
    """Whole job: select features, compare the three models, save the chosen forest, rank importances."""
    trace, best = select_features(data, trees=trees)
    acc, features, model, it = best
    save_model(model, features, out_path)
    comparison = compare_models(spark, data, features, forest_model=model, trees=trees)
    ranking = importance_ranking(spark, forest_importances(model, features), registry)
    ranking.write.mode("overwrite").parquet(os.path.join(out_path, "importance"))
    spark.createDataFrame(trace, TRACE_SCHEMA).write.mode("overwrite").parquet(os.path.join(out_path, "trace"))
    return comparison.withColumn("selected_iteration", F.lit(it)).withColumn("n_features", F.lit(len(features)))


# ---- jobs over a folder of stored tables --------------------------------------------------

def run_tuned_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuned_forest_report(spark, WinData.from_folder(spark, base_dir))


def run_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_selection(spark, WinData.from_folder(spark, base_dir))


def run_permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    data = WinData.from_folder(spark, base_dir)
    model, _, _ = base_forest(data)
    return permutation_importance(model, data.train, list(BASE_FEATURES), "won", TEAM_KEY, repeats=10)


def run_importance_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    data = WinData.from_folder(spark, base_dir)
    model, _, _ = base_forest(data)
    return importance_ranking(spark, forest_importances(model, list(BASE_FEATURES)),
                              read_table(spark, base_dir, "feature_registry"))


def run_logistic_predictor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the C = 1 logistic regression on standardised base features, by size."""
    data = WinData.from_folder(spark, base_dir)
    model, _ = logistic_model(data.train, list(BASE_FEATURES), "won", data.weight)
    lr = model.stages[-1]
    rows = [("Intercept", float(lr.intercept))] + list(zip(BASE_FEATURES, [float(v) for v in lr.coefficients]))
    df = spark.createDataFrame(rows, "term string, coef double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("coef")), "term")))


def run_kernel_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    data = WinData.from_folder(spark, base_dir)
    score, chosen, table = kernel_classifier(data.train, list(BASE_FEATURES), "won", "fold", data.weight)
    pred = score(data.test).select(F.col("won").alias("label"), "prediction", "score")
    m = M.classification_metrics(pred)
    rows = [(g, c, acc, g == chosen["gamma"] and c == chosen["C"]) for g, c, acc in table]
    df = spark.createDataFrame(rows, "gamma string, C double, cv_accuracy double, chosen boolean")
    return df.withColumn("holdout_accuracy", F.lit(m["accuracy"])).withColumn("holdout_auc", F.lit(m["auc"]))


def run_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    data = WinData.from_folder(spark, base_dir)
    return compare_models(spark, data, list(BASE_FEATURES), forest_model=base_forest(data)[0])


def run_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    m = M.classification_metrics(heldout_predictions(WinData.from_folder(spark, base_dir)))
    return spark.createDataFrame([(m["n"], m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"])],
                                 "n bigint, accuracy double, precision double, recall double, f1 double, auc double")


def run_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    c = M.confusion_table(heldout_predictions(WinData.from_folder(spark, base_dir)))
    return spark.createDataFrame([(c["tn"], c["fp"], c["fn"], c["tp"], c["error_rate_0"], c["error_rate_1"],
                                   c["accuracy"])],
                                 "tn bigint, fp bigint, fn bigint, tp bigint, error_rate_0 double, "
                                 "error_rate_1 double, accuracy double")


def run_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = heldout_predictions(WinData.from_folder(spark, base_dir)).persist()
    area = M.auc(pred)
    return M.roc_points(pred).select("threshold", "tp", "fp", "tpr", "fpr", F.lit(area).alias("auc"))


def run_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_roundtrip(spark, WinData.from_folder(spark, base_dir), run_folder(spark, "model"))


def run_win_prediction_training(spark: SparkSession, base_dir: str) -> DataFrame:
    return win_prediction_training(spark, WinData.from_folder(spark, base_dir),
                                   read_table(spark, base_dir, "feature_registry"), run_folder(spark, "win-model"))
