"""Model settings against independent solutions, and properties of labels and folds."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stumpline.models.classifiers import logistic_model
from stumpline.models.split import stratified_folds
from stumpline.operators.labels import match_labels
from stumpline.sources.tables import schema


def test_logistic_c1_solves_the_summed_loss_objective(spark):
    rng = np.random.default_rng(9)
    n = 300
    x = rng.normal(size=(n, 3)) * [1.0, 3.0, 0.5] + [0.0, 2.0, -1.0]
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + x @ [1.0, -0.4, 2.0])))).astype(int)
    df = spark.createDataFrame([(int(t), *map(float, r)) for t, r in zip(y, x)], "won int, a double, b double, c double")
    model, stats = logistic_model(df, ["a", "b", "c"], "won", None, c=1.0)
    lr = model.stages[-1]
    z = (x - x.mean(0)) / x.std(0)
    # minimise 0.5 |w|^2 + C * sum(log-loss) with an unpenalised intercept (C = 1), by Newton steps
    xd = np.column_stack([np.ones(n), z])
    w = np.zeros(4)
    pen = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xd @ w))
        g = xd.T @ (mu - y) + pen @ w
        h = xd.T @ (xd * (mu * (1 - mu))[:, None]) + pen
        w = w - np.linalg.solve(h, g)
    assert np.allclose([lr.intercept, *lr.coefficients], w, atol=1e-4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 300)), min_size=1, max_size=30))
def test_match_labels_one_winner_per_labelled_match(spark, rows):
    teams = ["1st A", "1st B", "2nd A", "2nd B"]
    data = [(1, "1st", f"m{m}", None, teams[t], r, "10", t + 1) for m, t, r in rows]
    df = spark.createDataFrame(data, schema("scores"))
    got = match_labels(df).collect()
    per = {}
    for r in got:
        per.setdefault(r.matchup, []).append(r)
    for matchup, rs in per.items():
        assert len(rs) == 2 and sum(r.won for r in rs) == 1
        assert max(rs, key=lambda r: r.total).won == 1
    # a labelled match is exactly a match with two teams and unequal totals
    totals = {}
    for m, t, r in set(rows):
        totals.setdefault(f"m{m}", {}).setdefault(teams[t].split()[1], 0)
        totals[f"m{m}"][teams[t].split()[1]] += r
    expect = {m for m, tt in totals.items() if len(tt) == 2 and len(set(tt.values())) == 2}
    assert set(per) == expect


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 1), min_size=4, max_size=60), st.integers(2, 5), st.integers(1, 7))
def test_folds_balanced_and_independent_of_partitioning(spark, labels, k, parts):
    rows = [(1, "1st", f"m{i}", f"T{i}", won) for i, won in enumerate(labels)]
    df = spark.createDataFrame(rows, "round int, grade string, matchup string, team string, won int")
    a = {(r.matchup, r.team): r.fold for r in stratified_folds(df, "won", k=k).collect()}
    b = {(r.matchup, r.team): r.fold for r in stratified_folds(df.repartition(parts), "won", k=k).collect()}
    assert a == b
    for cls in (0, 1):
        sizes = [sum(1 for (m, t), f in a.items() if f == j and labels[int(m[1:])] == cls) for j in range(k)]
        assert max(sizes) - min(sizes) <= 1


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose label one feature decides; the other two are noise and a constant."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    df = spark.range(400).select("id", (F.rand(1) > 0.5).cast("double").alias("decides"), F.rand(2).alias("noise"),
                                 F.lit(3.0).alias("constant")).withColumn("won", F.col("decides").cast("int")).cache()
    names = ["constant", "decides", "noise"]
    stages = [VectorAssembler(inputCols=names, outputCol="features"), DecisionTreeClassifier(labelCol="won", maxDepth=3)]
    return df, names, Pipeline(stages=stages).fit(df)


def test_rows_are_numbered_without_gaps(spark):
    from stumpline.models.split import number_rows

    rows = number_rows(spark.range(3000).withColumn("g", F.col("id") % 3), "g", [F.xxhash64("id"), F.col("id")], "place").collect()
    for g in range(3):
        assert sorted(r.place for r in rows if r.g == g) == list(range(1000))


def test_a_saved_model_scores_the_same_after_reload(spark, planted, scratch_dir):
    from stumpline.plans.win_prediction import load_model, save_model

    df, names, model = planted
    save_model(model, names, scratch_dir)
    reloaded, features = load_model(spark, scratch_dir)
    assert features == names
    score = lambda m: {r.id: r.probability for r in m.transform(df).select("id", "probability").collect()}
    assert score(reloaded) == score(model)


def test_importances_are_ranked_with_their_registry_entries(spark):
    from stumpline.plans.win_prediction import importance_ranking

    registry = spark.createDataFrame([("a", "g", "d", "r", 1)], "feature string, feature_group string, description string, rationale string, iteration int")
    rows = importance_ranking(spark, [("b", 0.25), ("a", 0.75)], registry).orderBy("rank").collect()
    assert [(r.rank, r.feature, r.share_total, r.feature_group) for r in rows] == [(1, "a", 0.75, "g"), (2, "b", 0.25, "Unlisted")]


def test_changed_tables_are_noticed(spark, scratch_dir):
    from stumpline.sources.tables import table_version

    seen = set()
    for n in (3, 4):
        spark.range(n).write.mode("overwrite").parquet(f"{scratch_dir}/scores.parquet")
        seen |= {table_version(spark, scratch_dir, "scores"), table_version(spark, scratch_dir, "scores")}
    assert len(seen) == 2
