"""Hand-worked cases of the text rules, labels and feature formulas on small built rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from stumpline.operators import cleanse, features, innings, labels
from stumpline.sources.tables import schema


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def _scores(spark, rows):
    return spark.createDataFrame(
        [(1, "1st", m, None, t, r, w, i) for m, t, r, w, i in rows], schema("scores"))


def test_labels_on_worked_matches(spark):
    s = _scores(spark, [("CAS vs RIC", "CAS", 200, "5", 1), ("CAS vs RIC", "RIC", 150, "10", 2),
                        ("1st MEL vs 1st ST", "1st MEL", 311, "9d", 1), ("1st MEL vs 1st ST", "1st ST", 250, "10", 2),
                        ("1st MEL vs 1st ST", "2nd MEL", 90, "10", 3), ("1st MEL vs 1st ST", "2nd ST", 200, "4", 4),
                        ("CAS vs RIC", "CAS", 200, "5", 1),  # exact repeat: counts once
                        ("TIE", "CAS", 180, "10", 1), ("TIE", "RIC", 180, "10", 2), ("ONE", "CAS", 120, "3", 1)])
    won = {(r.matchup, r.team): (r.total, r.won) for r in labels.match_labels(s).collect()}
    assert won == {("CAS vs RIC", "CAS"): (200, 1), ("CAS vs RIC", "RIC"): (150, 0),
                   ("1st MEL vs 1st ST", "ST"): (450, 1), ("1st MEL vs 1st ST", "MEL"): (401, 0)}
    best = {(r.matchup, r.batting_team) for r in labels.best_innings_labels(s).collect() if r.win == 1}
    assert best == {("CAS vs RIC", "CAS"), ("1st MEL vs 1st ST", "1st MEL"), ("TIE", "CAS"), ("ONE", "CAS")}
    dec = {r.total_wickets: (r.wickets, r.declared) for r in cleanse.declared_innings(s).collect()}
    assert dec["9d"] == (9, True) and dec["10"] == (10, False)


def test_batting_and_bowling_examples(spark):
    bat = spark.createDataFrame([
        (1, "1st", "A vs B", "B", "A", "P1", 52, 60, 6, 1, "c: X b: Y", 1),
        (1, "1st", "A vs B", "B", "A", "P2", 30, 40, 2, 0, "b: Y", 1),
        (1, "1st", "A vs B", "B", "A", "P3", 18, 25, 0, 0, "not out", 1),
        (1, "1st", "A vs B", "B", "A", "P4", None, None, None, None, "did not bat", 1)], schema("batting"))
    sc = _scores(spark, [("A vs B", "A", 110, "2", 1), ("A vs B", "B", 90, "10", 2)])
    f = features.batting_features(bat, sc).collect()[0]
    assert (f.bat_total_runs, f.bat_n_batters, f.bat_extras_est, f.bat_boundary_runs) == (100, 3, 10, 38)
    assert math.isclose(f.bat_strike_rate, 80.0) and math.isclose(f.bat_boundary_pct, 0.38)
    assert (f.bat_n_20plus, f.bat_n_30plus, f.bat_n_50plus) == (2, 2, 1)
    c = innings.top3_consistency(bat, sc).collect()[0]
    assert math.isclose(c.top3_mean, 33.3333, abs_tol=1e-4) and math.isclose(c.top3_std, 17.2434, abs_tol=1e-4)
    bowl = spark.createDataFrame([
        (1, "1st", "A vs B", "A", "B", "Q1", 3.2, 0, 14, 2, 0.0, 0.0, 1),
        (1, "1st", "A vs B", "A", "B", "Q2", 3.4, 0, 26, 1, 0.0, 0.0, 1)], schema("bowling"))
    o = features.opp_bowling_features(bowl).collect()[0]
    assert math.isclose(o.bowl_opp_total_overs, 6.6) and math.isclose(o.bowl_opp_economy, 6.0606, abs_tol=1e-4)
    assert math.isclose(o.bowl_opp_strike_rate, 13.2) and math.isclose(o.bowl_wicket_conc, 2 / 3)
    d = innings.bowling_discipline(bowl).collect()[0]
    assert d.balls == 42 and math.isclose(d.team_economy, 5.6338, abs_tol=1e-4)
    none = features.own_bowling_features(bowl.withColumn("wickets", F.lit(0))).collect()[0]
    assert none.our_bowl_sr == 999.0


def test_fill_policies(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 3.0, 4.0), ("c", None, None)], "k string, x double, y double")
    mean = {r.k: (r.x, r.y) for r in innings.fill_missing(df, ["x", "y"], "mean").collect()}
    assert mean == {"a": (1.0, 4.0), "b": (3.0, 4.0), "c": (2.0, 4.0)}
    zero = {r.k: (r.x, r.y) for r in innings.fill_missing(df, ["x", "y"], "zero").collect()}
    assert zero["c"] == (0.0, 0.0)
    assert [r.k for r in innings.fill_missing(df, ["x", "y"], "drop").collect()] == ["b"]
    with pytest.raises(ValueError):
        innings.fill_missing(df, ["x"], "median")


def test_numbers_given_as_text(spark):
    from stumpline.operators.cleanse import coerce_numeric

    df = spark.createDataFrame([(1, "1st", "m", "A", "B", "n", "3.2", "x", " 7 ", "", None, "-", 1)],
                               "round int, grade string, matchup string, opposition string, bowling_team string, bowler_name string, "
                               "overs string, maidens string, runs string, wickets string, wides string, no_balls string, innings_no int")
    assert tuple(coerce_numeric(df).first())[6:] == (3.2, 0, 7, 0, 0.0, 0.0, 1)
