"""Study jobs: regressions, logits, mixed models and player maps over the derived tables.

Each returns a small result table (coefficients, tests, effects); the data itself is
reduced on the executors by the fits in ``stumpline.stats``.
"""

from __future__ import annotations

import itertools
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.operators.innings import PHASE_COLUMNS, dismissal_vs_total, fill_missing, phase_economy, top3_consistency
from stumpline.operators.players import (BATTER_METRICS, BOWLER_METRICS, batter_profiles, bowler_profiles,
                                         busiest_bowlers, default_query_player, multi_grade_players,
                                         similar_players, standardize)
from stumpline.operators.cleanse import spell_table
from stumpline.sources.tables import read_table
from stumpline.stats.quantiles import exact_quantiles
from stumpline.stats.linear import chi2_1_upper, logit, ols
from stumpline.stats.mixed import fit_mixed, fit_summary

log = logging.getLogger(__name__)

OLS_SCHEMA = "model string, term string, coef double, std_err double, t_value double, n bigint, r_squared double, aic double"
LOGIT_SCHEMA = "term string, coef double, std_err double, z double, p_value double"


def spell_regression(bowling: DataFrame) -> DataFrame:
    """Least squares of spell economy on overs (linear) and on overs plus overs squared (quadratic)."""
    spells = spell_table(bowling).select("economy", "overs", "overs_sq").persist()
    rows = []
    for model, xs in (("linear", ["overs"]), ("quadratic", ["overs", "overs_sq"])):
        fit = ols(spells, "economy", xs)
        for term, c, se, t in zip(fit.terms, fit.coef, fit.std_err, fit.t_values):
            rows.append((model, term, float(c), float(se), float(t), fit.n, float(fit.r_squared), float(fit.aic)))
    spells.unpersist()
    return bowling.sparkSession.createDataFrame(rows, OLS_SCHEMA)


def dismissal_regression(scores: DataFrame, batting: DataFrame) -> DataFrame:
    """Least squares of innings total on the caught, bowled-lbw and run-out shares."""
    data = dismissal_vs_total(scores, batting)
    fit = ols(data, "total_runs", ["prop_caught", "prop_bowled_lbw", "prop_run_out"])
    rows = [(t, float(c), float(se), float(tv), fit.n, float(fit.r_squared))
            for t, c, se, tv in zip(fit.terms, fit.coef, fit.std_err, fit.t_values)]
    return scores.sparkSession.createDataFrame(
        rows, "term string, coef double, std_err double, t_value double, n bigint, r_squared double")


def dismissal_residuals(scores: DataFrame, batting: DataFrame) -> DataFrame:
    """Each innings of the dismissal regression with its fitted value and residual."""
    data = dismissal_vs_total(scores, batting)
    fit = ols(data, "total_runs", ["prop_caught", "prop_bowled_lbw", "prop_run_out"])
    return data.withColumn("fitted", fit.fitted()).withColumn("residual", F.col("total_runs") - F.col("fitted"))


def dismissal_residual_qq(scores: DataFrame, batting: DataFrame, points: int = 99) -> DataFrame:
    """Normal Q-Q points of the dismissal regression's residuals on a fixed probability grid.

    Sample quantiles are exact; theoretical quantiles
    are standard normal, scaled by the residuals' mean and deviation so that points near
    the line mean normal residuals.
    """
    from statistics import NormalDist

    res = dismissal_residuals(scores, batting).select(F.lit(1).alias("_all"), "residual").persist()
    probs = [(i + 0.5) / points for i in range(points)]
    q = exact_quantiles(res, ["_all"], "residual", probs).collect()
    m = res.agg(F.avg("residual").alias("m"), F.stddev_samp("residual").alias("s")).first()
    res.unpersist()
    rows = []
    if q and m.s:
        for i, p in enumerate(probs):
            rows.append((float(p), float(m.m + m.s * NormalDist().inv_cdf(p)), float(q[0][f"q_{i}"])))
    return scores.sparkSession.createDataFrame(rows, "probability double, theoretical double, sample double")


def _logit_rows(fit):
    return [(t, float(c), float(se), float(z), float(p))
            for t, c, se, z, p in zip(fit.terms, fit.coef, fit.std_err, fit.z, fit.p_values)]


def phase_logit(overs: DataFrame) -> DataFrame:
    """Logit of the over-runs label on the three mean-filled phase economies, with inference.

    Empty when the fit does not converge (perfect separation leaves it undefined).
    """
    data = fill_missing(phase_economy(overs), policy="mean")
    fit = logit(data, "win", PHASE_COLUMNS)
    rows = _logit_rows(fit) if fit.converged else []
    return overs.sparkSession.createDataFrame(rows, LOGIT_SCHEMA)


def aic_subsets(overs: DataFrame) -> DataFrame:
    """AIC of logits on every non-empty subset of the phase predictors, ranked (1 = lowest)."""
    data = fill_missing(phase_economy(overs), policy="mean").select("win", *PHASE_COLUMNS).persist()
    rows = []
    for size in (1, 2, 3):
        for subset in itertools.combinations(PHASE_COLUMNS, size):
            fit = logit(data, "win", list(subset))
            rows.append((" + ".join(subset), float(fit.aic)))
    data.unpersist()
    rows.sort(key=lambda r: (r[1], r[0]))
    return overs.sparkSession.createDataFrame([(p, a, i + 1) for i, (p, a) in enumerate(rows)],
                                              "predictors string, aic double, rank int")


def consistency_lr_test(batting: DataFrame, scores: DataFrame) -> DataFrame:
    """Likelihood-ratio test of adding top-three deviation to top-three mean (z-scored)."""
    data = standardize(top3_consistency(batting, scores).select("win", "top3_mean", "top3_std"),
                       ["top3_mean", "top3_std"]).persist()
    m0 = logit(data, "win", ["z_top3_mean"])
    m1 = logit(data, "win", ["z_top3_mean", "z_top3_std"])
    data.unpersist()
    lr = 2 * (m1.loglik - m0.loglik)
    row = (float(m0.aic), float(m1.aic), float(lr), chi2_1_upper(lr), float(m1.coef[1]), float(m1.coef[2]))
    return batting.sparkSession.createDataFrame(
        [row], "aic0 double, aic1 double, lr double, p_value double, coef_mean double, coef_std double")


def bowler_random_intercepts(bowling: DataFrame) -> DataFrame:
    """Mixed model of spell economy on overs with a random intercept per bowler.

    Rows: fixed effects, variance components, fit details, then one ``effect`` row per
    bowler (the busiest twenty carry their spell rank in ``busiest_rank``).
    """
    spark = bowling.sparkSession
    spells = spell_table(bowling)
    fit = fit_mixed(spells, "bowler_name", "economy", fixed=["overs"])
    summary = fit_summary(spark, fit, []).withColumn("busiest_rank", F.lit(None).cast("int"))
    busiest = busiest_bowlers(bowling).select("bowler_name", F.col("rank").alias("busiest_rank"))
    effects = (fit.effects.join(busiest, "bowler_name", "left")
               .select(F.lit("effect").alias("component"), F.col("bowler_name").alias("name"),
                       F.col("Intercept").alias("estimate"), "busiest_rank"))
    return summary.unionByName(effects)


def grade_random_slopes(batting_champions: DataFrame, bowling_champions: DataFrame,
                        with_effects: bool = True) -> DataFrame:
    """Mixed model of leaderboard average on grade number, random intercept and slope per player.

    Fitted separately for the batting and bowling boards (players in at least two grades).
    """
    spark = batting_champions.sparkSession
    rows = multi_grade_players(batting_champions, bowling_champions).where(F.col("grade_num").isNotNull())
    out = None
    for board in ("batting", "bowling"):
        data = rows.where(F.col("board") == board)
        try:
            fit = fit_mixed(data, "player", "avg", fixed=["grade_num"], random=["grade_num"])
        except (ValueError, np.linalg.LinAlgError) as error:
            # Too few players with several grades to tell a player's slope from the error.
            log.warning("no %s model of grade slopes: %s", board, error)
            continue
        part = fit_summary(spark, fit, ["grade_num"]).select(
            F.lit(board).alias("board"), "component", "name", F.lit(None).cast("string").alias("player"), "estimate")
        if with_effects:
            eff = fit.effects.select(F.lit(board).alias("board"), F.lit("effect").alias("component"),
                                     F.lit("slope").alias("name"), "player", F.col("grade_num").alias("estimate"))
            eff = eff.unionByName(fit.effects.select(
                F.lit(board).alias("board"), F.lit("effect").alias("component"), F.lit("intercept").alias("name"),
                "player", F.col("Intercept").alias("estimate")))
            part = part.unionByName(eff)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "board string, component string, name string, player string, estimate double")
    return out


def slope_outliers(batting_champions: DataFrame, bowling_champions: DataFrame) -> DataFrame:
    """Players whose random grade slope exceeds, in absolute value, the sample deviation of all slopes.

    One row per board and player with the slope, the board's threshold and the flag.
    """
    fits = grade_random_slopes(batting_champions, bowling_champions)
    slopes = fits.where((F.col("component") == "effect") & (F.col("name") == "slope")).select(
        "board", "player", F.col("estimate").alias("slope")).persist()
    spread = {r.board: r.s for r in slopes.groupBy("board").agg(F.stddev_samp("slope").alias("s")).collect()}
    thr = F.coalesce(*[F.when(F.col("board") == b, F.lit(s)) for b, s in spread.items()], F.lit(None).cast("double")) \
        if spread else F.lit(None).cast("double")
    return slopes.select("board", "player", "slope", thr.alias("threshold"),
                         F.coalesce(F.abs("slope") > thr, F.lit(False)).alias("outlier"))


def slope_histogram(batting_champions: DataFrame, bowling_champions: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of players' random grade slopes in ``bins`` equal-width buckets per board."""
    fits = grade_random_slopes(batting_champions, bowling_champions)
    slopes = fits.where((F.col("component") == "effect") & (F.col("name") == "slope")).select(
        "board", F.col("estimate").alias("slope"))
    edges = slopes.groupBy("board").agg(F.min("slope").alias("_lo"), F.max("slope").alias("_hi"))
    x = slopes.join(edges, "board")
    bucket = F.when(F.col("_hi") > F.col("_lo"),
                    F.least(F.floor((F.col("slope") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins),
                            F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (x.withColumn("bucket", bucket)
            .groupBy("board", "bucket").agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
                                            F.count(F.lit(1)).alias("players"))
            .select("board", "bucket", (F.col("_lo") + F.col("bucket") * width).alias("low"),
                    (F.col("_lo") + (F.col("bucket") + 1) * width).alias("high"), "players"))


def principal_components(zscores: DataFrame, zcols, k: int = 2):
    """Leading ``k`` eigenvectors of the covariance of ``zcols`` (one aggregate, eigen-solve on the driver).

    Each eigenvector is signed so that its largest-magnitude loading is positive.
    """
    zc = [F.col(c) for c in zcols]
    n = len(zc)
    row = zscores.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(zc)],
                      *[F.avg(zc[i] * zc[j]).alias(f"p{i}_{j}") for i in range(n) for j in range(i, n)]).first()
    if row["m0"] is None:
        return None, [], []
    mean = np.array([row[f"m{i}"] for i in range(n)])
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return mean, comps, vals[order]


def player_pca(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """First two principal components of the z-scored batter and bowler profiles."""
    out = None
    for kind, prof, metrics in (("batter", batter_profiles(batting), BATTER_METRICS),
                                ("bowler", bowler_profiles(bowling), BOWLER_METRICS)):
        z = standardize(prof.select("player", "grade", *metrics), metrics).persist()
        zcols = [f"z_{m}" for m in metrics]
        mean, comps, _ = principal_components(z, zcols)
        if mean is None:
            continue
        pcs = [sum(((F.col(c) - F.lit(float(mean[i]))) * F.lit(float(v[i])) for i, c in enumerate(zcols)),
                   F.lit(0.0)) for v in comps]
        part = z.select(F.lit(kind).alias("kind"), "player", "grade", pcs[0].alias("pc1"), pcs[1].alias("pc2"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return batting.sparkSession.createDataFrame([], "kind string, player string, grade string, pc1 double, pc2 double")
    return out


def phase_economy_study(overs: DataFrame) -> DataFrame:
    """Phase economies with labels, mean fill, logit with inference and AIC ranking, as one report."""
    logit_rows = phase_logit(overs).select(F.lit("logit").alias("section"), F.col("term").alias("item"),
                                           F.col("coef").alias("value"), "std_err", "p_value",
                                           F.lit(None).cast("int").alias("rank"))
    aic_rows = aic_subsets(overs).select(F.lit("aic").alias("section"), F.col("predictors").alias("item"),
                                         F.col("aic").alias("value"), F.lit(None).cast("double").alias("std_err"),
                                         F.lit(None).cast("double").alias("p_value"), F.col("rank").cast("int").alias("rank"))
    return logit_rows.unionByName(aic_rows)


def player_similarity_study(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Principal components of both profile kinds and the nearest batters of the busiest batter."""
    pcs = player_pca(batting, bowling).select("kind", "player", "grade", F.lit(None).cast("int").alias("rank"),
                                              "pc1", "pc2", F.lit(None).cast("double").alias("distance"))
    choice = default_query_player(batting)
    if choice is None:
        return pcs
    z = standardize(batter_profiles(batting).select("player", "grade", *BATTER_METRICS), BATTER_METRICS)
    near = similar_players(z, *choice).select(F.lit("neighbour").alias("kind"), "player", "grade", "rank",
                                              F.lit(None).cast("double").alias("pc1"),
                                              F.lit(None).cast("double").alias("pc2"), "distance")
    return pcs.unionByName(near)


def run_spell_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return spell_regression(read_table(spark, base_dir, "bowling"))


def run_dismissal_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissal_regression(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "batting"))


def run_dismissal_residual_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissal_residual_qq(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "batting"))


def run_phase_logit(spark: SparkSession, base_dir: str) -> DataFrame:
    return phase_logit(read_table(spark, base_dir, "overs"))


def run_aic_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return aic_subsets(read_table(spark, base_dir, "overs"))


def run_consistency_lr_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return consistency_lr_test(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "scores"))


def run_bowler_random_intercepts(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowler_random_intercepts(read_table(spark, base_dir, "bowling"))


def run_grade_random_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_random_slopes(read_table(spark, base_dir, "batting_champions"),
                               read_table(spark, base_dir, "bowling_champions"))


def run_slope_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return slope_outliers(read_table(spark, base_dir, "batting_champions"),
                          read_table(spark, base_dir, "bowling_champions"))


def run_slope_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return slope_histogram(read_table(spark, base_dir, "batting_champions"),
                           read_table(spark, base_dir, "bowling_champions"))


def run_player_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_pca(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "bowling"))


def run_phase_economy_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return phase_economy_study(read_table(spark, base_dir, "overs"))


def run_player_similarity_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_similarity_study(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "bowling"))
