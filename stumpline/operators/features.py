"""Team-match features for win prediction.

One row per team and match (key: round, grade, matchup, team) built from the four
scorecard tables.  Each feature group is a single grouped aggregate over the
de-duplicated table; the groups are then left-joined onto the match labels, and a team
missing from a source takes that source's empty-group values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import (coalesce_zero, dismissal_fine, grade_code, grade_num,
                                 normalize_team, safe_div, strip_ws)
from stumpline.keys import MATCH_KEY, TEAM_KEY
from stumpline.operators import sqlparts as q
from stumpline.operators.cleanse import _wickets_text_parts, coerce_numeric, filter_batted
from stumpline.operators.labels import match_labels, team_totals
from stumpline.sources.tables import read_table

BATTING_FEATURES = [
    "bat_total_runs", "bat_total_balls", "bat_top_score", "bat_n_batters", "bat_strike_rate",
    "bat_n_20plus", "bat_n_30plus", "bat_n_50plus", "bat_dis_bowled", "bat_dis_caught", "bat_dis_lbw",
    "bat_dis_run_out", "bat_dis_stumped", "bat_dis_not_out", "bat_extras_est", "bat_boundary_runs",
    "bat_boundary_pct",
]
OPP_BOWLING_FEATURES = ["bowl_opp_wickets", "bowl_opp_total_overs", "bowl_opp_wides", "bowl_opp_economy",
                        "bowl_opp_strike_rate", "bowl_n_bowlers", "bowl_wicket_conc"]
OWN_BOWLING_FEATURES = ["our_bowl_wickets", "our_bowl_overs", "our_bowl_economy", "our_bowl_sr",
                        "our_bowl_wides", "our_n_bowlers"]
TEMPO_FEATURES = ["overs_total_faced", "overs_early_wickets", "overs_first_half_rr", "overs_second_half_rr",
                  "overs_acceleration"]
CONTEXT_FEATURES = ["match_is_twoday", "grade_num", "bat_wickets_lost", "bat_declared"]
BASE_FEATURES = (CONTEXT_FEATURES[:2] + BATTING_FEATURES + OPP_BOWLING_FEATURES + OWN_BOWLING_FEATURES
                 + TEMPO_FEATURES + CONTEXT_FEATURES[2:])
# The eight features added by the feature-selection rounds 2 to 5, in pairs.
DERIVED_FEATURES = {
    2: ["bowl_economy_diff", "bat_bowl_joint_score"],
    3: ["bat_depth_index", "our_bowl_pressure"],
    4: ["bat_collapse_risk", "our_net_wicket_adv"],
    5: ["bat_avg_per_wicket", "bat_overs_advantage"],
}
# Value of a feature when its team has no rows in the source table.
EMPTY_GROUP_VALUES = {"overs_acceleration": 1.0}
# Defaults distinct from 0 when a team bowled no balls: the strike rates with rows but no
# wickets are 999 (a sentinel), with no rows at all they are 0.
NO_WICKET_STRIKE_RATE = 999.0


def batting_features(batting: DataFrame, scores: DataFrame) -> DataFrame:
    """The seventeen batting features of each team in each match."""
    b = filter_batted(batting.distinct()).select(
        *MATCH_KEY, normalize_team(F.col("batting_team")).alias("team"),
        *[coalesce_zero(c).alias(c) for c in ("runs", "balls", "fours", "sixes")],
        dismissal_fine(F.col("how_out")).alias("dis"))
    dis = {"bowled": "bowled", "caught": "caught", "lbw": "lbw", "run_out": "run_out",
           "stumped": "stumped", "not_out": "not out"}
    g = b.groupBy(*TEAM_KEY).agg(
        F.sum("runs").cast("long").alias("bat_total_runs"),
        F.sum("balls").cast("long").alias("bat_total_balls"),
        F.max("runs").cast("int").alias("bat_top_score"),
        F.count(F.lit(1)).alias("bat_n_batters"),
        *[F.count_if(F.col("runs") >= n).cast("long").alias(f"bat_n_{n}plus") for n in (20, 30, 50)],
        *[F.count_if(F.col("dis") == v).cast("long").alias(f"bat_dis_{k}") for k, v in dis.items()],
        (F.sum("fours") * 4 + F.sum("sixes") * 6).cast("long").alias("bat_boundary_runs"))
    official = team_totals(scores).withColumnRenamed("total", "_official")
    g = g.join(official, TEAM_KEY, "left")
    return g.select(
        *TEAM_KEY, "bat_total_runs", "bat_total_balls", "bat_top_score", "bat_n_batters",
        (F.lit(100.0) * safe_div("bat_total_runs", "bat_total_balls")).alias("bat_strike_rate"),
        "bat_n_20plus", "bat_n_30plus", "bat_n_50plus",
        *[f"bat_dis_{k}" for k in dis],
        F.greatest(F.lit(0), F.coalesce(F.col("_official"), F.lit(0)) - F.col("bat_total_runs"))
        .cast("long").alias("bat_extras_est"),
        "bat_boundary_runs",
        safe_div("bat_boundary_runs", "bat_total_runs").alias("bat_boundary_pct"))


def _bowling_group(bowling: DataFrame, side: str, prefix: dict) -> DataFrame:
    d = coerce_numeric(bowling.distinct())
    g = (d.select(*MATCH_KEY, normalize_team(F.col(side)).alias("team"), "overs", "runs", "wickets", "wides",
                  strip_ws(F.col("bowler_name")).alias("name"))
         .groupBy(*TEAM_KEY).agg(
             F.sum("wickets").cast("long").alias("w"), F.sum("overs").alias("o"), F.sum("wides").alias("wd"),
             F.sum("runs").cast("long").alias("r"), F.count_distinct("name").alias("nb"),
             F.max("wickets").alias("wmax")))
    cols = {
        "wickets": F.col("w"), "overs": F.col("o"), "wides": F.col("wd"),
        "economy": safe_div("r", "o"),
        "strike_rate": safe_div(F.col("o") * 6, "w", NO_WICKET_STRIKE_RATE),
        "n_bowlers": F.col("nb"),
        "wicket_conc": safe_div("wmax", "w"),
    }
    return g.select(*TEAM_KEY, *[cols[k].alias(v) for k, v in prefix.items()])


def opp_bowling_features(bowling: DataFrame) -> DataFrame:
    """Seven features of the bowling each team faced (grouped by the batting side)."""
    return _bowling_group(bowling, "opposition", {
        "wickets": "bowl_opp_wickets", "overs": "bowl_opp_total_overs", "wides": "bowl_opp_wides",
        "economy": "bowl_opp_economy", "strike_rate": "bowl_opp_strike_rate", "n_bowlers": "bowl_n_bowlers",
        "wicket_conc": "bowl_wicket_conc"})


def own_bowling_features(bowling: DataFrame) -> DataFrame:
    """Six features of each team's own bowling (grouped by the bowling side)."""
    return _bowling_group(bowling, "bowling_team", {
        "wickets": "our_bowl_wickets", "overs": "our_bowl_overs", "economy": "our_bowl_economy",
        "strike_rate": "our_bowl_sr", "wides": "our_bowl_wides", "n_bowlers": "our_n_bowlers"})


def innings_tempo(overs: DataFrame) -> DataFrame:
    """Five scoring-tempo features per team and match.

    Each innings (raw batting label) is split at half of its own last over; the rates
    pool the rows of a team's innings.  Rows are first reduced to one per innings and
    over, so the window that finds each innings' last over sees at most one row per over.
    """
    ik = MATCH_KEY + ["current_batting"]
    per_over = overs.distinct().groupBy(*ik, "over_num").agg(
        F.sum("runs").alias("r"), F.sum("wickets").alias("wk"), F.count(F.lit(1)).alias("n"))
    last = F.max("over_num").over(Window.partitionBy(*ik))
    x = per_over.withColumn("last", last).withColumn("team", normalize_team(F.col("current_batting")))
    first = F.col("over_num") <= F.col("last") / 2.0
    second = F.col("over_num") > F.col("last") / 2.0
    g = x.groupBy(*TEAM_KEY).agg(
        F.sum(F.when(F.col("over_num") == F.col("last"), F.col("last"))).cast("long").alias("overs_total_faced"),
        F.coalesce(F.sum(F.when(F.col("over_num") <= 5, F.col("wk"))), F.lit(0)).cast("long").alias("overs_early_wickets"),
        F.sum(F.when(first, F.col("r"))).alias("r1"), F.sum(F.when(first, F.col("n"))).alias("n1"),
        F.sum(F.when(second, F.col("r"))).alias("r2"), F.sum(F.when(second, F.col("n"))).alias("n2"))
    rr1 = safe_div("r1", "n1")
    rr2 = safe_div("r2", "n2")
    return g.select(*TEAM_KEY, F.coalesce(F.col("overs_total_faced"), F.lit(0)).cast("long").alias("overs_total_faced"),
                    "overs_early_wickets", rr1.alias("overs_first_half_rr"), rr2.alias("overs_second_half_rr"),
                    F.when(rr1 == 0, F.lit(1.0)).otherwise(rr2 / rr1).alias("overs_acceleration"))


def match_context(scores: DataFrame) -> DataFrame:
    """Two-day flag, grade number, wickets lost, any declaration and official total per team."""
    d = scores.distinct()
    wickets, declared = _wickets_text_parts(F.col("total_wickets"))
    x = d.select(*MATCH_KEY, normalize_team(F.col("batting_team")).alias("team"),
                 F.coalesce(F.col("total_runs"), F.lit(0)).alias("runs"), wickets.alias("wk"),
                 declared.cast("int").alias("dec"),
                 F.count(F.lit(1)).over(Window.partitionBy(*MATCH_KEY)).alias("_rows"))
    code = grade_code(F.col("grade"))
    return x.groupBy(*TEAM_KEY).agg(
        F.max(F.when(F.col("_rows") >= 4, 1).otherwise(0)).cast("int").alias("match_is_twoday"),
        F.first(grade_num(code, "predictor")).alias("grade_num"),
        F.sum("wk").cast("long").alias("bat_wickets_lost"),
        F.max("dec").cast("int").alias("bat_declared"),
        F.sum("runs").cast("long").alias("official_total"))


def team_match_features(scores: DataFrame, batting: DataFrame, bowling: DataFrame, overs: DataFrame) -> DataFrame:
    """One row per labelled team and match with the 39 base features and ``won``."""
    labels = match_labels(scores)
    out = labels
    for part in (batting_features(batting, scores), opp_bowling_features(bowling), own_bowling_features(bowling),
                 innings_tempo(overs), match_context(scores)):
        out = out.join(part, TEAM_KEY, "left")
    filled = []
    for c in BASE_FEATURES:
        if c == "bat_extras_est":
            filled.append(F.coalesce(F.col(c), F.col("total")).cast("long").alias(c))
        else:
            default = EMPTY_GROUP_VALUES.get(c, 0)
            filled.append(F.coalesce(F.col(c), F.lit(default)).cast(out.schema[c].dataType).alias(c))
    shown = ["grade_num", "match_is_twoday", "bat_total_runs", "bat_extras_est", "bowl_opp_economy",
             "bowl_opp_strike_rate", "our_bowl_economy", "overs_acceleration"]
    by_name = dict(zip(BASE_FEATURES, filled))
    rest = [by_name[c] for c in BASE_FEATURES if c not in shown]
    return out.select(*TEAM_KEY, "won", *[by_name[c] for c in shown], *rest)


def add_derived_features(features: DataFrame, iterations=(2, 3, 4, 5)) -> DataFrame:
    """Add the derived feature pairs of the given selection rounds (2 to 5)."""
    c = F.col
    exprs = {
        "bowl_economy_diff": c("bowl_opp_economy") - c("our_bowl_economy"),
        "bat_bowl_joint_score": (c("bat_total_runs") / 100.0) * (c("our_bowl_wickets") / 10.0),
        "bat_depth_index": (c("bat_n_20plus") + 2 * c("bat_n_30plus") + 3 * c("bat_n_50plus")).cast("double"),
        "our_bowl_pressure": 6 * c("our_bowl_wickets") / (c("our_bowl_overs") + 1e-9),
        "bat_collapse_risk": c("overs_early_wickets") / (c("bat_wickets_lost") + 1.0),
        "our_net_wicket_adv": (c("our_bowl_wickets") - c("bowl_opp_wickets")).cast("double"),
        "bat_avg_per_wicket": c("bat_total_runs") / (c("bat_wickets_lost") + 1.0),
        "bat_overs_advantage": c("overs_total_faced") / (c("our_bowl_overs") + 1.0),
    }
    names = [n for i in iterations for n in DERIVED_FEATURES[i]]
    return features.withColumns({n: exprs[n].cast("double") for n in names})


def derived_features(scores: DataFrame, batting: DataFrame, bowling: DataFrame, overs: DataFrame) -> DataFrame:
    """The eight derived features for every team-match row."""
    names = [n for i in (2, 3, 4, 5) for n in DERIVED_FEATURES[i]]
    return add_derived_features(team_match_features(scores, batting, bowling, overs)).select(*TEAM_KEY, *names)


def winner_economy_margin(scores: DataFrame, bowling: DataFrame) -> DataFrame:
    """Winner and loser of each labelled match and the winner's bowling-economy margin.

    ``bowl_economy_diff`` = economy of the bowling the winner faced minus its own
    bowling economy; a side with no bowling rows counts 0.
    """
    labels = match_labels(scores)
    pair = labels.groupBy(*MATCH_KEY).agg(
        F.max_by("team", "won").alias("winner"), F.max("total").alias("winner_total"),
        F.min_by("team", "won").alias("loser"), F.min("total").alias("loser_total"))
    opp = opp_bowling_features(bowling).select(*MATCH_KEY, F.col("team").alias("winner"), "bowl_opp_economy")
    own = own_bowling_features(bowling).select(*MATCH_KEY, F.col("team").alias("winner"), "our_bowl_economy")
    keys = MATCH_KEY + ["winner"]
    return (pair.join(opp, keys, "left").join(own, keys, "left")
            .select(*MATCH_KEY, "winner", "winner_total", "loser", "loser_total",
                    (F.coalesce(F.col("bowl_opp_economy"), F.lit(0.0))
                     - F.coalesce(F.col("our_bowl_economy"), F.lit(0.0))).alias("bowl_economy_diff")))


def _tables(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def run_batting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting_features(*_tables(spark, base_dir, "batting", "scores"))


def run_opp_bowling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return opp_bowling_features(read_table(spark, base_dir, "bowling"))


def run_own_bowling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return own_bowling_features(read_table(spark, base_dir, "bowling"))


def run_innings_tempo(spark: SparkSession, base_dir: str) -> DataFrame:
    return innings_tempo(read_table(spark, base_dir, "overs"))


def run_match_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_context(read_table(spark, base_dir, "scores"))


def run_team_match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_match_features(*_tables(spark, base_dir, "scores", "batting", "bowling", "overs"))


def run_derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return derived_features(*_tables(spark, base_dir, "scores", "batting", "bowling", "overs"))


def run_winner_economy_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return winner_economy_margin(*_tables(spark, base_dir, "scores", "bowling"))


# ---- reference SQL -------------------------------------------------------------------

_TOTALS_CTE = f"""
tot AS (SELECT round, grade, matchup, {q.team('batting_team')} AS team, CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS total
        FROM (SELECT DISTINCT * FROM scores) GROUP BY ALL)"""

_LABELS_CTE = f"""{_TOTALS_CTE},
lab AS (SELECT round, grade, matchup, team, total, CASE WHEN total = hi THEN 1 ELSE 0 END AS won
        FROM (SELECT *, count(*) OVER w AS n, max(total) OVER w AS hi, min(total) OVER w AS lo
              FROM tot WINDOW w AS (PARTITION BY round, grade, matchup)) WHERE n = 2 AND hi <> lo)"""

_BAT_CTE = f"""{_TOTALS_CTE},
bf0 AS (
  SELECT round, grade, matchup, {q.team('batting_team')} AS team, coalesce(runs, 0) AS runs, coalesce(balls, 0) AS balls,
         coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes, {q.fine('how_out')} AS dis
  FROM (SELECT DISTINCT * FROM batting) WHERE {q.not_dnb('how_out')}),
bf1 AS (
  SELECT round, grade, matchup, team, CAST(sum(runs) AS BIGINT) AS bat_total_runs, CAST(sum(balls) AS BIGINT) AS bat_total_balls,
         CAST(max(runs) AS INTEGER) AS bat_top_score, count(*) AS bat_n_batters,
         CAST(count_if(runs >= 20) AS BIGINT) AS bat_n_20plus, CAST(count_if(runs >= 30) AS BIGINT) AS bat_n_30plus,
         CAST(count_if(runs >= 50) AS BIGINT) AS bat_n_50plus,
         CAST(count_if(dis = 'bowled') AS BIGINT) AS bat_dis_bowled, CAST(count_if(dis = 'caught') AS BIGINT) AS bat_dis_caught,
         CAST(count_if(dis = 'lbw') AS BIGINT) AS bat_dis_lbw, CAST(count_if(dis = 'run_out') AS BIGINT) AS bat_dis_run_out,
         CAST(count_if(dis = 'stumped') AS BIGINT) AS bat_dis_stumped, CAST(count_if(dis = 'not out') AS BIGINT) AS bat_dis_not_out,
         CAST(sum(fours) * 4 + sum(sixes) * 6 AS BIGINT) AS bat_boundary_runs
  FROM bf0 GROUP BY ALL),
bat AS (
  SELECT bf1.round, bf1.grade, bf1.matchup, bf1.team, bat_total_runs, bat_total_balls, bat_top_score, bat_n_batters,
         CASE WHEN bat_total_balls = 0 THEN 0.0 ELSE 100.0 * bat_total_runs / bat_total_balls END AS bat_strike_rate,
         bat_n_20plus, bat_n_30plus, bat_n_50plus, bat_dis_bowled, bat_dis_caught, bat_dis_lbw, bat_dis_run_out,
         bat_dis_stumped, bat_dis_not_out,
         CAST(greatest(0, coalesce(tot.total, 0) - bat_total_runs) AS BIGINT) AS bat_extras_est, bat_boundary_runs,
         CASE WHEN bat_total_runs = 0 THEN 0.0 ELSE bat_boundary_runs / bat_total_runs END AS bat_boundary_pct
  FROM bf1 LEFT JOIN tot ON bf1.round = tot.round AND bf1.grade = tot.grade AND bf1.matchup = tot.matchup AND bf1.team = tot.team)"""

BATTING_FEATURES_SQL = f"WITH {_BAT_CTE} SELECT * FROM bat"


def _bowl_cte(name: str, side: str, cols: list[str]) -> str:
    w, o, wd, eco, sr, nb, conc = cols + [None] * (7 - len(cols))
    sel = [f"CAST(sum(wickets) AS BIGINT) AS {w}", f"sum(overs) AS {o}", f"sum(wides) AS {wd}",
           f"CASE WHEN sum(overs) = 0 THEN 0.0 ELSE sum(runs) / sum(overs) END AS {eco}",
           f"CASE WHEN sum(wickets) = 0 THEN 999.0 ELSE 6 * sum(overs) / sum(wickets) END AS {sr}",
           f"count(DISTINCT nm) AS {nb}"]
    if conc:
        sel.append(f"CASE WHEN sum(wickets) = 0 THEN 0.0 ELSE max(wickets) / sum(wickets) END AS {conc}")
    return f"""
{name} AS (
  SELECT round, grade, matchup, team, {', '.join(sel)}
  FROM (SELECT round, grade, matchup, {q.team(side)} AS team, CAST(coalesce(overs, 0) AS DOUBLE) AS overs,
               coalesce(runs, 0) AS runs, coalesce(wickets, 0) AS wickets, CAST(coalesce(wides, 0) AS DOUBLE) AS wides,
               {q.strip('bowler_name')} AS nm
        FROM (SELECT DISTINCT * FROM bowling))
  GROUP BY round, grade, matchup, team)"""


_OPP_CTE = _bowl_cte("opp", "opposition", ["bowl_opp_wickets", "bowl_opp_total_overs", "bowl_opp_wides",
                                            "bowl_opp_economy", "bowl_opp_strike_rate", "bowl_n_bowlers",
                                            "bowl_wicket_conc"])
_OWN_CTE = _bowl_cte("own0", "bowling_team", ["our_bowl_wickets", "our_bowl_overs", "our_bowl_wides",
                                               "our_bowl_economy", "our_bowl_sr", "our_n_bowlers"])
_OWN_SELECT = ("SELECT round, grade, matchup, team, our_bowl_wickets, our_bowl_overs, our_bowl_economy, "
               "our_bowl_sr, our_bowl_wides, our_n_bowlers FROM own0")

OPP_BOWLING_FEATURES_SQL = f"""
WITH {_OPP_CTE}
SELECT round, grade, matchup, team, bowl_opp_wickets, bowl_opp_total_overs, bowl_opp_wides, bowl_opp_economy,
       bowl_opp_strike_rate, bowl_n_bowlers, bowl_wicket_conc FROM opp
"""
OWN_BOWLING_FEATURES_SQL = f"WITH {_OWN_CTE} {_OWN_SELECT}"

_TEMPO_CTE = f"""
tp0 AS (SELECT *, max(over_num) OVER (PARTITION BY round, grade, matchup, current_batting) AS last,
               {q.team('current_batting')} AS team
        FROM (SELECT DISTINCT * FROM overs)),
tp1 AS (SELECT round, grade, matchup, team,
               CAST(coalesce(sum(CASE WHEN over_num <= 5 THEN wickets END), 0) AS BIGINT) AS overs_early_wickets,
               sum(CASE WHEN over_num <= last / 2.0 THEN runs END) AS r1, count(CASE WHEN over_num <= last / 2.0 THEN 1 END) AS n1,
               sum(CASE WHEN over_num > last / 2.0 THEN runs END) AS r2, count(CASE WHEN over_num > last / 2.0 THEN 1 END) AS n2
        FROM tp0 GROUP BY ALL),
tp2 AS (SELECT round, grade, matchup, team, CAST(coalesce(sum(last), 0) AS BIGINT) AS overs_total_faced
        FROM (SELECT DISTINCT round, grade, matchup, current_batting, team, last FROM tp0) GROUP BY ALL),
tempo AS (
  SELECT tp1.round, tp1.grade, tp1.matchup, tp1.team, overs_total_faced, overs_early_wickets,
         CASE WHEN n1 = 0 OR r1 IS NULL THEN 0.0 ELSE r1 / n1 END AS overs_first_half_rr,
         CASE WHEN n2 = 0 OR r2 IS NULL THEN 0.0 ELSE r2 / n2 END AS overs_second_half_rr,
         CASE WHEN (CASE WHEN n1 = 0 OR r1 IS NULL THEN 0.0 ELSE r1 / n1 END) = 0 THEN 1.0
              ELSE (CASE WHEN n2 = 0 OR r2 IS NULL THEN 0.0 ELSE r2 / n2 END) / (r1 / n1) END AS overs_acceleration
  FROM tp1 JOIN tp2 ON tp1.round = tp2.round AND tp1.grade = tp2.grade AND tp1.matchup = tp2.matchup AND tp1.team = tp2.team)"""

INNINGS_TEMPO_SQL = f"WITH {_TEMPO_CTE} SELECT * FROM tempo"

_WKS = q.strip("total_wickets")
_WKD = f"replace({_WKS}, 'd', '')"
_WKI = f"regexp_matches({_WKD}, '^[+-]?\\d+$')"
_CONTEXT_CTE = f"""
ctx AS (
  SELECT round, grade, matchup, team, CAST(max(CASE WHEN nrows >= 4 THEN 1 ELSE 0 END) AS INTEGER) AS match_is_twoday,
         {q.grade_num(q.grade_code('any_value(grade)'))} AS grade_num,
         CAST(sum(wk) AS BIGINT) AS bat_wickets_lost, CAST(max(dec) AS INTEGER) AS bat_declared,
         CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS official_total
  FROM (SELECT *, {q.team('batting_team')} AS team, count(*) OVER (PARTITION BY round, grade, matchup) AS nrows,
               coalesce(CASE WHEN {_WKI} THEN TRY_CAST({_WKD} AS INTEGER) ELSE 0 END, 0) AS wk,
               CAST(coalesce({_WKI} AND ends_with({_WKS}, 'd'), false) AS INTEGER) AS dec
        FROM (SELECT DISTINCT * FROM scores))
  GROUP BY round, grade, matchup, team)"""

MATCH_CONTEXT_SQL = f"WITH {_CONTEXT_CTE} SELECT * FROM ctx"

_TMF_CTE = f"""{_LABELS_CTE}, {_BAT_CTE[len(_TOTALS_CTE) + 1:]}, {_OPP_CTE}, {_OWN_CTE}, {_TEMPO_CTE}, {_CONTEXT_CTE},
tmf AS (
  SELECT lab.round, lab.grade, lab.matchup, lab.team, lab.won, ctx.grade_num, ctx.match_is_twoday,
         coalesce(bat.bat_total_runs, 0) AS bat_total_runs, coalesce(bat.bat_extras_est, lab.total) AS bat_extras_est,
         coalesce(opp.bowl_opp_economy, 0) AS bowl_opp_economy, coalesce(opp.bowl_opp_strike_rate, 0) AS bowl_opp_strike_rate,
         coalesce(own0.our_bowl_economy, 0) AS our_bowl_economy, coalesce(tempo.overs_acceleration, 1.0) AS overs_acceleration,
         coalesce(bat.bat_n_20plus, 0) AS bat_n_20plus, coalesce(bat.bat_n_30plus, 0) AS bat_n_30plus,
         coalesce(bat.bat_n_50plus, 0) AS bat_n_50plus, coalesce(own0.our_bowl_wickets, 0) AS our_bowl_wickets,
         coalesce(own0.our_bowl_overs, 0) AS our_bowl_overs, coalesce(opp.bowl_opp_wickets, 0) AS bowl_opp_wickets,
         coalesce(tempo.overs_early_wickets, 0) AS overs_early_wickets, coalesce(ctx.bat_wickets_lost, 0) AS bat_wickets_lost,
         coalesce(tempo.overs_total_faced, 0) AS overs_total_faced
  FROM lab
  LEFT JOIN bat ON lab.round = bat.round AND lab.grade = bat.grade AND lab.matchup = bat.matchup AND lab.team = bat.team
  LEFT JOIN opp ON lab.round = opp.round AND lab.grade = opp.grade AND lab.matchup = opp.matchup AND lab.team = opp.team
  LEFT JOIN own0 ON lab.round = own0.round AND lab.grade = own0.grade AND lab.matchup = own0.matchup AND lab.team = own0.team
  LEFT JOIN tempo ON lab.round = tempo.round AND lab.grade = tempo.grade AND lab.matchup = tempo.matchup AND lab.team = tempo.team
  LEFT JOIN ctx ON lab.round = ctx.round AND lab.grade = ctx.grade AND lab.matchup = ctx.matchup AND lab.team = ctx.team)"""

def _tmf_select() -> str:
    """Select list of the full team-match feature row, in the query's column order."""
    source = {**{c: "bat" for c in BATTING_FEATURES}, **{c: "opp" for c in OPP_BOWLING_FEATURES},
              **{c: "own0" for c in OWN_BOWLING_FEATURES}, **{c: "tempo" for c in TEMPO_FEATURES},
              **{c: "ctx" for c in CONTEXT_FEATURES}}
    shown = ["grade_num", "match_is_twoday", "bat_total_runs", "bat_extras_est", "bowl_opp_economy",
             "bowl_opp_strike_rate", "our_bowl_economy", "overs_acceleration"]
    order = shown + [c for c in BASE_FEATURES if c not in shown]
    cols = []
    for c in order:
        if c == "bat_extras_est":
            cols.append("coalesce(bat.bat_extras_est, lab.total) AS bat_extras_est")
        else:
            cols.append(f"coalesce({source[c]}.{c}, {EMPTY_GROUP_VALUES.get(c, 0)}) AS {c}")
    return ", ".join(cols)


TEAM_MATCH_FEATURES_SQL = f"""
WITH {_LABELS_CTE}, {_BAT_CTE[len(_TOTALS_CTE) + 1:]}, {_OPP_CTE}, {_OWN_CTE}, {_TEMPO_CTE}, {_CONTEXT_CTE}
SELECT lab.round, lab.grade, lab.matchup, lab.team, lab.won, {_tmf_select()}
FROM lab
LEFT JOIN bat ON lab.round = bat.round AND lab.grade = bat.grade AND lab.matchup = bat.matchup AND lab.team = bat.team
LEFT JOIN opp ON lab.round = opp.round AND lab.grade = opp.grade AND lab.matchup = opp.matchup AND lab.team = opp.team
LEFT JOIN own0 ON lab.round = own0.round AND lab.grade = own0.grade AND lab.matchup = own0.matchup AND lab.team = own0.team
LEFT JOIN tempo ON lab.round = tempo.round AND lab.grade = tempo.grade AND lab.matchup = tempo.matchup AND lab.team = tempo.team
LEFT JOIN ctx ON lab.round = ctx.round AND lab.grade = ctx.grade AND lab.matchup = ctx.matchup AND lab.team = ctx.team
"""

DERIVED_FEATURES_SQL = f"""
WITH {_TMF_CTE}
SELECT round, grade, matchup, team,
       bowl_opp_economy - our_bowl_economy AS bowl_economy_diff,
       (bat_total_runs / 100.0) * (our_bowl_wickets / 10.0) AS bat_bowl_joint_score,
       CAST(bat_n_20plus + 2 * bat_n_30plus + 3 * bat_n_50plus AS DOUBLE) AS bat_depth_index,
       6 * our_bowl_wickets / (our_bowl_overs + 1e-9) AS our_bowl_pressure,
       overs_early_wickets / (bat_wickets_lost + 1.0) AS bat_collapse_risk,
       CAST(our_bowl_wickets - bowl_opp_wickets AS DOUBLE) AS our_net_wicket_adv,
       bat_total_runs / (bat_wickets_lost + 1.0) AS bat_avg_per_wicket,
       overs_total_faced / (our_bowl_overs + 1.0) AS bat_overs_advantage
FROM tmf
"""

WINNER_ECONOMY_MARGIN_SQL = f"""
WITH {_LABELS_CTE}, {_OPP_CTE}, {_OWN_CTE},
pair AS (SELECT round, grade, matchup, max_by(team, won) AS winner, max(total) AS winner_total,
                min_by(team, won) AS loser, min(total) AS loser_total FROM lab GROUP BY ALL)
SELECT pair.round, pair.grade, pair.matchup, winner, winner_total, loser, loser_total,
       coalesce(opp.bowl_opp_economy, 0.0) - coalesce(own0.our_bowl_economy, 0.0) AS bowl_economy_diff
FROM pair
LEFT JOIN opp ON pair.round = opp.round AND pair.grade = opp.grade AND pair.matchup = opp.matchup AND pair.winner = opp.team
LEFT JOIN own0 ON pair.round = own0.round AND pair.grade = own0.grade AND pair.matchup = own0.matchup AND pair.winner = own0.team
"""
