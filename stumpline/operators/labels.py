"""Match outcome labels.

The scorecards carry no result column, so winners are derived three ways, each used
by a different model: summed team totals (win prediction), the single best innings
(the study classifiers) and summed over-by-over runs (win probability).  They can
disagree on two-day and tied matches, so they are kept separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import normalize_team
from stumpline.keys import MATCH_KEY, OVERS_INNINGS_KEY, TEAM_KEY
from stumpline.operators import sqlparts as q
from stumpline.sources.tables import read_table


def team_totals(scores: DataFrame) -> DataFrame:
    """Summed innings totals per team and match (exact repeated rows once, null runs 0)."""
    return (scores.distinct()
            .select(*MATCH_KEY, normalize_team(F.col("batting_team")).alias("team"),
                    F.coalesce(F.col("total_runs"), F.lit(0)).alias("runs"))
            .groupBy(*TEAM_KEY).agg(F.sum("runs").cast("long").alias("total")))


def match_labels(scores: DataFrame) -> DataFrame:
    """Winner per team and match by summed innings totals.

    Only matches with exactly two teams and unequal totals are labelled; ``won`` is 1
    for the higher total.  Two-day sides are merged (``1st MEL`` + ``2nd MEL``).
    """
    w = Window.partitionBy(*MATCH_KEY)
    t = (team_totals(scores)
         .withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("_hi", F.max("total").over(w))
         .withColumn("_lo", F.min("total").over(w)))
    return (t.where((F.col("_n") == 2) & (F.col("_hi") != F.col("_lo")))
            .select(*TEAM_KEY, "total", F.when(F.col("total") == F.col("_hi"), 1).otherwise(0).alias("won")))


MATCH_LABELS_SQL = f"""
WITH t AS (
  SELECT round, grade, matchup, {q.team('batting_team')} AS team, CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS total
  FROM (SELECT DISTINCT * FROM scores) GROUP BY ALL),
m AS (SELECT *, count(*) OVER w AS n, max(total) OVER w AS hi, min(total) OVER w AS lo
      FROM t WINDOW w AS (PARTITION BY round, grade, matchup))
SELECT round, grade, matchup, team, total, CASE WHEN total = hi THEN 1 ELSE 0 END AS won
FROM m WHERE n = 2 AND hi <> lo
"""


def best_innings_labels(scores: DataFrame) -> DataFrame:
    """Innings label: the one innings with the match's highest total wins.

    Ties go to the earlier innings; single-innings and tied matches are kept.
    """
    d = scores.distinct().withColumn("total_runs", F.coalesce(F.col("total_runs"), F.lit(0)))
    w = Window.partitionBy(*MATCH_KEY).orderBy(
        F.desc("total_runs"), F.asc_nulls_last("innings_no"), F.asc_nulls_last("batting_team"),
        F.asc_nulls_last("opposition"), F.asc_nulls_last("total_wickets"))
    return d.select(*MATCH_KEY, "innings_no", "batting_team", "total_runs",
                    F.when(F.row_number().over(w) == 1, 1).otherwise(0).alias("win"))


BEST_INNINGS_LABELS_SQL = """
SELECT round, grade, matchup, innings_no, batting_team, total_runs,
       CASE WHEN row_number() OVER (PARTITION BY round, grade, matchup
            ORDER BY total_runs DESC, innings_no ASC NULLS LAST, batting_team ASC NULLS LAST,
                     opposition ASC NULLS LAST, total_wickets ASC NULLS LAST) = 1 THEN 1 ELSE 0 END AS win
FROM (SELECT round, grade, matchup, opposition, batting_team, coalesce(total_runs, 0) AS total_runs,
             total_wickets, innings_no FROM (SELECT DISTINCT * FROM scores))
"""


def overs_labels(overs: DataFrame) -> DataFrame:
    """Innings label from summed over runs: the batting label with most over runs wins.

    Ties go to the label first in code-point order.
    """
    g = overs.distinct().groupBy(*OVERS_INNINGS_KEY).agg(F.sum("runs").cast("long").alias("over_runs"))
    w = Window.partitionBy(*MATCH_KEY).orderBy(F.desc_nulls_last("over_runs"), F.asc("current_batting"))
    return g.select(*OVERS_INNINGS_KEY, "over_runs",
                    F.when(F.row_number().over(w) == 1, 1).otherwise(0).alias("win"))


OVERS_LABELS_SQL = """
SELECT round, grade, matchup, current_batting, over_runs,
       CASE WHEN row_number() OVER (PARTITION BY round, grade, matchup
            ORDER BY over_runs DESC NULLS LAST, current_batting ASC) = 1 THEN 1 ELSE 0 END AS win
FROM (SELECT round, grade, matchup, current_batting, CAST(sum(runs) AS BIGINT) AS over_runs
      FROM (SELECT DISTINCT * FROM overs) GROUP BY ALL)
"""


def run_match_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_labels(read_table(spark, base_dir, "scores"))


def run_best_innings_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_innings_labels(read_table(spark, base_dir, "scores"))


def run_overs_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return overs_labels(read_table(spark, base_dir, "overs"))


def label_agreement(scores: DataFrame, overs: DataFrame) -> DataFrame:
    """Per match, the winning team under each of the three label rules and whether they agree.

    Winners are club codes: summed totals (null when the match is not labelled), the
    best single innings and the most over runs.  ``agree`` is true only when all three
    name the same team.
    """
    totals = match_labels(scores).where(F.col("won") == 1).select(*MATCH_KEY, F.col("team").alias("by_totals"))
    best = best_innings_labels(scores).where(F.col("win") == 1).select(
        *MATCH_KEY, normalize_team(F.col("batting_team")).alias("by_best_innings"))
    over = overs_labels(overs).where(F.col("win") == 1).select(
        *MATCH_KEY, normalize_team(F.col("current_batting")).alias("by_over_runs"))
    out = best.join(totals, MATCH_KEY, "full").join(over, MATCH_KEY, "full")
    agree = ((F.col("by_totals") == F.col("by_best_innings")) & (F.col("by_best_innings") == F.col("by_over_runs")))
    return out.select(*MATCH_KEY, "by_totals", "by_best_innings", "by_over_runs",
                      F.coalesce(agree, F.lit(False)).alias("agree"))


LABEL_AGREEMENT_SQL = f"""
WITH t AS (SELECT round, grade, matchup, team AS by_totals FROM ({MATCH_LABELS_SQL}) WHERE won = 1),
b AS (SELECT round, grade, matchup, {q.team('batting_team')} AS by_best_innings
      FROM ({BEST_INNINGS_LABELS_SQL}) WHERE win = 1),
o AS (SELECT round, grade, matchup, {q.team('current_batting')} AS by_over_runs FROM ({OVERS_LABELS_SQL}) WHERE win = 1),
k AS (SELECT round, grade, matchup FROM b UNION SELECT round, grade, matchup FROM t
      UNION SELECT round, grade, matchup FROM o)
SELECT k.round, k.grade, k.matchup, t.by_totals, b.by_best_innings, o.by_over_runs,
       coalesce(t.by_totals = b.by_best_innings AND b.by_best_innings = o.by_over_runs, false) AS agree
FROM k
LEFT JOIN t ON k.round = t.round AND k.grade = t.grade AND k.matchup = t.matchup
LEFT JOIN b ON k.round = b.round AND k.grade = b.grade AND k.matchup = b.matchup
LEFT JOIN o ON k.round = o.round AND k.grade = o.grade AND k.matchup = o.matchup
"""


def run_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_agreement(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "overs"))
