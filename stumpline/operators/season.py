"""Season tables from the scorecards: leaderboards, standings and an audit of the feeds."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import coalesce_zero, normalize_team, player_name
from stumpline.keys import MATCH_KEY, TEAM_KEY
from stumpline.operators import sqlparts as q
from stumpline.operators.cleanse import declared_innings, filter_batted
from stumpline.operators.features import INNINGS_TEMPO_SQL, innings_tempo
from stumpline.operators.labels import team_totals
from stumpline.sources.tables import read_table

log = logging.getLogger(__name__)


def _board(rows: DataFrame, board: str, name: str, team: str, stat, runs, per) -> DataFrame:
    """One row per player; ``avg`` is the sum of ``runs`` over the sum of ``per``."""
    players = rows.groupBy("grade", normalize_team(F.col(team)).alias("team"), player_name(F.col(name)).alias("player")).agg(
        F.count(F.lit(1)).alias("innings"), F.sum(stat).cast("long").alias("stat"), F.sum(runs).alias("runs"), F.sum(per).alias("per"))
    # Ranks come from the few distinct figures of a grade, not from a window over its players.
    figures = players.groupBy("grade", "stat").agg(F.count(F.lit(1)).alias("alike"))
    higher = Window.partitionBy("grade").orderBy(F.desc("stat")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = figures.select("grade", "stat", (F.coalesce(F.sum("alike").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return players.join(ranks, ["grade", "stat"]).select(
        F.lit(board).alias("board"), "grade", "rank", "player", "team", "innings", "stat",
        F.when(F.col("per") != 0, F.col("runs") / F.col("per")).alias("avg"))


def season_leaderboards(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Runs with batting average and wickets with bowling average of every player, ranked per grade.

    Equal figures share a rank.  The average is null for a batter never out and a bowler
    without a wicket.
    """
    out = F.col("how_out").isNull() | ~F.lower("how_out").contains("not out")
    batted = filter_batted(batting.distinct())
    runs, wickets = coalesce_zero("runs"), coalesce_zero("wickets")
    return _board(batted, "batting", "batsman_name", "batting_team", runs, runs, out.cast("int")).unionByName(
        _board(bowling.distinct(), "bowling", "bowler_name", "bowling_team", wickets, runs, wickets))


SEASON_LEADERBOARDS_SQL = f"""
WITH p AS (
  SELECT 'batting' AS board, grade, {q.team('batting_team')} AS team, {q.name('batsman_name')} AS player, coalesce(runs, 0) AS stat,
         coalesce(runs, 0) AS runs, CASE WHEN how_out IS NULL OR NOT contains(lower(how_out), 'not out') THEN 1 ELSE 0 END AS per
  FROM (SELECT DISTINCT * FROM batting) WHERE {q.not_dnb('how_out')}
  UNION ALL
  SELECT 'bowling', grade, {q.team('bowling_team')}, {q.name('bowler_name')}, coalesce(wickets, 0), coalesce(runs, 0), coalesce(wickets, 0)
  FROM (SELECT DISTINCT * FROM bowling)),
g AS (SELECT board, grade, player, team, count(*) AS innings, CAST(sum(stat) AS BIGINT) AS stat, sum(runs) AS runs, sum(per) AS per
      FROM p GROUP BY ALL)
SELECT board, grade, CAST(rank() OVER (PARTITION BY board, grade ORDER BY stat DESC) AS INTEGER) AS rank, player, team, innings, stat,
       CASE WHEN per <> 0 THEN runs / per END AS avg
FROM g
"""


def season_standings(scores: DataFrame, overs: DataFrame) -> DataFrame:
    """Played, won, lost, tied and net run rate of every team in its grade.

    Totals are summed per team and match; matches of other than two teams don't count.  The
    net run rate is runs per over faced less runs per over bowled, null without overs.
    """
    match = Window.partitionBy(*MATCH_KEY)
    both = (team_totals(scores).join(innings_tempo(overs).select(*TEAM_KEY, "overs_total_faced"), TEAM_KEY, "left")
            .withColumn("faced", F.coalesce("overs_total_faced", F.lit(0)))
            .withColumns({"teams": F.count(F.lit(1)).over(match), "against": F.sum("total").over(match) - F.col("total"),
                          "bowled": F.sum("faced").over(match) - F.col("faced")}).where("teams = 2"))
    table = both.groupBy("grade", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("total") > F.col("against")).alias("won"),
        F.count_if(F.col("total") < F.col("against")).alias("lost"), F.count_if(F.col("total") == F.col("against")).alias("tied"),
        F.sum("total").alias("runs_for"), F.sum("against").alias("runs_against"),
        F.sum("faced").alias("overs_faced"), F.sum("bowled").alias("overs_bowled"))
    rate = F.when((F.col("overs_faced") != 0) & (F.col("overs_bowled") != 0),
                  F.col("runs_for") / F.col("overs_faced") - F.col("runs_against") / F.col("overs_bowled"))
    order = Window.partitionBy("grade").orderBy(F.desc("won"), F.desc_nulls_last("net_run_rate"), "team")
    return table.withColumn("net_run_rate", rate).select(
        "grade", F.row_number().over(order).alias("position"), "team", "played", "won", "lost", "tied", "runs_for", "runs_against",
        "overs_faced", "overs_bowled", "net_run_rate")


SEASON_STANDINGS_SQL = f"""
WITH t AS (
  SELECT round, grade, matchup, {q.team('batting_team')} AS team, CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS total
  FROM (SELECT DISTINCT * FROM scores) GROUP BY ALL),
tempo AS ({INNINGS_TEMPO_SQL}),
f AS (SELECT t.*, coalesce(tempo.overs_total_faced, 0) AS faced FROM t LEFT JOIN tempo USING (round, grade, matchup, team)),
m AS (SELECT a.grade, a.team, a.total, b.total AS against, a.faced, b.faced AS bowled
      FROM f a JOIN f b ON a.round = b.round AND a.grade = b.grade AND a.matchup = b.matchup AND a.team <> b.team
      WHERE (SELECT count(*) FROM t WHERE t.round = a.round AND t.grade = a.grade AND t.matchup = a.matchup) = 2),
s AS (SELECT grade, team, count(*) AS played, count(*) FILTER (total > against) AS won, count(*) FILTER (total < against) AS lost,
             count(*) FILTER (total = against) AS tied, CAST(sum(total) AS BIGINT) AS runs_for, CAST(sum(against) AS BIGINT) AS runs_against,
             CAST(sum(faced) AS BIGINT) AS overs_faced, CAST(sum(bowled) AS BIGINT) AS overs_bowled FROM m GROUP BY ALL),
r AS (SELECT *, CASE WHEN overs_faced <> 0 AND overs_bowled <> 0
                     THEN runs_for / overs_faced - runs_against / overs_bowled END AS net_run_rate FROM s)
SELECT grade, CAST(row_number() OVER (PARTITION BY grade ORDER BY won DESC, net_run_rate DESC NULLS LAST, team) AS INTEGER) AS position,
       team, played, won, lost, tied, runs_for, runs_against, overs_faced, overs_bowled, net_run_rate FROM r
"""

INNINGS = [*MATCH_KEY, "innings_no"]


def feed_reconciliation(scores: DataFrame, overs: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Runs and wickets of every innings as the four tables have them, with a verdict.

    ``incomplete``: a table lacks the innings.  ``mismatch``: overs and official figures differ,
    or a scorecard has more runs than the official total.  Else ``consistent``.
    """
    def summed(df: DataFrame, **columns) -> DataFrame:
        return df.groupBy(*INNINGS).agg(*[F.sum(coalesce_zero(c)).cast("long").alias(name) for name, c in columns.items()])

    official = declared_innings(scores.distinct()).select(*INNINGS, "batting_team", "wickets")
    parts = [summed(scores.distinct(), official_runs="total_runs"), summed(official, official_wickets="wickets"),
             summed(overs.distinct(), over_runs="runs", over_wickets="wickets"), summed(batting.distinct(), batter_runs="runs"),
             summed(bowling.distinct(), bowler_runs="runs")]
    joined = reduce(lambda a, b: a.join(b, INNINGS, "full"), parts)
    missing = F.greatest(*[F.col(c).isNull() for c in ("official_runs", "over_runs", "batter_runs", "bowler_runs")])
    differs = ((F.col("over_runs") != F.col("official_runs")) | (F.col("over_wickets") != F.col("official_wickets"))
               | (F.greatest("batter_runs", "bowler_runs") > F.col("official_runs")))
    return joined.withColumn("verdict", F.when(missing, "incomplete").when(differs, "mismatch").otherwise("consistent"))


FEED_RECONCILIATION_SQL = f"""
WITH s AS (SELECT round, grade, matchup, innings_no, CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS official_runs,
                  CAST(sum(coalesce(TRY_CAST(replace({q.strip('total_wickets')}, 'd', '') AS INTEGER), 0)) AS BIGINT) AS official_wickets
           FROM (SELECT DISTINCT * FROM scores) GROUP BY ALL),
o AS (SELECT round, grade, matchup, innings_no, CAST(sum(coalesce(runs, 0)) AS BIGINT) AS over_runs,
             CAST(sum(coalesce(wickets, 0)) AS BIGINT) AS over_wickets FROM (SELECT DISTINCT * FROM overs) GROUP BY ALL),
b AS (SELECT round, grade, matchup, innings_no, CAST(sum(coalesce(runs, 0)) AS BIGINT) AS batter_runs
      FROM (SELECT DISTINCT * FROM batting) GROUP BY ALL),
w AS (SELECT round, grade, matchup, innings_no, CAST(sum(coalesce(runs, 0)) AS BIGINT) AS bowler_runs
      FROM (SELECT DISTINCT * FROM bowling) GROUP BY ALL)
SELECT *, CASE WHEN official_runs IS NULL OR over_runs IS NULL OR batter_runs IS NULL OR bowler_runs IS NULL THEN 'incomplete'
               WHEN over_runs <> official_runs OR over_wickets <> official_wickets OR batter_runs > official_runs
                    OR bowler_runs > official_runs THEN 'mismatch' ELSE 'consistent' END AS verdict
FROM s FULL JOIN o USING (round, grade, matchup, innings_no) FULL JOIN b USING (round, grade, matchup, innings_no)
     FULL JOIN w USING (round, grade, matchup, innings_no)
"""


def run_season_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_leaderboards(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "bowling"))


def run_season_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_standings(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "overs"))


def run_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the feeds of all innings and report how many got each verdict."""
    found = feed_reconciliation(*(read_table(spark, base_dir, n) for n in ("scores", "overs", "batting", "bowling"))).checkpoint()
    log.info("innings by verdict: %s", {r.verdict: r["count"] for r in found.groupBy("verdict").count().collect()})
    return found
