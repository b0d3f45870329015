"""Whole-table cleansing steps for the scorecard and ball tables.

Each function takes a DataFrame and returns one; ``run_*`` variants read the stored
tables from a folder.  Repeated rows are kept unless a step says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpline.functions import (coalesce_zero, dismissal_coarse, dismissal_fine, grade_code,
                                 grade_num, normalize_team, over_phase, overs_to_balls, strip_ws)
from stumpline.operators import sqlparts as q
from stumpline.keys import MATCH_KEY
from stumpline.sources.tables import numeric_text, read_table, schema

BOWLING_TEXT = ["round", "grade", "matchup", "opposition", "bowling_team", "bowler_name"]


def coerce_numeric(bowling: DataFrame) -> DataFrame:
    """Every numeric field of the bowling table as a number, missing values as 0.

    Text columns are accepted: a blank or text that is no number counts as missing.
    """
    kinds = {"overs": "double", "maidens": "int", "runs": "int", "wickets": "int", "wides": "double", "no_balls": "double"}
    types = schema("bowling")

    def number(name: str):
        is_text = isinstance(bowling.schema[name].dataType, T.StringType)
        return coalesce_zero(numeric_text(name, types[name].dataType) if is_text else name, kinds[name]).alias(name)

    return bowling.select(*BOWLING_TEXT, *map(number, kinds), "innings_no")


COERCE_NUMERIC_SQL = """
SELECT round, grade, matchup, opposition, bowling_team, bowler_name,
       CAST(coalesce(overs, 0) AS DOUBLE) AS overs, CAST(coalesce(maidens, 0) AS INTEGER) AS maidens,
       CAST(coalesce(runs, 0) AS INTEGER) AS runs, CAST(coalesce(wickets, 0) AS INTEGER) AS wickets,
       CAST(coalesce(wides, 0) AS DOUBLE) AS wides, CAST(coalesce(no_balls, 0) AS DOUBLE) AS no_balls,
       innings_no
FROM bowling
"""


def repair_bowling_columns(bowling: DataFrame, layout: str = "shifted") -> DataFrame:
    """Give the bowling columns their true meanings under a stored ``layout``.

    ``documented``: the columns mean what their names say.  ``shifted``: ``runs`` holds
    wickets, ``wickets`` holds runs conceded, ``wides`` holds the economy and
    ``no_balls`` holds wides; that layout carries no no-ball count, so it is 0.
    """
    keys = ["round", "grade", "matchup", "bowling_team", "bowler_name", "overs", "maidens"]
    if layout == "shifted":
        return bowling.select(
            *keys,
            F.col("runs").cast("int").alias("wickets_taken"),
            F.col("wickets").cast("int").alias("runs_conceded"),
            F.col("wides").cast("double").alias("economy_rate"),
            F.col("no_balls").cast("double").alias("wides_count"),
            F.lit(0.0).alias("no_balls_count"),
        )
    if layout == "documented":
        return bowling.select(
            *keys,
            F.col("wickets").cast("int").alias("wickets_taken"),
            F.col("runs").cast("int").alias("runs_conceded"),
            F.lit(None).cast("double").alias("economy_rate"),
            F.col("wides").cast("double").alias("wides_count"),
            F.col("no_balls").cast("double").alias("no_balls_count"),
        )
    raise ValueError(f"unknown bowling layout {layout!r}")


REPAIR_BOWLING_COLUMNS_SQL = """
SELECT round, grade, matchup, bowling_team, bowler_name, overs, maidens,
       runs AS wickets_taken, wickets AS runs_conceded, wides AS economy_rate,
       no_balls AS wides_count, CAST(0 AS DOUBLE) AS no_balls_count
FROM bowling
"""


def _wickets_text_parts(total_wickets):
    t = strip_ws(total_wickets)
    digits = F.regexp_replace(t, "d", "")
    is_int = digits.rlike(r"^[+-]?\d+$")
    wickets = F.when(is_int, digits.try_cast("int")).otherwise(F.lit(0))
    declared = is_int & t.endswith("d")
    return F.coalesce(wickets, F.lit(0)).cast("int"), F.coalesce(declared, F.lit(False))


def declared_innings(scores: DataFrame) -> DataFrame:
    """Split each innings' wickets text into a declared flag and an integer count.

    ``9d`` is (9, declared), ``10`` is (10, not declared); null, blank or non-integer
    text is (0, not declared).
    """
    wickets, declared = _wickets_text_parts(F.col("total_wickets"))
    return scores.select("round", "grade", "matchup", "batting_team", "innings_no", "total_wickets",
                         wickets.alias("wickets"), declared.alias("declared"))


_WK = q.strip("total_wickets")
_WK_DIGITS = f"replace({_WK}, 'd', '')"
_WK_INT = f"regexp_matches({_WK_DIGITS}, '^[+-]?\\d+$')"
DECLARED_INNINGS_SQL = f"""
SELECT round, grade, matchup, batting_team, innings_no, total_wickets,
       CAST(coalesce(CASE WHEN {_WK_INT} THEN TRY_CAST({_WK_DIGITS} AS INTEGER) ELSE 0 END, 0) AS INTEGER) AS wickets,
       coalesce({_WK_INT} AND ends_with({_WK}, 'd'), false) AS declared
FROM scores
"""


def filter_batted(batting: DataFrame) -> DataFrame:
    """Rows of players who batted: did-not-bat rows go, unknown (null) dismissals stay."""
    dnb = F.lower(strip_ws(F.col("how_out"))) == "did not bat"
    return batting.where(~F.coalesce(dnb, F.lit(False)))


FILTER_BATTED_SQL = f"""
SELECT round, grade, matchup, batting_team, batsman_name, runs, balls, how_out, innings_no
FROM batting WHERE {q.not_dnb('how_out')}
"""


def filter_batted_view(batting: DataFrame) -> DataFrame:
    return filter_batted(batting).select("round", "grade", "matchup", "batting_team", "batsman_name",
                                         "runs", "balls", "how_out", "innings_no")


def dismissals(batting: DataFrame, kind: str = "fine") -> DataFrame:
    """Each batting row with its dismissal class (``fine`` or ``coarse`` rule set)."""
    rule = dismissal_fine if kind == "fine" else dismissal_coarse
    return batting.select("batting_team", "batsman_name", "how_out", rule(F.col("how_out")).alias("dismissal"))


DISMISSAL_FINE_SQL = f"SELECT batting_team, batsman_name, how_out, {q.fine('how_out')} AS dismissal FROM batting"
DISMISSAL_COARSE_SQL = f"SELECT batting_team, batsman_name, how_out, {q.coarse('how_out')} AS dismissal FROM batting"


def normalize_teams(scores: DataFrame) -> DataFrame:
    """Each distinct raw batting label with its club code."""
    return (scores.select("batting_team").distinct()
            .select("batting_team", normalize_team(F.col("batting_team")).alias("team")))


NORMALIZE_TEAMS_SQL = f"SELECT batting_team, {q.team('batting_team')} AS team FROM (SELECT DISTINCT batting_team FROM scores)"


def grade_codes(scores: DataFrame, policy: str = "predictor") -> DataFrame:
    """Grade code and number of every distinct match."""
    code = grade_code(F.col("grade"))
    return (scores.select("round", "grade", "matchup").distinct()
            .select("round", "grade", "matchup", code.alias("grade_code"),
                    grade_num(code, policy).alias("grade_num")))


GRADE_CODES_SQL = f"""
SELECT round, grade, matchup, {q.grade_code('grade')} AS grade_code,
       {q.grade_num(q.grade_code('grade'))} AS grade_num
FROM (SELECT DISTINCT round, grade, matchup FROM scores)
"""


def overs_balls(bowling: DataFrame) -> DataFrame:
    """Each bowling spell's overs figure converted to legal balls."""
    return bowling.select("bowler_name", "overs", overs_to_balls(F.col("overs")).alias("balls"))


OVERS_TO_BALLS_SQL = f"SELECT bowler_name, overs, {q.balls('overs')} AS balls FROM bowling"


def over_phases(overs: DataFrame) -> DataFrame:
    """Phase of play of each over row."""
    return overs.select("matchup", "current_batting", "over_num", over_phase(F.col("over_num")).alias("phase"))


OVER_PHASE_SQL = f"SELECT matchup, current_batting, over_num, {q.phase('over_num')} AS phase FROM overs"


# Names that ball feeds use for the same column.
BALL_ALIASES = {"current_batting": "batting_team", "over_num": "over", "wicket_flag": "wicket"}
EXTRAS = ["wides", "noballs", "byes", "legbyes"]


#: Balls of whole innings that a task takes on average.
BALLS_PER_TASK = 500_000


def conform_balls(deliveries: DataFrame) -> DataFrame:
    """The ball feed under one schema: one row per distinct delivery, extras defaulted.

    Columns may have their other names, and the extras may be absent.  Missing extras are 0,
    a missing over number is -1 and a missing wicket flag 0; ``ball_total`` is runs off the
    bat plus all extras.  The result lies partitioned by innings.
    """
    feed = deliveries.withColumnsRenamed({other: own for own, other in BALL_ALIASES.items() if own not in deliveries.columns})
    # The number of tasks follows the balls: their bytes say little, as balls compress well.
    tasks = max(feed.sparkSession.sparkContext.defaultParallelism, math.ceil(feed.count() / BALLS_PER_TASK))
    d = feed.repartition(tasks, *MATCH_KEY, "current_batting", "innings_no").distinct()
    extras = {c: coalesce_zero(c if c in d.columns else F.lit(0), "int") for c in EXTRAS}
    return d.select(
        "round", "grade", "matchup", F.col("current_batting").alias("batting_team"), "innings_no",
        "ball_seq",
        F.coalesce(F.col("over_num"), F.lit(-1)).cast("int").alias("over_num"),
        "runs",
        coalesce_zero("wicket_flag", "int").alias("wicket_flag"),
        *[v.alias(k) for k, v in extras.items()],
        (F.col("runs") + extras["wides"] + extras["noballs"] + extras["byes"] + extras["legbyes"])
        .cast("int").alias("ball_total"),
    )


CONFORM_BALLS_SQL = """
SELECT round, grade, matchup, current_batting AS batting_team, innings_no, ball_seq,
       CAST(coalesce(over_num, -1) AS INTEGER) AS over_num, runs,
       CAST(coalesce(wicket_flag, 0) AS INTEGER) AS wicket_flag,
       CAST(coalesce(wides, 0) AS INTEGER) AS wides, CAST(coalesce(noballs, 0) AS INTEGER) AS noballs,
       CAST(coalesce(byes, 0) AS INTEGER) AS byes, CAST(coalesce(legbyes, 0) AS INTEGER) AS legbyes,
       CAST(runs + coalesce(wides, 0) + coalesce(noballs, 0) + coalesce(byes, 0) + coalesce(legbyes, 0) AS INTEGER) AS ball_total
FROM (SELECT DISTINCT * FROM deliveries)
"""


def spell_table(bowling: DataFrame) -> DataFrame:
    """Spells of at least one over with economy, log overs and squared overs.

    Economy is runs per over with a 0.1 guard; log and square use the notation value.
    """
    d = coerce_numeric(bowling.distinct())
    balls = overs_to_balls(F.col("overs"))
    return (d.withColumn("balls", balls)
            .where((F.col("balls") > 0) & (F.col("overs") >= 1))
            .select(strip_ws(F.col("bowler_name")).alias("bowler_name"), "grade", "overs", "balls", "runs",
                    (F.col("runs") / (F.col("balls") / 6.0 + 0.1)).alias("economy"),
                    F.log(F.col("overs")).alias("log_overs"),
                    (F.col("overs") * F.col("overs")).alias("overs_sq")))


SPELL_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bowling),
c AS (SELECT bowler_name, grade, CAST(coalesce(overs, 0) AS DOUBLE) AS overs,
             CAST(coalesce(runs, 0) AS INTEGER) AS runs FROM d),
b AS (SELECT *, {q.balls('overs')} AS balls FROM c)
SELECT {q.strip('bowler_name')} AS bowler_name, grade, overs, balls, runs,
       runs / (balls / 6.0 + 0.1) AS economy, ln(overs) AS log_overs, overs * overs AS overs_sq
FROM b WHERE balls > 0 AND overs >= 1
"""


def run_coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return coerce_numeric(read_table(spark, base_dir, "bowling"))


def run_repair_bowling_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_bowling_columns(read_table(spark, base_dir, "bowling"), layout="shifted")


def run_declared_innings(spark: SparkSession, base_dir: str) -> DataFrame:
    return declared_innings(read_table(spark, base_dir, "scores"))


def run_filter_batted(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_batted_view(read_table(spark, base_dir, "batting"))


def run_dismissal_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissals(read_table(spark, base_dir, "batting"), "fine")


def run_dismissal_coarse(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissals(read_table(spark, base_dir, "batting"), "coarse")


def run_normalize_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_teams(read_table(spark, base_dir, "scores"))


def run_grade_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_codes(read_table(spark, base_dir, "scores"))


def run_overs_to_balls(spark: SparkSession, base_dir: str) -> DataFrame:
    return overs_balls(read_table(spark, base_dir, "bowling"))


def run_over_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    return over_phases(read_table(spark, base_dir, "overs"))


def run_conform_balls(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_balls(read_table(spark, base_dir, "deliveries"))


def run_spell_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spell_table(read_table(spark, base_dir, "bowling"))
