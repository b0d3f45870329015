"""The runs that each player was worth beyond what is usual at the same stage of an innings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import normalize_team
from stumpline.keys import BALL_INNINGS_KEY
from stumpline.operators import sqlparts as q
from stumpline.operators.named_balls import NAMED_CTE, balls_once
from stumpline.session import run_folder
from stumpline.sources.tables import read_table

STATE = ["over", "down", "two_day"]


def ball_states(named_balls: DataFrame) -> DataFrame:
    """Each ball with the wickets down before it, whether its match is two-day, and the runs from it to the innings' end."""
    innings = Window.partitionBy(*BALL_INNINGS_KEY).orderBy("ball_seq")
    before = innings.rowsBetween(Window.unboundedPreceding, -1)
    return balls_once(named_balls).withColumns({
        "down": F.coalesce(F.sum((F.col("wicket") == 1).cast("int")).over(before), F.lit(0)),
        "two_day": normalize_team("batting_team") != F.col("batting_team"),
        "to_come": F.sum("runs").over(innings.rowsBetween(Window.currentRow, Window.unboundedFollowing))})


def expected_runs(states: DataFrame) -> DataFrame:
    """The mean runs still to come by over, wickets down and kind of match, over all grades."""
    return states.groupBy(*STATE).agg(F.count(F.lit(1)).alias("balls"), F.avg("to_come").alias("expected"))


def player_impact(states: DataFrame, expected: DataFrame) -> DataFrame:
    """Summed worth of the balls that each player faced, and with the opposite sign of those bowled.

    A ball is worth its runs and the change in the runs to expect. The last ball of an innings
    changes nothing, unless its wicket leaves nothing to expect.
    """
    innings = Window.partitionBy(*BALL_INNINGS_KEY).orderBy("ball_seq")
    rest = F.coalesce(F.lead("expected").over(innings), F.when(F.col("wicket") == 1, 0.0).otherwise(F.col("expected")))
    balls = states.join(expected.drop("balls"), STATE).withColumn("worth", F.col("runs") + rest - F.col("expected"))
    roles = F.array(*(F.struct(F.lit(role).alias("role"), F.col(who).alias("player"), (F.col("worth") * sign).alias("worth"))
                      for role, who, sign in (("batting", "striker", 1), ("bowling", "bowler", -1))))
    return (balls.select("grade", F.inline(roles)).groupBy("role", "grade", "player")
            .agg(F.count(F.lit(1)).alias("balls"), F.round(F.sum("worth"), 6).alias("impact")))


PLAYER_IMPACT_SQL = f"""WITH {NAMED_CTE},
s AS (SELECT *, count(*) FILTER (wicket = 1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS down,
             {q.team('batting_team')} <> batting_team AS two_day,
             sum(runs) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
      FROM n WINDOW w AS (PARTITION BY round, grade, matchup, batting_team, innings_no ORDER BY ball_seq)),
e AS (SELECT over, down, two_day, avg(to_come) AS expected FROM s GROUP BY ALL),
v AS (SELECT s.*, runs - expected + coalesce(lead(expected) OVER (PARTITION BY round, grade, matchup, batting_team, innings_no ORDER BY ball_seq),
                                           CASE WHEN wicket = 1 THEN 0 ELSE expected END) AS worth
      FROM s JOIN e USING (over, down, two_day))
SELECT role, grade, player, count(*) AS balls, round(sum(worth), 6) AS impact
FROM (SELECT 'batting' AS role, grade, striker AS player, worth FROM v UNION ALL SELECT 'bowling', grade, bowler, -worth FROM v) GROUP BY ALL
"""


def run_player_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the expected runs by state to a folder of their own and rate all players by them."""
    states = ball_states(read_table(spark, base_dir, "named_balls"))
    path = f"{run_folder(spark, 'impact')}/expected_runs"
    expected_runs(states).write.parquet(path)
    return player_impact(states, spark.read.parquet(path))
