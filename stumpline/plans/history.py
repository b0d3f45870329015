"""Every batter's record season by season, from exported workbooks and the current scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import coalesce_zero, normalize_team, player_name
from stumpline.operators.cleanse import filter_batted
from stumpline.plans.workbook import import_workbook
from stumpline.session import run_folder
from stumpline.sources.tables import read_table

CURRENT_SEASON = 2026


def all_seasons(past: DataFrame, current: DataFrame, season: int) -> DataFrame:
    """Batting rows of past seasons and of ``season``, each once however often it was exported."""
    return past.drop("export_id").distinct().unionByName(
        current.distinct().withColumn("season", F.lit(season)), allowMissingColumns=True)


def career_batting(batting: DataFrame) -> DataFrame:
    """A row per player and season: the season's record, the career's up to then, and the change in average.

    A player is a name within a team, over all grades. Those who did not bat, and rows without a
    team or name, count nowhere. An average is null for a batter never out.
    """
    out = (F.col("how_out").isNull() | ~F.lower("how_out").contains("not out")).cast("int")
    rows = filter_batted(batting).select(normalize_team("batting_team").alias("team"), player_name("batsman_name").alias("player"),
                                         "season", coalesce_zero("runs").alias("runs"), out.alias("out"))
    seasons = rows.where((F.col("team") != "") & (F.col("player") != "")).groupBy("team", "player", "season").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("runs"), F.max("runs").cast("int").alias("top_score"), F.sum("out").alias("outs"))
    career = Window.partitionBy("team", "player").orderBy("season")
    average = lambda runs, outs: F.when(outs > 0, runs / outs)
    return seasons.withColumns({
        "average": average(F.col("runs"), F.col("outs")), "career_runs": F.sum("runs").over(career),
        "career_average": average(F.sum("runs").over(career), F.sum("outs").over(career)),
    }).withColumn("average_change", F.col("average") - F.lag("average").over(career)).select(
        "team", "player", "season", "innings", "runs", "top_score", "average", "average_change", "career_runs", "career_average")


def run_career_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the past seasons, write the batting table of all seasons, and return the careers in it."""
    folder = run_folder(spark, "history")
    past = import_workbook(read_table(spark, base_dir, "sheet_exports"), folder)["batting_data"]
    all_seasons(past, read_table(spark, base_dir, "batting"), CURRENT_SEASON).write.partitionBy("season").parquet(f"{folder}/batting_history")
    return career_batting(spark.read.parquet(f"{folder}/batting_history"))
