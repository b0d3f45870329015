"""A scoreboard that follows the ball feed as a stream: score, wickets and run rate of every innings.

The stream keeps the distinct balls of each innings as state, a few hundred at most, and works the
figures out from them. So a ball counts once however often and however late it comes, and no
watermark ever drops one. Every batch writes the innings that it changed under its own number.
The newest row of an innings is its present score; a batch that runs again after a stop replaces
its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.keys import BALL_INNINGS_KEY
from stumpline.operators.cleanse import CONFORM_BALLS_SQL, EXTRAS
from stumpline.session import run_folder
from stumpline.sources.sinks import BATCH_COLUMN, append_batch, has_data
from stumpline.sources.tables import schema, table_path
from stumpline.streaming.incremental import stream_source

BALL = ["ball_seq", "over_num", "runs", "wicket_flag", *EXTRAS]


def _total(value) -> Column:
    """The sum of ``value`` over the balls of an innings; null counts as 0."""
    return F.aggregate("balls", F.lit(0).cast("long"), lambda n, b: n + F.coalesce(value(b), F.lit(0)))


def scoreboard(deliveries: DataFrame) -> DataFrame:
    """The score of each innings by the balls so far; ``deliveries`` may be a stream."""
    innings = (deliveries.groupBy("round", "grade", "matchup", F.col("current_batting").alias("batting_team"), "innings_no")
               .agg(F.collect_set(F.struct(*BALL)).alias("balls")).withColumn("balls", F.array_distinct("balls")))
    runs = _total(lambda b: b["runs"]) + sum(_total(lambda b, c=c: b[c]) for c in EXTRAS)
    legal = F.size(F.filter("balls", lambda b: (F.coalesce(b["wides"], F.lit(0)) == 0) & (F.coalesce(b["noballs"], F.lit(0)) == 0)))
    return innings.select(
        *BALL_INNINGS_KEY, runs.alias("runs"), _total(lambda b: b["wicket_flag"]).alias("wickets"), legal.cast("long").alias("legal_balls"),
        F.array_max(F.transform("balls", lambda b: b["ball_seq"])).alias("last_ball"),
    ).withColumn("run_rate", F.when(F.col("legal_balls") > 0, F.col("runs") * 6 / F.col("legal_balls")).otherwise(0.0))


def follow_scores(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the scoreboard at ``table`` up to date with all balls in ``source``.

    ``checkpoint`` is the stream's own folder. With the same one, a later call takes up where the
    last one ended.
    """
    reader = spark.readStream.schema(schema("deliveries"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (scoreboard(reader.parquet(source)).writeStream.outputMode("update")
             .foreachBatch(lambda rows, n: append_batch(rows, table, f"{n:010d}", partition_by=()))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each innings on the scoreboard."""
    if not has_data(spark, table):
        return scoreboard(spark.createDataFrame([], schema("deliveries")))
    figures = F.struct("runs", "wickets", "legal_balls", "last_ball", "run_rate")
    rows = spark.read.parquet(table).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    return rows.groupBy(*BALL_INNINGS_KEY).agg(F.max_by(figures, BATCH_COLUMN).alias("now")).select(*BALL_INNINGS_KEY, "now.*")


LIVE_SCOREBOARD_SQL = f"""
SELECT round, grade, matchup, batting_team, innings_no, CAST(sum(ball_total) AS BIGINT) AS runs, CAST(sum(wicket_flag) AS BIGINT) AS wickets,
       count(*) FILTER (wides = 0 AND noballs = 0) AS legal_balls, max(ball_seq) AS last_ball,
       coalesce(sum(ball_total) * 6 / nullif(count(*) FILTER (wides = 0 AND noballs = 0), 0), 0) AS run_rate
FROM ({CONFORM_BALLS_SQL}) GROUP BY ALL
"""


def run_live_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all stored balls through the scoreboard and return it."""
    folder = run_folder(spark, "scoreboard")
    table = os.path.join(folder, "scores")
    follow_scores(spark, stream_source(table_path(base_dir, "deliveries")), table, os.path.join(folder, "checkpoint"))
    return current_scores(spark, table)
