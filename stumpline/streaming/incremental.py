"""Streaming ingest: stored pages arrive as a file stream, and each completed match is loaded
into the overs, scores, batting and bowling tables.

The stream keeps the parsed fetches of every match as state. A batch gets the matches that its
pages belong to, with all their fetches so far, and reads no earlier page again. It loads those
that are complete: a match waits until every innings tab that it lists has arrived. When a later
fetch corrects a loaded match, the match is loaded anew, and its newest load counts.

Rows are written under their batch, and the ledger names the batch of every load after its data.
So a batch that runs again after a stop replaces its own rows, and half a load is never read.
"""

from __future__ import annotations

import hashlib
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.plans.ingest import _ledger_rows, done_urls, overs_feed, scorecard_feed
from stumpline.session import run_folder
from stumpline.sources.pages import latest_fetch, parse_pages
from stumpline.sources.sinks import BATCH_COLUMN, SOURCE_COLUMN, append_batch, has_data, read_appended
from stumpline.sources.tables import read_table, schema, table_path

#: The feed that fills each table.
FEEDS = {"overs": "overs", "scores": "overs", "batting": "scorecard", "bowling": "scorecard"}
LOADS = "feed STRING, url STRING, batch_id STRING, fetches LONG, recorded_at TIMESTAMP"


def stream_source(path: str) -> str:
    """A file-stream path for a stored table: a folder as is, a single file as an exact glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def match_fetches(pages: DataFrame) -> DataFrame:
    """Each match with its distinct fetches, match pages and scorecards, parsed; ``pages`` may be a stream."""
    parsed = [parse_pages(pages.where(F.col("kind") == kind), kind) for kind in ("match", "scorecard")]
    both = parsed[0].unionByName(parsed[1], allowMissingColumns=True)
    return (both.groupBy(F.regexp_replace("url", "/scorecard$", "").alias("match_url"))
            .agg(F.collect_set(F.struct(*both.columns)).alias("fetches")))


def loads(spark: SparkSession, root: str) -> DataFrame:
    """The completed loads that the ledger under ``root`` names, with the number of fetches each one saw."""
    path = os.path.join(root, "ledger")
    if not has_data(spark, path):
        return spark.createDataFrame([], LOADS)
    rows = spark.read.schema(f"{LOADS}, status STRING").parquet(path)
    return rows.where(F.col("status") == "ok").drop("status")


def loaded_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of table ``name`` under ``root``, each match's from its newest load."""
    path = os.path.join(root, name)
    if not has_data(spark, path):
        return spark.createDataFrame([], schema(name))
    newest = (loads(spark, root).where(F.col("feed") == FEEDS[name]).groupBy("url")
              .agg(F.max_by(BATCH_COLUMN, F.struct("fetches", "recorded_at")).alias(BATCH_COLUMN)))
    rows = read_appended(spark, path, name, others=(BATCH_COLUMN, SOURCE_COLUMN))
    return (rows.withColumn("url", F.regexp_replace(SOURCE_COLUMN, "/scorecard$", ""))
            .join(newest, ["url", BATCH_COLUMN], "left_semi").select([f.name for f in schema(name).fields]))


def process_batch(matches: DataFrame, batch_id: int, *, done: DataFrame, earlier: DataFrame, root: str, token: str) -> None:
    """Load the completed ones of ``matches``, which come with all their fetches.

    ``done`` holds ledger rows of matches that are never loaded here, ``earlier`` the loads of
    earlier runs: a match is loaded again only with more fetches than those saw. Batches are
    keyed by ``token``, one per checkpoint, and number.
    """
    bid = f"{token}-{batch_id:010d}"
    # The batch is computed once, as each pass over it would go through the stream's state.
    fetched = matches.select("match_url", F.explode("fetches").alias("fetch")).select("match_url", "fetch.*").checkpoint()
    pages = fetched.where(F.col("kind") == "match").drop("match_url", "tables")
    cards = fetched.where(F.col("kind") == "scorecard").drop("status", "teams", "toggles", "blocks")

    # A match waits until every innings tab that its toggles list has arrived.
    listed = latest_fetch(pages, ["url"]).select("url", F.size("toggles").alias("listed"))

    def pending(feed: str, tabs: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The matches to load, and those still waiting for a tab; both with their number of fetches."""
        known = earlier.where((F.col("feed") == feed) & (F.col(BATCH_COLUMN) != bid)).groupBy("url").agg(F.max("fetches").alias("known"))
        arrived = tabs.groupBy(F.col("match_url").alias("url")).agg(F.count_distinct("innings_no").alias("arrived"))
        counts = seen.groupBy(F.col("match_url").alias("url")).agg(F.count_distinct("fetch_id").alias("fetches"))
        found = (arrived.join(counts, "url").join(done_urls(done, feed), "url", "left_anti").join(known, "url", "left")
                 .where(F.col("known").isNull() | (F.col("fetches") > F.col("known"))).join(listed, "url", "left").checkpoint())
        waits = F.coalesce(F.col("arrived") < F.col("listed"), F.lit(False))
        return found.where(~waits).select("url", "fetches"), found.where(waits).select("url", "fetches")

    ready_o, waiting_o = pending("overs", fetched.where(F.col("kind") == "match"), fetched.where(F.col("kind") == "match"))
    ready_c, waiting_c = pending("scorecard", cards, fetched)
    report_o, overs, scores, _ = overs_feed(pages, ready_o.select("url"))
    report_c, batting, bowling, _ = scorecard_feed(pages, cards, ready_c.select("url"))
    for name, rows in (("overs", overs), ("scores", scores), ("batting", batting), ("bowling", bowling)):
        append_batch(rows.withColumnRenamed("url", SOURCE_COLUMN), os.path.join(root, name), bid)

    def entries(feed: str, report: DataFrame, ready: DataFrame, waiting: DataFrame) -> DataFrame:
        status = report.select("url", "status").unionByName(waiting.select("url", F.lit("incomplete").alias("status")))
        return _ledger_rows(status, feed).join(ready.unionByName(waiting), "url")

    append_batch(entries("overs", report_o, ready_o, waiting_o).unionByName(entries("scorecard", report_c, ready_c, waiting_c)),
                 os.path.join(root, "ledger"), bid, partition_by=())


def incremental_ingest(spark: SparkSession, source: str, start_ledger: DataFrame, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the page stream to the end of its current input and return the innings scores under ``root``.

    ``source`` is the folder (or exact glob) of stored pages. Matches that ``start_ledger``
    marks done are left alone. ``root`` is the folder of the output tables and ``checkpoint``
    the stream's own; with the same one, a later call takes up where the last one ended.
    """
    reader = spark.readStream.schema(schema("crawl_pages"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    load = partial(process_batch, done=start_ledger.select("feed", "url", "status"), earlier=loads(spark, root).checkpoint(), root=root,
                   token=hashlib.sha1(checkpoint.encode()).hexdigest()[:12])
    query = (match_fetches(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return loaded_rows(spark, root, "scores")


def run_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream")
    return incremental_ingest(spark, stream_source(table_path(base_dir, "crawl_pages")), read_table(spark, base_dir, "ledger"),
                              os.path.join(folder, "tables"), os.path.join(folder, "checkpoint"))
