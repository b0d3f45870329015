"""Typed schemas of the stored tables and the readers that apply them.

Every table is read under an explicit schema: nothing is inferred, and columns are
matched by name, so the readers work for Parquet tables and for headered CSV exports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_DDL = {
    "scores": "round INT, grade STRING, matchup STRING, opposition STRING, batting_team STRING, "
              "total_runs INT, total_wickets STRING, innings_no INT",
    "overs": "round INT, grade STRING, matchup STRING, opposition STRING, current_batting STRING, "
             "over_num INT, bowler_for_row STRING, runs INT, wickets INT, innings_no INT",
    "batting": "round INT, grade STRING, matchup STRING, opposition STRING, batting_team STRING, "
               "batsman_name STRING, runs INT, balls INT, fours INT, sixes INT, how_out STRING, "
               "innings_no INT",
    "bowling": "round INT, grade STRING, matchup STRING, opposition STRING, bowling_team STRING, "
               "bowler_name STRING, overs DOUBLE, maidens INT, runs INT, wickets INT, wides DOUBLE, "
               "no_balls DOUBLE, innings_no INT",
    "deliveries": "round INT, grade STRING, matchup STRING, current_batting STRING, innings_no INT, "
                  "ball_seq BIGINT, over_num INT, runs INT, wicket_flag INT, wides INT, noballs INT, "
                  "byes INT, legbyes INT",
    "named_balls": "round INT, grade STRING, matchup STRING, batting_team STRING, innings_no INT, ball_seq BIGINT, "
                   "over INT, runs INT, wicket INT, how_out STRING, striker STRING, non_striker STRING, bowler STRING",
    "batting_champions": "rank INT, player STRING, club STRING, grade STRING, runs INT, avg DOUBLE",
    "bowling_champions": "rank INT, player STRING, club STRING, grade STRING, wkts INT, avg DOUBLE",
    "ladder": "position INT, team STRING, grade STRING, played INT, points DOUBLE, nrr DOUBLE, "
              "wins INT, losses INT, draws INT",
    "crawl_pages": "fetch_id BIGINT, url STRING, kind STRING, round INT, grade STRING, "
                   "innings_no INT, html STRING, fetched_at TIMESTAMP",
    "ledger": "feed STRING, url STRING, status STRING, recorded_at TIMESTAMP",
    "sheet_exports": "export_id BIGINT, season INT, tab STRING, exported_at TIMESTAMP, content STRING",
    "feature_registry": "feature STRING, feature_group STRING, description STRING, "
                        "rationale STRING, iteration INT",
}

SCORECARD_TABLES = ("overs", "scores", "batting", "bowling")


def schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMA_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` under its fixed schema."""
    return spark.read.schema(schema(name)).parquet(table_path(base_dir, name))


def table_version(spark: SparkSession, base_dir: str, name: str) -> int:
    """A hash of the stored table's files with their sizes and times; it changes when the table does."""
    files = spark.read.parquet(table_path(base_dir, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0


def numeric_text(col: str, dtype: T.DataType):
    """Blank or non-numeric text becomes null; valid numbers are cast to ``dtype``."""
    text = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    if isinstance(dtype, T.IntegralType):
        ok = text.rlike(r"^[+-]?\d+$")
    else:
        ok = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, text.try_cast(dtype))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export of ``name``; invalid numeric text becomes null, never an error.

    Columns are matched by the header's names, and absent ones are null.  Fields are read
    as text and then typed with guarded casts, so one bad value does not fail the scan or
    null the whole row.  Text keeps its outer spaces and line breaks.
    """
    target = schema(name)
    found = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    raw = found.select([F.col(f.name) if f.name in found.columns else F.lit(None).cast("string").alias(f.name) for f in target])
    cols = []
    for field in target:
        if isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(F.col(field.name).try_cast(field.dataType))
        else:
            cols.append(numeric_text(field.name, field.dataType))
    return raw.select([c.alias(f.name) for c, f in zip(cols, target)])


def scan_scorecard_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load the four scorecard tables with their fixed schemas.

    ``fmt`` is ``parquet`` (stored tables) or ``csv`` (a folder of headered CSV exports
    named ``<table>.csv``).
    """
    if fmt == "csv":
        return {n: read_csv_table(spark, os.path.join(base_dir, f"{n}.csv"), n) for n in SCORECARD_TABLES}
    return {n: read_table(spark, base_dir, n) for n in SCORECARD_TABLES}
