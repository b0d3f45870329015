"""Import of past seasons from workbook tabs that were exported as CSV text.

Each export is one text with a header of its own. Its records are split where they are read, as a
quoted field may hold line breaks, and fall into columns by the header's names. Records with
another number of fields than the header are set aside with their export, and everything else
becomes rows of four typed tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpline.session import run_folder
from stumpline.sources.tables import numeric_text, read_table, schema

#: The table whose columns each tab has, but for the innings number.
TABS = {"overs": "overs", "scores": "scores", "batting_data": "batting", "bowling_data": "bowling"}
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"(?=,|\r?\n|\r?\Z)|([^,\n]*?))(,|\r?\n|\r?\Z)')


def records(content: str) -> Iterator[list[str]]:
    """The records of a CSV text. A quote that closes nowhere before a comma or line end is ordinary text."""
    own: list[str] = []
    for match in _FIELD.finditer(content):
        quoted, plain, end = match.groups()
        if end in ("", "\r") and not own and not plain and quoted is None:
            return
        own.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            yield own
            own = []
            if match.end() == len(content):
                return


def tab_columns(tab: str) -> list[T.StructField]:
    return [f for f in schema(TABS[tab]) if f.name != "innings_no"]


def split_exports(exports: DataFrame, tab: str) -> DataFrame:
    """The records of all exports of ``tab``: their fields as text, or else the ``malformed`` ones as a list.

    Repeated headers are dropped. Absent columns and empty fields are null; unknown columns are ignored.
    """
    names = [f.name for f in tab_columns(tab)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for export, season, content in zip(*(batch.column(c).to_pylist() for c in ("export_id", "season", "content"))):
                found = records(content or "")
                header = next(found, [])
                place = [header.index(n) if n in header else None for n in names]
                rows: list[tuple] = []
                for own in found:
                    if len(own) != len(header):
                        rows.append((*[None] * len(names), own))
                    elif own != header:
                        rows.append((*[None if p is None else own[p] or None for p in place], None))
                    if len(rows) == 20_000:
                        yield as_batch(export, season, rows)
                        rows = []
                if rows:
                    yield as_batch(export, season, rows)

    def as_batch(export: int, season: int, rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(x, pa.string()) for x in list(zip(*rows))[:-1]]
        return pa.RecordBatch.from_arrays(
            [pa.array([export] * len(rows), pa.int64()), pa.array([season] * len(rows), pa.int32()), *columns,
             pa.array([r[-1] for r in rows], pa.list_(pa.string()))], ["export_id", "season", *names, "malformed"])

    fields = ", ".join(f"{n} STRING" for n in names)
    return (exports.filter(F.col("tab") == tab).select("export_id", "season", "content")
            .mapInArrow(run, f"export_id LONG, season INT, {fields}, malformed ARRAY<STRING>"))


def typed(field: T.StructField) -> Column:
    """A text column under its type. Whole numbers may end in ``.0``; other text in a number's place is null."""
    if isinstance(field.dataType, T.StringType):
        return F.col(field.name)
    if isinstance(field.dataType, T.IntegerType):
        whole = F.regexp_extract(field.name, r"^([+-]?[0-9]+)(\.0)?$", 1)
        return whole.try_cast(field.dataType).alias(field.name)
    return numeric_text(field.name, field.dataType).alias(field.name)


def import_workbook(exports: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four typed tables, ``quarantine`` and ``report`` under ``folder``, and return them.

    ``report`` counts the records read, loaded and quarantined of each tab, headers aside.
    """
    spark = exports.sparkSession
    found, malformed, reports = {}, [], []
    for tab in TABS:
        split_exports(exports, tab).write.parquet(f"{folder}/records/{tab}")
        rows = spark.read.parquet(f"{folder}/records/{tab}")
        good = F.col("malformed").isNull()
        rows.filter(good).select("export_id", "season", *map(typed, tab_columns(tab))).write.parquet(f"{folder}/{tab}")
        found[tab] = spark.read.parquet(f"{folder}/{tab}")
        malformed.append(rows.filter(~good).select("export_id", "season", F.lit(tab).alias("tab"), F.col("malformed").alias("fields")))
        reports.append(rows.agg(F.count(F.lit(1)).alias("records"), F.count_if(good).alias("loaded"), F.count_if(~good).alias("quarantined"))
                       .select(F.lit(tab).alias("tab"), "*"))
    for name, parts in (("quarantine", malformed), ("report", reports)):
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        union.write.parquet(f"{folder}/{name}")
        found[name] = spark.read.parquet(f"{folder}/{name}")
    return found


def run_workbook_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import all exported tabs and return the batting rows of past seasons."""
    return import_workbook(read_table(spark, base_dir, "sheet_exports"), run_folder(spark, "workbook"))["batting_data"]
