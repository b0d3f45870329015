"""Stored pages as DataFrames of raw cells: the ``mapInArrow`` step of every extraction.

Only page metadata and the parsed cells leave the Python worker, and the HTML is parsed where
it is read.  It moves only if a caller joins pages with a list too large to broadcast.  Filter the pages (kind, url) before
calling these functions: filters cannot be pushed through ``mapInArrow``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpline.sources import html_parse

META_DDL = ("fetch_id BIGINT, url STRING, kind STRING, round INT, grade STRING, innings_no INT, "
            "fetched_at TIMESTAMP, complete BOOLEAN")
META_COLUMNS = ["fetch_id", "url", "kind", "round", "grade", "innings_no", "fetched_at", "complete"]

PARSED_DDL = {
    "match": "status STRING, teams ARRAY<STRING>, toggles ARRAY<STRUCT<spans: ARRAY<STRING>, text: STRING>>, "
             "blocks ARRAY<STRUCT<title: STRING, runs: STRING, wickets: STRING, summary: STRING, "
             "first_message: STRING>>",
    "scorecard": "tables ARRAY<ARRAY<ARRAY<STRING>>>",
    "fixtures": "sections ARRAY<STRUCT<header: STRING, cards: ARRAY<STRUCT<href: STRING, home: STRING, "
                "away: STRING>>>>",
    "stats": "rows ARRAY<STRUCT<has_th: BOOLEAN, index: STRING, name: STRING, club: STRING, cells: ARRAY<STRING>>>",
    "ladder": "rows ARRAY<STRUCT<has_th: BOOLEAN, index: STRING, name: STRING, club: STRING, cells: ARRAY<STRING>>>",
}
PARSERS = {
    "match": html_parse.match_page,
    "scorecard": html_parse.scorecard_page,
    "fixtures": html_parse.fixtures_page,
    "stats": html_parse.stats_page,
    "ladder": html_parse.ladder_page,
}

#: Pages whose texts and cells a Python worker holds at once, however many an Arrow batch brings.
PAGES_AT_ONCE = 50


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def small_batches(batches):
    """The same rows in batches of at most ``PAGES_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_pages(pages: DataFrame, parser: str) -> DataFrame:
    """Parse each page's HTML with ``parser`` into typed columns, keeping page metadata.

    ``complete`` tells whether the stored HTML ends with its closing ``</html>`` tag
    (a truncated fetch does not).
    """
    parsed_schema = T.StructType.fromDDL(PARSED_DDL[parser])
    out_schema = T.StructType(T.StructType.fromDDL(META_DDL).fields + parsed_schema.fields)
    parsed_types = {f.name: _arrow_type(f.dataType) for f in parsed_schema.fields}
    parse = PARSERS[parser]

    def run(batches):
        for batch in small_batches(batches):
            results = [parse(h.as_py()) for h in batch.column("html")]
            arrays = [batch.column(c) for c in META_COLUMNS]
            arrays += [pa.array([r[name] for r in results], type=t) for name, t in parsed_types.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=META_COLUMNS + list(parsed_types))

    staged = pages.select(
        F.col("fetch_id").cast("long"), "url", "kind", F.col("round").cast("int"), "grade",
        F.col("innings_no").cast("int"), "fetched_at",
        F.coalesce(F.col("html").rlike(r"</html>\s*$"), F.lit(False)).alias("complete"), "html")
    return staged.mapInArrow(run, out_schema)


def latest_fetch(frame: DataFrame, keys) -> DataFrame:
    """Rows of the latest fetch per ``keys`` (greatest ``fetched_at``, then ``fetch_id``).

    Run on parsed rows, so the window partitions hold one small row per fetch.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("fetched_at"), F.desc("fetch_id"))
    return frame.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
