"""Exact duplicates by progressive refinement: length, then a hash of the start, then a full hash.

A first scan groups rows by length and prefix hash. The keys that several rows share set bits in
a bitmap of fixed size, which every task gets. A second scan tests each row against the bitmap:
a row whose bit is clear has no equal, and only the others have their full content hashed and
compared. The bitmap may let further rows through (their full hashes then differ) but never
misses a shared key, so the result is exact at any size, and text moves only for such rows.

Null text counts as empty. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import cut, flag_members, free_name, join_group_best, own_columns, read_documents, text_of

#: Characters of the start of a text that the second level hashes.
PREFIX_CHARS = 256


def _start(text: Column) -> Column:
    """Length and prefix hash of a text, as one number."""
    return F.xxhash64(F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))


def mark_candidates(df: DataFrame, text: str, to: str) -> DataFrame:
    """Add the flag ``to``: true where another row may have the same text, false where none has."""
    shared = (df.select(F.octet_length(text_of(text)).alias("length"),
                        F.xxhash64(F.substring(text_of(text), 1, PREFIX_CHARS)).alias("prefix"))
              .groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
              .select(F.xxhash64("length", "prefix").alias("start")))
    return flag_members(df, _start(text_of(text)), shared, to)


def duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest key stays. Rows that repeat a key and its text are
    all marked as kept; ``drop_duplicates`` leaves one of them. An empty table gives no rows.
    """
    rows = cut(mark_candidates(df.select(F.col(key), F.col(text)), text, "candidate")
               .select(F.col(key), F.sha2(text_of(text), 256).alias("text_sha256"), "candidate"))
    shared = rows.filter("candidate")
    found = join_group_best(shared, "text_sha256", key, "keep_id", best=F.max, size="group_size")
    alone = rows.filter("not candidate").withColumns({"keep_id": F.col(key), "group_size": F.lit(1).cast("long")})
    return (alone.unionByName(found)
            .select(F.col(key), "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row left of each text: the one with the largest key, any one on ties.

    Rows without an equal pass in the scan. The others are reduced by a grouped maximum, which
    starts before the shuffle, so a text with very many copies is no burden.
    """
    flag, digest = free_name(df, "candidate"), free_name(df, "digest")
    marked = mark_candidates(df, text, flag)
    row = F.struct(*own_columns(df)).alias("row")
    best = (marked.filter(F.col(flag)).groupBy(F.sha2(text_of(text), 256).alias(digest))
            .agg(F.max_by(row, F.struct(F.col(key))).alias("row")).select("row.*"))
    return marked.filter(~F.col(flag)).select(*own_columns(df)).unionByName(best)


def run_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by identical text and name the one of each group that stays."""
    return duplicate_groups(read_documents(spark, folder))
