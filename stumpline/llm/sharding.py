"""Weighted rendezvous hashing of records over shards.

Every shard draws a score for a record from a hash of the record's key and the shard's number,
and the highest score wins. The key and the weights alone decide, so records keep their shard
when the table grows, and a further shard takes records only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import number_within, read_documents, text_of

#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of the record with this key.

    A shard gets records in proportion to its weight; a weight of 0 gets none. Null keys count
    as one key, and so do equal keys.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])
    name = F.coalesce(F.col(key).cast("string"), F.lit("\0"))

    def score(shard: Column) -> Column:
        # The upper 53 bits of the hash, as a number between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(name, shard["shard"]), 11) + 0.5) / float(2**53)
        return F.struct((-shard["weight"] / F.ln(uniform)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``df`` with ``shard``, ``slot`` (gapless from 0 in the shard) and ``grown_shard``.

    ``grown_shard`` is the shard under one more shard of mean weight. The columns replace input
    columns of the same names. An empty table gives no rows; repeated rows get a slot each.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = df.withColumns({"shard": shard_of(key, weights), "grown_shard": shard_of(key, grown)})
    return number_within(placed, "shard", [key], "slot", rows=df.count())


def write_shards(df: DataFrame, path: str, tasks_per_shard: int = 8) -> None:
    """Write the rows of ``assign_shards`` under ``path``, one folder per shard.

    Each shard is written by up to ``tasks_per_shard`` tasks, in slot order within a file.
    """
    shards = df.sparkSession.sparkContext.defaultParallelism * tasks_per_shard
    (df.repartition(shards, "shard", F.pmod("slot", F.lit(tasks_per_shard)))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def run_document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` equal shards, with its size and a text checksum."""
    docs = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text_of()) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text_of()).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
