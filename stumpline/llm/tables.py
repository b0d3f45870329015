"""Helpers shared by the document operators: readers, gapless numbering, joins that spread hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpline.session import checkpoint_dir


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later reads don't compute it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names have."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def numbered(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """``df`` with its columns named by number, as Arrow functions don't take all names, and that of ``column``."""
    names = [f"column_{i}" for i in range(len(df.columns))]
    return df.toDF(*names), names[df.columns.index(column)]


def with_row(df: DataFrame, added: str) -> T.StructType:
    """A schema of the column ``row`` of ``df`` and the ``added`` ones, whatever names the row has."""
    return T.StructType([df.schema["row"], *T.DataType.fromDDL(added).fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_within(df: DataFrame, group: str, order: list[str], to: str, rows: int,
                  rows_per_block: int = 20_000) -> DataFrame:
    """Add ``to``: a gapless number from 0 for the rows of each ``group`` value (not null).

    Rows fall into blocks by a hash of the ``order`` columns. A window numbers each block of a
    group, and the sizes of the earlier blocks are added, so no task holds a whole group.
    ``rows`` is the row count, from which the number of blocks follows.
    """
    block, size = free_name(df, "block"), free_name(df, "before")
    blocks = max(1, math.ceil(rows / rows_per_block))
    df = df.withColumn(block, F.pmod(F.xxhash64(*order, F.lit("block")), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, block).agg(F.count(F.lit(1)).alias(size))
               .withColumn(size, F.coalesce(F.sum(size).over(earlier), F.lit(0))))
    own = F.row_number().over(Window.partitionBy(group, block).orderBy(*order)) - 1
    return (df.withColumn(to, own.cast("long")).join(offsets, [group, block])
            .withColumn(to, F.col(to) + F.col(size)).drop(block, size))


def join_group_best(df: DataFrame, key: str, value: str, to: str, best=F.min, size: str = "group_rows",
                    least_rows: int = 1, salts: int = 32) -> DataFrame:
    """Add the best ``value`` of each ``key`` as ``to`` and the key's row count as ``size``.

    Keys with fewer than ``least_rows`` rows go. Rows of a key are dealt to tasks by a salt from
    their value, and the key's result is joined to the salts that it has, so no task gets a whole
    hot key.
    """
    salt = free_name(df, "salt")
    salted = df.withColumn(salt, F.pmod(F.xxhash64(value, F.lit(salt)), F.lit(salts)))
    total = (salted.groupBy(key, salt).agg(best(value).alias(to), F.count(F.lit(1)).alias(size))
             .groupBy(key).agg(best(to).alias(to), F.sum(size).alias(size), F.collect_list(salt).alias(salt))
             .filter(F.col(size) >= least_rows).withColumn(salt, F.explode(salt)))
    return salted.join(total, [key, salt]).drop(salt)


def flag_members(df: DataFrame, key: Column, members: DataFrame, to: str, bits: int = 2**25) -> DataFrame:
    """Add the flag ``to``: true if the long ``key`` is in the one column of ``members``.

    Tasks test the key against a bitmap of ``bits``, which has that size however many members
    there are, so rows stay where they are. Other keys may be flagged too, members never are not.
    """
    slot = F.pmod(F.xxhash64(members.columns[0]), F.lit(bits))
    part, bitmap, place = (free_name(df, n) for n in ("bitmap_part", "bitmap", "bitmap_slot"))
    parts = (members.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias(part))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias(bitmap)))
    marked = (df.withColumn(place, F.pmod(F.xxhash64(key), F.lit(bits)))
              .withColumn(part, F.expr(f"bitmap_bucket_number({place})")).join(F.broadcast(parts), part, "left"))
    byte = F.expr(f"substring({bitmap}, int(bitmap_bit_position({place}) div 8) + 1, 1)")
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.expr(f"int(bitmap_bit_position({place}) % 8)")) == 1
    return marked.withColumn(to, F.coalesce(is_set, F.lit(False))).drop(part, bitmap, place)


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes of the edges a, b but roots.

    Large-star and small-star steps alternate until the edges form stars around the roots. The
    edges stay distributed, and their number never grows.
    """
    edges = cut(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state or not found[0]:
            return edges
        state = found
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = (join_group_best(both, "node", "root", "least").filter("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        small = join_group_best(large, "node", "root", "least")
        edges = cut(small.select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                                 F.col("least").alias("root")).distinct())


def text_of(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))
