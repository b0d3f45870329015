from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stumpline.llm.sharding import assign_shards, run_document_shards, write_shards


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    rows = assign_shards(spark.range(5000).withColumnRenamed("id", "key"), "key", [1.0, 2.0, 1.0]).collect()
    by = Counter(r.shard for r in rows)
    for shard, n in by.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert abs(by[1] / 5000 - 0.5) < 0.04 and abs(by[0] / 5000 - 0.25) < 0.04
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert 0.2 < sum(r.grown_shard == 3 for r in rows) / 5000 < 0.3


def test_the_key_alone_decides(spark):
    few = {r.key: r.shard for r in assign_shards(spark.range(50).toDF("key"), "key", [1.0] * 7).collect()}
    many = {r.key: r.shard for r in assign_shards(spark.range(900).toDF("key"), "key", [1.0] * 7).collect()}
    assert all(many[k] == s for k, s in few.items())


def test_null_keys_repeats_clashing_names_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a", 9), (None, "b", 9), ("x", "c", 9), ("x", "c", 9)],
                               "key string, block string, shard int")
    rows = assign_shards(df, "key", [1.0, 1.0]).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert {r.block for r in rows} == {"a", "b", "c"}
    assert assign_shards(df.limit(0), "key", [1.0, 1.0]).count() == 0


def test_written_shards_hold_all_rows(spark, scratch_dir):
    df = assign_shards(spark.range(300).toDF("key"), "key", [1.0] * 4)
    write_shards(df, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert {tuple(r) for r in back.select("key", "shard", "slot").collect()} == {
        tuple(r) for r in df.select("key", "shard", "slot").collect()}


def test_documents(spark, odd_dir):
    df = run_document_shards(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert df.count() == docs.count()
    assert df.filter("size < 16 or shard not between 0 and 39 or grown_shard not in (shard, 40)").count() == 0
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
    assert df.agg(F.sum("size")).first()[0] == total
