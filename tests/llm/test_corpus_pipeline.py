"""The documents in these tests are made up, with copies and noise on purpose."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(6)
    draw = lambda stem, n: " ".join(f"{stem}{''.join(rng.choice('abcdefgh') for _ in range(5))}" for _ in range(n))
    item = draw("q", 30)
    docs = [(i, draw("th" if i % 2 else "sch", 120), "en" if i % 2 else "de", f"s{i}", 0) for i in range(60)]
    docs += [(100, docs[3][1], "en", "copy", 0), (101, docs[5][1] + " more", None, "near", 0),
             (102, draw("th", 40) + " " + item + " " + draw("th", 40), "en", "leak", 0),
             (103, None, "en", "none", 0), (104, "123 456 !", "en", "digits", 0), (105, "", "de", "empty", 0)]
    folder = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, planted, scratch_dir):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], ({103, 104, 105}, {3}, {101}, {102})):
        found = stage(spark, docs, planted)
        assert found.columns == docs.columns
        found.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        ids -= gone
        assert {r.doc_id for r in docs.collect()} == ids, name


def test_documents_with_letters_stay_where_no_language_is_named(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.keep_identified(spark, docs, planted)
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} == {*range(60), 100, 101, 102}


def test_run_packs_the_kept_documents(spark, planted):
    rows = corpus_pipeline.run(spark, planted).collect()
    assert {r.doc_id for r in rows} == {*range(60), 100} - {3}
    assert len({r.sequence_id for r in rows}) < len(rows)


def test_empty_and_odd_tables_pass_through(spark, planted, odd_dir):
    docs = spark.read.parquet(f"{planted}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, planted).count() == 0
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
