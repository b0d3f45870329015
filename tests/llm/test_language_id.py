from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.llm.language_id import codewords, identify, run_document_languages, train


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 7, 20):
        codes = codewords(n)
        apart = (codes[:, None] != codes[None]).sum(2) + 10**6 * np.eye(n)
        assert apart.min() >= (1 if n == 2 else 2) and (n < 8 or apart.min() > codes.shape[1] / 5)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, "the of and with " * 3 + f"word{i}", "en") for i in range(40)]
    rows += [(100 + i, "der die und nicht " * 3 + f"wort{i}", "de") for i in range(40)]
    rows += [(200 + i, "les une dans été " * 3 + f"mot{i}", "fr") for i in range(40)]
    return train(spark.createDataFrame([*rows, (300, None, "en"), (301, "x", None)], "doc_id long, text string, lang string"))


def test_odd_texts(spark, model):
    df = spark.createDataFrame([(1, "with the"), (2, None), (3, "123 !"), (4, ""), (5, "die nicht " * 50000), (None, "dans été")],
                               "doc_id long, text string").withColumn("score", F.lit("old"))
    rows = {r.doc_id: r for r in identify(df, model).collect()}
    assert {k: r.lang_pred for k, r in rows.items()} == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de", None: "fr"}
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[2].score == 0
    assert identify(df.limit(0), model).count() == 0


def test_a_text_between_two_languages_is_ambiguous(spark, model):
    half = "the of and with der die und nicht " * 5
    row = identify(spark.createDataFrame([(half,)], "text string"), model).first()
    assert row.ambiguous and row.lang_pred in ("en", "de")


def test_texts_in_no_language_are_foreign(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = train(docs)
    rng = np.random.default_rng(2)
    # Made-up texts of random letters.
    noise = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz   "), n)) for n in (60, 300, 3000) for _ in range(20)]
    given = spark.createDataFrame([(t, 1) for t in [*noise, None, "", "12"]], "text string, `a b.c` int")
    found = identify(given, model)
    assert found.columns[:2] == ["text", "a b.c"]
    assert [r.foreign for r in found.collect()] == [True] * len(noise) + [False] * 3
    kept = identify(docs, model).filter("lang is not null").agg(F.avg((~F.col("foreign")).cast("int"))).first()[0]
    assert kept > 0.995


def test_held_out_documents(spark, sf_mid):
    found = run_document_languages(spark, sf_mid).filter("held_out")
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
