from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stumpline.llm import toxicity
from stumpline.llm.toxicity import Network, run_document_toxicity, score_toxicity, train, windows_of, word_inputs


def test_windows_overlap_and_cover_all_words():
    sizes = np.array([0, 1, 47, 48, 49, 72, 73, 1000])
    rows = np.concatenate(([0], np.cumsum(sizes)))
    start, size, text = windows_of(rows)
    for i, n in enumerate(sizes):
        own = [(a - rows[i], s) for a, s, t in zip(start, size, text) if t == i]
        assert {w for a, s in own for w in range(a, a + s)} == set(range(n))
        assert all(b[0] - a[0] <= toxicity.STRIDE for a, b in zip(own, own[1:]))


def test_gradients_match_differences():
    net = Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rng = np.random.default_rng(0)
    vectors, places = rng.normal(0, 1, (7, toxicity.WIDTH)), rng.integers(0, 7, (5, 3))
    real, target = np.arange(5)[:, None] < np.array([5, 2, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = 1 / (1 + np.exp(-net.logits(vectors, places, real).astype(np.float64)))
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    got = net.gradients(vectors, places, real, target)
    for name, values in [*((k, net.p[k]) for k in ("input", "bias", "state", "attend", "out", "shift")), ("vectors", vectors)]:
        for at in {tuple(rng.integers(0, s) for s in values.shape) for _ in range(4)}:
            old = values[at]
            values[at] = old + 1e-3
            up = loss()
            values[at] = old - 1e-3
            slope = (up - loss()) / 2e-3
            values[at] = old
            assert abs(slope - got[name][at]) < 1e-4, (name, at, slope, got[name][at])


def test_other_forms_of_a_stem_share_character_inputs():
    inputs = word_inputs(pa.array(["badstems", "Badstemming x"]))
    grams = [set(inputs.grams[a:b]) for a, b in zip(inputs.gram_rows, inputs.gram_rows[1:])]
    assert len(grams) == 3 and max(len(a & b) for a in grams for b in grams if a is not b) >= 8


def test_odd_rows(spark):
    # Made-up texts; "vile" marks the toxic ones.
    rows = [(i, "plain words here " * (1 + i % 5) + ("vile " if i % 3 == 0 else "") + "and more") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    model = train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    df = spark.createDataFrame([(1, "so vile words", "x"), (2, None, "x"), (3, "", "x"), (4, "!!", "x"), (5, "plain words " * 30000, "x"),
                                (5, "plain", "x")], "doc_id long, text string, score string")
    rows = score_toxicity(df, model).collect()
    assert {r.doc_id: r.predicted for r in rows} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0} and len(rows) == 6
    assert score_toxicity(df.limit(0), model).count() == 0


def test_one_toxic_sentence_in_a_long_text_teaches(spark):
    # Made-up texts of 3000 words, where a single "vile" marks the toxic ones.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.integers(0, 300, 3000)]
        if i % 2:
            words[rng.integers(0, 3000)] = "vile"
        rows.append((i, " ".join(words)))
    model = train(spark.createDataFrame(rows, "doc_id long, text string"),
                  spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int"))
    found = model.scores(pa.array(["w1 w2 vile w3 w4 w5", "w1 w2 w3 w4 w5 w6", " ".join(["w7 w8 w9"] * 2000 + ["vile"])]))
    assert found[0] > 0.5 > found[1] and found[2] > found[1], found


def test_held_out_documents(spark, sf_mid):
    found = run_document_toxicity(spark, sf_mid).filter("held_out")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    auc = np.mean([a > b for a in toxic for b in clean])
    assert auc > 0.85, auc


def test_labels_of_one_kind_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "some words", 5), (2, None, 6)], "doc_id long, text string, `Score of.it` int")
    for labels in ([], [(1, 0)]):
        found = score_toxicity(docs, train(docs, spark.createDataFrame(labels, "doc_id long, toxic int")))
        assert found.columns == ["doc_id", "Score of.it", "score", "predicted"]
        assert [tuple(r) for r in found.sort("doc_id").collect()] == [(1, 5, 0.0, 0), (2, 6, 0.0, 0)]
