from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stumpline.llm import context_tree
from stumpline.llm.context_tree import build_levels, byte_strings, log_probabilities, run_document_scores, score_texts

TEXTS = ["the cat sat on the mat", "The cat ran", None, "", "dogs run and cats sit", "the end"]


@pytest.fixture(scope="module")
def levels():
    return build_levels(*np.unique(byte_strings(pa.array([t or "" for t in TEXTS]))[0], return_counts=True))


def test_weights_follow_from_coding_the_training_texts(levels):
    rows = {(depth, int(key) >> 8, int(key) & 255): (zeros, ones, own) for depth, level in enumerate(levels)
            for key, zeros, ones, own in zip(level.key, level.zeros, level.ones, level.own)}
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def coded(depth, context, node):
        return estimate(*rows[depth, context, node][:2])

    def mixed(depth, context, node):
        own = coded(depth, context, node)
        if depth == context_tree.DEPTH:
            return own
        below = sum(mixed(*k) for k in rows if k[0] == depth + 1 and k[2] == node and k[1] % 256**depth == context)
        assert rows[depth, context, node][2] == pytest.approx(1 / (1 + math.exp(below - own)), abs=1e-6)
        return math.log(0.5) + np.logaddexp(own, below)

    mixed(0, 0, 1)


def test_probabilities_of_all_bytes_add_up_to_one(levels):
    for context in (b"the ", b"cat ", b"\0\0\0\0", b"zzzz", b" \xc3\xa9x"):
        start = int.from_bytes(context, "big") << 8
        assert np.exp(log_probabilities(start + np.arange(256), levels)).sum() == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("known", [2**20, 40, 0])
def test_scores_use_every_node_however_few_results_tasks_know(spark, monkeypatch, levels, known):
    monkeypatch.setattr(context_tree, "KNOWN_STRINGS", known)
    monkeypatch.setattr(context_tree, "BUILT_STRINGS", 10)
    texts = [*TEXTS, "unseen words the the", "\u00e9"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in score_texts(df, df.filter("doc_id < 6")).collect():
        strings = byte_strings(pa.array([texts[r.doc_id] or ""]))[0]
        assert r.score == pytest.approx(log_probabilities(strings, levels).sum() / math.log(10), abs=1e-9)


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(df, df.limit(0)).first().bits_per_byte == pytest.approx(8)


@pytest.mark.parametrize("known", [2**20, 3])
def test_word_scores_match_a_dictionary(spark, monkeypatch, known):
    monkeypatch.setattr(context_tree, "KNOWN_WORDS", known)
    texts = [*TEXTS, "unseen words the the"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in TEXTS for w in tokens(t))
    total = sum(counts.values())
    rows = score_texts(df, df.filter("doc_id < 6")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_held_out_documents_take_fewer_bits_than_single_bytes(spark, sf_mid):
    found = run_document_scores(spark, sf_mid)
    assert found.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    bits = found.filter("held_out").agg(F.expr("percentile(bits_per_byte, 0.5)")).first()
    assert bits[0] < 2.4
