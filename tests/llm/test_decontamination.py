from __future__ import annotations

import random
import re

import pytest

from stumpline.llm import decontamination
from stumpline.llm.decontamination import find_contamination, remove_contamination, run_document_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    """Hit words and items by comparing every window with every place."""
    windows = []
    for item, text in items:
        own = words(text)
        windows += [(item, own[i:i + window]) for i in range(max(1, len(own) - window + 1)) if own]
    out = {}
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for item, part in windows:
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
        out[key] = (len(own), len(hit), sorted(found))
    return out


def got(df):
    return {r.doc_id: (r.n_words, sum(s.words for s in r.hit_spans), r.hit_items) for r in df.collect()}


@pytest.mark.parametrize("bytes_each", [16_000_000, 300])
def test_hits_match_plain_comparison(spark, monkeypatch, bytes_each):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", bytes_each)
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["a", "b", "É", "d1"]) for _ in range(n))
    items = [(i, draw(rng.randint(1, 12))) for i in range(30)] + [(90, None), (91, "!!"), (92, "a, B"), (93, "zz zz")]
    docs = [(i, draw(rng.randint(0, 60))) for i in range(60)] + [(90, None), (91, "?"), (92, "zz-ZZ " * 3), (93, "q")]
    df = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"), window=5)
    assert got(df) == expected(docs, items, 5)


def test_spans_are_cut_out_and_mostly_copied_texts_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Før it. {item.upper()}! After it, some words that stay here for all to read in full.", 5),
            (2, item, 6), (3, "clean  text", 7), (4, None, 8)]
    df = spark.createDataFrame(docs, "doc_id long, text string, N_words int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.doc_id: (r.text, r.N_words) for r in remove_contamination(df, items).collect()}
    assert rows == {1: ("Før it. ! After it, some words that stay here for all to read in full.", 5),
                    3: ("clean  text", 7), 4: (None, 8)}
    assert {r.doc_id for r in remove_contamination(df, items, max_coverage=0.0).collect()} == {3, 4}
    assert remove_contamination(df.limit(0), items.limit(0)).count() == 0
    assert remove_contamination(df, items.limit(0)).count() == 4


def test_documents(spark, sf_small):
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{sf_small}/{t}.parquet").collect()]
    want = expected(read("documents"), read("benchmark"), 10)
    rows = run_document_contamination(spark, sf_small).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows} == {
        k: (n, hit, len(items)) for k, (n, hit, items) in want.items()}
    assert sum(r.contaminated for r in rows) > 0
