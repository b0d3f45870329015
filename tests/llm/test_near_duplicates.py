from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stumpline.llm import near_duplicates
from stumpline.llm.near_duplicates import CountTree, drop_near_duplicates, link_texts, run_document_links
from stumpline.llm.tables import connect


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(docs, n, percent):
    sets = {k: shingles(t, n) for k, t in docs}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1024, 8])
def test_components_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(2)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = draw(60)
    docs = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One"), (905, "one two"), (906, "a b c d e f g h")]
    for i in range(12):
        base = draw(rng.choice([30, 120, 400]))
        docs += [(20 * i + j, varied(rng, base, rng.randint(0, len(base) // 25))) for j in range(12)]
    docs += [(1000 + i, " ".join(passage + draw(rng.randint(1, 25)))) for i in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_texts(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85).collect()}
    want = expected(docs, 4, 85)
    assert got == want
    assert len({c for _, c in want.values()}) < len(docs) - 60


def test_tree_finds_all_pairs_under_the_bound():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 9, (40, 8))
    counts = np.repeat(base, 8, 0) + rng.integers(0, 2, (320, 8))
    sizes, label = counts.sum(1), rng.integers(0, 50, 320)
    one, two = np.concatenate(list(CountTree(counts, sizes, 85).pairs(label)), axis=1)
    got = {tuple(sorted(p)) for p in zip(one.tolist(), two.tolist())}
    shared = np.minimum(counts[:, None], counts[None]).sum(2)
    fits = shared * 185 >= 85 * (sizes[:, None] + sizes)
    fits &= (np.minimum(sizes[:, None], sizes) * 100 >= 85 * np.maximum(sizes[:, None], sizes)) & (label[:, None] != label)
    assert got == {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(fits, 1)))} and len(got) == len(one) > 100


def test_a_large_unit_needs_little_memory():
    rng = np.random.default_rng(3)
    n, size = 2048, 200
    # Near copies in two families, each with its own root.
    shingles = np.repeat(rng.integers(0, 2**62, (2, size)), n // 2, 0)
    for row in shingles:
        row[rng.integers(0, size, 5)] = rng.integers(0, 2**62, 5)
    rows = pa.record_batch([pa.array(np.arange(n)), pa.array(np.arange(n)), pa.array(np.arange(n) % 2), pa.array(list(shingles))],
                           names=["digest", "root", "block", "shingles"])
    tracemalloc.start()
    links = near_duplicates._Unit(rows, 80).links()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == n - 2 and peak < 200e6


def test_connected_nodes_get_the_smallest_one(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (300, 200), (200, 300)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {95: 90, 100: 90, 300: 200}


def test_one_row_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    df = spark.createDataFrame([(5, text, 1), (3, text + " end", 2), (8, text, 3), (9, "other", 4), (None, None, 5), (10, None, 6)],
                               "doc_id long, text string, dropped int")
    assert {r.dropped for r in drop_near_duplicates(df).collect()} == {2, 4, 5, 6}
    assert drop_near_duplicates(df.limit(0)).count() == link_texts(df.limit(0), 4, 85).count() == 0


def test_documents(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in run_document_links(spark, sf_small).collect()} == expected(docs, 4, 85)
