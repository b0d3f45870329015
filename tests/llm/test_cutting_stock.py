from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stumpline.llm.cutting_stock import fill_sequences, keyed_texts, plan_cuts, with_ids
from stumpline.llm.encoding import tokenizer_path

RNG = np.random.default_rng(4)
LENGTHS = {
    "varied": np.clip(RNG.lognormal(4, 1, 6000).astype(int), 1, 512),
    "exact triples": np.repeat([300, 200, 12], 700),
    "no exact fill": np.repeat([300, 150], 300),
    "one": np.array([7]),
    "full": np.repeat(512, 9),
    "none": np.zeros(0, int),
}


@pytest.mark.parametrize("name", LENGTHS)
def test_every_token_has_one_place(name):
    lengths = LENGTHS[name]
    ranks, seen = np.zeros(len(lengths), np.int64), defaultdict(int)
    for i, n in enumerate(lengths.tolist()):
        ranks[i], seen[n] = seen[n], seen[n] + 1
    row, start, length, sequence, offset = plan_cuts(np.bincount(lengths, minlength=513), 512).place(lengths, ranks)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r, a, n, s, o in zip(*(x.tolist() for x in (row, start, length, sequence, offset))):
        documents[r].append((a, n))
        sequences[s].append((o, n))
    for parts in [*documents.values(), *sequences.values()]:
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert all(n > 0 for _, n in parts)
    assert {r: sum(n for _, n in p) for r, p in documents.items()} == dict(enumerate(lengths.tolist()))
    sizes = sorted((sum(n for _, n in p) for p in sequences.values()), reverse=True)
    full = int(lengths.sum()) // 512
    assert sizes[:full] == [512] * full and all(n & (n - 1) == 0 for n in sizes[full:])
    if name in ("exact triples", "full"):
        assert len(row) == len(lengths)
    if name == "varied":
        assert len(row) < len(lengths) * 1.01


def test_pieces_hold_the_documents(spark):
    docs = [(i, "some words " * (i % 23)) for i in range(80)] + [(90, None), (91, "one " * 300), (None, "x"), (5, "x"), (5, "x")]
    path = tokenizer_path("byte_bpe_50k.json")
    texts = keyed_texts(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = fill_sequences(texts, path, 1, 64)
    plain = Tokenizer.from_file(path)
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for _, t in docs]
    built = with_ids(rows, texts, path, 1).collect()
    assert len(built) == rows.count()
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in built)
    by_key = defaultdict(list)
    for (key, _), ids in zip(docs, want):
        by_key[key].append(ids)
    for r in built:
        assert any(np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids)
                   for ids in by_key[r.doc_id])
    assert sum(r.length for r in built) == sum(map(len, want))
    sizes = defaultdict(int)
    for r in built:
        sizes[r.sequence_id] += r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes.values())
    assert fill_sequences(texts.limit(0), path, 1, 64).count() == 0
