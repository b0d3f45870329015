from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stumpline.llm.encoding import tokenizer_path
from stumpline.llm.packing import (build_sequences, cut_into_pieces, pack, plan_sequences, run_document_packing)


def first_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        i = next((i for i, r in enumerate(rooms) if r >= n), None)
        if i is None:
            rooms.append(capacity - n)
        else:
            rooms[i] -= n
    return len(rooms)


def test_few_sequences_without_gaps():
    rng = np.random.default_rng(1)
    for draw in (lambda: rng.integers(1, 513, 4000), lambda: rng.integers(120, 300, 3000),
                 lambda: np.repeat([6 * 18, 10 * 18, 15 * 18 - 14, 512], 500), lambda: np.array([7]),
                 lambda: np.minimum(rng.lognormal(4, 1.5, 5000).astype(int) + 1, 512)):
        lengths = draw()
        plan = plan_sequences(np.bincount(lengths, minlength=513), 512)
        numbers, seen = np.zeros(len(lengths), np.int64), defaultdict(int)
        for i, n in enumerate(lengths.tolist()):
            numbers[i], seen[n] = seen[n], seen[n] + 1
        sequence, offset = plan.place(lengths, numbers)
        parts = defaultdict(list)
        for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist()):
            parts[s].append((o, n))
        for own in parts.values():
            own.sort()
            assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
            assert sum(n for _, n in own) <= 512
        assert len(parts) == plan.n_sequences >= plan.lower_bound - 1e-6
        assert len(parts) <= first_fit_decreasing(lengths.tolist(), 512)


def test_sequences_hold_the_documents(spark):
    docs = [(i, "some words " * (i % 23)) for i in range(60)] + [(90, None), (91, "one " * 100), (None, "x"), (5, "x")]
    path = tokenizer_path("word_bpe_49k.json")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = pack(cut_into_pieces(df, path, 0, 32, with_ids=True), 32)
    plain = Tokenizer.from_file(path)
    want = sorted(i for _, t in docs for i in [*plain.encode(t or "", add_special_tokens=False).ids, 0])
    built = build_sequences(rows).collect()
    assert sorted(i for r in built for i in r.ids) == want
    assert all(len(r.ids) == sum(r.lengths) <= 32 for r in built)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows.collect())
    assert pack(cut_into_pieces(df.limit(0), path, 0, 32), 32).count() == 0


def test_documents(spark, odd_dir):
    rows = run_document_packing(spark, odd_dir).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.sequence_id].append((r.offset, r.length))
    for own in parts.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
    total = sum(r.length for r in rows)
    assert len(parts) <= total / 2048 * 1.02 + 1
