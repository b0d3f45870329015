"""The personal data in these tests is made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stumpline.llm.personal_data import (KINDS, best_segments, expected_segments, find_personal_data, find_spans, fit,
                                         pattern_spans, regions, run_document_personal_data)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    found = []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    for kind, (pattern, right) in enumerate(rules):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if right(m)]
    return sorted(found)


def test_pattern_matches_equal_those_of_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["@", ".", "a", "b-c", "4111 1111 1111 1111", "4111111111111112", "1.2.3.4", "256.1.1.1", "+1 (487) 555-7209", " ",
              "x@y.zz", "é", "+", "(", "12", "0", "-", "a.b@c.d.e", "\n", "001.2.3.4.5", "@@"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), repr(text)


def segmentations(n, scores, at=0):
    if at == n:
        yield 0.0, []
        return
    yield from segmentations(n, scores, at + 1)
    for (i, j), own in scores.items():
        if i == at:
            for kind, score in enumerate(own):
                yield from ((score + s, [(i, j, kind), *x]) for s, x in segmentations(n, scores, j))


def test_dynamic_programs_match_all_segmentations():
    import numpy as np

    rng = np.random.default_rng(0)
    scores = {(i, j): rng.normal(0, 2, 2) for i in range(6) for j in range(i + 1, min(6, i + 3) + 1) if rng.random() < 0.7}
    every = list(segmentations(6, scores))
    assert best_segments(6, scores.items()) == max(every)[1]
    total = sum(np.exp(s) for s, _ in every)
    chance = expected_segments(6, scores)
    for (i, j), own in chance.items():
        for kind in range(2):
            assert own[kind] == pytest.approx(sum(np.exp(s) for s, x in every if (i, j, kind) in x) / total)


@pytest.fixture(scope="module")
def weights():
    rng = random.Random(1)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    make = [lambda: f"ab{number(2)}@mail{number(1)}.example.com", lambda: f"+1 ({number(3)}) 555-{number(4)}",
            lambda: f"{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}.7", lambda: number(16), lambda: number(8)]
    return fit([f"some words {rng.choice(make)()} and more" for _ in range(400)])


def test_other_forms_are_found_and_plain_numbers_are_not(weights):
    base, every = find_spans("call 1 (212) 555-0134 now", weights)
    assert base == [] and every == [(5, 3, 21)]
    for text in ("", "no data", "in 1998 and 2003", "number 12345678 here", "order 4111111111111112 sent", "a @ b"):
        assert find_spans(text, weights) == ([], [])
    text = "x@y.zz 1.2.3.4"
    assert find_spans(text, weights) == (plain_spans(text), plain_spans(text))


@pytest.mark.parametrize("text, items", [
    ("ann@site.org (212) 555-0134 today", ["ann@site.org", "212) 555-0134"]),
    ("(212) 555-0134 or (212) 555-0135 today", ["212) 555-0134", "212) 555-0135"]),
    ("21 25 55 01 34 or 21 25 55 01 35 today", ["21 25 55 01 34", "21 25 55 01 35"]),
    ("call 212 555 0134 or ann.example @ site.org", ["212 555 0134", "ann.example @ site.org"])])
def test_neighbours_are_whole_in_a_region(text, items):
    found = list(regions(text))
    for item in items:
        start = text.index(item)
        assert any(r.starts[0] <= start and start + len(item) <= r.starts[-1] for r in found), item


def test_items_in_a_row_are_all_found(weights):
    number = "1 (212) 555-013"
    for first in ("ann@site.org", number + "4 or"):
        text = f"call {first} {number}5 now"
        start = text.index(number + "5")
        assert (start, 3, start + 16) in find_spans(text, weights)[1]
    text = " or ".join(f"{number}{i % 10}" for i in range(300))
    assert find_spans(text, weights)[1] == [(20 * i, 3, 20 * i + 16) for i in range(300)]


def test_odd_rows(spark, weights):
    df = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (2, "é a@b.cc", "c"), (3, "1" * 50000 + "@" * 500, "d")],
                               "doc_id long, text string, spans string")
    rows = find_personal_data(df, weights).collect()
    assert sorted((r.doc_id, len(r.base_spans)) for r in rows) == [(1, 0), (1, 0), (2, 1), (3, 0)]
    assert find_personal_data(df.limit(0), weights).count() == 0


def test_documents(spark, sf_small):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = run_document_personal_data(spark, sf_small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = [f"{KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(docs[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(filter(None, want)) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k + ":") for x in want) for k in KINDS]
