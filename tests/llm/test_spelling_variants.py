from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from stumpline.llm.spelling_variants import group_variants, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> dict:
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        found[word] = [n, len(near), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return found


@pytest.mark.parametrize("letters,shortest", [("ab", 4), ("abcé", 5), ("abcdefgh", 6)])
def test_near_words_are_complete(spark, letters, shortest):
    rng = np.random.default_rng(len(letters))
    words = {"".join(rng.choice(list(letters), rng.integers(shortest, shortest + 3))) for _ in range(500)}
    # Made-up misspellings of some of them.
    for word in sorted(words)[::3]:
        at = int(rng.integers(len(word)))
        words.add(word[:at] + str(rng.choice(list(letters))) + word[at:])
    counts = {w: int(5 ** rng.uniform(1, 5)) for w in sorted(words)}
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in rows} == plain_groups(counts)


def test_words_of_texts(spark):
    texts = [None, "", "12 34", "Example example,EXAMPLE " * 20 + "exampel", "exampl " * 6 + "short " * 9,
             "ÉTUDE_études Études " * 5, "abćdef " * 9]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, `other column` int")
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    want = plain_groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    rows = spelling_variants(df).collect()
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in rows} == want
    assert want["exampl"][2] == "example"
    assert spelling_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(df, min_length=3)
