from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from stumpline.llm.words import BY_SPACE, shingles_of, text_slices, words_of

TEXTS = ["One two  one", None, "", "  ", "É é\tx\x0bONE", "a" * 5000, "b c d e f", "end"]


def test_equal_words_have_equal_hashes_and_places_fit():
    column = pa.array(TEXTS)
    found = words_of(column, BY_SPACE)
    data = "".join(t or "" for t in TEXTS).encode()
    names = {}
    for i, text in enumerate(TEXTS):
        own = [w.encode() for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
        places = range(found.rows[i], found.rows[i + 1])
        assert [data[found.starts[k]:found.ends[k]] for k in places] == own
        for k, word in zip(places, own):
            assert names.setdefault(found.hashes[k], word.lower()) == word.lower()
    assert len(names) == len(set(names.values()))
    assert (words_of(column.slice(4, 2)).hashes == found.hashes[found.rows[4]:found.rows[6]]).all()


def test_shingles():
    found = words_of(pa.array(["a b c d", "b c d", "b c", "", "c b", "a b c d"]))
    hashes, rows = shingles_of(found, 3)
    assert np.diff(rows).tolist() == [2, 1, 1, 0, 1, 2]
    assert hashes[1] == hashes[2] and hashes[0] == hashes[5] and len(set(hashes.tolist())) == 4


def test_slices_keep_all_rows():
    batch = pa.record_batch({"text": pa.array(TEXTS)})
    parts = list(text_slices(batch, "text", 20))
    assert [x for p in parts for x in p.column("text").to_pylist()] == TEXTS and len(parts) > 2
