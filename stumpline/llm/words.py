"""Words of whole Arrow text batches as 64-bit hashes, found and hashed by numpy without a loop.

A word is a maximal run of bytes that the splitter counts as word bytes, so the rules work on
UTF-8 directly: all bytes of non-ASCII characters are at least 0x80. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def splitter(separators: str) -> np.ndarray:
    """A value for each byte: 0 for the given ASCII separators, else random, equal for A-Z and a-z."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[ord(c) for c in separators]] = 0
    return values


#: Splits at ASCII white space only.
BY_SPACE = splitter(" \t\n\v\f\r")
#: Splits at everything in ASCII but letters and digits.
BY_PUNCTUATION = splitter("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``limit`` bytes at most."""
    column = batch.column(text)
    ends = np.cumsum(np.nan_to_num(np.asarray(pc.binary_length(column).fill_null(0), np.int64)))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row begins and the last one ends; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of several texts in a row; text ``i`` has words ``rows[i]`` to ``rows[i + 1]``.

    ``starts`` and ``ends`` are byte places among all texts; text ``i`` begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def words_of(column: pa.Array, values: np.ndarray = BY_SPACE) -> Words:
    """Hashes and byte places of all words of a string column."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), offsets)
    coded = values[data]
    inside = coded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the row bounds as in ``Words.rows``.

    A text of fewer words, but not none, has one run with all of them.
    """
    sizes = np.diff(words.rows)
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    rows = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(words.rows[:-1] - rows[:-1], counts) + np.arange(rows[-1])
    left = np.repeat(words.rows[1:], counts) - first
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(n, np.uint64)))
    for k in range(n):
        total = mix(total * _BASE + np.where(left > k, padded[first + k], np.uint64(0)))
    return total, rows
