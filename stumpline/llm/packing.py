"""Pack documents into sequences of fixed capacity by a configuration linear program.

A configuration is a set of lengths that fit into one sequence. The program asks for as few
configurations as cover the histogram of lengths, which is all that it reads, so its size does
not depend on the number of documents. Three steps solve it:

1. Multiplicative weights find the price of each length: a knapsack dynamic program picks the
   configuration of the highest value, and the prices of the lengths that it covers fall.
2. Rounding takes whole configurations of high value at those prices, as often as the histogram
   allows. One knapsack table holds the best filling beside every long piece.
3. The few pieces left over go where they fit best.

Every piece then finds its sequence from its number among the pieces of the same length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.encoding import encoder, tokenizer_path
from stumpline.llm.tables import cut, number_within, read_documents, text_of
from stumpline.llm.words import text_slices

#: Width of the length classes that get prices, as a share of the capacity.
PRICE_CLASSES = 64
#: Rounding takes configurations of at least this value; 1 is that of the program's own ones.
WORTH = 0.99
#: Rounding fills up with lengths of which there are this many; the best fit takes the others.
PLENTY = 16


def best_filling(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity up to the given one, the highest value and the last length taken (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    order = np.argsort(lengths)
    lengths, values = lengths[order], values[order]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(1, capacity + 1):
        best[c], last[c] = best[c - 1], -1
        if fitting[c]:
            total = values[:fitting[c]] + best[c - lengths[:fitting[c]]]
            top = int(total.argmax())
            if total[top] > best[c]:
                best[c], last[c] = total[top], lengths[top]
    return best, last


def taken(last: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths in the best filling of ``capacity``, with their counts."""
    found: dict[int, int] = {}
    while capacity > 0 and last[capacity]:
        if last[capacity] > 0:
            found[int(last[capacity])] = found.get(int(last[capacity]), 0) + 1
            capacity -= last[capacity]
        else:
            capacity -= 1
    return found


def prices(counts: np.ndarray, capacity: int, rate: float = 0.2, rounds: int = 4000) -> tuple[np.ndarray, float]:
    """The price of each length (0 to ``capacity``) and a lower bound on the number of sequences.

    ``counts[n]`` pieces have length n. The prices are those of the best dual solution met:
    no configuration is worth more than 1, and all pieces together are worth the bound.
    """
    width = max(1, capacity // PRICE_CLASSES)
    # Lengths are rounded down here, so that the value of all pieces stays a lower bound.
    classes = np.arange(capacity + 1) // width
    wanted = np.bincount(classes, counts)
    kinds = np.flatnonzero(wanted[1:]) + 1
    best_bound, best = counts @ np.arange(capacity + 1) / capacity, np.arange(capacity + 1) / capacity
    if not len(kinds):
        return best, best_bound
    need, weights = wanted[kinds], np.ones(len(kinds))
    place = {int(k): i for i, k in enumerate(kinds)}
    for _ in range(rounds):
        value, last = best_filling(kinds, weights / need, capacity // width)
        bound = weights.sum() / value[-1]
        if bound > best_bound:
            by_class = np.zeros(classes[-1] + 1)
            by_class[kinds] = weights / need / value[-1]
            best_bound, best = bound, np.maximum.accumulate(by_class)[classes]
        picked = taken(last, capacity // width)
        at, number = np.array([place[k] for k in picked]), np.array(list(picked.values()))
        covered = number / need[at]
        weights[at] *= np.exp(-rate * covered / covered.max())
        weights /= weights.max()
    return best, best_bound


@dataclass
class Plan:
    """How many sequences hold which lengths, and where the pieces of each length go.

    Rows ``first[n]`` to ``first[n + 1]`` belong to length n: from piece number ``number`` on,
    ``copies`` pieces go into each sequence from ``sequence`` on, beginning at ``offset``.
    """

    first: np.ndarray
    number: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int
    lower_bound: float

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and numbers among equal lengths."""
        key = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)) * 2**44 + self.number
        row = np.searchsorted(key, lengths * 2**44 + numbers, "right") - 1
        share, copy = np.divmod(numbers - self.number[row], self.copies[row])
        return self.sequence[row] + share, self.offset[row] + copy * lengths


@dataclass
class _Rounding:
    left: np.ndarray
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)
    n_sequences: int = 0

    def take(self, lengths: dict[int, int], at_most: int | None = None) -> int:
        """Fill as many sequences as possible with these lengths."""
        times = min(int(self.left[n]) // k for n, k in lengths.items())
        times = times if at_most is None else min(times, at_most)
        offset = 0
        for n, k in lengths.items() if times else ():
            self.rows.append((n, self.placed.get(n, 0), k, self.n_sequences, offset))
            self.placed[n] = self.placed.get(n, 0) + k * times
            self.left[n] -= k * times
            offset += n * k
        self.n_sequences += times
        return times


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """Pack ``counts[n]`` pieces of every length n from 1 to ``capacity`` into few sequences."""
    price, bound = prices(counts, capacity)
    # A little value for length fills up sequences where prices leave a choice, long pieces first.
    share = np.arange(capacity + 1) / capacity
    price = price + 1e-3 * share + 1e-4 * share**2
    state = _Rounding(counts.astype(np.int64).copy())
    scarce = np.zeros(capacity + 1, bool)
    filled, before = 1, 0
    # Ends when a pass fills few sequences, which the best fit then does as well.
    while (filled - before) * 100 > filled:
        before = state.n_sequences
        beside = np.flatnonzero((state.left >= PLENTY) & ~scarce)
        best, last = best_filling(beside, price[beside], capacity)
        for n in np.flatnonzero(state.left)[::-1].tolist():
            if not state.left[n] or price[n] + best[capacity - n] < WORTH:
                continue
            own = taken(last, capacity - n)
            own[n] = own.get(n, 0) + 1
            if not state.take(own):
                # Too few are left of these to fill up with; single ones still lead a sequence.
                scarce[[m for m, k in own.items() if state.left[m] < k]] = True
        filled = state.n_sequences
    _best_fit(state, capacity)
    rows = np.array(sorted(state.rows), np.int64).reshape(-1, 5)
    first = np.searchsorted(rows[:, 0], np.arange(capacity + 2))
    return Plan(first, *rows[:, 1:].T.copy(), state.n_sequences, float(bound))


def _best_fit(state: _Rounding, capacity: int) -> None:
    """Put the pieces that are left, longest first, where they leave the least room.

    Sequences with the same lengths are handled together, so large counts take no longer.
    """
    rooms: list[int] = []
    alike: list[tuple[dict[int, int], int]] = []

    def put(room: int, own: dict[int, int], times: int) -> None:
        at = bisect.bisect_left(rooms, room)
        rooms.insert(at, room)
        alike.insert(at, (own, times))

    for n in np.flatnonzero(state.left)[::-1].tolist():
        left = int(state.left[n])
        while left:
            at = bisect.bisect_left(rooms, n)
            room, (own, times) = (rooms.pop(at), alike.pop(at)) if at < len(rooms) else (capacity, ({}, left))
            copies = min(room // n, left)
            full = min(times, left // copies)
            if own and full < times:
                put(room, own, times - full)
            put(room - copies * n, own | {n: copies}, full)
            left -= copies * full
    for own, times in alike:
        state.take(own, times)


PIECES = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG"


def cut_into_pieces(df: DataFrame, vocabulary: str, end_id: int, capacity: int, key: str = "doc_id",
                    text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it every ``capacity`` tokens.

    Null text is empty and gives one piece with the end id. ``with_ids`` adds the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, ids = [], []
                for k, own in zip(part.column("key").to_pylist(), encoder(vocabulary).encode(part.column("text").to_pylist())):
                    own += end_id.to_bytes(4, "little")
                    for i, at in enumerate(range(0, len(own), 4 * capacity)):
                        piece = own[at:at + 4 * capacity]
                        rows.append((k, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
                        ids.append(piece)
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    given = df.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
    return given.mapInArrow(run, PIECES + (", ids ARRAY<INT>" if with_ids else ""))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``cut_into_pieces``.

    The sequences have no gaps. An empty table gives no rows.
    """
    pieces = cut(pieces)
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.place(*(batch.column(c).to_numpy() for c in ("length", "number")))
            rest = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence), pa.array(offset)],
                                             [*rest.schema.names, "sequence_id", "offset"])

    numbered = number_within(pieces, "length", ["doc_id", "piece", "start"], "number", rows=int(counts.sum()))
    names = [*pieces.columns, "number"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*names).mapInArrow(run, f"{schema}, sequence_id LONG, offset LONG")


def build_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and each part's ``doc_id`` and length.

    Takes the rows of ``pack`` with their ``ids``. A group holds one sequence, so it is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"))


def run_document_packing(spark: SparkSession, folder: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into training sequences of at most ``capacity`` tokens."""
    vocabulary = tokenizer_path("word_bpe_49k.json", tokenizers)
    return pack(cut_into_pieces(read_documents(spark, folder), vocabulary, 0, capacity), capacity)
