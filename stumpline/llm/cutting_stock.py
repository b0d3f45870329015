"""Pack documents into full sequences by cutting stock with column generation.

A document longer than a sequence first gives whole sequences, and what is left of it joins the
others. A pattern is a set of lengths that fills a sequence exactly. Four steps choose patterns
from the histogram of lengths, whose size does not depend on the number of documents:

1. A linear program asks how often to use which patterns, so that as many sequences as possible
   are full. It starts with patterns of random lengths, long ones first. Its prices tell how scarce
   each length is, and a knapsack dynamic program finds the patterns that are cheap at those
   prices. They join until few more sequences can be filled.
2. The patterns' numbers are rounded down.
3. Both steps repeat on what is left, until they place nothing.
4. The rest is laid end to end and cut at every full sequence. The last, shorter stretch falls into
   sequences of power-of-two sizes, which need no padding either.

Documents of equal length are ranked, and each finds its sequence from its rank. Only those of the
last step are cut, about one for each sequence there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.encoding import encoder, tokenizer_path
from stumpline.llm.tables import cut, flag_members, number_within, read_documents, text_of
from stumpline.llm.words import text_slices

#: The program ends when at most this share of the tokens is left, or a round gains less than it.
TOLERANCE = 0.01
#: Patterns that join the program between two price lists.
JOINING = 100


def fillings(lengths: np.ndarray, capacity: int, choose) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity up to the given one, the least cost of filling it exactly and the last length's place.

    ``choose`` gives the costs of the first k lengths (ascending), each time it is asked.
    """
    best, last = np.full(capacity + 1, np.inf), np.zeros(capacity + 1, np.int64)
    best[0] = 0
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(int(lengths[0]), capacity + 1):
        cost = choose(best[c - lengths[:fitting[c]]])
        last[c] = cost.argmin()
        best[c] = cost[last[c]]
    return best, last


class FullSequences:
    """The linear program: use patterns so often that as many sequences as possible are full.

    ``used`` tells for each column of the basis how often it is used. A column is a pattern, or
    None for documents that are left over. ``prices`` are those of one more document of each length.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.lengths = capacity, np.flatnonzero(counts)
        n = len(self.lengths)
        self.rng = np.random.default_rng(3)
        # A little more than there is, as ties would let the steps go in circles.
        self.used = counts[self.lengths] + 1e-3 * self.rng.random(n)
        self.patterns: list[tuple[np.ndarray, np.ndarray] | None] = [None] * n
        self.inverse = self.prices = np.zeros(0)
        self.most = float(self.used @ self.lengths) / capacity

    def filled(self) -> float:
        return sum(x for x, p in zip(self.used.tolist(), self.patterns) if p)

    def _enter(self, kinds: np.ndarray, copies: np.ndarray, pattern: bool) -> None:
        """Bring a column into the basis, in place of the one that runs out first."""
        step = self.inverse[:, kinds] @ copies
        falls = np.flatnonzero(step > 1e-9)
        leaving = falls[(self.used[falls] / step[falls]).argmin()]
        amount, row = max(self.used[leaving] / step[leaving], 0), self.inverse[leaving] / step[leaving]
        self.prices += (pattern - self.prices[kinds] @ copies) * row
        self.used -= amount * step
        self.used[leaving] = amount
        moved, columns = np.flatnonzero(np.abs(step) > 1e-12), np.flatnonzero(row)
        self.inverse[np.ix_(moved, columns)] -= np.outer(step[moved], row[columns])
        self.inverse[leaving] = row
        self.patterns[leaving] = (kinds, copies) if pattern else None

    def _around_each(self, best: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, longest first, the best pattern that has it."""
        for k in range(len(self.lengths) - 1, -1, -1):
            room = self.capacity - int(self.lengths[k])
            if np.isfinite(best[room]):
                items = [k]
                while room:
                    items.append(int(last[room]))
                    room -= int(self.lengths[items[-1]])
                yield np.unique(items, return_counts=True)

    def start(self) -> None:
        """Use random patterns of what is left, with long and frequent lengths likelier, while there are any."""
        left, gain = self.used.copy(), self.most
        noise = self.rng.gumbel(size=3 * len(left))
        while gain > TOLERANCE * self.most:
            gain = 0.0
            score = np.where(left > 0.5, np.log(np.maximum(left, 0.5)) + 40 * self.lengths / self.capacity, -np.inf)

            def choose(before: np.ndarray) -> np.ndarray:
                at = self.rng.integers(2 * len(noise) // 3)
                chance = noise[at:at + len(before)] + score[:len(before)]
                return np.where(np.isfinite(before) & np.isfinite(chance), -chance, np.inf)

            for kinds, copies in self._around_each(*fillings(self.lengths, self.capacity, choose)):
                out = kinds[(left[kinds] / copies).argmin()]
                times = (left[kinds] / copies).min()
                if times >= 1:
                    left[kinds] -= copies * times
                    self.used[out], self.patterns[out], left[out] = times, (kinds, copies), 0
                    gain += times
        free = [p is None for p in self.patterns]
        self.used[free] = left[free]

    def improve(self) -> None:
        """Add the patterns that are cheap at the present prices, until that gains little."""
        before = -np.inf
        if self.filled() < (1 - TOLERANCE) * self.most:
            basis = np.eye(len(self.used))
            for k, pattern in enumerate(self.patterns):
                if pattern:
                    basis[k, k] = 0
                    basis[pattern[0], k] = pattern[1]
            self.inverse = np.linalg.inv(basis)
            self.prices = self.inverse[[p is not None for p in self.patterns]].sum(0)
        while before + TOLERANCE * self.most < self.filled() < (1 - TOLERANCE) * self.most:
            before = self.filled()
            cost = np.maximum(self.prices, 0) + 1e-7 * self.rng.random(len(self.prices))
            best, last = fillings(self.lengths, self.capacity, lambda so_far: so_far + cost[:len(so_far)])
            found = sorted(self._around_each(best, last), key=lambda p: self.prices[p[0]] @ p[1])
            for kinds, copies in found[:JOINING]:
                if self.prices[kinds] @ copies < 1 - 1e-6:
                    self._enter(kinds, copies, True)
                cheap = int(self.prices.argmin())
                if self.prices[cheap] < -1e-6:
                    # This length is worth leaving over.
                    self._enter(np.array([cheap]), np.array([1]), False)


@dataclass
class CuttingPlan:
    """Where the documents of each length go, by their rank among those of equal length.

    Rows ``first[n]`` to ``first[n + 1]`` belong to length n: from rank ``rank`` on, ``copies``
    documents go into each sequence from ``sequence`` on, beginning at ``offset``. Ranks from
    ``placed[n]`` on are laid end to end from token ``tail[n]`` of the rest, whose sequences begin
    at the tokens ``bounds`` and are numbered from ``n_full`` on.
    """

    first: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    placed: np.ndarray
    tail: np.ndarray
    bounds: np.ndarray
    n_full: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pieces of all documents: each one's document, start, length, sequence and offset."""
        whole = np.flatnonzero(ranks < self.placed[lengths])
        n, rank = lengths[whole], ranks[whole]
        key = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)) * 2**44 + self.rank
        row = np.searchsorted(key, n * 2**44 + rank, "right") - 1
        share, copy = np.divmod(rank - self.rank[row], self.copies[row])
        pieces = np.stack((whole, np.zeros_like(whole), n, self.sequence[row] + share, self.offset[row] + copy * n))
        rest = np.flatnonzero(ranks >= self.placed[lengths])
        begin = self.tail[lengths[rest]] + (ranks[rest] - self.placed[lengths[rest]]) * lengths[rest]
        end = begin + lengths[rest]
        low, high = np.searchsorted(self.bounds, begin, "right") - 1, np.searchsorted(self.bounds, end, "left")
        owner = np.repeat(np.arange(len(rest)), high - low)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[owner]
        start, stop = np.maximum(self.bounds[at], begin[owner]), np.minimum(self.bounds[at + 1], end[owner])
        parts = np.stack((rest[owner], start - begin[owner], stop - start, self.n_full + at, start - self.bounds[at]))
        return tuple(np.concatenate((pieces, parts), axis=1))


def plan_cuts(counts: np.ndarray, capacity: int) -> CuttingPlan:
    """Fill sequences of ``capacity`` tokens from ``counts[n]`` documents of each length n up to it."""
    left = counts.astype(np.int64).copy()
    n_full, before = int(left[capacity]), -1
    rows: list[tuple[int, ...]] = [(capacity, 0, 1, 0, 0)]
    placed = np.zeros(capacity + 1, np.int64)
    placed[capacity], left[capacity], left[0] = n_full, 0, 0
    # The first pass fills nearly all sequences that can be full. The others end when they add few.
    while left.any() and n_full * 1000 > before * 1001:
        before = n_full
        program = FullSequences(left, capacity)
        program.start()
        program.improve()
        for pattern, used in zip(program.patterns, program.used.tolist()):
            if not pattern:
                continue
            lengths, copies = program.lengths[pattern[0]], pattern[1]
            times = min(int(used + 0.01), int((left[lengths] // copies).min()))
            if times > 0:
                offsets = np.cumsum(lengths * copies) - lengths * copies
                rows += zip(lengths.tolist(), placed[lengths].tolist(), copies.tolist(), [n_full] * len(lengths), offsets.tolist())
                placed[lengths] += copies * times
                left[lengths] -= copies * times
                n_full += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    tokens = left * np.arange(capacity + 1)
    total = int(tokens.sum())
    ends = [2**b for b in range(capacity.bit_length(), -1, -1) if total % capacity >> b & 1]
    bounds = np.cumsum([0, *[capacity] * (total // capacity), *ends])
    return CuttingPlan(np.searchsorted(table[:, 0], np.arange(capacity + 2)), *table[:, 1:].T.copy(), placed,
                       np.cumsum(tokens) - tokens, bounds, n_full)


PIECE = "doc_id LONG, digest LONG, start LONG, length LONG, ids_crc32 LONG, doc_tokens LONG"


def _encoded(texts: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Full sequences of each text, and what is left of it, as rows of ``PIECE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                encoded = encoder(vocabulary).encode(part.column("text").to_pylist())
                for key, digest, ids in zip(part.column("doc_id").to_pylist(), part.column("digest").to_pylist(), encoded):
                    ids += end_id.to_bytes(4, "little")
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((key, digest, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["doc_id", "digest", "start", "length", "ids_crc32", "doc_tokens"])

    return texts.mapInArrow(run, PIECE)


def with_ids(pieces: DataFrame, texts: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``pieces`` with their token ids as little-endian unsigned 32-bit integers in ``ids``.

    ``texts`` are the rows of ``keyed_texts`` that the pieces come from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                column = part.column("text").to_pylist()
                distinct = list(dict.fromkeys(column))
                ids = dict(zip(distinct, encoder(vocabulary).encode(distinct)))
                end = end_id.to_bytes(4, "little")
                cuts = zip(column, part.column("start").to_pylist(), part.column("length").to_pylist())
                own = [(ids[text] + end)[4 * start:4 * (start + length)] for text, start, length in cuts]
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(own, pa.binary())], [*rest.schema.names, "ids"])

    # Most texts are not among these pieces, and stay where they are.
    used = (flag_members(texts, F.col("digest"), pieces.select("digest"), "used").filter("used")
            .groupBy(F.col("doc_id").alias("text_id"), F.col("digest").alias("text_digest")).agg(F.first("text").alias("text")))
    joined = pieces.join(used, F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("digest") == F.col("text_digest")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return joined.select(*pieces.columns, "text").mapInArrow(run, f"{schema}, ids BINARY")


def keyed_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (null is empty) and its hash ``digest``, by which pieces find their text again."""
    texts = df.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text"))
    return texts.withColumn("digest", F.xxhash64("text"))


def fill_sequences(texts: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Deal the tokens of all ``keyed_texts`` to sequences without padding, and cut few documents.

    Each document ends with ``end_id``. One row per piece: ``doc_id``, ``digest``, ``start`` (in the
    document), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` there. All
    sequences have ``capacity`` tokens but the last ones, whose sizes are powers of two. An empty
    text is its end token. Rows that repeat a key are documents of their own; no rows give none.
    """
    pieces = cut(_encoded(texts, vocabulary, end_id, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = texts.sparkSession.sparkContext.broadcast(plan_cuts(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            row, start, length, sequence, offset = plan.value.place(lengths, batch.column("rank").to_numpy())
            taken = batch.take(pa.array(row))
            whole = length == lengths[row]
            crc = pa.array(taken.column("ids_crc32").to_numpy(), mask=~whole)
            yield pa.RecordBatch.from_arrays(
                [taken.column("doc_id"), taken.column("digest"), pa.array(taken.column("start").to_numpy() + start),
                 pa.array(length), crc, taken.column("doc_tokens"), pa.array(sequence), pa.array(offset)],
                ["doc_id", "digest", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    ranked = number_within(pieces, "length", ["doc_id", "digest", "start"], "rank", rows=int(counts.sum()))
    dealt = cut(ranked.select(*pieces.columns, "rank").mapInArrow(run, f"{PIECE}, sequence_id LONG, offset LONG"))
    parts = with_ids(dealt.filter("ids_crc32 is null"), texts, vocabulary, end_id).withColumn("ids_crc32", F.crc32("ids"))
    return dealt.filter("ids_crc32 is not null").unionByName(parts.drop("ids"))


def run_full_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into full training sequences of ``capacity`` tokens."""
    texts = keyed_texts(read_documents(spark, folder))
    return fill_sequences(texts, tokenizer_path("byte_bpe_50k.json", tokenizers), 1, capacity).drop("digest")
