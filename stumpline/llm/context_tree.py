"""Language-model scores by context-tree weighting over bytes.

Each byte is coded as eight binary decisions. A tree node stands for the last 0 to ``DEPTH``
bytes and the decisions made so far in the current one, and counts the zeros and ones that
followed in the training texts. A decision's probability mixes the Krichevsky-Trofimov
estimates of all depths. The weight of a node against the nodes below it follows from how well
either would have coded the training texts.

Counting runs over all training texts: tasks count byte strings of ``DEPTH + 1``, and Spark sums
them. Contexts that end alike make a branch of the tree. Tasks build whole branches from the
counts and use all of their nodes, so the tree grows with the training texts. Where a context was
never met, the decision is left to the shorter ones, and the probabilities still add up to 1.

A text's score is the sum over its byte strings. Every task knows the results of the most frequent
strings. The others are listed, scored once each in their branches, and joined to their texts.

Texts are read with A-Z as a-z. A text's probability includes its end, so an empty one has a
score too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import cut, read_documents, text_of, with_row
from stumpline.llm.words import BY_SPACE, text_bytes, text_slices, words_of

DEPTH = 5
#: Most frequent byte strings whose results every task knows; those of all others are joined.
KNOWN_STRINGS = 2**21
#: Most frequent words that every task knows; the counts of all others are joined.
KNOWN_WORDS = 2**20
#: Byte strings that a task remembers, so that it rarely searches the known ones.
REMEMBERED = 2**22
#: Byte strings whose branches a task builds at a time; a larger branch is built by itself.
BUILT_STRINGS = 200_000
#: Items that a counting task holds before it passes them on.
HELD_COUNTS = 3_000_000
#: The token after the last word of every text.
END = np.int64(-1)
_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def byte_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end (byte 0): it and the ``DEPTH`` bytes before it, as one number.

    Before a text's start come zeros. Also returns the row bounds.
    """
    data, offsets = text_bytes(column)
    data = np.insert(_LOWER[data], offsets[1:], 0).astype(np.int64)
    offsets = offsets + np.arange(len(offsets))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= np.where(place[k:] >= k, data[:-k], 0) << (8 * k)
    return codes, offsets


class Tally:
    """Counts of 64-bit items, merged when they are taken."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, items: np.ndarray) -> None:
        self.parts.append(np.unique(items, return_counts=True))
        self.held += len(self.parts[-1][0])

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The items so far and their counts, which are then forgotten."""
        items, at = np.unique(np.concatenate([x for x, _ in self.parts]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in self.parts]), len(items)).astype(np.int64)
        self.__init__()
        return items, counts


def count_corpus(df: DataFrame, text: str = "text") -> DataFrame:
    """Counts over all texts: ``kind`` (``bytes`` or ``word``), ``item`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {"bytes": Tally(), "word": Tally()}

        def passed_on(least: int) -> Iterator[pa.RecordBatch]:
            for kind, own in tallies.items():
                if own.held > least:
                    items, counts = own.take()
                    yield pa.record_batch([pa.array(np.full(len(items), kind)), pa.array(items), pa.array(counts)],
                                          names=["kind", "item", "n"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                tallies["bytes"].add(byte_strings(part.column("text"))[0])
                words = words_of(part.column("text"), BY_SPACE).hashes.view(np.int64)
                tallies["word"].add(np.concatenate((words, np.full(part.num_rows, END))))
            yield from passed_on(HELD_COUNTS)
        yield from passed_on(0)

    return (df.select(text_of(text).alias("text")).mapInArrow(run, "kind STRING, item LONG, n LONG")
            .groupBy("kind", "item").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, four steps up, where it is exact to about 1e-8."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


@dataclass
class _Level:
    """The nodes of one depth. ``key`` is the context and, in its lowest 8 bits, the node."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    mixed: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> _Level:
        """Sum up rows of equal keys. ``below``: how well the nodes below coded, if there are any."""
        key, at = np.unique(key, return_inverse=True)
        zeros, ones = (np.bincount(at, x, len(key)) for x in (zeros, ones))
        own = coded = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        if below is None:
            return cls(key, zeros, ones, np.ones(len(key)), coded)
        # Half the weight a priori each: own estimate, or the product of the nodes below.
        below = np.bincount(at, below, len(key))
        mixed = math.log(0.5) + np.logaddexp(own, below)
        return cls(key, zeros, ones, np.exp(math.log(0.5) + own - mixed), mixed)

    def above(self, depth: int) -> _Level:
        """The nodes of the contexts with ``depth`` bytes, which leave out the oldest byte of these."""
        return self.of(self.key & ((1 << 8 * (depth + 1)) - 1), self.zeros, self.ones, self.mixed)


#: Contexts that share this many last bytes make a branch.
SHARED_BYTES = 2


def _keys(strings: np.ndarray, node: np.ndarray, depth: int) -> np.ndarray:
    """The keys of nodes in the contexts of ``depth`` bytes before each string's last."""
    return (strings >> 8 << 8 | node) & ((1 << 8 * (depth + 1)) - 1)


def build_levels(strings: np.ndarray, n: np.ndarray, least: int = 0) -> list[_Level]:
    """The nodes of depths ``least`` to ``DEPTH``, from all strings of some branches and their counts."""
    step = np.arange(8)[:, None]
    node, one = (256 | strings & 255) >> (8 - step), (strings & 255) >> (7 - step) & 1
    levels = [_Level.of(_keys(strings, node, DEPTH).ravel(), (n * (1 - one)).ravel(), (n * one).ravel())]
    for depth in range(DEPTH - 1, least - 1, -1):
        levels.append(levels[-1].above(depth))
    return levels[::-1]


def log_probabilities(strings: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Natural logarithm of the last byte's probability after the others, for each byte string.

    ``levels`` are those of depths 0 to ``DEPTH``.
    """
    total = np.zeros(len(strings))
    for step in range(8):
        node, bit = (256 | strings & 255) >> (8 - step), (strings & 255) >> (7 - step) & 1
        one, left, last = np.zeros(len(strings)), np.ones(len(strings)), np.full(len(strings), 0.5)
        for depth, level in enumerate(levels):
            if not len(level.key):
                break
            key = _keys(strings, node, depth)
            place = np.minimum(np.searchsorted(level.key, key), len(level.key) - 1)
            known = level.key[place] == key
            zeros, ones = level.zeros[place], level.ones[place]
            last = np.where(known, (ones + 0.5) / (zeros + ones + 1), last)
            share = left * np.where(known, level.own[place], 0)
            one += share * last
            left -= share
        one += left * last
        total += np.log(np.where(bit == 1, one, 1 - one))
    return total


def _by_branch(strings: DataFrame) -> DataFrame:
    branch = F.col("item").bitwiseAND(F.lit(((1 << 8 * SHARED_BYTES) - 1) << 8))
    return strings.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by ``branch``, in tables of about ``BUILT_STRINGS`` that split no branch."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        last = batch.column("branch")[batch.num_rows - 1].as_py()
        if rows >= BUILT_STRINGS and held[0].column("branch")[0].as_py() != last:
            table = pa.Table.from_batches(held)
            end = int(np.searchsorted(table.column("branch").to_numpy(), last))
            yield table.slice(0, end)
            held, rows = table.slice(end).to_batches(), table.num_rows - end
    if held:
        yield pa.Table.from_batches(held)


def shared_levels(strings: DataFrame) -> list[_Level]:
    """The nodes above all branches, from the counts of byte strings (``item``, ``n``).

    There are at most 255 for each context of fewer than ``SHARED_BYTES`` bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_branches(batches):
            level = build_levels(*(rows.column(c).to_numpy() for c in ("item", "n")), SHARED_BYTES)[0]
            yield pa.record_batch([pa.array(x) for x in (level.key & ((1 << 8 * SHARED_BYTES) - 1), level.zeros, level.ones, level.mixed)],
                                  names=["key", "zeros", "ones", "mixed"])

    sums = (_by_branch(strings).mapInArrow(run, "key LONG, zeros DOUBLE, ones DOUBLE, mixed DOUBLE")
            .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")]).toArrow())
    levels = [_Level.of(*(sums.column(c).to_numpy() for c in ("key", "zeros", "ones", "mixed")))]
    for depth in range(SHARED_BYTES - 2, -1, -1):
        levels.append(levels[-1].above(depth))
    return levels[::-1]


def score_strings(strings: DataFrame, shared: list[_Level]) -> DataFrame:
    """``item`` and ``score``, the logarithm of its probability to base 10, of the ``wanted`` byte strings.

    ``strings`` has all strings of the training texts with their counts ``n``. Wanted ones that
    were not met there come in rows of their own, where ``n`` is 0.
    """
    above = strings.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_branches(batches):
            item, n = (rows.column(c).to_numpy() for c in ("item", "n"))
            wanted = np.sort(item[rows.column("wanted").to_numpy()])
            if len(wanted):
                levels = above.value + build_levels(item[n > 0], n[n > 0], SHARED_BYTES)
                yield pa.record_batch([pa.array(wanted), pa.array(log_probabilities(wanted, levels) / math.log(10))], names=["item", "score"])

    return _by_branch(strings).mapInArrow(run, "item LONG, score DOUBLE")


@dataclass
class KnownStrings:
    """Byte strings in order, and their scores."""

    strings: np.ndarray
    scores: np.ndarray
    #: Strings and their scores by a hash of the string; made by the first use.
    memory: tuple[np.ndarray, np.ndarray] | None = None

    def look_up(self, strings: np.ndarray) -> np.ndarray:
        """The score of each string, NaN where it is not known."""
        if self.memory is None:
            self.memory = np.full(REMEMBERED, -1, np.int64), np.zeros(REMEMBERED)
        held, scores = self.memory
        place = ((strings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
        found = scores[place]
        missing = np.flatnonzero(held[place] != strings)
        if len(missing) and len(self.strings):
            new, first, at = np.unique(strings[missing], return_index=True, return_inverse=True)
            near = np.minimum(np.searchsorted(self.strings, new), len(self.strings) - 1)
            own = np.where(self.strings[near] == new, self.scores[near], np.nan)
            found[missing] = own[at]
            slot = place[missing[first]]
            held[slot], scores[slot] = new, own
        elif len(missing):
            found[missing] = np.nan
        return found


@dataclass
class FrequentWords:
    """Counts of the most frequent words, and the totals of all."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def log_share(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _least_count(sizes: list[tuple[int, int]], most: int) -> int:
    """The smallest count whose items, with those of larger counts, are ``most`` at most."""
    kept, least = 0, 2**62
    for n, k in sizes:
        if kept + k > most:
            break
        kept, least = kept + k, n
    return least


def _sizes(items: DataFrame) -> list[tuple[int, int]]:
    """Each count and how many items have it, from the largest."""
    return sorted(map(tuple, items.groupBy("n").count().collect()), reverse=True)


def _frequent_words(words: DataFrame) -> tuple[FrequentWords, int]:
    """The words of more than some count, of which there are ``KNOWN_WORDS`` at most, and that count."""
    sizes = _sizes(words)
    total, distinct = sum(n * k for n, k in sizes), sum(k for _, k in sizes)
    least = _least_count(sizes, KNOWN_WORDS)
    top = words.filter(F.col("n") >= least).select("item", "n").toArrow().sort_by("item")
    return FrequentWords(top.column("item").to_numpy(), top.column("n").to_numpy(), total, distinct), least


def _known_strings(strings: DataFrame, shared: list[_Level]) -> KnownStrings:
    """The scores of the most frequent byte strings, of which there are ``KNOWN_STRINGS`` at most."""
    least = _least_count(_sizes(strings), KNOWN_STRINGS)
    top = score_strings(strings.withColumn("wanted", F.col("n") >= least), shared).toArrow().sort_by("item")
    return KnownStrings(top.column("item").to_numpy(), top.column("score").to_numpy())


def score_texts(df: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with these columns about it, learning from the ``training`` texts:

    ``n_tokens``, ``n_known`` (met in training), ``train_tokens``, ``base_score`` (of a smoothed
    word-frequency model), ``score`` (of the context tree) and ``bits_per_byte``. Scores are
    log10 probabilities. New columns replace input columns of the same names.
    """
    counts = cut(count_corpus(training, text))
    strings = counts.filter("kind = 'bytes'").select("item", "n")
    above = shared_levels(strings)
    words = counts.filter("kind = 'word'").select("item", "n")
    frequent, least = _frequent_words(words)
    shared = df.sparkSession.sparkContext.broadcast((_known_strings(strings, above), frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_strings, frequent = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                column = part.column("text")
                own, rows = byte_strings(column)
                score = known_strings.look_up(own)
                other = np.isnan(score)
                others = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(other)))[rows].astype(np.int32), pa.array(own[other]))
                score = np.add.reduceat(np.where(other, 0.0, score), rows[:-1])
                found = words_of(column, BY_SPACE)
                tokens = np.insert(found.hashes.view(np.int64), found.rows[1:], END)
                ends = found.rows + np.arange(len(found.rows))
                place = np.minimum(np.searchsorted(frequent.words, tokens), max(0, len(frequent.words) - 1))
                known = frequent.words[place] == tokens if len(frequent.words) else np.zeros(len(tokens), bool)
                base = np.where(known, frequent.log_share(frequent.counts[place]) if known.any() else 0.0, 0.0)
                bounds = np.concatenate(([0], np.cumsum(~known)))[ends]
                yield pa.record_batch([part.column("row"), pa.array(np.diff(ends)), pa.array(np.add.reduceat(known, ends[:-1], dtype=np.int64)),
                                       pa.array(np.add.reduceat(base, ends[:-1])), pa.array(score), pa.array(np.diff(rows)),
                                       pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(tokens[~known])), others],
                                      names=["row", "n_tokens", "n_known", "base_score", "score", "n_bytes", "rare", "strings"])

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    others = [f"`{c}`" for c in df.columns if c != text and c.lower() not in added]
    given = df.select(F.struct(*[F.col(c) for c in others]).alias("row"), text_of(text).alias("text"))
    scored = cut(given.mapInArrow(run, with_row(
        given, "n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE, n_bytes LONG, rare ARRAY<LONG>, strings ARRAY<LONG>")).withColumn("id", F.monotonically_increasing_id()))
    # Words beyond the frequent ones: their counts are joined, and those without one were never met.
    scale = frequent.total + 0.5 * (frequent.distinct + 1)
    rare = (scored.select("id", F.explode("rare").alias("item")).join(words.filter(F.col("n") < least), "item", "left")
            .groupBy("id").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)).alias("rare_score"),
                               F.count("n").alias("rare_known")))
    # Byte strings beyond the frequent ones are scored once each, whether they were met or not.
    listed = scored.select("id", F.explode("strings").alias("item"))
    wanted = listed.select("item", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted")).distinct()
    left = (listed.join(score_strings(strings.withColumn("wanted", F.lit(False)).unionByName(wanted), above), "item")
            .groupBy("id").agg(F.sum("score").alias("other_score")))
    score = F.col("score") + F.coalesce("other_score", F.lit(0.0))
    return scored.drop("rare", "strings").join(rare, "id", "left").join(left, "id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(frequent.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score / F.col("n_bytes") * math.log2(10)).alias("bits_per_byte"))


def run_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a context tree that learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.filter(~F.col("held_out")))
