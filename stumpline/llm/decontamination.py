"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that some item holds. Each document's words stream
through it, which gives the length of the longest such run ending at every word. Runs of at
least ``window`` words, or a whole shorter item, are hits.

Words are compared by 64-bit hashes of their letters and digits, A-Z as a-z. Null and wordless
texts have no hits, nor do wordless items match anything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpline.llm.tables import free_name, numbered, own_columns, read_documents
from stumpline.llm.words import BY_PUNCTUATION, Words, text_slices, words_of

#: Text bytes of the items in one automaton (about 60 bytes of memory for each word). A larger
#: benchmark is split over several automata, and the documents pass through each.
AUTOMATON_BYTES = 16_000_000
_FILTER_BITS = 2**20
#: Columns that ``find_contamination`` adds.
ADDED = ("n_words", "hit_spans", "hit_items")


@dataclass
class Hits:
    """Which words of a batch are hit, and for each text the items whose windows occur."""

    words: Words
    hit: np.ndarray
    items: list[list[int]]


class ItemAutomaton:
    """Suffix automaton over several word sequences, kept in arrays."""

    def __init__(self, items: list[np.ndarray], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
        self.seen = np.zeros(_FILTER_BITS, bool)
        self.seen[self.vocabulary % np.uint64(_FILTER_BITS)] = True
        sequences = [np.searchsorted(self.vocabulary, x) for x in items]
        self.shortest = min([window, *(len(x) for x in items if len(x))])
        self._build([x.tolist() for x in sequences])
        self._mark_windows(sequences)

    def _build(self, sequences: list[list[int]]) -> None:
        following: list[dict[int, int]] = [{}]
        length, link = [0], [-1]

        def split(p: int, word: int, q: int) -> int:
            """A state for the runs of ``q`` that are one word longer than those of ``p``."""
            following.append(dict(following[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = len(length) - 1
            while p >= 0 and following[p].get(word) == q:
                following[p][word] = link[q]
                p = link[p]
            return link[q]

        for sequence in sequences:
            state = 0
            for word in sequence:
                p, q = state, following[state].get(word)
                if q is not None:
                    state = q if length[q] == length[p] + 1 else split(p, word, q)
                    continue
                state = len(length)
                following.append({})
                length.append(length[p] + 1)
                link.append(0)
                while p >= 0 and word not in following[p]:
                    following[p][word] = state
                    p = link[p]
                if p >= 0:
                    q = following[p][word]
                    link[state] = q if length[q] == length[p] + 1 else split(p, word, q)
        self.length, self.link = np.array(length), np.array(link)
        edges = sorted((s * len(self.vocabulary) + w, to) for s, own in enumerate(following) for w, to in own.items())
        self.edges, self.targets = np.array([*edges, (2**62, 0)], np.int64).T.copy()

    def _mark_windows(self, sequences: list[np.ndarray]) -> None:
        """For each state, the items that have its window, and the short items that end there."""
        self.window_items: dict[int, set[int]] = {}
        self.short_items: dict[int, list[tuple[int, int]]] = {}
        for item, sequence in enumerate(sequences):
            if not len(sequence):
                continue
            states, lengths = self.run(sequence, np.array([0]), np.array([len(sequence)]))
            if len(sequence) < self.window:
                top = self._at_length(states[-1:], len(sequence))[0]
                self.short_items.setdefault(int(top), []).append((len(sequence), item))
            else:
                for state in self._at_length(states[lengths >= self.window], self.window):
                    self.window_items.setdefault(int(state), set()).add(item)

    def _at_length(self, states: np.ndarray, length: int) -> np.ndarray:
        """The states of the last ``length`` words, from those of longer runs."""
        states = states.copy()
        while (up := self.length[self.link[states]] >= length).any():
            states[up] = self.link[states[up]]
        return states

    def run(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State and length of the longest known run ending at each word of several sequences.

        All sequences move on by one word at a time together. Words are vocabulary numbers.
        """
        all_states, all_lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        state, length = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for step in range(sizes[0] if len(sizes) else 0):
            active = np.searchsorted(-sizes, -step, "left")
            at = starts[:active] + step
            open_ = np.arange(active)
            while len(open_):
                edge = state[open_] * len(self.vocabulary) + words[at[open_]]
                found = np.searchsorted(self.edges, edge)
                known = self.edges[found] == edge
                state[open_[known]] = self.targets[found[known]]
                length[open_[known]] += 1
                open_ = open_[~known]
                state[open_] = self.link[state[open_]]
                length[open_] = self.length[state[open_]]
            all_states[at], all_lengths[at] = state[:active], length[:active]
        return all_states, all_lengths

    def hits(self, words: Words) -> Hits:
        """Match all texts of a batch."""
        hit_items: list[list[int]] = [[] for _ in range(len(words.rows) - 1)]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        maybe = np.flatnonzero(self.seen[words.hashes % np.uint64(_FILTER_BITS)])
        if len(maybe) and len(self.vocabulary):
            number = np.searchsorted(self.vocabulary, words.hashes[maybe])
            number[number == len(self.vocabulary)] = 0
            known = self.vocabulary[number] == words.hashes[maybe]
            maybe, number = maybe[known], number[known]
        if len(maybe) and len(self.vocabulary):
            row = np.searchsorted(words.rows, maybe, "right") - 1
            breaks = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(row) != 0)) + 1
            starts = np.concatenate(([0], breaks))
            sizes = np.diff(np.concatenate((starts, [len(maybe)])))
            long = sizes >= self.shortest
            states, lengths = self.run(number, starts[long], sizes[long])
            ends = np.flatnonzero(lengths >= self.window)
            np.add.at(change, maybe[ends] - self.window + 1, 1)
            np.add.at(change, maybe[ends] + 1, -1)
            pairs = np.unique(np.stack([row[ends], self._at_length(states[ends], self.window)]), axis=1)
            for text, state in pairs.T.tolist():
                hit_items[text].extend(self.window_items[state])
            for end in np.flatnonzero(lengths >= self.shortest) if self.short_items else ():
                state = int(states[end])
                while state > 0:
                    for size, item in self.short_items.get(state, ()):
                        if size <= lengths[end]:
                            change[maybe[end] - size + 1] += 1
                            change[maybe[end] + 1] -= 1
                            hit_items[row[end]].append(item)
                    state = int(self.link[state])
        return Hits(words, np.cumsum(change[:-1]) > 0, [sorted(set(x)) for x in hit_items])


def _automata(items: DataFrame, item: str, text: str, window: int) -> list[tuple[list, ItemAutomaton]]:
    """The items' ids and automaton, for each part of the benchmark that has a bounded size."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_BYTES))
    part = F.pmod(F.xxhash64(F.col(item).cast("string"), F.col(text)), F.lit(parts))
    found = []
    for k in range(parts):
        rows = items.filter(part == k).select(F.col(item).cast("string"), F.col(text)).collect()
        words = words_of(pa.array([r[1] for r in rows], pa.string()), BY_PUNCTUATION)
        sequences = [words.hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
        found.append(([r[0] for r in rows], ItemAutomaton(sequences, window)))
    return found


def _spans(hits: Hits, row: int) -> list[dict[str, int]]:
    """The hit spans of one text, as word numbers and byte places; ends are exclusive."""
    first, last = hits.words.rows[row], hits.words.rows[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hits.hit[first:last].astype(np.int8), [0]))))
    base = hits.words.offsets[row]
    return [{"word": int(a), "words": int(b - a), "start": int(hits.words.starts[first + a] - base),
             "end": int(hits.words.ends[first + b - 1] - base)} for a, b in edges.reshape(-1, 2)]


SPANS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("word", "words", "start", "end")]))


def find_contamination(df: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``hit_spans`` and ``hit_items`` (ids as text, sorted) added.

    New columns replace input columns of the same names. Spans of one text don't overlap.
    """
    df = df.drop(*ADDED)
    own_names = df.columns
    df, text = numbered(df, text)
    spark = df.sparkSession
    for k, (names, automaton) in enumerate(_automata(items, item, item_text, window)):
        shared = spark.sparkContext.broadcast((names, automaton))
        more = k > 0
        given = df
        schema = T.StructType([f for f in given.schema if f.name not in ADDED]
                              + [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
                                 T.StructField("hit_items", T.ArrayType(T.StringType()))])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, more=more) -> Iterator[pa.RecordBatch]:
            names, automaton = shared.value
            for batch in batches:
                for part in text_slices(batch, text):
                    hits = automaton.hits(words_of(part.column(text), BY_PUNCTUATION))
                    own = [sorted({names[i] or "" for i in x}) for x in hits.items]
                    spans = [_spans(hits, i) if x else [] for i, x in enumerate(own)]
                    if more:
                        own = [sorted({*a, *b}) for a, b in zip(own, part.column("hit_items").to_pylist())]
                        spans = [_united(a, b) for a, b in zip(spans, part.column("hit_spans").to_pylist())]
                        part = part.drop_columns(list(ADDED))
                    kinds = pa.list_(pa.struct([(n, pa.int64()) for n in ("word", "words", "start", "end")]))
                    columns = [np.diff(hits.words.rows), pa.array(spans, kinds), pa.array(own, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns[:1]), *columns[1:]],
                                                     [*part.schema.names, *ADDED])

        df = given.mapInArrow(scan, schema)
    return df.toDF(*own_names, *ADDED)


def _united(a: list[dict[str, int]], b: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans that cover the words of both lists."""
    out: list[dict[str, int]] = []
    for span in sorted(a + b, key=lambda s: s["word"]):
        if out and span["word"] <= out[-1]["word"] + out[-1]["words"]:
            end = max(out[-1]["word"] + out[-1]["words"], span["word"] + span["words"])
            out[-1] |= {"words": end - out[-1]["word"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(dict(span))
    return out


def remove_contamination(df: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                         text: str = "text") -> DataFrame:
    """``df`` without contaminated spans, and without texts of which they cover more than a share.

    Each span that holds a run of ``window`` item words is cut out of the text. With a
    ``max_coverage`` of 0 every contaminated text goes as a whole. Other rows stay as they are.
    """
    other = {c: free_name(df, c) for c in df.columns if c.lower() in ADDED}
    found = find_contamination(df.withColumnsRenamed(other), items, window, text)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    found = found.filter((hit == 0) | (hit <= F.col("n_words") * max_coverage))
    # Byte places: the text between two spans runs from one span's end to the next one's start.
    raw = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("hit_spans", lambda s: s["end"]))
    ends = F.concat(F.transform("hit_spans", lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")),
                         lambda p: F.decode(F.substring(raw, p["a"].cast("int") + 1, (p["b"] - p["a"]).cast("int")), "UTF-8"))
    clean = F.when(F.size("hit_spans") == 0, F.col(text)).otherwise(F.array_join(pieces, ""))
    return (found.withColumn(text, clean).drop(*ADDED)
            .withColumnsRenamed({free: own for own, free in other.items()}).select(*own_columns(df)))


def run_document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words lie in passages of benchmark items, and of which items."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_contamination(docs, read_documents(spark, folder, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
