"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word's input is the sum of a vector for the word and the
mean of the vectors for its character n-grams, both from hashed tables, so unseen forms of known
stems are understood. A forward and a backward recurrence run over the window, attention weighs
their states, and a linear layer gives the window's logit. Windows overlap by half and cover the
whole text, whose score is that of its most toxic window.

Training runs in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import read_documents, text_of, with_row
from stumpline.llm.words import BY_PUNCTUATION, mix, text_bytes, text_slices, words_of

WINDOW, STRIDE = 48, 24
WIDTH, HIDDEN = 12, 8
TABLE = 2**14
#: Bytes in a character n-gram; the byte before a word counts as its first.
GRAMS = (4, 6)
#: Labelled texts to learn from, half of them toxic where there are enough.
SAMPLE_TEXTS = 3000
#: Windows that a text teaches with: of a toxic one those whose words speak most for it, of others any.
TAUGHT_WINDOWS = 4
#: Windows that must speak for a rare word before its vector starts out as toxic.
PRIOR = 20


@dataclass
class WordInputs:
    """Distinct words of a batch with their table rows, and which of them stands at each place."""

    at: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_rows: np.ndarray
    rows: np.ndarray


def word_inputs(column: pa.Array) -> WordInputs:
    found = words_of(column, BY_PUNCTUATION)
    _, first, at = np.unique(found.hashes, return_index=True, return_inverse=True)
    data, _ = text_bytes(column)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    starts, sizes = found.starts[first], found.ends[first] - found.starts[first]
    parts, owners = [], []
    for n in GRAMS:
        # Grams begin at the mark before the word; a short word has one with all of it.
        counts = np.maximum(sizes + 2 - n, 1)
        owner = np.repeat(np.arange(len(first)), counts)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) - 1
        code = np.full(len(owner), n, np.uint64)
        for k in range(n):
            inside = (begin + k >= 0) & (begin + k < sizes[owner])
            byte = lower[np.minimum(starts[owner] + np.maximum(begin + k, 0), max(0, len(lower) - 1))] if len(lower) else code
            code = code * np.uint64(257) + np.where(inside, byte, np.uint64(1))
        parts.append((mix(code) % np.uint64(TABLE)).astype(np.int64))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return WordInputs(at, (found.hashes[first] % np.uint64(TABLE)).astype(np.int64), np.concatenate(parts)[order],
                      np.searchsorted(owner[order], np.arange(len(first) + 1)), found.rows)


def windows_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, size and text of all windows over texts with these word bounds."""
    sizes = np.diff(rows)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The last window of a long text ends with it.
    start = np.minimum(number * STRIDE, np.maximum(0, sizes[text] - WINDOW))
    return rows[:-1][text] + start, np.minimum(sizes[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values for each of ``n`` rows."""
    out = np.zeros((n, values.shape[1]), np.float32)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        out[rows[order][first]] = np.add.reduceat(values[order], first)
    return out


def _pick_words(inputs: WordInputs, chosen: np.ndarray) -> WordInputs:
    """The table rows of some of the distinct words."""
    counts = np.diff(inputs.gram_rows)[chosen]
    bounds = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(inputs.gram_rows[:-1][chosen] - bounds[:-1], counts) + np.arange(bounds[-1])
    return WordInputs(inputs.at[:0], inputs.words[chosen], inputs.grams[at], bounds, inputs.rows[:0])


class Network:
    """Parameters by name; the recurrences of both directions are stacked in the first axis."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": draw(TABLE, WIDTH, scale=0.05), "gram": draw(TABLE, WIDTH, scale=0.05),
                  "input": draw(2, WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                  "state": draw(2, HIDDEN, 3 * HIDDEN), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
                  "shift": np.zeros(1, np.float32)}

    def vectors(self, inputs: WordInputs) -> np.ndarray:
        """A vector for each distinct word."""
        if not len(inputs.words):
            return np.zeros((1, WIDTH), np.float32)
        grams = np.add.reduceat(self.p["gram"][inputs.grams], inputs.gram_rows[:-1])
        return self.p["word"][inputs.words] + grams / np.diff(inputs.gram_rows)[:, None]

    def logits(self, vectors: np.ndarray, places: np.ndarray, real: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Logits of windows. ``places``: row of ``vectors`` by step and window; ``real``: not padding.

        ``kept`` receives what the way back needs.
        """
        steps, n = places.shape
        table = vectors @ self.p["input"] + self.p["bias"]
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((steps, 2, n, HIDDEN), np.float32)
        for t in range(steps):
            x = np.stack((table[0][places[t]], table[1][places[-1 - t]]))
            on = np.stack((real[t], real[-1 - t]))[:, :, None]
            u = h @ self.p["state"]
            gates = _sigmoid(x[:, :, :2 * HIDDEN] + u[:, :, :2 * HIDDEN])
            keep, reset = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
            new = np.tanh(x[:, :, 2 * HIDDEN:] + reset * u[:, :, 2 * HIDDEN:])
            if kept is not None:
                kept.append((h, u[:, :, 2 * HIDDEN:], keep, reset, new, on))
            h = h + on * (1 - keep) * (new - h)
            states[t] = h
        both = np.concatenate((states[:, 0], states[::-1, 1]), axis=2)
        weight = np.where(real, both @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * both).sum(0)
        if kept is not None:
            kept.append((both, weight, pooled))
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, vectors: np.ndarray, places: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, with that of the word vectors under ``vectors``."""
        kept: list = []
        error = (_sigmoid(self.logits(vectors, places, real, kept)) - target) / len(target)
        both, weight, pooled = kept.pop()
        g = {"out": pooled.T @ error, "shift": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = weight * ((both - pooled) * to_pooled).sum(2)
        g["attend"] = np.einsum("tn,tnd->d", to_weight, both)
        to_both = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["attend"]
        g["state"] = np.zeros_like(self.p["state"])
        to_inputs = np.empty((2, *places.shape, 3 * HIDDEN), np.float32)
        to_h = np.zeros((2, places.shape[1], HIDDEN), np.float32)
        for t in range(len(places) - 1, -1, -1):
            h, u_new, keep, reset, new, on = kept.pop()
            to_h = to_h + np.stack((to_both[t, :, :HIDDEN], to_both[-1 - t, :, HIDDEN:]))
            moved = to_h * on
            to_new = moved * (1 - keep) * (1 - new**2)
            to_keep = moved * (h - new) * keep * (1 - keep)
            to_reset = to_new * u_new * reset * (1 - reset)
            to_u = np.concatenate((to_keep, to_reset, to_new * reset), axis=2)
            to_x = np.concatenate((to_keep, to_reset, to_new), axis=2)
            g["state"] += h.transpose(0, 2, 1) @ to_u
            to_inputs[0, t], to_inputs[1, -1 - t] = to_x
            to_h = to_h - moved * (1 - keep) + to_u @ self.p["state"].transpose(0, 2, 1)
        to_table = np.stack([_sums(places.ravel(), x.reshape(-1, 3 * HIDDEN), len(vectors)) for x in to_inputs])
        g["bias"] = to_table.sum(1, keepdims=True)
        g["input"] = vectors.T @ to_table
        g["vectors"] = (to_table @ self.p["input"].transpose(0, 2, 1)).sum(0)
        return g


def fit(texts: list[str], labels: np.ndarray, owners: np.ndarray, epochs: int = 4, batch: int = 128,
        rate: float = 0.005) -> Network:
    """Train on windows of texts, by Adam. ``owners`` tells which windows come from the same text.

    Not all windows of a toxic text are toxic: those count whose words say so about as much as
    those of any other window of the text.
    """
    net, rng = Network(), np.random.default_rng(2)
    inputs = word_inputs(pa.array(texts, pa.string()))
    start, size, text = windows_of(inputs.rows)
    places, real = _places(inputs, start, size)
    target = labels[text].astype(np.float32)
    _start_from_odds(net, inputs, places, target)
    _, owner = np.unique(owners[text], return_inverse=True)
    evidence = np.sort(net.vectors(inputs)[:, 0][places], 0)[-2:].mean(0)
    most = np.full(owner.max(initial=0) + 1, -np.inf)
    np.maximum.at(most, owner, evidence)
    used_windows = (target == 0) | (evidence >= most[owner] - 0.5)
    places, real, target = places[:, used_windows], real[:, used_windows], target[used_windows]
    _start_from_odds(net, inputs, places, target)
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(target))
        for at in np.split(order, range(batch, len(order), batch)):
            used, place = np.unique(places[:, at], return_inverse=True)
            own = _pick_words(inputs, used)
            g = net.gradients(net.vectors(own), place.reshape(places[:, at].shape), real[:, at], target[at])
            to_word, counts = g.pop("vectors"), np.diff(own.gram_rows)
            g["word"] = _sums(own.words, to_word, TABLE)
            g["gram"] = _sums(own.grams, np.repeat(to_word / counts[:, None], counts, 0), TABLE)
            step += 1
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v * v - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                net.p[k] -= np.float32(rate * (1 - epoch / epochs)) * move
    return net


def _start_from_odds(net: Network, inputs: WordInputs, places: np.ndarray, target: np.ndarray) -> None:
    """Set the first number of all vectors to how much likelier they are in toxic windows.

    A word counts once in a window. ``PRIOR`` further windows of the usual mix keep rare ones near 0.
    """
    n = len(inputs.words)
    window, word = np.divmod(np.unique(np.arange(places.shape[1]) * n + places), n)
    toxic, times = np.bincount(word, target[window], n), np.bincount(word, minlength=n)
    rate = target.mean()
    of_gram = np.repeat(np.arange(n), np.diff(inputs.gram_rows))
    for name, rows, own in (("word", inputs.words, slice(None)), ("gram", inputs.grams, of_gram)):
        ones, all_ = np.bincount(rows, toxic[own], TABLE), np.bincount(rows, times[own], TABLE)
        odds = np.log((ones + PRIOR * rate) / (all_ - ones + PRIOR * (1 - rate))) - np.log(rate / (1 - rate))
        net.p[name][:, 0] = np.clip(odds, -3, 3)


def _places(inputs: WordInputs, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(WINDOW)[:, None]
    real = steps < size
    return inputs.at[np.where(real, start + steps, start)], real


@dataclass
class ToxicityModel:
    #: None where the labels were all of one kind, or there were none.
    network: Network | None
    #: Added to every logit, as the sample holds more toxic texts than there are.
    shift: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The highest probability of a window of each text; 0 without words or a network."""
        if self.network is None:
            return np.zeros(len(column))
        inputs = word_inputs(column)
        start, size, text = windows_of(inputs.rows)
        out = np.zeros(len(column))
        if len(start):
            vectors = self.network.vectors(inputs)
            for i in range(0, len(start), 4096):
                part = slice(i, i + 4096)
                logits = self.network.logits(vectors, *_places(inputs, start[part], size[part]))
                np.maximum.at(out, text[part], _sigmoid(logits + self.shift).astype(np.float64))
        return out


def train(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on texts with a label of 0 or 1; ``SAMPLE_TEXTS`` bounds how many.

    Without labels of both kinds there is nothing to tell apart, and every text scores 0.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.pmod(F.xxhash64(key), F.lit(10**6)).alias("draw"))
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(None, 0.0)
    toxic = min(counts[1], SAMPLE_TEXTS // 2)
    share = {1: toxic / counts[1], 0: min(1.0, (SAMPLE_TEXTS - toxic) / counts[0])}
    limit = F.when(F.col("label") == 1, int(share[1] * 10**6)).otherwise(int(share[0] * 10**6))
    chosen = known.filter(F.col("draw") < limit)
    rows = (df.select(F.col(key).alias("key"), text_of(text).alias("text"))
            .join(F.broadcast(chosen.select("key", "label").dropDuplicates(["key"])), "key").select("text", "label", F.xxhash64("key").alias("owner")))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2_000_000):
                found = words_of(part.column("text"), BY_PUNCTUATION)
                row = np.repeat(np.arange(len(part)), np.diff(found.rows))
                row, word = np.divmod(np.unique(row * TABLE + (found.hashes % np.uint64(TABLE)).astype(np.int64)), TABLE)
                texts = np.bincount(word, minlength=TABLE)
                toxic_texts = np.bincount(word, part.column("label").to_numpy()[row], TABLE).astype(np.int64)
                seen = np.flatnonzero(texts)
                yield pa.record_batch([pa.array(seen), pa.array(toxic_texts[seen]), pa.array(texts[seen])], names=["word", "toxic", "texts"])

    counted = (rows.mapInArrow(count_words, "word LONG, toxic LONG, texts LONG").groupBy("word")
               .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).toArrow())
    word, ones, times = (counted.column(c).to_numpy() for c in ("word", "toxic", "texts"))
    odds, rate = np.zeros(TABLE), share[1] * counts[1] / (share[1] * counts[1] + share[0] * counts[0])
    odds[word] = np.log((ones + PRIOR * rate) / (times - ones + PRIOR * (1 - rate))) - np.log(rate / (1 - rate))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2_000_000):
                found = words_of(part.column("text"), BY_PUNCTUATION)
                data = text_bytes(part.column("text"))[0].tobytes()
                start, size, row = windows_of(found.rows)
                own = odds[(found.hashes % np.uint64(TABLE)).astype(np.int64)]
                steps = np.arange(WINDOW)[:, None]
                evidence = np.where(steps < size, own[np.where(steps < size, start + steps, start)], -np.inf)
                most = np.maximum(np.sort(evidence, 0)[-2:], -3).mean(0)
                chance = np.random.default_rng(3).random(len(row))
                order = np.lexsort((chance, np.where(part.column("label").to_numpy()[row] == 1, -most, 0), row))
                rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
                order = order[rank < TAUGHT_WINDOWS]
                texts = [data[found.starts[a]:found.ends[a + n - 1]].decode() for a, n in zip(start[order], size[order])]
                chosen_rows = pa.array(row[order])
                yield pa.record_batch([pa.array(texts, pa.string()), *(part.column(c).take(chosen_rows) for c in ("label", "owner"))],
                                      names=["text", "label", "owner"])

    windows = rows.mapInArrow(pick, "text STRING, label INT, owner LONG").toArrow()
    network = fit(windows.column("text").to_pylist(), *(windows.column(c).to_numpy() for c in ("label", "owner")))
    return ToxicityModel(network, float(np.log(share[0] / share[1])))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` without its text, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and wordless texts score 0. An empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [F.col(f"`{c}`") for c in df.columns if c != text and c.lower() not in ("score", "predicted")]
    given = df.select(F.struct(*others).alias("row"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1_000_000):
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(shared.value.scores(part.column("text")))],
                                                 ["row", "score"])

    found = given.mapInArrow(run, with_row(given, "score DOUBLE"))
    return found.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a network trained on four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = train(docs, labels.filter(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
