"""Language identification by error-correcting output codes over byte n-grams.

Each language has a codeword of bits, and a linear classifier over hashed byte trigrams predicts
each bit. A text gets the language whose codeword loses least against the predicted bits, each
weighted by how sure its classifier is, so a few wrong bits do no harm. A text on which two
codewords lose almost the same is flagged as ambiguous.

Bits are predicted for any text, also for random letters. So each language keeps the shares of its
trigrams, and a text is flagged as foreign if none of the languages makes its trigrams likelier, on
the whole, than equal shares of all would.

Features come from whole texts and count letters only. Null texts and those without a letter
are ``und``, with a score of 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import numbered, read_documents, text_of
from stumpline.llm.words import text_bytes, text_slices

FEATURES = 2048
#: Labelled rows that the classifiers are fitted on, shared evenly between the languages.
SAMPLE_ROWS = 4000
#: Ambiguous: the best language has less than this probability.
SURE = 0.6
#: Foreign: chance explains the text this many times better than the languages.
FAR = 20
UNKNOWN = "und"

# Letters by themselves, A-Z as a-z, and one code for everything else in ASCII.
_CODES = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalpha() else 32 for i in range(256)], np.uint32)
_CODES[128:] = np.arange(128, 256)


def trigram_shares(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each text: square roots of its hashed trigrams' shares."""
    data, offsets = text_bytes(column)
    codes = np.concatenate((_CODES[data], np.full(2, 32, np.uint32)))
    grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams >> np.uint32(32 - int(math.log2(FEATURES)))).astype(np.int64)
    out = np.zeros((len(column), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b > a:
            out[i] = np.bincount(grams[a:max(a + 1, b - 2)], minlength=FEATURES)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with few enough rows and bytes for a dense row of features each."""
    for part in text_slices(batch, text):
        for at in range(0, part.num_rows, 1000):
            yield part.slice(at, 1000)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages.

    Up to 7 languages get every split of them into two sides. More get random columns: the draw
    of several whose closest two codewords differ most.
    """
    if n <= 7:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    draws = [rng.choice([-1.0, 1.0], (n, math.ceil(10 * math.log2(n)))) for _ in range(50)]
    return max(draws, key=lambda c: -np.max(c @ c.T - 1e9 * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    #: Of each language, the logarithms of its trigrams' shares against equal ones.
    typical: np.ndarray

    def foreign(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether chance makes the trigrams of each text, of ``sizes`` bytes, far likelier than any language."""
        return (features**2 @ self.typical).max(1) * sizes < -math.log(FAR)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """A probability for each text and language."""
        bits = features @ self.weights + self.bias
        # Exponential loss of each bit against each codeword: a sure bit weighs more.
        sharp = 3.0 * np.clip(bits, -1.5, 1.5)
        loss = np.exp(-sharp) @ (self.codes.T > 0) + np.exp(sharp) @ (self.codes.T < 0)
        share = np.exp(-(loss - loss.min(1, keepdims=True)) / 2.0)
        return share / share.sum(1, keepdims=True)


def fit(features: np.ndarray, labels: list[str], ridge: float = 1e-3) -> LanguageModel:
    """Fit one least-squares classifier for each bit of the codewords."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    target = codes[[languages.index(x) for x in labels]]
    mean, middle = features.mean(0, dtype=np.float64), target.mean(0)
    # Moments of centred features, without a centred copy of them.
    spread = (features.T @ features).astype(np.float64) / len(features) - np.outer(mean, mean)
    shared = features.T @ (target - middle).astype(np.float32) / len(features)
    spread[np.diag_indices(FEATURES)] += ridge * max(np.trace(spread), 1e-9)
    weights = np.linalg.solve(spread, shared)
    own = np.array(labels)
    shares = np.stack([(features[own == x] ** 2).mean(0) for x in languages], 1)
    # One in a hundred trigrams may be any, so that unseen ones don't decide alone.
    typical = np.log(FEATURES * (0.99 * shares + 0.01 / FEATURES))
    return LanguageModel(languages, codes, weights.astype(np.float32), (middle - mean @ weights).astype(np.float32),
                         typical.astype(np.float32))


def train(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on a sample of the rows with a language and letters; bounded by ``SAMPLE_ROWS``.

    Without such rows the model knows no language, and every text is ``und``.
    """
    known = df.filter(F.col(lang).isNotNull() & has_letter(text)).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(10**6)).alias("draw"))
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.ones((1, 1)), np.zeros((FEATURES, 1), np.float32), np.zeros(1, np.float32),
                             np.ones((FEATURES, 1), np.float32))
    each = SAMPLE_ROWS / len(counts)
    limits = [(name, int(10**6 * min(1.0, each / n))) for name, n in counts.items()]
    limit = F.broadcast(df.sparkSession.createDataFrame(limits, "lang string, upto long"))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                rows = [x.tobytes() for x in trigram_shares(part.column("text"))]
                yield pa.record_batch([part.column("lang"), pa.array(rows, pa.binary())], names=["lang", "shares"])

    rows = (known.join(limit, "lang").filter("draw < upto").select("lang", "text")
            .mapInArrow(shares, "lang STRING, shares BINARY").toArrow())
    features = np.frombuffer(b"".join(rows.column("shares").to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(features, rows.column("lang").to_pylist())


def has_letter(text: str = "text") -> Column:
    return text_of(text).rlike(r"\p{L}")


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``foreign`` added, in place of such columns.

    Only texts with letters are ambiguous or foreign. An empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "ambiguous", "foreign")
    df = df.drop(*added)
    names = [*df.columns, *added]
    df, text = numbered(df, text)
    letter = "has_letter"
    schema = df.schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean").add("foreign", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part in _slices(batch, text):
                features = trigram_shares(part.column(text))
                chance = model.probabilities(features)
                known = part.column(letter).to_numpy(zero_copy_only=False)
                best, score = chance.argmax(1), chance.max(1).astype(np.float64)
                rest = part.drop_columns([letter])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(languages[np.where(known, best, -1)].astype(object), pa.string()),
                     pa.array(np.where(known, score, 0.0)), pa.array(known & (score < SURE)),
                     pa.array(known & model.foreign(features, np.diff(text_bytes(part.column(text))[1])))],
                    [*rest.schema.names, *added])

    return df.withColumn(letter, has_letter(text)).mapInArrow(run, schema).toDF(*names)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by classifiers fitted on three quarters of them."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous", "foreign")
