"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms. The field finds other forms of the same kinds. It works on regions around an at-sign or
many digits, cut into letters, digits and signs. A segment of such parts is scored as a whole, by
its shape, digit count, check sum and surroundings. A dynamic program over segments of bounded
length picks the boundaries and kinds that score highest together. Pattern matches always stay.

The field learns from regions with pattern matches in a bounded sample of the texts. Some matches
are rewritten for it in ways that the patterns miss.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import read_documents, text_of, with_row
from stumpline.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]
#: Longest segment, in parts.
LONGEST = 20
FEATURES = 2**12
#: Texts with candidates that the field learns from.
SAMPLE_TEXTS = 1500
#: Extracts of a sampled text that the field learns from.
EXTRACTS = 4
#: A segment must beat its parts standing alone by this much.
MARGIN = 2.0

# An address begins at the run before its at-sign, so texts are searched for at-signs only.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_REGION = re.compile(r"@|[0-9](?:[ ().+-]{0,3}[0-9]){6,}+")
_PART = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, kind number and end of all pattern matches, sorted."""
    found: list[Span] = []
    at = text.find("@")
    free = 0
    while at >= 0:
        after = at + 1
        if (domain := _DOMAIN.match(text, at)) and (start := _local_start(text, free, at)) < at:
            found.append((start, 0, domain.end()))
            after = free = domain.end()
        at = text.find("@", after)
    if any(d in text for d in "0123456789"):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _local_start(text: str, free: int, at: int) -> int:
    """Where the run of address characters before ``at`` begins, not before ``free``."""
    start = at
    while start > free and not _NOT_LOCAL.match(text, start - 1):
        start -= 1
    return start


@dataclass
class Region:
    """Parts of a text around a candidate, with their places."""

    parts: list[str]
    starts: list[int]


def regions(text: str) -> Iterator[Region]:
    """The parts of the text near at-signs and runs of seven or more digits.

    Surroundings that overlap make one region, so that none ends inside the next candidate.
    """
    places: list[tuple[int, int]] = []
    for m in _REGION.finditer(text):
        start = max(text.rfind(" ", max(0, m.start() - 61), max(0, m.start() - 12)) + 1, m.start() - 60)
        stop = text.find(" ", m.end() + 12, m.end() + 60)
        stop = min(len(text), m.end() + 60) if stop < 0 else stop
        while stop < len(text) and text[stop - 1].isalnum() and text[stop].isalnum() and stop < m.end() + 200:
            stop += 1
        if places and start < places[-1][1]:
            start, stop = min(start, places[-1][0]), max(stop, places[-1][1])
            places.pop()
        places.append((start, stop))
    for start, stop in places:
        parts = list(_PART.finditer(text, start, stop))
        yield Region([p[0] for p in parts], [p.start() for p in parts] + [stop])


def _shape(part: str) -> str:
    if part[0].isdigit():
        return "9" * min(len(part), 17)
    if part[0].isalpha():
        return "a"
    return " " if part.isspace() else part


@lru_cache(200_000)
def _hashed(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


def segments(parts: list[str], taken: set[int] = frozenset()) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Every segment that may be an entity, as its first part and the one after it, and its features.

    Parts in ``taken`` belong to known entities.
    """
    shapes = [_shape(p) for p in parts]
    sizes = np.cumsum([0, *(len(p) if p[0].isdigit() else 0 for p in parts)]).tolist()
    ats = np.cumsum([0, *(p == "@" for p in parts)]).tolist()
    for i, first in enumerate(shapes):
        if first == " ":
            continue
        for j in range(i + 1, min(len(parts), i + LONGEST) + 1):
            if j - 1 in taken:
                break
            digits, signs = sizes[j] - sizes[i], ats[j] - ats[i]
            if shapes[j - 1] == " " or signs > 1 or not signs and not 7 <= digits <= 19:
                continue
            own = parts[i:j]
            groups = [p for p in own if p[0].isdigit()]
            short = re.sub("(9+|a)(.)(?:(9+|a)\\2)+", "\\1\\2*", "".join(shapes[i:j]))
            names = ["shape " + "".join(shapes[i:j]), "short " + short, f"digits {digits} {signs}", f"groups {len(groups)} {signs}",
                     f"before {shapes[i - 1][:1] if i else ' '} {first[:1]}",
                     f"after {shapes[j - 1][:1]} {shapes[j][:1] if j < len(parts) else ' '}",
                     f"inside {''.join(sorted({s[:1] for s in shapes[i:j]}))}"]
            if signs:
                dots = own[own.index("@"):].count(".") if "@" in own else 0
                names.append(f"dots {min(dots, 3)} space {' ' in shapes[i:j]}")
            elif 12 <= digits:
                names.append(f"check {passes_luhn(''.join(groups))}")
            elif len(groups) == 4:
                names.append(f"bytes {all(len(g) <= 3 and int(g) <= 255 for g in groups if g.isascii())}")
            yield (i, j), np.array([_hashed(n) for n in names])


def best_segments(n: int, scores: Iterable[tuple[tuple[int, int], np.ndarray]]) -> list[tuple[int, int, int]]:
    """The segments of highest total score over ``n`` parts, where a part alone scores 0.

    ``scores`` come in the order of their first parts and are not kept, as regions can be long.
    """
    best, back = [0.0] + [-np.inf] * n, [None] * (n + 1)
    done = 0

    def pass_on(to: int) -> None:
        for k in range(done, to):
            if best[k] >= best[k + 1]:
                best[k + 1], back[k + 1] = best[k], None

    for (i, j), own in scores:
        # The part after i is settled before longer segments from i are, so equal scores leave parts alone.
        pass_on(min(i + 1, n))
        done = i + 1
        kind = int(own.argmax())
        if best[i] + own[kind] > best[j]:
            best[j], back[j] = best[i] + float(own[kind]), (i, j, kind)
    pass_on(n)
    found, j = [], n
    while j:
        if back[j]:
            found.append(back[j])
        j = back[j][0] if back[j] else j - 1
    return found[::-1]


def expected_segments(n: int, scores: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """The probability of every segment and kind, by sums over all segmentations."""
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    total = {k: np.logaddexp.reduce(v) for k, v in scores.items()}
    order = sorted(total)
    by_end = sorted(order, key=lambda k: k[1])
    at = 0
    for j in range(1, n + 1):
        ahead[j] = ahead[j - 1]
        while at < len(by_end) and by_end[at][1] == j:
            ahead[j] = np.logaddexp(ahead[j], ahead[by_end[at][0]] + total[by_end[at]])
            at += 1
    at = len(order) - 1
    for i in range(n - 1, -1, -1):
        behind[i] = behind[i + 1]
        while at >= 0 and order[at][0] == i:
            behind[i] = np.logaddexp(behind[i], total[order[at]] + behind[order[at][1]])
            at -= 1
    return {(i, j): np.exp(ahead[i] + v + behind[j] - ahead[n]) for (i, j), v in scores.items()}


def _varied(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """The text with some phone numbers and addresses written in forms that the patterns miss."""
    out, moved, at = [], [], 0
    for start, kind, end in spans:
        if start < at:
            continue
        own = text[start:end]
        if kind == 3 and rng.random() < 0.4:
            own = own.lstrip("+") if rng.random() < 0.5 else re.sub(r"^\+\d+\s*", "", own)
        elif kind == 0 and rng.random() < 0.3:
            own = own.replace("@", rng.choice([" @ ", "@ ", " @"]))
        out.append(text[at:start])
        begin = sum(map(len, out))
        out.append(own)
        moved.append((begin, kind, begin + len(own)))
        at = end
    return "".join([*out, text[at:]]), moved


def fit(texts: list[str], epochs: int = 4, rate: float = 0.3) -> np.ndarray:
    """Weights of each feature and kind, by gradient steps on the likelihood of each region."""
    rng = random.Random(5)
    examples = []
    for text in texts:
        for version in (lambda: (text, pattern_spans(text)), lambda: _varied(text, pattern_spans(text), rng)):
            own, spans = version()
            wanted = {(a, b): kind for a, kind, b in spans}
            for region in regions(own):
                found = dict(segments(region.parts))
                truth = {(i, j): wanted[key] for i, j in found if (key := (region.starts[i], region.starts[j])) in wanted}
                examples.append((len(region.parts), found, truth))
    weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 0.1)
    for _ in range(epochs):
        rng.shuffle(examples)
        for n, found, truth in examples:
            # A segment starts out unlikely, so that rare shapes need evidence.
            chance = expected_segments(n, {k: weights[f].sum(0) - MARGIN for k, f in found.items()})
            for k, features in found.items():
                slope = -chance[k]
                if k in truth:
                    slope[truth[k]] += 1.0
                if np.abs(slope).max() > 1e-3:
                    squares[features] += slope**2
                    weights[features] += rate * slope / np.sqrt(squares[features])
    return weights.astype(np.float32)


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and those together with what the field adds beside them."""
    base = pattern_spans(text)
    added = []
    for region in regions(text):
        near = [(a, b) for a, _, b in base if a < region.starts[-1] and b > region.starts[0]]
        taken = {i for a, b in near for i in range(max(0, bisect_right(region.starts, a) - 1), bisect_left(region.starts, b))}
        scores = ((k, weights[f].sum(0) - MARGIN) for k, f in segments(region.parts, taken))
        added += [(region.starts[i], kind, region.starts[j]) for i, j, kind in best_segments(len(region.parts), scores)]
    return base, sorted(base + added)


def train(df: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Fit on texts with an at-sign or seven digits in a row; ``SAMPLE_TEXTS`` bounds how many."""
    likely = df.filter(F.col(text).rlike(r"@|[0-9]{7}|\+[0-9]"))
    share = min(1.0, SAMPLE_TEXTS / max(1, likely.count()))
    # Short extracts around candidates from anywhere in the text keep the sample small for long texts.
    near = F.regexp_extract_all(text, F.lit(r"(?s)(.{0,60}(?:@|[0-9]{7}|\+[0-9]).{0,80})"), F.lit(1))
    drawn = likely.filter(F.pmod(F.xxhash64(key), F.lit(10**6)) < int(share * 10**6)).select(F.slice(F.shuffle(near, 5), 1, EXTRACTS).alias("near"))
    return fit([x for r in drawn.collect() for x in r.near])


def find_personal_data(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` without its text, with ``base_spans`` and ``spans`` added in place of such columns.

    Spans have a kind, a start and an exclusive end in characters, sorted by start and then by
    kind. Null and empty texts have none.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [find_spans(t, shared.value) for t in part.column("text").to_pylist()]
                lists = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x[k]] for x in found], pa.list_(span))
                         for k in (0, 1)]
                yield pa.record_batch([part.column("row"), *lists], names=["row", "base_spans", "spans"])

    others = [F.col(f"`{c}`") for c in df.columns if c != text and c.lower() not in ("base_spans", "spans")]
    given = df.select(F.struct(*others).alias("row"), text_of(text).alias("text"))
    spans = "ARRAY<STRUCT<start: LONG, kind: LONG, end: LONG>>"
    found = given.mapInArrow(run, with_row(given, f"base_spans {spans}, spans {spans}"))
    named = lambda c: F.transform(c, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), (s["kind"] + 1).cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("row.*", named("base_spans").alias("base_spans"), named("spans").alias("spans"))


def run_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts of pattern matches, and all spans as text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
