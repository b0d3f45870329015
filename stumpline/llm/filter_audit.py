"""How quality filters overlap, and what each removes in every order in which they can be applied.

Every document fails some set of filters, so a part of the corpus is fully described by one cell
for each such set, with its counts. A Gray-code walk visits all sets of active filters and toggles
one filter at a step. Each cell counts the active filters that it fails; a cell whose count leaves
or reaches zero is taken from or given back to the running survivors. The survivors of every set
are stored, and what a filter removes after others is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import free_name, join_group_best, read_documents, text_of

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\f\r"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """The failure conditions of filters on single texts, by name.

    A: under 100 words. B: under 80 distinct words in 100. C: over 10 capitals A-Z in 100
    characters. D: has one of ``#$%&*|``. An empty text fails A only.
    """
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.split(trimmed, f"[{SPACE}]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    return {
        "A": n_words < 100,
        "B": (trimmed != "") & (F.size(F.array_distinct(words)) * 100 < n_words * 80),
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def flag_repeats(df: DataFrame, key: str, digest: str, to: str) -> DataFrame:
    """Add the flag ``to``: true where a row of a smaller key has the same digest; false without a key."""
    least, size = free_name(df, "least_key"), free_name(df, "group_size")
    found = join_group_best(df, digest, key, least, size=size)
    return found.withColumn(to, F.coalesce(F.col(key) > F.col(least), F.lit(False))).drop(least, size)


def survivors(cells: np.ndarray) -> np.ndarray:
    """For each set of active filters (as bits), the sums of the cells that fail none of them.

    Row m of ``cells`` holds the counts of what fails exactly the filters of the bits in m.
    """
    failing = np.arange(len(cells))
    active_failures = np.zeros(len(cells), np.int64)
    states = np.zeros_like(cells)
    running, active = cells.sum(0), 0
    states[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        touched = failing & toggled > 0
        if active & toggled:
            active_failures[touched] -= 1
            running = running + cells[touched & (active_failures == 0)].sum(0)
        else:
            running = running - cells[touched & (active_failures == 0)].sum(0)
            active_failures[touched] += 1
        active ^= toggled
        states[active] = running
    return states


def audit_filters(df: DataFrame, filters: list[str], part: str, good: str, toxic: str) -> DataFrame:
    """One row for each ``part``, order of the filters (``filter_order``) and ``step`` in it (from 1).

    ``df`` has a boolean column for each filter, named like it, that is true where a document fails;
    null counts as false, also in the flags ``good`` and ``toxic``. The counts of a step are of
    documents of the part:

    * ``kept`` after the step and ``removed`` by it, and ``good_lost`` and ``toxic_lost`` among these;
    * ``redundant``: failing this filter but removed by an earlier one;
    * ``unique_fails``: failing this filter alone;
    * ``shapley``: what this filter removes, summed over all orders.

    A null part is the empty string. Without rows there are no parts. As all orders are listed,
    this is meant for a handful of filters.
    """
    names = [*map("".join, permutations(filters))]
    place = np.array([[filters.index(f) for f in order] for order in permutations(filters)])
    after = np.bitwise_or.accumulate(1 << place, axis=1)
    before = after - (1 << place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, own in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                cells = np.zeros((2 ** len(filters), 3), np.int64)
                for cell in own:
                    cells[cell["failed"]] = cell["documents"], cell["good"], cell["toxic"]
                states = survivors(cells)
                lost = states[before] - states[after]
                removed = lost[:, :, 0]
                fails = np.array([cells[np.arange(len(cells)) >> i & 1 == 1, 0].sum() for i in range(len(filters))])
                counts = [states[after][:, :, 0], removed, fails[place] - removed, cells[1 << place, 0],
                          lost[:, :, 1], lost[:, :, 2], np.bincount(place.ravel(), removed.ravel()).astype(np.int64)[place]]
                steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(steps)), pa.array(np.repeat(names, len(filters)).tolist()), pa.array(steps),
                     *[pa.array(c.ravel()) for c in counts]], ["part", "filter_order", "step", *COUNTS])

    failed = sum((F.coalesce(F.col(f).cast("int"), F.lit(0)) * 2**i for i, f in enumerate(filters)), F.lit(0))
    cells = (df.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed"))
             .agg(F.count(F.lit(1)).alias("documents"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")))
    # A part has at most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(run, "part STRING, filter_order STRING, step INT, " + ", ".join(f"{c} LONG" for c in COUNTS))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of ``text_failures`` and E, copies of a smaller ``doc_id``'s text, for each ``lang``.

    ``labels`` tells which documents have ``quality`` 1 or are ``toxic`` 1. Null texts are empty.
    """
    text = text_of("text")
    flags = docs.select("doc_id", "lang", F.sha2(text, 256).alias("digest"),
                        *[c.alias(name) for name, c in text_failures(text).items()])
    labelled = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = flag_repeats(flags, "doc_id", "digest", "E").join(labelled, F.col("doc_id") == F.col("labelled_id"), "left")
    return audit_filters(marked, [*"ABCDE"], "lang", "good", "toxic")


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact on all documents, for each language."""
    return audit_documents(read_documents(spark, folder), read_documents(spark, folder, "labels"))
