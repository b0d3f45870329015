"""Similarity join of texts on word shingles, by count vectors in an R-tree.

The shingles of a text are hashed into ``GROUPS`` groups, and the group counts make the text a
point. Two texts share at most the sum of the smaller counts, so a tree of boxes over the points
finds all pairs that may be similar enough, and their shingles settle it.

With many groups all boxes overlap, and one tree over everything would compare most pairs. So the
points first fall into buckets by minima of hashed shingles, in so many bands that a similar pair
shares no bucket with a probability under 1e-9. The work then has three steps:

1. Texts with equal shingles count as one. Each is compared with the smallest of its buckets,
   which links most copies of a text without comparing them with each other.
2. Buckets that still hold several components get a tree each. Pairs across components that pass
   the bound are compared on the spot, and only links that unite components leave the task.
3. Links make components, and each text gets the smallest key of its own.

Large buckets are split into blocks, and each pair of blocks is a unit of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.tables import connect, cut, flag_members, free_name, join_group_best, read_documents, text_of
from stumpline.llm.words import BY_SPACE, mix, shingles_of, text_slices, words_of

GROUPS = 32
#: Minima in a band; two texts of similarity s share the bucket of a band with probability s**4.
BAND_ROWS = 4
#: Points in a leaf of the tree, and in a block of a large bucket.
LEAF, BLOCK = 16, 1024
#: Pairs of leaves compared at once.
SLICE = 200


def band_count(percent: int, miss: float = 1e-9) -> int:
    """Bands at which a pair of this similarity shares no bucket with a probability under ``miss``."""
    return max(1, math.ceil(math.log(miss) / math.log(1 - min(percent / 100, 0.99) ** BAND_ROWS)))


def _profiles(n: int, bands: int):
    """A function from texts to their number of shingles, a digest of them and buckets."""
    keys = np.random.default_rng(11).integers(1, 2**63, (2, bands * BAND_ROWS), np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, rows = _distinct(part.column("text"), n)
                sizes = np.diff(rows)
                full = np.flatnonzero(sizes)
                digest, buckets = np.zeros(len(sizes), np.uint64), np.zeros((len(full), bands), np.uint64)
                if len(full):
                    digest[full] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), rows[:-1][full]))
                    for k in range(bands * BAND_ROWS):
                        least = np.minimum.reduceat((hashes ^ keys[0, k]) * keys[1, k], rows[:-1][full])
                        buckets[:, k // BAND_ROWS] = mix(buckets[:, k // BAND_ROWS] + least + np.uint64(k))
                yield pa.record_batch(
                    [part.column("key"), pa.array(sizes), pa.array(digest.view(np.int64), mask=sizes == 0),
                     pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes > 0) * bands)).astype(np.int32),
                                              buckets.view(np.int64).ravel())],
                    names=["key", "n_shingles", "digest", "buckets"])

    return run


def _distinct(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the row bounds."""
    hashes, rows = shingles_of(words_of(column, BY_SPACE), n)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(rows)))


class CountTree:
    """A balanced tree of boxes over count vectors, kept by levels from the root."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        depth = max(0, math.ceil(math.log2(max(1, len(sizes) / LEAF))))
        self.order, bounds = np.arange(len(sizes)), np.array([0, len(sizes)])
        for _ in range(depth):
            middles = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = self.order[a:b]
                spread = counts[own].max(0) - counts[own].min(0)
                self.order[a:b] = own[np.argsort(counts[own, spread.argmax()], kind="stable")]
                middles.append((a + b) // 2)
            bounds = np.sort(np.concatenate((bounds, middles)))
        self.bounds, self.counts, self.sizes = bounds, counts[self.order], sizes[self.order]
        # Of each box, the largest counts and the smallest and largest size.
        boxes = [(np.maximum.reduceat(self.counts, bounds[:-1]), np.minimum.reduceat(self.sizes, bounds[:-1]),
                  np.maximum.reduceat(self.sizes, bounds[:-1]))]
        for _ in range(depth):
            upper, low, high = boxes[0]
            boxes.insert(0, (np.maximum(upper[::2], upper[1::2]), np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
        self.boxes = boxes

    def _may_link(self, a: tuple, b: tuple) -> np.ndarray:
        """Whether points of two boxes may be similar: 100 * shared >= percent * (sizes - shared)."""
        shared = np.minimum(a[0], b[0]).sum(1)
        sizes_fit = (a[2] * 100 >= b[1] * self.percent) & (b[2] * 100 >= a[1] * self.percent)
        return sizes_fit & (shared * (100 + self.percent) >= self.percent * (a[1] + b[1]))

    def pairs(self, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of points with unequal labels that pass the bound, in slices.

        Labels are read anew for each slice, so that pairs united meanwhile don't come again.
        """
        left = right = np.zeros(1, np.int64)
        for level, box in enumerate(self.boxes):
            if level:
                # Children of both sides; of a node with itself, each pair once.
                left, right = np.concatenate([(2 * left + i, 2 * right + j) for i in (0, 1) for j in (0, 1)], axis=1)
                left, right = left[left <= right], right[left <= right]
            fits = self._may_link(tuple(x[left] for x in box), tuple(x[right] for x in box))
            left, right = left[fits], right[fits]
        width = int(np.diff(self.bounds).max(initial=0))
        a, b = (x.ravel() for x in np.meshgrid(np.arange(width), np.arange(width), indexing="ij"))
        for i in range(0, len(left), SLICE):
            one, two = self.bounds[left[i:i + SLICE], None] + a, self.bounds[right[i:i + SLICE], None] + b
            real = (one < self.bounds[left[i:i + SLICE] + 1, None]) & (two < self.bounds[right[i:i + SLICE] + 1, None]) & (one < two)
            one, two = one[real], two[real]
            apart = label[self.order[one]] != label[self.order[two]]
            one, two = one[apart], two[apart]
            fits = self._may_link(*((self.counts[x], self.sizes[x], self.sizes[x]) for x in (one, two)))
            if fits.any():
                yield self.order[one[fits]], self.order[two[fits]]


class _Unit:
    """The members of one bucket, or of two blocks of a large one."""

    def __init__(self, rows: pa.RecordBatch, percent: int):
        self.percent = percent
        self.digest, self.root, self.block = (rows.column(c).to_numpy() for c in ("digest", "root", "block"))
        self.shingles = rows.column("shingles").flatten().to_numpy()
        self.size = rows.column("shingles").value_lengths().to_numpy().astype(np.int64)
        group = self.shingles.view(np.uint64) % np.uint64(GROUPS)
        owner = np.repeat(np.arange(len(rows)), self.size)
        self.counts = np.bincount(owner * GROUPS + group.astype(np.int64), minlength=len(rows) * GROUPS).reshape(-1, GROUPS)

    def links(self) -> list[tuple[int, int]]:
        """Links that unite all components which similar members connect, and no more."""
        root, found = self.root.copy(), []
        codes = marked = None
        bounds = np.concatenate(([0], np.cumsum(self.size)))
        for one, two in CountTree(self.counts, self.size, self.percent).pairs(root):
            if self.block.min() != self.block.max():
                # Members of one block meet in a unit of their own.
                apart = self.block[one] != self.block[two]
                one, two = one[apart], two[apart]
            if codes is None:
                _, codes = np.unique(self.shingles, return_inverse=True)
                marked = np.zeros(codes.max() + 1, bool)
            order = np.argsort(one, kind="stable")
            one, two = one[order], two[order]
            starts = [*np.flatnonzero(np.diff(one, prepend=-1)).tolist(), len(one)]
            for a, b in zip(starts[:-1], starts[1:]):
                left, others = one[a], two[a:b]
                others = others[root[others] != root[left]]
                own = codes[bounds[left]:bounds[left + 1]]
                marked[own] = True
                for right in others.tolist():
                    if root[right] != root[left]:
                        shared = int(np.count_nonzero(marked[codes[bounds[right]:bounds[right + 1]]]))
                        if shared * 100 >= (self.size[left] + self.size[right] - shared) * self.percent:
                            found.append((int(self.digest[left]), int(self.digest[right])))
                            root[root == root[right]] = root[left]
                marked[own] = False
        return found


def _unit_links(percent: int):
    """A function from rows sorted by unit to the links that each unit adds."""

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=None)[0]
        edges = [0, *(np.flatnonzero(np.diff(rows.column("unit").to_numpy())) + 1).tolist(), len(rows)]
        found = [x for a, b in zip(edges[:-1], edges[1:]) for x in _Unit(rows.slice(a, b - a), percent).links()]
        return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last unit may go on in the next batch.
            unit = batch.column("unit").to_numpy()
            last = int(np.searchsorted(-(unit != unit[-1]).astype(np.int8), 0))
            if held and (last or held[-1].column("unit")[0].as_py() != unit[-1]):
                yield links([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield links([batch.slice(0, last)])
            held.append(batch.slice(last))
        if held:
            yield links(held)

    return run


def link_texts(df: DataFrame, n: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Texts link when their sets of ``n``-word shingles have a Jaccard similarity of ``percent``
    hundredths or more. A component has the smallest key that links lead to. A text with fewer
    words is one shingle; null and wordless texts link with nothing. Keys are integers; rows
    with a null key keep it as their component unless others link to them.
    """
    texts = df.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
    profile = "key LONG, n_shingles LONG, digest LONG, buckets ARRAY<LONG>"
    rows = cut(texts.mapInArrow(_profiles(n, band_count(percent)), profile))
    places = rows.select("digest", F.posexplode("buckets").alias("band", "bucket"))
    # Most buckets have one member. Their rows go before anything else is shuffled.
    shared = (places.groupBy("bucket").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
              .filter("low != high").select("bucket"))
    places = flag_members(places, F.col("bucket"), shared, "shared").filter("shared").drop("shared").distinct()
    places = cut(join_group_best(places, "bucket", "digest", "least", size="members", least_rows=2))
    shingles = _shingles_of_members(texts, n, places.select("digest"))

    near = places.filter("digest != least").groupBy("digest").agg(F.min("least").alias("b")).withColumnRenamed("digest", "a")
    links = cut(_verified(near, shingles, percent))
    roots = connect(links)
    labelled = places.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    # Near copies share many buckets with the same members, of which the one of the first band is enough.
    mixed = (labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("band").alias("band"),
                                            *[F.bit_xor(F.xxhash64("digest", F.lit(i))).alias(f"set_{i}") for i in (0, 1)])
             .filter("low != high").groupBy("set_0", "set_1").agg(F.min_by("bucket", "band").alias("bucket")).select("bucket"))
    # A bucket of b blocks has a unit for each pair of them, and a member goes to b of these.
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    units = (labelled.join(mixed, "bucket").withColumn("blocks", F.ceil(F.col("members") / BLOCK)).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("digest", "root", "block",
                     F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))
             .join(shingles, "digest")
             .repartition("unit").sortWithinPartitions("unit"))
    further = units.mapInArrow(_unit_links(percent), "a LONG, b LONG").distinct()
    roots = connect(links.unionByName(further))

    found = (rows.select("key", "n_shingles", "digest").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
             .withColumn("root", F.coalesce("root", "digest")))
    alone = found.filter("root is null").withColumn("component_id", F.col("key"))
    grouped = join_group_best(found.filter("root is not null"), "root", "key", "component_id")
    return alone.select(F.col("key").alias(key), "n_shingles", "component_id").unionByName(
        grouped.select(F.col("key").alias(key), "n_shingles", "component_id"))


def _shingles_of_members(texts: DataFrame, n: int, members: DataFrame) -> DataFrame:
    """``digest`` and ``shingles`` of the texts that share a bucket with others."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, rows = _distinct(part.column("text"), n)
                full = np.flatnonzero(np.diff(rows))
                digest = mix(np.add.reduceat(mix(hashes + np.uint64(1)), rows[:-1][full])) if len(full) else hashes[:0]
                bounds = np.concatenate((rows[:-1][full], rows[-1:])).astype(np.int32)
                yield pa.record_batch([pa.array(digest.view(np.int64)), pa.ListArray.from_arrays(bounds, hashes.view(np.int64))],
                                      names=["digest", "shingles"])

    found = texts.select("text").mapInArrow(digests, "digest LONG, shingles ARRAY<LONG>")
    return cut(flag_members(found, F.col("digest"), members, "member").filter("member").drop("member").dropDuplicates(["digest"]))


def _verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose shingle sets are similar enough."""
    shared = F.size(F.array_intersect("one", "two"))
    return (pairs.join(shingles.toDF("a", "one"), "a").join(shingles.toDF("b", "two"), "b")
            .filter(shared * 100 >= (F.size("one") + F.size("two") - shared) * percent).select("a", "b"))


def drop_near_duplicates(df: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row left of each component: that with the smallest key.

    Rows that repeat a key stay or go together.
    """
    name = free_name(df, "dropped")
    gone = link_texts(df, n, percent, key, text).filter(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return df.join(gone, F.col(key) == F.col(name), "left_anti")


def run_document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85 of 100 four-word shingles or more, directly or by others."""
    return link_texts(read_documents(spark, folder), n=4, percent=85)
