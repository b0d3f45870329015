"""Groups words with their likely misspellings: rare words that are one edit away from a frequent one.

One edit touches at most one of two bigrams that share no letter. So two words that are one edit
apart share a bigram of any such pair, which gives an index without comparing all words:

1. A word's bigrams are ordered from the rarest in the vocabulary on. Its first three are its gram
   prefix, with all that are as early in the order.
2. Among these, dynamic programming chooses the two disjoint ones of the lowest total frequency as
   pivots. Of two near words, one has a pivot in the other's prefix.
3. An edit behind the first pivot leaves all text up to it alone, and any other edit all text from
   the second one on. So first pivots are joined with prefixes on the text before them, and second
   ones on the text behind them, which also fixes their positions.
4. Those keys have the two letters at the other end too, as short keys are common. For edits in
   these letters, the rest of the word is a key. The edit distance settles the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.llm.tables import cut, text_of

#: Latin letters of words. Only A-Z are read as lower case.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Below this length a word may have no two bigrams without a common letter.
SHORTEST = 4


def count_words(df: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each word of ``min_length`` letters or more occurs, from ``min_count`` on."""
    runs = df.select(F.explode(F.regexp_extract_all(text_of(text), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
    return (runs.groupBy("run").count().groupBy(F.translate("run", UPPER, LOWER).alias("word"))
            .agg(F.sum("count").alias("n")).filter(F.col("n") >= min_count))


def pivots(grams: list[str], order: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """The places of a word's gram prefix, and of its two pivots among them.

    ``order`` gives the frequency of each bigram; ties are in the order of the bigrams themselves.
    """
    third = sorted((order[g], g) for g in grams)[2]
    prefix = [i for i, g in enumerate(grams) if (order[g], g) <= third]
    # The best single bigram that ends before the present one, and the best pair so far.
    single, best = prefix[0], (float("inf"), (0, 0))
    for i, at in enumerate(prefix):
        for earlier in prefix[max(i - 2, 0):i]:
            if earlier <= at - 2 and order[grams[earlier]] < order[grams[single]]:
                single = earlier
        if single <= at - 2:
            best = min(best, (order[grams[single]] + order[grams[at]], (single, at)))
    return prefix, best[1]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs of words that differ by one edit, both ways round.

    An edit inserts, deletes or replaces one letter. ``words`` are distinct, of ``SHORTEST`` letters
    or more, with counts ``n``.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # Bigrams of Latin letters: fewer than ten thousand.
    order = words.sparkSession.sparkContext.broadcast(dict(map(tuple, grams.groupBy("gram").count().collect())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                prefix, (first, second) = pivots([word[i:i + 2] for i in range(len(word) - 1)], order.value)
                probes = [f"{word[:first + 2]}>{word[-2:]}", f"{word[:2]}<{word[second:]}", f"{word[:-2]}>", f"<{word[2:]}"]
                index = [x for at in prefix for x in (f"{word[:at + 2]}>{word[-2:]}", f"{word[:2]}<{word[at:]}")]
                # For edits at an end, of words that are as long as the other or one letter longer.
                index += [f"{word[:-2]}>", f"{word[:-3]}>", f"<{word[2:]}", f"<{word[3:]}"]
                rows += [(word, n, x, True) for x in probes] + [(word, n, x, False) for x in index]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.bool_()))], ["word", "n", "side", "probe"])

    sides = cut(words.select("word", "n").mapInArrow(run, "word STRING, n LONG, side STRING, probe BOOLEAN")
                .withColumn("side", F.xxhash64("side")))
    others = sides.filter("not probe").select(F.struct("word", "n").alias("b"), "side")
    found = (sides.filter("probe").select(F.struct("word", "n").alias("a"), "side").join(others, "side")
             .filter("a.word != b.word AND abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word, 1) = 1")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return (found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
            .select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n")))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every row of ``count_words``.

    A word's form is its near word with the largest count (on ties the first in code-point order),
    if that is ``times`` its own or more, else null. The root is where following forms ends.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = cut(words)
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = cut(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(-F.col("best.less") >= F.col("n") * times, c).alias(to) for c, to in
          ((F.col("best.near"), "form"), (-F.col("best.less"), "form_n"))]))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    changed = True
    # Counts grow at each form, so chains are short, and each pass halves them.
    while changed:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        changed = not roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(df: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Words of all texts with their near words, forms and roots, as ``group_variants`` gives them.

    Null and empty texts have no words. Without words there are no rows.
    """
    if min_length < SHORTEST:
        raise ValueError(f"words need {SHORTEST} letters or more")
    return group_variants(count_words(df, text, min_length, min_count), times)
