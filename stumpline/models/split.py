"""Training splits, class weights and stratified folds for the team-match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.keys import TEAM_KEY
from stumpline.operators.labels import match_labels
from stumpline.sources.tables import read_table

# Rows are ordered inside each class by the MD5 of their key text; its first two hex
# digits make 256 buckets, so a window per (class, bucket) ranks rows in parallel and
# the bucket offsets (at most 512 rows) turn bucket ranks into class ranks.
HASH_BUCKETS_HEX = 2


def temporal_split(frame: DataFrame, round_col: str = "round") -> DataFrame:
    """``split`` = ``test`` for rows of the highest round present, else ``train``."""
    last = frame.agg(F.max(round_col)).first()[0]
    return frame.withColumn("split", F.when(F.col(round_col) == F.lit(last), "test").otherwise("train"))


def class_weights(train: DataFrame, label: str = "won", far: float = 0.10) -> DataFrame:
    """Balanced weights ``n / (2 n_class)`` when the win rate is more than ``far`` from 0.5, else 1."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("n1")).first()
    n, n1 = row.n, row.n1 or 0
    n0 = n - n1
    if n and abs(n1 / n - 0.5) > far and n0 and n1:
        w = F.when(F.col(label) == 1, F.lit(n / (2.0 * n1))).otherwise(F.lit(n / (2.0 * n0)))
    else:
        w = F.lit(1.0)
    return train.withColumn("weight", w.cast("double"))


def fold_count(train: DataFrame, label: str = "won", max_folds: int = 5) -> int:
    """``max(2, min(max_folds, minority class count))``."""
    counts = [r[1] for r in train.groupBy(label).count().collect()]
    minority = min(counts) if len(counts) == 2 else 0
    return max(2, min(max_folds, minority))


def key_text(keys) -> F.Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def number_rows(frame: DataFrame, group: str, order: list, to: str) -> DataFrame:
    """Add ``to``: a gapless number from 0 for the rows of each ``group``, in this order.

    The order begins with a 64-bit hash.  Its upper bits deal each group to 4,096 windows, and
    the sizes of the earlier ones are added.
    """
    x = frame.withColumn("_part", F.shiftright(order[0], 52))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (x.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
              .select(group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (x.withColumn(to, own).join(before, [group, "_part"]).withColumn(to, F.col(to) + F.col("_before"))
            .drop("_part", "_before"))


def stratified_folds(train: DataFrame, label: str = "won", keys=tuple(TEAM_KEY), k: int | None = None) -> DataFrame:
    """Fold number 0..k-1 per row; within each class fold sizes differ by at most one.

    Rows are enumerated per class in the order of the MD5 of their key, so the
    assignment depends only on the keys (not on row order or partitioning).
    """
    k = k or fold_count(train, label)
    h = F.md5(key_text(keys))
    x = train.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, HASH_BUCKETS_HEX))
    counts = x.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rn = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *keys))
    # the offsets table has at most 2 x 256 rows, so it is broadcast
    return (x.withColumn("_rn", rn).join(F.broadcast(offsets.select(label, "_b", "_off")), [label, "_b"])
            .withColumn("fold", ((F.col("_off") + F.col("_rn") - 1) % k).cast("int"))
            .drop("_h", "_b", "_rn", "_off"))


def _labels_cte():
    from stumpline.operators.labels import MATCH_LABELS_SQL

    return f"lab AS ({MATCH_LABELS_SQL})"


TEMPORAL_SPLIT_SQL = f"""
WITH {_labels_cte()}
SELECT round, grade, matchup, team, won,
       CASE WHEN round = (SELECT max(round) FROM lab) THEN 'test' ELSE 'train' END AS split
FROM lab
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_labels_cte()},
tr AS (SELECT * FROM lab WHERE round <> (SELECT max(round) FROM lab)),
st AS (SELECT count(*) AS n, sum(won) AS n1 FROM tr)
SELECT round, grade, matchup, team, won,
       CASE WHEN abs(st.n1 / st.n - 0.5) > 0.10 AND st.n1 > 0 AND st.n1 < st.n
            THEN st.n / (2.0 * CASE WHEN won = 1 THEN st.n1 ELSE st.n - st.n1 END) ELSE 1.0 END AS weight
FROM tr, st
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_labels_cte()},
tr AS (SELECT * FROM lab WHERE round <> (SELECT max(round) FROM lab)),
k AS (SELECT greatest(2, least(5, CASE WHEN count(DISTINCT won) = 2 THEN least(sum(won), count(*) - sum(won)) ELSE 0 END)) AS k FROM tr)
SELECT round, grade, matchup, team, won,
       CAST((row_number() OVER (PARTITION BY won ORDER BY md5(concat_ws('|', round, grade, matchup, team)),
                                round, grade, matchup, team) - 1) % (SELECT k FROM k) AS INTEGER) AS fold
FROM tr
"""


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal_split(match_labels(read_table(spark, base_dir, "scores"))).where(F.col("split") == "train")


def run_temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal_split(match_labels(read_table(spark, base_dir, "scores"))).select(*TEAM_KEY, "won", "split")


def run_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_weights(training_rows(spark, base_dir)).select(*TEAM_KEY, "won", "weight")


def run_stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_folds(training_rows(spark, base_dir)).select(*TEAM_KEY, "won", "fold")
