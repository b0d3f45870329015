"""Classification metrics of scored predictions, as aggregates.

Inputs carry ``label`` (0/1), ``prediction`` (0/1) and ``score`` (probability of 1).
The ROC curve groups rows by distinct score and accumulates counts in descending score
order by score buckets: a window ranks scores within a bucket and a bucket-offset table
(at most ``SCORE_BUCKETS`` + 1 rows, broadcast) adds the counts of higher buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1024


def confusion_counts(pred: DataFrame, label="label", prediction="prediction") -> dict:
    y, p = F.col(label), F.col(prediction)
    row = pred.agg(F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")).first()
    return {k: int(row[k]) for k in ("tn", "fp", "fn", "tp")}


def _div(a, b):
    return a / b if b else 0.0


def roc_points(pred: DataFrame, label="label", score="score") -> DataFrame:
    """True and false positive rates at each distinct score threshold (descending).

    Each row also carries its trapezoid area to the previous point; their sum is the
    area under the curve.
    """
    per_score = pred.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    per_score = per_score.withColumn(
        "_bk", F.least(F.greatest(F.floor(F.col("threshold") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS)))
    buckets = per_score.groupBy("_bk").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    higher = Window.orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("_bk", F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("op"),
                             F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("on"))
    totals = buckets.agg(F.sum("bp").alias("P"), F.sum("bn").alias("N")).first()
    P, N = int(totals.P or 0), int(totals.N or 0)
    within = Window.partitionBy("_bk").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    x = (per_score.withColumn("cp", F.sum("pos").over(within)).withColumn("cn", F.sum("neg").over(within))
         .join(F.broadcast(offsets), "_bk")
         .withColumn("tp", F.col("cp") + F.col("op")).withColumn("fp", F.col("cn") + F.col("on")))
    tpr = F.col("tp") / F.lit(float(P)) if P else F.lit(0.0)
    fpr = F.col("fp") / F.lit(float(N)) if N else F.lit(0.0)
    prev_tpr = (F.col("tp") - F.col("pos")) / F.lit(float(P)) if P else F.lit(0.0)
    prev_fpr = (F.col("fp") - F.col("neg")) / F.lit(float(N)) if N else F.lit(0.0)
    return x.select("threshold", "tp", "fp", tpr.alias("tpr"), fpr.alias("fpr"),
                    ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("area"))


def auc(pred: DataFrame, label="label", score="score") -> float:
    """Area under the ROC curve; 0.5 when only one class is present."""
    counts = pred.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    if not counts.p or not counts.n:
        return 0.5
    return float(roc_points(pred, label, score).agg(F.sum("area")).first()[0])


def classification_metrics(pred: DataFrame, label="label", prediction="prediction", score="score") -> dict:
    """Accuracy, precision, recall, F1 (0 on a zero denominator) and AUC."""
    c = confusion_counts(pred, label, prediction)
    n = sum(c.values())
    precision = _div(c["tp"], c["tp"] + c["fp"])
    recall = _div(c["tp"], c["tp"] + c["fn"])
    return {"n": n, "accuracy": _div(c["tp"] + c["tn"], n), "precision": precision, "recall": recall,
            "f1": _div(2 * precision * recall, precision + recall), "auc": auc(pred, label, score)}


def class_report(pred: DataFrame, label="label", prediction="prediction", score="score") -> list[tuple]:
    """(class, precision, recall, F1, support, AUC) with each class in turn as the positive one.

    Ratios without a denominator are 0, and the AUC is that of class 1 on both rows.
    """
    c = confusion_counts(pred, label, prediction)
    area = auc(pred, label, score)
    rows = []
    for k, hit, false, missed in ((0, c["tn"], c["fn"], c["fp"]), (1, c["tp"], c["fp"], c["fn"])):
        rows.append((k, _div(hit, hit + false), _div(hit, hit + missed), _div(2 * hit, 2 * hit + false + missed), hit + missed, area))
    return rows


def confusion_table(pred: DataFrame, label="label", prediction="prediction") -> dict:
    """TN, FP, FN, TP, error rate per class and accuracy."""
    c = confusion_counts(pred, label, prediction)
    n = sum(c.values())
    return {**c, "error_rate_0": _div(c["fp"], c["tn"] + c["fp"]), "error_rate_1": _div(c["fn"], c["fn"] + c["tp"]),
            "accuracy": _div(c["tp"] + c["tn"], n), "n": n}
