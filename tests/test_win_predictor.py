"""The held-out win predictor study and its report."""

from __future__ import annotations

from stumpline.models.metrics import class_report


def test_report_treats_each_class_as_positive(spark):
    # Two of three wins found, one of two losses.
    rows = [(1, 1, 0.9), (1, 1, 0.8), (1, 0, 0.4), (0, 0, 0.2), (0, 1, 0.7)]
    found = class_report(spark.createDataFrame(rows, "label int, prediction int, score double"))
    assert [tuple(round(x, 4) for x in r) for r in found] == [(0, 0.5, 0.5, 0.5, 2, 0.8333), (1, 0.6667, 0.6667, 0.6667, 3, 0.8333)]
    assert class_report(spark.createDataFrame([], "label int, prediction int, score double")) == [(0, 0, 0, 0, 0, 0.5), (1, 0, 0, 0, 0, 0.5)]
