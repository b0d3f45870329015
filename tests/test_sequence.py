"""Ball sequences: worked example, block-split running totals and order independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from stumpline.sources.tables import schema


def _ball(seq, over, total, flag):
    return (1, "1st", "A vs B", "A", 1, seq, over, total, flag, 0, 0, 0, 0)


def test_more_balls_take_more_tasks(spark, monkeypatch):
    from stumpline.operators import cleanse
    from stumpline.sources.tables import schema

    monkeypatch.setattr(cleanse, "BALLS_PER_TASK", 100)
    balls = [(1, "1st", f"m{m}", "1st A", 1, b, b // 6, 1, 0, 0, 0, 0, 0) for m in range(200) for b in range(20)]
    found = cleanse.conform_balls(spark.createDataFrame(balls, schema("deliveries")))
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == len(balls) and max(tasks) < 400
