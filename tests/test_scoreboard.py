"""The live scoreboard for balls that come late, twice and in any order."""

from __future__ import annotations

import os
import random

from stumpline.sources.tables import schema
from stumpline.streaming.scoreboard import current_scores, follow_scores, scoreboard


def test_any_arrival_gives_the_same_scores(spark, odd_dir, scratch_dir):
    stored = spark.read.parquet(f"{odd_dir}/deliveries.parquet").limit(1500).collect()
    balls = [tuple(r) for r in stored]
    want = {tuple(r) for r in scoreboard(spark.createDataFrame(balls, schema("deliveries"))).collect()}
    rng = random.Random(3)
    for run, per_batch in enumerate((1, 2)):
        # A third of the balls come again, in other files.
        arriving = balls + rng.sample(balls, len(balls) // 3)
        rng.shuffle(arriving)
        source, table, checkpoint = (os.path.join(scratch_dir, f"{name}{run}") for name in ("balls", "scores", "stream"))
        for part in range(4):
            own = spark.createDataFrame(arriving[part::4], schema("deliveries")).coalesce(1)
            own.write.mode("append").parquet(source)
            if part in (1, 3):
                # The stream stops here, and the next call resumes it.
                follow_scores(spark, source, table, checkpoint, per_batch)
        assert {tuple(r) for r in current_scores(spark, table).collect()} == want
        follow_scores(spark, source, table, checkpoint)
        assert {tuple(r) for r in current_scores(spark, table).collect()} == want


def test_no_balls(spark, scratch_dir):
    assert current_scores(spark, os.path.join(scratch_dir, "none")).count() == 0
