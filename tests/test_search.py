"""Cross-validated searches on planted data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.models.classifiers import kernel_classifier, tree_depth_search, tuned_forest


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(90, 2))
    # A win needs both values on the same side of zero, which no single split tells.
    data = [(float(a), float(b), int(a * b > 0), i % 3) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(data, "a double, b double, won int, fold int").coalesce(1).cache()


def accuracy(scored):
    return scored.agg(F.avg((F.col("prediction") == F.col("won")).cast("int"))).first()[0]


def test_concurrent_searches_agree(rows):
    found = [tuned_forest(rows, ["a", "b"], depths=(1, 6), trees=5)[1:] for _ in range(4)]
    assert found.count(found[0]) == 4 and found[0][0] == 6
    scores = dict(found[0][1])
    assert scores[6] > scores[1] + 0.1


def test_depth_search_takes_the_first_of_the_best(rows):
    model, depth, scores = tree_depth_search(rows, ["a", "b"], label="won", depths=(1, 4, 5))
    best = max(s for _, s in scores)
    assert depth == next(d for d, s in scores if s == best) > 1
    assert accuracy(model.transform(rows)) > 0.85


def test_kernel_classifier_bends(rows):
    score, chosen, table = kernel_classifier(rows, ["a", "b"], cs=(1.0, 100.0), gammas=("auto",), components=64)
    assert len(table) == 2 and chosen["gamma"] == "auto"
    assert accuracy(score(rows)) > 0.85
