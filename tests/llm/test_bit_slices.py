"""Exact search on bit slices against sorting all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loadline.llm.bit_slices import top_matches
from loadline.llm.queries import nearest_embeddings
from tests.conftest import data_root


def by_sorting(rows, wanted, k):
    best = {}
    for i, v in rows:
        if v and all(x is not None and math.isfinite(x) for x in v):
            q = [math.floor(x * 256) for x in v]
            best[i] = min(q, best.get(i, q))
    out = []
    for i, q in best.items():
        if wanted(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in best.items() if j != i and len(v) == len(q))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_small_odd_table(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 3).astype(float).tolist()) for i in range(150)]
    rows += [(3, [9.0, 9.0, 9.0]), (200, None), (201, []), (202, [1.0, None, 1.0]), (203, [float("nan")] * 3), (204, [float("inf"), 0.0, 0.0]), (205, [1e4, -1e4, 0.004]), (210, [1.0]), (211, [-2.0]), (220, [1.0, 2.0, 3.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_matches(table, table.where("vec_id % 5 = 0"), k=5).collect()
    assert sorted(map(tuple, got)) == by_sorting(rows, lambda i: i % 5 == 0, 5)
    assert top_matches(table.limit(0), table).count() == 0


def test_large_components(spark):
    rows = [(1, [1.0]), (2, [1e5]), (3, [2e5]), (4, [-3e6])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_matches(table, table, k=3).collect())) == by_sorting(rows, lambda i: True, 3)
    with pytest.raises(Exception, match="too large for scores"):
        top_matches(spark.createDataFrame([(1, [1e9])], table.schema), table).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_sorting(spark, folder):
    folder = str(data_root() / folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == by_sorting(rows, lambda i: i % 50 == 0, 5)
