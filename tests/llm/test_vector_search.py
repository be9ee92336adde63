"""Nearest vectors against all inner products; all vectors are made up."""

import math
import random

import pytest

from ledgerloom.llm import vector_search


def all_scores(rows, is_query, k, scale):
    usable = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (query, a) in enumerate(usable):
        if is_query(query):
            scores = [(-sum(x * y for x, y in zip(a, b)), other is None, other or 0) for n, (other, b) in enumerate(usable) if n != at]
            expected += [(query, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(expected, key=str)


@pytest.mark.parametrize("dims, spread, block", [(3, 1.0, 1 << 23), (16, 0.2, 600), (8, 4000.0, 1 << 23)])
def test_nearest_equals_all_inner_products(spark, monkeypatch, dims, spread, block):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block)
    rng = random.Random(dims)
    rows = [(i, [rng.gauss(0, spread) for _ in range(dims)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)] + rows[:3]  # ties and repeated ids
    rows += [(500, None), (510, [None] * dims), (520, [math.nan] * dims), (530, [math.inf] * dims), (None, rows[10][1]), (None, rows[10][1])]
    rows += [(540, [0.5]), (550, [])]
    rng.shuffle(rows)
    vectors = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<double>, score double")
    got = vector_search.nearest(vectors, "vec_id % 10 = 0", k=4)
    assert sorted(map(tuple, got.collect()), key=str) == all_scores(rows, lambda i: i is not None and i % 10 == 0, 4, 256)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(vectors, "vec_id = 0").collect()] == [(0, 1, 1, 256 * 128)]
    assert vector_search.nearest(vectors.limit(1), "true").collect() == []
    assert vector_search.nearest(vectors.limit(0), "true").collect() == []
