"""Exact quantiles against a plain Python sort, on both selection paths."""

from __future__ import annotations

import math
import random

import pytest

from tallyspark.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, p):
    v = sorted(values)
    r = p * (len(v) - 1)
    k = math.floor(r)
    if r == k:
        return v[k]
    return v[k] + (r - k) * (v[k + 1] - v[k])


def frame(spark, values):
    return spark.createDataFrame([(float(x),) for x in values], "revenue double")


@pytest.mark.parametrize("max_distinct", [1_000_000, 40, 5])
def test_exact_matches_sorted_values(spark, max_distinct):
    rnd = random.Random(7)
    values = [rnd.choice([0, 1000, 2000]) * rnd.randint(1, 400) for _ in range(3000)] + [10**9, 5]
    probs = [0.01, 0.5, 0.99]
    got = exact_quantiles(frame(spark, values), "revenue", probs, max_distinct=max_distinct, accuracy=200)
    assert got.n == len(values)
    assert got.values == [brute(values, p) for p in probs]


def test_heavy_value_and_nulls(spark):
    values = [7.0] * 500 + [1.0, 2.0, 3.0]
    df = spark.createDataFrame([(x,) for x in values] + [(None,)] * 10, "revenue double")
    got = exact_quantiles(df, "revenue", [0.01, 0.99], max_distinct=2, accuracy=100)
    assert got.values == [brute(values, 0.01), brute(values, 0.99)]


def test_small_inputs(spark):
    assert exact_quantiles(frame(spark, [4.0]), "revenue", [0.01, 0.99]).values == [4.0, 4.0]
    assert exact_quantiles(frame(spark, [1.0, 3.0]), "revenue", [0.5]).values == [2.0]
    empty = exact_quantiles(frame(spark, []), "revenue", [0.01, 0.99])
    assert empty.values == [None, None] and empty.n == 0


def test_approx_rank_error(spark):
    rnd = random.Random(11)
    values = [float(rnd.randint(1, 20000) * 1000) for _ in range(20000)]
    row = approx_quantiles(frame(spark, values), "revenue", [0.01, 0.99]).first()
    n = len(values)
    assert row.n == n
    for p, v in zip([0.01, 0.99], row.q):
        assert v in set(values)
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below / n <= p + 0.001 and upto / n >= p - 0.001


def test_many_probabilities_refined_together(spark):
    # Mostly distinct values with a small bound on the histogram, so every
    # probability goes through several bracket rounds side by side.
    rnd = random.Random(3)
    values = [rnd.uniform(-50.0, 5000.0) for _ in range(4000)] + [12.5] * 300
    probs = [0.0, 0.01, 0.0101, 0.25, 0.5, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(frame(spark, values), "revenue", probs, max_distinct=30, accuracy=50)
    assert got.n == len(values)
    assert got.values == pytest.approx([brute(values, p) for p in probs], rel=0, abs=0)
