"""What customers buy next, against plain searches and known rates. The customers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import repeat_orders
from tallyspark.operators.repeat_orders import _evenness, purchase_sequences, repeat_forecast
from tallyspark.queries import customers

SALES = "customer_id string, product_name string, date date"
FIRST = dt.date(2023, 1, 1)


def follows(days: list[tuple[int, str]], wanted: tuple[str, ...]) -> bool:
    at = -1
    for name in wanted:
        at = min((day for day, bought in days if bought == name and day > at), default=None)
        if at is None:
            return False
    return True


@pytest.mark.parametrize("min_pct", [20.0, 45.0])
def test_sequences_equal_those_of_trying_all(spark, min_pct):
    rng = random.Random(3)
    talks = {f"C{k}": [(rng.randrange(6), rng.choice("abcd")) for _ in range(rng.randrange(1, 7))] for k in range(40)}
    talks["busy"] = [(day, name) for day in range(4) for name in "abcd"]
    rows = [(c, name, FIRST + dt.timedelta(days=day)) for c, own in talks.items() for day, name in own]
    count = {wanted: sum(follows(own, wanted) for own in talks.values()) for size in range(1, 6) for wanted in product("abcd", repeat=size)}
    want = {w: (n, 100 * n / count[w[:-1]]) for w, n in count.items() if len(w) > 1 and 100 * n >= min_pct * len(talks)}
    got = purchase_sequences(spark.createDataFrame(rows, SALES), min_pct).collect()
    assert {tuple(row.products): (row.customers, pytest.approx(row.next_pct)) for row in got} == want and len(got) == len(want)
    assert purchase_sequences(spark.createDataFrame([], SALES)).count() == 0


def test_sequences_are_counted_without_writing_a_row_for_each_follower(spark, monkeypatch):
    written, write = [], repeat_orders.stage
    monkeypatch.setattr(repeat_orders, "stage", lambda df, job: written.append(write(df, job)) or written[-1])
    rows = [(f"C{k}", name, FIRST + dt.timedelta(days=day)) for k in range(5) for day in range(4) for name in "abc"]
    got = purchase_sequences(spark.createDataFrame(rows, SALES), 50.0)
    assert got.count() == 3**2 + 3**3 + 3**4 and {row.customers for row in got.collect()} == {5}
    assert sum(df.count() for df in written) <= 2 * len(rows)


def test_the_spread_of_rates_is_recovered():
    counts = np.bincount(np.random.default_rng(5).poisson(np.random.default_rng(6).gamma(1.5, 4 / 1.5, 20_000)))
    mean, shape = _evenness([(x, int(n)) for x, n in enumerate(counts) if n])
    assert mean == pytest.approx(4, rel=0.05) and shape == pytest.approx(1.5, rel=0.1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_mean_on_held_out_days(spark, data_root, folder):
    rows = customers.customer_repeat_forecast(spark, os.path.join(data_root, folder)).toPandas()
    assert (rows.expected_orders >= 0).all() and rows.customer_id.is_unique
    tested = rows.dropna(subset=["backtest_expected"])
    actual = tested.backtest_actual.astype(float)
    assert (tested.backtest_expected - actual).abs().sum() < (actual.mean() - actual).abs().sum()
    assert tested.backtest_expected.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_new_customers_have_no_backtest(spark):
    days = [("old", 0), ("old", 300), ("both", 10), ("both", 390), ("new", 395), ("new", 399)]
    rows = [(c, "p", FIRST + dt.timedelta(days=day)) for c, day in days]
    got = {row.customer_id: row for row in repeat_forecast(spark.createDataFrame(rows, SALES)).collect()}
    assert [got[c].past_orders for c in ("old", "both", "new")] == [2, 2, 2]
    assert (got["old"].backtest_actual, got["both"].backtest_actual, got["new"].backtest_actual, got["new"].backtest_expected) == (0, 1, None, None)
    assert repeat_forecast(spark.createDataFrame(rows, SALES).where(F.lit(False))).count() == 0
