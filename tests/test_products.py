"""Prices over time, returned goods, misspelt names, unusual days and customers reached, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from fixtures import raw_frame, raw_row
from pyspark.sql import functions as F
from rowcompare import diff_rows, duckdb_rows

from tallyspark.operators import patterns
from tallyspark.operators.double_charges import repeated_charges
from tallyspark.operators.names import nearest_names
from tallyspark.operators.returned_goods import match_returns
from tallyspark.plans.product_job import run_price_history
from tallyspark.queries import products


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (products.product_price_history, products.PRODUCT_PRICE_HISTORY_SQL),
        (products.revenue_anomalies, products.REVENUE_ANOMALIES_SQL),
        (products.double_charges, products.DOUBLE_CHARGES_SQL),
    ],
)
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    found = query(spark, data_dir)
    names, want = duckdb_rows(data_dir, sql)
    assert found.columns == names
    only_spark, only_sql = diff_rows([tuple(r) for r in found.collect()], want, digits=9)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_off_price_sales_name_the_price_in_force(spark, scratch_dir):
    prices = [("2023-01-02", 10), ("2023-01-02", 10), ("2023-01-02", 12), ("2023-01-05", 12), ("2023-01-09", 12), ("2023-01-09", 11), ("2023-01-09", 11)]
    sales = raw_frame(spark, [raw_row(k, f"T{k}", date, 1000.0, price=price) for k, (date, price) in enumerate(prices)])
    found = run_price_history(sales, scratch_dir)
    periods = [(str(r.valid_from), str(r.valid_to), r.base_price, r.sales_lines, r.off_price_lines) for r in found["price_history"].orderBy("valid_from").collect()]
    assert periods == [("2023-01-02", "2023-01-04", 10, 3, 1), ("2023-01-05", "2023-01-08", 12, 1, 0), ("2023-01-09", "None", 11, 3, 1)]
    assert {(r.ingest_seq, r.price_in_force) for r in found["off_price_sales"].collect()} == {(2, 10), (4, 11)}


def test_returned_units_take_the_earliest_sold_ones(spark):
    rng, sales, returns = random.Random(4), [], []
    for seq in range(600):
        row = (seq, dt.date(2023, 1, 1 + rng.randrange(28)), rng.randrange(1, 4), rng.choice("abc"), "p", rng.choice([None, "c"]))
        (returns if rng.random() < 0.45 else sales).append(row)
    want, left = Counter(), {row[0]: row[2] for row in sales}
    for seq, date, units, *goods in sorted(returns, key=lambda row: (row[1], row[0])):
        for _ in range(units):
            sale = next((s for s in sorted(sales, key=lambda s: (s[1], s[0])) if list(s[3:]) == goods and s[1] <= date and left[s[0]]), None)
            if sale:
                left[sale[0]] -= 1
            want[seq, sale and sale[0], date, sale and sale[1]] += 1
    schema = "ingest_seq long, date date, quantity int, customer_id string, product_name string, category string"
    got = match_returns(spark.createDataFrame(returns, schema), spark.createDataFrame(sales, schema)).collect()
    assert len(got) == len(want) and {tuple(row)[:4]: row.units for row in got} == want


@pytest.mark.parametrize("days", [0, 1, 4])
def test_repeated_charges_equal_those_of_looking_back(spark, days):
    rng = random.Random(8)
    rows = [
        (seq, dt.date(1969, 12, 20) + dt.timedelta(rng.randrange(40)), rng.choice(["guest", "guest", "c", None]), rng.choice("xy"), None, rng.choice([5.0, 7.0, 0.0, None]))
        for seq in range(400)
    ]
    want = {}
    for seq, date, *charge in rows:
        earlier = [(other[1], other[0]) for other in rows if list(other[2:]) == charge and (other[1], other[0]) < (date, seq)]
        if charge[-1] and earlier and (date - max(earlier)[0]).days <= days:
            want[seq] = max(earlier)[1]
    schema = "ingest_seq long, date date, customer_id string, product_name string, category string, revenue double"
    got = repeated_charges(spark.createDataFrame(rows, schema).repartition(3), days).collect()
    assert want and len(got) == len(want) and {row.ingest_seq: row.earlier_seq for row in got} == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_those_of_comparing_all(spark):
    rng = random.Random(6)
    known = ["".join(rng.choice("abÉ ") for _ in range(rng.randrange(1, 9))) for _ in range(25)] + ["ab", "ba"]
    typed = [*known, *("".join(rng.choice("aBé x") for _ in range(rng.randrange(0, 12))) for _ in range(150)), "y" * 4000]
    want = {}
    for name in typed:
        distance, nearest = min((edits(name.lower(), other.lower()), other) for other in known)
        if distance <= 2:
            want[name] = (nearest, distance)
    rows = spark.createDataFrame([(name,) for name in [*typed, None]], "name string")
    got = nearest_names(rows, spark.createDataFrame([(name,) for name in known], "name string")).collect()
    assert {row.name: (row.nearest, row.distance) for row in got} == want


def test_customers_reached_in_any_span(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "y"]), dt.date(2023, rng.choice([1, 3, 4, 9]), 5), f"C{rng.randrange(3000)}") for _ in range(9000)]
    rows.append(("late", "x", dt.date(2024, 1, 1), "C1"))
    sketches = patterns.monthly_customer_sketches(spark.createDataFrame(rows, "category string, channel string, date date, customer_id string"))
    got = patterns.customer_reach(sketches).collect()
    assert len(got) == 4 * 3 * 15
    for row in got:
        exact = len({
            c for category, channel, date, c in rows
            if row.category in ("All", category) and row.channel in ("All", channel) and row.from_month <= date.replace(day=1) <= row.to_month
        })
        assert abs(row.customers - exact) <= 0.02 * exact + 1
    assert patterns.customer_reach(sketches.where(F.lit(False))).count() == 0
