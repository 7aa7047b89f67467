"""Values that stored tables rarely hold, with results worked out by hand."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.pricing import line_revenue
from tallyspark.operators import panels, reports, slices
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.sources import csv_io

SLICE_SCHEMA = "category string, channel string, quarter int, revenue double"


def test_missing_segment_fails_whichever_column_is_read(spark):
    clean = spark.createDataFrame([("T1", "New", 5.0)], "transaction_id string, customer_segment string, revenue double")
    for read in (lambda df: df.count(), lambda df: df.select("revenue").collect()):
        with pytest.raises(Exception, match="segment has no rows"):
            read(reports.segment_summary(clean))


def test_absurd_price_does_not_overflow(spark):
    row = spark.createDataFrame([(2**62, 4, 0.0)], "base_price bigint, quantity int, discount_pct double")
    revenue = row.select(line_revenue("base_price", "quantity", "discount_pct", F.lit(1.0))).first()[0]
    assert revenue == pytest.approx(2.0**64)


def test_line_breaks_and_backslashes_survive_csv(spark, scratch_dir):
    values = ["two\nlines", "cr\rlf\r\n", "back\\slash", "not a break: \\n", "\\\\\n", 'quote " comma ,', "", None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, name string")
    path = os.path.join(scratch_dir, "names")
    csv_io.write_csv(df, path)
    assert sorted(csv_io.read_csv(spark, path, df.schema).collect()) == list(map(tuple, sorted(df.collect())))


def test_category_named_all_adds_no_second_slice(spark):
    clean = spark.createDataFrame([("All", "Email", 1, 2.0), ("Beauty", "Email", 2, 3.0)], SLICE_SCHEMA)
    rows = {(r.category, r.channel, r.quarter): r.total_revenue for r in slices.kpi_all_slices(clean).collect()}
    assert len(rows) == slices.kpi_all_slices(clean).count() == 2 * 2 * 5
    assert rows["Beauty", "All", "All"] == 3.0 and rows["Beauty", "Email", "1"] == 0.0


def test_replay_answers_valid_requests_from_the_slices(spark):
    clean = spark.createDataFrame([("Beauty", "Email", 1, 2.0), ("Beauty", "Email", 2, 4.0)], SLICE_SCHEMA)
    asked = [(1, "Beauty", "All", "All"), (2, "Toys", "All", "All"), (3, "All", "All", "Q4")]
    requests = spark.createDataFrame(asked, "request_id long, category string, channel string, quarter string")
    rows = {r.request_id: tuple(r)[1:] for r in slices.replay_requests(requests, slices.kpi_all_slices(clean)).collect()}
    assert rows == {1: (True, 6.0, 2, 3.0), 2: (True, 0.0, 0, None), 3: (False, None, None, None)}


def test_filter_options_from_one_aggregate(spark):
    rows = [("Home", "Paid", 3), ("Beauty", "Email", 2), ("Home", "Email", 9), (None, "Organic", 1)]
    clean = spark.createDataFrame(rows, "category string, channel string, ingest_seq long")
    got = {}
    for row in panels.filter_options(clean).orderBy("filter", "position").collect():
        got.setdefault(row["filter"], []).append(row["value"])
    assert got == {"category": ["All", "Beauty", "Home"], "channel": ["All", "Organic", "Email", "Paid"], "quarter": ["All", "1", "2", "3", "4"]}


def test_quantiles_without_ranking_any_bracket(spark):
    values = [float(k // 3) for k in range(1000)] + [1e300, -1e300, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0], max_distinct=0, accuracy=2).values
    assert got == [float(np.quantile(values, p)) for p in (0.0, 0.25, 0.5, 1.0)]
