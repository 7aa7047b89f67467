"""Forecast, merged feeds, the published dashboard set and answered requests."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from fixtures import raw_frame, raw_row
from tallyspark.operators import panels
from tallyspark.operators.cleaning import clean_transactions
from tallyspark.operators.forecast import revenue_forecast
from tallyspark.operators.slices import answer_requests
from tallyspark.plans.merge_job import run_feed_merge
from tallyspark.plans.publish_job import publish_dashboard, published_tables
from tallyspark.queries.cleaning import clean_result, clean_table
from tallyspark.schema import RAW_COLUMNS


def _errors(rows, sales):
    """Summed error of the backtest, and that of the flat mean of the twelve months before it."""
    known = [r for r in rows if r.actual_revenue is not None]
    start = min(r.month for r in known)
    before = {}
    for category, date, revenue in sales:
        if dt.date(start.year - 1, start.month, 1) <= date < start:
            before[category] = before.get(category, 0.0) + revenue / 12
    own = sum(abs(r.forecast_revenue - r.actual_revenue) for r in known)
    return own, sum(abs(before.get(r.category, 0.0) - r.actual_revenue) for r in known)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_flat_mean(spark, data_root, folder):
    clean = clean_table(spark, os.path.join(data_root, folder), ["category", "date", "revenue"])
    rows = revenue_forecast(clean).collect()
    own, flat = _errors(rows, [tuple(r) for r in clean.where("category is not null").select("category", "date", "revenue").collect()])
    assert own < flat


@pytest.mark.parametrize("months", [15, 20, 30])
def test_forecast_of_a_yearly_season_with_stray_dates(spark, months):
    sales = [("A", dt.date(1970, 1, 1), 5.0), ("B", dt.date(2021, 12, 5), 1.0)]
    for k in range(months):
        day = dt.date(2022 + k // 12, k % 12 + 1, 9)
        sales += [("A", day, 100.0 + 50 * math.sin(k * math.pi / 6)), ("B", day, 40.0 + 20 * math.sin(k * math.pi / 6))]
    rows = revenue_forecast(spark.createDataFrame(sales, "category string, date date, revenue double")).collect()
    own, flat = _errors(rows, sales)
    assert len(rows) == 12 and own < flat / 10
    assert all(r.forecast_revenue >= 0 and not math.isnan(r.forecast_revenue) for r in rows)


def test_forecast_without_history_is_zero_and_of_nothing_is_empty(spark):
    schema = "category string, date date, revenue double"
    rows = revenue_forecast(spark.createDataFrame([("A", dt.date(2023, 5, 1), 10.0), (None, dt.date(2024, 1, 1), 9.0)], schema)).collect()
    assert sorted((r.month.month, r.actual_revenue) for r in rows) == [(3, 0.0), (4, 0.0), (5, 10.0), (6, None), (7, None), (8, None)]
    assert all(r.forecast_revenue == 0 for r in rows if r.actual_revenue is not None)
    assert revenue_forecast(spark.createDataFrame([], schema)).count() == 0


def test_merged_feeds_share_ids_spellings_and_bounds(spark, scratch_dir):
    raw = raw_frame(spark, [
        raw_row(5, "T1", "2023-01-02", 1000.0, category=" electronics\t"),
        raw_row(2, "T2", "2023-01-02", -1000.0),
        raw_row(3, "T3", "2023-01-02", 1000.0, category="Toys "),
    ])
    text = [",".join(RAW_COLUMNS)] + [
        f"{tid},2023-02-03,CUST00001,Lamp,{category},1,310000,0,{revenue},,New,Email"
        for tid, category, revenue in [("T1", "Beauty", 1000), ("T2", "BEAUTY", 1000), ("T4", "eLectronics ", 1000), ("T5", "Beauty", -7)]
    ] + ["broken,line"]
    landed = dt.datetime(2023, 3, 1)
    lines = spark.createDataFrame([("a.csv", k + 1, line, landed) for k, line in enumerate(text)], "file_path string, line_no int, line string, landed_at timestamp")
    catalog = spark.createDataFrame([("Electronics",), ("Beauty",), ("beauty",)], "category string")
    merged = run_feed_merge(raw, lines, catalog, scratch_dir)
    found = {r.transaction_id: (r.feed, r.category, r.city) for r in merged.collect()}
    assert found == {
        "T1": ("raw", "Electronics", "Jakarta"), "T2": ("landing", "Beauty", "Unknown"),
        "T3": ("raw", "Toys", "Jakarta"), "T4": ("landing", "Electronics", "Unknown"),
    }
    returns = spark.read.parquet(os.path.join(scratch_dir, "returns"))
    assert {(r.transaction_id, r.feed) for r in returns.collect()} == {("T2", "raw"), ("T5", "landing")}
    assert spark.read.parquet(os.path.join(scratch_dir, "ingest", "quarantine")).count() == 1


def test_publishing_replaces_the_whole_set(spark, small_dir, scratch_dir):
    clean = clean_result(spark, small_dir).clean
    first = {r.table_name: r for r in publish_dashboard(clean, scratch_dir).collect()}
    assert len(first) == 7 and first["filter_options"].revenue is None
    shown = [r.revenue for r in first.values() if r.revenue is not None]
    assert first["dashboard_all_slices"].revenue == first["heatmap_all_slices"].revenue == max(shown) > 0
    part = clean.where("quarter = 1")
    second = {r.table_name: r.row_count for r in publish_dashboard(part, scratch_dir).collect()}
    assert {name: table.count() for name, table in published_tables(spark, scratch_dir).items()} == second
    # A set that is not listed, as after a stop halfway, is not seen.
    os.makedirs(os.path.join(scratch_dir, "sets", "99999999999999999999-stopped"))
    assert published_tables(spark, scratch_dir)["dashboard_all_slices"].agg({"orders": "max"}).first()[0] == part.count()


@pytest.mark.parametrize("choice", [("All", "All", "All"), ("Beauty", "Email", "4"), ("Toys", "All", "2")])
def test_answers_equal_the_single_panels(spark, small_dir, choice):
    clean = clean_table(spark, small_dir)
    requests = spark.createDataFrame([(1, *choice), (2, *choice), (3, "All", "All", "Q4"), (4, "All", "All", None)], "request_id long, category string, channel string, quarter string")
    answers = answer_requests(clean, requests).collect()
    assert {r.request_id for r in answers} == {1, 2}

    piece = panels.slice_filter(clean, *choice)
    tables = {
        "dashboard_kpis": (panels.dashboard_kpis(clean, *choice), None, None),
        "monthly_trend_dense": (panels.monthly_trend_dense(piece), "month", "month_label"),
        "category_share": (panels.category_share(piece), None, "category"),
        "segment_revenue_dense": (panels.segment_revenue_dense(piece), "position", "customer_segment"),
        "heatmap_dense": (panels.heatmap_dense(piece), "position", "day_abbr"),
        "top_products_table": (panels.top_products_table(piece), "rank", "product_name"),
    }
    expected = {}
    for panel, (table, position, item) in tables.items():
        for place, row in enumerate(table.orderBy(item).collect() if item else table.collect(), 1):
            for name, kind in table.dtypes:
                if kind in ("double", "bigint"):
                    label = "return_rate_label" if name == "return_rate_pct" else f"{name}_label"
                    key = (panel, row[position] if position else place, name)
                    expected[key] = (row[item] if item else None, row[name], row[label] if label in table.columns else None)
    for request in (1, 2):
        own = {(r.panel, r.position, r.measure): (r.item, r.value, r.label) for r in answers if r.request_id == request}
        assert own.keys() == expected.keys()
        for key, (item, value, label) in expected.items():
            assert own[key][0] == item and own[key][2] == label, key
            assert own[key][1] == (value if value is None else pytest.approx(value)), key


def test_cleaning_keeps_working_on_an_empty_table(spark):
    assert clean_transactions(raw_frame(spark, [])).table().count() == 0
