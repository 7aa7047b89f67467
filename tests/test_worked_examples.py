"""Audits, filter combinations and feed reruns on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import raw_frame, raw_row

from tallyspark.operators import audits, slices
from tallyspark.plans.landing_job import run_landing_ingest
from tallyspark.schema import RAW_COLUMNS

CLEAN = "category string, channel string, quarter int, revenue double, month int, date date, customer_segment string, product_name string"


def _clean(spark):
    # 2023-01-02 is a Monday, 2023-06-04 a Sunday.
    rows = [
        ("Beauty", "Email", 1, 1e6, 1, dt.date(2023, 1, 2), "New", "Soap"),
        ("Beauty", "Organic", 2, 2e6, 6, dt.date(2023, 6, 4), "Loyal", "Balm"),
        ("Fashion", "Email", 1, 5e6, 1, dt.date(2023, 1, 2), "New", "Scarf"),
    ]
    return spark.createDataFrame(rows, CLEAN)


def _slice(df, category="All", channel="All", quarter="All"):
    return df.where((df.category == category) & (df.channel == channel) & (df.quarter == quarter)).collect()


def test_panels_of_every_filter_combination(spark):
    clean = _clean(spark)
    trend = slices.monthly_trend_all_slices(clean)
    assert trend.count() == 3 * 3 * 5 * 12
    assert {r.month: r.revenue for r in _slice(trend, "Beauty") if r.revenue} == {1: 1e6, 6: 2e6}
    segments = slices.segment_revenue_all_slices(clean)
    assert {r.customer_segment: r.revenue for r in _slice(segments, channel="Email")} == {"New": 6e6, "Occasional": 0.0, "Regular": 0.0, "Loyal": 0.0}
    grid = slices.heatmap_all_slices(clean)
    assert {(r.day_position, r.month): r.revenue_m for r in _slice(grid) if r.revenue_m} == {(1, 1): 6.0, (7, 6): 2.0}
    share = slices.category_share_all_slices(clean)
    assert {r.part_category: r.share_pct for r in _slice(share)} == {"Beauty": 37.5, "Fashion": 62.5}
    assert not _slice(share, "Fashion", quarter="2")
    top = slices.top_products_all_slices(clean, k=2)
    assert [(r["rank"], r.product_name) for r in sorted(_slice(top), key=lambda r: r["rank"])] == [(1, "Scarf"), (2, "Balm")]


def test_audits_against_catalog_and_price_formula(spark):
    catalog = spark.createDataFrame([("Beauty", "Soap", 100_000)], "category string, product_name string, base_price bigint")
    beauty = {"category": "Beauty", "product": "Soap"}
    raw = raw_frame(spark, [
        raw_row(1, "T1", "2023-06-05", 280_000.0, price=100_000, quantity=2, **beauty),  # season 1.4
        raw_row(2, "T2", "2023-12-05", -54_000.0, price=100_000, discount=0.1, **beauty),  # season 0.6, returned
        raw_row(3, "T3", "2023-12-05", 55_000.0, price=100_000, discount=0.1, **beauty),
        raw_row(4, "T4", "2023-06-05", 126_000.0, price=90_000, **beauty),
        raw_row(5, "T5", "2023-06-05", None, price=100_000, category="Fashion", product="Soap"),
    ])
    issues = {r.transaction_id: (r.issue, r.catalog_price) for r in audits.catalog_mismatch_rows(raw, catalog).collect()}
    assert issues == {"T4": ("price_differs", 100_000), "T5": ("unknown_product", None)}
    assert [(r.transaction_id, r.expected_revenue) for r in audits.revenue_formula_mismatch(raw).collect()] == [("T3", 54_000.0)]


def test_second_feed_ingest_replaces_both_outputs(spark, scratch_dir):
    def lines(*texts):
        rows = [("exports/a.csv", k + 1, text, dt.datetime(2024, 2, 1)) for k, text in enumerate([",".join(RAW_COLUMNS), *texts])]
        return spark.createDataFrame(rows, "file_path string, line_no int, line string, landed_at timestamp")

    good = "{},2023-01-02,CUST00001,Lamp,Electronics,1,310000,0.0,1000,Kalvara,New,Email"
    run_landing_ingest(lines(good.format("TXN00001"), "junk", "more junk"), scratch_dir)
    run_landing_ingest(lines(good.format("TXN00002"), "other junk"), scratch_dir)
    typed = spark.read.parquet(os.path.join(scratch_dir, "typed")).collect()
    rejected = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect()
    assert [row.transaction_id for row in typed] == ["TXN00002"] and len(rejected) == 1
