"""Jobs write their outputs, a rerun gives the same tables, CSV round trips keep values."""

from __future__ import annotations

import os

import pytest
from fixtures import edge_frame, raw_frame, raw_row
from tallyspark.operators import cleaning, profiling
from tallyspark.plans.cleaning_job import run_cleaning
from tallyspark.plans.dashboard_job import run_dashboard
from tallyspark.plans.landing_job import run_landing_cleaning
from tallyspark.plans.report_job import run_sales_report
from tallyspark.schema import CLEAN_SCHEMA
from tallyspark.sources import csv_io
from tallyspark.sources.tables import landing_lines, raw_transactions


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_job_outputs_and_rerun(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir)
    first = run_cleaning(raw, scratch_dir)
    first_clean = spark.createDataFrame(first.clean.collect(), first.clean.schema)
    for name in ["profile/shape", "profile/duplicates", "profile/nulls", "profile/negatives", "returns", "clean",
                 "report/outliers", "report/summary"]:
        assert os.path.exists(os.path.join(scratch_dir, name, "_SUCCESS")), name
    second = run_cleaning(raw, scratch_dir)
    assert _same(first_clean, second.clean)
    assert second.table("report/summary").first().final_rows == second.clean.count()
    assert second.returns.count() == cleaning.split_returns(raw).count()


def test_duplicates_are_sought_only_among_repeated_ids(spark, scratch_dir, monkeypatch):
    rows = [raw_row(k, f"T{k}", "2023-01-02", 1000.0) for k in range(50)]
    rows += [raw_row(60, "T1", "2023-01-02", 1000.0), raw_row(61, "T2", "2023-01-03", 7000.0), raw_row(62, "T3", "2023-01-02", -1000.0)]
    rows += [raw_row(63 + k, None, "2023-01-04", 5000.0) for k in range(3)]
    compared, count = [], profiling.duplicate_count

    def counted(lines, cols):
        compared.append(lines.count())
        return count(lines, cols)

    monkeypatch.setattr(profiling, "duplicate_count", counted)
    run = run_cleaning(raw_frame(spark, rows), scratch_dir)
    assert compared == [9]  # two lines each of T1, T2 and T3, and three without an id
    assert run.table("profile/duplicates").first().duplicate_rows == 3
    assert {r.transaction_id: r.ingest_seq for r in run.table("stage/dedup").collect()} == {None: 63} | {f"T{k}": k for k in range(50)}


def test_report_and_dashboard_jobs(spark, small_dir, scratch_dir):
    clean = cleaning.clean_transactions(raw_transactions(spark, small_dir)).table()
    insights = run_sales_report(clean, os.path.join(scratch_dir, "report"))
    assert insights.count() == 1
    for name in ["monthly_revenue", "category_revenue", "segment_summary", "weekday_month_pivot", "top_products"]:
        assert os.path.exists(os.path.join(scratch_dir, "report", name, "_SUCCESS"))
    kpis = run_dashboard(clean, os.path.join(scratch_dir, "dash"), category="Beauty", quarter="2").first()
    trend = spark.read.parquet(os.path.join(scratch_dir, "dash", "monthly_trend_dense")).collect()
    assert len(trend) == 12 and sum(r.revenue for r in trend) == kpis.total_revenue
    assert kpis.return_rate_label == "0.0%"


def test_landing_cleaning_job(spark, small_dir, scratch_dir):
    run = run_landing_cleaning(landing_lines(spark, small_dir), scratch_dir)
    assert run.clean.count() > 0
    assert os.path.exists(os.path.join(scratch_dir, "ingest", "quarantine", "_SUCCESS"))
    assert os.path.exists(os.path.join(scratch_dir, "cleaning", "returns", "_SUCCESS"))


def test_csv_round_trip_keeps_awkward_values(spark, scratch_dir):
    # Made-up lines with commas, quotes, spaces, non-ASCII text and nulls.
    rows = [
        raw_row(1, None, "2023-05-01", 1000.0, product='Aurora 55" Smart TV, "Edition"', category=None),
        raw_row(2, "TXN2", "2023-05-02", 24233000.0, product="Set Piring — Édition Spéciale", category=" Fashion "),
        raw_row(3, "TXN3", "2023-05-03", 0.1 + 0.2, product="", city="", category="Beauty"),
    ]
    clean = cleaning.enrich(cleaning.dedup_sales(raw_frame(spark, rows))).select(*CLEAN_SCHEMA.fieldNames())
    target = os.path.join(scratch_dir, "csv")
    csv_io.write_csv(clean, target)
    csv_io.write_csv(clean, target)
    back = csv_io.read_csv(spark, target, CLEAN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_job_tables_equal_direct_operators(spark, medium_dir):
    from tallyspark.operators import panels, reports

    clean = cleaning.clean_transactions(raw_transactions(spark, medium_dir)).table()
    report = reports.report_tables(clean, 2023, 10)
    direct = {
        "monthly_revenue": reports.monthly_revenue(clean, 2023),
        "category_revenue": reports.category_revenue(clean),
        "segment_summary": reports.segment_summary(clean),
        "weekday_month_pivot": reports.weekday_month_pivot(clean),
        "top_products": reports.top_products(clean, 10),
        "insights": reports.insights(clean),
    }
    for name, df in direct.items():
        assert sorted(map(tuple, report[name].collect())) == sorted(map(tuple, df.collect())), name
    for choice in [("All", "All", "All"), ("Beauty", "Email", "3"), ("Toys", "All", "All"), ("All", "Organic", "5")]:
        dash = panels.dashboard_tables(clean, *choice)
        slice_df = panels.slice_filter(clean, *choice)
        direct = {
            "kpis": panels.dashboard_kpis(clean, *choice),
            "monthly_trend_dense": panels.monthly_trend_dense(slice_df),
            "category_share": panels.category_share(slice_df),
            "segment_revenue_dense": panels.segment_revenue_dense(slice_df),
            "heatmap_dense": panels.heatmap_dense(slice_df),
            "top_products_table": panels.top_products_table(slice_df),
        }
        for name, df in direct.items():
            got = sorted(map(tuple, dash[name].collect()), key=repr)
            want = sorted(map(tuple, df.collect()), key=repr)
            assert got == want, (choice, name)


def test_report_job_fails_when_a_segment_is_missing(spark, scratch_dir):
    # The edge table has no Occasional sales, so the strict segment summary
    # fails; the failure reaches the caller although the tables are written
    # side by side.
    clean = cleaning.clean_transactions(edge_frame(spark)).table()
    with pytest.raises(Exception, match="segment has no rows"):
        run_sales_report(clean, scratch_dir)


def test_written_csv_is_compressed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    csv_io.write_csv(spark.range(2000).selectExpr("id", "'a longer text' AS text"), path)
    files = [name for name in os.listdir(path) if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert spark.read.option("header", "true").csv(path).count() == 2000
