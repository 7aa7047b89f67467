"""Physical plans: no Python evaluation, no pair-producing joins, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyspark.operators import cleaning as operators
from tallyspark.operators import panels
from tallyspark.operators import reports as reports_operators
from tallyspark.queries import audits, cleaning, dashboard, landing, profiling, reports, synth
from tallyspark.sources.tables import raw_transactions

QUERIES = {
    "dedup_sales": cleaning.dedup_sales,
    "outlier_rows": cleaning.outlier_rows,
    "approx_quantile_bounds": cleaning.approx_quantile_bounds,
    "kpi_summary": dashboard.kpi_summary,
    "top_products_table": dashboard.top_products_table,
    "heatmap_dense": dashboard.heatmap_dense,
    "channel_options": dashboard.channel_options,
    "dashboard_all_slices": dashboard.dashboard_all_slices,
    "top_products_all_slices": dashboard.top_products_all_slices,
    "heatmap_all_slices": dashboard.heatmap_all_slices,
    "dashboard_request_replay": dashboard.dashboard_request_replay,
    "landing_quarantine": landing.landing_quarantine,
    "landing_schema_inference": landing.landing_schema_inference,
    "catalog_mismatch_rows": audits.catalog_mismatch_rows,
    "revenue_formula_mismatch": audits.revenue_formula_mismatch,
    "raw_duplicate_count": profiling.raw_duplicate_count,
    "customer_segment_drift": profiling.customer_segment_drift,
    "category_split": profiling.category_split,
    "segment_summary": reports.segment_summary,
    "weekday_month_pivot": reports.weekday_month_pivot,
    "generate_transactions": synth.generate_transactions,
    "weighted_labels": synth.weighted_labels,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_or_pair_joins(spark, small_dir, name):
    text = plan_text(QUERIES[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_narrow_dedup_scan_is_pruned_and_filtered(spark, small_dir):
    raw = raw_transactions(spark, small_dir)
    text = plan_text(operators.dedup_sales(raw, ("ingest_seq",), ["transaction_id", "revenue", "product_name"]))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("customer_id" not in s and "discount_pct" not in s for s in scans)
    assert "GreaterThanOrEqual(revenue,0.0)" in text


@pytest.mark.parametrize("name", ["top_products_table", "dashboard_all_slices", "heatmap_all_slices", "channel_options"])
def test_clean_table_is_not_deduplicated_again(spark, small_dir, name):
    text = plan_text(QUERIES[name](spark, small_dir))
    assert "WindowGroupLimit" not in text and "hashpartitioning(transaction_id" not in text


@pytest.mark.parametrize("tables", [panels.dashboard_tables, reports_operators.report_tables])
def test_job_tables_read_the_sums_not_the_sales(spark, small_dir, tables):
    for name, df in tables(cleaning.clean_table(spark, small_dir)).items():
        text = plan_text(df)
        scans = [line for line in text.splitlines() if line.startswith("Location:")]
        assert scans and all("/sales_sums/" in line for line in scans) and "Expand" not in text, name


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    text = plan_text(cleaning.dedup_sales(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dimension_joins_are_broadcast(spark, small_dir):
    for df in [audits.catalog_mismatch_rows(spark, small_dir), landing.landing_quarantine(spark, small_dir)]:
        assert "BroadcastHashJoin" in plan_text(df)


def test_feed_parse_runs_once_per_line(spark, small_dir):
    text = plan_text(landing.landing_quarantine(spark, small_dir))
    assert text.count("aggregate(transform(split(text") == 1


def test_top_products_per_slice_limits_rows_before_the_shuffle(spark, small_dir):
    # The all-filters slice holds every product; each map task sends at most
    # ten rows per slice.
    text = plan_text(dashboard.top_products_all_slices(spark, small_dir))
    partial = [line for line in text.splitlines() if "WindowGroupLimit" not in line and "row_number(), 10, Partial" in line]
    assert partial


def test_segment_drift_counts_map_side(spark, small_dir):
    # A customer holding many lines reaches the shuffle as one row per segment and task.
    text = plan_text(profiling.customer_segment_drift(spark, small_dir))
    assert "partial_count(1)" in text
    assert "SortAggregate" not in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans == ["ReadSchema: struct<customer_id:string,customer_segment:string,ingest_seq:bigint>"]


def test_returns_summary_collapses_copies_with_a_hash_aggregate(spark, small_dir):
    text = plan_text(profiling.returns_summary(spark, small_dir))
    assert "SortAggregate" not in text
    assert "LessThan(revenue,0.0)" in text
