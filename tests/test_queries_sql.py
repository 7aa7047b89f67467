"""Every query with expected-result SQL gives the same rows in Spark as the SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from rowcompare import diff_rows, duckdb_rows
from tallyspark.queries import audits, cleaning, customers, dashboard, landing, profiling, reports, synth

PAIRS = {
    "clean_transactions": (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "split_returns": (cleaning.split_returns, cleaning.SPLIT_RETURNS_SQL),
    "dedup_sales": (cleaning.dedup_sales, cleaning.DEDUP_SALES_SQL),
    "revenue_quantile_bounds": (cleaning.revenue_quantile_bounds, cleaning.REVENUE_QUANTILE_BOUNDS_SQL),
    "outlier_rows": (cleaning.outlier_rows, cleaning.OUTLIER_ROWS_SQL),
    "clean_reconciliation": (cleaning.clean_reconciliation, cleaning.CLEAN_RECONCILIATION_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "kpi_summary": (dashboard.kpi_summary, dashboard.KPI_SUMMARY_SQL),
    "monthly_trend_dense": (dashboard.monthly_trend_dense, dashboard.MONTHLY_TREND_DENSE_SQL),
    "category_share": (dashboard.category_share, dashboard.CATEGORY_SHARE_SQL),
    "segment_revenue_dense": (dashboard.segment_revenue_dense, dashboard.SEGMENT_REVENUE_DENSE_SQL),
    "heatmap_dense": (dashboard.heatmap_dense, dashboard.HEATMAP_DENSE_SQL),
    "top_products_table": (dashboard.top_products_table, dashboard.TOP_PRODUCTS_TABLE_SQL),
    "category_options": (dashboard.category_options, dashboard.CATEGORY_OPTIONS_SQL),
    "channel_options": (dashboard.channel_options, dashboard.CHANNEL_OPTIONS_SQL),
    "filter_options": (dashboard.filter_options, dashboard.FILTER_OPTIONS_SQL),
    "weighted_labels": (synth.weighted_labels, synth.WEIGHTED_LABELS_SQL),
    "inject_defects": (synth.inject_defects, synth.INJECT_DEFECTS_SQL),
    "generate_transactions": (synth.generate_transactions, synth.GENERATE_TRANSACTIONS_SQL),
    "export_clean_csv": (landing.export_clean_csv, cleaning.CLEAN_TRANSACTIONS_SQL),
    "catalog_mismatch_rows": (audits.catalog_mismatch_rows, audits.CATALOG_MISMATCH_ROWS_SQL),
    "revenue_formula_mismatch": (audits.revenue_formula_mismatch, audits.REVENUE_FORMULA_MISMATCH_SQL),
    "preview_raw": (profiling.preview_raw, profiling.PREVIEW_RAW_SQL),
    "date_calendar": (profiling.date_calendar, profiling.DATE_CALENDAR_SQL),
    "raw_table_shape": (profiling.raw_table_shape, profiling.RAW_TABLE_SHAPE_SQL),
    "raw_duplicate_count": (profiling.raw_duplicate_count, profiling.RAW_DUPLICATE_COUNT_SQL),
    "raw_null_counts": (profiling.raw_null_counts, profiling.RAW_NULL_COUNTS_SQL),
    "raw_negative_count": (profiling.raw_negative_count, profiling.RAW_NEGATIVE_COUNT_SQL),
    "outlier_count": (profiling.outlier_count, profiling.OUTLIER_COUNT_SQL),
    "clean_summary": (profiling.clean_summary, profiling.CLEAN_SUMMARY_SQL),
    "category_split": (profiling.category_split, profiling.CATEGORY_SPLIT_SQL),
    "return_rate": (profiling.return_rate, profiling.RETURN_RATE_SQL),
    "sales_report_insights": (reports.sales_report_insights, reports.SALES_REPORT_INSIGHTS_SQL),
    "monthly_revenue": (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "monthly_revenue_all_years": (reports.monthly_revenue_all_years, reports.MONTHLY_REVENUE_ALL_YEARS_SQL),
    "peak_month": (reports.peak_month, reports.PEAK_MONTH_SQL),
    "category_revenue": (reports.category_revenue, reports.CATEGORY_REVENUE_SQL),
    "segment_summary": (reports.segment_summary, reports.SEGMENT_SUMMARY_SQL),
    "weekday_month_pivot": (reports.weekday_month_pivot, reports.WEEKDAY_MONTH_PIVOT_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "loyal_revenue_share": (reports.loyal_revenue_share, reports.LOYAL_REVENUE_SHARE_SQL),
    "weekend_aov_lift": (reports.weekend_aov_lift, reports.WEEKEND_AOV_LIFT_SQL),
    "q4_revenue_share": (reports.q4_revenue_share, reports.Q4_REVENUE_SHARE_SQL),
    "dashboard_all_slices": (dashboard.dashboard_all_slices, dashboard.DASHBOARD_ALL_SLICES_SQL),
    "monthly_trend_all_slices": (dashboard.monthly_trend_all_slices, dashboard.MONTHLY_TREND_ALL_SLICES_SQL),
    "category_share_all_slices": (dashboard.category_share_all_slices, dashboard.CATEGORY_SHARE_ALL_SLICES_SQL),
    "segment_revenue_all_slices": (dashboard.segment_revenue_all_slices, dashboard.SEGMENT_REVENUE_ALL_SLICES_SQL),
    "heatmap_all_slices": (dashboard.heatmap_all_slices, dashboard.HEATMAP_ALL_SLICES_SQL),
    "top_products_all_slices": (dashboard.top_products_all_slices, dashboard.TOP_PRODUCTS_ALL_SLICES_SQL),
    "dashboard_request_replay": (dashboard.dashboard_request_replay, dashboard.DASHBOARD_REQUEST_REPLAY_SQL),
    "returns_summary": (profiling.returns_summary, profiling.RETURNS_SUMMARY_SQL),
    "arrival_delay_profile": (profiling.arrival_delay_profile, profiling.ARRIVAL_DELAY_PROFILE_SQL),
    "customer_segment_drift": (profiling.customer_segment_drift, profiling.CUSTOMER_SEGMENT_DRIFT_SQL),
    "monthly_revenue_yoy": (reports.monthly_revenue_yoy, reports.MONTHLY_REVENUE_YOY_SQL),
    "demo_data_build": (synth.demo_data_build, synth.DEMO_DATA_BUILD_SQL),
    "transaction_ledger": (customers.transaction_ledger, customers.TRANSACTION_LEDGER_SQL),
    "customer_rfm": (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "customer_cohort_retention": (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    "revenue_as_reported": (customers.revenue_as_reported, customers.REVENUE_AS_REPORTED_SQL),
    "product_affinity": (customers.product_affinity, customers.PRODUCT_AFFINITY_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    fn, sql = PAIRS[name]
    df = fn(spark, data_dir)
    names, ref = duckdb_rows(data_dir, sql)
    assert df.columns == names
    only_spark, only_ref = diff_rows([tuple(r) for r in df.collect()], ref)
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])
