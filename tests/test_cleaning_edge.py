"""Cleaning rules on small tables built here, where each outcome can be worked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import edge_frame, raw_frame, raw_row
from tallyspark.operators import cleaning, panels, profiling, reports
from tallyspark.schema import CLEAN_SCHEMA


def test_edge_bounds_and_kept_rows(spark):
    result = cleaning.clean_transactions(edge_frame(spark))
    assert result.bounds.n == 6
    assert result.bounds.lower == pytest.approx(5000.0)
    assert result.bounds.upper == pytest.approx(9_530_000.0)
    kept = sorted((r.transaction_id, r.revenue, r.city) for r in result.table().collect())
    assert kept == [
        ("T1", 100000.0, "Jakarta"),
        ("T2", 200000.0, "Unknown"),
        ("T3", 300000.0, "Bali"),
        ("T6", 600000.0, "Jakarta"),
    ]


def test_edge_clean_schema_and_calendar(spark):
    table = cleaning.clean_transactions(edge_frame(spark)).table()
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in CLEAN_SCHEMA]
    rows = {r.transaction_id: r for r in table.collect()}
    assert rows["T1"].day_of_week == "Monday" and not rows["T1"].is_weekend
    assert rows["T2"].day_of_week == "Saturday" and rows["T2"].is_weekend
    assert rows["T3"].day_of_week == "Sunday" and rows["T3"].is_weekend
    assert rows["T6"].month_name == "Dec" and rows["T6"].quarter == 4
    assert rows["T6"].margin_est == pytest.approx(150000.0)


def test_edge_returns_keep_raw_text(spark):
    returns = cleaning.split_returns(edge_frame(spark)).collect()
    assert [(r.transaction_id, r.revenue, r.city) for r in returns] == [("T3", -50000.0, None)]


def test_edge_reports(spark):
    clean = cleaning.clean_transactions(edge_frame(spark)).table()
    row = reports.insights(clean).first()
    assert row.loyal_share_pct == pytest.approx(100 * 200000 / 1200000)
    assert row.q4_share_pct == pytest.approx(50.0)
    assert row.weekend_lift_pct == pytest.approx(100 * (250000 / 350000 - 1))
    assert row.loyal_share_label == "16.7%"
    assert row.weekend_lift_label == "-28.6%"
    assert row.q4_share_label == "50.0%"
    peak = reports.peak_month(clean, 2023).first()
    assert (peak.month, peak.month_name) == (12, "Dec")


def test_edge_return_rate_over_known_revenue(spark):
    assert profiling.return_rate(edge_frame(spark)).first().return_rate_pct == pytest.approx(12.5)


def test_edge_panels(spark):
    clean = cleaning.clean_transactions(edge_frame(spark)).table()
    trend = panels.monthly_trend_dense(clean).collect()
    assert len(trend) == 12 and sum(1 for r in trend if r.revenue == 0) == 9
    seg = {r.customer_segment: r.revenue for r in panels.segment_revenue_dense(clean).collect()}
    assert seg == {"New": 700000.0, "Occasional": 0.0, "Regular": 300000.0, "Loyal": 200000.0}
    with pytest.raises(Exception, match="segment has no rows"):
        reports.segment_summary(clean).collect()
    empty = panels.kpi_summary(panels.slice_filter(clean, quarter="3")).first()
    assert (empty.total_revenue, empty.orders, empty.aov) == (0.0, 0, None)
    kpi = panels.kpi_summary(clean).first()
    assert (kpi.total_revenue, kpi.orders, kpi.aov) == (1200000.0, 4, 300000.0)


def test_reconciliation_law(spark):
    raw = edge_frame(spark)
    row = profiling.reconciliation(raw, cleaning.clean_transactions(raw)).first()
    assert row.raw_rows == row.returns + row.null_revenue + row.sales
    assert row.sales == row.duplicates + row.outliers + row.clean_rows
    assert (row.returns, row.null_revenue, row.duplicates, row.outliers, row.clean_rows) == (1, 1, 1, 2, 4)


def test_empty_table(spark):
    raw = raw_frame(spark, [])
    result = cleaning.clean_transactions(raw)
    assert (result.bounds.lower, result.bounds.upper, result.bounds.n) == (None, None, 0)
    assert result.table().count() == 0
    summary = profiling.clean_summary(result.table()).first()
    assert (summary.final_rows, summary.missing_cells, summary.first_date, summary.mean_revenue) == (0, 0, None, None)
    assert reports.insights(result.table()).first().loyal_share_pct is None
    kpis = panels.dashboard_kpis(result.table()).first()
    assert (kpis.total_revenue, kpis.orders, kpis.aov, kpis.return_rate_pct) == (0.0, 0, None, None)
    assert kpis.aov_label is None and kpis.orders_label == "0"
    assert reports.peak_month(result.table()).count() == 0


def test_equal_revenues_trim_nothing(spark):
    rows = [raw_row(i, f"T{i}", "2023-05-01", 250000.0) for i in range(1, 8)]
    result = cleaning.clean_transactions(raw_frame(spark, rows))
    assert result.bounds.lower == result.bounds.upper == 250000.0
    assert result.table().count() == 7


def test_nan_revenue_is_missing_and_null_ids_are_one_group(spark):
    rows = [
        raw_row(1, None, "2023-05-01", 100000.0),
        raw_row(2, None, "2023-05-02", 200000.0),
        raw_row(3, "T9", "2023-05-03", float("nan")),
        raw_row(4, "T9", "2023-05-04", 300000.0),
    ]
    raw = raw_frame(spark, rows)
    dedup = {(r.transaction_id, r.ingest_seq) for r in cleaning.dedup_sales(raw).collect()}
    assert dedup == {(None, 1), ("T9", 4)}
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(raw).collect()}
    assert nulls["revenue"] == 1 and nulls["transaction_id"] == 2
    assert profiling.negative_count(raw).first().negative_rows == 0


def test_dedup_keeps_smallest_ingest_seq_whatever_the_order(spark):
    rows = [raw_row(9, "T1", "2023-05-09", 900000.0), raw_row(3, "T1", "2023-05-03", 300000.0)]
    raw = raw_frame(spark, rows).repartition(2)
    assert [r.ingest_seq for r in cleaning.dedup_sales(raw).collect()] == [3]


def test_duplicate_count_shuffles_hashes_and_tells_apart_where_nulls_are(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, "a"), (None, None)], "x string, y string")
    found = profiling.duplicate_count(rows, ["x", "y"])
    assert found.first().duplicate_rows == 1
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("(x#" in line for line in shuffles)


def test_duplicate_count_treats_null_and_nan_as_equal(spark):
    rows = [
        raw_row(1, "T1", "2023-05-01", float("nan"), city=None),
        raw_row(2, "T1", "2023-05-01", float("nan"), city=None),
        raw_row(3, "T1", "2023-05-01", 5.0, city=None),
    ]
    assert profiling.duplicate_count(raw_frame(spark, rows)).first().duplicate_rows == 1


def test_ties_at_rank_ten_and_peak(spark):
    rows = []
    for i in range(11):
        rows.append(raw_row(i + 1, f"T{i}", "2023-03-01", 100000.0, product=f"P{i:02d}"))
    rows.append(raw_row(50, "T50", "2023-04-01", 0.0))
    rows.append(raw_row(51, "T51", "2023-04-02", 1e9))
    clean = cleaning.clean_transactions(raw_frame(spark, rows)).table()
    top = reports.top_products(clean, 10).collect()
    assert len(top) == 10 and top[-1].product_name == "P09"
    table = panels.top_products_table(clean, 10).collect()
    assert [r.rank for r in table] == list(range(1, 11))
    assert table[0].revenue_label == "Rp 0.1M" and table[0].aov_label == "Rp 100K"


def test_peak_month_tie_earliest(spark):
    rows = [
        raw_row(1, "A", "2023-02-01", 500000.0),
        raw_row(2, "B", "2023-05-01", 500000.0),
        raw_row(3, "C", "2023-05-02", 0.0),
        raw_row(4, "D", "2023-07-02", 0.0),
    ]
    clean = cleaning.enrich(cleaning.dedup_sales(raw_frame(spark, rows)))
    assert reports.peak_month(clean, 2023).first().month == 2


def test_null_category_left_out_of_category_panels(spark):
    rows = [raw_row(i, f"T{i}", "2023-05-01", 100000.0 * i, category=None if i == 2 else "Beauty") for i in range(1, 5)]
    clean = cleaning.enrich(cleaning.dedup_sales(raw_frame(spark, rows)))
    share = panels.category_share(clean).collect()
    assert [(r.category, r.share_pct) for r in share] == [("Beauty", 100.0)]
    assert [r.category for r in reports.category_revenue(clean).collect()] == ["Beauty"]
    opts = panels.category_options(clean).orderBy("position").collect()
    assert [o.value for o in opts] == ["All", "Beauty"]
    summary = profiling.clean_summary(clean.select(*CLEAN_SCHEMA.fieldNames())).first()
    assert summary.missing_cells == 1


def test_quantity_out_of_tinyint_fails(spark):
    raw = raw_frame(spark, [raw_row(1, "T1", "2023-05-01", 1.0, quantity=300)])
    with pytest.raises(Exception):
        cleaning.dedup_sales(raw).collect()


def test_long_ids_survive(spark):
    raw = raw_frame(spark, [raw_row(1, "TXN1203456789", "2023-05-01", 1.0)])
    assert cleaning.dedup_sales(raw).first().transaction_id == "TXN1203456789"


def test_repartitioning_changes_nothing(spark, small_dir):
    from tallyspark.sources.tables import raw_transactions

    raw = raw_transactions(spark, small_dir)
    a = cleaning.clean_transactions(raw).table()
    b = cleaning.clean_transactions(raw.repartition(7, F.rand(3))).table()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_lines_with_repeated_ids_are_set_apart(spark):
    ids = [f"T{k}" for k in range(1000)] + ["T1", "T7", "T7", None, None]
    lines = spark.createDataFrame([(name, k) for k, name in enumerate(ids)], "transaction_id string, ingest_seq bigint")
    single, repeated = cleaning.split_repeated(lines, "transaction_id")
    assert sorted(r.transaction_id or "" for r in repeated.collect()) == ["", "", "T1", "T1", "T7", "T7", "T7"]
    assert {r.ingest_seq for r in single.collect()} == set(range(1000)) - {1, 7}
