"""Profiling queries of the raw and clean transaction tables.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
results over a view ``txn_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.calendar import calendar_columns, day_abbr
from tallyspark.operators import profiling
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL, DEDUP_SALES_SQL, clean_result, clean_table
from tallyspark.schema import LOADED_RAW_SCHEMA, RAW_COLUMNS
from tallyspark.sources.tables import raw_transactions

PREVIEW_RAW_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY ingest_seq) AS INTEGER) AS position
FROM txn_raw ORDER BY ingest_seq LIMIT 5
"""

DATE_CALENDAR_SQL = """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b') AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       strftime(date, '%A') AS day_of_week, strftime(date, '%a') AS day_abbr,
       isodow(date) >= 6 AS is_weekend
FROM (SELECT DISTINCT date FROM txn_raw WHERE date IS NOT NULL) AS d
"""

RAW_TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 14 AS column_count FROM txn_raw"

RAW_DUPLICATE_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM txn_raw GROUP BY {", ".join(RAW_COLUMNS)}) AS g
"""

RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    + (
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
        if c == "revenue"
        else f"count(*) FILTER (WHERE {c} IS NULL)"
    )
    + " AS null_count FROM txn_raw"
    for i, c in enumerate(LOADED_RAW_SCHEMA.fieldNames())
)

RAW_NEGATIVE_COUNT_SQL = "SELECT count(*) FILTER (WHERE revenue < 0 AND NOT isnan(revenue)) AS negative_rows FROM txn_raw"

OUTLIER_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM ({DEDUP_SALES_SQL}) AS d) - (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL}) AS c)
       AS outliers_removed
"""

CLEAN_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT count(*) AS final_rows,
       CAST(coalesce(sum(
         (transaction_id IS NULL)::INT + (date IS NULL)::INT + (customer_id IS NULL)::INT
         + (product_name IS NULL)::INT + (category IS NULL)::INT + (quantity IS NULL)::INT
         + (base_price IS NULL)::INT + (discount_pct IS NULL)::INT + (revenue IS NULL)::INT
         + (city IS NULL)::INT + (customer_segment IS NULL)::INT + (channel IS NULL)::INT
         + (year IS NULL)::INT + (month IS NULL)::INT + (month_name IS NULL)::INT
         + (quarter IS NULL)::INT + (day_of_week IS NULL)::INT + (is_weekend IS NULL)::INT
         + (margin_est IS NULL)::INT), 0) AS BIGINT) AS missing_cells,
       min(date) AS first_date, max(date) AS last_date, avg(revenue) AS mean_revenue
FROM c
"""

CATEGORY_SPLIT_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
g AS (SELECT category, count(*) AS n FROM c WHERE category IS NOT NULL GROUP BY category)
SELECT category, round_even(100.0 * n / sum(n) OVER (), 1) AS row_pct,
       CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position
FROM g
"""

RETURN_RATE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE revenue < 0) / nullif(count(*), 0) AS return_rate_pct
FROM txn_raw WHERE revenue IS NOT NULL AND NOT isnan(revenue)
"""

RETURNS_SUMMARY_SQL = """
WITH r AS (SELECT ingest_seq, any_value(category) AS category, any_value(date) AS date,
                  any_value(revenue) AS revenue
           FROM txn_raw WHERE revenue < 0 AND NOT isnan(revenue) GROUP BY ingest_seq)
SELECT category, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS return_lines, sum(-revenue) AS returned_value
FROM r GROUP BY ALL
"""

CUSTOMER_SEGMENT_DRIFT_SQL = """
WITH l AS (SELECT ingest_seq, any_value(customer_id) AS customer_id,
                  any_value(customer_segment) AS customer_segment
           FROM txn_raw GROUP BY ingest_seq),
s AS (SELECT customer_id, customer_segment, count(*) AS n FROM l GROUP BY ALL),
c AS (SELECT customer_id, sum(n) AS lines, CAST(count(*) AS INTEGER) AS segments,
             string_agg(customer_segment, ', ' ORDER BY customer_segment) AS segment_list,
             arg_max(customer_segment, (n, -rank_in_name)) AS main_segment, max(n) AS main_n
      FROM (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY customer_segment) AS rank_in_name
            FROM s) AS r
      GROUP BY customer_id)
SELECT customer_id, lines, segments, segment_list, main_segment,
       100.0 * main_n / lines AS main_segment_share_pct
FROM c WHERE segments > 1
"""

ARRIVAL_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) - (date - DATE '1970-01-01') AS delay_days,
         count(*) AS lines
  FROM txn_raw GROUP BY 1)
SELECT delay_days, lines,
       100.0 * sum(lines) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(lines) OVER () AS cum_share_pct
FROM d
"""


def preview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw lines in delivery order, all columns, with position 1 to 5."""
    return profiling.preview(raw_transactions(spark, data_dir), ["ingest_seq"], 5)


def date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns once per distinct non-null transaction date."""
    dates = raw_transactions(spark, data_dir).select("date").where("date IS NOT NULL").distinct()
    cols = calendar_columns("date")
    cols["day_abbr"] = day_abbr("date")
    return dates.withColumns(cols).select(
        "date", "year", "month", "month_name", "quarter", "day_of_week", "day_abbr", "is_weekend"
    )


def raw_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw table."""
    return profiling.table_shape(raw_transactions(spark, data_dir))


def raw_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeating an earlier line in all twelve business columns."""
    return profiling.duplicate_count(raw_transactions(spark, data_dir), RAW_COLUMNS)


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column; a NaN revenue counts as missing."""
    return profiling.null_counts(raw_transactions(spark, data_dir))


def raw_negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with negative revenue."""
    return profiling.negative_count(raw_transactions(spark, data_dir))


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows removed by the percentile trim."""
    return profiling.outlier_count(clean_result(spark, data_dir, ["revenue"]))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows, missing cells, date range and mean revenue of the clean table."""
    return profiling.clean_summary(clean_table(spark, data_dir))


def category_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of clean rows per category, one decimal, most frequent first."""
    return profiling.category_split(clean_table(spark, data_dir, ["category"]))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of raw lines with known revenue that are returns."""
    return profiling.return_rate(raw_transactions(spark, data_dir))


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines and returned value per category and month, copies counted once."""
    return profiling.returns_summary(raw_transactions(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per day of delay between sale and load, with cumulative share."""
    return profiling.arrival_delay_profile(raw_transactions(spark, data_dir))


def customer_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen under more than one segment, with their main segment and its share."""
    return profiling.segment_drift(raw_transactions(spark, data_dir))
