"""Dashboard queries for one filter choice, the option lists and the slice cube.

Each function takes ``(spark, data_dir)`` and uses the default filter choice
(All, All, All); the operators in ``tallyspark.operators.panels`` take any
choice. ``*_SQL`` constants state the same results over a view ``txn_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import panels, slices
from tallyspark.plans.dashboard_job import run_dashboard
from tallyspark.plans.publish_job import publish_dashboard
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL, clean_result, clean_table
from tallyspark.schema import MONTHS
from tallyspark.session import run_folder, stage
from tallyspark.sources.tables import dashboard_requests

_CLEAN = f"WITH c AS ({CLEAN_TRANSACTIONS_SQL})"

# Clean columns a slice filter reads, and those the dashboard job reads.
_SLICE_COLUMNS = ["category", "channel", "quarter", "revenue"]
_DASHBOARD_COLUMNS = [*_SLICE_COLUMNS, "date", "month", "customer_segment", "product_name"]

KPI_SUMMARY_SQL = f"""{_CLEAN}
SELECT coalesce(sum(revenue), 0) AS total_revenue, count(*) AS orders, avg(revenue) AS aov FROM c
"""

MONTHLY_TREND_DENSE_SQL = f"""{_CLEAN},
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month, strftime(make_date(2000, m.month, 1), '%b') AS month_label,
       coalesce(sum(c.revenue), 0) AS revenue
FROM m LEFT JOIN c ON c.month = m.month GROUP BY m.month
"""

CATEGORY_SHARE_SQL = f"""{_CLEAN},
g AS (SELECT category, sum(revenue) AS revenue FROM c WHERE category IS NOT NULL GROUP BY category)
SELECT category, revenue, 100.0 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct FROM g
"""

SEGMENT_REVENUE_DENSE_SQL = f"""{_CLEAN},
s(customer_segment, position) AS (VALUES ('New', 1), ('Occasional', 2), ('Regular', 3), ('Loyal', 4))
SELECT s.customer_segment, s.position, coalesce(sum(c.revenue), 0) AS revenue
FROM s LEFT JOIN c USING (customer_segment) GROUP BY s.customer_segment, s.position
"""

_DENSE_CELLS = ",\n       ".join(
    f"coalesce(sum(c.revenue) FILTER (WHERE c.month = {i + 1}), 0) / 1000000.0 AS {m}"
    for i, m in enumerate(MONTHS)
)

HEATMAP_DENSE_SQL = f"""{_CLEAN},
d(day_abbr, position) AS (VALUES ('Mon', 1), ('Tue', 2), ('Wed', 3), ('Thu', 4), ('Fri', 5), ('Sat', 6), ('Sun', 7))
SELECT d.day_abbr, d.position,
       {_DENSE_CELLS}
FROM d LEFT JOIN c ON isodow(c.date) = d.position GROUP BY d.day_abbr, d.position
"""

TOP_PRODUCTS_TABLE_SQL = f"""{_CLEAN},
g AS (SELECT product_name, category, count(*) AS orders, sum(revenue) AS revenue, avg(revenue) AS aov
      FROM c WHERE category IS NOT NULL GROUP BY product_name, category)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name, category) AS INTEGER) AS rank,
       product_name, category, orders, revenue, aov,
       'Rp ' || printf('%.1f', revenue / 1e6) || 'M' AS revenue_label,
       'Rp ' || printf('%.0f', aov / 1e3) || 'K' AS aov_label
FROM g ORDER BY revenue DESC, product_name, category LIMIT 10
"""

DASHBOARD_KPIS_SQL = f"""{_CLEAN},
k AS (SELECT coalesce(sum(revenue), 0) AS total_revenue, count(*) AS orders, avg(revenue) AS aov,
             100.0 * count(*) FILTER (WHERE revenue < 0) / nullif(count(*), 0) AS return_rate_pct FROM c)
SELECT total_revenue, orders, aov, return_rate_pct,
       'Rp ' || printf('%.2f', total_revenue / 1e9) || 'B' AS total_revenue_label,
       format('{{:,}}', orders) AS orders_label,
       'Rp ' || printf('%.0f', aov / 1e3) || 'K' AS aov_label,
       printf('%.1f', return_rate_pct) || '%' AS return_rate_label
FROM k
"""

CATEGORY_OPTIONS_SQL = f"""{_CLEAN}
SELECT 0 AS position, 'All' AS label, 'All' AS value
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER), category, category
FROM (SELECT DISTINCT category FROM c WHERE category IS NOT NULL) AS d
"""

_CLEAN_WITH_SEQ = CLEAN_TRANSACTIONS_SQL.replace("d.channel,\n", "d.channel, d.ingest_seq,\n", 1)

CHANNEL_OPTIONS_SQL = f"""WITH c AS ({_CLEAN_WITH_SEQ})
SELECT 0 AS position, 'All' AS label, 'All' AS value
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY first_seq, channel) AS INTEGER), channel, channel
FROM (SELECT channel, min(ingest_seq) AS first_seq FROM c WHERE channel IS NOT NULL GROUP BY channel) AS d
"""

FILTER_OPTIONS_SQL = f"""
SELECT 'category' AS filter, * FROM ({CATEGORY_OPTIONS_SQL}) AS a
UNION ALL SELECT 'channel', * FROM ({CHANNEL_OPTIONS_SQL}) AS b
UNION ALL SELECT 'quarter', * FROM (VALUES (0, 'All', 'All'), (1, 'Q1', '1'), (2, 'Q2', '2'),
                                           (3, 'Q3', '3'), (4, 'Q4', '4')) AS q(position, label, value)
"""


_SLICES = f"""{_CLEAN},
cats AS (SELECT 'All' AS category UNION ALL SELECT DISTINCT category FROM c WHERE category IS NOT NULL),
chans AS (SELECT 'All' AS channel UNION ALL SELECT DISTINCT channel FROM c WHERE channel IS NOT NULL),
qs AS (SELECT * FROM (VALUES ('All'), ('1'), ('2'), ('3'), ('4')) AS q(quarter)),
s AS (SELECT * FROM cats, chans, qs)"""

_IN_SLICE = """(s.category = 'All' OR c.category = s.category)
   AND (s.channel = 'All' OR c.channel = s.channel)
   AND (s.quarter = 'All' OR CAST(c.quarter AS VARCHAR) = s.quarter)"""

DASHBOARD_ALL_SLICES_SQL = f"""{_SLICES}
SELECT s.category, s.channel, s.quarter, coalesce(sum(c.revenue), 0) AS total_revenue,
       count(c.revenue) AS orders, avg(c.revenue) AS aov
FROM s LEFT JOIN c ON {_IN_SLICE}
GROUP BY s.category, s.channel, s.quarter
"""

MONTHLY_TREND_ALL_SLICES_SQL = f"""{_SLICES},
sm AS (SELECT s.*, CAST(m.range AS INTEGER) AS month FROM s, range(1, 13) AS m)
SELECT s.category, s.channel, s.quarter, s.month, strftime(make_date(2000, s.month, 1), '%b') AS month_label,
       coalesce(sum(c.revenue), 0) AS revenue
FROM sm AS s LEFT JOIN c ON {_IN_SLICE} AND c.month = s.month
GROUP BY s.category, s.channel, s.quarter, s.month
"""

CATEGORY_SHARE_ALL_SLICES_SQL = f"""{_SLICES},
g AS (SELECT s.category, s.channel, s.quarter, c.category AS part_category, sum(c.revenue) AS revenue
      FROM s JOIN c ON {_IN_SLICE} WHERE c.category IS NOT NULL
      GROUP BY s.category, s.channel, s.quarter, c.category)
SELECT *, 100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY category, channel, quarter), 0) AS share_pct
FROM g
"""

SEGMENT_REVENUE_ALL_SLICES_SQL = f"""{_SLICES},
seg(customer_segment, position) AS (VALUES ('New', 1), ('Occasional', 2), ('Regular', 3), ('Loyal', 4)),
ss AS (SELECT * FROM s, seg)
SELECT s.category, s.channel, s.quarter, s.customer_segment, s.position, coalesce(sum(c.revenue), 0) AS revenue
FROM ss AS s LEFT JOIN c ON {_IN_SLICE} AND c.customer_segment = s.customer_segment
GROUP BY s.category, s.channel, s.quarter, s.customer_segment, s.position
"""

HEATMAP_ALL_SLICES_SQL = f"""{_SLICES},
d(day_abbr, day_position) AS (VALUES ('Mon', 1), ('Tue', 2), ('Wed', 3), ('Thu', 4), ('Fri', 5), ('Sat', 6), ('Sun', 7)),
sd AS (SELECT s.*, d.*, CAST(m.range AS INTEGER) AS month FROM s, d, range(1, 13) AS m)
SELECT s.category, s.channel, s.quarter, s.day_abbr, s.day_position, s.month,
       coalesce(sum(c.revenue), 0) / 1000000.0 AS revenue_m
FROM sd AS s LEFT JOIN c ON {_IN_SLICE} AND isodow(c.date) = s.day_position AND c.month = s.month
GROUP BY s.category, s.channel, s.quarter, s.day_abbr, s.day_position, s.month
"""

TOP_PRODUCTS_ALL_SLICES_SQL = f"""{_SLICES},
g AS (SELECT s.category, s.channel, s.quarter, c.product_name, c.category AS part_category,
             count(*) AS orders, sum(c.revenue) AS revenue, avg(c.revenue) AS aov
      FROM s JOIN c ON {_IN_SLICE} WHERE c.category IS NOT NULL
      GROUP BY s.category, s.channel, s.quarter, c.product_name, c.category),
r AS (SELECT *, row_number() OVER (PARTITION BY category, channel, quarter
                                   ORDER BY revenue DESC, product_name, part_category) AS rank FROM g)
SELECT category, channel, quarter, CAST(rank AS INTEGER) AS rank, product_name, part_category, orders, revenue, aov
FROM r WHERE rank <= 10
"""

DASHBOARD_REQUEST_REPLAY_SQL = f"""
WITH k AS ({DASHBOARD_ALL_SLICES_SQL})
SELECT r.request_id, coalesce(r.quarter IN ('All', '1', '2', '3', '4'), false) AS is_valid,
       CASE WHEN r.quarter IN ('All', '1', '2', '3', '4') THEN coalesce(k.total_revenue, 0) END AS total_revenue,
       CASE WHEN r.quarter IN ('All', '1', '2', '3', '4') THEN coalesce(k.orders, 0) END AS orders,
       CASE WHEN r.quarter IN ('All', '1', '2', '3', '4') THEN k.aov END AS aov
FROM dashboard_requests AS r
LEFT JOIN k ON k.category = r.category AND k.channel = r.channel AND k.quarter = r.quarter
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, orders and AOV of the unfiltered slice."""
    return panels.kpi_summary(panels.slice_filter(clean_table(spark, data_dir, _SLICE_COLUMNS)))


def monthly_trend_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for each of the twelve months, zero-filled."""
    return panels.monthly_trend_dense(panels.slice_filter(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "month"])))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and its percent of the slice total."""
    return panels.category_share(panels.slice_filter(clean_table(spark, data_dir, _SLICE_COLUMNS)))


def segment_revenue_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the four segments in fixed order, zero-filled."""
    return panels.segment_revenue_dense(panels.slice_filter(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "customer_segment"])))


def heatmap_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by month revenue in millions, zero in empty cells."""
    return panels.heatmap_dense(panels.slice_filter(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "date", "month"])))


def top_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (product, category) groups with orders, AOV and labels."""
    return panels.top_products_table(panels.slice_filter(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "product_name"])), 10)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job (five panels written) and return the labelled KPIs."""
    return run_dashboard(clean_table(spark, data_dir, _DASHBOARD_COLUMNS), run_folder(spark, "dashboard"))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category filter options."""
    return panels.category_options(clean_table(spark, data_dir, ["category"]))


def channel_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel filter options, in order of first delivery."""
    return panels.channel_options(clean_result(spark, data_dir, ["channel"]).clean, ["ingest_seq"])


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three filter option lists."""
    return panels.filter_options(clean_result(spark, data_dir, ["category", "channel"]).clean, ["ingest_seq"])


def dashboard_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI values for every category, channel and quarter combination."""
    return slices.kpi_all_slices(clean_table(spark, data_dir, _SLICE_COLUMNS))


def monthly_trend_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-month trend for every filter combination."""
    return slices.monthly_trend_all_slices(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "month"]))


def category_share_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category donut for every filter combination."""
    return slices.category_share_all_slices(clean_table(spark, data_dir, _SLICE_COLUMNS))


def segment_revenue_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment panel for every filter combination."""
    return slices.segment_revenue_all_slices(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "customer_segment"]))


def heatmap_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday by month heatmap for every filter combination, as long rows."""
    return slices.heatmap_all_slices(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "date", "month"]))


def top_products_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten products table for every filter combination."""
    return slices.top_products_all_slices(clean_table(spark, data_dir, [*_SLICE_COLUMNS, "product_name"]), 10)


def dashboard_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI values of every logged dashboard request."""
    kpis = stage(slices.kpi_all_slices(clean_table(spark, data_dir, _SLICE_COLUMNS)), "slice_kpis")
    return slices.replay_requests(dashboard_requests(spark, data_dir), kpis)


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the filter options and every panel for all filter choices as one set; one row per table."""
    clean = clean_result(spark, data_dir, _DASHBOARD_COLUMNS).clean
    return publish_dashboard(clean, run_folder(spark, "dashboard_publish"))


def dashboard_kpis_for_request(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """KPIs and panels of one logged request, or of all, one row per value."""
    requests = dashboard_requests(spark, data_dir)
    if request_id is not None:
        requests = requests.where(F.col("request_id") == request_id)
    return slices.answer_requests(clean_table(spark, data_dir, _DASHBOARD_COLUMNS), requests)
