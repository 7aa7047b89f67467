"""The dashboard job for one filter choice: KPIs and five panel tables.

The slice is taken once, from the finished clean table: filtering before the
dedup or the trim would change which rows survive them. Outputs under
``out_dir``: ``monthly_trend_dense``, ``category_share``,
``segment_revenue_dense``, ``heatmap_dense``, ``top_products_table`` and
``kpis``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.operators import panels
from tallyspark.plans.cleaning_job import write_tables
from tallyspark.schema import ALL


def run_dashboard(clean: DataFrame, out_dir: str, category: str = ALL, channel: str = ALL, quarter=ALL) -> DataFrame:
    """Write the panels of one slice of ``clean`` and return the labelled KPI row.

    All six tables come from one pass over ``clean``.
    """
    tables = panels.dashboard_tables(clean, category, channel, quarter)
    return write_tables(tables, out_dir)["kpis"]
