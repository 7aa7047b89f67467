"""The sales report job: five report tables and one row of insight ratios.

Outputs under ``out_dir``: ``monthly_revenue`` (for the report year),
``category_revenue``, ``segment_summary`` (the job fails if a segment has no
rows), ``weekday_month_pivot``, ``top_products`` and ``insights``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.operators import reports
from tallyspark.plans.cleaning_job import write_tables


def run_sales_report(clean: DataFrame, out_dir: str, year: int = 2023, k: int = 10) -> DataFrame:
    """Write the report tables of ``clean`` and return the insights row.

    All six tables come from one pass over ``clean``.
    """
    tables = reports.report_tables(clean, year, k)
    return write_tables(tables, out_dir)["insights"]
