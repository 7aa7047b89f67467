"""Queries over the CSV export feed (``landing_lines``).

Each function takes ``(spark, data_dir)``. The parsing rules are in
``tallyspark.sources.landing``; tests check them against a line-by-line
parser written in plain Python.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.queries.cleaning import clean_table
from tallyspark.plans.landing_job import run_landing_cleaning, run_landing_ingest
from tallyspark.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tallyspark.session import run_folder
from tallyspark.sources import csv_io, landing
from tallyspark.sources.tables import landing_lines

TYPED_COLUMNS = [
    "transaction_id",
    "date",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "base_price",
    "discount_pct",
    "revenue",
    "city",
    "customer_segment",
    "channel",
    "file_path",
    "line_no",
]


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the typed ingest (typed and quarantine tables written) and return the typed rows."""
    run = run_landing_ingest(landing_lines(spark, data_dir), run_folder(spark, "landing_ingest"))
    return run.typed.select(*TYPED_COLUMNS)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line the typed ingest rejects, with its first failing check."""
    return landing.quarantined(landing.with_reasons(landing_lines(spark, data_dir)))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per CSV column over all twelve-field data lines."""
    return landing.infer_schema(landing_lines(spark, data_dir))


def clean_landing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and cleaning on the feed (returns and clean table written); return the clean table."""
    run = run_landing_cleaning(landing_lines(spark, data_dir), run_folder(spark, "landing_cleaning"))
    return run.clean.select(*CLEAN_COLUMNS)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as a headed CSV folder and read it back with the clean schema."""
    target = os.path.join(run_folder(spark, "export_clean_csv"), "clean_csv")
    csv_io.write_csv(clean_table(spark, data_dir), target)
    return csv_io.read_csv(spark, target, CLEAN_SCHEMA)
