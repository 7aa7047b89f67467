"""Reading the stored tables of a data folder.

Each table is Parquet, so Spark prunes columns and pushes filters into the
scan; callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "txn_raw"
CATALOG_TABLE = "product_catalog"
LANDING_TABLE = "landing_lines"
REQUESTS_TABLE = "dashboard_requests"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction lines as loaded: twelve business columns, ingest_seq, loaded_at."""
    return read_table(spark, data_dir, RAW_TABLE)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and list prices: category, slot, product_name, base_price."""
    return read_table(spark, data_dir, CATALOG_TABLE)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the landed CSV export files."""
    return read_table(spark, data_dir, LANDING_TABLE)


def dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged dashboard filter choices."""
    return read_table(spark, data_dir, REQUESTS_TABLE)
