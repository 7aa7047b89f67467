"""The cleaning job: profile the raw lines, write returns, write the clean table.

Outputs under ``out_dir`` (Parquet folders, each replaced on a rerun):

* ``profile/shape``, ``profile/duplicates``, ``profile/nulls``, ``profile/negatives``
* ``returns``, written before any repair
* ``stage/repeated_ids``, marks for the transaction ids that several lines have
* ``stage/dedup``, the deduplicated sales before the trim
* ``clean``, the nineteen-column clean table
* ``report/outliers``, ``report/summary``
* ``filter_options``, the choices of the dashboard's filters. They are the same
  for every choice, and only here is the order of delivery known that sorts them

Lines with a repeated id are few, and only they can repeat an earlier line or
be dropped for one. They are marked once, so that counting duplicates and
keeping the first sale per id shuffle no other lines.

The deduplicated sales are written once; the percentile bounds (which read
only the revenue column) and the clean table are computed from that stage
table, so the dedup shuffle runs once per job.

Every output is a deterministic function of the input, and each write
replaces its folder through Spark's commit protocol, so a rerun or a restart
after a stop gives the same tables. Later steps read the written clean table,
which also cuts the lineage back to the raw scan.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import panels, profiling
from tallyspark.operators.cleaning import (
    DELIVERY_ORDER,
    TrimBounds,
    dedup_sales,
    enrich,
    repeated_marks,
    split_repeated,
    split_returns,
    trim_bounds,
)
from tallyspark.operators.synth import SEED, generate_transactions
from tallyspark.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from tallyspark.session import small_reads
from tallyspark.sources.csv_io import read_csv, write_csv
from tallyspark.sources.raw_csv import LINE_ORDER, read_csv_export, read_raw_csv


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to ``out_dir/name`` as its own concurrent Spark job.

    The tables are small outputs of one shared, already computed input, so
    their jobs are independent; running them side by side fills executor
    slots that a single small job would leave idle.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_table, df, os.path.join(out_dir, name)) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass(frozen=True)
class CleaningRun:
    """Tables written by one cleaning run, read back from ``out_dir``."""

    out_dir: str
    returns: DataFrame
    clean: DataFrame
    bounds: TrimBounds

    def table(self, name: str) -> DataFrame:
        return self.clean.sparkSession.read.parquet(os.path.join(self.out_dir, name))


def run_cleaning(
    raw: DataFrame,
    out_dir: str,
    order_by: Sequence[str] = DELIVERY_ORDER,
    raw_columns: Sequence[str] = tuple(RAW_COLUMNS),
) -> CleaningRun:
    """Profile, split returns, clean and report; see the module text for the outputs."""

    def path(*parts: str) -> str:
        return os.path.join(out_dir, *parts)

    with small_reads(raw.sparkSession):  # a task holds each different id that it reads
        marks = write_table(repeated_marks(raw, "transaction_id"), path("stage", "repeated_ids"))

    def write_profiles() -> None:
        tables = {os.path.join("profile", name): table for name, table in profiling.raw_profile(raw).items()}
        lines = split_repeated(raw, "transaction_id", marks)[1] if "transaction_id" in raw_columns else raw
        tables[os.path.join("profile", "duplicates")] = profiling.duplicate_count(lines, list(raw_columns))
        write_tables(tables, out_dir)

    # The profiles only read the raw lines, so their jobs run alongside the
    # cleaning chain; the returns are written before the repaired tables.
    with ThreadPoolExecutor(max_workers=1) as pool:
        profiles = pool.submit(write_profiles)
        returns = write_table(split_returns(raw), path("returns"))
        dedup = write_table(dedup_sales(raw, order_by, marks=marks), path("stage", "dedup"))
        bounds = trim_bounds(dedup)
        clean = write_table(enrich(dedup.where(bounds.keeps())).select(*CLEAN_COLUMNS), path("clean"))
        clean_rows = clean.count()
        spark = raw.sparkSession
        outliers = spark.createDataFrame([(bounds.n - clean_rows,)], "outliers_removed bigint")
        reports = {"outliers": outliers, "summary": profiling.clean_summary(clean)}
        tables = {os.path.join("report", name): table for name, table in reports.items()}
        tables["filter_options"] = panels.filter_options(dedup.where(bounds.keeps()), order_by)
        write_tables(tables, out_dir)
        profiles.result()
    return CleaningRun(out_dir=out_dir, returns=returns, clean=clean, bounds=bounds)


def run_csv_cleaning(spark: SparkSession, csv_path: str, out_dir: str, multi_line: bool = False) -> CleaningRun:
    """Clean plain CSV files: the first line of an id, in file order, survives.

    The typed lines are written to ``stage/raw`` first, so the text is parsed once.
    """
    raw = write_table(read_csv_export(spark, csv_path, multi_line), os.path.join(out_dir, "stage", "raw"))
    return run_cleaning(raw, out_dir, order_by=LINE_ORDER)


def export_csv(run: CleaningRun) -> DataFrame:
    """Write the returns and the clean table as headed CSV folders too: ``csv/returns`` and ``csv/clean``.

    Returns the clean table as read back from its CSV folder.
    """
    write_csv(run.returns, os.path.join(run.out_dir, "csv", "returns"))
    clean = os.path.join(run.out_dir, "csv", "clean")
    write_csv(run.clean, clean)
    return read_csv(run.clean.sparkSession, clean, CLEAN_SCHEMA)


def build_demo(spark: SparkSession, catalog: DataFrame, out_dir: str, n: int = 15_000, seed: int = SEED) -> CleaningRun:
    """Set up a fresh installation: ``n`` generated raw lines as CSV in ``csv/raw``, read back and cleaned.

    The number in a generated transaction id is its place in the delivery.
    """
    source = os.path.join(out_dir, "csv", "raw")
    write_csv(generate_transactions(spark, catalog, n, seed), source)
    number = F.regexp_extract("transaction_id", r"(\d+)$", 1).cast("bigint")
    raw = write_table(read_raw_csv(spark, source).withColumn("line_number", number), os.path.join(out_dir, "stage", "raw"))
    return run_cleaning(raw, out_dir, order_by=("line_number",))
