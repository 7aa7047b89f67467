"""The merge job: raw transactions and landed export files cleaned as one sales table.

Outputs under ``out_dir``, each replaced on a rerun: ``ingest/typed`` and
``ingest/quarantine`` of the export lines, ``returns`` and ``clean`` of both
feeds together, with the ``feed`` a line came from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import clean_transactions
from tallyspark.operators.shaping import bounded_broadcast
from tallyspark.plans.cleaning_job import write_table
from tallyspark.plans.landing_job import FILE_ORDER, run_landing_ingest
from tallyspark.schema import CLEAN_COLUMNS, RAW_COLUMNS

FEEDS = ("raw", "landing")
#: Raw lines come before export lines; each feed keeps its own order of delivery.
MERGED_ORDER = ("feed_position", "ingest_seq", *FILE_ORDER)


def one_spelling(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Categories without outer white space, spelled as in the catalog where they differ in case only."""
    spellings = catalog.groupBy(F.lower("category").alias("_lower")).agg(F.min("category").alias("_spelling"))
    trimmed = lines.withColumn("category", F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    joined = trimmed.join(bounded_broadcast(spellings), F.lower("category") == F.col("_lower"), "left")
    return joined.withColumn("category", F.coalesce("_spelling", "category")).drop("_lower", "_spelling")


def run_feed_merge(raw: DataFrame, export_lines: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Clean both feeds as one table and return it: the clean columns and ``feed``."""
    landed = run_landing_ingest(export_lines, os.path.join(out_dir, "ingest")).typed
    first = raw.select(*RAW_COLUMNS, "ingest_seq").withColumn("feed_position", F.lit(0))
    second = landed.select(*RAW_COLUMNS, *FILE_ORDER).withColumn("feed_position", F.lit(1))
    merged = first.unionByName(second, allowMissingColumns=True)
    feed = F.element_at(F.lit(list(FEEDS)), F.col("feed_position") + 1).alias("feed")
    returns = one_spelling(merged.where(F.col("revenue") < 0), catalog)
    write_table(returns.select(*RAW_COLUMNS, feed), os.path.join(out_dir, "returns"))
    # No cleaning rule looks at the category, so only lines that stay are respelled.
    clean = one_spelling(clean_transactions(merged, MERGED_ORDER).clean, catalog)
    return write_table(clean.select(*CLEAN_COLUMNS, feed), os.path.join(out_dir, "clean"))
