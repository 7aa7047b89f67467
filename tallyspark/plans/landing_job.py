"""Jobs over the CSV export feed: typed ingest with quarantine, then cleaning.

``run_landing_ingest`` writes ``typed`` and ``quarantine`` under ``out_dir``;
``run_landing_cleaning`` also runs the cleaning job on the typed rows, with
file order (landed_at, file_path, line_no) as delivery order, and writes the
feed's ``returns`` and ``clean`` tables. Each output replaces its folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallyspark.plans.cleaning_job import CleaningRun, run_cleaning, write_table
from tallyspark.sources import landing

FILE_ORDER = ("landed_at", "file_path", "line_no")


@dataclass(frozen=True)
class LandingRun:
    typed: DataFrame
    quarantine: DataFrame


def run_landing_ingest(lines: DataFrame, out_dir: str) -> LandingRun:
    """Parse and validate every line; write accepted rows and rejected lines.

    The validated lines are persisted for the two writes so each line is
    parsed once; a lost block is recomputed from the lines.
    """
    checked = landing.with_reasons(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = write_table(landing.typed_rows(checked, keep_landed_at=True), os.path.join(out_dir, "typed"))
        quarantine = write_table(landing.quarantined(checked), os.path.join(out_dir, "quarantine"))
    finally:
        checked.unpersist()
    return LandingRun(typed=typed, quarantine=quarantine)


def run_landing_cleaning(lines: DataFrame, out_dir: str) -> CleaningRun:
    """Ingest the feed, then clean its typed rows in file order."""
    ingested = run_landing_ingest(lines, os.path.join(out_dir, "ingest"))
    return run_cleaning(ingested.typed, os.path.join(out_dir, "cleaning"), order_by=FILE_ORDER)
