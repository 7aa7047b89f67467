"""Incremental cleaning and ingest on Structured Streaming.

Raw lines (or landed CSV lines) arrive as files; a file-source stream reads
them in micro-batches and a ``foreachBatch`` sink maintains the tables below a
folder. Exactly-once output rests on two properties of Structured Streaming:
the offsets of batch N are logged in the checkpoint before the batch runs, so
a restart replays batch N with the same files; and every write of batch N goes
to its own ``batch_id=N`` folder in overwrite mode, so a replay replaces its
earlier attempt instead of adding to it. Bases and snapshots get a new folder
each, which readers see once it is complete.

Tables (under ``table_dir``):

* ``returns``: every arriving return line, appended per batch.
* ``sales``: each batch's sales as they came, city filled. Nothing is shuffled
  for them; repeated ids are settled with those of other batches.
* ``base``: the first line per id over all batches up to a number. A new base
  is written when as many batches came since as the last one covers, so the
  work stays in proportion to the arriving lines. ``dedup_table`` resolves the
  base and the batches after it on read: a late line with a smaller ingest_seq
  wins whatever its arrival order, and no line is dropped for lateness.
* ``clean``: snapshots with percentile bounds over all sales seen, written on
  request or on a schedule. Reading the clean table refreshes it first when a
  newer sales batch exists.
* ``typed`` and ``quarantine`` for the CSV feed, per batch.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.operators.cleaning import (
    DELIVERY_ORDER,
    enrich,
    filled_sales,
    first_per_id,
    narrow_quantity,
    split_returns,
    trim_bounds,
)
from tallyspark.schema import CLEAN_COLUMNS, RAW_COLUMNS
from tallyspark.sources import landing


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _read_batches(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All batch folders of table ``name``; an empty table when none was written yet."""
    path = os.path.join(root, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _complete_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders ``name=N`` or ``name=N.run`` under ``root`` that a finished write left, by N."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if "=" in name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found[int(name.split("=", 1)[1].split(".")[0])] = os.path.join(root, name)
    return found


@dataclass
class TransactionStreamTables:
    """The tables one raw-transaction stream maintains under ``table_dir``.

    ``refresh_every`` sets how many batches pass between clean snapshots; with
    0 the stream writes none and ``clean_table`` makes one when it is read. A
    snapshot costs a pass over all sales seen. ``compact_after`` is the least
    number of batches between two bases. Of the bases and snapshots that this
    object wrote, the newest ``keep_versions`` stay: a table that was read
    remains valid until that many newer ones are written.
    """

    spark: SparkSession
    table_dir: str
    raw_schema: StructType
    order_by: Sequence[str] = DELIVERY_ORDER
    refresh_every: int = 0
    compact_after: int = 8
    keep_versions: int = 2
    _written: dict[str, list[str]] = field(default_factory=dict, repr=False)

    def _sales_schema(self) -> StructType:
        probe = self.spark.createDataFrame([], self.raw_schema)
        return filled_sales(probe, self.order_by).schema

    def _returns_schema(self) -> StructType:
        return split_returns(self.spark.createDataFrame([], self.raw_schema)).schema

    def _folders(self, name: str) -> dict[int, str]:
        return _complete_folders(self.spark, os.path.join(self.table_dir, name))

    def _publish(self, df: DataFrame, name: str, version: int) -> DataFrame:
        """Write ``df`` to a new folder of table ``name`` and remove the oldest one written here beyond ``keep_versions``."""
        path = os.path.join(self.table_dir, name, f"version={version}.{uuid.uuid4().hex}")
        df.write.option("compression", "zstd").parquet(path)
        written = self._written.setdefault(name, [])
        written.append(path)
        if len(written) > self.keep_versions:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch: write its returns and sales, then a new base or clean snapshot when due."""
        split_returns(batch).write.mode("overwrite").option("compression", "zstd").parquet(_batch_path(self.table_dir, "returns", batch_id))
        filled_sales(batch, self.order_by).write.mode("overwrite").option("compression", "zstd").parquet(
            _batch_path(self.table_dir, "sales", batch_id)
        )
        covered = max(self._folders("base"), default=-1) + 1
        if batch_id + 1 - covered >= max(self.compact_after, covered):
            self.compact(batch_id)
        if self.refresh_every and (batch_id + 1) % self.refresh_every == 0:
            self.refresh_clean(batch_id)

    def returns_table(self) -> DataFrame:
        return _read_batches(self.spark, self.table_dir, "returns", self._returns_schema()).select(*RAW_COLUMNS)

    def dedup_table(self) -> DataFrame:
        """One sales row per transaction id: the first delivered across all batches."""
        return narrow_quantity(self._first_sales(max(self._folders("sales"), default=-1)))

    def _sales_folders(self, last: int) -> tuple[list[str], bool]:
        """Folders that together hold the first line per id up to batch ``last``, and whether ids may repeat in them."""
        bases = {n: path for n, path in self._folders("base").items() if n <= last}
        covered = max(bases, default=-1)
        newer = [path for n, path in self._folders("sales").items() if covered < n <= last]
        return newer + ([bases[covered]] if bases else []), bool(newer)

    def sales_lines(self, last: int) -> DataFrame:
        """Sales up to batch ``last``, among them the first line of every id."""
        paths, _ = self._sales_folders(last)
        if not paths:
            return self.spark.createDataFrame([], self._sales_schema())
        return self.spark.read.schema(self._sales_schema()).parquet(*paths)

    def _first_sales(self, last: int) -> DataFrame:
        """The first line per id of all batches up to number ``last``."""
        sales = self.sales_lines(last)
        return first_per_id(sales, self.order_by) if self._sales_folders(last)[1] else sales

    def compact(self, last: int) -> DataFrame:
        """Write the first line per id of all batches up to ``last`` as the new base, unless it exists."""
        sales = self._first_sales(last)
        return sales if last in self._folders("base") else self._publish(sales, "base", last)

    def refresh_clean(self, last: int) -> DataFrame:
        """Write and return a clean snapshot of all batches up to ``last``."""
        dedup = narrow_quantity(self.compact(last))
        clean = enrich(dedup.where(trim_bounds(dedup).keeps())).select(*CLEAN_COLUMNS)
        return self._publish(clean, "clean", last)

    def clean_table(self) -> DataFrame:
        """The clean table as of the newest sales batch (refreshed first if it is behind)."""
        last, snapshots = max(self._folders("sales"), default=-1), self._folders("clean")
        if last < 0:
            return enrich(self.dedup_table()).select(*CLEAN_COLUMNS)
        if max(snapshots, default=-1) < last:
            return self.refresh_clean(last)
        return self.spark.read.parquet(snapshots[max(snapshots)])


def start_transaction_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    refresh_every: int = 0,
) -> tuple[StreamingQuery, TransactionStreamTables]:
    """Start the incremental cleaning stream over Parquet files arriving in ``source_dir``."""
    tables = TransactionStreamTables(spark, table_dir, source_schema, refresh_every=refresh_every)
    stream = (
        spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(tables.write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), tables


@dataclass
class LandingStreamTables:
    """Typed and quarantine tables of the CSV feed stream under ``table_dir``."""

    spark: SparkSession
    table_dir: str
    line_schema: StructType

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch of whole files and write its typed rows and rejected lines."""
        checked = landing.with_reasons(batch).persist()
        try:
            landing.typed_rows(checked).write.mode("overwrite").option("compression", "zstd").parquet(_batch_path(self.table_dir, "typed", batch_id))
            landing.quarantined(checked).write.mode("overwrite").option("compression", "zstd").parquet(
                _batch_path(self.table_dir, "quarantine", batch_id)
            )
        finally:
            checked.unpersist()

    def _schemas(self) -> tuple[StructType, StructType]:
        empty = landing.with_reasons(self.spark.createDataFrame([], self.line_schema))
        return landing.typed_rows(empty).schema, landing.quarantined(empty).schema

    def typed_table(self) -> DataFrame:
        schema, _ = self._schemas()
        return _read_batches(self.spark, self.table_dir, "typed", schema).select(*schema.fieldNames())

    def quarantine_table(self) -> DataFrame:
        _, schema = self._schemas()
        return _read_batches(self.spark, self.table_dir, "quarantine", schema).select(*schema.fieldNames())


def start_landing_stream(
    spark: SparkSession,
    source_dir: str,
    line_schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> tuple[StreamingQuery, LandingStreamTables]:
    """Start the feed ingest stream; each source file must hold whole export files.

    ``bytes_per_batch`` bounds a batch by the size of its
    files instead of their number, so that many small files take few batches.
    """
    tables = LandingStreamTables(spark, table_dir, line_schema)
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(line_schema).option(*limit).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(tables.write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), tables
