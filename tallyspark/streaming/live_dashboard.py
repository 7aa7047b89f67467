"""The whole dashboard kept current while raw lines arrive, without reading the sales again for each batch.

A line that arrives can change what was shown before: it may replace the kept
sale of its transaction id, and it moves the percentile bounds of the trim,
which drops or restores other sales. So the stream keeps *cells*: how many kept
sales there are for each combination of what panels group by and of revenue.
Each batch adds the sales that it brings and takes off those it replaces. The
histogram of revenue that the cells hold gives the exact bounds, the cells
within them give every panel, and the panels are published as one set.

Cells grow with the combinations of values, not with the sales. A merged table
of cells is written whenever as many batches came since as the last one covers.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.operators import panels
from tallyspark.operators.cleaning import TRIM_PROBS, TrimBounds, enrich, first_per_key, repeated_marks, split_repeated
from tallyspark.plans.publish_job import publish_sums, published_tables
from tallyspark.session import stage
from tallyspark.streaming.incremental import TransactionStreamTables, _batch_path

_CELL_KEYS = ["category", "channel", "customer_segment", "product_name", "date", "revenue"]
_CELL_SCHEMA = (
    "category string, channel string, customer_segment string, product_name string, date date, revenue double, "
    "orders bigint, first_seq bigint, gone array<bigint>"
)


def replaced_sales(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Sales that enter or leave the kept ones when ``arrived`` sales join ``earlier`` ones, with ``change`` 1 or -1.

    Both are stored sales with ``transaction_id`` and ``ingest_seq``. Missing ids
    are one group. A line delivered again changes nothing. Only sales whose id
    is repeated are compared, so the others are not shuffled.
    """
    both = arrived.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    single, repeated = split_repeated(both, "transaction_id", stage(repeated_marks(both, "transaction_id"), "repeated_ids"))
    repeated = stage(repeated, "repeated_sales")
    arrived, known = (stage(first_per_key(repeated.where(side).drop("new"), "transaction_id", ["ingest_seq"]), "first_sales") for side in ("new", "NOT new"))
    ids = arrived.select(F.col("transaction_id").alias("new_id"), F.col("ingest_seq").alias("new_seq"))
    same = F.col("transaction_id").eqNullSafe(F.col("new_id"))
    left = known.join(ids, same & (F.col("new_seq") < F.col("ingest_seq")), "left_semi").withColumn("change", F.lit(-1))
    blocking = known.select(F.col("transaction_id").alias("old_id"), F.col("ingest_seq").alias("old_seq"))
    stays = F.col("transaction_id").eqNullSafe(F.col("old_id")) & (F.col("old_seq") <= F.col("ingest_seq"))
    entered = single.where("new").drop("new").unionByName(arrived.join(blocking, stays, "left_anti"))
    return entered.withColumn("change", F.lit(1)).unionByName(left)


def to_cells(changes: DataFrame) -> DataFrame:
    """Changes summed by cell: ``orders``, the ``first_seq`` that entered, and the lines that are ``gone``.

    Days of one month that share the weekday are one day to every panel, so the
    first of them stands for all.
    """
    first_such_day = F.date_sub("date", (F.floor((F.dayofmonth("date") - 1) / 7) * 7).cast("int"))
    entered, left = F.col("change") > 0, F.col("change") < 0
    return changes.withColumn("date", first_such_day).groupBy(*_CELL_KEYS).agg(
        F.sum("change").alias("orders"),
        F.min(F.when(entered, F.col("ingest_seq"))).alias("first_seq"),
        F.collect_set(F.when(left, F.col("ingest_seq"))).alias("gone"),
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Cells of several batches as one; those whose sales have all left again are dropped."""
    merged = cells.groupBy(*_CELL_KEYS).agg(
        F.sum("orders").alias("orders"), F.min("first_seq").alias("first_seq"), F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")
    )
    return merged.where("orders > 0")


def histogram_bounds(cells: DataFrame, probs: Sequence[float] = TRIM_PROBS) -> TrimBounds:
    """The trim's exact percentile bounds from the number of sales at each revenue.

    Ranking takes one task, which gets one row per distinct revenue.
    """
    counts = cells.groupBy("revenue").agg(F.sum("orders").alias("n"))
    ranked = stage(counts.withColumn("upto", F.sum("n").over(Window.orderBy("revenue"))), "revenue_histogram")
    total = ranked.agg(F.max("upto")).first()[0]
    if not total:
        return TrimBounds(None, None, 0)
    ranks = [p * (total - 1) for p in probs]
    wanted = sorted({k for rank in ranks for k in (math.floor(rank), math.ceil(rank))})
    found = ranked.agg(*(F.min(F.when(F.col("upto") > k, F.col("revenue"))) for k in wanted)).first()
    value = dict(zip(wanted, found, strict=True))
    low, high = (value[math.floor(r)] + (r - math.floor(r)) * (value[math.ceil(r)] - value[math.floor(r)]) for r in ranks)
    return TrimBounds(low, high, total)


class LiveDashboard:
    """Published dashboard tables that follow a stream of raw lines.

    ``tables`` keeps the sales; cells lie beside them and published sets under
    ``dashboard``. With ``publish_every`` above 1, only every so many batches
    publish, and ``publish`` does it on request.
    """

    def __init__(self, tables: TransactionStreamTables, publish_every: int = 1) -> None:
        self.tables, self.publish_every = tables, publish_every
        self.out_dir = os.path.join(tables.table_dir, "dashboard")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the sales, the cells and, when due, the dashboard. A replay replaces its earlier attempt."""
        tables, spark = self.tables, self.tables.spark
        tables.write_batch(batch, batch_id)
        arrived = spark.read.schema(tables._sales_schema()).parquet(_batch_path(tables.table_dir, "sales", batch_id))
        cells = to_cells(replaced_sales(arrived, tables.sales_lines(batch_id - 1)))
        cells.write.mode("overwrite").option("compression", "zstd").parquet(_batch_path(tables.table_dir, "cells", batch_id))
        covered = max(tables._folders("merged_cells"), default=-1) + 1
        if batch_id + 1 - covered >= max(tables.compact_after, covered) and batch_id not in tables._folders("merged_cells"):
            tables._publish(self.cells(batch_id), "merged_cells", batch_id)
        if (batch_id + 1) % self.publish_every == 0:
            self.publish(batch_id)

    def cells(self, last: int) -> DataFrame:
        """The cells after batch ``last``."""
        merged = {n: path for n, path in self.tables._folders("merged_cells").items() if n <= last}
        covered = max(merged, default=-1)
        paths = [path for n, path in self.tables._folders("cells").items() if covered < n <= last]
        paths += [merged[covered]] if merged else []
        spark = self.tables.spark
        return merge_cells(spark.read.schema(_CELL_SCHEMA).parquet(*paths)) if paths else spark.createDataFrame([], _CELL_SCHEMA)

    def publish(self, last: int | None = None) -> DataFrame:
        """Publish the dashboard as of batch ``last``, by default the newest; one row per table."""
        last = max(self.tables._folders("cells"), default=-1) if last is None else last
        cells = stage(self.cells(last), "dashboard_cells")
        bounds = histogram_bounds(cells)
        kept = cells.where(bounds.keeps())
        sums = enrich(kept).withColumn("revenue", F.col("revenue") * F.col("orders"))
        return publish_sums(stage(sums, "dashboard_sums"), panels.filter_options(self._first_seen(kept, last, bounds), ("ingest_seq",)), self.out_dir)

    def _first_seen(self, kept: DataFrame, last: int, bounds: TrimBounds) -> DataFrame:
        """Categories and channels with the first line that each came with.

        If the line that would decide about a channel has left since, which
        takes a replaced sale at the very start, the kept sales tell instead.
        """
        first = kept.select("category", "channel", F.col("first_seq").alias("ingest_seq"), F.array_contains("gone", F.col("first_seq")).alias("unsure"))
        unsure = first.groupBy("channel").agg(F.min_by("unsure", F.struct("ingest_seq", "unsure")).alias("unsure"))
        if unsure.where("unsure").limit(1).count():
            return self.tables._first_sales(last).where(bounds.keeps())
        return first

    def published(self) -> dict[str, DataFrame]:
        """The newest complete set of dashboard tables, by name."""
        return published_tables(self.tables.spark, self.out_dir)


def start_dashboard_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    publish_every: int = 1,
) -> tuple[StreamingQuery, LiveDashboard]:
    """Start keeping the dashboard current from Parquet files of raw lines that arrive in ``source_dir``."""
    live = LiveDashboard(TransactionStreamTables(spark, table_dir, source_schema), publish_every)
    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(live.write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), live
