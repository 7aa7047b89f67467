"""Cleaning: split returns, repair, keep the first line per id, enrich, trim.

The order of the steps is part of the meaning:

1. Revenue that is NaN counts as missing.
2. Returns (revenue < 0) are set aside exactly as delivered, before any repair.
3. Sales are the lines with revenue >= 0; a missing revenue is in neither set.
4. A missing city becomes 'Unknown'.
5. One line per transaction id survives, the first delivered; missing ids form
   one group. Returns were removed first, so a return never displaces a sale.
6. Calendar columns and a flat margin estimate are appended.
7. Lines outside the exact 1st and 99th revenue percentiles are trimmed, both
   ends inclusive, over the deduplicated sales.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import calendar_columns
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.schema import CLEAN_COLUMNS, RAW_COLUMNS
from tallyspark.session import stage

UNKNOWN_CITY = "Unknown"
MARGIN_RATE = 0.25
TRIM_PROBS = (0.01, 0.99)
DELIVERY_ORDER = ("ingest_seq",)

# Marks for repeated keys, and how many of them one row of Spark's bitmaps holds.
_MARKS = 2**27
_MARKS_A_ROW = 32768


def known_revenue(col: str = "revenue") -> Column:
    """Revenue with NaN turned into null."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def normalize_revenue(df: DataFrame, col: str = "revenue") -> DataFrame:
    """Treat a NaN revenue as missing."""
    return df.withColumn(col, known_revenue(col))


def split_returns(raw: DataFrame) -> DataFrame:
    """Return lines (revenue < 0) with the twelve raw columns, unchanged."""
    return raw.where(F.col("revenue") < 0).select(*RAW_COLUMNS)


def keep_sales(df: DataFrame) -> DataFrame:
    """Sales lines: revenue >= 0, zero included; missing and NaN revenue dropped.

    The plain comparison is pushed into the Parquet scan; the NaN test runs
    after it.
    """
    rev = F.col("revenue")
    return df.where((rev >= 0) & ~F.isnan(rev))


def fill_city(df: DataFrame, value: str = UNKNOWN_CITY) -> DataFrame:
    """A missing city becomes ``value``."""
    return df.fillna({"city": value})


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The first row per ``key`` in ``order_by`` order; null keys form one group.

    Rows tie on ``order_by`` only when they are copies, so the result is
    deterministic. ``row_number() == 1`` is planned with a group limit on both
    sides of the shuffle: each map task keeps one row per key before sending
    it, so a key holding a third of the table costs one row per task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order_by])
    ranked = df.withColumn("_first_rank", F.row_number().over(w))
    return ranked.where(F.col("_first_rank") == 1).drop("_first_rank")


def repeated_marks(df: DataFrame, key: str) -> DataFrame:
    """A bitmap of at most 16 MB, in rows, that marks the hashes of keys which several rows of ``df`` have."""
    hashes = df.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    mark = F.pmod(F.col("_hash"), F.lit(_MARKS))
    marks = hashes.select(F.floor(mark / _MARKS_A_ROW).alias("_row"), (mark % _MARKS_A_ROW).alias("_mark"))
    return marks.repartition("_row").groupBy("_row").agg(F.bitmap_construct_agg("_mark").alias("_marks"))


def split_repeated(df: DataFrame, key: str, marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` no other row has, and the rest; null keys are one key.

    Only hashes of the keys are shuffled. Those that occur again are marked in
    a bitmap, which every task gets. A key that shares its mark with a repeated
    one lands in the second part, too. ``df`` is read three times, so it should
    come from stored rows. Pass stored ``repeated_marks`` if the parts are used
    in separate jobs, which would each build them.
    """
    marks = repeated_marks(df, key) if marks is None else marks
    mark = F.pmod(F.xxhash64(key), F.lit(_MARKS))
    looked_up = df.join(F.broadcast(marks), F.floor(mark / _MARKS_A_ROW) == F.col("_row"), "left")
    byte = F.substring("_marks", F.floor(mark % _MARKS_A_ROW / 8).cast("int") + 1, F.lit(1))
    marked = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (mark % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(~marked).select(*df.columns), looked_up.where(marked).select(*df.columns)


def first_per_id(sales: DataFrame, order_by: Sequence[str] = DELIVERY_ORDER, marks: DataFrame | None = None) -> DataFrame:
    """The first of the stored ``sales`` per transaction id; only those whose id is repeated are shuffled.

    ``marks`` are the stored ``repeated_marks`` of the ids, of ``sales`` or of more lines.
    """
    single, repeated = split_repeated(sales, "transaction_id", marks)
    return single.union(first_per_key(repeated, "transaction_id", list(order_by)))


def narrow_quantity(df: DataFrame) -> DataFrame:
    """Quantity as an 8-bit integer; a value out of range fails the job."""
    return df.withColumn("quantity", F.col("quantity").cast("tinyint"))


def enrich(df: DataFrame, margin_rate: float = MARGIN_RATE) -> DataFrame:
    """Append year, month, month_name, quarter, day_of_week, is_weekend and margin_est.

    The calendar columns need ``date``; a frame without it gets only the margin.
    """
    cols = calendar_columns("date") if "date" in df.columns else {}
    cols["margin_est"] = F.col("revenue") * F.lit(margin_rate)
    return df.withColumns(cols)


CALENDAR_COLUMNS = ("year", "month", "month_name", "quarter", "day_of_week", "is_weekend")


def raw_columns_for(columns: Sequence[str] | None) -> list[str]:
    """Raw columns a clean table restricted to ``columns`` must carry through the dedup.

    The id and revenue are always needed; the date is needed for any calendar
    column. Copies share their delivery order, so carrying fewer columns does
    not change which line survives.
    """
    if columns is None:
        return list(RAW_COLUMNS)
    wanted = set(columns) | {"transaction_id", "revenue"}
    if wanted & set(CALENDAR_COLUMNS):
        wanted.add("date")
    return [c for c in RAW_COLUMNS if c in wanted]


def filled_sales(raw: DataFrame, order_by: Sequence[str] = DELIVERY_ORDER, columns: Sequence[str] = tuple(RAW_COLUMNS)) -> DataFrame:
    """All sales lines with the city filled, repeated transaction ids included: ``columns``, then ``order_by``."""
    sales = keep_sales(raw.select(*columns, *order_by))
    return fill_city(sales) if "city" in columns else sales


def dedup_sales(
    raw: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
    columns: Sequence[str] = tuple(RAW_COLUMNS),
    marks: DataFrame | None = None,
) -> DataFrame:
    """Sales before the trim: city filled, first line per transaction id kept.

    Columns: ``columns`` of the raw table (quantity as TINYINT) followed by
    the ``order_by`` columns. Passing only the columns a report needs keeps the
    scan and the dedup shuffle narrow. Lines whose id comes once, nearly all,
    are not shuffled. ``marks`` are stored ``repeated_marks`` of the raw ids.
    """
    first = first_per_id(filled_sales(raw, order_by, columns), order_by, marks)
    return narrow_quantity(first) if "quantity" in columns else first


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive revenue bounds of the outlier trim, over ``n`` sales rows."""

    lower: float | None
    upper: float | None
    n: int

    def keeps(self, col: str = "revenue") -> Column:
        """True for a row that survives the trim; no row survives with no sales."""
        if self.lower is None or self.upper is None:
            return F.lit(False)
        return F.col(col).between(F.lit(self.lower), F.lit(self.upper))

    def side(self, col: str = "revenue") -> Column:
        """'low' or 'high' for a trimmed row, null for a kept one."""
        if self.lower is None or self.upper is None:
            return F.lit(None).cast("string")
        c = F.col(col)
        return F.when(c < F.lit(self.lower), F.lit("low")).when(c > F.lit(self.upper), F.lit("high"))


def trim_bounds(sales: DataFrame, probs: Sequence[float] = TRIM_PROBS, col: str = "revenue") -> TrimBounds:
    """Exact percentile bounds of ``col``; computing them runs Spark jobs."""
    result = exact_quantiles(sales, col, probs)
    return TrimBounds(result.values[0], result.values[1], result.n)


@dataclass(frozen=True)
class CleanResult:
    """The stages of one cleaning run.

    ``dedup`` and ``clean`` are lazy; ``bounds`` holds the computed trim bounds.
    ``clean`` keeps the order columns for callers that need delivery order;
    ``table()`` gives the nineteen published columns.
    """

    dedup: DataFrame
    bounds: TrimBounds
    clean: DataFrame

    def table(self) -> DataFrame:
        """The published clean columns this run carries, in table order."""
        return self.clean.select(*[c for c in CLEAN_COLUMNS if c in self.clean.columns])

    def outliers(self) -> DataFrame:
        """Deduplicated sales outside the bounds, marked 'low' or 'high'."""
        return self.dedup.where(~self.bounds.keeps()).withColumn("side", self.bounds.side())


def clean_transactions(
    raw: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
    probs: Sequence[float] = TRIM_PROBS,
    columns: Sequence[str] | None = None,
) -> CleanResult:
    """Run the cleaning steps over raw lines in delivery order ``order_by``.

    ``columns`` restricts the clean table to the columns a caller uses (all
    nineteen by default); the rows are the same either way. The percentile
    bounds are computed eagerly (a few Spark jobs over the narrow
    deduplicated revenue) and enter the trim as literals. The narrow dedup is
    written once to the shared folder; the bounds and the result both read it,
    so the raw lines are scanned and shuffled by id only once.
    """
    dedup = stage(dedup_sales(raw, order_by, raw_columns_for(columns)), "dedup")
    bounds = trim_bounds(dedup, probs)
    clean = enrich(dedup.where(bounds.keeps()))
    if columns is not None:
        clean = clean.select(*[c for c in clean.columns if c in set(columns) | set(order_by)])
    return CleanResult(dedup=dedup, bounds=bounds, clean=clean)
