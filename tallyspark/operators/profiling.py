"""Data-quality profiles of the raw and clean tables.

Each profile is a single aggregate pass (plus a partial-aggregated shuffle for
duplicates), returning one small row or a short list.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import CleanResult, known_revenue
from tallyspark.operators.shaping import positions
from tallyspark.schema import RAW_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def duplicate_count(df: DataFrame, cols: Sequence[str] = tuple(RAW_COLUMNS)) -> DataFrame:
    """One row: ``duplicate_rows``, the rows that repeat an earlier row in ``cols``.

    Null equals null and NaN equals NaN, as in grouping. Rows are compared by
    two 64-bit hashes, of the columns in either order, so that only 16 bytes a
    row are kept and shuffled; two different rows practically never share both.
    Counts are combined map-side, so a row repeated a billion times costs one
    row per task.
    """
    # A hash skips nulls; which columns are null is hashed as well.
    values = [*(F.col(c) for c in cols), *(F.col(c).isNull() for c in cols)]
    counts = df.groupBy(F.xxhash64(*values).alias("_h"), F.xxhash64(*reversed(values)).alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def _missing(df: DataFrame, name: str, nan_as_null: Sequence[str]) -> Column:
    c = F.col(name)
    if name in nan_as_null:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, nan_as_null: Sequence[str] = ("revenue",)) -> DataFrame:
    """One row per column: ``column_name``, ``position`` (table order) and ``null_count``."""
    names = df.columns
    wide = df.agg(*[F.count_if(_missing(df, c, nan_as_null)).alias(f"_c{i}") for i, c in enumerate(names)])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_c{i}").alias("null_count"))
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(pairs)).select(
        "column_name", F.col("position").cast("int"), F.col("null_count").cast("bigint")
    )


def raw_profile(df: DataFrame, nan_as_null: Sequence[str] = ("revenue",), col: str = "revenue") -> dict[str, DataFrame]:
    """Shape, null counts and negative count of ``df`` from a single aggregate pass.

    The pass returns one row of counters; the three small profile tables are
    built from it.
    """
    names = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(known_revenue(col) < 0).alias("_neg"),
        *[F.count_if(_missing(df, c, nan_as_null)).alias(f"_c{i}") for i, c in enumerate(names)],
    ).first()
    spark = df.sparkSession
    shape = spark.createDataFrame([(int(row["_rows"]), len(names))], "row_count bigint, column_count int")
    nulls = spark.createDataFrame(
        [(c, i + 1, int(row[f"_c{i}"])) for i, c in enumerate(names)], "column_name string, position int, null_count bigint"
    )
    negatives = spark.createDataFrame([(int(row["_neg"]),)], "negative_rows bigint")
    return {"shape": shape, "nulls": nulls, "negatives": negatives}


def negative_count(df: DataFrame, col: str = "revenue") -> DataFrame:
    """One row: ``negative_rows``; null and NaN are not negative."""
    return df.agg(F.count_if(known_revenue(col) < 0).cast("bigint").alias("negative_rows"))


def return_rate(df: DataFrame, col: str = "revenue") -> DataFrame:
    """One row: ``return_rate_pct`` = 100 * returns / lines with known revenue."""
    rev = known_revenue(col)
    return df.agg(
        F.try_divide(
            F.lit(100.0) * F.count_if(rev < 0).cast("double"), F.count(rev).cast("double")
        ).alias("return_rate_pct")
    )


def outlier_count(result: CleanResult) -> DataFrame:
    """One row: ``outliers_removed`` by the percentile trim."""
    return result.dedup.agg(F.count_if(~result.bounds.keeps()).cast("bigint").alias("outliers_removed"))


def clean_summary(clean: DataFrame) -> DataFrame:
    """One row: final rows, null cells left, first and last date, mean revenue."""
    missing = [F.count_if(F.col(c).isNull()) for c in clean.columns]
    total_missing = missing[0]
    for m in missing[1:]:
        total_missing = total_missing + m
    return clean.agg(
        F.count(F.lit(1)).alias("final_rows"),
        total_missing.cast("bigint").alias("missing_cells"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("revenue").alias("mean_revenue"),
    )


def round_half_even(x: Column, digits: int) -> Column:
    """Round ``x * 10**digits`` half to even and scale back, as NumPy rounds."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def category_split(clean: DataFrame, col: str = "category") -> DataFrame:
    """Percent of rows per non-null value of ``col``, one decimal, most frequent first."""
    counts = clean.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    pct = F.lit(100.0) * F.col("_n").cast("double") / total.cast("double")
    ranked = positions(counts.withColumn("row_pct", round_half_even(pct, 1)), [F.desc("_n"), F.asc(col)])
    return ranked.select(col, "row_pct", "position")


def preview(df: DataFrame, order_by: Sequence[str] = ("ingest_seq",), n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with ``position`` 1 to ``n``.

    Planned as a distributed top-k; only ``n`` rows reach the final task.
    """
    first = df.orderBy(*order_by).limit(n)
    return positions(first, [F.col(c) for c in order_by])


def reconciliation(raw: DataFrame, result: CleanResult) -> DataFrame:
    """One row accounting for every raw line.

    ``raw_rows = returns + null_revenue + sales`` and
    ``sales = duplicates + outliers + clean_rows``.
    """
    rev = known_revenue()
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(rev < 0).alias("returns"),
        F.count_if(rev.isNull()).alias("null_revenue"),
        F.count_if(rev >= 0).alias("sales"),
    ).first()
    trimmed = result.dedup.agg(
        F.count(F.lit(1)).alias("deduped"), F.count_if(~result.bounds.keeps()).alias("outliers")
    ).first()
    spark = raw.sparkSession
    row = (
        int(counts["raw_rows"]),
        int(counts["returns"]),
        int(counts["null_revenue"]),
        int(counts["sales"]),
        int(counts["sales"]) - int(trimmed["deduped"]),
        int(trimmed["outliers"]),
        int(trimmed["deduped"]) - int(trimmed["outliers"]),
    )
    return spark.createDataFrame(
        [row],
        "raw_rows bigint, returns bigint, null_revenue bigint, sales bigint, "
        "duplicates bigint, outliers bigint, clean_rows bigint",
    )


def returns_summary(raw: DataFrame) -> DataFrame:
    """Return lines and returned value per category, year and month.

    A line delivered twice (same ``ingest_seq``) is counted once; the copies
    are equal in every column, so a distinct over the columns read combines
    them map-side with a hash aggregate before the shuffle.
    """
    returns = raw.where(F.col("revenue") < 0).select("ingest_seq", "category", "date", "revenue").distinct()
    return returns.groupBy(
        "category", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("revenue")).alias("returned_value"),
    )


def load_delay_days(loaded_at: str = "loaded_at", date: str = "date") -> Column:
    """Whole days from the sale date to the UTC day the line was loaded."""
    load_day = F.floor(F.unix_seconds(F.col(loaded_at)) / F.lit(86400)).cast("int")
    return load_day - F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))


def arrival_delay_profile(raw: DataFrame) -> DataFrame:
    """Raw lines per day of load delay, with the cumulative share of lines.

    Aggregated first; the running share is a window over one row per delay.
    """
    per = raw.groupBy(load_delay_days().alias("delay_days")).agg(F.count(F.lit(1)).alias("lines"))
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("lines").over(Window.partitionBy())
    return per.select(
        "delay_days",
        "lines",
        (F.lit(100.0) * F.sum("lines").over(running) / total).alias("cum_share_pct"),
    )


def segment_drift(raw: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one customer segment.

    The segment is recorded on each line, so one customer can appear under
    several segments. Per customer: distinct lines (copies, equal in
    ``ingest_seq``, counted once), the number of segments, the segments in
    name order joined by ', ', the main segment (most lines, then first by
    name) and its percent of the customer's lines.

    Copies collapse and lines are counted per (customer, segment) with
    map-side partial aggregation, so a customer holding a third of all lines
    reaches the last step as at most one row per segment.
    """
    # Copies are equal in every column, so a distinct over the three columns
    # (a hash aggregate) keeps one row per line.
    lines = raw.select("ingest_seq", "customer_id", "customer_segment").distinct()
    per_segment = lines.groupBy("customer_id", "customer_segment").agg(F.count(F.lit(1)).alias("n"))
    # Sorting (-n, segment) puts the segment with most lines, then the first name, in front.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("customer_segment").alias("s"))))
    per_customer = per_segment.groupBy("customer_id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).cast("int").alias("segments"),
        F.array_join(F.array_sort(F.collect_list("customer_segment")), ", ").alias("segment_list"),
        ranked[0].alias("main"),
    )
    return per_customer.where(F.col("segments") > 1).select(
        "customer_id",
        "lines",
        "segments",
        "segment_list",
        F.col("main.s").alias("main_segment"),
        (F.lit(100.0) * -F.col("main.neg_n") / F.col("lines")).alias("main_segment_share_pct"),
    )
