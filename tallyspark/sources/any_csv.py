"""Headed CSV files whose columns aren't known beforehand: read as text, then typed by what the values fit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import iso_date
from tallyspark.session import small_reads, stage
from tallyspark.sources.landing import infer_types, is_missing


def read_text_columns(spark: SparkSession, path: str, one_line_records: bool = False) -> DataFrame:
    """All columns of the headed CSV at ``path`` as text, an empty field as null.

    Values may hold commas, doubled quotes and line breaks, so one task reads
    each file; files known to have ``one_line_records`` are read in parts.
    """
    options = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": str(not one_line_records).lower()}
    return spark.read.options(**options).csv(path)


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def profile_columns(rows: DataFrame) -> DataFrame:
    """What each text column of ``rows`` holds: its type by ``landing.infer_types``, counts, and first and last date.

    Equal values of a column are counted before anything looks at them.
    ``distinct_count`` compares values as the inferred type, so 1 and 1.0 are
    one DOUBLE.
    """
    columns = rows.columns
    pairs = F.array(*[F.struct(F.lit(k + 1).alias("position"), F.lit(name).alias("column_name"), _named(name).alias("value")) for k, name in enumerate(columns)])
    cells = stage(rows.select(F.inline(pairs)).groupBy("position", "column_name", "value").agg(F.count("*").alias("n")), "csv_values")
    names = rows.sparkSession.createDataFrame([(k + 1, name) for k, name in enumerate(columns)], "position int, column_name string")
    types = names.join(infer_types(cells), "column_name", "left").fillna({"inferred_type": "STRING", "missing_count": 0, "value_count": 0})
    types = stage(types, "csv_types")

    known = cells.where(~is_missing(F.col("value"))).select("position", "value").join(F.broadcast(types.select("position", "inferred_type")), "position")  # one row per column
    kind, value = F.col("inferred_type"), F.col("value")
    whole = F.when(kind.isin("INT", "BIGINT"), value.try_cast("bigint").cast("string"))
    same = F.coalesce(whole, F.when(kind == "DOUBLE", (value.try_cast("double") + 0.0).cast("string")), value)
    day = F.when(kind == "DATE", value.try_cast("date"))
    found = known.select("position", same.alias("same"), day.alias("day")).distinct().groupBy("position")
    found = found.agg(F.count("*").alias("distinct_count"), iso_date(F.min("day")).alias("first_date"), iso_date(F.max("day")).alias("last_date"))
    return types.join(found, "position", "left").fillna(0, ["distinct_count"])


def load_csv(spark: SparkSession, path: str, out_path: str, one_line_records: bool = False) -> DataFrame:
    """Write the CSV at ``path`` as a typed table to ``out_path``, replacing an earlier one, and describe its columns.

    Missing values become null. Returns one row per column, as ``profile_columns``.
    """
    rows = read_text_columns(spark, path, one_line_records)
    with small_reads(spark):  # a task holds each different value that it reads
        profile = stage(profile_columns(rows), "csv_profile")
    kinds = {row.position: row.inferred_type for row in profile.select("position", "inferred_type").collect()}  # one row per column
    typed = [F.when(~is_missing(_named(name)), _named(name)).cast(kinds[k + 1]).alias(name) for k, name in enumerate(rows.columns)]
    rows.select(typed).write.mode("overwrite").parquet(out_path)
    return profile


def load_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Load several exports, each named, to a table of its name under ``out_dir``; one row per export and column."""
    described = None
    for name, path in exports.items():
        own = load_csv(spark, path, os.path.join(out_dir, name)).select(
            F.lit(name).alias("source"), "position", "column_name", "inferred_type", "missing_count", "value_count", "distinct_count", "first_date", "last_date"
        )
        described = own if described is None else described.union(own)
    return described
