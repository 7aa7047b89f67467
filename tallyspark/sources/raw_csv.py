"""Raw transaction lines exported as a headed CSV folder.

The cleaning job can start from CSV text instead of the typed table. Every
column is read as text and then typed with the cleaning job's rules:

* ``date`` must be a date written ``yyyy-MM-dd``; a malformed date fails the
  job (the column is typed with ``to_date``, which raises under ANSI mode).
* ``revenue`` becomes a double where the text is a number, otherwise null,
  so ``NA``, ``NaN``, ``null`` and ``abc`` are missing revenue.
* ``quantity`` becomes an 8-bit integer; a value out of range fails the job.
* ``base_price`` and ``discount_pct`` are cast to their types; malformed text
  fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.csv_io import read_csv
from tallyspark.sources.landing import is_number
from tallyspark.schema import RAW_COLUMNS

#: Columns that order the lines of plain CSV files as they stand there.
LINE_ORDER = ("file_path", "file_start", "file_row")


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def type_raw_text(text: DataFrame) -> DataFrame:
    """Typed raw lines from text columns; other columns pass through unchanged."""
    rev = F.col("revenue")
    typed = {
        "date": F.to_date(F.col("date"), "yyyy-MM-dd"),
        "quantity": F.col("quantity").cast("int").cast("tinyint"),
        "base_price": F.col("base_price").cast("bigint"),
        "discount_pct": F.col("discount_pct").cast("double"),
        "revenue": F.when(is_number(rev), rev.cast("double")),
    }
    return text.withColumns(typed)


def read_raw_csv(spark: SparkSession, path: str, extra_columns: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """Read raw lines from a headed CSV folder and type them.

    ``extra_columns`` names further columns written after the twelve raw ones
    (for example ``ingest_seq``) with the types to cast them to.
    """
    names = list(RAW_COLUMNS) + [name for name, _ in extra_columns]
    text = read_csv(spark, path, text_schema(names))
    typed = type_raw_text(text)
    return typed.withColumns({name: F.col(name).cast(kind) for name, kind in extra_columns})


def read_csv_export(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw lines from plain headed CSV files and type them, with their place in the files.

    The header names the raw columns in any order, the same in all files;
    further columns are ignored and an empty field is missing, quoted or not.
    The ``LINE_ORDER`` columns tell the order of delivery: files by name, and
    lines as they stand. A large file is read in parts; rows are numbered in
    order within a part, and parts are ordered by where they start.
    ``multi_line`` accepts line breaks inside quotes, but reads each file in
    one task.
    """
    text = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
    place = (F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return type_raw_text(text.select(*RAW_COLUMNS, *[col.alias(name) for col, name in zip(place, LINE_ORDER, strict=True)]))
