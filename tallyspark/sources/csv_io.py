"""Headed CSV folders: writing a table and reading it back with a declared schema.

Options are set so that values survive the round trip: quotes inside a value
are doubled (RFC 4180) rather than backslash-escaped, leading and trailing
spaces are kept, a null is an empty field and an empty string is ``""``.
Spark's reader would turn both back into null, so a quoted empty field is read
as a marker character and mapped back to the empty string. Line breaks are
written as ``\\n`` and ``\\r`` and backslashes doubled, so that every record is
one line. Files are compressed with gzip, and a long table is split into several
files that can be read side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How files are written: a gzipped file is read by one task, so it holds a bounded number of records.
FILES = {"compression": "gzip", "maxRecordsPerFile": "500000"}

# Stands for a quoted empty field while reading; a NUL never occurs in the text.
_EMPTY_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _one_line(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _all_lines(text: Column) -> Column:
    parts = F.split(text, r"\\\\", -1)  # at doubled backslashes
    parts = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing what was there."""
    (
        df.withColumns({name: _one_line(F.col(name)) for name in _text_columns(df)})
        .write.mode("overwrite")
        .options(**_COMMON, **FILES)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with ``schema``; a value that does not fit fails the job."""
    df = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    empty = F.lit(_EMPTY_MARK)
    return df.withColumns(
        {name: F.when(F.col(name) == empty, F.lit("")).otherwise(_all_lines(F.col(name))) for name in _text_columns(df)}
    )
