"""Parsing the CSV export feed, stored as one row per physical line.

A second sales channel drops CSV files; the loader stores each line as
``(file_path, line_no, line, landed_at)``. Parsing is done with Spark
expressions, so lines of one file are spread over many tasks:

* One trailing carriage return is dropped from every line.
* Line 1 is the header (a leading byte-order mark removed); it names the
  twelve columns, possibly reordered, and fields map to columns by its order.
  Each line is joined to its file's header by ``file_path``.
* A later line that is empty or equals the header is skipped.
* Fields are split at commas outside double quotes: the line is split at
  quotes, and only the segments with an even index (outside quotes) are split
  at commas. Enclosing quotes are removed and a doubled quote becomes one. An
  empty field is null.

A data line is accepted when it has twelve fields, an id, a real calendar date
written ``yyyy-MM-dd``, an integer quantity from 1 to 127, an integer price and
a numeric discount; every other line is quarantined with the first reason it
fails. Revenue that is not a number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.shaping import bounded_broadcast
from tallyspark.schema import RAW_COLUMNS

BOM = "\ufeff"
FIELD_COUNT = len(RAW_COLUMNS)

# Text patterns of the typed fields.
INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Texts a schema-inferring reader takes as missing.
MISSING_TOKENS = ["NA", "NaN", "null", "n/a"]

# Quarantine reasons, in the order the checks run.
REASONS = ["field_count", "missing_id", "bad_date", "bad_quantity", "bad_price", "bad_discount"]


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line, split at commas outside double quotes."""
    segments = F.split(text, '"', -1)
    indexed = F.transform(segments, lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("cur"))

    def step(acc: Column, seg: Column) -> Column:
        quote = F.when(seg["i"] > 0, F.lit('"')).otherwise(F.lit(""))
        inside = (seg["i"] % 2) == 1
        pieces = F.split(seg["s"], ",", -1)
        n = F.size(pieces)
        joined_first = F.concat(acc["cur"], quote, F.element_at(pieces, 1))
        done = F.when(inside | (n == 1), acc["done"]).otherwise(
            F.concat(acc["done"], F.array(joined_first), F.slice(pieces, F.lit(2), n - 2))
        )
        cur = F.when(inside, F.concat(acc["cur"], quote, seg["s"])).when(n == 1, joined_first).otherwise(
            F.element_at(pieces, -1)
        )
        return F.struct(done.alias("done"), cur.alias("cur"))

    return F.aggregate(indexed, start, step, lambda acc: F.concat(acc["done"], F.array(acc["cur"])))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty becomes null."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(enclosed, inner).otherwise(field), F.lit(""))


def parse_fields(text: Column) -> Column:
    """Parsed field values of a CSV line."""
    return F.transform(split_fields(text), unquote)


def is_integer(v: Column, kind: str = "bigint") -> Column:
    return F.coalesce(v.rlike(INTEGER_PATTERN) & v.try_cast(kind).isNotNull(), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(v.rlike(NUMBER_PATTERN) & v.try_cast("double").isNotNull(), F.lit(False))


def is_iso_date(v: Column) -> Column:
    return F.coalesce(v.rlike(ISO_DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), F.lit(False))


def spread(lines: DataFrame) -> DataFrame:
    """``lines`` spread over the cores when they arrive in fewer partitions.

    Parsing is CPU-bound; a feed stored as a few large row groups would
    otherwise parse in a few tasks. Inputs that already have enough
    partitions are left as they are, so large feeds are not reshuffled.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped data lines with their parsed fields mapped to the header's columns.

    Columns: file_path, line_no, line (as stored), landed_at, n_fields, and one
    string column per raw column name.
    """
    text = spread(lines).select(
        "file_path", "line_no", "line", "landed_at", drop_trailing_cr(F.col("line")).alias("text")
    )
    headers = text.where(F.col("line_no") == 1).select(
        "file_path", F.regexp_replace(F.col("text"), "^" + BOM, "").alias("header")
    )
    headers = headers.select("file_path", "header", parse_fields(F.col("header")).alias("names"))
    body = text.where(F.col("line_no") > 1).join(bounded_broadcast(headers), "file_path", "left")
    body = body.where((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header")))
    # The parse is produced by a one-element explode: filters on the parsed
    # fields cannot be pushed below a generator, so the optimizer does not
    # inline the parse into every check and each line is parsed once.
    fields = F.explode(F.array(parse_fields(F.col("text"))))
    body = body.select("file_path", "line_no", "line", "landed_at", "names", fields.alias("fields"))

    def value(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

    return body.select(
        "file_path",
        "line_no",
        "line",
        "landed_at",
        F.size("fields").alias("n_fields"),
        *[value(c).alias(c) for c in RAW_COLUMNS],
    )


def reject_reason() -> Column:
    """The first failing check of a mapped data line, or null when it passes."""
    qty = F.col("quantity")
    checks = [
        F.col("n_fields") != FIELD_COUNT,
        F.col("transaction_id").isNull(),
        ~is_iso_date(F.col("date")),
        ~(is_integer(qty) & F.coalesce(qty.try_cast("bigint").between(1, 127), F.lit(False))),
        ~is_integer(F.col("base_price")),
        ~is_number(F.col("discount_pct")),
    ]
    expr = None
    for reason, failed in zip(REASONS, checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def with_reasons(lines: DataFrame) -> DataFrame:
    """Mapped data lines with ``reason`` (null for accepted lines)."""
    return data_lines(lines).withColumn("reason", reject_reason())


def typed_rows(checked: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Accepted lines as typed rows of the raw schema plus file_path and line_no."""
    ok = checked.where(F.col("reason").isNull())
    rev = F.col("revenue")
    cols = [
        "transaction_id",
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        "customer_id",
        "product_name",
        "category",
        F.col("quantity").cast("tinyint").alias("quantity"),
        F.col("base_price").cast("bigint").alias("base_price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.when(is_number(rev), rev.try_cast("double")).alias("revenue"),
        "city",
        "customer_segment",
        "channel",
        "file_path",
        "line_no",
    ]
    if keep_landed_at:
        cols.append("landed_at")
    return ok.select(*cols)


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected lines with the stored text and the first reason they fail."""
    return checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of the feed."""
    checked = with_reasons(lines)
    return typed_rows(checked), quarantined(checked)


def infer_types(cells: DataFrame) -> DataFrame:
    """The type that all values of each column fit, from ``column_name``, ``value`` and ``n``, how often it occurs.

    A value is missing when empty or one of NA, NaN, null, n/a. The type is the
    first of INT, BIGINT, DOUBLE, DATE that every non-missing value fits, else
    STRING; a column without values is STRING.
    """
    value = F.col("value")
    missing = is_missing(value)

    def fits(test: Column) -> Column:
        return F.bool_and(missing | test)

    per = cells.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce(F.sum(F.when(~missing, F.col("n"))), F.lit(0)).cast("bigint").alias("value_count"),
        fits(is_integer(value, "int")).alias("_int"),
        fits(is_integer(value, "bigint")).alias("_bigint"),
        fits(is_number(value)).alias("_double"),
        fits(is_iso_date(value)).alias("_date"),
    )
    inferred = (
        F.when(F.col("value_count") == 0, F.lit("STRING"))
        .when(F.col("_int"), F.lit("INT"))
        .when(F.col("_bigint"), F.lit("BIGINT"))
        .when(F.col("_double"), F.lit("DOUBLE"))
        .when(F.col("_date"), F.lit("DATE"))
        .otherwise(F.lit("STRING"))
    )
    return per.select("column_name", inferred.alias("inferred_type"), "missing_count", "value_count")


def is_missing(value: Column) -> Column:
    """True for a text that a schema-inferring reader takes as missing."""
    return value.isNull() | value.isin("", *MISSING_TOKENS)


def infer_schema(lines: DataFrame) -> DataFrame:
    """One inferred type per header column over all twelve-field data lines (see ``infer_types``)."""
    mapped = data_lines(lines).where(F.col("n_fields") == FIELD_COUNT)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS])
    types = infer_types(mapped.select(F.inline(pairs), F.lit(1).alias("n")))
    names = lines.sparkSession.createDataFrame([(c,) for c in RAW_COLUMNS], "column_name string")
    return names.join(types, "column_name", "left").fillna({"inferred_type": "STRING", "missing_count": 0, "value_count": 0})
