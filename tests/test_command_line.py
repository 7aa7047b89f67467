"""The command line: plain CSV files in, CSV files out, and generated lines."""

from __future__ import annotations

import os

import pytest

from tallyspark.__main__ import main
from tallyspark.plans.cleaning_job import run_csv_cleaning
from tallyspark.schema import CLEAN_SCHEMA, RAW_COLUMNS
from tallyspark.sources.csv_io import read_csv


def _export(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(["note", *reversed(RAW_COLUMNS)]), *lines]) + "\n")


def _line(transaction_id: str, revenue: str, city: str, product: str = "Lamp") -> str:
    """A made-up export line with the columns in reverse order after a further one."""
    return ",".join(["x", "Email", "New", city, revenue, "0", "310000", "1", "Electronics", product, "CUST00001", "2023-01-02", transaction_id])


@pytest.fixture()
def small_parts(spark):
    """Files are read in parts of 500 bytes."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "500")
    yield
    spark.conf.set(setting, before)


def test_first_line_in_file_order_survives(spark, scratch_dir, small_parts):
    # Every id stands once in each fifth of the first file and again in the second.
    _export(scratch_dir, "a.csv", [_line(f"T{k % 20}", "1000", f"c{k}") for k in range(100)])
    _export(scratch_dir, "b.csv", [_line(f"T{k}", "1000", "late") for k in range(21)] + [_line("T30", "-5", '""'), _line("T31", "NA", "c")])
    run = run_csv_cleaning(spark, scratch_dir + "/*.csv", os.path.join(scratch_dir, "out"))
    assert spark.read.option("header", "true").csv(scratch_dir + "/*.csv").rdd.getNumPartitions() > 5
    assert {row.transaction_id: row.city for row in run.clean.collect()} == {f"T{k}": f"c{k}" for k in range(20)} | {"T20": "late"}
    assert [(row.transaction_id, row.city) for row in run.returns.collect()] == [("T30", None)]
    options = run.table("filter_options").where("filter = 'channel'").orderBy("position").collect()
    assert [row.value for row in options] == ["All", "Email"]


def test_line_breaks_inside_quotes(spark, scratch_dir):
    _export(scratch_dir, "a.csv", [_line("T1", "1000", "c", '"Lamp\nwith ""shade"""'), _line("T1", "1000", "d")])
    run = run_csv_cleaning(spark, scratch_dir + "/a.csv", os.path.join(scratch_dir, "out"), multi_line=True)
    assert [(row.product_name, row.city) for row in run.clean.collect()] == [('Lamp\nwith "shade"', "c")]


def test_generated_lines_can_be_cleaned(spark, small_dir, scratch_dir):
    lines, out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "out")
    main(["generate", "--data", small_dir, "--out", lines, "--rows", "3000"])
    assert spark.read.option("header", "true").csv(lines).count() == 3000
    main(["clean", "--csv", lines, "--out", out, "--write-csv"])
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.count() > 2500
    assert read_csv(spark, os.path.join(out, "csv", "clean"), CLEAN_SCHEMA).exceptAll(clean).count() == 0
    assert os.path.exists(os.path.join(out, "csv", "returns", "_SUCCESS"))
