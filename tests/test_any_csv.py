"""CSV files with columns that nobody declared. The files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from tallyspark.sources.any_csv import load_csv, load_exports

HEAD = 'id,big,"amount, net",day,note,a.b,none,mixed\n'
LINES = [
    '1,3000000000,1.0,2023-02-28,"two\nlines, ""quoted""",x,,1\n',
    '2,5,1,2024-02-29,é,x,NA,2.5\n',
    '-3,5,1e3,2023-03-01,"",y,null,2023-01-01\n',
    'n/a,,NaN,,  kept ,,,\n',
]


def test_columns_get_the_type_that_all_their_values_fit(spark, scratch_dir):
    path, out = os.path.join(scratch_dir, "export.csv"), os.path.join(scratch_dir, "table")
    with open(path, "w", encoding="utf-8") as file:
        file.write(HEAD + "".join(LINES))
    found = load_csv(spark, path, out).drop("first_date", "last_date").orderBy("position").collect()
    assert [tuple(row)[1:] for row in found] == [
        ("id", "INT", 1, 3, 3), ("big", "BIGINT", 1, 3, 2), ("amount, net", "DOUBLE", 1, 3, 2), ("day", "DATE", 1, 3, 3),
        ("note", "STRING", 1, 3, 3), ("a.b", "STRING", 1, 3, 2), ("none", "STRING", 4, 0, 0), ("mixed", "STRING", 1, 3, 3),
    ]
    rows = {row.id: tuple(row)[1:] for row in spark.read.parquet(out).collect()}
    assert rows == {
        1: (3_000_000_000, 1.0, dt.date(2023, 2, 28), 'two\nlines, "quoted"', "x", None, "1"),
        2: (5, 1.0, dt.date(2024, 2, 29), "é", "x", None, "2.5"),
        -3: (5, 1000.0, dt.date(2023, 3, 1), None, "y", None, "2023-01-01"),
        None: (None, None, None, "  kept ", None, None, None),
    }


def test_exports_report_dates_and_replace_earlier_tables(spark, scratch_dir):
    path = os.path.join(scratch_dir, "days.csv")
    for days in (["2023-05-01", "2022-12-31"], []):
        with open(path, "w", encoding="utf-8") as file:
            file.write("day\n" + "".join(f"{day}\n" for day in days))
        (row,) = load_exports(spark, {"days": path}, scratch_dir).collect()
        want = ("DATE", 0, 2, 2, "2022-12-31", "2023-05-01") if days else ("STRING", 0, 0, 0, None, None)
        assert tuple(row) == ("days", 1, "day", *want)
        assert spark.read.parquet(os.path.join(scratch_dir, "days")).count() == len(days)
