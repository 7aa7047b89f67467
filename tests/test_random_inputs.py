"""Randomized inputs checked in bulk against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from test_landing import py_split
from tallyspark.functions.labels import fixed_label
from tallyspark.sources.landing import parse_fields


def test_split_matches_python_on_random_lines(spark):
    rnd = random.Random(5)
    alphabet = ['"', ",", "a", "b", " ", '""', "é"]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = {r.i: r.f for r in df.select("i", parse_fields(F.col("t")).alias("f")).collect()}
    for i, t in enumerate(lines):
        assert got[i] == py_split(t), t


def test_fixed_label_matches_python_on_random_doubles(spark):
    rnd = random.Random(9)
    values = [rnd.choice([rnd.uniform(-1e4, 1e4), round(rnd.uniform(-100, 100), 3), rnd.randint(-10**6, 10**6) / 8])
              for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = df.select("i", *[fixed_label(F.col("v"), d).alias(f"d{d}") for d in (0, 1, 2)]).collect()
    for r in rows:
        v = values[r.i]
        for d in (0, 1, 2):
            want = f"{v:.{d}f}"
            if v == 0:
                want = want.lstrip("-")
            assert r[f"d{d}"] == want, (v, d)
