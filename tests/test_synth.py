"""Keyed draws, weighted labels, defects and generated lines."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.hashing import keyed_uniform, weighted_pick
from tallyspark.operators import synth
from tallyspark.sources.tables import product_catalog


def py_u(seed, salt, key):
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_keyed_uniform_matches_md5(spark):
    keys = [0, 1, 17, 123456789012]
    got = spark.createDataFrame([(k,) for k in keys], "k bigint").select(keyed_uniform(42, "channel", F.col("k"))).collect()
    assert [r[0] for r in got] == [py_u(42, "channel", k) for k in keys]


def test_weighted_pick_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.2499,), (0.25,), (0.9999,)], "u double")
    labels = [r[0] for r in df.select(weighted_pick(F.col("u"), ["a", "b", "c", "d"])).collect()]
    assert labels == ["a", "a", "b", "d"]


def test_generation_independent_of_partitioning(spark, small_dir):
    catalog = product_catalog(spark, small_dir)
    a = synth.generate_transactions(spark, catalog, n=3000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synth.generate_transactions(spark, catalog.repartition(5), n=3000)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_generated_rates_and_formula(spark, small_dir):
    gen = synth.generate_transactions(spark, product_catalog(spark, small_dir), n=15000)
    stats = gen.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(F.col("revenue").isNull()).alias("null_rev"),
        F.count_if(F.col("revenue") < 0).alias("returns"),
        F.count_if(F.col("category") == "Electronics").alias("electronics"),
        F.count_distinct("transaction_id").alias("ids"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    ).first()
    assert stats.n == stats.ids == 15000
    assert stats.null_city / 15000 == pytest.approx(0.03, abs=0.006)
    assert stats.null_rev / 15000 == pytest.approx(0.02, abs=0.005)
    assert stats.returns / 15000 == pytest.approx(0.01, abs=0.004)
    assert stats.electronics / 15000 == pytest.approx(0.38, abs=0.02)
    assert str(stats.first) >= "2023-01-01" and str(stats.last) <= "2023-12-31"
    first = gen.orderBy("transaction_id").first()
    assert first.transaction_id == "TXN00001" and first.customer_id.startswith("CUST")


def test_inject_defects_never_negative_zero(spark):
    rows = [(k, "Kalvara", v) for k, v in enumerate([0.0, None, float("nan"), 1000.0] * 200)]
    df = spark.createDataFrame(rows, "k bigint, city string, revenue double")
    out = synth.inject_defects(df, "k", rates=(0.5, 0.5, 0.5)).collect()
    for r in out:
        returned = py_u(42, "return", r.k) < 0.5
        if returned and r.revenue is not None and r.revenue == 0:
            assert str(r.revenue) == "0.0"
        if returned and r.revenue is not None and r.revenue == r.revenue:
            assert r.revenue <= 0
