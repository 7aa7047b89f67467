"""Joins with dimension tables give the same rows whether or not the small side is broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import shaping
from tallyspark.queries import audits, dashboard, landing, synth


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_shuffle_join_fallback_gives_same_rows(spark, small_dir, monkeypatch):
    queries = [
        audits.catalog_mismatch_rows,
        landing.landing_quarantine,
        dashboard.dashboard_request_replay,
        synth.generate_transactions,
    ]
    broadcast = [_rows(q(spark, small_dir)) for q in queries]
    monkeypatch.setattr(shaping, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = [_rows(q(spark, small_dir)) for q in queries]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    assert shaping.bounded_broadcast(small, 5) is not small
    assert shaping.bounded_broadcast(small, 4) is small
    assert shaping.bounded_broadcast(small.where(F.col("id") < 0), 0) is not small
