"""Customers under more than one segment, checked against a plain Python count."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tallyspark.operators.profiling import segment_drift

SEGMENTS = ["Loyal", "New", "Regular", "VIP"]


def brute_force(rows):
    lines = {}
    for seq, cust, seg in rows:
        lines[seq] = (cust, seg)
    per = defaultdict(Counter)
    for cust, seg in lines.values():
        per[cust][seg] += 1
    out = set()
    for cust, counts in per.items():
        if len(counts) < 2:
            continue
        total = sum(counts.values())
        main = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        out.add((cust, total, len(counts), ", ".join(sorted(counts)), main[0], round(100.0 * main[1] / total, 9)))
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, "ingest_seq long, customer_id string, customer_segment string")
    got = segment_drift(df).collect()
    return {
        (r.customer_id, r.lines, r.segments, r.segment_list, r.main_segment, round(r.main_segment_share_pct, 9))
        for r in got
    }


def test_copies_ties_and_single_segment(spark):
    rows = [
        # C1: a copy of line 1 must not tip the tie between New and VIP.
        (1, "C1", "VIP"),
        (1, "C1", "VIP"),
        (2, "C1", "New"),
        # C2: one segment only, so not listed.
        (3, "C2", "Loyal"),
        (4, "C2", "Loyal"),
        # C3: Regular leads with two lines.
        (5, "C3", "Regular"),
        (6, "C3", "Regular"),
        (7, "C3", "Loyal"),
    ]
    got = run(spark, rows)
    assert got == brute_force(rows)
    assert {r[0] for r in got} == {"C1", "C3"}
    assert next(r for r in got if r[0] == "C1")[4] == "New"


def test_random_lines_with_a_hot_customer(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(3000):
        cust = "HOT" if rng.random() < 0.34 else f"C{rng.randrange(60)}"
        rows.append((seq, cust, rng.choice(SEGMENTS)))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    assert run(spark, rows) == brute_force(rows)


def test_no_lines(spark):
    assert run(spark, []) == set()
