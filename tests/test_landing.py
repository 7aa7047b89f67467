"""The CSV feed parser against a plain Python parser written from the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tallyspark.schema import RAW_COLUMNS
from tallyspark.sources import landing
from tallyspark.sources.tables import landing_lines

LANDED = dt.datetime(2024, 2, 1, 8, 0, 0)
HEADER = ",".join(RAW_COLUMNS)
INT_RE = re.compile(r"^-?[0-9]+$")
NUM_RE = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_split(text):
    fields, cur, inside = [], "", False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur += ch
        elif ch == "," and not inside:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def py_date(v):
    if v is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def py_reason(rec, n):
    if n != 12:
        return "field_count"
    if rec["transaction_id"] is None:
        return "missing_id"
    if py_date(rec["date"]) is None:
        return "bad_date"
    q = rec["quantity"]
    if q is None or not INT_RE.match(q) or not 1 <= int(q) <= 127:
        return "bad_quantity"
    p = rec["base_price"]
    if p is None or not INT_RE.match(p) or not -(2**63) <= int(p) < 2**63:
        return "bad_price"
    d = rec["discount_pct"]
    if d is None or not NUM_RE.match(d):
        return "bad_discount"
    return None


def py_parse(rows):
    """Typed rows and quarantined lines, keyed by (file_path, line_no)."""
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            t = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            headers[r["file_path"]] = t[1:] if t.startswith("\ufeff") else t
    typed, quarantine = {}, {}
    for r in rows:
        if r["line_no"] == 1:
            continue
        t = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        header = headers[r["file_path"]]
        if t == "" or t == header:
            continue
        names = py_split(header)
        fields = py_split(t)
        rec = {c: (fields[names.index(c)] if c in names and names.index(c) < len(fields) else None) for c in RAW_COLUMNS}
        reason = py_reason(rec, len(fields))
        key = (r["file_path"], r["line_no"])
        if reason:
            quarantine[key] = (r["line"], reason)
        else:
            rev = rec["revenue"]
            typed[key] = (
                rec["transaction_id"],
                py_date(rec["date"]),
                rec["customer_id"],
                rec["product_name"],
                rec["category"],
                int(rec["quantity"]),
                int(rec["base_price"]),
                float(rec["discount_pct"]),
                float(rev) if rev is not None and NUM_RE.match(rev) else None,
                rec["city"],
                rec["customer_segment"],
                rec["channel"],
            )
    return typed, quarantine


def _lines_frame(spark, lines):
    return spark.createDataFrame(lines, "file_path string, line_no int, line string, landed_at timestamp")


def _compare(spark, lines_df):
    rows = [r.asDict() for r in lines_df.collect()]
    want_typed, want_quarantine = py_parse(rows)
    typed, quarantine = landing.ingest(lines_df)
    got_typed = {(r.file_path, r.line_no): tuple(r)[:12] for r in typed.collect()}
    got_quarantine = {(r.file_path, r.line_no): (r.line, r.reason) for r in quarantine.collect()}
    assert got_quarantine == want_quarantine
    assert got_typed == want_typed
    return got_typed, got_quarantine


def test_feed_matches_python_parser(spark, small_dir):
    typed, quarantine = _compare(spark, landing_lines(spark, small_dir))
    assert typed and quarantine


def test_crafted_lines(spark):
    # Made-up export file exercising quoting, a byte-order mark, carriage
    # returns, a reordered header, a repeated header and malformed values.
    header = "date,transaction_id,customer_id,product_name,category,quantity,base_price,discount_pct,revenue,city,customer_segment,channel"
    lines = [
        "\ufeff" + header + "\r",
        '2023-03-01,TXN1,CUST00001,"Aurora 55"" Smart TV",Electronics,1,8450000,0.1,4971000.0,Kalvara,New,Email\r',
        '2023-03-02,TXN2,CUST00001,"Set, with comma",Home & Living,2,100,0.05,3.4900E5,,Loyal,Organic\r',
        "\r",
        header + "\r",
        "2023-02-30,TXN3,CUST00001,X,Beauty,1,1,0,1,A,New,Email",
        "2023-03-03,TXN4,CUST00001,X,Beauty,1.5,1,0,1,A,New,Email",
        "2023-03-03,TXN5,CUST00001,X,Beauty,300,1,0,1,A,New,Email",
        '2023-03-03,TXN6,CUST00001,X,Beauty,1,"1,250,000",0,1,A,New,Email',
        "2023-03-03,TXN7,CUST00001,X,Beauty,1,100,5%,1,A,New,Email",
        "2023-03-03,,CUST00001,X,Beauty,1,100,0,1,A,New,Email",
        "2023-03-03,TXN8,CUST00001,X,Beauty,1,100,0,NA,A,New,Email",
        "2023-03-03,TXN9,CUST00001,X, Fashion,1,100,0,NaN,A,New,Email",
        "2023-03-03,TXN10,CUST00001,X,Beauty,1,100",
        "31/12/2023,TXN11,CUST00001,X,Beauty,1,100,0,1,A,New,Email",
        '2023-03-03,TXN12,CUST00001,"unterminated,Beauty,1,100,0,1,A,New,Email',
        "2023-03-03,TXN13,CUST00001,X,Beauty,-2,100,0,abc,A,New,Email",
    ]
    df = _lines_frame(spark, [("exports/2024/02/01/batch_0000001.csv", i + 1, t, LANDED) for i, t in enumerate(lines)])
    typed, quarantine = _compare(spark, df)
    by_id = {v[0]: v for v in typed.values()}
    assert by_id["TXN1"][3] == 'Aurora 55" Smart TV'
    assert by_id["TXN2"][3] == "Set, with comma" and by_id["TXN2"][8] == 349000.0 and by_id["TXN2"][9] is None
    assert by_id["TXN8"][8] is None and by_id["TXN9"][8] is None and by_id["TXN9"][4] == " Fashion"
    reasons = sorted(r for _, r in quarantine.values())
    assert reasons == sorted(
        ["bad_date", "bad_quantity", "bad_quantity", "bad_price", "bad_discount", "missing_id",
         "field_count", "bad_date", "field_count", "bad_quantity"]
    )


def test_schema_inference(spark, small_dir):
    lines = landing_lines(spark, small_dir)
    rows = [r.asDict() for r in lines.collect()]
    got = {r.column_name: (r.inferred_type, r.missing_count, r.value_count) for r in landing.infer_schema(lines).collect()}
    assert set(got) == set(RAW_COLUMNS)
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            t = r["line"].rstrip("\r") if r["line"].endswith("\r") else r["line"]
            headers[r["file_path"]] = t.lstrip("\ufeff")
    values = {c: [] for c in RAW_COLUMNS}
    for r in rows:
        if r["line_no"] == 1:
            continue
        t = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if t == "" or t == headers[r["file_path"]]:
            continue
        f = py_split(t)
        if len(f) != 12:
            continue
        for name, v in zip(py_split(headers[r["file_path"]]), f):
            values[name].append(v)
    for c, vals in values.items():
        present = [v for v in vals if v is not None and v not in ("NA", "NaN", "null", "n/a")]
        missing = len(vals) - len(present)

        def fits_int(v, bits):
            return bool(INT_RE.match(v)) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)

        if not present:
            want = "STRING"
        elif all(fits_int(v, 32) for v in present):
            want = "INT"
        elif all(fits_int(v, 64) for v in present):
            want = "BIGINT"
        elif all(NUM_RE.match(v) for v in present):
            want = "DOUBLE"
        elif all(py_date(v) for v in present):
            want = "DATE"
        else:
            want = "STRING"
        assert got[c] == (want, missing, len(present)), c


@pytest.mark.parametrize("text,expected", [
    ('a,"b,c",d', ["a", "b,c", "d"]),
    ('"x""y",,z', ['x"y', None, "z"]),
    (",", [None, None]),
    ('""', [None]),
])
def test_split_fields(spark, text, expected):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(text,)], "t string").select(landing.parse_fields(F.col("t")).alias("f")).first().f
    assert got == expected == py_split(text)


def py_clean(typed_with_order):
    """Cleaning rules in plain Python: typed rows with (landed_at, file_path, line_no) order keys."""
    import math

    sales = [r for r in typed_with_order if r["revenue"] is not None and r["revenue"] >= 0]
    first = {}
    for r in sorted(sales, key=lambda r: (r["landed_at"], r["file_path"], r["line_no"])):
        first.setdefault(r["transaction_id"], r)
    rows = list(first.values())
    values = sorted(r["revenue"] for r in rows)

    def q(p):
        rank = p * (len(values) - 1)
        k = math.floor(rank)
        if rank == k:
            return values[k]
        return values[k] + (rank - k) * (values[k + 1] - values[k])

    lo, hi = q(0.01), q(0.99)
    out = []
    for r in rows:
        if lo <= r["revenue"] <= hi:
            d = r["date"]
            out.append((
                r["transaction_id"], d, r["customer_id"], r["product_name"], r["category"], r["quantity"],
                r["base_price"], r["discount_pct"], r["revenue"], r["city"] if r["city"] is not None else "Unknown",
                r["customer_segment"], r["channel"], d.year, d.month, d.strftime("%b"), (d.month - 1) // 3 + 1,
                d.strftime("%A"), d.weekday() >= 5, r["revenue"] * 0.25,
            ))
    return out


def test_feed_cleaning_matches_python(spark, small_dir, scratch_dir):
    from tallyspark.plans.landing_job import run_landing_cleaning

    lines_df = landing_lines(spark, small_dir)
    rows = [r.asDict() for r in lines_df.collect()]
    landed = {r["file_path"]: r["landed_at"] for r in rows}
    typed, _ = py_parse(rows)
    names = [c for c in RAW_COLUMNS]
    records = []
    for (path, line_no), values in typed.items():
        rec = dict(zip(names, values))
        rec.update(file_path=path, line_no=line_no, landed_at=landed[path])
        records.append(rec)
    want = py_clean(records)
    got = [tuple(r) for r in run_landing_cleaning(lines_df, scratch_dir).clean.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
