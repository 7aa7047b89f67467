"""Raw lines read from CSV text and typed with the cleaning job's rules."""

from __future__ import annotations

import os

import pytest

from tallyspark.schema import RAW_COLUMNS
from tallyspark.sources.raw_csv import read_raw_csv

HEADER = ",".join(RAW_COLUMNS)


def _write(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    return folder


def test_revenue_text_and_types(spark, scratch_dir):
    # Made-up export lines with unusable revenue text.
    lines = [
        'TXN00001,2023-01-02,CUST00001,"Stoneware Dinner Set, 12 pcs",Home & Living,2,589000,0.05,3.6600E5,,New,Email',
        "TXN00002,2023-01-03,CUST00002,Lamp,Electronics,1,310000,0,NA,Kalvara,Loyal,Organic",
        "TXN00003,2023-01-04,CUST00003,Lamp,Electronics,1,310000,0,NaN,Kalvara,Loyal,Organic",
        "TXN00004,2023-01-05,CUST00004,Lamp,Electronics,1,310000,0,abc,Kalvara,Loyal,Organic",
        "TXN00005,2023-01-06,CUST00005,Lamp,Electronics,3,310000,0.2,-24233000.0,Kalvara,Loyal,Organic",
    ]
    rows = {r.transaction_id: r for r in read_raw_csv(spark, _write(os.path.join(scratch_dir, "a"), lines)).collect()}
    assert rows["TXN00001"].revenue == 366000.0 and rows["TXN00001"].city is None
    assert rows["TXN00001"].product_name == "Stoneware Dinner Set, 12 pcs"
    assert [rows[k].revenue for k in ["TXN00002", "TXN00003", "TXN00004"]] == [None, None, None]
    assert rows["TXN00005"].revenue == -24233000.0 and rows["TXN00005"].quantity == 3
    assert str(rows["TXN00005"].date) == "2023-01-06"


@pytest.mark.parametrize("bad", ["2023-13-01", "31/12/2023"])
def test_malformed_date_fails(spark, scratch_dir, bad):
    lines = [f"TXN00001,{bad},CUST00001,Lamp,Electronics,1,310000,0,1000,Kalvara,New,Email"]
    df = read_raw_csv(spark, _write(os.path.join(scratch_dir, "b"), lines))
    with pytest.raises(Exception):
        df.collect()


def test_quantity_out_of_range_fails(spark, scratch_dir):
    lines = ["TXN00001,2023-01-02,CUST00001,Lamp,Electronics,300,310000,0,1000,Kalvara,New,Email"]
    df = read_raw_csv(spark, _write(os.path.join(scratch_dir, "c"), lines))
    with pytest.raises(Exception):
        df.collect()
