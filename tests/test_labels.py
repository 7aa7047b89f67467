"""Labels round the exact double half to even, as Python's format does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.labels import fixed_label, grouped_label, money_label, percent_label


@pytest.mark.parametrize("x,digits", [(2.5, 0), (0.25, 1), (2.675, 2), (3.5, 0), (-0.04, 1), (1234567.25, 1), (0.0, 1)])
def test_fixed_label_matches_python(spark, x, digits):
    got = spark.range(1).select(fixed_label(F.lit(x), digits)).first()[0]
    assert got == f"{x:.{digits}f}"


def test_money_and_counts(spark):
    row = spark.range(1).select(
        money_label(F.lit(1_254_999_999.0), 1e9, 2, "B"),
        money_label(F.lit(12_345_678.0), 1e6, 1, "M"),
        money_label(F.lit(350_499.0), 1e3, 0, "K"),
        grouped_label(F.lit(15000)),
        percent_label(F.lit(16.666), signed=True),
        percent_label(F.lit(-3.0), signed=True),
        percent_label(F.lit(None).cast("double")),
    ).first()
    assert list(row) == ["Rp 1.25B", "Rp 12.3M", "Rp 350K", "15,000", "+16.7%", "-3.0%", None]
