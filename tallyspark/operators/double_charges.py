"""Sales that look like one purchase charged twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SAME_CHARGE = ["customer_id", "category", "product_name", "revenue"]


def repeated_charges(sales: DataFrame, days: int = 3) -> DataFrame:
    """Sales that follow another one of the same customer, product and amount by at most ``days`` days.

    One row per such sale, with the sale just before it (by date, then
    delivery), so a purchase charged three times gives two rows. Missing values
    are equal to each other; sales without a positive amount take no part.

    Time is cut into bands of ``days`` days. The sale before is in the same band
    or the one before, so every sale is sent to its own band and the next, and
    a customer with very many sales is spread over as many groups as there are bands.
    """
    width = max(days, 1)
    band = F.floor(F.unix_date("date") / width)
    dealt = sales.where((F.col("revenue") > 0) & F.col("date").isNotNull()).select(
        *_SAME_CHARGE, "date", "ingest_seq", band.alias("own_band"), F.explode(F.array(band, band + 1)).alias("band")
    )
    in_order = Window.partitionBy(*_SAME_CHARGE, "band").orderBy("date", "ingest_seq")
    paired = dealt.withColumns({"earlier_seq": F.lag("ingest_seq").over(in_order), "earlier_date": F.lag("date").over(in_order)})
    paired = paired.withColumn("days_between", F.datediff("date", "earlier_date"))
    return paired.where((F.col("band") == F.col("own_band")) & (F.col("days_between") <= days)).select(
        "ingest_seq", "earlier_seq", *_SAME_CHARGE, "date", "earlier_date", "days_between"
    )
