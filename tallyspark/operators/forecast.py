"""Monthly revenue forecast per category, with a backtest on the last known months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stage

_HORIZON = 3
_GROWTH_RANGE = (0.5, 2.0)


def _growth(totals: Column) -> Column:
    """Revenue of the last twelve months over that of the same months a year before.

    ``totals`` holds the last 24 months, latest first. Months whose year-before
    month is missing or holds next to nothing, as stray dates do, are left out.
    """
    pairs = F.zip_with(F.slice(totals, 1, 12), F.slice(totals, 13, 12), lambda now, then: F.struct(now.alias("now"), then.alias("then")))
    known = F.filter(pairs, lambda pair: pair["then"] > pair["now"] * 0.1)

    def total(field: str) -> Column:
        return F.aggregate(known, F.lit(0.0), lambda acc, pair: acc + pair[field])

    low, high = _GROWTH_RANGE
    growth = F.coalesce(F.try_divide(total("now"), total("then")), F.lit(1.0))
    return F.least(F.greatest(growth, F.lit(low)), F.lit(high))


def revenue_forecast(clean: DataFrame) -> DataFrame:
    """Revenue per category for the last three known months and the next three.

    A forecast is the revenue of the same month a year earlier, scaled by the
    growth of all categories since then. To steady it, that month's revenue is
    averaged with what the season of all categories together gives for the
    category's yearly mean. Forecasts of known months use only what came before
    the first of them. The rows are summed by month first; all else works on
    that small table.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("m")
    monthly = clean.where(F.col("category").isNotNull()).groupBy("category", month).agg(F.sum("revenue").alias("revenue"))
    monthly = stage(monthly, "monthly_revenue")
    latest = monthly.agg(F.max("m")).first()[0] or 0
    cutoffs = F.array(F.lit(latest - _HORIZON + 1), F.lit(latest + 1))
    known = monthly.withColumn("cutoff", F.explode(cutoffs)).where("m < cutoff").withColumn("ago", F.col("cutoff") - F.col("m"))

    def back(months: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ago") == months, F.col("revenue"))), F.lit(0.0))

    def year_before() -> Column:  # of the forecast months, in order
        return F.array(*[back(12 - step) for step in range(_HORIZON)])

    mean = F.coalesce(F.sum(F.when(F.col("ago") <= 12, F.col("revenue"))), F.lit(0.0)) / 12
    own = known.groupBy("category", "cutoff").agg(mean.alias("mean"), year_before().alias("year_before"))
    together = known.groupBy("cutoff").agg(
        mean.alias("mean_all"), year_before().alias("year_before_all"), F.array(*[back(k) for k in range(1, 25)]).alias("totals")
    )
    wanted = monthly.select("category").distinct().withColumn("m", F.explode(F.sequence(F.lit(latest - _HORIZON + 1), F.lit(latest + _HORIZON))))
    wanted = wanted.withColumn("cutoff", F.when(F.col("m") <= latest, cutoffs[0]).otherwise(cutoffs[1]))
    rows = wanted.join(own, ["category", "cutoff"], "left").join(together, "cutoff", "left").join(monthly, ["category", "m"], "left")
    step = F.col("m") - F.col("cutoff")
    seasonal = F.col("mean") * F.try_divide(F.get("year_before_all", step), F.col("mean_all"))
    forecast = (F.get("year_before", step) + seasonal) / 2 * _growth(F.col("totals"))
    return rows.select(
        "category",
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        F.when(F.col("m") <= latest, F.coalesce("revenue", F.lit(0.0))).alias("actual_revenue"),
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_revenue"),
    )
