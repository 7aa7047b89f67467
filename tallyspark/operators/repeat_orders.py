"""What customers do next: how many orders each will place, and which products follow which."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stage

_HORIZON_DAYS = 90
_SEEN_DAYS = 360


def _evenness(counts: list[tuple[int, int]]) -> tuple[float, float]:
    """Mean, and shape of the gamma distribution of customers' order rates, that make ``counts`` (orders, customers) most likely."""
    customers = sum(n for _, n in counts)
    mean = sum(x * n for x, n in counts) / customers
    if not mean:
        return 0.0, 1.0

    def likelihood(log_shape: float) -> float:
        r = math.exp(log_shape)
        each = (n * (math.lgamma(x + r) - math.lgamma(r) + x * math.log(mean / (r + mean))) for x, n in counts)
        return sum(each) - customers * r * math.log1p(mean / r)

    low, high, golden = -7.0, 9.0, (math.sqrt(5) - 1) / 2
    for _ in range(40):
        one, other = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, other) if likelihood(one) > likelihood(other) else (one, high)
    return mean, math.exp((low + high) / 2)


def expected_orders(clean: DataFrame, last_day: dt.date) -> DataFrame:
    """Each customer's expected orders in the 90 days after ``last_day``, from their orders up to it.

    Orders are taken to arrive at a rate of the customer's own, rates to follow
    a gamma distribution over all customers. Its shape is fitted to how many
    customers placed 0, 1, 2, ... orders in the last 360 days, and a customer's
    own count then moves their forecast away from the mean. Earlier orders,
    stray dates included, only tell that a customer exists.
    """
    known = clean.where(F.col("date") <= F.lit(last_day))
    recent = F.count_if(F.col("date") > F.lit(last_day - dt.timedelta(days=_SEEN_DAYS)))
    orders = stage(known.groupBy("customer_id").agg(F.count("*").alias("past_orders"), recent.alias("recent")), "order_counts")
    counts = [tuple(row) for row in orders.groupBy("recent").count().collect()]  # one row per number of orders
    if not counts:
        return orders.select("customer_id", "past_orders", F.lit(0.0).alias("expected_orders"))
    mean, shape = _evenness(counts)
    rate = F.lit(mean) * (shape + F.col("recent")) / (shape + mean)
    return orders.select("customer_id", "past_orders", (rate * _HORIZON_DAYS / _SEEN_DAYS).alias("expected_orders"))


def repeat_forecast(clean: DataFrame) -> DataFrame:
    """Expected orders per customer in the next 90 days, and what the same forecast said before the last 90."""
    last_day = clean.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    cut = last_day - dt.timedelta(days=_HORIZON_DAYS)
    before = expected_orders(clean, cut).select("customer_id", F.col("expected_orders").alias("backtest_expected"))
    actual = clean.where(F.col("date") > F.lit(cut)).groupBy("customer_id").agg(F.count("*").alias("actual"))
    rows = expected_orders(clean, last_day).join(before, "customer_id", "left").join(actual, "customer_id", "left")
    tested = F.when(F.col("backtest_expected").isNotNull(), F.coalesce("actual", F.lit(0).cast("long")))
    return rows.select("customer_id", "past_orders", "expected_orders", tested.alias("backtest_actual"), "backtest_expected")


def _longer(frequent: Collection[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Sequences one product longer that can be frequent: both their start and their end are in ``frequent``."""
    after = defaultdict(list)
    for known in frequent:
        after[known[:-1]].append(known[-1])
    return [(*start, name) for start in frequent for name in after.get(start[1:], ())]


def _count_followers(wanted: list[tuple[str, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, over batches of customers with all their purchases, who follows each of the ``wanted`` sequences.

    Sequences that begin alike share the search for their start. It keeps the
    earliest date on which each customer can reach it: whoever can go on from a
    later one can go on from the earliest.
    """
    names = sorted({name for sequence in wanted for name in sequence})
    code = {name: k for k, name in enumerate(names)}
    tree = {}
    for position, sequence in enumerate(wanted):
        node = tree
        for name in sequence[:-1]:
            node = node.setdefault(code[name], {})
        node[code[sequence[-1]]] = position

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers = np.zeros(len(wanted), np.int64)

        def search(node: dict, until: np.ndarray, bought: list[np.ndarray]) -> None:
            for product, below in node.items():
                days = bought[product]
                found = days[np.searchsorted(days, until, side="right")]
                found = found[found >> 32 == until >> 32]
                if isinstance(below, dict):
                    if len(found):
                        search(below, found, bought)
                else:
                    followers[below] += len(found)

        for batch in batches:
            purchases = batch.column("purchases")
            customer = np.repeat(np.arange(len(purchases)), pc.list_value_length(purchases))
            product, date = purchases.flatten().flatten()
            product = pc.fill_null(pc.index_in(product, pa.array(names, product.type)), -1).to_numpy(zero_copy_only=False)
            day = date.cast(pa.int32()).to_numpy(zero_copy_only=False).astype(np.int64)
            # A customer's number and a day, counted from 1, in one integer; the last entry of a list belongs to nobody.
            when = (customer << 32) + day - day.min(initial=0) + 1
            nobody = np.array([len(purchases) << 32])
            search(tree, np.arange(len(purchases)) << 32, [np.append(np.sort(when[product == k]), nobody) for k in range(len(names))])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(wanted)), pa.int32()), pa.array(followers)], ["position", "customers"])

    return count


def purchase_sequences(clean: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """Sequences of two or more products that at least ``min_pct`` percent of customers bought in that order, on separate dates.

    Sequences grow by one product a round, only from those frequent enough.
    Each customer's purchases are brought together once; a round reads them and
    shuffles only counts. The frequent sequences themselves are kept in memory:
    their number depends on the products and ``min_pct``, not on how many
    customers there are. ``next_pct`` is the share of those who followed the
    sequence up to its last product.
    """
    spark = clean.sparkSession
    bought = stage(clean.where(F.col("product_name").isNotNull()).select("customer_id", "product_name", "date").distinct(), "purchases")
    everyone = clean.agg(F.count_distinct("customer_id")).first()[0]

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where(100 * F.col("customers") >= F.lit(float(min_pct)) * everyone)

    buyers = bought.select("customer_id", "product_name").distinct().groupBy("product_name").agg(F.count("*").alias("customers"))
    known = {(row.product_name,): row.customers for row in frequent(buyers).collect()}
    common = bought.where(F.col("product_name").isin([name for name, in known]) & F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    purchases = common.groupBy("customer_id").agg(F.collect_list(F.struct("product_name", "date")).alias("purchases"))
    purchases = stage(purchases.select("purchases"), "customer_purchases")
    found = []
    while wanted := _longer(known):
        counts = purchases.mapInArrow(_count_followers(wanted), "position int, customers long")
        counts = frequent(counts.groupBy("position").agg(F.sum("customers").alias("customers"))).collect()
        longer = {wanted[row.position]: row.customers for row in counts if row.customers}
        found += [(list(names), customers, 100.0 * customers / known[names[:-1]]) for names, customers in longer.items()]
        known = longer
    return spark.createDataFrame(found, "products array<string>, customers bigint, next_pct double")
