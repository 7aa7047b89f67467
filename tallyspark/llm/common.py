"""Helpers shared by the corpus operators: staging, bucket counts, linking and components."""

from __future__ import annotations

import gc
import math
import os
import shutil
import tempfile
import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import tallyspark
from tallyspark.session import stage

_PACKAGE = os.path.dirname(os.path.abspath(tallyspark.__file__))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, whose functions run in their Python workers. Once per application."""
    app = spark.sparkContext.applicationId
    if app not in _shipped and os.path.isdir(_PACKAGE):
        base = os.path.join(tempfile.mkdtemp(prefix="tallyspark-"), "tallyspark_code")
        spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(_PACKAGE), os.path.basename(_PACKAGE)))
        _shipped.add(app)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished plans now.

    Spark deletes them when the driver's JVM collects the plans, which may be
    much later on a driver with a large heap. The first collection frees the
    plans, the second one the shuffles that only they held.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.7)


def bucket_count(total: int, per_bucket: int) -> int:
    """How many buckets of about ``per_bucket`` units hold ``total`` units."""
    return max(1, math.ceil(total / per_bucket))


def column_values(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A null-free numeric column as a NumPy array."""
    column = table.column(name)
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).to_numpy(zero_copy_only=False)


def runs(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every run of at least two equal keys."""
    edges = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1], True])
    long = np.flatnonzero(np.diff(edges) > 1)
    return zip(edges[long].tolist(), edges[long + 1].tolist(), strict=True)


def linked_roots(items: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray], block: int = 256) -> np.ndarray:
    """Index of the first item reachable from each item when ``near`` ones are linked.

    ``near(a, b)`` tells for every item of ``b`` whether it is near any item of
    ``a``. The search spreads from one item at a time over those not reached
    yet, so a group of near copies costs a few passes instead of all pairs.
    """
    roots = np.arange(len(items))
    left = roots.copy()
    while left.size > 1:
        root, left = left[0], left[1:]
        front = np.array([root])
        while front.size and left.size:
            hit = near(items[front[:block]], items[left])
            front = np.concatenate([front[block:], left[hit]])
            roots[left[hit]] = root
            left = left[~hit]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and
    ``component``, for nodes with an edge to another node only. Alternates the
    large-star and small-star steps, each linking neighbours to the smallest
    one seen, until the edges form one star per component; every step is a
    distributed join, and its small result is written to the shared folder.
    """
    edges = stage(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("m").alias("b")).union(joined.filter("b <> m").select("b", "m"))
        edges = stage(small.distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its ``group``, and ``size``, the group's number of rows.

    Rows are dealt by ranges of group and order, numbered within each range and
    moved on by what earlier ranges of the group hold, so that a group of any
    size is spread over many tasks. Rows that are equal in ``order`` should be
    equal altogether, or their numbers may change between runs.
    """
    dealt = stage(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()), "numbered")
    whole = Window.partitionBy(*group)
    before = F.sum("count").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    held = dealt.groupBy(*group, "range").count().select(
        *(F.col(name).alias(f"{name} held") for name in group),
        F.col("range").alias("range held"),
        F.coalesce(before, F.lit(0)).alias("before"),
        F.sum("count").over(whole).alias("size"),
    )
    same = [F.col(name).eqNullSafe(F.col(f"{name} held")) for name in group]
    own = F.row_number().over(Window.partitionBy(*group, "range").orderBy(*order))
    placed = dealt.withColumn("own", own).join(held, reduce(and_, same, F.col("range") == F.col("range held")))
    return placed.withColumn("place", F.col("before") + F.col("own") - 1).select(*rows.columns, "place", "size")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Texts as bytes under a key of their own, ``id`` and ``text``, and the ids that the keys stand for (``id``, ``doc_id``).

    The keys are the ids themselves, and no second table is returned, if every
    row has its own. Otherwise rows are numbered in the order of their ids,
    missing ones last, and written with their numbers; of rows with equal ids,
    that with the smaller digest of its text comes first.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    if not texts.groupBy("id").count().filter("id is null or count > 1").limit(1).count():
        return texts, None
    rows = stage(texts.withColumn("row", F.monotonically_increasing_id()), "rows")
    order = numbered(rows.select(F.col("id").isNull().alias("missing"), "id", F.sha2("text", 256).alias("digest"), "row"), [], ["missing", "id", "digest", "row"])
    order = stage(order.select("row", F.col("place").alias("key"), F.col("id").alias("doc_id")), "rows")
    keyed = rows.select("row", "text").join(order.select("row", "key"), "row").select(F.col("key").alias("id"), "text")
    return stage(keyed, "rows"), order.select(F.col("key").alias("id"), "doc_id")


def under_own_ids(found: DataFrame, names: DataFrame | None) -> DataFrame:
    """Results of ``keyed_texts``, whose column ``doc_id`` holds keys, with the ids that these stand for."""
    if names is None:
        return found
    return found.withColumnRenamed("doc_id", "id").join(names, "id").select(*found.columns)
