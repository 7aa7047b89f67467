"""Near-duplicate embeddings by hashing random projections to E8 lattice points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import bucket_count, column_values, connected_components, linked_roots, ship_package
from tallyspark.llm.vectors import directions, matrix, usable
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_ROWS_PER_BUCKET = 20_000
_TILE = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shortest_vectors() -> np.ndarray:
    """The 240 shortest E8 vectors: steps from a lattice point to its neighbours."""
    pairs = [
        [a if k == i else b if k == j else 0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves, float)


_STEPS = _shortest_vectors()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even coordinate sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each 8-dimensional row."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Cell keys of each unit vector, one row per vector: in every table its own cell and the ``probes`` nearest others."""
    rng = np.random.default_rng(8)
    weights = rng.integers(1, 2**63, size=8, dtype=np.uint64) | np.uint64(1)
    keys = []
    for table in range(tables):
        points = units @ (rng.normal(size=(units.shape[1], 8)) * scale)
        own = nearest_e8(points)
        toward = np.argsort(-((points - own) @ _STEPS.T), axis=1, kind="stable")[:, :probes]
        for cell in (own, *(own + _STEPS[toward[:, k]] for k in range(probes))):
            coords = np.rint(2 * cell).astype(np.int64).view(np.uint64)
            keys.append(((coords * weights).sum(axis=1, dtype=np.uint64) + np.uint64(table + 1)) * _MIX)
    return np.stack(keys, axis=1)


def block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Deal out ``rows`` so that all with an equal ``key`` meet, without any task holding a large group whole.

    A group of more than ``_ROWS_PER_BUCKET`` rows is cut into blocks by a hash
    of ``id``, and each row goes to every pair of blocks that has its own. Adds
    ``block``, the pair ``i`` <= ``j``, and ``bucket``, which holds whole pairs.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > _ROWS_PER_BUCKET).withColumn("blocks", F.ceil(F.col("n") / _ROWS_PER_BUCKET).cast("int"))
    large = stage(large, "lattice_dedup")
    total = rows.count() + (large.agg(F.sum(F.col("n") * (F.col("blocks") - 1))).first()[0] or 0)
    placed = rows.join(large.drop("n"), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sent = sent.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("blocks", "other")
    return sent.withColumn("bucket", F.pmod(F.xxhash64(key, "i", "j"), F.lit(bucket_count(total, _ROWS_PER_BUCKET))))


def _pairs_in_order(table: pa.Table, key: str) -> tuple[pa.Table, list[tuple[int, int, int]]]:
    """Rows sorted by pair of blocks, block and id; and start, middle and end of each pair, the middle being the end for a block with itself."""
    table = table.sort_by([(name, "ascending") for name in (key, "i", "j", "block", "id")])
    group = np.stack([column_values(table, name) for name in (key, "i", "j")])
    edges = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0), True]).tolist()
    first = np.r_[0, np.cumsum(column_values(table, "block") == group[1])]
    return table, [(start, start + int(first[end] - first[start]), end) for start, end in zip(edges[:-1], edges[1:], strict=True)]


def _links(vectors: DataFrame, threshold: float, tables: int, probes: int, scale: float) -> DataFrame:
    """Links between vectors that share a lattice cell and pass the cosine check."""
    width = tables * (probes + 1)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                label = column_values(part, "label").astype(np.int64).view(np.uint64)
                keys = lattice_cells(directions(matrix(part, "vector")), tables, probes, scale)
                keys = ((keys ^ (label[:, None] * _MIX)) * _MIX).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, width, dtype=np.int32), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), lists], ["id", "vector", "cells"])

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a @ b.T >= threshold).any(axis=0)

    def compare(table: pa.Table) -> pa.Table:
        table, pairs = _pairs_in_order(table, "cell")
        ids, units = column_values(table, "id"), directions(matrix(table, "vector"))
        found = [np.empty((2, 0), np.int64)]
        for start, middle, end in pairs:
            group, names = units[start:end], ids[start:end]
            if end - start <= 512 and np.count_nonzero(group @ group.T >= threshold) <= end - start:
                continue
            own = np.arange(end - start)
            if middle < end:  # each block's own links come from its pair with itself; here its first members stand for the others
                split = middle - start
                own = np.r_[linked_roots(group[:split], near), split + linked_roots(group[split:], near)]
            found.append(np.unique(np.stack([names[own], names[linked_roots(group, near)]]), axis=1))
        links = np.unique(np.concatenate(found, axis=1), axis=1)
        links = links[:, links[0] != links[1]]
        return pa.table({"a": links[0], "b": links[1]})

    kind = vectors.schema["vector"].dataType.simpleString()
    # Written, since the cells are counted before their vectors are sent: each vector is hashed once.
    keyed = stage(vectors.select("id", "label", "vector").mapInArrow(cells, f"id long, vector {kind}, cells array<long>"), "lattice_dedup")
    sent = keyed.select("id", "vector", F.explode("cells").alias("cell"))
    return block_pairs(sent, "cell").groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def _partner_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """For each ``id``, how many vectors of its component it links with, itself included. Only counts leave a task."""

    def count(table: pa.Table) -> pa.Table:
        table, pairs = _pairs_in_order(table, "component")
        copies, units = column_values(table, "copies"), directions(matrix(table, "vector"))
        totals = np.zeros(len(units), np.int64)
        for start, middle, end in pairs:
            sides = [(start, middle, middle, end), (middle, end, start, middle)] if middle < end else [(start, end, start, end)]
            for low, high, first, last in sides:
                for at in range(low, high, _TILE):
                    to = min(at + _TILE, high)
                    totals[at:to] = (units[at:to] @ units[first:last].T >= threshold) @ copies[first:last]
        return pa.table({"id": column_values(table, "id"), "partners": totals})

    sent = block_pairs(grouped.select("component", "id", "copies", "vector"), "component")
    return sent.groupBy("bucket").applyInArrow(count, "id long, partners long").groupBy("id").agg(F.sum("partners").alias("partners"))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    tables: int = 5,
    probes: int = 2,
    scale: float = 0.7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``, and group them.

    Unit vectors are projected to eight random directions and decoded to the
    nearest E8 lattice point, in ``tables`` independent tables; each vector is
    looked up in its own cell and the ``probes`` nearest neighbouring ones.
    ``scale`` sets the cell size: with these defaults a pair at cosine 0.93
    shares a cell with probability 0.99, an unrelated pair with 0.02.

    Returns one row per input row: ``vec_id``, ``n_links`` (others linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    it is that smallest id). A row without a label, or whose vector is null,
    zero or not finite, links with nothing, and so does a row without an id.
    Components that a shorter vector lacks count as zero. Equal vectors are
    collapsed first and counted as many times as they occur; rows that share an
    id count each.
    """
    ship_package(embeddings.sparkSession)
    source = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    comparable = usable(source.filter("id is not null and label is not null"), "vector")
    classes = comparable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = stage(classes, "lattice_dedup")
    members = comparable.join(classes.withColumnRenamed("id", "first_id"), ["label", "vector"]).select("id", "first_id", "copies")

    parts = stage(connected_components(_links(classes, threshold, tables, probes, scale)), "lattice_dedup")
    grouped = classes.join(parts.withColumnRenamed("node", "id"), "id")
    counts = _partner_counts(grouped, threshold)
    found = parts.join(counts.withColumnRenamed("id", "node"), "node")

    linked = members.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("id").alias("linked_id"),
        (F.coalesce("partners", "copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    linked = linked.groupBy("linked_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return source.join(linked, F.col("id") == F.col("linked_id"), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and link count of every stored embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.93)
