"""Approximate nearest neighbours by cross-polytope hashing with exact reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import column_values, ship_package
from tallyspark.llm.vectors import directions, matrix, usable
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_ROWS_PER_SLICE = 4000
_LEAST_SEEN = 20
_CELLS = 16_384


def rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: random sign flips, each followed by a fast Hadamard transform."""
    width = signs.shape[1]
    out = np.zeros((len(rows), width))
    out[:, : rows.shape[1]] = rows
    for flips in signs:
        out *= flips
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            step *= 2
        out /= math.sqrt(width)
    return out


def axis_scores(rotated: np.ndarray) -> np.ndarray:
    """Closeness of each row to every signed axis: the positive axes, then the negative ones."""
    return np.concatenate([rotated, -rotated], axis=1)


def cell_scores(rows: np.ndarray, signs: np.ndarray, fine: int) -> np.ndarray:
    """Closeness of each row to every cell, a pair of signed axes: one of a first rotation, one of the first ``fine`` axes of a second."""
    first, second = axis_scores(rotate(rows, signs[0])), axis_scores(rotate(rows, signs[1])[:, :fine])
    return (first[:, :, None] + second[:, None, :]).reshape(len(rows), -1)


def cells_to_search(scores: np.ndarray, held: np.ndarray, probes: int, least: int) -> np.ndarray:
    """For each row its ``probes`` nearest cells, and further ones until the cells hold ``least`` vectors (``held`` counts them)."""
    wanted = scores >= np.partition(scores, -probes, axis=1)[:, [-probes]]
    few = np.flatnonzero(wanted @ held < least)
    order = np.argsort(-scores[few], axis=1, kind="stable")
    row, place = np.nonzero(np.cumsum(held[order], axis=1) - held[order] < least)
    wanted[few[row], order[row, place]] = True
    return wanted & (held > 0)


def best_of(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` largest scores of every value of ``asked``; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    first = np.arange(len(asked)) - np.searchsorted(asked, asked) < top
    return asked[first], ids[first], scores[first]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    top: int = 20,
    tables: int = 6,
    effort: float = 0.6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``top`` rows with the largest inner product for every row where ``is_query`` holds.

    In each of ``tables`` tables a vector belongs to the cell of the signed
    axes nearest to its direction under two rotations. Of ``n`` vectors, a query
    searches the nearest ``effort / n ** 0.25`` of a table's cells: neighbours
    are closer in a larger table, so a smaller share of it finds them. What a
    query meets is ranked by the exact inner product. Vectors of unequal
    length get one more component that makes all lengths equal, so that the
    nearest direction is the largest inner product. A query searches further
    cells where its first ones hold few vectors, so it gets ``top`` results, or
    all other vectors if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. Null, zero and non-finite vectors and rows
    without an id take no part; components that a shorter vector lacks count as
    zero.
    Cells that hold many vectors, or that many queries search, are dealt over several tasks.
    """
    ship_package(vectors.sparkSession)
    source = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    source = stage(usable(source.filter("id is not null"), "vector"), "cross_polytope")
    kind = source.schema["vector"].dataType.simpleString()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    measures = source.select(F.size("vector").alias("n"), square.alias("s"))
    total, size, shortest, longest = measures.agg(F.count("*"), F.max("n"), F.min("s"), F.max("s")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    level = longest > shortest * (1 + 1e-4)
    width = 1 << max(1, math.ceil(math.log2(size + level)))
    fine = max(1, min(width, _CELLS // 4 // width))
    cells = 4 * width * fine
    probes = min(cells, math.ceil(effort / total**0.25 * cells))
    # Neighbouring cells travel under one key while they hold few vectors; larger tables have more keys.
    merged = 2 * fine
    while merged > 1 and total * merged > _ROWS_PER_SLICE * cells:
        merged //= 2
    signs = np.random.default_rng(20).choice([-1.0, 1.0], size=(tables, 2, 3, width))

    def padded(rows: np.ndarray, asks: bool) -> np.ndarray:
        """Directions with equal inner-product order: stored vectors get a component that fills up their length."""
        if not level:
            return directions(rows)
        if asks:
            return np.c_[directions(rows), np.zeros(len(rows))]
        return np.c_[rows, np.sqrt(np.maximum(0, longest - (rows * rows).sum(axis=1)))] / math.sqrt(longest)

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = padded(matrix(batch, "vector"), False)
            first = [axis_scores(rotate(rows, own[0])).argmax(axis=1) for own in signs]
            second = [axis_scores(rotate(rows, own[1])[:, :fine]).argmax(axis=1) for own in signs]
            at = np.stack([t * cells + first[t] * 2 * fine + second[t] for t in range(tables)], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, at.size + 1, tables, dtype=np.int32), pa.array(at.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists], ["id", "vector", "cells"])

    homes = stage(source.select("id", "vector").mapInArrow(home, f"id long, vector {kind}, cells array<int>"), "cross_polytope")
    counted = homes.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()  # at most tables * cells rows
    held = np.zeros(tables * cells, np.int64)
    held[[row["cell"] for row in counted]] = [row["count"] for row in counted]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 200) for whole in batches for at in range(0, whole.num_rows, 200)):
            rows = padded(matrix(batch, "vector"), True)
            wanted = [
                cells_to_search(cell_scores(rows, signs[t], fine), held[t * cells : (t + 1) * cells], probes, 0 if t else _LEAST_SEEN * top)
                for t in range(tables)
            ]
            row, cell = np.nonzero(np.concatenate(wanted, axis=1))
            key = cell // merged
            starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])])
            lists = pa.ListArray.from_arrays(np.r_[starts, len(cell)].astype(np.int32), pa.array(cell.astype(np.int32)))
            visits = pa.StructArray.from_arrays([pa.array(key[starts].astype(np.int32)), lists], ["key", "cells"])
            edges = np.searchsorted(row[starts], np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(edges, visits)], ["id", "vector", "visits"]
            )

    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        stored = stored.sort_by("cell")
        asked, ids, home_cells = column_values(queries, "id"), column_values(stored, "id"), column_values(stored, "cell")
        left, right = matrix(queries, "vector"), matrix(stored, "vector")
        lists = queries.column("cells").combine_chunks()
        sought = lists.flatten().to_numpy(zero_copy_only=False)
        seeker = np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy(zero_copy_only=False))
        order = np.argsort(sought, kind="stable")
        sought, seeker = sought[order], seeker[order]
        found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        edges = np.flatnonzero(np.r_[True, home_cells[1:] != home_cells[:-1], True]) if len(ids) else []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            among = seeker[slice(*np.searchsorted(sought, [home_cells[start], home_cells[start] + 1]))]
            for at in range(0, len(among), 500):
                some = among[at : at + 500]
                scores = left[some] @ right[start:end].T
                scores[asked[some, None] == ids[start:end]] = -np.inf
                least = np.partition(scores, -top, axis=1)[:, -top] if end - start > top else np.full(len(scores), -np.inf)
                row, column = np.nonzero((scores >= (least - 1e-12 * longest)[:, None]) & (scores > -np.inf))
                exact = (left[some[row]] * right[start + column]).sum(axis=1)
                found.append(best_of(asked[some[row]], ids[start + column], exact, top))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_of(*map(np.concatenate, zip(*found, strict=True)), top), strict=True)))

    def parts(rows: DataFrame, per_part: int, name: str) -> DataFrame:
        return rows.groupBy("key").agg(F.ceil(F.count("*") / per_part).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one of their key's ``own`` parts, repeated for every one of its ``other`` parts."""
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other} part")
        return rows.join(F.broadcast(layout), "key").select(*rows.columns, F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own} part"), every)

    stored = homes.select("id", "vector", F.explode("cells").alias("cell")).withColumn("key", F.floor(F.col("cell") / merged).cast("int"))
    visit_type = "array<struct<key:int,cells:array<int>>>"
    asking = source.filter("asks").select("id", "vector").mapInArrow(probe, f"id long, vector {kind}, visits {visit_type}")
    queries = stage(asking, "cross_polytope").select("id", "vector", F.inline("visits"))
    # At most tables * cells rows, whatever the number of vectors.
    layout = stage(parts(stored, _ROWS_PER_SLICE, "stored").join(parts(queries, _ROWS_PER_SLICE, "asking"), "key"), "cross_polytope")
    group = ["key", "stored part", "asking part"]
    pairs = dealt(queries, "asking", "stored").groupBy(*group).cogroup(dealt(stored, "stored", "asking").groupBy(*group))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Several tables may find a pair; its equal rows share one dense rank, so each task cuts its finds before they are shuffled.
    best = found.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= top)
    return best.select("query_id", "rank", "vec_id", "score").distinct()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, top=20)
