"""Embedding operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import cross_polytope, lattice_dedup
from tallyspark.llm.common import connected_components
from tallyspark.llm.cross_polytope import cells_to_search, nearest_neighbours
from tallyspark.llm.lattice_dedup import near_duplicate_vectors, nearest_e8

SCHEMA = "vec_id long, embedding array<double>, label int, cell string"


@pytest.fixture()
def vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 32))
    points[100:160] = points[0] + 0.05 * rng.normal(size=(60, 32))  # a group of near copies
    points[160:170] = points[1]
    rows = [(k, point.tolist(), k % 2 if k < 100 else 0, "x") for k, point in enumerate(points)]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows += [(1000 + k, value, 0, "x") for k, value in enumerate(odd)] + [(2000, points[1].tolist(), None, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), points, np.array([row[2] for row in rows[:300]])


@pytest.mark.parametrize("rows_per_bucket", [20_000, 16])
def test_near_duplicate_vectors_match_brute_force(vectors, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(lattice_dedup, "_ROWS_PER_BUCKET", rows_per_bucket)
    df, points, labels = vectors
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(300)
    for _ in range(10):
        group = np.array([group[row].min() for row in near])
    got = {row.vec_id: row for row in near_duplicate_vectors(df).collect()}
    assert len(got) == 306
    assert [got[k].n_links for k in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [got[k].component_id for k in range(300)] == group.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (1000, 1001, 1002, 1003, 1004, 2000))


def test_vectors_are_hashed_once(vectors, monkeypatch):
    """What is compared comes from written cells, so counting them does not hash the vectors again."""
    df, _, _ = vectors
    plans = []
    deal = lattice_dedup.block_pairs
    monkeypatch.setattr(lattice_dedup, "block_pairs", lambda rows, key: plans.append(rows._jdf.queryExecution().toString()) or deal(rows, key))
    near_duplicate_vectors(df).count()
    assert len(plans) == 2 and not any("MapInArrow" in plan for plan in plans)


def test_a_large_group_is_cut_and_all_its_pairs_meet(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "_ROWS_PER_BUCKET", 50)
    rows = spark.range(400).select("id", F.when(F.col("id") < 300, 0).otherwise(F.col("id")).alias("cell"))
    sent = lattice_dedup.block_pairs(rows, "cell").toPandas()
    pairs = [set(own.id) for _, own in sent.groupby(["cell", "i", "j"])]
    assert max(map(len, pairs)) < 200
    assert len({(a, b) for own in pairs for a in own for b in own if a < b}) == 300 * 299 // 2


def test_nearest_neighbours_match_brute_force_for_vectors_of_unequal_length(vectors):
    df, points, _ = vectors
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, top=20).orderBy("query_id", "rank").collect()
    points = np.vstack([points, points[1]])
    ids = np.r_[np.arange(300), 2000]
    for query in (*range(0, 300, 20), 300):
        scores = points @ points[query]
        scores[query] = -np.inf
        want = [ids[k] for k in np.lexsort((ids, -np.round(scores, 9)))[:20]]
        assert [row.vec_id for row in found if row.query_id == ids[query]] == want


@pytest.mark.parametrize("total, per_part", [(1_500, 4_000), (15_000, 4_000), (15_000, 60)])
def test_nearest_neighbours_are_found_in_small_and_large_tables(spark, monkeypatch, total, per_part):
    monkeypatch.setattr(cross_polytope, "_ROWS_PER_SLICE", per_part)
    points = np.random.default_rng(7).normal(size=(total, 32))
    points[: total // 3] = points[0] + 0.01 * points[: total // 3]  # a third of all vectors share a cell
    rows = spark.createDataFrame([(k, point.tolist(), 0, "x") for k, point in enumerate(points)], SCHEMA)
    asked = np.arange(0, total, total // 60)
    found = nearest_neighbours(rows, F.col("vec_id").isin(asked.tolist()), top=20).toPandas()
    assert len(found) == len(asked) * 20 and not found.duplicated(["query_id", "vec_id"]).any()
    scores = points[asked] @ points.T
    scores[np.arange(len(asked)), asked] = -np.inf
    least = dict(zip(asked.tolist(), np.partition(scores, -20, axis=1)[:, -20], strict=True))
    assert (found.score >= found.query_id.map(least) - 1e-9).mean() >= 0.9


def test_cells_are_searched_in_order_until_they_hold_enough():
    scores = np.array([[5.0, 4.0, 3.0, 2.0, 1.0], [1.0, 2.0, 3.0, 4.0, 5.0]])
    held = np.array([9, 0, 1, 3, 1])
    assert cells_to_search(scores, held, probes=2, least=0).tolist() == [[True, False, False, False, False], [False, False, False, True, True]]
    assert cells_to_search(scores, held, probes=1, least=5).tolist() == [[True, False, False, False, False], [False, False, True, True, True]]
    assert cells_to_search(scores, held, probes=1, least=99).tolist() == [[True, False, True, True, True]] * 2


def test_few_vectors_give_all_others(spark):
    rows = spark.createDataFrame([(k, [1.0, float(k)], 0, "x") for k in range(5)], SCHEMA)
    assert nearest_neighbours(rows, F.lit(True), top=20).count() == 20
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_shorter_vectors_are_compared_too(spark):
    rng = np.random.default_rng(6)
    points = [rng.normal(size=16 if k % 3 else 8) for k in range(90)]
    points += [points[0] * 2, np.r_[points[3], np.zeros(8)], points[1]]
    rows = spark.createDataFrame([(k, point.tolist(), 0, "x") for k, point in enumerate(points)], SCHEMA)
    padded = np.array([np.r_[point, np.zeros(16 - len(point))] for point in points])
    units = padded / np.linalg.norm(padded, axis=1, keepdims=True)
    got = {row.vec_id: row.n_links for row in near_duplicate_vectors(rows).collect()}
    assert got == dict(enumerate(((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()))
    best = nearest_neighbours(rows, F.col("vec_id") == 3, top=1).first()
    scores = padded @ padded[3]
    scores[3] = -np.inf
    assert best.vec_id == scores.argmax() and best.score == pytest.approx(scores.max())


def test_nearest_lattice_point_beats_its_neighbours():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 3
    own = nearest_e8(points)
    assert (((points - own) ** 2).sum(axis=1) <= 1 + 1e-9).all()  # the covering radius of E8 is 1
    assert np.array_equal(nearest_e8(own), own)


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}
