"""Quality scores on held-out texts, and the fit against a plain solver. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from llm.conftest import prose
from tallyspark.llm import quality

DOCS = "doc_id long, text string, label int, score string, slot int"


def shouted(seed: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in prose(seed, 40 + seed % 30).split())


def test_held_out_texts_get_the_right_score(spark):
    rng = random.Random(5)
    rows = [(k, prose(k, 40 + k % 30) if good else shouted(k), int(good), "", 0) for k in range(400) for good in [rng.random() < 0.8]]
    odd = [(900, None, 1, "", 0), (901, "", 0, "", 0), (901, "", 0, "", 0), (None, shouted(7), None, "", 0), (902, prose(8, 60_000), 7, "", 0)]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(4)
    train = docs.filter(F.coalesce("doc_id", F.lit(1)) % 5 != 0)
    model = quality.train_quality_model(train)
    scores = quality.score_quality(docs, model).collect()
    assert len(scores) == len(docs.collect()) and all(0 <= row.score <= 1 for row in scores)
    labels = {row[0]: row[2] for row in rows}
    held_out = [(row.score >= 0.5) == (labels[row.doc_id] == 1) for row in scores if row.doc_id in labels and row.doc_id % 5 == 0]
    assert np.mean(held_out) > 0.95
    assert next(row.score for row in scores if row.doc_id is None) < 0.5 < next(row.score for row in scores if row.doc_id == 902)
    again = quality.train_quality_model(train.repartition(7))
    assert np.array_equal(again.weights, model.weights) and again.slope == model.slope


def test_without_two_labels_every_score_is_the_share_of_ones(spark):
    docs = spark.createDataFrame([(k, prose(k, 9), 1, "", 0) for k in range(30)], DOCS)
    assert {round(row.score, 2) for row in quality.score_quality(docs, quality.train_quality_model(docs)).collect()} == {0.98}
    assert {row.score for row in quality.score_quality(docs, quality.train_quality_model(docs.limit(0))).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.train_quality_model(docs)).count() == 0


def test_ratios_count_every_text(spark):
    rows = [(k, "once" if k else "once twice twice", k % 2, "", 0) for k in range(40)]
    held, texts = quality.count_ngrams(spark.createDataFrame(rows, DOCS).repartition(6))
    for label in (0, 1):
        own = np.zeros(held.shape[1])
        for row in rows:
            if row[2] == label:
                own[quality.text_ngrams(row[1])] += 1
        assert np.array_equal(held[label], own) and texts[label] == 20
    ratios = quality.log_count_ratios(held, texts)
    assert not ratios[(held == 0).all(axis=0)].any() and ratios[quality.text_ngrams("twice")].min() < 0


def test_dual_descent_reaches_the_least_hinge_loss():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    signs = np.sign(points @ [1.0, -2.0, 0.5] + 0.3 * rng.normal(size=60))
    found = quality.fit_hinge([(np.arange(3), row) for row in points], signs, np.ones(60), passes=500)[:3]

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + np.maximum(0, 1 - signs * (points @ w)).sum()

    assert all(loss(found) <= loss(found + step) + 1e-6 for step in rng.normal(scale=0.05, size=(500, 3)))
