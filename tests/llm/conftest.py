"""Helpers for texts made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, bucket int, size string"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture()
def corpus(spark):
    """Documents with copies, near copies, shared passages and odd texts, and columns whose names operators use too."""
    passage, base = prose(1, 60), prose(2, 300)
    texts = [prose(10 + k, 30 + 40 * (k % 7)) for k in range(40)]
    texts += [base, base, base.replace("w1", "W1", 1), f"{base} tail", f"{passage}\n{prose(3, 50)}", f"{prose(4, 50)}\t{passage}"]
    texts += [f"{passage} {passage}", None, "", " \n\t", "é" * 120, "a" * 5000, "a" * 300, prose(5, 20_000)]
    rows = [(k, text, None, None if k % 9 == 0 else f"s{k % 4}", 1, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
