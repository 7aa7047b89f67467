"""Merkle manifests against a plain tree. The rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple[list[str], bool]]:
    steps = []
    for level in levels[:-1]:
        steps.append((level[at ^ 1 : (at ^ 1) + 1], at % 2 == 1))
        at //= 2
    return steps


def expected(rows: list[tuple], tampered) -> list[tuple]:
    groups = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[3], r[2], r[4], r[1]))) for lang in groups}
    trees = {lang: tree_levels([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own]) for lang, own in members.items()}
    top = tree_levels([trees[lang][-1][0] for lang in groups])
    out = []
    for k, lang in enumerate(groups):
        for at, r in enumerate(members[lang]):
            steps = path(trees[lang], at) + path(top, k)
            node = leaf(r[0], r[3], r[2], r[4] + 1 if tampered(r[0]) and r[4] is not None else r[4], r[1])
            for siblings, on_left in steps:
                node = h(*siblings, node) if on_left else h(node, *siblings)
            own = trees[lang][0][at]
            out.append((r[0], own, trees[lang][-1][0], top[-1][0], h(*(s for siblings, _ in steps for s in siblings)), node, node == top[-1][0]))
    return out


@pytest.mark.parametrize("bits", [3, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, bits):
    """Groups of one to 70 rows, null and repeated ids, equal rows, odd languages and clashing column names."""
    monkeypatch.setattr(merkle, "_BLOCK_BITS", bits)
    langs = ["en"] * 70 + ["de"] * 16 + ["fr"] * 5 + [None] * 3 + ["", "\U0001f600", "￿", "é"]
    rows = [(k * 7 % 101, None if k % 11 == 0 else f"é{k}" * (k % 5), lang, f"s{k}" if k % 3 else None, None if k % 13 == 0 else k) for k, lang in enumerate(langs)]
    rows += [(5, "a", "en", "s", 1), (5, "a", "en", "s", 1), (5, "b", "en", "s", 1), (None, "a", "en", None, 2), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS).repartition(5)
    got = merkle.audit_documents(docs, F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))).collect()
    want = expected(rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert not all(row.verified for row in got)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "", "")], DOCS)
    (row,) = merkle.audit_documents(docs, F.lit(False)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h("")
    assert merkle.audit_documents(docs.limit(0), F.lit(False)).count() == 0
