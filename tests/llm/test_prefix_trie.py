"""Tries of conversations against one built turn by turn. The dialogues are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def expected(rows: list[tuple], base, head) -> set[tuple]:
    talks: dict[int, list] = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [(role, text) for _, role, text in sorted(own)] for c, own in talks.items()}
    built = {c: [*turns.get(base(c), [])[: head(c)], *own[head(c) :]] for c, own in turns.items()}
    members: dict[tuple, list[int]] = {}
    for c in sorted(built):
        for depth in range(len(built[c]) + 1):
            members.setdefault(tuple(built[c][:depth]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in own if len(built[c]) == len(node))
        out.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(o) == len(node) + 1 for o in below),
            sum(not any(len(x) == len(o) + 1 and x[:-1] == o for x in below) for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block", [4096, 4])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, block):
    """Shared beginnings, equal conversations, short and absent bases, repeated rows, null turns and a long conversation."""
    monkeypatch.setattr(prefix_trie, "_TURNS_PER_BLOCK", block)
    rng, rows = random.Random(3), []
    for c in [*range(0, 9), *range(20, 31), *range(45, 49)]:
        rows += [(c, turn, "user" if turn % 2 else None, rng.choice(["a", "bé", None, "a long text"])) for turn in range(rng.randrange(1, 6))]
    rows += [(c, turn, "user", f"same {turn}") for c in range(60, 70) for turn in range(11)]
    rows += [(5, None, "user", "first"), (5, 1, "user", "x"), (5, 1, "user", "x"), (None, 1, "user", "nobody's"), (80, 0, None, None)]
    rows += [(81, turn, "user", "y" * (turn % 3)) for turn in range(25)]
    turns = spark.createDataFrame([(*row, 1, "") for row in rows], TURNS).repartition(4)
    got = prefix_trie.build_trie(turns, base=F.col("conv_id") - F.col("conv_id") % 10, head=F.col("conv_id") % 4).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == expected(rows, lambda c: c - c % 10, lambda c: c % 4)


def test_no_turns_make_no_trie(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.build_trie(empty, base=F.col("conv_id"), head=F.lit(2)).count() == 0
