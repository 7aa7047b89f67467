"""Merkle manifest of a dataset: one digest for all rows, proofs for each, and a new version for every changed row.

The tree is persistent: a changed leaf makes a version of its own that shares
every node with the first one except the leaf's ancestors, which are copied.
Nodes are stored in aligned blocks. A block's nodes are the leaves of a small
tree whose top is one node of a block above, so a version copies its path
within one block after the other, wherever the versions of other leaves are
worked on.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import numbered
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_BLOCK_BITS = 10
_STEP = "struct<sibling:string,on_left:boolean>"


class Manifest(NamedTuple):
    """Blocks of the groups' trees and of the tree over their tops, each from the leaves up and written, and the root (null without rows)."""

    group_levels: list[DataFrame]
    levels: list[DataFrame]
    root: str | None


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts put together; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a minus sign for null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _node_levels(nodes: Column, depth: Column) -> Column:
    """The digests of a block level by level: its nodes first, then those of each pair, ``depth`` times."""

    def paired(below: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(firsts, lambda k: digest(F.get(below, 2 * k), F.get(below, 2 * k + 1)))

    steps = F.slice(F.sequence(F.lit(1), F.lit(_BLOCK_BITS)), F.lit(1), depth)
    start = F.array(F.transform(nodes, lambda node: node["digest"])).cast("array<array<string>>")
    return F.aggregate(steps, start, lambda levels, _: F.concat(levels, F.array(paired(F.element_at(levels, -1)))))


def climb(start: Column, path: Column) -> Column:
    """The digests of the ancestors that a node digest has along ``path``, lowest first: the nodes that a version copies."""

    def parent(below: Column, step: Column) -> Column:
        return F.when(step["on_left"], digest(step["sibling"], below)).otherwise(digest(below, step["sibling"]))

    def one_more(copied: Column, step: Column) -> Column:
        return F.concat(copied, F.array(parent(F.element_at(copied, -1), step)))

    whole = F.aggregate(path, F.array(start).cast("array<string>"), one_more)
    return F.slice(whole, F.lit(2), F.size(path))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of a level, written: ``tree``, ``block``, ``size`` of the tree's level, ``nodes`` in order and ``levels``' depth."""
    bits = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    held = F.array_sort(F.collect_list(F.struct("place", "digest", "key")))
    return stage(
        nodes.groupBy("tree", "size", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(held.alias("nodes")).withColumn("depth", F.least(bits, F.lit(_BLOCK_BITS))),
        "merkle",
    )


def _block_tops(blocks: DataFrame) -> DataFrame:
    """The top node of each block as a node of the level above."""
    top = F.get(F.element_at(_node_levels(F.col("nodes"), F.col("depth")), -1), F.lit(0))
    above = F.ceil(F.col("size") / (1 << _BLOCK_BITS)).cast("long")
    return blocks.select("tree", F.col("block").alias("place"), above.alias("size"), top.alias("digest"), F.struct("tree", "block").alias("key"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of blocks over ``nodes`` until every tree has one top, and the tops."""
    levels: list[DataFrame] = []
    while True:
        levels.append(_in_blocks(nodes))
        nodes = _block_tops(levels[-1])
        if not levels[-1].filter(F.col("size") > 1 << _BLOCK_BITS).limit(1).count():
            return levels, stage(nodes, "merkle")


def build_manifest(leaves: DataFrame, group: str, order: Sequence[str], keep: Sequence[str] = ()) -> Manifest:
    """Build the tree over ``leaves``, whose column ``digest`` holds each row's digest.

    Every value of the string column ``group`` has a tree of its own with its
    rows in the order of ``order`` (nulls first, then by digest); the tops of
    these trees, by group (null first, then bytewise), are the leaves of the
    whole tree. Two neighbours make one node, a last one without a partner makes
    one alone. The ``keep`` columns travel with the leaves. No rows make a
    manifest without levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # null comes first and differs from every text
    rows = leaves.select(tree.alias("tree"), F.struct(*order).alias("at"), "digest", F.struct(*keep).alias("key"))
    rows = stage(rows, "merkle")
    if not rows.limit(1).count():
        return Manifest([], [], None)
    group_levels, tops = _grow(numbered(rows, ["tree"], ["at", "digest", "key"]).drop("at"))
    trees = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", "key")
    levels, root = _grow(numbered(trees, ["tree"], ["of"]).drop("of"))
    return Manifest(group_levels, levels, root.first()["digest"])


def _with_steps(nodes: Column, depth: Column, above: Column) -> Column:
    """The nodes of a block, each with its path: the other node of its pair at every level of the block, then the steps ``above``."""

    def step(levels: Column, place: Column, k: Column) -> Column:
        at = F.call_function("shiftright", place, k)
        return F.struct(F.get(F.get(levels, k), at.bitwiseXOR(1)).alias("sibling"), (at % 2 == 1).alias("on_left"))

    def placed(levels: Column) -> Column:
        rungs = F.slice(F.sequence(F.lit(0), F.lit(_BLOCK_BITS - 1)), F.lit(1), depth)
        return F.transform(
            nodes,
            lambda node, place: F.struct(
                node["key"].alias("key"), node["digest"].alias("digest"), F.concat(F.transform(rungs, lambda k: step(levels, place, k)), above).alias("path")
            ),
        )

    # Mapping an array of one element works the levels out once for the whole block.
    return F.flatten(F.transform(F.array(_node_levels(nodes, depth)), placed))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """From the paths of trees' tops (``top``, ``path``, ``subroot``) down to those of their leaves."""
    for blocks in reversed(levels):
        held = blocks.join(tops, F.struct("tree", "block") == F.col("top"))
        nodes = held.select("subroot", F.inline(_with_steps(F.col("nodes"), F.col("depth"), F.col("path"))))
        tops = nodes.withColumnRenamed("key", "top")
    return tops


def leaf_paths(manifest: Manifest) -> DataFrame:
    """The kept columns of every leaf, its ``digest``, its group's top node as ``subroot``, and its ``path`` to the root.

    The path lists, from the leaf up, the ``sibling`` at each level (null for a
    node alone) and whether it is ``on_left``.
    """
    whole = manifest.levels[-1].select(
        F.struct("tree", "block").alias("top"), F.array().cast(f"array<{_STEP}>").alias("path"), F.lit(None).cast("string").alias("subroot")
    )
    groups = _descend(manifest.levels, whole).drop("subroot").withColumnRenamed("digest", "subroot")
    return _descend(manifest.group_levels, groups).select("top.*", "digest", "subroot", "path")


def versions(manifest: Manifest, changed: str) -> DataFrame:
    """One version of the tree per leaf, in which its digest is that of the kept column ``changed``.

    Adds to ``leaf_paths`` the ``copied`` ancestors, lowest first, and the
    version's ``root``; all other nodes are those of the manifest. A leaf whose
    digest stays gets copies equal to the nodes they stand for, so comparing its
    root with the manifest's checks the stored tree.
    """
    copied = leaf_paths(manifest).withColumn("copied", climb(F.col(changed), F.col("path")))
    return copied.withColumn("root", F.coalesce(F.get("copied", F.size("copied") - 1), F.col(changed)))


def audit_documents(docs: DataFrame, tampered: Column) -> DataFrame:
    """Build a manifest of ``docs`` by language and check every row against it, where ``tampered`` rows have one character more in ``n_chars``.

    Rows are told apart by nothing but their values: null and repeated ids are
    leaves like any other, and columns beside the five of a document are not
    covered. A row without ``n_chars`` can't be tampered with.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    values = [F.col(name) for name in columns]
    count = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id",
        "lang",
        row_digest(values).alias("digest"),
        row_digest([count if name == "n_chars" else F.col(name) for name in columns]).alias("presented"),
    )
    manifest = build_manifest(leaves, "lang", ["doc_id"], keep=["doc_id", "presented"])
    if manifest.root is None:
        return leaves.select("doc_id", *(F.lit("").alias(name) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified"))
    return versions(manifest, "presented").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        digest(F.col("path.sibling")).alias("proof_sha256"),
        F.col("root").alias("folded_root"),
        (F.col("root") == manifest.root).alias("verified"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest and audit of the stored documents; every seventh, by checksum of the id, is tampered with."""
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return audit_documents(read_table(spark, data_dir, "documents"), F.coalesce(picked, F.lit(False)))
