"""Prefix trie of conversations: which beginnings they share, and how much text that would save to store or compute once.

A sequence of turns is known by its fingerprint, an element of a monoid: its
length with the sum of its turns' hashes, each times a power that tells its
position. Two fingerprints compose into that of both sequences together, so a
conversation that starts with another one's turns gets the fingerprints of all
its prefixes without its text being put together anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import numbered
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_PRIME = (1 << 31) - 1
_BASES = (16_807, 48_271, 69_621, 39_373)  # primitive roots of the prime; a fingerprint has one sum for each
_TURNS_PER_BLOCK = 4096
_ROOT = "0"


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the power of a non-negative ``exponent``, modulo the prime, by repeated squaring."""

    def one_bit(power: Column, k: Column) -> Column:
        factor = F.when(F.call_function("shiftright", exponent, k) % 2 == 1, F.lit(base)).otherwise(F.lit(1)).cast("long")
        return power * power % _PRIME * factor % _PRIME

    return F.aggregate(F.sequence(F.length(F.bin(exponent)) - 1, F.lit(0), F.lit(-1)), F.lit(1).cast("long"), one_bit)


def _lanes(value) -> Column:
    """An array with one entry for each base; ``value`` gets the number of the entry."""
    return F.array(*(value(k) for k in range(len(_BASES))))


def _node(depth: Column, sums: Column) -> Column:
    return F.when(depth == 0, _ROOT).otherwise(F.concat_ws("-", depth.cast("string"), sums.cast("array<string>")))


def prefix_sums(turns: DataFrame) -> DataFrame:
    """Every turn with the fingerprint of its conversation up to it, written.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``place`` (from 1), ``size`` (turns of the conversation),
    ``reference`` (SHA-256 of role and text), ``chars``, and ``term`` and
    ``sums``, what the turn adds and the fingerprint's sums. A long
    conversation is summed in blocks, whose fingerprints are then composed.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    reference = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), reference.alias("reference"), F.length(text).alias("chars"))
    placed = numbered(stage(rows, "trie"), ["conv_id"], ["turn", "role", "reference"]).withColumn("place", F.col("place") + 1)

    def term(k: int) -> Column:
        return F.conv(F.substring("reference", 8 * k + 1, 8), 16, 10).cast("long") % _PRIME * _power(_BASES[k], F.col("place")) % _PRIME

    names = [f"sum {k}" for k in range(len(_BASES))]
    terms = placed.withColumns({"term": _lanes(term), "block": F.floor(F.col("place") / _TURNS_PER_BLOCK)})
    along = Window.partitionBy("conv_id", "block").orderBy("place")
    summed = terms.withColumns({name: F.sum(F.col("term")[k]).over(along) for k, name in enumerate(names)})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long_ones = terms.filter(F.col("size") >= _TURNS_PER_BLOCK).groupBy("conv_id", "block")
    blocks = long_ones.agg(*(F.sum(F.col("term")[k]).alias(name) for k, name in enumerate(names)))
    before = blocks.select("conv_id", "block", _lanes(lambda k: F.coalesce(F.sum(names[k]).over(earlier), F.lit(0))).alias("before"))
    sums = _lanes(lambda k: (F.col(names[k]) + F.coalesce(F.col("before")[k], F.lit(0))) % _PRIME)
    found = summed.join(before, ["conv_id", "block"], "left").withColumn("sums", sums)
    return stage(found.select("conv_id", "place", "size", "reference", "chars", "term", "sums"), "trie")


def spliced_prefixes(sums: DataFrame, base: Column, head: Column) -> tuple[DataFrame, DataFrame]:
    """Prefixes of conversations that start with the first ``head`` turns of conversation ``base``, and the conversations.

    ``base`` and ``head`` are computed from ``conv_id``. The conversation's own
    turns follow after its first ``head`` ones; a base that is absent or shorter
    gives what it has. Returns one row per conversation and depth from 1 on
    (``conv_id``, ``depth``, ``node``, ``parent``, ``reference``, ``chars``), and
    one per conversation (``conv_id``, ``length``, ``last`` node). Both are written.
    """
    nothing = _lanes(lambda _: F.lit(0).cast("long"))
    talks = stage(sums.filter("place = 1").select("conv_id", "size", base.alias("base"), head.cast("long").alias("head")), "trie")
    longest = talks.agg(F.max("head")).first()[0] or 0
    starts = sums.filter(F.col("place") <= longest).withColumnsRenamed({"conv_id": "from", "size": "from_size"})
    heads = talks.join(starts, (F.col("base") == F.col("from")) & (F.col("place") <= F.col("head")))
    taken = heads.filter(F.col("place") == F.least("head", "from_size")).select("conv_id", F.col("place").alias("taken"), F.col("sums").alias("head_sums"))
    cut = sums.select("conv_id", "place", F.col("sums").alias("cut_sums"))
    seams = talks.join(taken, "conv_id", "left").join(cut.filter(F.col("place") <= longest).withColumnRenamed("place", "head"), ["conv_id", "head"], "left")
    # Own turns move from their place to another one, which multiplies their sum by a power; a negative one by Fermat's little theorem.
    moved = F.col("taken") - F.col("head")
    seams = seams.withColumns({"taken": F.coalesce("taken", F.lit(0)), "head_sums": F.coalesce("head_sums", nothing), "cut_sums": F.coalesce("cut_sums", nothing)})
    seams = stage(seams.withColumn("factor", _lanes(lambda k: _power(_BASES[k], F.lit(_PRIME - 1) + moved))), "trie")
    # One row per block of turns, so that a very long conversation isn't joined in one task.
    spread = seams.drop("size").join(talks.select("conv_id", "size"), "conv_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(F.col("size") / _TURNS_PER_BLOCK))))
    own = sums.drop("size").withColumn("block", F.floor(F.col("place") / _TURNS_PER_BLOCK)).join(spread, ["conv_id", "block"]).filter(F.col("place") > F.col("head"))

    def composed(sum_of) -> Column:
        return _lanes(lambda k: (F.col("head_sums")[k] + F.col("factor")[k] * F.pmod(sum_of(k) - F.col("cut_sums")[k], F.lit(_PRIME))) % _PRIME)

    def prefix(rows: DataFrame, depth: Column, upto: Column, without: Column) -> DataFrame:
        return rows.select("conv_id", depth.alias("depth"), _node(depth, upto).alias("node"), _node(depth - 1, without).alias("parent"), "reference", "chars")

    first = prefix(heads, F.col("place"), F.col("sums"), _lanes(lambda k: F.pmod(F.col("sums")[k] - F.col("term")[k], F.lit(_PRIME))))
    rest = prefix(own, F.col("taken") + F.col("place") - F.col("head"), composed(lambda k: F.col("sums")[k]), composed(lambda k: F.col("sums")[k] - F.col("term")[k]))
    prefixes = stage(first.union(rest), "trie")
    length = F.col("taken") + F.greatest(F.col("size") - F.col("head"), F.lit(0))
    ends = seams.select("conv_id", length.alias("length")).join(prefixes.select("conv_id", F.col("depth").alias("length"), F.col("node").alias("last")), ["conv_id", "length"], "left")
    return prefixes, stage(ends.withColumn("last", F.coalesce("last", F.lit(_ROOT))), "trie")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of each ``last`` node's conversations, as ``node`` and ``ends_sha256``.

    However many conversations end at a node, their ids are joined in chunks by
    many tasks, and one task reads the chunks through in order.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = zip(batch.column("last").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            chunks = [(node, [conv_id for _, conv_id in own]) for node, own in groupby(ids, itemgetter(0))]
            columns = [node for node, _ in chunks], [own[0] for _, own in chunks], [",".join(map(str, own)) for _, own in chunks]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name != node:
                    done.append((node, digest.hexdigest()))
                    node, digest = name, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _digest_rows([row for row in done if row[0] is not None])
        yield _digest_rows([(node, digest.hexdigest())] if node is not None else [])

    def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in range(2)], ["node", "ends_sha256"])

    dealt = ends.select("last", F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id")
    chunks = dealt.mapInArrow(joined, "node string, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    return chunks.mapInArrow(hashed, "node string, ends_sha256 string")


def subtree_sums(shared: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every ``shared`` node (``node``, ``depth``, ``conv_id`` of a member).

    Each round adds to every node the sums of its descendants twice as far down
    as the round before, so the rounds grow with the logarithm of the depth.
    """
    deepest = shared.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    ways = prefixes.join(deepest, "conv_id").filter(F.col("depth") < F.col("deepest")).select("conv_id", "depth", "node")
    ways = stage(ways.union(deepest.select("conv_id", F.lit(0).cast("long"), F.lit(_ROOT))), "trie").withColumnRenamed("node", "above")
    sums, reach, depth = shared.select("node", "depth", "conv_id", "leaves", "saved"), 1, shared.agg(F.max("depth")).first()[0] or 0
    while reach <= depth:
        up = sums.withColumn("depth", F.col("depth") - reach).join(ways, ["conv_id", "depth"])
        moved = up.select(F.col("above").alias("node"), "depth", F.lit(None).cast("long").alias("conv_id"), "leaves", "saved")
        both = sums.union(moved).groupBy("node", "depth")
        sums = stage(both.agg(F.max("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie")
        reach *= 2
    return sums.select("node", "leaves", "saved")


def build_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Trie of conversations that each start with the first ``head`` turns of conversation ``base`` (see ``spliced_prefixes``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, and turns without a conversation are left out. Turns
    with equal numbers are ordered by role, then by digest, and repeated rows
    are turns of their own. Returns one row per node: ``conv_id`` (the smallest
    of its conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters in its subtree
    that repeat an earlier conversation's) and ``ends_sha256``. No turns make no
    trie. Nodes are told apart by fingerprints, then checked by the references
    of their last turns and their parents: two sequences with one fingerprint
    raise an error.
    """
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    prefixes, ends = spliced_prefixes(prefix_sums(turns), base, head)
    inner = prefixes.groupBy("node", "depth", "parent", "reference", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    top = root.select(F.lit(_ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string"), F.lit(""), F.lit(0), "conv_id", "n_convs")
    nodes = stage(inner.union(top), "trie")
    if nodes.groupBy("node").count().filter("count > 1").limit(1).count():
        raise ValueError("two different sequences of turns have one fingerprint")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"])
    nodes = stage(nodes, "trie")
    # A node of one conversation has one leaf below it and saves nothing, so only shared nodes are summed up.
    leaves = F.col("lone") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    shared = nodes.filter("n_convs > 1").select("node", "depth", "conv_id", leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(subtree_sums(shared, prefixes), "node", "left").join(member_digests(ends), "node", "left").join(above, "parent", "left")
    return found.withColumns(
        {
            "n_leaves": F.coalesce("leaves", F.lit(1).cast("long")),
            "saved_tokens": F.coalesce("saved", F.lit(0).cast("long")),
            "ends_sha256": F.coalesce("ends_sha256", F.lit(sha256().hexdigest())),
        }
    ).select(columns)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of the stored conversations, each rebuilt on up to five turns of the first of its hundred."""
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    conv_id = F.col("conv_id")
    return build_trie(turns, base=conv_id - conv_id % 100, head=F.crc32(conv_id.cast("string").cast("binary")) % 6)
