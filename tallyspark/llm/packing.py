"""Pack tokenised documents into training sequences with a bounded set of open windows."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import bucket_count, column_values, ship_package
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

#: How the vocabulary's byte-pair merges see a text: contractions, words, numbers, other signs and spaces.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
#: Runs of white space so long that matching the split rule would run out of stack.
_LONG_GAP = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{500000,}+")
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TOKENS_PER_MERGE = 4_000_000


@lru_cache(maxsize=1)
def load_tokenizer(ranks_path: str) -> Callable[[str], list[int]]:
    """Byte-level BPE tokenizer, from text to ids, from a file of base64 tokens and their ids."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {_END_OF_TEXT: len(ranks)}
    split = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = tiktoken.Encoding("gap", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) >= 500_000 else ():
            end = gap.end() - (gap.end() < len(text))  # the last space belongs to the word after it
            ids += split.encode(text[at : gap.start()], allowed_special="all") + whole.encode(text[gap.start() : end])
            at = end
        return ids + split.encode(text[at:], allowed_special="all")

    return encode


class _Windows:
    """Open windows of one partition, and the pieces laid into them."""

    def __init__(self, capacity: int, most_open: int, slack: int, first_id: int) -> None:
        self.capacity, self.slack, self.next_id = capacity, slack, first_id
        self.free = np.full(most_open, -1, np.int64)  # -1: the slot holds no window
        self.pieces: list[list[tuple]] = [[] for _ in range(most_open)]

    def close(self, slot: int) -> list[tuple]:
        """The pieces of a window with its number; the slot becomes free."""
        done = [(*piece, self.next_id) for piece in self.pieces[slot]]
        self.next_id += 1
        self.free[slot], self.pieces[slot] = -1, []
        return done

    def put(self, doc_id: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Lay one document into windows; yields the windows that this completes."""
        total = len(ids)
        at = 0
        while total - at >= self.capacity:
            yield [(doc_id, at, ids[at : at + self.capacity], total, 0, self.next_id)]
            self.next_id += 1
            at += self.capacity
        while at < total:
            size = total - at
            fits = np.where(self.free >= size, self.free, self.capacity + 1)
            slot = int(fits.argmin())
            if fits[slot] > self.capacity:
                if (empty := np.flatnonzero(self.free < 0)).size:
                    slot = int(empty[0])
                    self.free[slot] = self.capacity
                else:
                    slot = int(self.free.argmin())
                    size = int(self.free[slot])
                    if size <= self.slack:
                        yield self.close(slot)
                        continue
            self.pieces[slot].append((doc_id, at, ids[at : at + size], total, self.capacity - int(self.free[slot])))
            self.free[slot] -= size
            at += size
            if not self.free[slot]:
                yield self.close(slot)


def _as_batch(pieces: list[tuple], **more: pa.Array) -> pa.RecordBatch:
    doc_id, start, ids, total, offset, sequence = zip(*pieces, strict=True) if pieces else [()] * 6
    columns = {
        "doc_id": pa.array(doc_id, pa.int64()),
        "start": pa.array(start, pa.int64()),
        "length": pa.array(map(len, ids), pa.int64(), size=len(ids)),
        "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
        "doc_tokens": pa.array(total, pa.int64()),
        "sequence_id": pa.array(sequence, pa.int64()),
        "offset": pa.array(offset, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns | more)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    most_open: int = 64,
    slack: int = 16,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    Every partition keeps at most ``most_open`` windows. A document, ended by
    ``end_id``, first fills whole sequences; what is left goes to the window
    with the least room that fits it. When none fits, the fullest window is
    emitted: as it is when no more than ``slack`` tokens are free, else topped
    up with the beginning of the piece. Windows still open at the end of the
    partitions are merged by laying their pieces end to end.

    Returns one row per piece: ``doc_id``, ``start`` in the document,
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text packs
    as its end token alone; every row of a repeated id is packed for itself.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(ranks_path)
        windows = _Windows(capacity, most_open, slack, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                done = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = encode(text.as_py() or "")
                    ids.append(end_id)
                    for window in windows.put(doc_id, np.array(ids, np.uint32)):
                        done += window
                yield _as_batch(done, open=pa.array(np.zeros(len(done), bool)))
        rest = [piece for slot in np.flatnonzero(windows.free >= 0) for piece in windows.close(slot)]
        yield _as_batch(rest, open=pa.array(np.ones(len(rest), bool)))

    packed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = stage(packed.mapInArrow(pack, f"{_PIECES}, open boolean"), "packing")
    rest = packed.filter("open")
    groups = bucket_count(rest.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0], _TOKENS_PER_MERGE)

    def merge(table: pa.Table) -> pa.Table:
        group = int(column_values(table, "merge_group")[0])
        ids, filled, number, pieces = table.column("ids").to_pylist(), 0, (1 << 62) + (group << 36), []
        names = ("doc_id", "start", "doc_tokens", "sequence_id", "offset")
        doc_id, start, total, sequence, offset = (table.column(name).to_pylist() for name in names)
        for k in sorted(range(len(ids)), key=lambda k: (sequence[k], offset[k])):
            tokens, at = np.frombuffer(ids[k], "<u4"), 0
            while at < len(tokens):
                take = min(capacity - filled, len(tokens) - at)
                pieces.append((doc_id[k], start[k] + at, tokens[at : at + take], total[k], filled, number))
                at, filled = at + take, filled + take
                if filled == capacity:
                    filled, number = 0, number + 1
        return pa.Table.from_batches([_as_batch(pieces)])

    merged = rest.withColumn("merge_group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
    merged = merged.groupBy("merge_group").applyInArrow(merge, _PIECES)
    return packed.filter("not open").drop("open").union(merged)


def packed_pieces(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of every stored document lies in the packed sequences, with a checksum of its ids."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), ranks_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
