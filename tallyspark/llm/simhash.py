"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import bucket_count, column_values, connected_components, linked_roots, runs, ship_package
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEED = 42
_CHUNK = 1 << 16
_ROWS_PER_BUCKET = 400_000


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text: each bit is the majority over its shingles' hashes.

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    take = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - take].tolist(), ends[take:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _CHUNK):
        part = spans[at : at + _CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def ball_masks(max_bits: int, parts: int) -> np.ndarray:
    """Bit flips that reach everything within half the radius, for one part of a fingerprint.

    Two fingerprints that differ in at most ``max_bits`` bits differ in at most
    ``max_bits // parts`` bits in one of their parts; both then reach the value
    halfway between them by flipping half as many.
    """
    width, half = 64 // parts, (max_bits // parts + 1) // 2
    flips = [sum(1 << bit for bit in chosen) for size in range(half + 1) for chosen in combinations(range(width), size)]
    return np.array(flips, np.uint64)


def fingerprint_links(prints: DataFrame, max_bits: int, parts: int = 2) -> DataFrame:
    """Links between distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Every fingerprint is sent under each variant within half the radius, and
    those that meet under a variant are compared. Each group that meets comes
    back as links to its first member, not as all pairs, with the same
    components. ``parts`` splits the fingerprint: with 2, a variant covers one
    half and there are 66 for four bits; with 1 there are 2,081, which suits
    tables of billions where 32-bit halves meet by chance.
    """
    masks, width = ball_masks(max_bits, parts), np.uint64(64 // parts)
    low = np.uint64((1 << (64 // parts)) - 1) if parts > 1 else np.uint64(2**64 - 1)
    buckets = bucket_count(prints.count() * len(masks) * parts, _ROWS_PER_BUCKET)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = column_values(batch, "fingerprint").view(np.uint64)
            for at in range(0, len(values), 2000):
                some = values[at : at + 2000]
                for part in range(parts):
                    word = (some >> (np.uint64(part) * width)) & low
                    keys = (word[:, None] ^ masks).ravel()
                    keys = keys | np.uint64(part) << width if parts > 1 else keys
                    bucket = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (bucket, keys, np.repeat(some, len(masks)))],
                        ["bucket", "key", "fingerprint"],
                    )

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (np.bitwise_count(a[:, None] ^ b) <= max_bits).any(axis=0)

    def compare(table: pa.Table) -> pa.Table:
        keys, values = column_values(table, "key"), column_values(table, "fingerprint").view(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        sizes = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
        pairs = np.repeat(sizes == 2, sizes)
        a, b = values[pairs][::2], values[pairs][1::2]
        close = np.bitwise_count(a ^ b) <= max_bits
        found = [np.stack([a[close], b[close]])]
        keys, values = keys[~pairs], values[~pairs]
        for start, end in runs(keys) if len(keys) else ():
            group = values[start:end]
            found.append(np.stack([group, group[linked_roots(group, near)]]))
        links = np.unique(np.concatenate(found, axis=1), axis=1)
        links = links[:, links[0] != links[1]]
        return pa.table({"a": links[0].view(np.int64), "b": links[1].view(np.int64)})

    sent = prints.select("fingerprint").mapInArrow(variants, "bucket long, key long, fingerprint long")
    return sent.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id of its group. Equal fingerprints always
    belong together, so copies are collapsed before the search. Texts without
    words share the fingerprint 0; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    prints = stage(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    parts = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
