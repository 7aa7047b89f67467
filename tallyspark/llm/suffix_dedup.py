"""Remove long byte strings that an earlier document holds, with suffix buckets refined by their own pointers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import bucket_count, keyed_texts, release_shuffles, ship_package, under_own_ids
from tallyspark.llm.segments import (
    Reading,
    Rules,
    Segments,
    covered,
    distinct_segments,
    flagged_ranges,
    gram_order,
    mixed,
    repeated_ranges,
    spread_out,
    with_ranges,
)
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_GRAM = 8
_BYTES_PER_BUCKET = 2_500_000


def _read_bytes(texts: list[bytes]) -> Reading:
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return Reading(symbols, sizes, lambda first, lengths: symbols[spread_out(first, lengths)].tobytes())


def _eights(symbols: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; a view that copies nothing."""
    if len(symbols) < _GRAM:
        return np.empty(0, np.uint64)
    return np.ndarray(len(symbols) - _GRAM + 1, "<u8", np.ascontiguousarray(symbols), strides=(1,))


def _string_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each range, taken eight at a time."""
    grams, total = _eights(symbols), np.zeros(len(starts), np.uint64)
    for k in range(0, int((stops - starts).max(initial=0)), _GRAM):
        inside = starts + k < stops
        total = np.where(inside, mixed(total + grams[np.minimum(starts + k, stops - _GRAM)]), total)
    return total


def _combine(classes: np.ndarray, docs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks name a segment's first document; in later ones it goes without a further look."""
    first = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(first, classes, docs)
    return first, docs > first[classes]


def _ranks(values: np.ndarray) -> np.ndarray:
    """Bucket numbers of equal values, in order of the values."""
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def suffix_buckets(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the number of the bucket of all positions followed by the same ``depth`` bytes.

    The first buckets hold equal 8-grams. A pass then sorts the positions of a
    bucket by the bucket that each one's suffix reaches after the bytes compared
    so far, which doubles the depth; positions alone in their bucket are done.
    Only positions between ``starts`` and ``stops`` have ``depth`` bytes ahead.
    """
    bucket = np.arange(len(symbols), dtype=np.int64) + len(symbols)
    grams = spread_out(starts, np.maximum(0, stops - starts + depth - _GRAM))
    bucket[grams] = _ranks(_eights(symbols)[grams])
    reached = _GRAM
    while reached < depth:
        step = min(reached, depth - reached)
        left = spread_out(starts, np.maximum(0, stops - starts + depth - reached - step))
        count = np.bincount(bucket[grams], minlength=1)
        crowded = left[count[bucket[left]] > 1]
        order = np.lexsort((bucket[crowded + step], bucket[crowded]))
        one, later = bucket[crowded][order], bucket[crowded + step][order]
        new = np.cumsum(np.r_[True, (one[1:] != one[:-1]) | (later[1:] != later[:-1])]) if len(order) else order
        refined = np.arange(len(symbols), dtype=np.int64) + len(symbols)
        refined[crowded[order]] = new
        alone = np.setdiff1d(left, crowded, assume_unique=True)
        refined[alone] = len(order) + 1 + np.arange(len(alone))
        bucket, grams, reached = refined, left, reached + step
    return bucket


def _worth_sorting(segments: Segments, window: int) -> np.ndarray:
    """Segments that may share a window with another one.

    Every window covers its minimiser and either the bytes after it or those
    before it; both stretches together are one byte longer than a window. A
    segment none of whose stretches occurs in another has windows of its own.
    """
    grams = _eights(segments.symbols)
    firsts, counts = segments.firsts, segments.lengths - window + 1
    reach = window - _GRAM + 1
    # All windows of a segment have one minimiser: the leftmost least hash of its first window.
    least = np.full(len(firsts), np.iinfo(np.uint64).max)
    anchor = np.zeros(len(firsts), np.int64)
    for k in range(reach):
        here = gram_order(grams[firsts + k])
        better = here < least
        least[better], anchor[better] = here[better], k
    after = (window + _GRAM + 1) // 2
    before = window - after + 1
    at = firsts + anchor

    worth = np.zeros(len(firsts), bool)
    for some, shift, size in (
        (np.flatnonzero(anchor + after <= segments.lengths), 0, after),
        (np.flatnonzero(anchor >= before), -before, before + _GRAM),
    ):
        begin = at[some] + shift
        _, number, count = np.unique(_string_hashes(segments.symbols, begin, begin + size), return_inverse=True, return_counts=True)
        worth[some[count[number] > 1]] = True
    return worth | (counts > reach)


def _judge(segments: Segments, window: int) -> pa.Table:
    united, number = distinct_segments(segments, _string_hashes)
    first_doc = np.full(len(united.lengths), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, number, segments.marks)
    counts = united.lengths - window + 1
    flags = np.zeros(counts.sum(), bool)
    some = np.flatnonzero(_worth_sorting(united, window))
    if len(some):
        lengths = united.lengths[some]
        symbols = united.symbols[spread_out(united.firsts[some], lengths)]
        starts = np.cumsum(lengths) - lengths
        bucket = suffix_buckets(symbols, starts, starts + counts[some], window)
        at = spread_out(starts, counts[some])
        ranks, owner = _ranks(bucket[at]), np.repeat(first_doc[some], counts[some])
        earliest = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(earliest, ranks, owner)
        flags[spread_out((np.cumsum(counts) - counts)[some], counts[some])] = earliest[ranks] < owner
    return flagged_ranges(united, united.docs > first_doc[united.classes], flags, window)


def remove_earlier_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start in a document with a smaller id.

    Texts are UTF-8 bytes and matches never cross documents. The first document
    to hold a string keeps it, however often; strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which may cut a character. A null
    text is empty. Every row is a document of its own: rows without an id come
    after all others, and rows with equal ids follow each other by a digest of
    their text.
    """
    ship_package(docs.sparkSession)
    rules = Rules(
        length,
        4_000_000,
        _read_bytes,
        lambda content: np.frombuffer(content, np.uint8),
        lambda symbols: mixed(_eights(symbols)),
        _string_hashes,
        _combine,
        partial(_judge, window=length),
    )
    texts, names = keyed_texts(docs, id_col, text_col)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = stage(repeated_ranges(texts, rules, bucket_count(size, _BYTES_PER_BUCKET)), "suffix_dedup")
    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data, gone = text.as_py(), gone.as_py()
                if not gone:
                    rows.append((len(data), 0, 0, data))
                    continue
                dropped = covered(len(data), gone)
                spans = np.count_nonzero(np.diff(np.r_[0, dropped.astype(np.int8)]) == 1)
                rows.append((len(data), int(dropped.sum()), int(spans), np.frombuffer(data, np.uint8)[~dropped].tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return under_own_ids(with_ranges(texts, ranges).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"), names)


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every stored document loses to earlier ones, with a checksum of what it keeps."""
    found = remove_earlier_strings(read_table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
