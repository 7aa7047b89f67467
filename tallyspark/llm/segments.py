"""Find texts' repeated windows by sending runs of windows that share a minimiser to one place.

A window is a fixed number of consecutive symbols (words or bytes) of one
document. Its minimiser is the run of a few symbols in it with the smallest
hash. Neighbouring windows mostly share one, so they travel together as one
segment, and equal windows always meet in the same bucket. Where a minimiser is
so common that its bucket would be too large, windows are dealt by more of what
they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stage

MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BYTES_AT_ONCE = 6_000_000
_PLACE = np.uint64((1 << 31) - 1)
_COLUMNS = ("content", "lengths", "marks", "classes", "docs", "starts")
_SENT = "bucket long, " + ", ".join(f"{name} binary" for name in _COLUMNS)
_RANGES = "id long, start long, stop long"
_CROWDED = 3  # times the mean size of a bucket


class Segments(NamedTuple):
    """Distinct segments, and where they occur."""

    symbols: np.ndarray  # of all segments, one after the other
    lengths: np.ndarray
    marks: np.ndarray  # what the operator needs to know about a segment's occurrences so far
    classes: np.ndarray  # by occurrence: number of its segment
    docs: np.ndarray
    starts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = values * MIX
    return (values ^ (values >> np.uint64(31))) * MIX


def gram_order(values: np.ndarray) -> np.ndarray:
    """What decides between the grams of a window, from eight bytes or their hash; the leftmost of equal ones counts."""
    return mixed(values) & ~_PLACE


def spread_out(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every range, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)]) for base in (_BASE, inverse))


def range_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of the symbols in each range, from one prefix sum."""
    up, down = _powers(1 << int(len(symbols)).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(symbols * up[: len(symbols)])]
    return mixed((sums[stops] - sums[starts]) * down[starts])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def shared_minimisers(grams: np.ndarray, size: int, stops: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first window, number of windows, and the minimiser's position.

    ``grams`` hashes the symbols from each position on, ``size`` is the number
    of symbols, and ``stops`` gives the end of the document at each position.
    Of equal hashes the leftmost counts, so the choice depends on the window's
    symbols alone.
    """
    count = size - window + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3
    keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_least(keyed, len(grams) - count + 1) & _PLACE).astype(np.int64)
    inside = np.flatnonzero(np.arange(window, size + 1) <= stops[:count])
    if not len(inside):
        return (inside,) * 3
    place = place[inside]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)])
    return inside[new], np.diff(np.r_[new, len(inside)]), place[new]


def merged_ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    """Ranges of each document with overlapping and touching ones joined."""
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    if len(docs):
        group = np.cumsum(np.r_[0, docs[1:] != docs[:-1]])
        width = int(stops.max()) + 1
        reach = np.maximum.accumulate(group * width + stops) - group * width
        new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > reach[:-1])])
        docs, starts, stops = docs[new], starts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]
    return pa.table({"id": docs.astype(np.int64), "start": starts.astype(np.int64), "stop": stops.astype(np.int64)})


def _packed(values: np.ndarray) -> bytes:
    if values.dtype == np.int64 and len(values) and 0 <= values.min() and values.max() < 1 << 31:
        values = values.astype(np.int32)
    return values.dtype.char.encode() + zstandard.compress(values.tobytes(), 1)


def _unpacked(value: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value[1:]), value[:1].decode()).astype(np.int64)


class Reading(NamedTuple):
    """Texts as symbols: their hashes or values, the number of each text's, and the bytes of given ranges of them."""

    symbols: np.ndarray
    sizes: np.ndarray
    content: Callable[[np.ndarray, np.ndarray], bytes]


class Rules(NamedTuple):
    """How an operator reads symbols and judges segments.

    ``read`` turns texts into symbols and ``restore`` the bytes of a range back
    into them; ``grams`` hashes the symbols from each position on, and
    ``hashes`` those of whole ranges. ``combine`` gets, for the segments of one
    part of the input, each occurrence's class and document and the number of
    classes, and returns a mark for each class and which occurrences are decided
    already: all their windows go. ``judge`` gets the segments of a bucket and
    returns the ranges to remove.
    """

    window: int
    part: int
    read: Callable[[list[bytes]], Reading]
    restore: Callable[[bytes], np.ndarray]
    grams: Callable[[np.ndarray], np.ndarray]
    hashes: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    judge: Callable[[Segments], pa.Table]


class Part(NamedTuple):
    """One part of the input, which begins at symbol ``at``, with each position's end of document, document and place in it."""

    reading: Reading
    at: int
    stops: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        return self.reading.symbols[self.at : self.at + len(self.ids)]


def _parts(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[Part]:
    for batch in batches:
        bytes_before = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // _BYTES_AT_ONCE
        edges = np.flatnonzero(np.r_[True, bytes_before[1:] != bytes_before[:-1], True]) if len(batch) else [0]
        for low_row, high_row in zip(edges[:-1], edges[1:], strict=True):
            rows = batch.slice(low_row, high_row - low_row)
            reading = rules.read(rows.column("text").to_pylist())
            names, ends = rows.column("id").to_numpy(), np.cumsum(reading.sizes)
            for at in range(0, len(reading.symbols), rules.part):
                stop = min(at + rules.part + rules.window - 1, len(reading.symbols))
                low, high = np.searchsorted(ends, [at, stop - 1], side="right")
                inside = np.diff(np.r_[at, np.minimum(ends[low : high + 1], stop)])
                doc = np.repeat(np.arange(low, high + 1), inside)
                yield Part(reading, at, ends[doc] - at, names[doc], np.arange(at, stop) - (ends - reading.sizes)[doc])


def _dealt(part: Part, rules: Rules, buckets: int, crowded: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """First symbol, length and bucket of every segment, the first of each kind of equal segments, and every segment's kind.

    A bucket is chosen by the minimiser. The windows of a bucket that is
    ``crowded`` are dealt again by the stretch that all windows share in which
    the minimiser stands at a similar place: about three quarters of a window
    the first time, whole windows the second time.
    """
    symbols = part.symbols
    grams = rules.grams(symbols)
    first, windows, anchor = shared_minimisers(grams, len(symbols), part.stops, rules.window)

    def place(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)

    bucket = place(mixed(grams[anchor]))
    for hot, step in zip(crowded, (rules.window // 4, 1), strict=False):
        again = hot[bucket]
        counts = windows[again]
        at, least = spread_out(first[again], counts), np.repeat(anchor[again], counts)
        shift, owner = (least - at) // step, np.repeat(np.arange(len(counts)), counts)
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1])]) if len(at) else at
        begin = least[new] - shift[new] * step
        shared = place(mixed(rules.hashes(symbols, begin, begin + rules.window - step + 1)))
        first, windows = np.r_[first[~again], at[new]], np.r_[windows[~again], np.diff(np.r_[new, len(at)])]
        anchor, bucket = np.r_[anchor[~again], least[new]], np.r_[bucket[~again], shared]
    lengths = windows + rules.window - 1
    hashes = rules.hashes(symbols, first, first + lengths) + lengths.astype(np.uint64)
    return first, lengths, bucket, *np.unique(hashes, return_index=True, return_inverse=True)[1:]


def crowded_buckets(docs: DataFrame, rules: Rules, buckets: int) -> list[np.ndarray]:
    """Which buckets get far more symbols than the mean one: first by minimisers, then after those are dealt again.

    Each answer is one byte a bucket, and a bucket stands for megabytes of text.
    """
    crowded: list[np.ndarray] = []

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, rules):
            _, lengths, bucket, one, _ = _dealt(part, rules, buckets, crowded)
            names, at = np.unique(bucket[one], return_inverse=True)
            sizes = np.bincount(at, weights=lengths[one], minlength=len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sizes)], ["bucket", "size"])

    while buckets > _CROWDED and len(crowded) < 2:
        sizes = stage(docs.select("id", "text").mapInArrow(measure, "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size")), "segments")
        most = _CROWDED * (sizes.agg(F.sum("size")).first()[0] or 0) / buckets
        over = [row.bucket for row in sizes.filter(F.col("size") > most).select("bucket").collect()]
        if not over:
            break
        crowded.append(np.isin(np.arange(buckets), over))
    return crowded


def _send(part: Part, rules: Rules, buckets: int, crowded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets, from one part of the input."""
    first, lengths, bucket, one, classes = _dealt(part, rules, buckets, crowded)
    if not len(first):
        return
    docs, starts = part.ids[first], part.offsets[first]
    marks, settled = rules.combine(classes, docs, len(one))
    order = np.argsort(bucket[one], kind="stable")
    number = np.empty(len(one), np.int64)
    number[order] = np.arange(len(one))
    one, marks = one[order], marks[order]
    where = bucket[one]
    still_open = np.flatnonzero(~settled)
    still_open = still_open[np.argsort(number[classes[still_open]], kind="stable")]
    owner = number[classes[still_open]]
    edges = np.flatnonzero(np.r_[True, where[1:] != where[:-1], True])
    owned = np.searchsorted(owner, edges)
    rows = []
    for k in range(len(edges) - 1):
        own = one[edges[k] : edges[k + 1]]
        occurs = slice(owned[k], owned[k + 1])
        content = zstandard.compress(part.reading.content(part.at + first[own], lengths[own]), 3)
        places = still_open[occurs]
        values = lengths[own], marks[edges[k] : edges[k + 1]], owner[occurs] - edges[k], docs[places], starts[places]
        rows.append((int(where[edges[k]]), content, *map(_packed, values)))
    if settled.any():
        done = merged_ranges(docs[settled], starts[settled], (starts + lengths)[settled])
        doc, start, stop = (done.column(name).to_numpy() for name in ("id", "start", "stop"))
        none = np.empty(0, np.int64)
        rows.append((int(bucket[0]), b"", *map(_packed, (none, stop, none, doc, start))))
    yield pa.RecordBatch.from_pylist([dict(zip(("bucket", *_COLUMNS), row, strict=True)) for row in rows])


def sent_segments(docs: DataFrame, rules: Rules, buckets: int) -> DataFrame:
    """The texts' segments, packed in one row for each part of the input and bucket.

    Equal segments of one part of the input are combined before they are sent,
    so a passage that many documents share arrives once from each part.
    """
    crowded = crowded_buckets(docs, rules, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, rules):
            yield from _send(part, rules, buckets, crowded)

    return docs.select("id", "text").mapInArrow(send, _SENT)


def repeated_ranges(docs: DataFrame, rules: Rules, buckets: int) -> DataFrame:
    """Ranges to remove, ``id``, ``start`` and ``stop`` in symbols, for documents with ``id`` and ``text`` (binary, not null)."""

    def judge(table: pa.Table) -> pa.Table:
        found, settled = [], []
        for content, *values in zip(*(table.column(name) for name in _COLUMNS), strict=True):
            lengths, marks, classes, ids, starts = (_unpacked(value.as_py()) for value in values)
            if len(lengths):
                found.append((rules.restore(zstandard.decompress(content.as_py())), lengths, marks, classes, ids, starts))
            else:
                settled.append((ids, starts, marks))
        parts = [merged_ranges(*map(np.concatenate, zip(*settled, strict=True)))] if settled else []
        if found:
            shift = np.cumsum([0, *(len(part[1]) for part in found[:-1])])
            found = [(*part[:3], part[3] + more, *part[4:]) for part, more in zip(found, shift, strict=True)]
            segments = Segments(*map(np.concatenate, zip(*found, strict=True)))
            del found
            parts.append(rules.judge(segments))
        return pa.concat_tables(parts)

    return sent_segments(docs, rules, buckets).groupBy("bucket").applyInArrow(judge, _RANGES)


def distinct_segments(segments: Segments, hashes_of: Callable) -> tuple[Segments, np.ndarray]:
    """Segments from several parts with equal ones united, and each old segment's new number. Marks are left to the caller."""
    firsts = segments.firsts
    hashes = hashes_of(segments.symbols, firsts, firsts + segments.lengths) + segments.lengths.astype(np.uint64)
    _, one, number = np.unique(hashes, return_index=True, return_inverse=True)
    symbols = segments.symbols[spread_out(firsts[one], segments.lengths[one])]
    united = Segments(symbols, segments.lengths[one], segments.marks[one], number[segments.classes], segments.docs, segments.starts)
    return united, number


def flagged_ranges(segments: Segments, whole: np.ndarray, flags: np.ndarray, window: int) -> pa.Table:
    """Ranges of the occurrences that go as a ``whole``, and of the flagged windows of the others.

    ``flags`` has one value for each window of each segment, in order.
    """
    windows = segments.lengths - window + 1
    first = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(windows)), windows)
    at = np.flatnonzero(flags)
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])] if len(at) else np.empty(0, bool)
    begin, end = at[new], at[np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]] if len(at) else at
    owners = owner[begin]
    some = np.flatnonzero(~whole)
    low, high = np.searchsorted(owners, segments.classes[some]), np.searchsorted(owners, segments.classes[some], side="right")
    run, occurrence = spread_out(low, high - low), np.repeat(some, high - low)
    shift = segments.starts[occurrence] - first[owners[run]]
    return merged_ranges(
        np.r_[segments.docs[whole], segments.docs[occurrence]],
        np.r_[segments.starts[whole], begin[run] + shift],
        np.r_[segments.starts[whole] + segments.lengths[segments.classes[whole]], end[run] + window + shift],
    )


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Documents with the ranges to remove, as an array of ``start`` and ``stop`` by start; null if there are none."""
    grouped = ranges.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    return docs.join(grouped, "id", "left")


def covered(size: int, ranges: list[dict] | None) -> np.ndarray:
    """Which of ``size`` positions the ranges cover."""
    depth = np.zeros(size + 1, np.int32)
    if ranges:
        np.add.at(depth, np.minimum([r["start"] for r in ranges], size), 1)
        np.add.at(depth, np.minimum([r["stop"] for r in ranges], size), -1)
    return np.cumsum(depth[:-1]) > 0
