"""Remove word windows that occur more than once, by super-k-mer partitioning and sorting."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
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
    mixed,
    range_hashes,
    repeated_ranges,
    spread_out,
    with_ranges,
)
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_GRAM = 3
_BYTES_PER_BUCKET = 4_000_000


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _read_words(texts: list[bytes]) -> Reading:
    """All words of the texts as 64-bit hashes; a range of them travels as its words joined by spaces."""
    split = [text.split() for text in texts]
    words = [word for text in split for word in text]
    joined = b" ".join(words)
    edges = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)

    def content(first: np.ndarray, lengths: np.ndarray) -> bytes:
        stops = edges[first + lengths - 1] - 1
        starts = np.where(first > 0, edges[first - 1], 0)
        return b" ".join([joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)])

    return Reading(_hashed(words), np.fromiter(map(len, split), np.int64, len(split)), content)


def _word_grams(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-2] + mixed(words[1:-1] + mixed(words[2:]))) if len(words) >= _GRAM else words[:0]


def _combine(classes: np.ndarray, docs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks count a segment's occurrences; those of a repeated segment need no further look."""
    copies = np.bincount(classes, minlength=count)
    return np.minimum(copies, 2), copies[classes] > 1


def repeated_windows(segments: Segments, window: int) -> np.ndarray:
    """Which windows of distinct segments occur more than once among them: hashes are sorted, then equal ones compared."""
    counts = segments.lengths - window + 1
    at = spread_out(segments.firsts, counts)
    hashes = range_hashes(segments.symbols, at, at + window)
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    equal = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    one, other = at[order[equal]], at[order[equal + 1]]
    same = np.ones(len(equal), bool)
    for k in range(window):
        same &= segments.symbols[one + k] == segments.symbols[other + k]
    flags = np.zeros(len(at), bool)
    flags[order[equal[same]]] = flags[order[equal[same] + 1]] = True
    return flags


def word_rules(window: int) -> Rules:
    """How texts are read as words, and judged by windows of them."""
    return Rules(
        window, 1_000_000, _read_words, lambda content: _hashed(content.split()), _word_grams, range_hashes, _combine, partial(_judge, window=window)
    )


def remove_repeated_windows(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start anywhere else.

    Words are what stands between ASCII white space. Consecutive windows that
    share a minimiser travel to its bucket as one packed string of words, where
    sorting counts the windows. All occurrences go, also two in one document;
    windows are judged on the input. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by single spaces
    (UTF-8 bytes). A null or empty text has no words, and a text shorter than a
    window loses none. Every row is a document of its own, also without an id or
    with that of another.
    """
    ship_package(docs.sparkSession)
    rules = word_rules(window)
    texts, names = keyed_texts(docs, id_col, text_col)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = stage(repeated_ranges(texts, rules, bucket_count(size, _BYTES_PER_BUCKET)), "window_dedup")
    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column("text"), batch.column("ranges"), strict=True):
                words, gone = text.as_py().split(), gone.as_py()
                dropped = covered(len(words), gone) if gone else np.zeros(len(words), bool)
                kept = [word for word, drop in zip(words, dropped.tolist(), strict=True) if not drop] if gone else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            total, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return under_own_ids(with_ranges(texts, ranges).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary"), names)


def _judge(segments: Segments, window: int) -> pa.Table:
    united, number = distinct_segments(segments, range_hashes)
    copies = np.bincount(number, weights=segments.marks, minlength=len(united.lengths))
    return flagged_ranges(united, copies[united.classes] > 1, repeated_windows(united, window), window)


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every stored document loses as repeated windows, with a checksum of what it keeps."""
    found = remove_repeated_windows(read_table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
