"""Deduplication of words, bytes and whole texts against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import prose
from tallyspark.llm import suffix_dedup, window_dedup
from tallyspark.llm.segments import crowded_buckets, sent_segments
from tallyspark.llm.simhash import near_duplicates, simhash
from tallyspark.llm.suffix_dedup import remove_earlier_strings, suffix_buckets
from tallyspark.llm.window_dedup import remove_repeated_windows, word_rules


def covered(size, starts, length):
    gone = np.zeros(size, bool)
    for start in starts:
        gone[start : start + length] = True
    return gone


def test_repeated_windows_match_brute_force(corpus):
    docs = {row.doc_id: (row.text or "").encode().split() for row in corpus.collect()}
    windows = Counter(tuple(w[k : k + 35]) for w in docs.values() for k in range(len(w) - 34))
    got = {row.doc_id: row for row in remove_repeated_windows(corpus).collect()}
    assert got.keys() == docs.keys()
    for doc_id, words in docs.items():
        gone = covered(len(words), [k for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1], 35)
        kept = b" ".join(word for word, drop in zip(words, gone, strict=True) if not drop)
        assert (got[doc_id].n_words, got[doc_id].n_removed, bytes(got[doc_id].kept)) == (len(words), gone.sum(), kept)


@pytest.fixture()
def common_phrase(spark):
    """Documents in which one phrase, the minimiser of all windows that hold it, stands every 80 words between others."""
    phrases = [prose(seed, 3) for seed in range(4000)]
    hashes = [int(window_dedup._word_grams(window_dedup._hashed(phrase.encode().split()))[0]) for phrase in phrases]
    phrase = phrases[int(np.argmin(hashes))]
    texts = [" ".join(f"{prose(1000 * k + part, 77)} {phrase}" for part in range(12)) for k in range(60)]
    texts += [f"{prose(1, 9)} {' '.join(text.split()[60:130])} {prose(2, 9)}" for text in texts[:20]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_windows_of_a_common_minimiser_are_spread(common_phrase):
    texts = common_phrase.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    rules, buckets = word_rules(35), 200
    hot = crowded_buckets(texts, rules, buckets)
    assert hot and hot[0].sum() < 10
    sizes = [row.size for row in sent_segments(texts, rules, buckets).groupBy("bucket").agg(F.sum(F.length("content")).alias("size")).collect()]
    assert max(sizes) < 0.05 * sum(sizes)


def test_common_minimisers_leave_results_as_they_are(common_phrase, monkeypatch):
    for module in (window_dedup, suffix_dedup):
        monkeypatch.setattr(module, "_BYTES_PER_BUCKET", 2000)
    test_repeated_windows_match_brute_force(common_phrase)
    test_earlier_strings_match_brute_force(common_phrase)


def test_earlier_strings_match_brute_force(corpus):
    docs = {row.doc_id: (row.text or "").encode() for row in corpus.collect()}
    first: dict[bytes, int] = {}
    got = {row.doc_id: row for row in remove_earlier_strings(corpus).collect()}
    assert got.keys() == docs.keys()
    for doc_id, text in sorted(docs.items()):
        starts = [k for k in range(len(text) - 49) if first.setdefault(text[k : k + 50], doc_id) < doc_id]
        gone = covered(len(text), starts, 50)
        spans = np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (got[doc_id].n_removed, got[doc_id].n_spans, bytes(got[doc_id].kept)) == (gone.sum(), spans, kept)


def test_suffix_buckets_group_equal_strings():
    rng = np.random.default_rng(3)
    symbols = np.concatenate([rng.integers(97, 99, 90, np.uint8), np.full(90, 97, np.uint8)] * 2)
    starts = np.arange(0, 360, 90)
    bucket = suffix_buckets(symbols, starts, starts + 41, 50)
    at = [k for start in starts for k in range(start, start + 41)]
    strings = [symbols[k : k + 50].tobytes() for k in at]
    pairs = set(zip(strings, bucket[at].tolist(), strict=True))
    assert len(pairs) == len(set(strings)) == len(set(bucket[at].tolist()))


def test_near_duplicates_match_brute_force(corpus):
    docs = {row.doc_id: simhash(row.text, 4) & (1 << 64) - 1 for row in corpus.collect()}
    group = {doc_id: doc_id for doc_id in docs}
    for _ in docs:
        group = {a: min(group[b] for b in docs if (docs[a] ^ docs[b]).bit_count() <= 4) for a in docs}
    got = {row.doc_id: row.component_id for row in near_duplicates(corpus).collect()}
    assert got == group
    assert got[41] == got[42] == 40 and got[48] == got[49] == 47  # copies, and texts without words


def test_rows_without_an_id_or_with_a_shared_one_are_documents_of_their_own(spark):
    one, two, three = (prose(seed, 60) for seed in (31, 32, 33))
    rows = [(4, one), (None, one), (4, two), (None, f"{two} {three}"), (7, three), (None, None), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((row.doc_id, row.n_words, row.n_removed) for row in remove_repeated_windows(docs).collect())
    assert got == Counter([(4, 60, 60), (None, 60, 60), (4, 60, 60), (None, 120, 120), (7, 60, 60), (None, 0, 0), (4, 1, 0)])
    kept = Counter((row.doc_id, bytes(row.kept).decode()) for row in remove_earlier_strings(docs).collect())
    assert kept == Counter([(4, one), (None, ""), (4, two), (None, " "), (7, three), (None, ""), (4, "short")])


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_earlier_strings, near_duplicates])
def test_empty_table_gives_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0
