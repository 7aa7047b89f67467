"""Quality of texts, by a linear hinge-loss classifier over n-grams scaled with naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import ship_package
from tallyspark.llm.segments import mixed
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

_BITS = 18
_WIDTH = 1 << _BITS
_SPACE = b" \t\n\v\f\r"
#: What a byte says about a word's shape: capital, small letter (all beyond ASCII too), digit, space; other signs stand for themselves.
_SHAPES = bytes(
    ord("A") if chr(b).isupper() and b < 128 else ord("a") if b >= 128 or chr(b).isalpha() else ord("0") if chr(b).isdigit() else ord(" ") if b in _SPACE else b
    for b in range(256)
)


class QualityModel(NamedTuple):
    """Log-count ratio and weight of every n-gram slot, and the ``slope`` and ``offset`` that turn margins into log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def text_ngrams(text: str | None) -> np.ndarray:
    """Slots of the n-grams that the whole text holds, each once.

    N-grams are single words, pairs of words, and one to three word shapes in a
    row. A shape is a word with letters and digits replaced by their kind and
    runs made one (``Abc!!`` becomes ``Aa!``); a word that repeats the one
    before it has a shape of its own.
    """
    raw = (text or "").encode()
    words = _hashed(raw.split())
    if not len(words):
        return np.empty(0, np.uint32)
    kinds = np.frombuffer(raw.translate(_SHAPES), np.uint8)
    shapes = _hashed(kinds[np.r_[True, kinds[1:] != kinds[:-1]]].tobytes().split())
    shapes[1:] += (words[1:] == words[:-1]).astype(np.uint64)
    pairs, triples = mixed(shapes[:-1]) + shapes[1:], mixed(mixed(shapes[:-2]) + shapes[1:-1]) + shapes[2:]
    found = np.concatenate([words, mixed(words[:-1]) + words[1:], mixed(shapes), mixed(pairs), mixed(triples)])
    return np.unique((mixed(found) >> np.uint64(64 - _BITS)).astype(np.uint32))


def count_ngrams(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts of either ``label`` (0, 1) hold each slot, and how many texts there are, over all rows.

    Every task adds up its own rows first, so that the shuffle and the driver
    get one row per slot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, _WIDTH + 1), np.int64)
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                held[label, text_ngrams(text.as_py())] += 1
                held[label, _WIDTH] += 1
        slots = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(held[0, slots]), pa.array(held[1, slots])], ["slot", "zeros", "ones"])

    counted = labelled.select("label", "text").mapInArrow(count, "slot long, zeros long, ones long")
    found = counted.groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    held = np.zeros((2, _WIDTH + 1))
    held[:, found.column("slot").to_numpy()] = found.column("zeros").to_numpy(), found.column("ones").to_numpy()
    return held[:, :_WIDTH], held[:, _WIDTH]


def log_count_ratios(held: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log of how much more often a text labelled 1 holds each slot than one labelled 0.

    One text more, divided between the labels in proportion, smooths the
    counts, so that a slot never seen has the ratio 0.
    """
    rates = (held + (texts / texts.sum())[:, None]) / texts[:, None]
    return np.log(rates[1] / rates[0])


def _scaled(slots: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[slots]
    return values / max(np.linalg.norm(values), 1e-9)


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, costs: np.ndarray, passes: int = 20) -> np.ndarray:
    """Weights with the least hinge loss, by dual coordinate descent.

    Each step solves for one row's dual variable, kept between 0 and its cost,
    while the others stay. Rows are sparse (slots, values) of unit length.
    """
    weights, duals, rng = np.zeros(_WIDTH), np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            slots, values = rows[k]
            gap = 1 - signs[k] * (weights[slots] @ values)
            dual = min(max(duals[k] + gap, 0.0), costs[k])
            if dual != duals[k]:
                weights[slots] += (dual - duals[k]) * signs[k] * values
                duals[k] = dual
    return weights


def _fit_log_odds(margins: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through margins of texts not used for the fit, by Newton's method."""
    inputs, found = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (shares * (chance - labels)) + 1e-3 * found
        curve = (inputs * (shares * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(found[0], 1e-3)), float(found[1])


def train_quality_model(labelled: DataFrame, per_label: int = 3000, cost: float = 1.0) -> QualityModel:
    """Learn from the ``text`` and ``label`` (0 or 1) of ``labelled``; other labels and null ones are left out.

    The log-count ratios count every row. The weights are fitted on about
    ``per_label`` texts of each label, 2 * ``per_label`` at most, chosen by
    hash so that repeated runs learn the same; one task fits them, and only the
    counts and weights, 2 MB each, reach the driver. A quarter of the sample
    sets the scale of the scores. Without texts of both labels every score is
    the share of ones, or a half if there are none either.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = stage(labelled.select(F.col("label").cast("int").alias("label"), "text").filter(F.col("label").isin(0, 1)), "quality")
    held, texts = count_ngrams(rows)
    if not texts.all():
        return QualityModel(np.zeros(_WIDTH), np.zeros(_WIDTH), 1.0, float(np.log((texts[1] + 0.5) / (texts[0] + 0.5))))
    ratios = log_count_ratios(held, texts)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("drawn", "ascending"), ("label", "ascending")])
        labels = table.column("label").to_numpy()
        kept = [(slots, _scaled(slots, ratios)) for slots in (text_ngrams(text.as_py()) for text in table.column("text"))]
        share = texts / np.maximum(np.bincount(labels, minlength=2), 1)
        share = (share / (share @ np.bincount(labels, minlength=2)) * len(labels))[labels]
        signs, costs = 2.0 * labels - 1, np.full(len(labels), cost)
        aside = np.arange(len(labels)) % 4 == 3
        first = fit_hinge([row for row, out in zip(kept, aside, strict=True) if not out], signs[~aside], costs[~aside])
        margins = np.array([first[slots] @ values for (slots, values), out in zip(kept, aside, strict=True) if out])
        slope, offset = _fit_log_odds(margins, labels[aside], share[aside])
        weights = fit_hinge(kept, signs, costs)
        return pa.table({"weights": [weights.tobytes()], "slope": [slope], "offset": [offset]})

    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    wanted = F.when(F.col("label") == 1, F.lit(per_label / texts[1])).otherwise(F.lit(per_label / texts[0])) * 1_000_003
    sample = rows.withColumn("drawn", drawn).filter(F.col("drawn") < wanted)
    sample = sample.filter("label = 0").limit(2 * per_label).union(sample.filter("label = 1").limit(2 * per_label))
    found = sample.groupBy().applyInArrow(fit, "weights binary, slope double, offset double").first()
    if found is None:
        return QualityModel(ratios, np.zeros(_WIDTH), 1.0, float(np.log(texts[1] / texts[0])))
    return QualityModel(ratios, np.frombuffer(found.weights), found.slope, found.offset)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the estimated chance of label 1) of every row, from its whole text.

    A null text counts as empty, and an empty one has the score of a text that
    tells nothing. Ids are only passed on, so null and repeated ones are kept.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (text_ngrams(text.as_py()) for text in batch.column(1))
            margins = np.array([model.weights[slots] @ _scaled(slots, model.ratios) for slots in found])
            odds = np.clip(model.slope * margins + model.offset, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every stored document; a fifth of them, by checksum of the id, is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")

    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))

    marked = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    # Labels grow with the documents, so both are shuffled instead of broadcasting what happens to be small.
    labelled = docs.select("doc_id", "text").join(marked.hint("merge"), "doc_id")
    model = train_quality_model(labelled.select("text", "label"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)
