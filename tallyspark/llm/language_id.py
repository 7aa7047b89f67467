"""Language identification: the language family first, then pairwise linear classifiers within it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.common import ship_package
from tallyspark.sources.tables import read_table

UNDETERMINED = "und"

#: Families of closely related languages, by ISO 639-1 code. A language in none of them is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_WIDTH = 4096
_CLASSIFIERS = pa.schema([("family", pa.string()), ("classes", pa.list_(pa.string())), ("weights", pa.binary())])
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    """Linear classifiers between families, and between the languages of each family, as (classes, weights)."""

    families: tuple[list[str], np.ndarray]
    languages: dict[str, tuple[list[str], np.ndarray]]


def text_features(text: str) -> np.ndarray:
    """Unit vector of hashed letter trigrams, spaces at word ends included, over the whole text."""
    raw = np.frombuffer(_NOT_LETTERS.sub(" ", f" {text.lower()} ").encode(), np.uint8).astype(np.uint32)
    grams = (raw[:-2] * np.uint32(65_599) + raw[1:-1]) * np.uint32(65_599) + raw[2:]
    counts = np.sqrt(np.bincount((grams * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=_WIDTH))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def _fit_pairs(rows: np.ndarray, labels: np.ndarray, classes: list[str], steps: int = 1500) -> np.ndarray:
    """One linear support vector machine per pair of classes, by averaged stochastic subgradient steps."""
    rng, weights = np.random.default_rng(1), []
    for one, other in combinations(classes, 2):
        sides = [np.flatnonzero(labels == one), np.flatnonzero(labels == other)]
        w, mean, decay = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 1e-4
        for step in range(1, steps + 1):
            picked = np.concatenate([rng.choice(side, 16) for side in sides])
            y = np.repeat([1.0, -1.0], 16)
            wrong = y * (rows[picked] @ w) < 1
            w += ((y * wrong) @ rows[picked] / len(picked) - decay * w) * (20 / (1 + step / 50))
            mean += w / steps
        weights.append(mean)
    return np.array(weights).reshape(-1, rows.shape[1])


def _vote(rows: np.ndarray, classes: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winner of the pairwise votes for each row, and its smallest margin over another class."""
    votes, margin = np.zeros((len(rows), len(classes))), np.full((len(rows), len(classes)), np.inf)
    for (i, j), values in zip(combinations(range(len(classes)), 2), weights @ rows.T, strict=True):
        for k, value in ((i, values), (j, -values)):
            votes[:, k] += (value > 0) + np.tanh(value) * 1e-3
            margin[:, k] = np.minimum(margin[:, k], value)
    best = votes.argmax(axis=1)
    return best, margin[np.arange(len(rows)), best]


def _fit(labels: np.ndarray, matrix: np.ndarray, families: dict[str, tuple[str, ...]]) -> list[tuple[str | None, list[str], bytes]]:
    """The classifiers of each family as (name, classes, weights), and those between families under no name."""
    family_of = {lang: name for name, members in families.items() for lang in members}
    kin = np.array([family_of.get(lang, lang) for lang in labels], object)
    names = sorted(set(kin))
    found = [(None, names, _fit_pairs(matrix, kin, names).tobytes())]
    for name in names:
        own = kin == name
        members = sorted(set(labels[own]))
        found.append((name, members, _fit_pairs(matrix[own], labels[own], members).tobytes()))
    return found


def train_language_model(
    labelled: DataFrame,
    per_language: int = 600,
    most_texts: int = 12_000,
    families: dict[str, tuple[str, ...]] = FAMILIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on about ``per_language`` labelled texts of each language, and about ``most_texts`` in all.

    The sample follows a hash of id and text, so repeated runs learn the same
    model. Rows without a language or without letters teach nothing. The trigram
    features, 16 KB per text, are computed by many tasks and fitted in one;
    twice ``most_texts`` are the most it ever gets. Only weights reach the
    driver.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    wanted = F.least(F.lit(float(per_language)), most_texts / F.count("*").over(Window.partitionBy()))
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_texts).withColumn("share", wanted / F.col("count"))
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(F.broadcast(sizes.select("lang", "share")), "lang").filter(drawn < F.col("share")).limit(2 * most_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([text_features(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), values], ["id", "lang", "features"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("lang", "ascending"), ("features", "ascending")])
        matrix = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, _WIDTH)
        found = _fit(np.array(table.column("lang").to_pylist(), object), matrix, families)
        return pa.table(dict(zip(("family", "classes", "weights"), map(list, zip(*found, strict=True)), strict=True)), _CLASSIFIERS)

    kind = sample.schema["id"].dataType.simpleString()
    sent = sample.select("id", "lang", "text").mapInArrow(features, f"id {kind}, lang string, features binary")
    fitted = sent.groupBy().applyInArrow(fit, "family string, classes array<string>, weights binary").collect()
    found = {row.family: (list(row.classes), np.frombuffer(row.weights).reshape(-1, _WIDTH)) for row in fitted}
    return LanguageModel(found.pop(None, ([], np.empty((0, _WIDTH)))), found)


def predict_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text", lang_name: str = "lang_pred", score_name: str = "score"
) -> DataFrame:
    """The ``keep`` columns of every document with its language and a score (0 to 1), from its whole text.

    A null text, a text without letters and a model that learned no language
    give ``und`` with score 0. The new columns are called ``lang_name`` and
    ``score_name``; kept columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    def classify(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.stack([text_features(text) for text in texts])
        family, sure = _vote(rows, *model.families)
        lang = np.full(len(texts), UNDETERMINED, object)
        for k, name in enumerate(model.families[0]):
            if (own := np.flatnonzero(family == k)).size:
                members, weights = model.languages[name]
                best, margin = _vote(rows[own], members, weights)
                lang[own], sure[own] = np.array(members, object)[best], np.minimum(sure[own], margin)
        return lang, 1 / (1 + np.exp(-3 * np.clip(sure, -10, 10)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            texts = batch.column(0).to_pylist()
            known = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text)) and model.families[0]]
            for at in range(0, len(known), 500):
                some = known[at : at + 500]
                lang[some], score[some] = classify([texts[k] for k in some])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lang, pa.string()), pa.array(score)], [*kept, lang_name, score_name])

    kept = [name for name in keep if name not in (lang_name, score_name)]
    rows = docs.select(F.col(text_col).alias("text to classify"), *kept)
    schema = StructType(rows.schema.fields[1:]).add(lang_name, "string").add(score_name, "double")
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document.

    A third of the documents, by checksum of the id, is held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
