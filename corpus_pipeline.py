"""Prepare a text corpus for training: from stored documents to packed token sequences.

Each stage takes the documents that the one before kept, and all but the last
return the same columns. Stages are written and reread, so a later one never
repeats an earlier one's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.language_id import UNDETERMINED, predict_languages, train_language_model
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.secrets import find_secrets, redact
from tallyspark.llm.simhash import near_duplicates
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

ROW_KEY = "row key"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language, which excludes those without letters, and fill in a missing ``lang``."""
    found = predict_languages(docs, train_language_model(docs), keep=docs.columns, lang_name="found language", score_name="language score")
    known = found.filter((F.col("found language") != UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.coalesce("lang", "found language")).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own each, since ids may be missing or repeated. Written, so that every reader sees the same keys."""
    return stage(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "pipeline_rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies; missing ids come last."""
    rows = with_row_keys(docs)
    groups = near_duplicates(rows, shingle_words=4, max_bits=4, id_col=ROW_KEY).withColumnRenamed("doc_id", ROW_KEY)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW_KEY)
    first = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first")[ROW_KEY].alias(ROW_KEY)), ROW_KEY, "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    rows = with_row_keys(docs)
    found = find_secrets(rows, id_col=ROW_KEY).filter(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias(ROW_KEY), F.col("spans").alias("secret spans"))
    text = F.when(F.col("secret spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("secret spans")))
    cleaned = rows.join(found, ROW_KEY, "left").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of the mix."""
    rows = with_row_keys(docs)
    copies = mix_documents(rows, row_col=ROW_KEY).select(ROW_KEY, F.col("copies").alias("copies to take")).filter(F.col("copies to take") > 0)
    taken = rows.join(copies, ROW_KEY).withColumn("number of copy", F.explode(F.sequence(F.lit(1), F.col("copies to take"))))
    return taken.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 1024 tokens, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
