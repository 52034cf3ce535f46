"""From raw documents to packed training sequences.

Texts of low quality and in no known language go, one of each group of near copies
stays, secrets are blanked out, and what is left is packed.  Each stage is written
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language_id, near_duplicates, packing, quality_classifier, secrets
from tessera.llm.queries import WORD_TOKENIZER
from tessera.llm.rows import keep_rows
from tessera.session import stage_table
from tessera.sources.tables import read_table

#: Fewer than packing alone would remember, since Python workers keep the memory of every stage.
CACHED_WORDS = 50_000


def _new_column(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, finds good."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    model = quality_classifier.train_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return keep_rows(docs, lambda texts: quality_classifier.text_scores(texts, model) >= 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus' languages; those in any other, or without a letter, go."""
    model = language_id.train_languages(docs)
    return keep_rows(docs, lambda texts: language_id.text_languages(texts, model)[-1])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that with the smallest id."""
    row = _new_column(docs, "row")
    # Ids may repeat or be missing, so each row gets a key, written so that it stays the same.
    rows = stage_table(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = stage_table(near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width=5, percent=80)
                         .select("doc_id", "component_id"), "groups")
    first = groups.join(rows.select(F.col(row).alias("doc_id"), F.col("doc_id").alias("id")), "doc_id") \
        .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("doc_id"))
    copies = groups.join(first, "doc_id", "left_anti").select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").drop(row)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = _new_column(docs, "spans")
    kept = secrets.secret_spans(docs, name=spans).withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of fixed length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    # Written first, so that a task needs one Python worker at a time: each keeps its memory.
    pieces = stage_table(packing.tokenized(docs, tokenizer, keep_ids=False, cached_words=CACHED_WORDS), "tokens")
    return packing.pack_best_fit(pieces)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language ID", drop_unknown_language),
    ("near duplicates", drop_near_copies),
    ("secret scans", blank_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
