"""The operators of this package over whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat_format,
    conversation_repair,
    exact_duplicates,
    exact_search,
    hard_negatives,
    language_id,
    near_duplicates,
    packing,
    piece_transducer,
    quality_classifier,
    quality_rules,
    secrets,
    url_filter,
)
from tessera.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), width=4, percent=80)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places and a digest of the places."""
    found = secrets.secret_spans(read_table(spark, root, "documents", ["doc_id", "text"]))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, (name, *_) in enumerate(secrets.PATTERNS)]
    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(secrets.span_names(base), 256).alias("base_sha256"),
                        secrets.span_names(F.col("secrets")).alias("spans"))


def rule_based_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    rated = quality_rules.quality_rules(read_table(spark, root, "documents", ["doc_id", "text"]))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_lines", "n_stop_words")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as tokens, packed into as few sequences as possible."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.tokenized(read_table(spark, root, "documents"), path, keep_ids=False)
    return packing.pack_best_fit(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as chat text, with digests of the turns and of the trained text read back from it."""
    chats = chat_format.format_conversations(chat_format.linear_messages(turns))
    read = chats.select("tree", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def learnt_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    model = quality_classifier.train_quality(docs.where(~_held_out(3, 1)).join(labels, "doc_id"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = language_id.train_languages(docs.where(~_held_out(5, 0)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each page is allowed, by rule or by what the rules taught."""
    return url_filter.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]))


def nearest_vectors(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best ``k`` vectors, by exact inner product, of each one whose id ``every`` divides."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"]) \
        .withColumn("vector", exact_search.quantized(F.col("embedding")))
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    return exact_search.exact_top_k(queries, vectors.select(F.col("vec_id").alias("point_id"), "vector"), k)


def pieces_of_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document, and whether they decode to its text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return piece_transducer.encode_pieces(read_table(spark, root, "documents"), path, keep_ids=False)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one but for white space, and which one of each group stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each ``conv_id`` of ``conversations``.

    A conversation without turns has no faults and needs no edits.
    """
    plans, repaired = conversation_repair.repair_conversations(turns)
    digests = conversation_repair.conversation_digests(repaired)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    own, plan, digest = conversations.alias("c"), plans.alias("p"), digests.alias("d")
    return own.join(plan, F.col("c.conv_id").eqNullSafe(F.col("p.conv_id")), "left") \
        .join(digest, F.col("c.conv_id").eqNullSafe(F.col("d.conv_id")), "left").select(
            "c.conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
            F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def negatives_of_every(vectors: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for the positives of each vector whose id ``every`` divides."""
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
