"""Rule-based quality of texts: measures and limits in one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in a is that for it as was with be by on are this or from at an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur au plus "
    "el y los se del las por con su para es al lo como más pero"
).split()

#: Ratio of two measures, and the range in which a text is kept.
LIMITS = [
    ("word_chars", "n_words", 1.5, 25.0),
    ("n_symbols", "n_words", 0.0, 0.25),
    ("n_dup_lines", "n_lines", 0.0, 0.5),
    ("n_stop_words", "n_words", 0.04, 1.0),
]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]+", " "), " "), "")


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are sorted by their hash, so equal ones become neighbours; the time
    grows with the length of the text and not with its square.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.transform(F.array(placed), lambda s: F.transform(
        F.filter(s, lambda e, j: (e["h"] == F.get(s, j + 1)["h"]) | ((j > 0) & (e["h"] == F.get(s, j - 1)["h"]))),
        lambda e: e["i"]))[0]
    covered = F.transform(F.array(found), lambda p: F.size(F.array_distinct(F.concat(
        p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the limits compare; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    hashed = split.select("*", F.when(F.size("words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3))))).otherwise(
            F.array().cast("array<bigint>")).alias("windows"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"))


def within_limits(limits: list[tuple[str, str, float, float]] = LIMITS) -> Column:
    """True where every ratio of the table is in its range."""
    verdict = F.lit(True)
    for part, whole, low, high in limits:
        ratio = F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        verdict = verdict & ratio.between(low, high)
    return verdict


def quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Per document: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more
    than ``most_repeated`` percent of them in repeated three-word windows.  The
    others are kept where the table of limits allows.  Reads ``doc_id`` and ``text``.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measures(docs).withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & within_limits())
