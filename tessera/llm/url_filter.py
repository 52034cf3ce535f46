"""URL filtering by rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import about

#: Rules (verdict, host and its subdomains, start of the path); the longest that fits wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: URLs that the trees are fitted on, at most (about).
TRAINING_URLS = 20_000
TREES, DEPTH = 10, 3
#: Groups of hosts; the share of blocked URLs that a labelled one learns from comes from the other groups.
FOLDS = 5
PLACE = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_blocked"]


def _ruled(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as (rule, verdict), or null."""
    found = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _count(url: Column, character: str) -> Column:
    return F.length(url) - F.length(F.replace(url, F.lit(character), F.lit("")))


def _lexical(url: Column) -> dict[str, Column]:
    """Features of the URL as a string; entropy is in bits per character."""
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: _share(url, c) / size)
    return {
        "length": size,
        "depth": F.length(F.col("path")) - F.length(F.replace(F.col("path"), F.lit("/"), F.lit(""))),
        "digits": F.length(F.regexp_replace(url, "[^0-9]+", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": _count(url, "="),
        "labels": F.size(F.split("host", "[.]")),
    }


def _share(url: Column, character: Column) -> Column:
    return (F.length(url) - F.length(F.replace(url, character, F.lit("")))).cast("double")


def _suffix_rates(known: DataFrame) -> DataFrame:
    """(suffix, fold, suffix_blocked): share, in tenths, of blocked URLs among the labelled ones of a suffix in other folds.

    Fold -1 stands for URLs without a label and leaves nothing out.  A suffix whose labels are
    all of one kind says no more than which rules there are, and has no rate.
    """
    counts = known.where("label is not null").groupBy("suffix", "fold").agg(F.count("label").alias("n"), F.sum("label").alias("blocked"))
    whole = counts.groupBy("suffix").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked")) \
        .where("all_blocked > 0 and all_blocked < all_n")
    folds = counts.unionByName(whole.select("suffix", F.lit(-1).cast("long").alias("fold"), F.lit(0).cast("long").alias("n"),
                                            F.lit(0.0).alias("blocked")))
    return folds.join(whole, "suffix").select(
        "suffix", "fold", F.round((F.col("all_blocked") - F.col("blocked") + 1) / (F.col("all_n") - F.col("n") + 2), 1).alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, rows: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked) for each row of ``pages``.

    URLs that a rule decides are the labelled examples for the trees, which judge the
    rest by lexical features and by how often URLs with the same suffix are blocked.
    For a labelled URL, that share comes from other hosts, so that its own label is not in it.
    Without ``://``, or for a null, host and path are empty.  If no URL is labelled,
    what no rule decides is allowed.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    placed = pages.select("page_id", url.alias("url"),
                          F.translate(F.regexp_extract(url, PLACE, 1), UPPER, LOWER).alias("host"),
                          F.regexp_extract(url, PLACE, 2).alias("path"))
    known = placed.withColumn("found", _ruled(rules)).withColumn("suffix", F.substring_index("host", ".", -1)) \
        .withColumn("label", (F.col("found.verdict") == "block").cast("double")) \
        .withColumn("fold", F.when(F.col("label").isNull(), -1).otherwise(F.pmod(F.xxhash64("host"), F.lit(FOLDS))))
    rated = known.join(_suffix_rates(known), ["suffix", "fold"], "left").withColumn("rated", F.col("suffix_blocked").isNotNull()) \
        .fillna(0.5, ["suffix_blocked"]) \
        .withColumns({name: c.cast("double") for name, c in _lexical(F.col("url")).items()})
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
    # Suffixes without a rate would only teach the trees to tell suffixes apart; they serve if there are no others.
    labelled = assembled.where("label is not null")
    if not labelled.where("rated").isEmpty():
        labelled = labelled.where("rated")
    labelled = about(labelled, rows, "page_id").select("features", "label").coalesce(8).cache()
    try:
        if labelled.isEmpty():
            blocked = assembled.withColumn("blocked", F.lit(0.0))
        else:
            trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(labelled)
            blocked = trees.transform(assembled).withColumn("blocked", vector_to_array("probability")[1])
    finally:
        labelled.unpersist()
    learnt = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return blocked.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                          F.coalesce("found.verdict", learnt).alias("verdict"), "blocked")
