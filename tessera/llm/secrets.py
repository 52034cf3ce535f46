"""Secrets in texts, found by pattern and by how random a string looks.

Three patterns find assigned values, access keys and long hexadecimal strings.
Any other long token, or what they leave of it, is judged by two character Markov models, one of random
strings and one of the ordinary words of the corpus: where the first explains the
token much better, it is reported as well.  All of it is built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import about

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, least length.  Kinds at one place sort in this order.
PATTERNS = [
    ("assign", ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = "random"
LEAST_LENGTH = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The models learn from the words of about this many documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 5000
#: Least log-likelihood ratio per pair of characters, in nats, at which a token counts as random.
LEAST_RATIO = 1.2
SPAN = "struct<start:int,kind:int,end:int>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost matches that do not overlap, less those that are too short.

    Places follow from the lengths of the matches and of what lies between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            F.length(part["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.aggregate(parts, first, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def random_string_model(docs: DataFrame, rows: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log-likelihood ratios of character pairs: random string over ordinary word.

    Random strings are digests in hexadecimal and base 64, ordinary words the longer
    ones of a sample of about ``rows`` documents, less what the patterns recognise.
    Entry ``i * len(ALPHABET) + j`` is that of character ``j`` after ``i``.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.col("text")
    for _, pattern, _, _ in PATTERNS:
        plain = F.regexp_replace(plain, pattern, " ")
    strings = docs.sparkSession.range(rows).select(
        F.lit(1).alias("random"), F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("s")) \
        .unionByName(about(docs, rows, "doc_id").select(F.lit(0).alias("random"), F.explode(
            F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("s")))
    pairs = strings.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring("s", i, F.lit(2)))).alias("pair")) \
        .groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n"))
    seen = {(r["random"], r["pair"]): r["n"] for r in pairs.collect()}  # at most one row per pair of characters

    def chances(kind: int) -> list[float]:
        """Log probability of each character after each other; rare pairs lean on the character alone."""
        alone = {b: 1 + sum(seen.get((kind, a + b), 0) for a in ALPHABET) for b in ALPHABET}
        every, out = sum(alone.values()), []
        for a in ALPHABET:
            row = [seen.get((kind, a + b), 0) + len(ALPHABET) * alone[b] / every for b in ALPHABET]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [r - o for r, o in zip(chances(1), chances(0), strict=True)]


def _log_ratio(token: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains ``token``, in nats."""
    codes = F.lit([max(0, ALPHABET.find(chr(i))) for i in range(128)])
    place = F.transform(F.split(token, ""), lambda c: F.get(codes, F.ascii(c)))
    return F.aggregate(F.transform(F.array(place), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p) - 1),
        lambda i: F.get(F.lit(model), F.get(p, i - 1) * len(ALPHABET) + F.get(p, i))))[0], F.lit(0.0), lambda a, b: a + b)


def _rest(token: Column, spans: Column) -> Column:
    """The stretches of ``token`` that no one of the ordered ``spans`` covers."""
    def stretch(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), token["kind"].alias("kind"), end.alias("end")))

    first = F.struct(token["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(
        F.filter(spans, lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"])), first,
        lambda done, b: F.struct(F.greatest(done["at"], b["end"]).alias("at"), F.when(
            b["start"] > done["at"], F.concat(done["out"], stretch(done["at"], b["start"]))).otherwise(done["out"]).alias("out")),
        lambda done: F.when(done["at"] < token["end"], F.concat(done["out"], stretch(done["at"], token["end"]))).otherwise(done["out"]))


def secret_spans(docs: DataFrame, model: list[float] | None = None, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name`` (any such column is replaced): spans (start, kind, end) ordered by start and kind.

    Places are code points, the end exclusive; ``kind`` counts from 0 in the order
    of ``PATTERNS``, then random strings.  Random strings never overlap the others.
    A null text has none.  The models are learnt from ``docs`` unless given.
    """
    model = random_string_model(docs) if model is None else model
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(*(_matches(text, pattern, kind, group, least)
                      for kind, (_, pattern, group, least) in enumerate(PATTERNS)))
    found = docs.withColumn("__base", F.sort_array(base)).withColumn("__tokens", _matches(text, TOKEN, len(PATTERNS)))
    rest = F.flatten(F.transform("__tokens", lambda t: _rest(t, F.col("__base"))))
    random = F.filter(rest, lambda t: (t["end"] - t["start"] >= LEAST_LENGTH)
        & (_log_ratio(F.substring(text, t["start"] + 1, t["end"] - t["start"]), model)
           >= LEAST_RATIO * (t["end"] - t["start"] - 1)))
    return found.withColumn(name, F.sort_array(F.concat("__base", F.when(
        F.size("__tokens") > 0, random).otherwise(F.col("__tokens"))))).drop("__base", "__tokens")


def span_names(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.lit([name for name, *_ in PATTERNS] + [RANDOM])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by ordered ``spans`` replaced by ``mark``."""
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, first, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
            done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)
