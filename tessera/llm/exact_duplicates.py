"""Groups of texts that are equal up to white space, however large a group is.

Misra-Gries counters find the digests that a large share of all rows may have.  Their
true counts and the row that stays are then worked out with one small row per task, and
broadcast, so that rows of frequent texts are decided where they are read.  Only the other
rows are shuffled by digest, and no group among them is large.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage_table

#: Counters kept.  Every digest that more than one row in COUNTERS + 1 has is found.
COUNTERS = 1000


def strongest(counts: Counter, most: int = COUNTERS) -> Counter:
    """The ``most`` highest counts, each less the highest count that is left out."""
    if len(counts) <= most:
        return counts
    least = heapq.nlargest(most + 1, counts.values())[-1]
    return Counter({x: n - least for x, n in counts.items() if n > least})


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        counts.update(batch["digest"].to_pylist())
        counts = strongest(counts)
    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])


def _frequent_digests(rows: DataFrame) -> DataFrame:
    """At most ``COUNTERS`` digests, among them every one that more than one row in ``COUNTERS`` + 1 has."""
    merged = rows.select("digest").mapInArrow(_count_frequent, "digest binary, n bigint") \
        .groupBy("digest").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), "digest").take(COUNTERS + 1)
    found = strongest(Counter({bytes(r["digest"]): r["n"] for r in top}))
    return rows.sparkSession.createDataFrame([(bytearray(x),) for x in found], "digest binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after each run of ASCII white space is replaced
    by one space; a null text counts as empty.  Of equal texts, the row with the smallest
    ``doc_id`` is kept, and ``keep_id`` is its id.  Exactly one row of a group is kept, also
    where rows repeat an id; rows without an id come last.  Only ``doc_id`` and ``text`` are read.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = stage_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")), "digests")

    def groups(members: DataFrame) -> DataFrame:
        return members.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                             F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))

    least = rows.count() / (COUNTERS + 1)
    frequent = F.broadcast(stage_table(groups(rows.join(F.broadcast(_frequent_digests(rows)), "digest"))
                                       .where(F.col("group_size") > least), "frequent"))
    others = rows.join(frequent, "digest", "left_anti")
    return rows.join(frequent, "digest").unionByName(others.join(groups(others), "digest")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
