"""Groups of texts that nearly repeat each other, by word-shingle similarity.

Every text keeps the smallest hashes of its shingles (a bottom-k sketch from one
hash function).  Inverted lists of the retained values show which texts overlap,
the sketch of a pair's union estimates its similarity, and the full shingle sets
decide.

Two properties keep this linear in the number of texts.  A text whose retained
values are mostly its own cannot be similar to any other, so passages shared by
thousands of texts lead to no pairs.  And within a list, texts are compared with
a few hubs, those that hold the most widely shared values, instead of with each
other.  That joins most groups.  Lists whose texts are still apart afterwards are
compared in full, in blocks of bounded size that return links only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import shingle_sets
from tessera.operators.graph import connected_components
from tessera.session import stage_table

SKETCH_SIZE = 64
#: Texts of a list that all others are compared with.
HUBS = 4
#: Estimates from a sketch may fall short of the true percentage by this much
#: (six standard deviations at a similarity of 80 percent).
MARGIN = 30
#: Shingles of one side of a block of full comparisons, and what a text counts for at least.
BLOCK_SHINGLES = 400_000
LEAST_SHINGLES = 200
#: Texts of one side of a block of sketches.
BLOCK_SKETCHES = 2048
#: Texts that seek a partner, values, and pairs of sketches compared at once within a block.
ROWS, COLUMNS, PAIRS = 128, 512, 2048
FILL = np.iinfo(np.int64).max
PLACED = "value bigint, doc_id bigint, component bigint, seeks boolean, asked boolean"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int64)]))


def _sketches(width: int, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, kept = [], [], []
            for s in shingle_sets((x.as_py() for x in batch["text"]), width):
                sizes.append(len(s))
                prints.append(xxhash.xxh3_128_digest(s.tobytes()))
                kept.append(s[:keep].copy())
            halves = np.frombuffer(b"".join(prints), np.int64).reshape(-1, 2)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(halves[:, 0]),
                                   pa.array(halves[:, 1]), _lists(kept)],
                                  ["doc_id", "size", "print_a", "print_b", "sketch"])
    return run


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets((x.as_py() for x in part["text"]), width))
                yield pa.record_batch([part["doc_id"], _lists(sets)], ["doc_id", "shingles"])
    return run


def _with_both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both texts of each pair, as ``a_`` and ``b_``."""
    for end in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("doc_id").alias(end), F.col(column).alias(f"{end}_{column}")), end)
    return pairs


def _candidates(sketched: DataFrame, originals: DataFrame, percent: int) -> DataFrame:
    """(doc_id, size, weight, entries) of the texts that may have a partner.

    ``weight`` is high for texts that hold widely shared values; ``entries`` are
    the values whose lists the text enters.  Similar texts have at least ``least``
    values in common, so the rarest of them is in both texts' lists even if all but
    ``least - 1`` of a text's shared values are rarer than the common ones.
    """
    values = sketched.select("doc_id", "size", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"),
                             F.shiftright("print_a", 32).cast("int").alias("print"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("texts"), F.min("print").alias("low"),
                                         F.max("print").alias("high")) \
        .where("low <> high").select("value", "texts")
    held = values.select("doc_id", "size", "kept", "value").join(shared, "value") \
        .groupBy("doc_id", "size", "kept") \
        .agg((F.sum(F.log2("texts")) / F.first("kept")).alias("weight"),
             F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("held"))
    least = F.greatest(F.lit(1), F.ceil((percent - MARGIN) * F.col("kept") / 100)).cast("int")
    return held.where(F.size("held") >= least).join(originals, "doc_id", "left_semi") \
        .select("doc_id", "size", "weight", F.slice("held", F.lit(1), F.size("held") - least + 1)["value"].alias("entries"))


def _hub_links(texts: DataFrame, sketched: DataFrame, found: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of a hub and another text of its list that are similar enough by their full sets."""
    lists = found.select("doc_id", "size", "weight", F.explode("entries").alias("value"))
    first = Window.partitionBy("value").orderBy(F.desc("weight"), "doc_id")
    hubs = stage_table(lists.withColumn("place", F.row_number().over(first)).where(F.col("place") <= HUBS)
                       .select("value", F.col("doc_id").alias("hub"), F.col("size").alias("hub_size")), "hubs")
    pairs = lists.join(hubs, "value").where(
        (F.col("doc_id") != F.col("hub"))
        & (100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))) \
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    # The smallest values of the union of two sketches are a sketch of the texts' union.
    union = F.slice(F.sort_array(F.array_union("a_sketch", "b_sketch")), 1, SKETCH_SIZE)
    both = F.array_intersect(F.array_intersect("a_sketch", "b_sketch"), union)
    likely = stage_table(_with_both(pairs, sketched, "sketch")
                         .where(100 * F.size(both) >= (percent - MARGIN) * F.size(union)).select("a", "b"), "pairs")
    wanted = stage_table(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _full_sets(width), "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"])
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    total = F.size("a_shingles") + F.size("b_shingles") - common
    return _with_both(likely, stage_table(sets, "sets"), "shingles").where(100 * common >= percent * total) \
        .select("a", "b")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts, held = np.zeros((len(left), len(right)), np.float32), []
    for side in (left, right):
        values, rows = np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])
        column = np.searchsorted(shared, values)
        there = np.flatnonzero(shared[np.minimum(column, len(shared) - 1)] == values) if len(shared) else column[:0]
        there = there[np.argsort(column[there])]
        held.append((rows[there], column[there]))
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for side, (rows, columns) in zip((left, right), held, strict=True):
            part = slice(*np.searchsorted(columns, (start, start + COLUMNS)))
            matrix = np.zeros((len(side), COLUMNS), np.float32)
            matrix[rows[part], columns[part] - start] = 1
            parts.append(matrix)
        counts += parts[0] @ parts[1].T
    return counts


def _padded(sets: list[np.ndarray]) -> np.ndarray:
    """Sets as rows of equal width, which end in the greatest number where they are short."""
    out = np.full((len(sets), max(map(len, sets), default=0)), FILL)
    for row, x in zip(out, sets, strict=True):
        row[:len(x)] = x
    return out


def _merged(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of pairs of padded sets in order, which of them are real, and which repeat the one before."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    real = both < FILL
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    return both, real, again


def _of_union(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that pairs of padded sketches have in common within the sketch of their union, and that sketch's size."""
    _, real, again = _merged(left, right)
    within = np.cumsum(real & ~again, axis=1) <= SKETCH_SIZE
    return (again & within).sum(axis=1), (real & ~again & within).sum(axis=1)


def _pairs_of_block(block: pa.Table, column: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Some texts that seek a partner, all that are asked, what they have in common, and all sets of values."""
    seeks, asked = (np.flatnonzero(block[c].to_numpy()) for c in ("seeks", "asked"))
    sets = [np.asarray(x.values) for x in block[column]]
    for start in range(0, len(seeks) if len(asked) else 0, ROWS):
        own = seeks[start:start + ROWS]
        yield own, asked, _common([sets[i] for i in own], [sets[i] for i in asked]), sets


def _likely_of_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Texts with a partner in another component, as far as sketches tell.

    Two texts may meet in many lists; only the first of these counts.
    """
    def run(block: pa.Table) -> pa.Table:
        entries, value = _padded([np.sort(x.values) for x in block["entries"]]), block["value"][0].as_py()
        component, likely = block["component"].to_numpy(), np.zeros((2, block.num_rows), bool)
        for own, asked, common, sets in _pairs_of_block(block, "sketch"):
            size = np.array([len(x) for x in sets])
            # Sketches share at least as much as the part of them that belongs to their union's sketch.
            least = (percent - MARGIN) * np.maximum(size[own][:, None], size[asked][None, :]) / 100
            i, j = np.nonzero((common >= least) & (component[own][:, None] != component[asked][None, :]))
            padded = _padded(sets)
            for start in range(0, len(i), PAIRS):
                a, b = own[i[start:start + PAIRS]], asked[j[start:start + PAIRS]]
                both, union = _of_union(padded[a], padded[b])
                lists, _, shared = _merged(entries[a], entries[b])
                alike = (100 * both >= (percent - MARGIN) * union) & (np.where(shared, lists, FILL).min(axis=1) == value)
                likely[0, a[alike]] = likely[1, b[alike]] = True
        found = np.flatnonzero(likely.any(axis=0))
        return pa.table({"value": block["value"].take(found), "doc_id": block["doc_id"].take(found),
                         "component": component[found], "seeks": likely[0, found], "asked": likely[1, found]})
    return run


def _links_of_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links from the texts that seek a partner to one text of each other component."""
    def run(block: pa.Table) -> pa.Table:
        component, ends = block["component"].to_numpy(), [np.zeros((0, 2), np.int64)]
        for own, asked, common, sets in _pairs_of_block(block, "shingles"):
            size = np.array([len(x) for x in sets])
            alike = 100 * common.astype(np.int64) >= percent * (size[own][:, None] + size[asked][None, :] - common.astype(np.int64))
            i, j = np.nonzero(alike & (component[own][:, None] != component[asked][None, :]))
            ends.append(np.unique(np.stack([component[own[i]], component[asked[j]]], 1), axis=0))
        ends = np.unique(np.concatenate(ends), axis=0)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _in_blocks(members: DataFrame, most: int) -> DataFrame:
    """Members of lists, placed so that each text that seeks meets each that is asked in one block of their list.

    A side of a block has a load of about ``most``.
    """
    sizes = members.groupBy("value").agg(F.ceil(F.sum("load") / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows, columns = (F.transform(every, lambda i: F.struct(own.alias("row"), i.alias("column"))),
                     F.transform(every, lambda i: F.struct(i.alias("row"), own.alias("column"))))
    nowhere = F.slice(rows, 1, 0)
    return members.join(sizes, "value") \
        .withColumns({"seeking": F.when(F.col("seeks"), rows).otherwise(nowhere), "met": F.when(F.col("asked"), columns).otherwise(nowhere)}) \
        .withColumn("place", F.explode(F.array_union("seeking", "met"))) \
        .select("doc_id", "value", "component", "place", F.array_contains("seeking", F.col("place")).alias("seeks"),
                F.array_contains("met", F.col("place")).alias("asked"))


def _missed_links(texts: DataFrame, sketched: DataFrame, found: DataFrame, components: DataFrame, width: int,
                  percent: int) -> DataFrame:
    """Pairs (a, b) of components that hold similar texts, none of them a hub.

    In a list, every text outside the largest component is compared with all others, first by
    their sketches.  Full sets are compared only among texts that have a likely partner.  Lists
    of the same texts, such as those of one shared passage, are compared once.
    """
    lists = stage_table(found.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.explode("entries").alias("value"), F.coalesce("component", "doc_id").alias("component")), "lists")
    apart = lists.groupBy("value", "component").agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("doc_id")).alias("held")) \
        .groupBy("value").agg(F.max_by("component", F.struct("texts", "component")).alias("largest"),
                              F.count(F.lit(1)).alias("components"), F.sum("texts").alias("texts"), F.bit_xor("held").alias("held")) \
        .where((F.col("components") > 1) & (F.col("texts") > HUBS + 1)) \
        .groupBy("texts", "held").agg(F.min(F.struct("value", "largest")).alias("list")).select("list.*")
    members = stage_table(lists.join(apart, "value").select(
        "doc_id", "value", "component", (F.col("component") != F.col("largest")).alias("seeks"), F.lit(True).alias("asked"),
        F.lit(1).alias("load")), "members")
    facts = sketched.join(found.select("doc_id", "entries").dropDuplicates(["doc_id"]), "doc_id")
    likely = stage_table(_in_blocks(members, BLOCK_SKETCHES).join(facts, "doc_id")
                         .groupBy("value", "place").applyInArrow(_likely_of_block(percent), PLACED), "likely")
    likely = likely.groupBy("value", "doc_id").agg(F.min("component").alias("component"), F.max("seeks").alias("seeks"),
                                                   F.max("asked").alias("asked"))
    sets = stage_table(texts.join(likely.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _full_sets(width), "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]), "member_sets")
    loads = sets.select("doc_id", F.greatest(F.size("shingles"), F.lit(LEAST_SHINGLES)).alias("load"))
    return _in_blocks(likely.join(loads, "doc_id"), BLOCK_SHINGLES).join(sets, "doc_id") \
        .groupBy("value", "place").applyInArrow(_links_of_block(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of their union.  ``component_id`` is the smallest id
    reachable over links, and that document is the one ``kept``.

    Only ``doc_id`` and ``text`` of ``docs`` are read.  Documents without words, or
    without an id, are linked with nothing and kept.  Repeated rows stay repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stage_table(texts.mapInArrow(
        _sketches(width, SKETCH_SIZE),
        "doc_id bigint, size bigint, print_a bigint, print_b bigint, sketch array<bigint>"), "sketches")
    linkable = sketched.where("doc_id is not null and size > 0")
    copies = stage_table(linkable.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("original")), "copies")
    texts = texts.where("doc_id is not null")
    found = stage_table(_candidates(linkable, copies.select(F.col("original").alias("doc_id")), percent), "candidates")
    members = stage_table(linkable.join(found, "doc_id", "left_semi").select("doc_id", "sketch").dropDuplicates(["doc_id"]), "members")
    components = connected_components(_hub_links(texts, members, found, width, percent), "a", "b")
    joined = connected_components(_missed_links(texts, members, found, components, width, percent), "a", "b")
    # Texts alone in their component so far have no row in ``components``.
    components = components.join(joined.toDF("component", "whole"), "component", "full") \
        .select(F.coalesce("node", "component").alias("original"), F.coalesce("whole", "component").alias("component"))
    key = [F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col(c)).alias(c) for c in ("print_a", "print_b")]
    component = F.coalesce("component", "original", "doc_id")
    return sketched.select("doc_id", "size", *key).join(copies, ["print_a", "print_b"], "left") \
        .join(components, "original", "left") \
        .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                F.col("doc_id").eqNullSafe(component).alias("kept"))
