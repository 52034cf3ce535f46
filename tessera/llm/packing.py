"""Token sequences of fixed length, filled with whole documents.

Which documents share a sequence is planned over the histogram of lengths, which
has at most one row per length however many documents there are.  Documents then
take the planned places by their rank among those of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Words whose tokens a task remembers; fewer take less memory and more time.
CACHED_WORDS = 300_000
#: Text whose words are looked up at once; one longer text is taken whole.
TEXT_BYTES = 4_000_000


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers, by a tokenizer that ignores case.

    The tokenizer's own splitting must end a token at white space and between a
    letter or digit and punctuation after it, and must keep a run of letters whole.
    The distinct words of many texts are looked up at once.  Each is encoded once
    and remembered; words not met again are forgotten in turn.
    """

    #: Latin, Greek and Cyrillic letters whose lower case is one letter whatever surrounds them.
    LETTERS = "a-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ"
    WORD = re.compile(f"[{LETTERS}]+")
    CLOSED = rf"([0-9{LETTERS}])([!-/:-@\[-`{{-~])"

    def __init__(self, path: str, most: int = CACHED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.most, self.known = most, {}
        self.earlier: dict[str, bytes] = {}
        normal, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(self.WORD.match, map(chr, range(ord("a"), ord("ҁ") + 1)))
        self.spelled = {ord(x): split(normal(x))[0][0] for x in letters}

    def _tokens(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known, self.earlier = {}, self.known
        known, earlier, rest = self.known, self.earlier, []
        tokenize, whole, spelled = self.tokenizer.model.tokenize, self.WORD.fullmatch, self.spelled
        for word in words:
            if word in known:
                continue
            if word in earlier:
                known[word] = earlier[word]
            elif whole(word):  # a single word to the tokenizer, so only its letters need their normal form
                known[word] = array("I", [t.id for t in tokenize(word.translate(spelled))]).tobytes()
            else:
                rest.append(word)
        coded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        known.update((x, array("I", c.ids).tobytes()) for x, c in zip(rest, coded, strict=True))
        return [known[word] for word in words]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
            part = pc.fill_null(texts[start:end], "")
            plain = pc.replace_substring_regex(pc.ascii_lower(part), self.CLOSED, r"\1 \2")
            # The names of special tokens keep their case and punctuation.
            split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(part, "<|"), part, plain))
            words = split.flatten().dictionary_encode()
            known = self._tokens(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            coded = pa.array(known, pa.large_binary()).take(words.indices)
            ends = np.append(0, np.cumsum(pc.binary_length(coded).to_numpy()))[split.offsets.to_numpy()]
            ids = memoryview(coded.buffers()[2] or b"")
            for first, last in pairwise(ends.tolist()):
                yield bytes(ids[first:last])


def tokenized(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
              keep_ids: bool = True, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pieces of at most ``most`` tokens: doc_id, piece, start, length, ids, ids_crc32.

    A document is the ids of its whole text followed by ``end``; a null text counts
    as empty.  Only longer documents are cut.  ``tokenizer`` is the path of a
    ``tokenizers`` file whose pre-tokenizer splits at white space.  ``ids_crc32`` is
    the checksum of the ids as little-endian unsigned 32-bit numbers; without
    ``keep_ids`` it stands in for them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last = WordTokens(tokenizer, cached_words), np.array([end], "<u4").tobytes()
        for batch in batches:
            rows, ids = [], []
            for doc, coded in zip(batch["doc_id"].to_pylist(), coder.encode(batch["text"]), strict=True):
                coded += last
                for piece, at in enumerate(range(0, len(coded), 4 * most)):
                    part = coded[at:at + 4 * most]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(part)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)] if rows else \
                [pa.array([], t) for t in types]
            if keep_ids:
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch(columns, names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, schema)


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Lengths are taken from the longest down, and each goes into the sequence with
    the least room that still holds it.  Sequences with equal room are handled as
    one range.  Returns (length, first rank, first sequence, pieces per sequence,
    offset of the first), ordered by length and rank.
    """
    open_ranges: list[tuple[int, int, int]] = []  # room, first sequence, sequences
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_ranges, (length,))
            if at < len(open_ranges):
                room, first, many = open_ranges.pop(at)
            else:
                room, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            each = room // length
            full, rest = min(many, left // each), 0
            if full < many:
                rest = left - full * each
            places.append((length, rank, first, each, capacity - room))
            for room_now, start, n in ((room - each * length, first, full),
                                       (room - rest * length, first + full, int(rest > 0)),
                                       (room, first + full + (rest > 0), many - full - (rest > 0))):
                if n and room_now:
                    insort(open_ranges, (room_now, start, n))
            rank += full * each + rest
            left -= full * each + rest
    return sorted(places)


def _local_ranks(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the pieces of equal length within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            ordered, ranks = length[order], np.empty(len(length), np.int64)
            ranks[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(length), task)), pa.array(ranks)],
                                  [*batch.schema.names, "task", "local"])
    return run


def _places(plan: list[tuple[int, int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each piece the place planned for its length and rank."""
    table = np.array(plan, np.int64).reshape(-1, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = table[:, 0]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.empty(len(length), np.int64)
            for x in np.unique(length):
                low, high = np.searchsorted(lengths, [x, x + 1])
                own = length == x
                at[own] = low + np.searchsorted(table[low:high, 1], rank[own], side="right") - 1
            _, first_rank, sequence, each, offset = table[at].T
            nth = rank - first_rank
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(sequence + nth // each),
                                   pa.array(offset + nth % each * length)], [*kept, "sequence_id", "offset"])
    return run


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  Other columns pass through
    unchanged; ``task``, ``local``, ``rank``, ``sequence_id`` and ``offset`` must not be among them.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    ranked = stage_table(pieces.mapInArrow(_local_ranks(capacity), f"{fields}, task bigint, local bigint"), "pieces")
    groups = ranked.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage_table(groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "starts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return ranked.join(starts.select("length", "task", "before"), ["length", "task"]) \
        .select(*pieces.columns, (F.col("before") + F.col("local")).alias("rank")) \
        .mapInArrow(_places(plan_best_fit(counts, capacity)), f"{fields}, sequence_id bigint, offset bigint")
