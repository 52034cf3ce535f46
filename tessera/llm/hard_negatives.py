"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every vector is rotated into a longer one whose signs are its code.  The vector is then a
multiple of its code's direction, the stored alignment, plus a rest at right angles to it.
The inner product of a query with the direction follows from counts of common bits, and what
the rest can add is bounded by the Cauchy-Schwarz inequality.  Only where the interval so found
reaches the scores that are wanted is the inner product worked out, in whole numbers.

Queries go to the tasks in blocks of bounded size, while the vectors stay where they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.exact_search import quantized
from tessera.session import stage_table, work_path

#: Bits of a code for each component.  More make narrower intervals and longer codes.
BITS = 8
#: Bits that a query's rotated components are rounded to.
PLANES = 8
#: Queries sent to all tasks at once, and queries and vectors compared at once within a task.
QUERY_BLOCK, TILE, ROWS = 8192, 512, 1024
#: Pairs scored at once.
PAIRS = 16_384
LOWEST, HIGHEST = -2 ** 62, 2 ** 62
CODED = "vec_id bigint, label string, vector array<bigint>, code binary, length double, alignment double, rest double"


def rotation(width: int, seed: int = 17) -> np.ndarray:
    """``BITS`` random rotations of ``width`` components side by side; lengths and angles stay the same."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(BITS)]
    return np.concatenate(turns, axis=1) / BITS ** 0.5


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width``; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of rows ``i`` of ``left`` with rows ``j`` of ``right``."""
    parts = [slice(start, start + PAIRS) for start in range(0, len(i), PAIRS)]
    return np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", left[i[x]], right[j[x]]) for x in parts)])


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def encoded(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes; lengths of the signs turned back; alignments with that direction; lengths of the rests."""
    signs = vectors @ turn > 0
    back = (2.0 * signs - 1) @ turn.T
    length = np.linalg.norm(back, axis=1)
    alignment = np.einsum("ij,ij->i", vectors, back) / length
    rest = np.sqrt(np.maximum(0, np.einsum("ij,ij->i", vectors.astype(float), vectors) - alignment ** 2))
    return _packed(signs), length, alignment, rest


@dataclass
class Queries:
    """A block of queries, with the bounds of the scores that each of them wants, in one or more bands."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def prepared(self, turn: np.ndarray) -> Queries:
        """Round the rotated components to ``PLANES`` bits, and keep what that can change in a score."""
        turned = self.vectors @ turn
        self.base = turned.min(axis=1, initial=0)
        self.step = np.maximum((turned.max(axis=1, initial=0) - self.base) / (2 ** PLANES - 1), 1e-300)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.int64)
        self.rounding = np.abs(turned - self.base[:, None] - levels * self.step[:, None]).sum(axis=1)
        self.planes = [_packed(levels >> p & 1 == 1) for p in range(PLANES)]
        self.total = turned.shape[1] * self.base + levels.sum(axis=1) * self.step
        self.norm = np.linalg.norm(self.vectors.astype(float), axis=1)
        return self

    def intervals(self, rows: slice, codes: np.ndarray, length: np.ndarray, alignment: np.ndarray,
                  rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner products of some queries with coded vectors."""
        common = np.zeros((rows.stop - rows.start, len(codes)), np.int64)
        for p, plane in enumerate(self.planes):
            counts = np.zeros(common.shape, np.uint16)
            for word in range(codes.shape[1]):
                counts += np.bitwise_count(plane[rows, None, word] & codes[None, :, word])
            common += counts.astype(np.int64) << p
        ones = np.bitwise_count(codes).sum(axis=1)
        base, step, total, norm, rounding = (x[rows, None] for x in (self.base, self.step, self.total, self.norm, self.rounding))
        # A sum over signs is twice the sum over the set bits less the sum over all.
        along = (2 * (ones * base + common * step) - total) / length
        error = rounding / length
        across = np.sqrt(np.maximum(0, norm ** 2 - np.maximum(0, np.abs(along) - error) ** 2))
        middle, reach = alignment * along, np.abs(alignment) * error + rest * across
        slack = 1e-9 * norm * (np.abs(alignment) + rest) + 1e-6  # of the floating-point numbers above
        return middle - reach - slack, middle + reach + slack


def best_of_each(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each slot, in order; an id counts once, ties go to the smaller one."""
    order = np.lexsort((-scores, ids, slots))
    s, i = slots[order], ids[order]
    order = order[np.r_[True, (s[1:] != s[:-1]) | (i[1:] != i[:-1])][:len(order)]]
    order = order[np.lexsort((ids[order], -scores[order], slots[order]))]
    s = slots[order]
    first = np.flatnonzero(np.r_[True, s[1:] != s[:-1]][:len(s)])
    rank = np.arange(len(s)) - np.repeat(first, np.diff(np.r_[first, len(s)]))
    return order[rank < k]


def _search(queries: Queries, turn: np.ndarray, same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best rows of a partition for each band of each query, among those of the same or of other labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, bands = queries.prepared(turn), queries.low.shape[1]
        found = np.zeros((3, 0), np.int64)  # slot (query and band), score, id
        least = block.low.copy()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                vectors, ids = matrix(part["vector"], len(turn)), part["vec_id"].to_numpy()
                labels = np.array(part["label"].to_pylist(), object)
                codes = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint64).reshape(len(ids), -1)
                facts = [part[c].to_numpy() for c in ("length", "alignment", "rest")]
                for first in range(0, len(block.ids), TILE):
                    rows = slice(first, min(first + TILE, len(block.ids)))
                    bottom, top = block.intervals(rows, codes, *facts)
                    wanted = ((block.labels[rows, None] == labels) == same_label) & (block.ids[rows, None] != ids)
                    reached = np.zeros(wanted.shape, bool)
                    for band in range(bands):
                        reached |= (top >= least[rows, band, None]) & (bottom <= block.high[rows, band, None])
                    q, p = np.nonzero(wanted & reached)
                    q += first
                    scores = products(block.vectors, q, vectors, p)
                    new = [found]
                    for band in range(bands):
                        inside = (scores >= least[q, band]) & (scores <= block.high[q, band])
                        new.append(np.stack([q[inside] * bands + band, scores[inside], ids[p[inside]]]))
                    found = np.concatenate(new, axis=1)
                found = found[:, best_of_each(*found, k)]
                # Once a band is full, only what reaches its last score can still enter.
                slots, ends, sizes = np.unique(found[0], return_index=True, return_counts=True)
                full = sizes == k
                least.reshape(-1)[slots[full]] = found[1][ends[full] + k - 1]
        yield pa.record_batch([pa.array(block.ids[found[0] // bands]), pa.array(found[0] % bands), pa.array(found[2]),
                               pa.array(found[1])], ["query_id", "band", "vec_id", "score"])
    return run


def _best(coded: DataFrame, queries: Queries, turn: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """(query_id, band, rank, vec_id, score): the ``k`` best rows of each band of each query."""
    order = Window.partitionBy("query_id", "band").orderBy(F.desc("score"), "vec_id")
    return coded.mapInArrow(_search(queries, turn, same_label, k), "query_id bigint, band bigint, vec_id bigint, score bigint") \
        .groupBy("query_id", "band", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _bands(positives: list, ids: np.ndarray, percent: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the negatives' scores for each positive of each query; bands without a positive are empty."""
    low, high = np.full((len(ids), count), HIGHEST), np.full((len(ids), count), LOWEST)
    place = {x: i for i, x in enumerate(ids.tolist())}
    for r in positives:
        at = place[r["query_id"]], r["rank"] - 1
        low[at], high[at] = -(-percent * r["score"] // 100), r["score"]
    return low, high


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``anchors``.

    Both tables have ``vec_id``, ``embedding`` and ``label``; components count as whole numbers
    after they are multiplied by ``scale`` and rounded down, and scores are inner products, which
    must fit into 64 bits.  An anchor's positives are its best ``positives`` rows of the same label.
    For each, the best ``negatives`` rows of other labels are returned that score at most as high and
    at least ``percent`` percent of it.  Ties go to the smaller id.

    Rows without an id, a label or a vector, and those with a component that is null or not finite,
    take no part.  Shorter vectors count as ending in zeros.  A row never meets its own id, and an
    id given several times counts once for an anchor, with its best score that fits; an anchor given
    several times counts with its smallest label and vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           quantized(F.col("embedding"), scale).alias("vector")).dropna()

    spark = vectors.sparkSession
    asked = stage_table(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
                        .select("vec_id", "own.*"), "anchors")
    blocks = -(-asked.count() // QUERY_BLOCK)
    path, schema = work_path(spark, "negatives"), ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                   "positive_score bigint, negative_score bigint")
    spark.createDataFrame([], schema).write.parquet(path)
    rows = usable(vectors)
    width = max(1, *(t.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for t in (rows, asked)))
    turn = rotation(width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch["vector"], width)
            codes, *facts = encoded(whole, turn)
            yield pa.record_batch([*(batch[c] for c in ("vec_id", "label", "vector")), pa.array([c.tobytes() for c in codes], pa.binary()),
                                   *map(pa.array, facts)], ["vec_id", "label", "vector", "code", "length", "alignment", "rest"])

    coded = stage_table(rows.mapInArrow(encode, CODED), "codes") if blocks else None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = own["vec_id"].to_numpy(), np.array(own["label"].to_pylist(), object)
        whole, everything = matrix(own["vector"].combine_chunks(), width), np.zeros((len(ids), 1), np.int64)
        alike = stage_table(_best(coded, Queries(ids, labels, whole, everything + LOWEST, everything + HIGHEST), turn, True, positives),
                            "positives")
        low, high = _bands(alike.select("query_id", "rank", "score").collect(), ids, percent, positives)
        _best(coded, Queries(ids, labels, whole, low, high), turn, False, negatives).alias("n") \
            .join(alike.alias("p"), (F.col("n.query_id") == F.col("p.query_id")) & (F.col("n.band") == F.col("p.rank") - 1)) \
            .select(F.col("n.query_id").alias("anchor_id"), F.col("p.vec_id").alias("positive_id"), "n.rank",
                    F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                    F.col("n.score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
