"""Indexing and retrieval over a vector index kept as a table.

Every retrieval takes a table of questions and is scoped by project.  Exact
top-k similarity is a blocked join: a project's questions are hashed into
blocks of bounded size, and its index points stream past each block in a task.
Matrix products score them part by part, and the block keeps the best ``k`` so far
of each question, so only these leave the task.  No row pair is ever materialised,
a hot project simply yields more blocks, and the vectors never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import collapse_spaces

DIMENSIONS = 64
RANK_DECIMALS = 12
BLOCK_ROWS = 16_384
POINTS_AT_ONCE = 4096
PAIRS_AT_ONCE = 2 ** 19

Arrays = dict[str, np.ndarray]
#: Keys of all pairs of some questions and some points; nearer points have smaller ones.
Distance = Callable[[Arrays, Arrays], np.ndarray]


def valid_vector(c: Column, dims: int = DIMENSIONS) -> Column:
    """Non-null, of the expected length and not all zero."""
    return c.isNotNull() & (F.size(c) == dims) & F.exists(c, lambda x: x != 0)


def similarity_score(dot: Column) -> Column:
    """Cosine rescaled to [0, 1]: (cosine + 1) / 2."""
    return (dot + F.lit(1.0)) / F.lit(2.0)


def _prepared(df: DataFrame, id_col: str, vec_col: str, dims: int, by: str | None = None) -> DataFrame:
    group = F.col(by).cast("string") if by else F.lit("")
    return df.where(valid_vector(F.col(vec_col), dims) & F.col("project_id").isNotNull()).select(
        F.col(id_col).alias("id"), "project_id", group.alias("__grp"), F.col(vec_col).alias("vec"))


def _gathered(questions: DataFrame, points: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of about ``block_rows`` questions, each followed by all points of its project.

    Questions are spread over their project's blocks by a hash of their id, and points are
    copied once per block.  In a partition, a block's rows stand together: first its
    questions, then the points, by group and id.  Ids travel as text.
    """
    payload = [c for c in ("vec", "code") if c in points.columns]
    key = F.col("id").cast("string")
    # Only projects of several blocks are looked up: there is at most one for every ``block_rows`` questions.
    blocks = F.broadcast(questions.groupBy("project_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("long").alias("nb"))
                         .where("nb > 1"))
    nb = F.coalesce("nb", F.lit(1).cast("long"))
    asked = questions.join(blocks, "project_id", "left").select(
        "project_id", F.pmod(F.xxhash64(key), nb).alias("block"), F.lit(False).alias("is_point"),
        F.lit("").alias("__grp"), F.lit(None).cast(points.schema["id"].dataType).alias("place"), key.alias("key"), *payload)
    met = points.where(F.col("__grp").isNotNull()).join(blocks, "project_id", "left").select(
        "project_id", F.explode(F.sequence(F.lit(0).cast("long"), nb - 1)).alias("block"),
        F.lit(True).alias("is_point"), "__grp", F.col("id").alias("place"), key.alias("key"), *payload)
    return asked.unionByName(met).repartition("project_id", "block") \
        .sortWithinPartitions("project_id", "block", "is_point", "__grp", "place").drop("place")


def _runs(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Neighbouring rows of one block, side and group; points at most ``most`` at a time."""
    key, held, size = None, [], 0
    for batch in batches:
        columns = [batch[c].to_numpy() for c in ("project_id", "block", "is_point", "__grp")]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for start, end in pairwise([0, *changes.tolist(), len(batch)]):
            while start < end:
                new = tuple(c[start] for c in columns)
                if held and (new != key or (key[2] and size >= most)):
                    yield key, pd.concat(held)
                    held, size = [], 0
                rows = min(end - start, most - size) if new[2] else end - start
                held.append(batch.iloc[start:start + rows])
                key, size, start = new, size + rows, start + rows
    if held:
        yield key, pd.concat(held)


def _arrays(rows: pd.DataFrame) -> Arrays:
    """Vectors, and sign codes if there are any, one in each row."""
    return {c: np.stack(rows[c].to_list()) for c in ("vec", "code") if c in rows}


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to unit length in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _smallest(keys: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` smallest keys of each row, in order; ties go to the earlier column."""
    row, col = np.nonzero(keys <= np.partition(keys, k - 1, axis=1)[:, k - 1:k])
    order = np.lexsort((col, keys[row, col], row))
    row, col = row[order], col[order]
    return col[np.arange(len(row)) - np.searchsorted(row, row) < k].reshape(-1, k)


def _first(k: int, owner: np.ndarray, *by: np.ndarray) -> np.ndarray:
    """Positions of the first ``k`` entries of each owner in the order of ``by``."""
    order = np.lexsort((*by[::-1], owner))
    owner = owner[order]
    return order[np.arange(len(owner)) - np.searchsorted(owner, owner) < k]


class _Nearest:
    """The points with the smallest keys so far for each question of a block, within one group of points."""

    def __init__(self, asked: Arrays, distance: Distance, most: int) -> None:
        self.asked, self.distance, self.most, self.seen = asked, distance, most, 0
        shape = len(asked["vec"]), most
        self.key, self.dot = np.full(shape, np.inf), np.zeros(shape)
        self.place, self.point = np.zeros(shape, np.int64), np.full(shape, None, object)

    def meet(self, points: np.ndarray, met: Arrays) -> None:
        """Compare all questions with some more points, which come in the order of their ids."""
        met = met | {"vec": _unit(met["vec"])}
        step = max(1, min(1024, PAIRS_AT_ONCE // len(points)))
        for start in range(0, len(self.key), step):
            part = slice(start, start + step)
            asked = {n: a[part] for n, a in self.asked.items()}
            asked["vec"] = _unit(asked["vec"])
            keys = np.concatenate([self.key[part], self.distance(asked, met)], axis=1)
            best = _smallest(keys, self.most)
            row, rank = np.nonzero(best >= self.most)
            col, before = best[row, rank] - self.most, np.minimum(best, self.most - 1)
            self.key[part] = np.take_along_axis(keys, best, 1)
            for held, new in ((self.dot, np.einsum("ij,ij->i", asked["vec"][row], met["vec"][col])),
                              (self.place, self.seen + col), (self.point, points[col])):
                kept = np.take_along_axis(held[part], before, 1)
                kept[row, rank] = new
                held[part] = kept
        self.seen += len(points)

    def best(self, questions: np.ndarray, k: int) -> pd.DataFrame:
        """Question, point and dot product of the ``k`` most similar among those held; equal ids are one question."""
        row, rank = np.nonzero(self.key < np.inf)
        key, dot, place = (a[row, rank] for a in (self.key, self.dot, self.place))
        owner = pd.factorize(questions, use_na_sentinel=False)[0][row]
        held = _first(self.most, owner, key, place)
        held = held[_first(k, owner[held], -np.round(dot[held], RANK_DECIMALS), place[held])]
        return pd.DataFrame({"question_id": questions[row[held]], "point_id": self.point[row[held], rank[held]], "dot": dot[held]})


def _search(distance: Distance, most: int, k: int, point_rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``k`` most similar of the ``most`` nearest points of each question and group.

    A block's points stream past its questions, and only a limited number of pairs is
    compared at once, so memory does not grow with the number of points.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = group = nearest = None
        for (project, number, is_point, name), rows in _runs(batches, point_rows):
            if nearest and (not is_point or (project, number, name) != (*block, group)):
                yield nearest.best(questions, k).assign(__grp=group)
                nearest = None
            if not is_point:
                block, questions, asked = (project, number), rows["key"].to_numpy(), _arrays(rows)
            elif block == (project, number):
                group, nearest = name, nearest or _Nearest(asked, distance, most)
                nearest.meet(rows["key"].to_numpy(), _arrays(rows))
        if nearest:
            yield nearest.best(questions, k).assign(__grp=group)
    return run


def _candidates(questions: DataFrame, points: DataFrame, distance: Distance, most: int, k: int, block_rows: int) -> DataFrame:
    """(__grp, question_id, point_id, score) of the ``k`` most similar among the ``most`` nearest points."""
    found = _gathered(questions, points, block_rows).mapInPandas(
        _search(distance, most, k, min(block_rows, POINTS_AT_ONCE)), "__grp string, question_id string, point_id string, dot double")
    ids = [F.col(f"{side}_id").cast(df.schema["id"].dataType).alias(f"{side}_id")
           for side, df in (("question", questions), ("point", points))]
    return found.select("__grp", *ids, similarity_score(F.col("dot")).alias("score"))


def _angle(asked: Arrays, met: Arrays) -> np.ndarray:
    """Smaller for a larger dot product."""
    keys = asked["vec"] @ met["vec"].T
    np.negative(np.round(keys, RANK_DECIMALS, out=keys), out=keys)
    return np.nan_to_num(keys, copy=False, nan=np.finfo(np.float64).max)


def similarity_top_k(questions: DataFrame, points: DataFrame, k: int = 10,
                     question_id: str = "question_id", point_id: str = "point_id",
                     vector: str = "embedding", dims: int = DIMENSIONS,
                     block_rows: int = BLOCK_ROWS, by: str | None = None) -> DataFrame:
    """The ``k`` most similar points of each question's project.

    ``points`` is already filtered to the wanted collection or metadata; with
    ``by`` (for example the collection) the ranking is per question and
    ``by`` value, so several searches share one blocked pass.  Questions and
    points take part when their vector is valid.  Score is (cosine + 1) / 2
    in double precision; ties go to the smaller point id.  Returns
    (question_id, rank, point_id, score), plus ``by`` when given.
    """
    cand = _candidates(_prepared(questions, question_id, vector, dims), _prepared(points, point_id, vector, dims, by),
                       _angle, k, k, block_rows)
    if by:
        return rank_candidates(cand, k, "__grp").withColumnRenamed("__grp", by)
    return rank_candidates(cand.drop("__grp"), k)


def rank_candidates(cand: DataFrame, k: int, *by: str) -> DataFrame:
    """Keep each question's best ``k`` by score (ties by point id) with a rank, per value of ``by``.

    The filter on ``row_number`` lets Spark keep at most ``k`` rows per
    question in each partition before the shuffle.
    """
    w = Window.partitionBy("question_id", *by).orderBy(
        F.round("score", RANK_DECIMALS).desc(), F.col("point_id").asc())
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select(*by, "question_id", F.col("rank").cast("int"), "point_id", "score")


def _bit(position: int) -> int:
    """The signed 64-bit value with only bit ``position`` set."""
    value = 1 << position
    return value - (1 << 64) if position == 63 else value


def sign_code(c: Column, dims: int = DIMENSIONS) -> Column:
    """Sign bits of a vector packed into one long per 64 dimensions.

    The expression is unrolled over the dimensions, so it compiles into the
    surrounding generated code.
    """
    words = []
    for w in range(0, dims, 64):
        acc = F.lit(0).cast("bigint")
        for d in range(w, min(dims, w + 64)):
            acc = acc.bitwiseOR(F.when(F.element_at(c, d + 1) > 0, F.lit(_bit(d - w)).cast("bigint"))
                                .otherwise(F.lit(0).cast("bigint")))
        words.append(acc)
    return F.array(*words)


def _differing_bits(asked: Arrays, met: Arrays) -> np.ndarray:
    """Hamming distance of sign codes."""
    bits = np.zeros((len(asked["code"]), len(met["code"])), np.int32)
    for own, other in zip(asked["code"].T.view(np.uint64), met["code"].T.view(np.uint64), strict=True):
        bits += np.bitwise_count(own[:, None] ^ other[None, :])
    return bits


def quantized_top_k(questions: DataFrame, points: DataFrame, k: int = 10, oversample: int = 3,
                    question_id: str = "question_id", point_id: str = "point_id",
                    vector: str = "embedding", dims: int = DIMENSIONS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate top-k: shortlist ``oversample * k`` points per question by the
    Hamming distance of sign codes, then rescore the shortlist exactly.

    Vectors travel with their codes, once per block of questions, so a block's
    shortlist is rescored where it is found and no vector is copied per pair.
    """
    q, p = (_prepared(df, key, vector, dims).withColumn("code", sign_code(F.col("vec"), dims))
            for df, key in ((questions, question_id), (points, point_id)))
    cand = _candidates(q, p, _differing_bits, k * oversample, k, block_rows)
    return rank_candidates(cand.drop("__grp"), k)


def score_filter(hits: DataFrame, threshold: float, max_size: int = 10,
                 by: str | None = None) -> DataFrame:
    """Hits scoring at least ``threshold``, best first, renumbered 1..n (at most
    ``max_size``) per question, or per question and ``by`` value."""
    kept = hits.where(F.col("score") >= threshold)
    w = Window.partitionBy("question_id", *([by] if by else [])).orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= max_size)


def meta_text(field: str, meta: str = "meta") -> Column:
    """A text field of the point's JSON metadata (null when meta or field is missing)."""
    v = F.try_variant_get(F.try_parse_json(F.col(meta)), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING",
                  F.try_variant_get(F.try_parse_json(F.col(meta)), f"$.{field}", "string")) \
        .when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def meta_is_true(field: str, meta: str = "meta") -> Column:
    """Whether a metadata field is JSON true."""
    v = F.try_variant_get(F.try_parse_json(F.col(meta)), f"$.{field}", "variant")
    return F.coalesce((F.schema_of_variant(v) == "BOOLEAN")
                      & F.try_variant_get(F.try_parse_json(F.col(meta)), f"$.{field}", "boolean"),
                      F.lit(False))


def count_documents(points: DataFrame) -> DataFrame:
    """Points, items, re-indexed items, missing vectors and last index time per
    project and collection, without any vector search."""
    per_item = points.groupBy("project_id", "collection", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("embedding").isNull()).alias("missing"),
        F.max("indexed_at").alias("last"))
    return per_item.groupBy("project_id", "collection").agg(
        F.sum("n").cast("bigint").alias("points"), F.count("item_id").alias("items"),
        F.count_if(F.col("n") > 1).alias("reindexed_items"),
        F.sum("missing").cast("bigint").alias("missing_vectors"),
        F.max("last").alias("last_indexed"))


def instruction_points(points: DataFrame) -> DataFrame:
    """Instruction points with their metadata fields and default flag."""
    return points.where(F.col("collection") == "instructions").withColumns({
        "is_default": meta_is_true("is_default"),
        "instruction_id": meta_text("instruction_id"), "instruction": meta_text("instruction")})


def retrieve_instructions(questions: DataFrame, points: DataFrame, threshold: float = 0.7,
                          k: int = 10, hits: DataFrame | None = None) -> DataFrame:
    """All global instructions of each question's project, then up to ``k``
    question-matched instructions scoring at least ``threshold``.

    ``hits`` may carry a precomputed top-k over the non-global instruction
    points (question_id, rank, point_id, score).
    """
    inst = instruction_points(points)
    defaults = inst.where("is_default").select("project_id", "point_id", "instruction_id",
                                               "instruction", "is_default")
    glob = questions.select("question_id", "project_id").join(defaults, "project_id") \
        .select("question_id", "point_id", "instruction_id", "instruction", "is_default",
                F.lit(None).cast("double").alias("score"))
    if hits is None:
        hits = similarity_top_k(questions, inst.where(~F.col("is_default")), k)
    hits = score_filter(hits, threshold, k)
    matched = hits.join(inst.select("point_id", "instruction_id", "instruction", "is_default"),
                        "point_id").select("question_id", "point_id", "instruction_id",
                                           "instruction", "is_default", "score")
    return glob.unionByName(matched)


def retrieve_tables(questions: DataFrame, points: DataFrame, k: int = 10, hits: DataFrame | None = None) -> DataFrame:
    """(question_id, table_name, rank) of the tables whose descriptions are among the ``k`` most similar.

    ``hits`` may carry a precomputed top-k over the description points.
    """
    desc = points.where(F.col("collection") == "table_descriptions")
    if hits is None:
        hits = similarity_top_k(questions, desc, k)
    return hits.select("question_id", "rank", "point_id").join(
        desc.select("point_id", meta_text("name").alias("table_name")), "point_id") \
        .groupBy("question_id", "table_name").agg(F.min("rank").alias("rank"))


def retrieve_schema(questions: DataFrame, points: DataFrame, k: int = 10,
                    hits: DataFrame | None = None) -> DataFrame:
    """Each question's top tables by description similarity with their schema chunks.

    Chunks are summarised per (project, table) before they meet the hits, so
    the join carries one row per table.  ``hits`` may carry a precomputed
    top-k over the description points.
    """
    best = retrieve_tables(questions, points, k, hits)
    content = F.try_parse_json(F.col("content"))
    kind = F.try_variant_get(content, "$.type", "string")
    chunks = points.where(F.col("collection") == "db_schema").select(
        "project_id", meta_text("name").alias("table_name"), "point_id", kind.alias("kind"),
        F.try_variant_get(content, "$.columns", "string").alias("columns"))
    per_table = chunks.groupBy("project_id", "table_name").agg(
        F.count(F.lit(1)).alias("chunks"), F.bool_or(F.col("kind") == "TABLE").alias("__header"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "TABLE_COLUMNS", F.struct(
            "point_id", F.coalesce("columns", F.lit("")).alias("c"))))), lambda s: s["c"])
        .alias("columns"))
    per_table = per_table.where(F.col("__header") & (F.size("columns") > 0)).drop("__header")
    qp = questions.select("question_id", "project_id")
    return best.join(qp, "question_id").join(per_table, ["project_id", "table_name"]) \
        .select("question_id", "table_name", F.col("rank").cast("int"), "chunks", "columns")


# --------------------------------------------------------------------------
# Embedding


def hashing_embedder(dims: int = DIMENSIONS) -> Callable[[list[str]], np.ndarray]:
    """A deterministic offline embedder: signed feature hashing of lower-cased
    words into ``dims`` buckets, scaled to unit length."""
    import zlib

    def embed(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dims), dtype=np.float32)
        for row, text in enumerate(texts):
            for word in (text or "").lower().split():
                h = zlib.crc32(word.encode("utf-8"))
                out[row, h % dims] += 1.0 if (h >> 16) & 1 else -1.0
            norm = np.linalg.norm(out[row])
            if norm > 0:
                out[row] /= norm
        return out

    return embed


def embed(df: DataFrame, text: str, embedder: Callable[[list[str]], np.ndarray],
          batch: int = 32, out: str = "embedding") -> DataFrame:
    """Embed ``text`` with a caller-supplied function, ``batch`` texts per call.

    Newlines become spaces first (a built-in expression); the function runs
    in an iterator pandas UDF, so each Python worker loads it once and feeds
    it Arrow batches cut into calls of ``batch`` texts.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in it:
            values = texts.fillna("").tolist()
            vecs: list = []
            for start in range(0, len(values), batch):
                vecs.extend(list(embedder(values[start:start + batch])))
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in vecs])

    return df.withColumn(out, _embed(collapse_spaces(F.col(text))))


def lookup_documents(points: DataFrame, where: Column | None = None) -> DataFrame:
    """Index points matching a metadata filter, every page of them, without a vector."""
    return points if where is None else points.where(where)
