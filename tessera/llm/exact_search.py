"""Exact nearest vectors by inner product, without sorting all scores.

Every pass scores all points against all queries in blocks and counts the scores
in ever finer histograms over the whole table, until the value of each query's
k-th best score is known.  A last pass keeps what reaches it, and ties go to the
smaller id.  Components are whole numbers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage_table

POINT_BLOCK, QUERY_BLOCK = 4096, 1024
BINS = 4096


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, whole)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _scores(queries: pd.DataFrame, points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inner products, and which of them pair a query with another row; short vectors end in zeros."""
    width = max(map(len, [*queries["vector"], *points["vector"]]))
    q, p = _matrix(queries["vector"], width), _matrix(points["vector"], width)
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(p).max(initial=0)) * width < 2 ** 53
    scores = (q.astype(float) @ p.T.astype(float)).astype(np.int64) if exact else q @ p.T
    return scores, queries["query_id"].to_numpy()[:, None] != points["point_id"].to_numpy()[None]


def _best(values: np.ndarray, k: int) -> np.ndarray:
    return -np.partition(-values, k - 1, axis=1)[:, :k] if values.shape[1] > k else values


def _histograms(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Count each query's scores by bin, as far down as its best ``k`` of the block reach."""
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(points):
            return pd.DataFrame({"query_id": [], "bin": [], "n": []})
        scores, others = _scores(queries, points)
        low, span, step = (queries[c].to_numpy()[:, None] for c in ("low", "span", "step"))
        inside = others & (scores >= low) & (scores < low + span)
        top = _best(np.where(inside, (scores - low) // step, -1), k)
        row, at = np.nonzero(top >= 0)
        found = pd.DataFrame({"query_id": queries["query_id"].to_numpy()[row], "bin": top[row, at]})
        return found.value_counts().rename("n").reset_index()
    return run


def _reaching(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Pairs that reach the query's k-th score, at most ``k`` for each query and block."""
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(points):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        scores, others = _scores(queries, points)
        row, at = np.nonzero(others & (scores >= queries["low"].to_numpy()[:, None]))
        found = pd.DataFrame({"query_id": queries["query_id"].to_numpy()[row],
                              "vec_id": points["point_id"].to_numpy()[at], "score": scores[row, at]})
        return found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)
    return run


def exact_top_k(queries: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best points of each query, its own row excepted.

    ``queries`` has ``query_id`` and ``vector``, ``points`` has ``point_id`` and ``vector``, of
    whole numbers.  Rows without an id or a vector take no part.  With fewer than ``k``
    points, all are returned.  A repeated query is asked once, with the smallest vector given
    for its id; each row of a repeated point is a point of its own.
    """
    queries = stage_table(queries.where("query_id is not null and vector is not null").groupBy("query_id")
                          .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector")), "queries")
    points = stage_table(points.where("point_id is not null and vector is not null")
                         .select("point_id", F.col("vector").cast("array<bigint>").alias("vector")), "points")
    parts = {"query": -(-queries.count() // QUERY_BLOCK), "point": -(-points.count() // POINT_BLOCK)}
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = [t.agg(F.coalesce(F.max(squares), F.lit(0.0))).first()[0] for t in (queries, points)]
    bound = int((longest[0] * longest[1]) ** 0.5) + 2

    def blocks(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side.

        Block numbers have one type on both sides: equal numbers of different types hash
        differently, so their groups would miss each other in different partitions.
        """
        return table.withColumn(own, F.pmod(F.xxhash64(f"{own}_id"), F.lit(max(1, parts[own]))).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, parts[other]) - 1)))) \
            .groupBy("query", "point")

    all_points, span = blocks(points, "point", "query"), 2 * bound + 1
    state = queries.select("query_id", F.lit(-bound).cast("bigint").alias("low"), F.lit(k).cast("bigint").alias("need"))
    while span > 1:
        step = -(-span // BINS)
        asked = queries.join(state, "query_id").withColumns(
            {"span": F.lit(span).cast("bigint"), "step": F.lit(step).cast("bigint")})
        counts = blocks(asked, "query", "point").cogroup(all_points) \
            .applyInPandas(_histograms(k), "query_id bigint, bin bigint, n bigint") \
            .groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        reached = counts.withColumn("upto", above).join(state, "query_id").where("upto >= need and upto - n < need") \
            .select("query_id", (F.col("low") + F.col("bin") * step).alias("low"),
                    (F.col("need") - F.col("upto") + F.col("n")).alias("need"))
        state, span = stage_table(reached, "thresholds"), step
    least = queries.join(state, "query_id", "left").select(
        "query_id", "vector", F.coalesce("low", F.lit(-bound)).alias("low"))
    found = blocks(least, "query", "point").cogroup(all_points) \
        .applyInPandas(_reaching(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
