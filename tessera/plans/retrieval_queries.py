"""Retrieval queries: similarity search, thresholds, history reuse, instructions,
schema retrieval and rendering, index documents and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import retrieval as rt
from tessera.operators import schema_index
from tessera.operators.evaluation import context_units as extract_units
from tessera.session import stage_table, work_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "asked_questions"), read_table(spark, root, "index_points")


def similarity_top_k(spark: SparkSession, root: str, collection: str = "sql_pairs",
                     k: int = 10) -> DataFrame:
    """The ten most similar points of one collection for every asked question."""
    questions, points = _inputs(spark, root)
    return rt.similarity_top_k(questions, points.where(F.col("collection") == collection), k)


_COSINE_CANDIDATES = """
WITH q AS (SELECT question_id, project_id, CAST(embedding AS DOUBLE[]) AS v FROM asked_questions
           WHERE embedding IS NOT NULL AND len(embedding) = 64 AND (list_max(embedding) <> 0 OR list_min(embedding) <> 0)),
p AS (SELECT point_id, project_id, meta, CAST(embedding AS DOUBLE[]) AS v FROM index_points
      WHERE collection = '{collection}' AND embedding IS NOT NULL AND len(embedding) = 64
        AND (list_max(embedding) <> 0 OR list_min(embedding) <> 0)),
s AS (SELECT q.question_id, p.point_id, p.meta, (list_cosine_similarity(q.v, p.v) + 1) / 2 AS score
      FROM q JOIN p ON p.project_id = q.project_id),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, point_id) AS rank FROM s)
"""

SIMILARITY_TOP_K_SQL = _COSINE_CANDIDATES.format(
    collection="sql_pairs") + """
SELECT question_id, CAST(rank AS INTEGER) AS rank, point_id, score FROM r WHERE rank <= 10
"""


def quantized_top_k(spark: SparkSession, root: str, collection: str = "sql_pairs",
                    k: int = 10) -> DataFrame:
    """Approximate top ten: sign-code shortlist of thirty, rescored exactly."""
    questions, points = _inputs(spark, root)
    return rt.quantized_top_k(questions, points.where(F.col("collection") == collection), k, 3)


def sql_pair_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Saved SQL pairs scoring at least 0.7 for each question, best first."""
    questions, points = _inputs(spark, root)
    pairs = points.where(F.col("collection") == "sql_pairs")
    hits = rt.score_filter(rt.similarity_top_k(questions, pairs, 10), 0.7, 10)
    meta = pairs.select("point_id", rt.meta_text("sql_pair_id").alias("pair_id"),
                        rt.meta_text("sql").alias("sql"))
    return hits.join(meta, "point_id").select("question_id", "rank", "point_id", "score",
                                              "pair_id", "sql")


SQL_PAIR_RETRIEVAL_SQL = _COSINE_CANDIDATES.format(
    collection="sql_pairs") + """
, f AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY rank) AS rn FROM r
        WHERE rank <= 10 AND score >= 0.7)
SELECT question_id, CAST(rn AS INTEGER) AS rank, point_id, score,
  CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.sql_pair_id') END AS pair_id,
  CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.sql') END AS sql
FROM f
"""


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """The best earlier question of the project scoring at least 0.9, with its SQL."""
    questions, points = _inputs(spark, root)
    hist = points.where(F.col("collection") == "historical_question")
    best = rt.score_filter(rt.similarity_top_k(questions, hist, 1), 0.9, 1)
    meta = hist.select("point_id", rt.meta_text("sql").alias("sql"),
                       rt.meta_text("view_id").alias("view_id"))
    return best.join(meta, "point_id").select("question_id", "point_id", "score", "sql", "view_id")


MATCH_HISTORY_SQL = _COSINE_CANDIDATES.format(
    collection="historical_question") + """
SELECT question_id, point_id, score,
  CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.sql') END AS sql,
  CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.view_id') END AS view_id
FROM r WHERE rank = 1 AND score >= 0.9
"""


def retrieve_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Global instructions plus the question-matched ones for every question."""
    questions, points = _inputs(spark, root)
    return rt.retrieve_instructions(questions, points)


def count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Index points, items, re-indexed items and missing vectors per project and collection."""
    return rt.count_documents(read_table(spark, root, "index_points"))


COUNT_DOCUMENTS_SQL = """
WITH i AS (SELECT project_id, collection, item_id, count(*) AS n, count(*) FILTER (WHERE embedding IS NULL) AS miss,
             max(indexed_at) AS last FROM index_points GROUP BY 1, 2, 3)
SELECT project_id, collection, sum(n)::BIGINT AS points, count(item_id) AS items,
  count(*) FILTER (WHERE n > 1) AS reindexed_items, sum(miss)::BIGINT AS missing_vectors, max(last) AS last_indexed
FROM i GROUP BY 1, 2
"""


def retrieve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each question's top tables with their schema chunks."""
    questions, points = _inputs(spark, root)
    return rt.retrieve_schema(questions, points, 10)


def render_context(spark: SparkSession, root: str) -> DataFrame:
    """DDL context per question from its retrieved schema, with budget and content flags."""
    questions, points = _inputs(spark, root)
    definitions = stage_table(schema_index.table_definitions(points), "definitions")
    return schema_index.render_context(questions, rt.retrieve_tables(questions, points), definitions)


def context_units(spark: SparkSession, root: str) -> DataFrame:
    """``table.column`` units that the tables retrieved for each question name in their DDL.

    Each table's statement is read once and then joined to the questions.
    """
    questions, points = _inputs(spark, root)
    tables = stage_table(schema_index.table_definitions(points).select(
        "project_id", "table_name", F.monotonically_increasing_id().alias("table_id"),
        schema_index.create_table(F.col("table_name"), F.col("entries")).alias("ddl")), "table_texts")
    units = extract_units(tables, "table_id", "ddl").groupBy("table_id").agg(
        F.sort_array(F.collect_list(F.struct("line", "unit"))).alias("units"))
    met = rt.retrieve_tables(questions, points).join(questions.select("question_id", "project_id"), "question_id") \
        .join(tables.drop("ddl").join(units, "table_id"), ["project_id", "table_name"])
    return met.select("question_id", "rank", F.explode("units").alias("u")).select("question_id", "rank", "u.line", "u.unit")


def embed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Embed index contents and question texts (32 per call) and keep the vectors by key.

    The offline hashing embedder stands in for a model; any function from a
    list of texts to vectors can be passed to the operator instead.
    """
    questions, points = _inputs(spark, root)
    texts = points.select(F.lit("index_point").alias("kind"), F.col("point_id").alias("key"),
                          F.col("content").alias("text")) \
        .unionByName(questions.select(F.lit("question").alias("kind"),
                                      F.col("question_id").cast("string").alias("key"),
                                      F.col("text")))
    embedded = rt.embed(texts, "text", rt.hashing_embedder(), batch=32)
    return write_table(embedded, work_path(spark, "embeddings"))


def quantized_recall(spark: SparkSession, root: str, collection: str = "sql_pairs",
                     k: int = 10) -> DataFrame:
    """Per project, how much of the exact top ``k`` the sign-code search returns:
    mean recall over questions, the worst question's recall, and question count."""
    questions, points = _inputs(spark, root)
    pts = points.where(F.col("collection") == collection)
    # One row per question on each side: both searches already leave a question's hits in one place.
    exact, approx = (hits.groupBy("question_id", "point_id").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy("question_id").agg(F.collect_set(F.struct("point_id", "n")).alias(name)) for name, hits in (
        ("exact", rt.similarity_top_k(questions, pts, k)), ("approx", rt.quantized_top_k(questions, pts, k, 3))))
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    times = lambda hit: total(F.transform(F.filter("approx", lambda x: x["point_id"] == hit["point_id"]), lambda x: x["n"]))
    per_q = exact.join(approx, "question_id").select("question_id", (
        total(F.transform("exact", lambda hit: hit["n"] * times(hit)))
        / total(F.transform("exact", lambda hit: hit["n"] * F.greatest(times(hit), F.lit(1))))).alias("recall"))
    per_q = per_q.join(questions.select("question_id", "project_id"), "question_id")
    return per_q.groupBy("project_id").agg(F.avg("recall").alias("mean_recall"),
                                           F.min("recall").alias("min_recall"),
                                           F.count(F.lit(1)).alias("questions"))


RETRIEVE_SCHEMA_SQL = _COSINE_CANDIDATES.format(collection="table_descriptions") + """
, hits AS (SELECT question_id, json_extract_string(meta, '$.name') AS table_name, min(rank) AS rank
           FROM r WHERE rank <= 10 AND json_valid(meta) GROUP BY 1, 2),
ch AS (SELECT project_id, json_extract_string(meta, '$.name') AS table_name, point_id,
         CASE WHEN json_valid(content) THEN json_extract_string(content, '$.type') END AS kind,
         CASE WHEN json_valid(content) THEN json_extract_string(content, '$.columns') END AS cols
       FROM index_points WHERE collection = 'db_schema' AND json_valid(meta)),
t AS (SELECT project_id, table_name, count(*) AS chunks, bool_or(kind = 'TABLE') AS header,
        list(coalesce(cols, '') ORDER BY point_id) FILTER (WHERE kind = 'TABLE_COLUMNS') AS columns
      FROM ch GROUP BY 1, 2)
SELECT h.question_id, h.table_name, CAST(h.rank AS INTEGER) AS rank, t.chunks, t.columns
FROM hits h JOIN asked_questions q ON q.question_id = h.question_id
JOIN t ON t.project_id = q.project_id AND t.table_name = h.table_name
WHERE t.header AND len(t.columns) > 0
"""

RETRIEVE_INSTRUCTIONS_SQL = _COSINE_CANDIDATES.format(collection="instructions").replace(
    "WHERE collection = 'instructions' AND",
    "WHERE collection = 'instructions' AND NOT coalesce(json_valid(meta) AND "
    "json_type(json_extract(meta, '$.is_default')) = 'BOOLEAN' AND "
    "json_extract(meta, '$.is_default')::BOOLEAN, false) AND") + """
, ins AS (SELECT point_id, project_id, json_extract_string(meta, '$.instruction_id') AS instruction_id,
            json_extract_string(meta, '$.instruction') AS instruction,
            coalesce(json_valid(meta) AND json_type(json_extract(meta, '$.is_default')) = 'BOOLEAN'
                     AND json_extract(meta, '$.is_default')::BOOLEAN, false) AS is_default
          FROM index_points WHERE collection = 'instructions')
SELECT q.question_id, i.point_id, i.instruction_id, i.instruction, i.is_default, NULL::DOUBLE AS score
FROM asked_questions q JOIN ins i ON i.project_id = q.project_id AND i.is_default
UNION ALL
SELECT r.question_id, r.point_id, i.instruction_id, i.instruction, i.is_default, r.score
FROM r JOIN ins i ON i.point_id = r.point_id WHERE r.rank <= 10 AND r.score >= 0.7
"""


def retrieval_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per project and month of asking: questions, how many a saved answer
    covers (score >= 0.9), how many of the rest get SQL-pair examples
    (score >= 0.7), and the shares of each."""
    questions, points = _inputs(spark, root)
    hist = points.where(F.col("collection") == "historical_question")
    pairs = points.where(F.col("collection") == "sql_pairs")
    reused = rt.score_filter(rt.similarity_top_k(questions, hist, 1), 0.9, 1) \
        .select("question_id").withColumn("__reused", F.lit(True))
    examples = rt.score_filter(rt.similarity_top_k(questions, pairs, 10), 0.7, 10) \
        .groupBy("question_id").agg(F.count(F.lit(1)).alias("__examples"))
    q = questions.select("question_id", "project_id",
                         F.trunc(F.to_date("asked_at"), "month").alias("month")) \
        .join(reused, "question_id", "left").join(examples, "question_id", "left")
    is_reused = F.coalesce(F.col("__reused"), F.lit(False))
    with_examples = ~is_reused & F.col("__examples").isNotNull()
    agg = q.groupBy("project_id", "month").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(is_reused).alias("reused"),
        F.count_if(with_examples).alias("with_examples"),
        F.count_if(~is_reused & F.col("__examples").isNull()).alias("generated_only"))
    return agg.withColumns({"reused_share": F.col("reused") / F.col("questions"),
                            "example_share": F.col("with_examples") / F.col("questions")})


RETRIEVAL_HIT_RATE_SQL = _COSINE_CANDIDATES.format(collection="sql_pairs") + """
, ex AS (SELECT question_id, count(*) AS n FROM r WHERE rank <= 10 AND score >= 0.7 GROUP BY 1),
hq AS (SELECT question_id, project_id, CAST(embedding AS DOUBLE[]) AS v FROM asked_questions
       WHERE embedding IS NOT NULL AND len(embedding) = 64 AND (list_max(embedding) <> 0 OR list_min(embedding) <> 0)),
hp AS (SELECT point_id, project_id, CAST(embedding AS DOUBLE[]) AS v FROM index_points
       WHERE collection = 'historical_question' AND embedding IS NOT NULL AND len(embedding) = 64
         AND (list_max(embedding) <> 0 OR list_min(embedding) <> 0)),
hs AS (SELECT DISTINCT hq.question_id FROM hq JOIN hp ON hp.project_id = hq.project_id
       WHERE (list_cosine_similarity(hq.v, hp.v) + 1) / 2 >= 0.9),
a AS (SELECT a.project_id, CAST(date_trunc('month', a.asked_at) AS DATE) AS month,
        hs.question_id IS NOT NULL AS reused, ex.n IS NOT NULL AS has_ex
      FROM asked_questions a LEFT JOIN hs ON hs.question_id = a.question_id
      LEFT JOIN ex ON ex.question_id = a.question_id)
SELECT project_id, month, count(*) AS questions, count(*) FILTER (WHERE reused) AS reused,
  count(*) FILTER (WHERE NOT reused AND has_ex) AS with_examples,
  count(*) FILTER (WHERE NOT reused AND NOT has_ex) AS generated_only,
  count(*) FILTER (WHERE reused) / count(*) AS reused_share,
  count(*) FILTER (WHERE NOT reused AND has_ex) / count(*) AS example_share
FROM a GROUP BY 1, 2
"""
