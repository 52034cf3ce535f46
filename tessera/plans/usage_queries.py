"""What logged and saved SQL uses of the catalog, and what breaks when the source changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import strict_json
from tessera.operators import catalog, logs, sql_names
from tessera.session import stage_table
from tessera.sources import knowledge
from tessera.sources.tables import read_table


def _numbered(statements: DataFrame) -> DataFrame:
    """Statements with an id, written so that it stays the same."""
    return stage_table(statements.withColumn("statement_id", F.monotonically_increasing_id()), "statements")


def thread_schema_context(spark: SparkSession, root: str) -> DataFrame:
    """Per conversation thread, the models, columns and foreign keys that its SQL has used.

    A follow-up question is answered with this part of the schema in place of the whole.
    """
    statements = read_table(spark, root, "thread_responses", ["project_id", "thread_id", "sql"]).dropna(subset=["sql"]).distinct()
    return sql_names.used_schema(_numbered(statements), read_table(spark, root, "model_columns"),
                                 read_table(spark, root, "relationships"), "thread_id")


def column_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often and how recently API calls and answers used each modelled column.

    Equal statements of a project are counted first and searched once.
    """
    log = logs.distinct_calls(read_table(spark, root, "api_history"), ["project_id", "request_payload", "created_at"])
    request = F.try_variant_get(strict_json("request_payload"), "$.sql", "variant")
    calls = log.where(F.schema_of_variant(request) == "STRING").select(
        "project_id", F.try_variant_get(request, "$", "string").alias("sql"), "created_at", F.lit(1).alias("calls"), F.lit(0).alias("answers"))
    answers = read_table(spark, root, "thread_responses").where("sql is not null").select(
        "project_id", "sql", "created_at", F.lit(0).alias("calls"), F.lit(1).alias("answers"))
    statements = calls.unionByName(answers).groupBy("project_id", "sql").agg(
        F.sum("calls").alias("calls"), F.sum("answers").alias("answers"), F.max("created_at").alias("last_used"))
    return sql_names.column_usage(_numbered(statements), read_table(spark, root, "model_columns"), ["calls", "answers"], "last_used")


def broken_saved_sql(spark: SparkSession, root: str) -> DataFrame:
    """Saved pairs and views that name deleted models or columns, or columns of another type than before."""
    columns = read_table(spark, root, "model_columns")
    drift = stage_table(catalog.schema_drift(columns, read_table(spark, root, "source_columns")), "drift")
    pairs = knowledge.import_sql_pairs(read_table(spark, root, "sql_pairs")).accepted
    views = logs.view_documents(read_table(spark, root, "thread_responses")).where("sql is not null")
    statements = _numbered(pairs.select("project_id", F.lit("sql_pair").alias("kind"), F.col("pair_id").alias("item_id"), "sql")
                           .unionByName(views.select("project_id", F.lit("view").alias("kind"), F.col("view_id").cast("string").alias("item_id"), "sql")))
    gone = columns.where("not is_calculated").join(
        drift.where(F.col("change") == catalog.DELETED_TABLE).select("project_id", F.col("table_name").alias("source_table")),
        ["project_id", "source_table"], "left_semi").select("project_id", "model_name").distinct()
    hit = catalog.drift_impact(drift, columns, read_table(spark, root, "relationships")).where("kind <> 'relationship'") \
        .select(F.col("object_id").alias("column_id"), "changes")
    hit = columns.select("project_id", "model_name", "column_name", "column_id").join(hit, "column_id")
    mentions = stage_table(sql_names.mentioned_names(statements, sql_names.catalog_names(columns)), "mentions")
    models = sql_names.named_models(mentions, gone.withColumn("column_name", F.lit(None).cast("string"))) \
        .groupBy("statement_id").agg(F.sort_array(F.collect_set("model_name")).alias("deleted_models"))
    blamed = sql_names.named_columns(mentions, hit).groupBy("statement_id").agg(
        F.sort_array(F.collect_set(F.concat("model_name", F.lit("."), "column_name"))).alias("columns"),
        F.flatten(F.collect_set("changes")).alias("changes"))
    none = F.array().cast("array<string>")
    changes = F.concat(F.coalesce("changes", none), F.when(F.col("deleted_models").isNotNull(), F.array(F.lit(catalog.DELETED_TABLE))).otherwise(none))
    return statements.join(models.join(blamed, "statement_id", "full"), "statement_id").select(
        "project_id", "kind", "item_id", F.coalesce("deleted_models", none).alias("deleted_models"),
        F.coalesce("columns", none).alias("columns"), F.sort_array(F.array_distinct(changes)).alias("changes"))


#: Whether a name occurs in the column ``code``, and that column for a statement.
_CODE = r"""lower(regexp_replace(sql, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)|''[^'']*(?:''|\z)', ' ', 'g'))"""
_OCCURS = r"""regexp_matches(code, '(^|[^\p{{L}}\p{{N}}_])' || regexp_escape(lower({})) || '($|[^\p{{L}}\p{{N}}_])')"""

THREAD_SCHEMA_CONTEXT_SQL = f"""
WITH s AS (SELECT DISTINCT project_id, thread_id, {_CODE} AS code FROM thread_responses WHERE sql IS NOT NULL),
m AS (SELECT DISTINCT project_id, model_name FROM model_columns),
named AS (SELECT s.project_id, thread_id, model_name, code FROM s JOIN m USING (project_id) WHERE {_OCCURS.format('model_name')}),
v AS (SELECT * FROM model_columns WHERE NOT coalesce(is_hidden, false)),
used AS (SELECT DISTINCT n.project_id, thread_id, n.model_name, ordinal, column_id, column_name, is_calculated
         FROM named n JOIN v ON v.project_id = n.project_id AND v.model_name = n.model_name WHERE {_OCCURS.format('column_name')}),
t AS (SELECT DISTINCT project_id, thread_id, model_name FROM named),
every AS (SELECT * FROM used UNION ALL
          SELECT t.project_id, thread_id, t.model_name, ordinal, column_id, column_name, is_calculated
          FROM t LEFT JOIN v ON v.project_id = t.project_id AND v.model_name = t.model_name
          WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.project_id = t.project_id AND u.thread_id = t.thread_id AND u.model_name = t.model_name)),
r AS (SELECT DISTINCT t.project_id, t.thread_id, t.model_name, relationship_id FROM t JOIN relationships r
      ON r.project_id = t.project_id AND t.model_name IN (from_model, to_model) AND join_type <> 'MANY_TO_MANY'
      WHERE 2 = (SELECT count(*) FROM t o WHERE o.project_id = t.project_id AND o.thread_id = t.thread_id
                 AND o.model_name IN (from_model, to_model)) + CAST(from_model = to_model AS INTEGER))
SELECT project_id, thread_id, model_name,
  coalesce(list(column_name ORDER BY ordinal, column_id) FILTER (WHERE column_id IS NOT NULL), []) AS columns,
  coalesce((SELECT list(relationship_id ORDER BY relationship_id) FROM r WHERE r.project_id = e.project_id
            AND r.thread_id = e.thread_id AND r.model_name = e.model_name), []) AS foreign_keys,
  coalesce(bool_or(is_calculated), false) AS has_calculated_field
FROM every e GROUP BY project_id, thread_id, model_name
"""

COLUMN_USAGE_SQL = f"""
WITH c AS (SELECT DISTINCT id, project_id, request_payload, created_at FROM api_history),
s AS (SELECT project_id, json_extract_string(request_payload, '$.sql') AS sql, created_at, 1 AS calls, 0 AS answers FROM c
      WHERE json_valid(request_payload) AND json_type(request_payload, '$.sql') = 'VARCHAR'
      UNION ALL SELECT project_id, sql, created_at, 0, 1 FROM thread_responses WHERE sql IS NOT NULL),
g AS (SELECT project_id, {_CODE} AS code, sum(calls) AS calls, sum(answers) AS answers, max(created_at) AS last_used FROM s GROUP BY 1, 2),
m AS (SELECT DISTINCT project_id, model_name FROM model_columns),
named AS (SELECT g.*, model_name FROM g JOIN m USING (project_id) WHERE {_OCCURS.format('model_name')}),
u AS (SELECT column_id, calls, answers, last_used FROM named n JOIN model_columns c
      ON c.project_id = n.project_id AND c.model_name = n.model_name WHERE {_OCCURS.format('column_name')})
SELECT c.column_id, c.project_id, coalesce(sum(calls), 0)::BIGINT AS calls, coalesce(sum(answers), 0)::BIGINT AS answers,
  max(last_used) AS last_used FROM model_columns c LEFT JOIN u USING (column_id) GROUP BY 1, 2
"""
