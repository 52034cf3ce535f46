"""Queries over the API call log, the deployment log and conversation threads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_utc_suffix
from tessera.operators import deployments, logs
from tessera.sources.tables import read_table

PAGE = {"project_id": 1, "api_type": "RUN_SQL", "start": dt.datetime(2025, 3, 1),
        "end": dt.datetime(2025, 3, 31), "offset": 100, "limit": 50}

LOG_COLUMNS = ["id", "project_id", "api_type", "thread_id", "headers", "request_payload",
               "response_payload", "status_code", "duration_ms", "created_at", "updated_at"]


def api_log_page(spark: SparkSession, root: str) -> DataFrame:
    """One page of project 1's RUN_SQL calls in March 2025, newest first."""
    log = read_table(spark, root, "api_history")
    page = logs.page_log(log, {"project_id": PAGE["project_id"], "api_type": PAGE["api_type"]},
                         PAGE["start"], PAGE["end"], PAGE["offset"], PAGE["limit"])
    return page.select(F.col("position").cast("bigint"), *LOG_COLUMNS, "total", "has_more")


API_LOG_PAGE_SQL = """
WITH m AS (SELECT DISTINCT * FROM api_history WHERE project_id = 1 AND api_type = 'RUN_SQL'
           AND created_at >= TIMESTAMP '2025-03-01 00:00:00' AND created_at <= TIMESTAMP '2025-03-31 00:00:00'),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id ASC) AS position, count(*) OVER () AS total FROM m)
SELECT position, id, project_id, api_type, thread_id, headers, request_payload, response_payload, status_code,
       duration_ms, created_at, updated_at, total, 150 < total AS has_more
FROM r WHERE position > 100 AND position <= 150
"""


def api_payload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Logged responses with result records and chart values replaced by counts."""
    return logs.summarize_payloads(read_table(spark, root, "api_history"))


def api_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, errors, error rate and mean latency per project and API type."""
    return logs.usage_daily(read_table(spark, root, "api_history"))


API_USAGE_DAILY_SQL = """
WITH c AS (SELECT DISTINCT * FROM api_history WHERE created_at IS NOT NULL),
a AS (SELECT project_id, CAST(created_at AS DATE) AS day, upper(trim(api_type)) AS api_type,
        count(*) AS calls, count(*) FILTER (WHERE status_code >= 400) AS errors,
        count(*) FILTER (WHERE status_code IS NULL) AS unknown_status, avg(duration_ms) AS mean_duration_ms
      FROM c GROUP BY 1, 2, 3)
SELECT project_id, day, api_type, calls, errors, unknown_status,
  CASE WHEN calls - unknown_status > 0 THEN errors / (calls - unknown_status) END AS error_rate, mean_duration_ms
FROM a
"""


def api_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 call duration per API type and month."""
    return logs.latency_quantiles(read_table(spark, root, "api_history"))


def active_threads_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct conversation threads per project and month."""
    return logs.active_threads(read_table(spark, root, "api_history"))


def thread_activity(spark: SparkSession, root: str) -> DataFrame:
    """Answers and API calls per conversation thread."""
    return logs.thread_activity(read_table(spark, root, "thread_responses"),
                                read_table(spark, root, "api_history"))


THREAD_ACTIVITY_SQL = """
WITH t AS (SELECT thread_id, arg_min(project_id, (created_at, response_id)) AS project_id,
             count(*) AS responses, count(*) FILTER (WHERE upper(status) = 'FINISHED') AS finished,
             count(*) FILTER (WHERE sql IS NOT NULL AND trim(sql, E' \\t\\n\\r\\x0b\\x0c') <> '') AS with_sql,
             max(created_at) AS r_last
           FROM thread_responses GROUP BY thread_id),
c AS (SELECT trim(thread_id, E' \\t\\n\\r\\x0b\\x0c') AS tid, count(*) AS calls,
        count(*) FILTER (WHERE status_code >= 400) AS failed_calls, max(created_at) AS c_last
      FROM (SELECT DISTINCT * FROM api_history) WHERE thread_id IS NOT NULL GROUP BY 1)
SELECT t.thread_id, t.project_id, t.responses, t.finished, t.with_sql, coalesce(c.calls, 0) AS calls,
  coalesce(c.failed_calls, 0) AS failed_calls,
  CASE WHEN c.c_last IS NULL THEN t.r_last WHEN t.r_last IS NULL THEN c.c_last ELSE greatest(t.r_last, c.c_last) END AS last_activity
FROM t LEFT JOIN c ON c.tid = CAST(t.thread_id AS VARCHAR)
"""


def latest_deploy_status(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful and newest in-progress deployment per project."""
    return logs.deploy_status(read_table(spark, root, "deploy_log"))


LATEST_DEPLOY_STATUS_SQL = """
SELECT project_id,
  arg_max(deploy_id, (created_at, deploy_id)) FILTER (WHERE status = 'SUCCESS') AS success_deploy_id,
  arg_max(hash, (created_at, deploy_id)) FILTER (WHERE status = 'SUCCESS') AS success_hash,
  max(created_at) FILTER (WHERE status = 'SUCCESS') AS success_at,
  arg_max(deploy_id, (created_at, deploy_id)) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_deploy_id
FROM deploy_log GROUP BY project_id
"""


def deploy_sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Synchronized, unsynchronized or in-progress label per project."""
    return logs.sync_status(read_table(spark, root, "deploy_log"))


DEPLOY_SYNC_STATUS_SQL = """
WITH a AS (SELECT project_id, arg_max(hash, (created_at, deploy_id)) AS current_hash,
             arg_max(status, (created_at, deploy_id)) AS cur_status,
             arg_max(hash, (created_at, deploy_id)) FILTER (WHERE status = 'SUCCESS') AS deployed_hash
           FROM deploy_log GROUP BY project_id)
SELECT project_id, current_hash, deployed_hash,
  CASE WHEN cur_status = 'IN_PROGRESS' THEN 'IN_PROGRESS'
       WHEN lower(current_hash) = lower(deployed_hash) THEN 'SYNCRONIZED' ELSE 'UNSYNCRONIZED' END AS status
FROM a
"""


def conversation_history(spark: SparkSession, root: str) -> DataFrame:
    """History turns and prompt for every response."""
    out = logs.conversation_history(read_table(spark, root, "thread_responses"))
    return out.select("response_id", "thread_id", "history_ids", "history_questions", "prompt")


CONVERSATION_HISTORY_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, response_id) AS rn
           FROM thread_responses),
p AS (SELECT a.response_id, a.thread_id, a.question, b.response_id AS hid, b.question AS hq, b.rn AS brn
      FROM o a JOIN o b ON b.thread_id = a.thread_id AND b.rn < a.rn AND b.rn >= a.rn - 10
      WHERE b.sql IS NOT NULL AND b.sql <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY brn DESC) AS back FROM p),
h AS (SELECT response_id, list(hid ORDER BY brn) AS ids, list(hq ORDER BY brn) AS qs FROM k WHERE back <= 5
      GROUP BY response_id)
SELECT o.response_id, o.thread_id, coalesce(h.ids, []::BIGINT[]) AS history_ids,
  coalesce(h.qs, []::VARCHAR[]) AS history_questions,
  array_to_string(list_concat(coalesce(h.qs, []::VARCHAR[]), [o.question]), ' ') AS prompt
FROM o LEFT JOIN h ON h.response_id = o.response_id
"""


def view_documents(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval documents for saved views."""
    return logs.view_documents(read_table(spark, root, "thread_responses"))


def result_records_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Records inside logged RUN_SQL responses, totalled per project and city."""
    recs = logs.response_records(read_table(spark, root, "api_history"))
    return recs.groupBy("project_id", logs.variant_text(F.col("r"), "$.city").alias("city")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("calls"),
        F.sum(logs.variant_number(F.col("r"), "$.amount")).alias("amount_sum"))


RESULT_RECORDS_BY_CITY_SQL = """
WITH c AS (SELECT DISTINCT id, project_id, response_payload FROM api_history
           WHERE upper(api_type) = 'RUN_SQL' AND json_valid(response_payload)
             AND json_type(response_payload) = 'OBJECT'
             AND json_type(json_extract(response_payload, '$.records')) = 'ARRAY'),
r AS (SELECT id, project_id, unnest(json_extract(response_payload, '$.records[*]')) AS r FROM c)
SELECT project_id, json_extract_string(r, '$.city') AS city, count(*) AS records, count(DISTINCT id) AS calls,
  sum(CASE WHEN json_type(json_extract(r, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(r, '$.amount') AS DOUBLE) END) AS amount_sum
FROM r WHERE json_type(r) = 'OBJECT' GROUP BY 1, 2
"""

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def time_unit_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Record dates bucketed by chart time unit after dropping a UTC offset suffix."""
    recs = logs.response_records(read_table(spark, root, "api_history"))
    text = strip_utc_suffix(logs.variant_text(F.col("r"), "$.day"))
    day = F.when(text.rlike(_DATE), F.to_date(text.try_cast("timestamp_ntz")))
    dated = recs.select(day.alias("d"), logs.variant_number(F.col("r"), "$.amount").alias("a"))
    units = F.array(F.struct(F.lit("year").alias("unit"), F.trunc("d", "year").alias("bucket")),
                    F.struct(F.lit("yearmonth").alias("unit"), F.trunc("d", "month").alias("bucket")),
                    F.struct(F.lit("yearmonthdate").alias("unit"), F.col("d").alias("bucket")))
    return dated.select(F.explode(units).alias("u"), "a").groupBy(
        F.col("u.unit").alias("unit"), F.col("u.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("a").alias("amount_sum"))


TIME_UNIT_BUCKETS_SQL = """
WITH c AS (SELECT DISTINCT id, response_payload FROM api_history
           WHERE upper(api_type) = 'RUN_SQL' AND json_valid(response_payload)
             AND json_type(response_payload) = 'OBJECT'
             AND json_type(json_extract(response_payload, '$.records')) = 'ARRAY'),
r AS (SELECT unnest(json_extract(response_payload, '$.records[*]')) AS r FROM c),
d AS (SELECT TRY_CAST(regexp_replace(json_extract_string(r, '$.day'), ' UTC[+-][0-9]{2}:[0-9]{2}$', '') AS TIMESTAMP)::DATE AS d,
        CASE WHEN json_type(json_extract(r, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(r, '$.amount') AS DOUBLE) END AS a
      FROM r WHERE json_type(r) = 'OBJECT')
SELECT u.unit, CASE u.unit WHEN 'year' THEN date_trunc('year', d) WHEN 'yearmonth' THEN date_trunc('month', d)
                            ELSE d END::DATE AS bucket, count(*) AS records, sum(a) AS amount_sum
FROM d, (VALUES ('year'), ('yearmonth'), ('yearmonthdate')) u(unit) GROUP BY 1, 2
"""


VIEW_DOCUMENTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, response_id) AS rn
           FROM thread_responses),
p AS (SELECT a.response_id, b.question AS hq, b.rn AS brn
      FROM o a JOIN o b ON b.thread_id = a.thread_id AND b.rn < a.rn AND b.rn >= a.rn - 10
      WHERE a.view_id IS NOT NULL AND b.sql IS NOT NULL AND b.sql <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY brn DESC) AS back FROM p),
h AS (SELECT response_id, list(hq ORDER BY brn) AS qs FROM k WHERE back <= 5 GROUP BY response_id),
v AS (SELECT o.view_id, o.project_id, o.sql, o.created_at, o.response_id,
        array_to_string(list_concat(coalesce(h.qs, []::VARCHAR[]), [o.question]), ' ') AS content
      FROM o LEFT JOIN h ON h.response_id = o.response_id WHERE o.view_id IS NOT NULL)
SELECT view_id, arg_max(project_id, (created_at, response_id)) AS project_id,
       arg_max(content, (created_at, response_id)) AS content,
       arg_max(sql, (created_at, response_id)) AS sql
FROM v GROUP BY view_id
"""


def deploy_manifest_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment, the stored manifest hash against a fresh SHA-1 of the manifest."""
    return logs.manifest_integrity(read_table(spark, root, "deploy_log"))


DEPLOY_MANIFEST_INTEGRITY_SQL = """
SELECT deploy_id, project_id, status, hash, sha1(manifest) AS computed_hash,
       coalesce(lower(hash) = sha1(manifest), false) AS matches
FROM deploy_log
"""


def deployment_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change log of each project's semantic model, from one successful deployment to the next."""
    return deployments.deployment_changes(read_table(spark, root, "deploy_log", [
        "project_id", "deploy_id", "status", "manifest", "created_at"]))


DEPLOYMENT_CHANGES_SQL = """
WITH d AS (SELECT project_id, deploy_id, manifest, row_number() OVER (PARTITION BY project_id ORDER BY created_at, deploy_id) AS n
           FROM deploy_log WHERE status = 'SUCCESS' AND json_valid(manifest) AND json_type(manifest) = 'OBJECT'),
m0 AS (SELECT project_id, deploy_id, n, unnest(CAST(json_extract(manifest, '$.models') AS JSON[])) AS j,
         generate_subscripts(CAST(json_extract(manifest, '$.models') AS JSON[]), 1) AS i FROM d),
m AS (SELECT project_id, n, j ->> 'name' AS model, arg_min(j, i) AS j FROM m0 WHERE j ->> 'name' IS NOT NULL GROUP BY 1, 2, 3),
c0 AS (SELECT project_id, n, model, unnest(CAST(json_extract(j, '$.columns') AS JSON[])) AS k,
         generate_subscripts(CAST(json_extract(j, '$.columns') AS JSON[]), 1) AS i FROM m),
c AS (SELECT project_id, n, model, k ->> 'name' AS name, arg_min(k, i) ->> 'type' AS type FROM c0
      WHERE k ->> 'name' IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (SELECT a.project_id, a.deploy_id, b.deploy_id AS previous_deploy_id, a.n FROM d a JOIN d b ON b.project_id = a.project_id AND b.n = a.n - 1),
mo AS (SELECT p.*, m.model FROM p JOIN m ON m.project_id = p.project_id AND m.n = p.n - 1),
mn AS (SELECT p.*, m.model FROM p JOIN m ON m.project_id = p.project_id AND m.n = p.n),
kept AS (SELECT * FROM mo INTERSECT SELECT * FROM mn),
co AS (SELECT k.*, c.name, c.type FROM kept k JOIN c ON c.project_id = k.project_id AND c.n = k.n - 1 AND c.model = k.model),
cn AS (SELECT k.*, c.name, c.type FROM kept k JOIN c ON c.project_id = k.project_id AND c.n = k.n AND c.model = k.model)
SELECT project_id, deploy_id, previous_deploy_id, 'ADDED_MODEL' AS change, model AS model_name, NULL AS column_name, NULL AS old_type, NULL AS new_type
FROM (SELECT * FROM mn EXCEPT SELECT * FROM mo)
UNION ALL SELECT project_id, deploy_id, previous_deploy_id, 'REMOVED_MODEL', model, NULL, NULL, NULL FROM (SELECT * FROM mo EXCEPT SELECT * FROM mn)
UNION ALL SELECT coalesce(cn.project_id, co.project_id), coalesce(cn.deploy_id, co.deploy_id), coalesce(cn.previous_deploy_id, co.previous_deploy_id),
  CASE WHEN co.name IS NULL THEN 'ADDED_COLUMN' WHEN cn.name IS NULL THEN 'REMOVED_COLUMN' ELSE 'CHANGED_TYPE' END,
  coalesce(cn.model, co.model), coalesce(cn.name, co.name), co.type, cn.type
FROM co FULL JOIN cn ON cn.deploy_id = co.deploy_id AND cn.model = co.model AND cn.name = co.name
WHERE co.name IS NULL OR cn.name IS NULL OR lower(trim(co.type)) IS DISTINCT FROM lower(trim(cn.type))
"""
