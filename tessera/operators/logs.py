"""API call log, deployment log and conversation-thread operators.

The call log is append-only and may hold the same call twice (identical
rows) and late rows; every operator de-duplicates by call id before it
counts, and orders by event time rather than arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import literal, strict_json
from tessera.functions.text import trim_ws

SKETCHES_PER_TASK = 4096


def distinct_calls(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per call: copies of a call are identical rows, so a hash
    ``distinct`` over the needed ``columns`` (id included) removes them
    without sorting the log; only those columns are read and shuffled."""
    cols = list(dict.fromkeys(["id", *(columns or log.columns)]))
    return log.select(*cols).distinct()


def page_log(log: DataFrame, filters: dict, start: dt.datetime, end: dt.datetime,
             offset: int, limit: int, time_column: str = "created_at",
             order: Sequence[Column] | None = None) -> DataFrame:
    """One page of a call log, newest first, with ``total`` and ``has_more``.

    Equality ``filters`` and an inclusive time range select the calls; the
    page is taken with a sorted offset and limit (each partition keeps only its
    first ``offset + limit`` rows before the merge), and the total is one
    global count joined as a single row.
    """
    ts = F.col(time_column)
    cond = (ts >= literal(start)) & (ts <= literal(end))
    for column, value in filters.items():
        cond = cond & (F.col(column) == F.lit(value))
    matching = distinct_calls(log.where(cond))
    order = order or [ts.desc(), F.col("id").asc()]
    page = matching.orderBy(*order).offset(offset).limit(limit)
    page = page.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    total = matching.agg(F.count(F.lit(1)).alias("total"))
    out = page.crossJoin(F.broadcast(total))
    return out.withColumn("has_more", F.lit(offset + limit) < F.col("total"))


def _note(n: Column, note: str) -> Column:
    return F.parse_json(F.concat(F.lit('["'), n.cast("string"), F.lit(f' {note}"]')))


def _with_field(m: Column, key: str, value: Column) -> Column:
    """``m`` (a map of JSON values) with ``key`` replaced by ``value``."""
    return F.transform_values(m, lambda k, v: F.when(k == F.lit(key), value).otherwise(v))


def _array_size(v: Column) -> Column:
    return F.size(F.try_variant_get(v, "$", "array<variant>"))


def summarize_payloads(log: DataFrame, response: str = "response_payload") -> DataFrame:
    """Replace result records and chart data values with a note of how many were omitted.

    Each payload is parsed once into a map of JSON values (only for the two
    call types that carry arrays); counts and the rewritten text are derived
    from that column, so no payload is parsed twice.
    """
    calls = distinct_calls(log, ["api_type", response])
    is_run = F.col("api_type") == "RUN_SQL"
    is_chart = F.col("api_type") == "GENERATE_VEGA_CHART"
    obj = "map<string,variant>"
    staged = calls.withColumn("__m", F.when(
        (is_run | is_chart) & strict_json(response).isNotNull(), F.from_json(F.col(response), obj)))
    staged = staged.withColumn("__vs", F.when(is_chart, F.from_json(F.to_json(F.col("__m")["vegaSpec"]), obj)))
    staged = staged.withColumn("__d", F.from_json(F.to_json(F.col("__vs")["data"]), obj))
    staged = staged.withColumns({
        "__rn": F.when(is_run, _array_size(F.col("__m")["records"])),
        "__pn": F.when(is_chart, _array_size(F.col("__d")["values"]))})
    run_text = F.to_json(_with_field(F.col("__m"), "records", _note(F.col("__rn"), "records omitted")))
    new_data = _with_field(F.col("__d"), "values", _note(F.col("__pn"), "data points omitted"))
    new_spec = _with_field(F.col("__vs"), "data", F.parse_json(F.to_json(new_data)))
    chart_text = F.to_json(_with_field(F.col("__m"), "vegaSpec", F.parse_json(F.to_json(new_spec))))
    summary = F.when(F.col("__rn").isNotNull(), run_text) \
        .when(F.col("__pn").isNotNull(), chart_text).otherwise(F.col(response))
    return staged.select("id", "api_type", summary.alias("response_summary"),
                         F.col("__rn").cast("bigint").alias("records_omitted"),
                         F.col("__pn").cast("bigint").alias("points_omitted"))


def usage_daily(log: DataFrame) -> DataFrame:
    """Daily calls, errors, unknown statuses, error rate and mean latency per
    project and normalized API type."""
    calls = distinct_calls(log, ["project_id", "created_at", "api_type", "status_code",
                                 "duration_ms"]).where(F.col("created_at").isNotNull())
    status = F.col("status_code")
    agg = calls.groupBy("project_id", F.to_date("created_at").alias("day"),
                        F.upper(F.trim("api_type")).alias("api_type")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(status >= 400).alias("errors"),
        F.count_if(status.isNull()).alias("unknown_status"),
        F.avg("duration_ms").alias("mean_duration_ms"))
    known = F.col("calls") - F.col("unknown_status")
    return agg.select("project_id", "day", "api_type", "calls", "errors", "unknown_status",
                      F.when(known > 0, F.col("errors") / known).alias("error_rate"),
                      "mean_duration_ms")


def latency_quantiles(log: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per API type and month.

    ``percentile_approx`` keeps a bounded summary per group, so no group is
    ever sorted or collected whole; rank error is at most ``1 / accuracy`` of
    the group's calls.
    """
    calls = distinct_calls(log, ["api_type", "created_at", "duration_ms"]) \
        .where(F.col("duration_ms").isNotNull() & F.col("created_at").isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = calls.groupBy(F.upper(F.trim("api_type")).alias("api_type"),
                        F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration_ms", list(quantiles), accuracy).alias("__q"))
    return agg.select("api_type", "month", "calls",
                      *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def active_threads(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct threads (HyperLogLog++) and exact calls per project and month.

    A sketch takes kilobytes.  Calls are therefore counted apart, so that no sketch is
    kept per call, and a task sketches only some of the projects and months.
    """
    tid = trim_ws(F.col("thread_id"))
    calls = log.where(F.col("created_at").isNotNull() & F.col("thread_id").isNotNull() & (tid != "")) \
        .select("project_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "id", tid.alias("thread"))
    group = ["project_id", "month"]
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-calls.select(*group).distinct().count() // SKETCHES_PER_TASK))
    threads = calls.select(*group, "thread").distinct().repartition(tasks, *group) \
        .groupBy(*group).agg(F.approx_count_distinct("thread", rsd).alias("threads"))
    counts = calls.select(*group, "id").distinct().groupBy(*group).agg(F.count("id").alias("calls"))
    return threads.unionByName(counts, allowMissingColumns=True).groupBy(*group) \
        .agg(F.max("threads").alias("threads"), F.max("calls").alias("calls"))


def latest_status(log: DataFrame, key: str, status: str, wanted: str,
                  order: Sequence[str], value: Column) -> Column:
    """The ``value`` of the newest row with ``status == wanted`` (an aggregate)."""
    hit = F.col(status) == F.lit(wanted)
    return F.max_by(F.when(hit, value), F.when(hit, F.struct(*[F.col(c) for c in order])))


def deploy_status(deploys: DataFrame) -> DataFrame:
    """Per project, the newest successful deployment and the newest in-progress one."""
    order = ["created_at", "deploy_id"]
    agg = deploys.groupBy("project_id").agg(
        latest_status(deploys, "project_id", "status", "SUCCESS", order,
                      F.struct("deploy_id", "hash", "created_at")).alias("s"),
        latest_status(deploys, "project_id", "status", "IN_PROGRESS", order,
                      F.col("deploy_id")).alias("in_progress_deploy_id"))
    return agg.select("project_id", F.col("s.deploy_id").alias("success_deploy_id"),
                      F.col("s.hash").alias("success_hash"), F.col("s.created_at").alias("success_at"),
                      "in_progress_deploy_id")


# Status labels; this spelling is part of the stored status format.
SYNCHRONIZED = "SYNCRONIZED"
UNSYNCHRONIZED = "UNSYNCRONIZED"
IN_PROGRESS = "IN_PROGRESS"


def sync_status(deploys: DataFrame) -> DataFrame:
    """Whether each project's current manifest is the one last deployed successfully."""
    newest = F.struct("created_at", "deploy_id")
    agg = deploys.groupBy("project_id").agg(
        F.max_by(F.struct("hash", "status"), newest).alias("cur"),
        latest_status(deploys, "project_id", "status", "SUCCESS", ["created_at", "deploy_id"],
                      F.col("hash")).alias("deployed_hash"))
    status = F.when(F.col("cur.status") == IN_PROGRESS, IN_PROGRESS) \
        .when(F.lower("cur.hash") == F.lower("deployed_hash"), SYNCHRONIZED) \
        .otherwise(UNSYNCHRONIZED)
    return agg.select("project_id", F.col("cur.hash").alias("current_hash"), "deployed_hash",
                      status.alias("status"))


def thread_activity(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Answers and API calls per thread, each side aggregated on its own first."""
    sql_present = F.col("sql").isNotNull() & (trim_ws(F.col("sql")) != "")
    threads = responses.groupBy("thread_id").agg(
        F.min_by("project_id", F.struct("created_at", "response_id")).alias("project_id"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.upper("status") == "FINISHED").alias("finished"),
        F.count_if(sql_present).alias("with_sql"), F.max("created_at").alias("__r_last"))
    calls = distinct_calls(log, ["thread_id", "status_code", "created_at"]) \
        .where(F.col("thread_id").isNotNull()) \
        .groupBy(trim_ws(F.col("thread_id")).alias("__tid")).agg(
            F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code") >= 400)
            .alias("failed_calls"), F.max("created_at").alias("__c_last"))
    j = threads.join(calls, threads["thread_id"].cast("string") == calls["__tid"], "left")
    zero = F.lit(0).cast("bigint")
    return j.select("thread_id", "project_id", "responses", "finished", "with_sql",
                    F.coalesce("calls", zero).alias("calls"),
                    F.coalesce("failed_calls", zero).alias("failed_calls"),
                    F.greatest("__r_last", "__c_last").alias("last_activity"))


def conversation_history(responses: DataFrame, window: int = 10, keep: int = 5,
                         answers: DataFrame | None = None) -> DataFrame:
    """For each response, up to ``keep`` of the ``window`` preceding responses of
    its thread that carry SQL, oldest first, and the prompt they form.  With ``answers``,
    some of the responses, only these get a history.

    Responses are numbered within their thread by a distributed running count
    (so a very long thread is numbered across many tasks), each response
    looks back ``window`` positions through an equi-join on (thread,
    position), and only the at most ``window`` earlier turns of one response
    are gathered together.
    """
    from tessera.operators.relational import prefix_sum

    numbered = prefix_sum(responses.select("thread_id", "response_id", "created_at", F.lit(1).alias("__one")),
                          ["created_at", "response_id"], "__one", "__pos", partition_by=["thread_id"]).drop("__one")
    asked = numbered if answers is None else numbered.join(answers.select("response_id"), "response_id", "left_semi")
    wanted = asked.select("thread_id", "response_id", "__pos",
                             F.explode(F.sequence(F.lit(1), F.lit(window))).alias("__off")) \
        .withColumn("__target", F.col("__pos") - F.col("__off")).where(F.col("__target") >= 1)
    texts = responses.where("sql <> ''").select("response_id", "question")
    earlier = numbered.join(texts, "response_id").select(
        F.col("thread_id").alias("__t"), F.col("__pos").alias("__p"),
        F.col("response_id").alias("__rid"), F.col("question").alias("__q"))
    turns = wanted.join(earlier, (F.col("thread_id") == F.col("__t"))
                        & (F.col("__target") == F.col("__p"))) \
        .groupBy("response_id").agg(F.array_sort(F.collect_list(
            F.struct("__off", "__rid", "__q"))).alias("__turns"))
    newest = F.reverse(F.slice("__turns", 1, keep))
    out = (responses if answers is None else answers).join(turns, "response_id", "left") \
        .withColumn("__hist", F.coalesce(newest, F.array().cast(
            "array<struct<__off:int,__rid:bigint,__q:string>>")))
    qs = F.transform("__hist", lambda x: x["__q"])
    return out.select(
        "response_id", "thread_id", "project_id", "question", "sql", "view_id", "created_at",
        F.transform("__hist", lambda x: x["__rid"]).alias("history_ids"),
        qs.alias("history_questions"),
        F.array_join(F.concat(qs, F.array("question")), " ").alias("prompt"))


def view_documents(responses: DataFrame) -> DataFrame:
    """Retrieval documents for saved views: the history and question of the
    newest response carrying each view, with its SQL."""
    newest = Window.partitionBy("view_id").orderBy(F.desc("created_at"), F.desc("response_id"))
    saved = responses.where("view_id is not null").withColumn("__r", F.row_number().over(newest)).where("__r = 1").drop("__r")
    return conversation_history(responses, answers=saved).select(
        "view_id", "project_id", F.col("prompt").alias("content"), "sql")


def response_records(log: DataFrame, response: str = "response_payload") -> DataFrame:
    """The record objects inside RUN_SQL responses, one row per record.

    Returns (id, project_id, record variant); elements that are not objects
    are skipped.
    """
    calls = distinct_calls(log.where(F.upper("api_type") == "RUN_SQL"),
                           ["project_id", "api_type", response])
    arr = F.try_variant_get(strict_json(response), "$.records", "array<variant>")
    recs = calls.select("id", "project_id", F.explode(arr).alias("r"))
    return recs.where(F.schema_of_variant("r").startswith("OBJECT"))


def variant_number(v: Column, path: str) -> Column:
    """A numeric JSON field as a double; strings and other types give null."""
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") \
        | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def variant_text(v: Column, path: str) -> Column:
    """A JSON field as text: strings as they are, other scalars in JSON form."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string")) \
        .when(field.isNotNull() & ~F.is_variant_null(field), F.to_json(field))


def manifest_integrity(deploys: DataFrame) -> DataFrame:
    """Whether each deployment's stored hash is the SHA-1 of its manifest text,
    compared as lower-case hex; a mismatch means the manifest or its hash was
    altered after the deploy was recorded."""
    computed = F.sha1(F.encode(F.col("manifest"), "UTF-8"))
    return deploys.select("deploy_id", "project_id", "status", "hash",
                          computed.alias("computed_hash"),
                          F.coalesce(F.lower("hash") == computed, F.lit(False)).alias("matches"))
