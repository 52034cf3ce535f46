"""Structured Streaming jobs that keep tables current as inputs arrive.

All three jobs use ``foreachBatch`` with writes keyed by batch id, so a batch
replayed after a failure overwrites exactly what its first attempt wrote,
and a restart from the checkpoint continues where the last committed batch
ended.  The final tables equal the batch computation over all input:

* API usage: each call id is stored once (first arrival), partitioned by the
  month of its creation time; a batch only re-aggregates the months it
  touched, so late rows land in their own day and repeated ids never count
  twice.
* Dashboard metric: per-batch partial aggregates by hour and event type are
  stored by batch and month; touched months are re-merged from their partials.
  Nothing is dropped behind a watermark, so late rows are never lost.
* Knowledge index: the current version of every pair and instruction is
  kept as a state table, split into parts by a hash of the item.  Each batch
  rewrites only the parts it touches, with their documents, and a small table
  per version names the batch that last wrote each part.
"""

from __future__ import annotations

import datetime as dt
import traceback
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.scalars import truncate
from tessera.functions.text import trim_ws
from tessera.operators import logs
from tessera.session import work_path
from tessera.sources import knowledge as kn
from tessera.sources.tables import read_table


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream; ``path`` is a folder or a glob of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the table file ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parq[u]et"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(query_df: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------
# API usage


@dataclass(frozen=True)
class UsageStore:
    """Where the usage job keeps its call store and its usage table."""

    root: str

    @property
    def calls(self) -> str:
        return f"{self.root}/calls"

    @property
    def usage(self) -> str:
        return f"{self.root}/usage"


#: Files, and so tasks, over which the calls of a month are spread.
MONTH_FILES = 8
USAGE_COLUMNS = ["project_id", "created_at", "api_type", "status_code", "duration_ms"]


def usage_batch(store: UsageStore):
    """The ``foreachBatch`` handler of the usage job.

    Stored calls are partitioned by batch and month of creation; a batch
    re-aggregates only the months it touched (dynamic partition overwrite).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        calls = logs.distinct_calls(batch.where(F.col("created_at").isNotNull()), USAGE_COLUMNS) \
            .withColumn("month", F.trunc(F.to_date("created_at"), "month"))
        months = calls.select("month").distinct()
        schema = T.StructType([*calls.schema.fields, T.StructField("batch_id", T.LongType())])
        if _exists(spark, store.calls):
            earlier = spark.read.schema(schema).parquet(store.calls).where(F.col("batch_id") < batch_id) \
                .join(months, "month", "left_semi").select("id", "month")
            calls = calls.join(earlier, ["id", "month"], "left_anti")
        calls.repartition("month", F.pmod(F.xxhash64("id"), F.lit(MONTH_FILES))).write.mode("overwrite").partitionBy("month") \
            .parquet(f"{store.calls}/batch_id={batch_id}")
        stored = spark.read.schema(schema).parquet(store.calls).join(months, "month", "left_semi")
        usage = logs.usage_daily(stored.drop("batch_id")) \
            .withColumn("month", F.trunc("day", "month"))
        usage.repartition("month").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store.usage)
    return handle


def start_api_usage(spark: SparkSession, source: DataFrame, store: UsageStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the usage job over a stream of call-log rows."""
    return _run(source, usage_batch(store), checkpoint, available_now)


def read_usage(spark: SparkSession, store: UsageStore) -> DataFrame:
    return spark.read.parquet(store.usage).select(
        "project_id", "day", "api_type", "calls", "errors", "unknown_status", "error_rate",
        "mean_duration_ms")


def api_usage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily API usage kept current from the call log read as a stream."""
    schema = read_table(spark, root, "api_history").schema
    base = work_path(spark, "api_usage_stream")
    store = UsageStore(f"{base}/out")
    q = start_api_usage(spark, stream_source(spark, table_glob(root, "api_history"), schema),
                        store, f"{base}/checkpoint")
    q.awaitTermination()
    return read_usage(spark, store)


# --------------------------------------------------------------------------
# Dashboard metric


@dataclass(frozen=True)
class MetricStore:
    """Where the dashboard job keeps partials, the metric and its refresh log."""

    root: str

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def metric(self) -> str:
        return f"{self.root}/metric"

    @property
    def log(self) -> str:
        return f"{self.root}/refresh_log"


def hourly_partials(events: DataFrame) -> DataFrame:
    """Mergeable partial aggregates per hour and event type."""
    rows = events.where(F.col("ts").isNotNull()).withColumn("hour", truncate("ts", "hour"))
    return rows.groupBy("hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"),
        F.count("value").alias("value_n"), F.max("value").alias("value_max")) \
        .withColumn("month", F.trunc(F.to_date("hour"), "month"))


def merge_partials(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("month", "hour", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("value_sum").alias("value_sum"),
        F.sum("value_n").alias("value_n"), F.max("value_max").alias("value_max"))
    return merged.withColumn("value_sum", F.when(F.col("value_n") > 0, F.col("value_sum"))) \
        .drop("value_n")


def dashboard_batch(store: MetricStore):
    """The ``foreachBatch`` handler of the dashboard job; logs every refresh."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            part = hourly_partials(batch)
            part.repartition("month").write.mode("overwrite").partitionBy("month") \
                .parquet(f"{store.partials}/batch_id={batch_id}")
            months = part.select("month").distinct()
            schema = T.StructType([*part.schema.fields, T.StructField("batch_id", T.LongType())])
            stored = spark.read.schema(schema).parquet(store.partials).join(months, "month", "left_semi")
            merge_partials(stored.drop("batch_id")).repartition("month").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store.metric)
            status, error = "SUCCEEDED", None
        except Exception:
            status, error = "FAILED", traceback.format_exc(limit=3)
        log = spark.createDataFrame(
            [(batch_id, started, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, error)],
            "batch_id long, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
            "error string")
        log.write.mode("overwrite").parquet(f"{store.log}/batch={batch_id}")
        if status == "FAILED":
            raise RuntimeError(f"dashboard refresh of batch {batch_id} failed:\n{error}")
    return handle


def start_dashboard(spark: SparkSession, source: DataFrame, store: MetricStore, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the dashboard job over a stream of events."""
    return _run(source, dashboard_batch(store), checkpoint, available_now)


def read_metric(spark: SparkSession, store: MetricStore) -> DataFrame:
    return spark.read.parquet(store.metric).select("hour", "event_type", "events", "value_sum",
                                                   "value_max")


def dashboard_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event metric kept current from the event stream."""
    schema = read_table(spark, root, "events").schema
    base = work_path(spark, "dashboard_stream")
    store = MetricStore(f"{base}/out")
    q = start_dashboard(spark, stream_source(spark, table_glob(root, "events"), schema), store,
                        f"{base}/checkpoint")
    q.awaitTermination()
    return read_metric(spark, store)


HOURLY_EVENT_METRIC_SQL = """
SELECT date_trunc('hour', ts) AS hour, event_type, count(*) AS events, sum(value) AS value_sum,
       max(value) AS value_max
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Knowledge index


@dataclass(frozen=True)
class KnowledgeStore:
    """Versioned state and documents of one knowledge feed, in ``parts`` parts (fixed for a store)."""

    root: str
    kind: str
    parts: int = 32

    def folder(self, table: str) -> str:
        return f"{self.root}/{self.kind}/{table}"

    def path(self, table: str, version: int) -> str:
        return f"{self.folder(table)}/v={version:012d}"

    def part(self, item: str) -> Column:
        """The part that holds an item, by its project and trimmed id."""
        return F.pmod(F.xxhash64("project_id", trim_ws(F.coalesce(item, F.lit("")))), F.lit(self.parts)).cast("int")


def _owners(spark: SparkSession, store: KnowledgeStore, before: int | None = None) -> dict[int, int]:
    """The version that last wrote each part, as of the newest complete version (below ``before``)."""
    done = [v for v in _versions(spark, store.folder("parts")) if before is None or v < before]
    return {r.part: r.version for r in spark.read.parquet(store.path("parts", done[-1])).collect()} if done else {}


def _read_parts(spark: SparkSession, store: KnowledgeStore, table: str, owners: dict[int, int], schema: T.StructType) -> DataFrame:
    """The rows of each part from the version that owns it; other folders are not read."""
    owned = F.lit(False)
    for version in sorted(set(owners.values())):
        owned |= (F.col("v") == version) & F.col("part").isin([p for p, v in owners.items() if v == version])
    layout = T.StructType([*schema.fields, T.StructField("v", T.LongType()), T.StructField("part", T.IntegerType())])
    return spark.read.schema(layout).option("basePath", store.folder(table)) \
        .parquet(*[store.path(table, v) for v in sorted(set(owners.values()))]).where(owned).select(*schema.names)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed versions under ``folder`` (those with a success marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


KINDS = {
    "sql_pairs": ("pair_id", "sql", kn.import_sql_pairs, kn.pair_documents),
    "instructions": ("instruction_id", "instruction", kn.import_instructions,
                     kn.instruction_documents),
}


DOCUMENT_SCHEMA = T.StructType([T.StructField(name, kind()) for name, kind in [
    ("collection", T.StringType), ("project_id", T.LongType), ("item_id", T.StringType), ("question", T.StringType),
    ("sql", T.StringType), ("instruction", T.StringType), ("is_default", T.BooleanType)]])


def knowledge_batch(store: KnowledgeStore):
    """The ``foreachBatch`` handler: merge the batch into the parts it touches and write those
    parts and their documents as version ``batch_id``.

    The table of owners is written last, so a version counts only once it is complete, and
    a replayed batch starts from the version before it.
    """
    id_col, text_col, importer, documents = KINDS[store.kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = {r.part for r in batch.select(store.part(id_col).alias("part")).distinct().collect()}
        owners = _owners(spark, store, before=batch_id)
        old, rows = {p: v for p, v in owners.items() if p in touched}, batch
        if old:
            rows = batch.unionByName(_read_parts(spark, store, "state", old, batch.schema))
        current, _ = kn.current_versions(rows, id_col, text_col)
        _write_parts(current.select(*batch.columns), store.part(id_col), store.path("state", batch_id))
        new = dict.fromkeys(touched, batch_id)
        if new:
            state = _read_parts(spark, store, "state", new, batch.schema)
            _write_parts(documents(importer(state).accepted), store.part("item_id"), store.path("docs", batch_id))
        spark.createDataFrame(list((owners | new).items()), "part int, version long") \
            .coalesce(1).write.mode("overwrite").parquet(store.path("parts", batch_id))
    return handle


def _write_parts(rows: DataFrame, part: Column, path: str) -> None:
    rows.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)


def start_knowledge(spark: SparkSession, source: DataFrame, store: KnowledgeStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) index maintenance for one feed."""
    return _run(source, knowledge_batch(store), checkpoint, available_now)


def read_documents(spark: SparkSession, store: KnowledgeStore) -> DataFrame | None:
    """The documents of the newest complete version; None before the first batch."""
    owners = _owners(spark, store)
    return _read_parts(spark, store, "docs", owners, DOCUMENT_SCHEMA) if owners else None


def knowledge_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval documents of SQL pairs and instructions kept current from both feeds."""
    base = work_path(spark, "knowledge_stream")
    out = []
    for kind in ("sql_pairs", "instructions"):
        schema = read_table(spark, root, kind).schema
        store = KnowledgeStore(f"{base}/out", kind)
        q = start_knowledge(spark, stream_source(spark, table_glob(root, kind), schema), store,
                            f"{base}/checkpoint/{kind}")
        q.awaitTermination()
        docs = read_documents(spark, store)
        if docs is not None:
            out.append(docs)
    result = out[0]
    for d in out[1:]:
        result = result.unionByName(d)
    return result.select("collection", "project_id", "item_id", "question", "sql", "instruction",
                         "is_default")
