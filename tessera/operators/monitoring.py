"""What changed and what is missing: source drift over time, freshness of kept
results, and questions that no saved knowledge answers.

Every operator works on all projects at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import WHITE_SPACE, trim_ws
from tessera.operators.generation import resolve_attempts


def drift_history(snapshots: DataFrame) -> DataFrame:
    """Deleted tables, deleted columns and changed types of each check of a source,
    against the project's check before.

    A check is a distinct (project_id, captured_at).  Each listed column is seen
    twice, in its own check and as the past of the next one, so that one grouping
    compares all checks.  A column of a deleted table is not counted again, and a
    type has changed only when the checks have none in common.
    """
    listed = snapshots.groupBy("project_id", "captured_at", "table_schema", "table_name", "column_name") \
        .agg(F.collect_set(F.lower(trim_ws(F.col("data_type")))).alias("types"))
    order = Window.partitionBy("project_id").orderBy("captured_at")
    checks = snapshots.select("project_id", "captured_at").distinct() \
        .withColumn("next", F.lead("captured_at").over(order))
    none = F.lit(None).cast("array<string>")
    now = listed.withColumn("before", none).withColumnRenamed("types", "now")
    past = listed.join(checks.where("next is not null"), ["project_id", "captured_at"]) \
        .drop("captured_at").withColumnRenamed("next", "captured_at") \
        .withColumnRenamed("types", "before").withColumn("now", none)
    table = ["project_id", "captured_at", "table_schema", "table_name"]
    columns = now.unionByName(past).groupBy(*table, "column_name") \
        .agg(F.first("before", True).alias("before"), F.first("now", True).alias("now"))
    tables = columns.groupBy(*table).agg(
        F.max(F.col("now").isNotNull()).alias("present"),
        F.count_if(F.col("now").isNull()).alias("gone"),
        F.count_if(~F.arrays_overlap("before", "now")).alias("changed"))
    return tables.groupBy("project_id", "captured_at").agg(
        F.count_if(~F.col("present")).alias("deleted_tables"),
        F.sum(F.when(F.col("present"), F.col("gone")).otherwise(0)).alias("deleted_columns"),
        F.sum("changed").alias("changed_types"))


def cache_freshness(refreshes: DataFrame, loads: DataFrame) -> DataFrame:
    """Last successful refresh of each kept result, and whether an input has changed since.

    Loads are reduced to the newest one that changed rows per table before they
    meet the inputs.  Items that were never refreshed keep their row.
    """
    item = ["project_id", "item_kind", "item_id"]
    done = F.when(F.col("status") == "success", F.struct("started_at", "refresh_id", "row_count", "inputs"))
    last = refreshes.groupBy(*item).agg(F.max_by(done, F.when(
        done.isNotNull(), F.struct("started_at", "refresh_id"))).alias("last")) \
        .select(*item, F.col("last.started_at").alias("last_refresh"), F.col("last.row_count").alias("row_count"),
                F.col("last.inputs").alias("inputs"))
    newest = loads.where("rows_changed > 0").groupBy("project_id", "table_name") \
        .agg(F.max("loaded_at").alias("loaded_at"))
    changed = last.select(*item, "last_refresh", F.explode("inputs").alias("table_name")) \
        .join(newest, ["project_id", "table_name"]).where("loaded_at > last_refresh") \
        .select(*item).distinct().withColumn("changed", F.lit(True))
    return last.join(changed, item, "left").select(
        *item, "last_refresh", "row_count",
        F.when(F.col("last_refresh").isNotNull(), F.coalesce("changed", F.lit(False))).alias("inputs_changed"))


def _same_spacing(c: Column) -> Column:
    return F.regexp_replace(trim_ws(c), f"{WHITE_SPACE}+", " ")


def knowledge_gaps(asked: DataFrame, attempts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Questions of a project that never led to valid SQL and that no saved pair covers.

    ``pairs`` holds the accepted question-SQL pairs.  Texts that differ only in
    white space are one question.
    """
    outcomes = resolve_attempts(attempts).select("question_id", "status", "error_type")
    questions = asked.select("question_id", "project_id", "asked_at", _same_spacing(F.col("text")).alias("question")) \
        .join(outcomes, "question_id", "left")
    saved = pairs.select("project_id", _same_spacing(F.col("question")).alias("question")).distinct()
    return questions.groupBy("project_id", "question").agg(
        F.count(F.lit(1)).alias("askings"), F.max("asked_at").alias("last_asked"),
        F.max_by("error_type", F.struct("asked_at", "question_id")).alias("error_type"),
        F.count_if(F.col("status") == "SUCCESS").alias("answered")) \
        .where("answered = 0").drop("answered").join(saved, ["project_id", "question"], "left_anti")
