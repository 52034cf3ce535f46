"""Index documents built from the modelled catalog.

Per model: a header chunk and batches of column and relationship entries
(schema chunks), and one description document.  Entries are numbered per
model and cut into batches with integer division, so a model's chunks come
from one grouped pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def schema_chunks(columns: DataFrame, relationships: DataFrame, batch: int = 50) -> DataFrame:
    """Header chunk 0 plus chunks of at most ``batch`` entries per model.

    Entries are the visible column names by ordinal then column id, followed
    by ``fk:<relationship_id>`` for each relationship touching the model that
    is not many-to-many, by relationship id.
    """
    models = columns.select("project_id", "model_id", "model_name").distinct()
    col_entries = columns.where(~F.coalesce(F.col("is_hidden"), F.lit(False))).select(
        "model_id", F.lit(0).alias("g"), F.col("ordinal").cast("bigint").alias("o1"),
        F.col("column_id").alias("o2"), F.col("column_name").alias("entry"))
    rels = relationships.where(F.col("join_type") != "MANY_TO_MANY")
    ends = rels.select("project_id", F.col("from_model").alias("model_name"), "relationship_id") \
        .unionByName(rels.select("project_id", F.col("to_model").alias("model_name"),
                                 "relationship_id")).distinct()
    fk_entries = ends.join(models, ["project_id", "model_name"]).select(
        "model_id", F.lit(1).alias("g"), F.col("relationship_id").alias("o1"),
        F.lit(0).cast("bigint").alias("o2"),
        F.concat(F.lit("fk:"), F.col("relationship_id").cast("string")).alias("entry"))
    entries = col_entries.unionByName(fk_entries)
    w = Window.partitionBy("model_id").orderBy("g", "o1", "o2")
    numbered = entries.withColumn("__n", F.row_number().over(w) - 1)
    chunks = numbered.groupBy("model_id", (F.floor(F.col("__n") / batch) + 1).cast("int")
                              .alias("chunk_no")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__n", "entry"))), lambda s: s["entry"])
        .alias("entries"))
    body = chunks.join(models, "model_id").select(
        "project_id", "model_id", "model_name", "chunk_no", F.lit("TABLE_COLUMNS").alias("kind"),
        "entries")
    headers = models.select("project_id", "model_id", "model_name", F.lit(0).alias("chunk_no"),
                            F.lit("TABLE").alias("kind"),
                            F.array().cast("array<string>").alias("entries"))
    return headers.unionByName(body)


def table_descriptions(columns: DataFrame) -> DataFrame:
    """One description document per model: its name and all column names in order."""
    return columns.groupBy("project_id", "model_id", "model_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "column_id", "column_name"))),
                    lambda s: s["column_name"]).alias("columns"),
        F.count(F.lit(1)).alias("column_count")) \
        .select("project_id", "model_id", "model_name", "columns", "column_count")


def description_documents(descriptions: DataFrame) -> DataFrame:
    """Table descriptions as index documents with JSON content."""
    return descriptions.select(
        "project_id", F.lit("table_descriptions").alias("collection"),
        F.col("model_name").alias("item_id"),
        F.to_json(F.struct(F.col("model_name").alias("name"), F.lit("MODEL").alias("mdl_type"),
                           F.array_join("columns", ", ").alias("columns"))).alias("content"),
        F.to_json(F.struct(F.lit("TABLE_DESCRIPTION").alias("type"),
                           F.col("model_name").alias("name"))).alias("meta"))
