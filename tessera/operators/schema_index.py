"""The catalog as typed schema documents, and DDL contexts rendered from them.

An entry is one column, foreign key, model or view with its own fields, so that types and
descriptions keep their commas.  A document holds the entries of one chunk of a model.
Tables are read from the index and rendered once, however many questions meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import split_outside_brackets
from tessera.operators.retrieval import meta_text

FIELDS = {"kind": "string", "name": "string", "data_type": "string", "is_primary_key": "boolean", "alias": "string",
          "description": "string", "expression": "string"}
ENTRY = f"struct<{','.join(f'{name}:{kind}' for name, kind in FIELDS.items())}>"


def _entry(kind: str, **fields: Column) -> list[Column]:
    return [fields.get(name, F.lit(kind if name == "kind" else None)).cast(type_).alias(name) for name, type_ in FIELDS.items()]


def schema_entries(columns: DataFrame, relationships: DataFrame, views: DataFrame, batch: int = 50) -> DataFrame:
    """(project_id, item_id, chunk_no, position and the fields of an entry) of every model and view.

    A model is a header (chunk 0) and then its visible columns and its foreign keys, as seen
    from the model, in chunks of ``batch``.  Views without SQL are left out.
    """
    models = columns.select("project_id", "model_id", "model_name").distinct()
    shown = columns.where(~F.coalesce("is_hidden", F.lit(False))).select(
        "project_id", F.col("model_id").alias("item_id"), F.lit(0).alias("part"), F.col("ordinal").cast("long").alias("first"),
        F.col("column_id").alias("second"), *_entry(
            "COLUMN", name=F.col("column_name"), data_type=F.col("data_type"), is_primary_key=F.col("is_pk"),
            alias=F.coalesce("alias", F.lit("")), description=F.coalesce("description", F.lit("")),
            expression=F.when(F.col("is_calculated"), F.col("expression"))))
    links = relationships.where("join_type <> 'MANY_TO_MANY'")

    def keys(rows: DataFrame, own: str, other: str) -> DataFrame:
        name = F.concat(F.lit("FOREIGN KEY ("), f"{own}_column", F.lit(") REFERENCES "), f"{other}_model", F.lit("("),
                        f"{other}_column", F.lit(")"))
        return rows.withColumn("model_name", F.col(f"{own}_model")).join(models, ["project_id", "model_name"]).select(
            "project_id", F.col("model_id").alias("item_id"), F.lit(1).alias("part"), F.col("relationship_id").alias("first"),
            F.lit(0).cast("long").alias("second"), *_entry("FOREIGN_KEY", name=name))

    every = shown.unionByName(keys(links, "from", "to")).unionByName(keys(links.where("from_model <> to_model"), "to", "from"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("part", "first", "second")) - 1
    numbered = every.withColumn("place", place).select(
        "project_id", "item_id", (F.floor(F.col("place") / batch) + 1).cast("int").alias("chunk_no"),
        (F.col("place") % batch + 1).cast("int").alias("position"), *FIELDS)
    start = [F.lit(0).alias("chunk_no"), F.lit(0).alias("position")]
    headers = models.select("project_id", F.col("model_id").alias("item_id"), *start, *_entry("TABLE", name=F.col("model_name")))
    saved = views.where("sql is not null").select("project_id", F.col("view_id").alias("item_id"), *start,
                                                  *_entry("VIEW", expression=F.col("sql")))
    return headers.unionByName(numbered).unionByName(saved)


def entry_documents(entries: DataFrame) -> DataFrame:
    """One index document per chunk and view: (project_id, collection, item_id, content, meta)."""
    view = F.col("kind") == "VIEW"
    chunks = entries.groupBy("project_id", view.alias("is_view"), "item_id", "chunk_no").agg(F.sort_array(F.collect_list(
        F.struct("position", F.struct(*FIELDS).alias("entry"))))["entry"].alias("entries"))
    names = entries.where("kind = 'TABLE'").select(F.lit(False).alias("is_view"), "item_id", F.col("name").alias("model_name"))
    type_ = F.when(F.col("is_view"), "VIEW").when(F.col("chunk_no") == 0, "TABLE").otherwise("TABLE_COLUMNS")
    name = F.coalesce("model_name", F.col("item_id").cast("string"))
    return chunks.join(names, ["is_view", "item_id"], "left").select(
        "project_id", F.lit("db_schema").alias("collection"), name.alias("item_id"),
        F.to_json(F.struct(type_.alias("type"), name.alias("name"), F.when(type_ == "TABLE_COLUMNS", F.col("entries")).alias("columns"),
                           F.when(F.col("is_view"), F.col("entries")[0]["expression"]).alias("statement"))).alias("content"),
        F.to_json(F.struct(F.lit("TABLE_SCHEMA").alias("type"), name.alias("name"), F.col("chunk_no").alias("chunk"))).alias("meta"))


def _from_text(columns: Column) -> Column:
    """Entries of a list of columns written as text: a name, then a type that may hold commas in brackets."""
    def entry(part: Column) -> Column:
        type_ = F.trim(F.substring(part, F.length(F.substring_index(part, " ", 1)) + 1, F.length(part)))
        key = F.upper(type_).endswith(" PRIMARY KEY")
        return F.struct(*_entry("COLUMN", name=F.substring_index(part, " ", 1), is_primary_key=key, data_type=F.when(
            key, F.substring(type_, F.lit(1), F.length(type_) - len(" PRIMARY KEY"))).otherwise(type_)))
    return F.transform(F.filter(F.transform(split_outside_brackets(columns), lambda p: F.trim(p)), lambda p: p != ""), entry)


def table_definitions(points: DataFrame) -> DataFrame:
    """(project_id, table_name, is_metric, entries) of the tables in an index, with a header and a column at least.

    Chunks may hold typed entries or text.  An entry given again by a later document counts once.
    """
    content = F.try_parse_json("content")
    chunks = points.where("collection = 'db_schema'").select(
        "project_id", meta_text("name").alias("table_name"), "point_id", F.try_variant_get(F.try_parse_json("meta"), "$.chunk", "int").alias("chunk"),
        F.try_variant_get(content, "$.type", "string").alias("type"), F.coalesce(
            F.try_variant_get(content, "$.columns", f"array<{ENTRY}>"),
            _from_text(F.try_variant_get(content, "$.columns", "string"))).alias("entries"))
    return chunks.groupBy("project_id", "table_name").agg(
        F.bool_or(F.col("type").isin("TABLE", "METRIC")).alias("header"), F.bool_or(F.col("type") == "METRIC").alias("is_metric"),
        F.array_distinct(F.flatten(F.sort_array(F.collect_list(F.when(F.col("type") == "TABLE_COLUMNS", F.struct(
            "chunk", "point_id", F.coalesce("entries", F.array().cast(f"array<{ENTRY}>")).alias("entries")))))["entries"])).alias("entries")) \
        .where("header and size(entries) > 0").drop("header")


def _lines(entry: Column) -> Column:
    """A column or key as it stands in a statement, with what is known of it in a comment above."""
    about = F.concat_ws("; ", F.when(entry["alias"] != "", entry["alias"]), F.when(entry["description"] != "", entry["description"]),
                        F.when(entry["expression"].isNotNull(), F.concat(F.lit("calculated as "), entry["expression"])))
    comment = F.when(about != "", F.concat(F.lit("-- "), F.regexp_replace(about, r"\s+", " "), F.lit("\n  "))).otherwise("")
    column = F.concat_ws(" ", entry["name"], entry["data_type"], F.when(entry["is_primary_key"], "PRIMARY KEY"))
    return F.concat(comment, F.when(entry["kind"] == "FOREIGN_KEY", entry["name"]).otherwise(column))


def create_table(name: Column, entries: Column) -> Column:
    """A CREATE TABLE statement with one column or key a line."""
    return F.concat(F.lit("CREATE TABLE "), name, F.lit(" (\n  "), F.array_join(F.transform(entries, _lines), ",\n  "), F.lit("\n);"))


def name_words(text: Column) -> Column:
    """Words of three letters or more in a question or in a column's name, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0)))


def render_context(questions: DataFrame, tables: DataFrame, definitions: DataFrame, budget_tokens: int = 100_000) -> DataFrame:
    """(question_id, context, has_calculated_field, has_metric, over_budget) for questions with retrieved ``tables``.

    A table is cut down to its keys and the columns that share a word with the question; if none
    does, it stays whole.  Tables follow each other by rank.  A token is taken as four characters.
    """
    asked = questions.select("question_id", "project_id", name_words(F.col("text")).alias("words"))
    met = tables.join(asked, "question_id").join(definitions, ["project_id", "table_name"])
    named = F.filter("entries", lambda e: (e["kind"] == "COLUMN") & F.arrays_overlap(name_words(e["name"]), F.col("words")))
    kept = F.filter("entries", lambda e: (e["kind"] != "COLUMN") | F.coalesce(e["is_primary_key"], F.lit(False))
                    | F.arrays_overlap(name_words(e["name"]), F.col("words")))
    met = met.withColumn("kept", F.when(F.size(named) > 0, kept).otherwise(F.col("entries"))).select(
        "question_id", "rank", "table_name", "is_metric", create_table(F.col("table_name"), F.col("kept")).alias("ddl"),
        F.exists("kept", lambda e: e["expression"].isNotNull()).alias("calculated"))
    return met.groupBy("question_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("rank", "table_name", "ddl")))["ddl"], "\n\n").alias("context"),
        F.bool_or("calculated").alias("has_calculated_field"), F.bool_or("is_metric").alias("has_metric")) \
        .withColumn("over_budget", F.ceil(F.length("context") / 4) > budget_tokens)
