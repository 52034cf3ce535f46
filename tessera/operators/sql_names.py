"""Which tables and columns of a catalog SQL texts name.

A name occurs in a statement where it stands as a whole word outside comments and
quoted text, in any case.  No statement is compared with every name: statements and
names meet on single words, and only names of several words are then looked for in the
text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
#: Comments to the end of the line, comments in between, and quoted text.
NOT_CODE = r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'[^']*(?:'|\z)"


def code_text(sql: Column) -> Column:
    """A statement in lower case, with a space in place of comments and quoted text."""
    return F.lower(F.regexp_replace(sql, NOT_CODE, " "))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0))


def mentioned_names(statements: DataFrame, names: DataFrame) -> DataFrame:
    """(project_id, statement_id, name): names in lower case that occur in statements of their project.

    ``statements`` has project_id, statement_id and sql, ``names`` has project_id and name.
    """
    code = statements.select("project_id", "statement_id", code_text(F.col("sql")).alias("code"))
    # Every word of a name is a whole word of the text that names it; the longest is likely the rarest.
    longest = F.array_max(F.transform(_words("name"), lambda w: F.struct(F.length(w).alias("size"), w.alias("word"))))["word"]
    wanted = names.select("project_id", F.lower("name").alias("name")).where("name <> ''").distinct() \
        .withColumn("word", F.coalesce(longest, F.lit("")))
    words = code.select("project_id", "statement_id",
                        F.explode(F.array_distinct(F.concat(F.array(F.lit("")), _words("code")))).alias("word"))
    met = words.join(wanted, ["project_id", "word"])
    escaped = F.regexp_replace("name", rf"(?!{WORD}|\s)(.)", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{WORD})"), escaped, F.lit(f"(?!{WORD})"))
    several = met.where("name <> word").join(code, ["project_id", "statement_id"]).where(F.rlike("code", pattern))
    return met.where("name = word").select("project_id", "statement_id", "name") \
        .unionByName(several.select("project_id", "statement_id", "name"))


def catalog_names(columns: DataFrame) -> DataFrame:
    """(project_id, name) of all models and columns of a catalog."""
    return columns.select("project_id", F.explode(F.array("model_name", "column_name")).alias("name"))


def named_models(mentions: DataFrame, columns: DataFrame) -> DataFrame:
    """(project_id, statement_id, model_name) of the models that statements name."""
    models = columns.select("project_id", "model_name", F.lower("model_name").alias("name")).distinct()
    return mentions.join(models, ["project_id", "name"]).select("project_id", "statement_id", "model_name")


def named_columns(mentions: DataFrame, columns: DataFrame) -> DataFrame:
    """(statement_id and the columns of ``columns``): columns that statements name together with their model."""
    own = columns.withColumn("name", F.lower("column_name"))
    return named_models(mentions, columns).join(mentions, ["project_id", "statement_id"]) \
        .join(own, ["project_id", "model_name", "name"]).select("statement_id", *columns.columns)


def used_schema(statements: DataFrame, columns: DataFrame, relationships: DataFrame, owner: str) -> DataFrame:
    """The part of the catalog that the statements of each ``owner`` use, one row per owner and model.

    ``columns`` are the visible columns named beside their model, or all visible ones if none is;
    ``foreign_keys`` are the relationships between two models that the owner uses.
    """
    own = statements.select("statement_id", owner)
    mentions = mentioned_names(statements, catalog_names(columns))
    models = named_models(mentions, columns).join(own, "statement_id").select("project_id", owner, "model_name").distinct()
    visible = columns.where(~F.coalesce("is_hidden", F.lit(False))) \
        .select("project_id", "model_name", "ordinal", "column_id", "column_name", "is_calculated")
    column = F.struct("ordinal", "column_id", "column_name", "is_calculated")
    used = named_columns(mentions, visible).join(own, "statement_id") \
        .groupBy("project_id", owner, "model_name").agg(F.sort_array(F.collect_set(column)).alias("used"))
    whole = visible.groupBy("project_id", "model_name").agg(F.sort_array(F.collect_list(column)).alias("whole"))
    links = relationships.where("join_type <> 'MANY_TO_MANY'").select("project_id", "relationship_id", "from_model", "to_model")
    ends = [models.select("project_id", owner, F.col("model_name").alias(end)) for end in ("from_model", "to_model")]
    keys = links.join(ends[0], ["project_id", "from_model"]).join(ends[1], ["project_id", owner, "to_model"]) \
        .select("project_id", owner, "relationship_id", F.explode(F.array_distinct(F.array("from_model", "to_model"))).alias("model_name")) \
        .groupBy("project_id", owner, "model_name").agg(F.sort_array(F.collect_set("relationship_id")).alias("foreign_keys"))
    chosen = F.coalesce("used", "whole", F.array().cast(used.schema["used"].dataType))
    return models.join(used, ["project_id", owner, "model_name"], "left").join(whole, ["project_id", "model_name"], "left") \
        .join(keys, ["project_id", owner, "model_name"], "left").withColumn("chosen", chosen) \
        .select("project_id", owner, "model_name", F.col("chosen.column_name").alias("columns"),
                F.coalesce("foreign_keys", F.array().cast("array<bigint>")).alias("foreign_keys"),
                F.exists("chosen", lambda c: c["is_calculated"]).alias("has_calculated_field"))


def column_usage(statements: DataFrame, columns: DataFrame, counts: list[str], time: str) -> DataFrame:
    """Every column with the sum of ``counts`` and the latest ``time`` of the statements that use it."""
    mentions = mentioned_names(statements, catalog_names(columns))
    used = named_columns(mentions, columns.select("project_id", "model_name", "column_name", "column_id")) \
        .select("statement_id", "column_id").distinct().join(statements.select("statement_id", *counts, time), "statement_id") \
        .groupBy("column_id").agg(*(F.sum(c).alias(c) for c in counts), F.max(time).alias(time))
    return columns.select("column_id", "project_id").join(used, "column_id", "left").select(
        "column_id", "project_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), time)
