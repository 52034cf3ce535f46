"""Batch generation around a caller-supplied model.

Spark does the context joins, prompt rendering, batching and the
post-processing; the model itself is a plain Python function from a list of
prompts to a list of replies, called from an iterator pandas UDF.  Replies are
written by key before anything downstream reads them, so a retried task never
asks the model twice for work that was already kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import clean_sql_reply
from tessera.session import stage_table

Model = Callable[[list[str]], list[str]]


def render_prompt(template: str, fields: Mapping[str, Column | str]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from columns (nulls as empty text)."""
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        end = rest.find("}", start + 1) if start >= 0 else -1
        if start < 0 or end < 0:
            parts.append(F.lit(rest))
            break
        if start:
            parts.append(F.lit(rest[:start]))
        name = rest[start + 1:end]
        value = fields[name]
        parts.append(F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"),
                                F.lit("")))
        rest = rest[end + 1:]
    return F.concat(*parts) if parts else F.lit("")


def generate(rows: DataFrame, prompt: Column, model: Model, batch: int = 16,
             out: str = "reply", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the model's reply to every row's prompt, ``batch`` prompts per call.

    The rows are written with their replies, so that nothing downstream asks again.
    With ``keep``, only these columns are written beside the reply.
    """
    @F.pandas_udf(T.StringType())
    def _call(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in it:
            values = prompts.fillna("").tolist()
            replies: list[str] = []
            for start in range(0, len(values), batch):
                replies.extend(model(values[start:start + batch]))
            yield pd.Series(replies, dtype="object")

    replied = rows.withColumn("prompt", prompt).withColumn(out, _call(F.col("prompt")))
    return stage_table(replied if keep is None else replied.select(*keep, out), "replies")


def clean_replies(df: DataFrame, reply: str, out: str = "cleaned_sql") -> DataFrame:
    """Unwrap a JSON ``sql`` field, strip code fences and a trailing semicolon."""
    return df.withColumn(out, clean_sql_reply(F.col(reply)))


INTENTS = ("TEXT_TO_SQL", "GENERAL", "MISLEADING_QUERY", "USER_GUIDE")


def route_questions(questions: DataFrame, history_hits: DataFrame, intents: DataFrame,
                    contexts: DataFrame) -> DataFrame:
    """Route each question.

    A history hit wins (its SQL is reused).  Otherwise the classified intent
    is followed; an unreadable or unknown intent counts as TEXT_TO_SQL, and a
    TEXT_TO_SQL question without any schema context is NO_RELEVANT_DATA.
    ``intents`` has (question_id, reply) with a JSON reply carrying
    ``intent``; ``contexts`` has one row per question with schema context.
    """
    parsed = F.upper(F.get_json_object(F.col("reply"), "$.intent"))
    intent = F.when(parsed.isin(*INTENTS), parsed).otherwise(F.lit("TEXT_TO_SQL"))
    i = intents.select("question_id", intent.alias("intent"))
    h = history_hits.select("question_id", F.col("sql").alias("history_sql"))
    c = contexts.select("question_id").distinct().withColumn("__ctx", F.lit(True))
    j = questions.select("question_id", "project_id").join(h, "question_id", "left") \
        .join(i, "question_id", "left").join(c, "question_id", "left")
    intent_col = F.coalesce(F.col("intent"), F.lit("TEXT_TO_SQL"))
    route = F.when(F.col("history_sql").isNotNull(), "HISTORY") \
        .when((intent_col == "TEXT_TO_SQL") & F.col("__ctx").isNull(), "NO_RELEVANT_DATA") \
        .otherwise(intent_col)
    return j.select("question_id", "project_id", route.alias("route"), "history_sql")


def resolve_attempts(attempts: DataFrame, max_corrections: int = 3) -> DataFrame:
    """The outcome of each question's first generation and up to
    ``max_corrections`` corrections.

    Attempts run in order; the first valid one is the answer; an invalid
    attempt that timed out stops the question; otherwise the question ends as
    NO_RELEVANT_SQL with the last attempt's error.  One window and one
    aggregate over the same key, so the attempts are shuffled once.
    """
    rows = attempts.dropDuplicates(["question_id", "attempt"]) \
        .where(F.col("attempt").between(0, max_corrections))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    stops = valid | (F.col("error_type") == "TIME_OUT")
    before = Window.partitionBy("question_id").orderBy("attempt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    considered = rows.withColumn("__stopped", F.coalesce(
        F.max(F.coalesce(stops, F.lit(False)).cast("int")).over(before), F.lit(0))) \
        .where(F.col("__stopped") == 0).withColumn("__valid", valid)
    out = considered.groupBy("question_id").agg(
        F.max_by(F.struct("attempt", "__valid", "sql", "error_type", "error"), "attempt").alias("f"),
        F.count(F.lit(1)).alias("attempts_used"))
    ok = F.col("f.__valid")
    return out.select(
        "question_id", F.when(ok, "SUCCESS").otherwise("NO_RELEVANT_SQL").alias("status"),
        F.col("f.attempt").alias("final_attempt"), F.when(ok, F.col("f.sql")).alias("sql"),
        F.when(~ok, F.col("f.error_type")).alias("error_type"),
        F.when(~ok, F.col("f.error")).alias("error"),
        F.col("attempts_used").cast("int"))


def cap_recommendations(candidates: DataFrame, group: Sequence[str], categories: int = 3,
                        per_category: int = 5) -> DataFrame:
    """Keep valid recommended questions within ``categories`` categories of
    ``per_category`` questions each, per group, in order of arrival.

    ``candidates`` has the group columns, ``category``, ``question``,
    ``valid`` and ``arrival``.  Returns kept questions with their category
    rank and position, plus one row per kept category with its shortfall.
    """
    valid = candidates.where(F.coalesce(F.col("valid"), F.lit(False)))
    first = valid.groupBy(*group, "category").agg(F.min("arrival").alias("__first"))
    ranked_cats = first.withColumn("category_rank", F.dense_rank().over(
        Window.partitionBy(*group).orderBy("__first", "category"))) \
        .where(F.col("category_rank") <= categories)
    kept = valid.join(ranked_cats, [*group, "category"])
    w = Window.partitionBy(*group, "category").orderBy("arrival", "question")
    kept = kept.withColumn("position", F.row_number().over(w)).where(F.col("position") <= per_category)
    counts = kept.groupBy(*group, "category", "category_rank").agg(F.count(F.lit(1)).alias("__n"))
    short = counts.select(*group, "category", "category_rank",
                          (F.lit(per_category) - F.col("__n")).alias("shortfall"))
    return kept.select(*group, "category", "category_rank", "position", "question") \
        .join(short, [*group, "category", "category_rank"])


def describe_columns(columns: DataFrame, model: Model, batch: int = 50) -> DataFrame:
    """Describe model columns in batches with a model and keep only replies
    naming real columns of the batch's model.

    Columns are numbered per model and cut into batches of ``batch``; each
    batch becomes one prompt listing its columns; the model answers a JSON
    list of {"name", "description"}.  Names that are not in the batch are
    dropped, and of several replies for a column the first one counts.
    """
    w = Window.partitionBy("model_id").orderBy("ordinal", "column_id")
    numbered = columns.withColumn("__b", F.floor((F.row_number().over(w) - 1) / batch))
    batches = numbered.groupBy("project_id", "model_id", "model_name", "__b").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
            "ordinal", "column_id", "column_name", "data_type"))),
            lambda s: F.concat(s["column_name"], F.lit(" "), s["data_type"])), "\n").alias("__cols"))
    prompt = F.concat(F.lit("Describe each column of model "), F.col("model_name"),
                      F.lit(" as a JSON list of {name, description}:\n"), F.col("__cols"))
    replied = generate(batches, prompt, model)
    items = replied.select("model_id", "__b", F.posexplode(F.from_json(
        "reply", "array<struct<name:string,description:string>>")).alias("place", "d"))
    items = items.groupBy("model_id", "__b", F.col("d.name").alias("column_name")) \
        .agg(F.min_by("d.description", "place").alias("description"))
    real = numbered.select("model_id", "__b", "column_name", "column_id")
    return items.join(real, ["model_id", "__b", "column_name"]).select(
        "column_id", "model_id", "column_name", "description")
