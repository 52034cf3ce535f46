"""Generation queries: prompts and replies, reply cleanup, routing, attempt
outcomes and the end-to-end question batch.  Functions that call a model take
it as an argument; any function from prompts to replies will do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import generation as gen
from tessera.operators import logs, retrieval as rt, schema_index
from tessera.session import stage_table, work_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

SQL_TEMPLATE = ("Write one SQL query over these tables that answers the question in the last line.\n\n{context}\n\n"
                "It continues a conversation in which the user asked, oldest first:\n{history}\n\n{question}\n")
BATCH_TEMPLATE = ("Write one SQL query over these tables that answers the question in the last line.\n\n{context}\n\n"
                  "Queries that answered similar questions:\n{examples}\n\nThe project asks you to observe:\n{instructions}\n\n{question}\n")
INTENT_TEMPLATE = ("Classify the intent of this question as TEXT_TO_SQL, GENERAL, MISLEADING_QUERY "
                   "or USER_GUIDE and answer in JSON with an intent field: {question}")


def clean_replies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned SQL of every recorded generation attempt."""
    attempts = read_table(spark, root, "sql_attempts").dropDuplicates(["question_id", "attempt"])
    return gen.clean_replies(attempts, "sql").select("question_id", "attempt", "cleaned_sql")


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome of each question's generation and corrections."""
    return gen.resolve_attempts(read_table(spark, root, "sql_attempts"))


RESOLVE_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT ON (question_id, attempt) * FROM sql_attempts WHERE attempt BETWEEN 0 AND 3),
s AS (SELECT *, coalesce(valid, false) AS v,
        coalesce(max(CASE WHEN coalesce(valid, false) OR error_type = 'TIME_OUT' THEN 1 ELSE 0 END)
          OVER (PARTITION BY question_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped
      FROM a),
c AS (SELECT * FROM s WHERE stopped = 0),
f AS (SELECT question_id, arg_max(attempt, attempt) AS fa, arg_max(v, attempt) AS fv, arg_max(sql, attempt) AS fs,
        arg_max(error_type, attempt) AS fe, arg_max(error, attempt) AS ferr, count(*) AS used
      FROM c GROUP BY question_id)
SELECT question_id, CASE WHEN fv THEN 'SUCCESS' ELSE 'NO_RELEVANT_SQL' END AS status, fa AS final_attempt,
  CASE WHEN fv THEN fs END AS sql, CASE WHEN NOT fv THEN fe END AS error_type,
  CASE WHEN NOT fv THEN ferr END AS error, CAST(used AS INTEGER) AS attempts_used
FROM f
"""


def attempt_outcomes_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Generation quality per project and month of asking."""
    outcomes = gen.resolve_attempts(read_table(spark, root, "sql_attempts"))
    asked = read_table(spark, root, "asked_questions", ["question_id", "project_id", "asked_at"])
    j = outcomes.join(asked, "question_id")
    ok = F.col("status") == "SUCCESS"
    agg = j.groupBy("project_id", F.trunc(F.to_date("asked_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(ok).alias("succeeded"),
        F.count_if(ok & (F.col("final_attempt") == 0)).alias("first_try"),
        F.count_if(~ok & (F.col("error_type") == "TIME_OUT")).alias("timed_out"))
    return agg.withColumn("success_rate", F.col("succeeded") / F.col("questions"))


def _question_contexts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    questions = read_table(spark, root, "asked_questions")
    points = read_table(spark, root, "index_points")
    return questions, schema_index.render_context(questions, rt.retrieve_tables(questions, points), stage_table(schema_index.table_definitions(points), "definitions"))


def _thread_history(spark: SparkSession, root: str, questions: DataFrame) -> DataFrame:
    """(question_id, history): the history prompt of each question's thread as it
    stood before the question was asked."""
    hist = logs.conversation_history(read_table(spark, root, "thread_responses"))
    turns = hist.select("thread_id", F.col("created_at").alias("at"), F.lit(1).alias("said"), "response_id",
                        F.lit(None).cast("bigint").alias("question_id"), F.array_join(
                            F.concat("history_questions", F.array("question")), "\n").alias("history"))
    asked = questions.where("thread_id is not null").select(
        "thread_id", F.col("asked_at").alias("at"), F.lit(0).alias("said"), F.lit(None).cast("bigint").alias("response_id"),
        "question_id", F.lit(None).cast("string").alias("history"))
    before = Window.partitionBy("thread_id").orderBy("at", "said", "response_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.unionByName(asked).withColumn("history", F.last("history", ignorenulls=True).over(before)) \
        .where("question_id is not null").select("question_id", "history")


def generate_replies(spark: SparkSession, root: str, model: gen.Model) -> DataFrame:
    """Prompt per asked question from its retrieved schema and thread history,
    with the model's reply; replies are kept by question before use."""
    questions, contexts = _question_contexts(spark, root)
    history = _thread_history(spark, root, questions)
    rows = questions.select("question_id", "project_id", "thread_id", "text") \
        .join(contexts.select("question_id", "context"), "question_id", "left") \
        .join(history, "question_id", "left")
    prompt = gen.render_prompt(SQL_TEMPLATE, {"context": "context", "history": "history",
                                              "question": "text"})
    replied = gen.generate(rows, prompt, model)
    return write_table(replied.select("question_id", "project_id", "prompt", "reply"),
                       work_path(spark, "replies"))


def route_questions(spark: SparkSession, root: str, classifier: gen.Model) -> DataFrame:
    """Route every asked question: history reuse, intent, or no relevant data."""
    questions = read_table(spark, root, "asked_questions")
    points = read_table(spark, root, "index_points")
    hist = points.where(F.col("collection") == "historical_question")
    hits = rt.score_filter(rt.similarity_top_k(questions, hist, 1), 0.9, 1) \
        .join(hist.select("point_id", rt.meta_text("sql").alias("sql")), "point_id")
    intents = gen.generate(questions.select("question_id", "text"),
                           gen.render_prompt(INTENT_TEMPLATE, {"question": "text"}), classifier)
    contexts = rt.retrieve_schema(questions, points, 10)
    return gen.route_questions(questions, hits, intents, contexts)


def describe_columns(spark: SparkSession, root: str, model: gen.Model) -> DataFrame:
    """Model-written descriptions of every visible model column, invented names dropped."""
    columns = read_table(spark, root, "model_columns") \
        .where(~F.coalesce(F.col("is_hidden"), F.lit(False)))
    return gen.describe_columns(columns, model, 50)


def ask_questions_batch(spark: SparkSession, root: str, model: gen.Model) -> DataFrame:
    """Answer a table of questions end to end and store the answers.

    One blocked similarity pass ranks saved answers, SQL pairs, non-global
    instructions and table descriptions for every question at once (ranked
    per collection).  Questions with a saved answer scoring 0.9 or more reuse
    its SQL; the others get SQL-pair examples, instructions and schema
    context, a prompt and a model reply, and their recorded correction
    attempts decide the final SQL.  The answer table is written and returned.
    """
    questions = read_table(spark, root, "asked_questions")
    points = read_table(spark, root, "index_points")
    inst = rt.instruction_points(points)
    searchable = points.where(F.col("collection").isin(
        "historical_question", "sql_pairs", "table_descriptions")) \
        .unionByName(inst.where(~F.col("is_default")).select(*points.columns))
    hits = rt.similarity_top_k(questions, searchable, 10, by="collection")
    hits = write_table(hits, work_path(spark, "question_hits"))

    def of(collection: str) -> DataFrame:
        return hits.where(F.col("collection") == collection).drop("collection")

    hist = points.where(F.col("collection") == "historical_question")
    reuse = rt.score_filter(of("historical_question").where(F.col("rank") == 1), 0.9, 1) \
        .join(hist.select("point_id", rt.meta_text("sql").alias("history_sql")), "point_id") \
        .where("history_sql <> ''").select("question_id", "history_sql")
    todo = questions.join(reuse, "question_id", "left_anti")
    pairs = points.where(F.col("collection") == "sql_pairs")
    examples = rt.score_filter(of("sql_pairs"), 0.7, 10) \
        .join(todo.select("question_id"), "question_id", "left_semi") \
        .join(pairs.select("point_id", rt.meta_text("sql").alias("sql")), "point_id") \
        .groupBy("question_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("rank", "sql"))), lambda s: s["sql"]), "\n\n").alias("examples"))
    # All questions of a project get the same global instructions, so one question of each finds them for the others.
    first = todo.groupBy("project_id").agg(F.min("question_id").alias("question_id"))
    instructions = rt.retrieve_instructions(first, points, hits=of("instructions")
                                            .join(todo.select("question_id"), "question_id",
                                                  "left_semi"))
    matched = instructions.where(~F.col("is_default")).groupBy("question_id").agg(F.collect_set("instruction").alias("matched"))
    shared = instructions.where("is_default").join(first, "question_id").groupBy("project_id") \
        .agg(F.collect_set("instruction").alias("shared"))
    contexts = schema_index.render_context(todo, rt.retrieve_tables(todo, points, hits=of("table_descriptions")),
                                           stage_table(schema_index.table_definitions(points), "definitions"))
    rows = todo.select("question_id", "project_id", "text") \
        .join(contexts.select("question_id", "context"), "question_id", "left") \
        .join(examples, "question_id", "left").join(matched, "question_id", "left").join(shared, "project_id", "left")
    texts = F.array_union(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("shared", "matched")))
    prompt = gen.render_prompt(BATCH_TEMPLATE, {"context": "context", "examples": "examples", "question": "text",
                                                "instructions": F.array_join(F.array_sort(texts), "\n")})
    replied = gen.clean_replies(gen.generate(rows.where("context is not null"), prompt, model,
                                             keep=["question_id", "project_id"]), "reply")
    outcomes = gen.resolve_attempts(read_table(spark, root, "sql_attempts"))
    status = F.coalesce("status", F.lit("GENERATED_ONLY"))
    answer = F.when(status.isin("SUCCESS", "GENERATED_ONLY"), F.coalesce("sql", "cleaned_sql"))
    generated = replied.join(outcomes, "question_id", "left").select(
        "question_id", "project_id", F.lit("GENERATED").alias("route"), status.alias("status"), answer.alias("sql"))
    generated = generated.unionByName(rows.where("context is null").select(
        "question_id", "project_id", F.lit("GENERATED").alias("route"), F.lit("NO_RELEVANT_DATA").alias("status"),
        F.lit(None).cast("string").alias("sql")))
    reused = questions.join(reuse, "question_id").select(
        "question_id", "project_id", F.lit("HISTORY").alias("route"),
        F.lit("SUCCESS").alias("status"), F.col("history_sql").alias("sql"))
    return write_table(reused.unionByName(generated), work_path(spark, "answers"))
