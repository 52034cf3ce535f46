"""Conversations from reply trees, as one text each with a loss mask.

Messages name the message that they answer.  Self-joins that double their reach
carry scores down the tree, the best leaves of each tree are chosen, and the
messages from the root to a leaf are written as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage_table

START, END = "<|im_start|>", "<|im_end|>\n"
#: Characters that begin a control string of common chat templates, and what stands for them in a text.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, depth, id) of the messages on the ``branches`` best paths of each tree.

    ``messages`` has ``tree``, ``id``, ``parent`` (null at a root) and ``score``; ids are
    unique within a tree.  A path is worth the sum of its scores, and of equal ones
    that with the smaller leaf comes first.  Messages whose parent is missing start a
    path of their own; those on a cycle are on none.
    """
    ids = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    step = messages.join(ids, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("worth"))
    leaves = messages.select("tree", "id").join(
        messages.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    hops, most = [stage_table(step, "hops")], messages.count()
    while 2 ** (len(hops) - 1) <= most and not (last := hops[-1]).where("up is not null").isEmpty():
        above = last.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("worth").alias("more"))
        higher = last.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("next").alias("up"), (F.col("worth") + F.coalesce("more", F.lit(0.0))).alias("worth"))
        hops.append(stage_table(higher.unionByName(last.where("up is null")), "hops"))
    order = Window.partitionBy("tree").orderBy(F.desc("worth"), "id")
    ends = hops[-1].where("up is null").join(leaves, ["tree", "id"], "left_semi")
    paths = ends.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches) \
        .select("tree", F.col("id").alias("leaf"), F.lit(0).cast("long").alias("height"), "id")
    for k, hop in enumerate(hops):
        above = hop.where("up is not null").select("tree", "id", "up")
        higher = paths.join(above, ["tree", "id"]).select(
            "tree", "leaf", (F.col("height") + 2 ** k).alias("height"), F.col("up").alias("id"))
        paths = stage_table(paths.unionByName(higher), "paths")
    return paths.select("tree", "leaf", (-F.col("height")).alias("depth"), "id")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, formatted, loss_spans) for the best ``branches`` of each reply tree.

    Beside what ``chosen_paths`` needs, ``messages`` has ``role`` and ``text``; null counts
    as empty.  ``loss_spans`` are the places (start, end), in code points, of what the
    assistant says.  Control strings inside texts are escaped; ``unescaped`` reverses it.
    Messages whose ``tree`` is null form one tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # never null, so joins find it
    said = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"),
                           escaped(F.coalesce("text", F.lit(""))).alias("text"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    turns = chosen_paths(messages, branches).join(said, ["tree", "id"]) \
        .select("tree", "leaf", "depth", "role", head.alias("head"), "text")
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("text") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = turns.withColumn("start", start)
    span = F.when(F.col("role") == TRAINED_ROLE,
                  F.struct("start", (F.col("start") + F.length("text")).alias("end")))
    return placed.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
            "depth", F.concat("head", "text", F.lit(END)).alias("turn")))), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans")).withColumn("tree", F.col("tree")["tree"])


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.array_remove(F.split(formatted, r"<\|im_end\|>\n"), "")

    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        role = F.replace(F.substring(head, len(START) + 1, F.length(head)), F.lit("&#10;"), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substring(t, F.length(head) + 2, F.length(t))).alias("text"))
    return F.transform(turns, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(
        spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each row answers the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows of equal turn are
    ordered by role and text, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text")
    return stage_table(numbered.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
                                       F.lit(0.0).alias("score"), "role", "text"), "messages")
