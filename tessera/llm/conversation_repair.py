"""Conversations brought back to an alternation of user and assistant, at the least cost.

Turns may be lost, repeated, blank, cut off or given the wrong role.  A conversation is whole
when it is empty, or an optional system turn and then pairs of a user and an assistant turn.
Turns can be kept, deleted, given another role or inserted, and each edit has a cost.  The
cheapest edits are found by iterative-deepening A*: a depth-first search under a cost bound
that rises until a path fits, and that remembers from where it has failed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage_table

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where the initial of a turn's role leads from each state.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WHOLE = (START, ASSISTANT)
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Turns searched at once.  Longer conversations are solved from their end, span by span.
SPAN = 24

#: One path: its cost, the edits, the roles' initials after them, and the state it ends in.
Path = tuple[float, str, str, int]


def _moves(code: str | None, state: int) -> Iterator[tuple[str, str, int, int]]:
    """Edits at a turn (None: after the last) in ASCII order: edit, initial of the role, cost, next state.

    A code is the initial of the turn's role, in upper case if the text is cut off, or ``-``
    if the turn must go.
    """
    wanted = "a" if state == USER else "u"
    if code:
        yield "D", "-", DELETE, state
    yield "I", wanted, INSERT, FOLLOWS[state][wanted]
    if code and code != "-":
        extra = CUT_OFF * code.isupper()
        if code.lower() in FOLLOWS[state]:
            yield "K", code.lower(), extra, FOLLOWS[state][code.lower()]
        yield "R", wanted, REROLE + extra, FOLLOWS[state][wanted]


@lru_cache(maxsize=100_000)
def _search(codes: str, state: int, after: tuple[float, ...] | None) -> Path:
    """The cheapest path over the turns of ``codes``, and of equally cheap ones the first in ASCII order.

    ``after`` is what the rest of the conversation costs from each state; None stands for its end.
    """
    least = [0 if after is None else min(after)]
    for code in reversed(codes):
        least.insert(0, least[0] + (DELETE if code == "-" else CUT_OFF * code.isupper()))
    path: list[tuple[str, str]] = []
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], float] = {}
        excess = inf

        def fits(place: int, state: int, left: float) -> int | None:
            """The state in which a path within ``left`` ends, its edits then being in ``path``."""
            nonlocal excess
            need, at_end = least[place], place == len(codes)
            if at_end and after is not None:
                need = after[state]
            if need > left:
                excess = min(excess, need - left)
                return None
            if at_end and (after is not None or state in WHOLE):
                return state
            if failed.get((place, state), -1) >= left:
                return None
            for edit, role, cost, following in _moves(None if at_end else codes[place], state):
                path.append((edit, role))
                end = fits(place + (edit != "I"), following, left - cost)
                if end is not None:
                    return end
                path.pop()
            failed[place, state] = left
            return None

        end = fits(0, state, bound)
        if end is not None:
            return bound, "".join(e for e, _ in path), "".join(r for _, r in path), end
        bound += excess


def cheapest_edits(codes: str) -> tuple[int, str, str]:
    """Cost, edits and resulting initials for the turns of ``codes``.

    A span ends with its last turn, so turns inserted between two spans belong to the later
    one.  That keeps the edits of two paths over a span from being each other's prefix, and the
    first path of each span makes up the first path of all.
    """
    spans = [codes[i:i + SPAN] for i in range(0, len(codes), SPAN)] or [""]
    solved, after, cost = [], None, 0
    for span in reversed(spans):
        paths = [_search(span, state, after) for state in range(4)]
        cheapest = min(p[0] for p in paths)
        after = tuple(p[0] - cheapest for p in paths)
        cost += cheapest
        solved.append(paths)
    cost, state, edits, roles = int(cost + after[START]), START, [], []
    for paths in reversed(solved):
        _, done, initials, state = paths[state]
        edits.append(done)
        roles.append(initials)
    return cost, "".join(edits), "".join(roles)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, edits, roles = zip(*(cheapest_edits(x.as_py()) for x in batch["codes"])) if batch.num_rows else ((), (), ())
        yield pa.record_batch([batch["conv_id"], pa.array(costs, pa.int64()), pa.array(edits, pa.string()),
                               pa.array(roles, pa.string())], ["conv_id", "cost", "edits", "roles"])


def turn_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, place, role, text, fault, illegal) of each turn; ``place`` counts from 1.

    Turns are ordered by ``turn``, those without one first, and then by role and text.  ``fault``
    is the first that applies of ``blank``, ``duplicate`` (role and text of an earlier turn) and
    ``truncated`` (no full stop, question or exclamation mark at the end), or null.  ``illegal``
    tells whether the role cannot follow that of the turn before.
    """
    def known(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), known("role"), known("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(F.row_number().over(same) > 1, "duplicate") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    return rows.withColumns({"place": F.row_number().over(order), "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))}) \
        .withColumn("fault", fault)


def repair_plans(faults: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits, roles) for the result of ``turn_faults``.

    ``edits`` holds one letter for each edit, in order: D deletes a turn, I inserts one without
    text, K keeps one and R gives one another role.  ``roles`` holds the initials that result, and
    ``-`` for deleted turns.  ``gaps`` counts the missing turn numbers.
    """
    initial = F.lower(F.substring("role", 1, 1))
    known = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))), lambda c: c["code"]), "")
    # Two aggregations: one with a distinct count would carry every list through another shuffle.
    judged = faults.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).alias("gaps"), *counts, F.count_if("illegal").alias("illegal"))
    plans = faults.groupBy("conv_id").agg(codes.alias("codes")) \
        .mapInArrow(_plans, f"conv_id {faults.schema['conv_id'].dataType.simpleString()}, cost bigint, edits string, roles string")
    return judged.join(plans.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, step, role, text, inserted) of the turns that each conversation has after its edits."""
    steps = plans.select("conv_id", F.posexplode(F.arrays_zip(
        F.split("edits", "").alias("edit"), F.split("roles", "").alias("role"))).alias("step", "done")) \
        .where("done.edit <> ''")
    # The turn that a step is about: as many as there are steps that do not insert, up to it.
    taken = F.sum((F.col("done.edit") != "I").cast("int")).over(Window.partitionBy("conv_id").orderBy("step"))
    steps = steps.withColumn("at", taken).where("done.edit <> 'D'") \
        .select(F.col("conv_id").alias("own"), "step", "done", F.when(F.col("done.edit") != "I", F.col("at")).alias("at"))
    changed = F.when(F.col("done.edit") != "K", F.when(F.col("done.role") == "u", ROLES["u"]).otherwise(ROLES["a"]))
    return steps.join(faults, F.col("own").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left").select(
        F.col("own").alias("conv_id"), "step", F.coalesce(changed, "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), (F.col("done.edit") == "I").alias("inserted"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows of the same conversation, which may span batches."""
    own, digest, started = None, None, False
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if started and conv == own:
                digest.update(b"\n")
            else:
                if started:
                    done.append((own, digest.hexdigest()))
                own, digest, started = conv, hashlib.sha256(), True
            digest.update(f"{role}:{text}".encode())
        yield pa.record_batch([pa.array([x for x, _ in done], batch["conv_id"].type), pa.array([x for _, x in done], pa.string())],
                              ["conv_id", "sha256"])
    if started:
        yield pa.record_batch([pa.array([own], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation by ``step``.

    Turns pass through one at a time, so that a conversation's length does not matter.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text") \
        .mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Null roles and texts count as empty, and rows without a conversation as one conversation.
    Repeated rows are duplicates.  Further columns are not read.
    """
    faults = stage_table(turn_faults(turns), "faults")
    plans = stage_table(repair_plans(faults), "repair_plans")
    return plans, repaired_turns(faults, plans)
