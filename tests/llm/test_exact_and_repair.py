"""Exact duplicates, conversation repair and hard negatives, against direct computations."""

import collections
import hashlib
import random
import re
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_repair, exact_duplicates, hard_negatives, queries


@pytest.mark.parametrize("counters", [1000, 3])
def test_exact_duplicates(spark, monkeypatch, counters):
    """One text has a third of the rows; ids repeat or are missing."""
    monkeypatch.setattr(exact_duplicates, "COUNTERS", counters)
    rng = random.Random(1)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", "A b", " a b", "a b ", "é\n\n", "é ", "x " * 50_000, "x\n" * 50_000]
    rows = [(i, rng.choice(texts), "size", "row") for i in range(400)] + [(None, "a b", "", ""), (None, "only", "", ""), (None, "only", "", "")]
    rows += [(1000 + i, "hot\ttext", "", "") for i in range(200)] + [(5000, "hot text", "", "")] * 3 + [(-5, "twice", "", "")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size string, row string").repartition(7)
    got = exact_duplicates.exact_duplicates(docs).collect()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = collections.Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        want.update((i, first, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates.exact_duplicates(docs.where("doc_id = -9")).count() == 0


def test_frequent_items_survive_any_split():
    """Every item that more than one in most + 1 has keeps a counter, however the rows are dealt."""
    rng = random.Random(2)
    for _ in range(50):
        rows = [rng.choice("abcdefghijklmnop"[:rng.randrange(3, 16)]) for _ in range(300)] + ["z"] * rng.randrange(60, 200)
        rng.shuffle(rows)
        merged = collections.Counter()
        for start in range(0, len(rows), 70):
            merged.update(exact_duplicates.strongest(collections.Counter(rows[start:start + 70]), 4))
        found = exact_duplicates.strongest(merged, 4)
        assert {x for x, n in collections.Counter(rows).items() if n * 5 > len(rows)} <= set(found) and len(found) <= 4


def best_edits(codes):
    """Least (cost, edits) over whole conversations, by relaxation from the end."""
    state_of, best = {"s": 1, "u": 2, "a": 3}, {}
    for place in range(len(codes), -1, -1):
        here = {q: (0, "") if place == len(codes) and q in (0, 3) else (10 ** 9, "") for q in range(4)}
        for _ in range(4):  # an insertion stays at the same place
            for q in range(4):
                new = "a" if q == 2 else "u"
                ways = [here[q], (here[state_of[new]][0] + 3, "I" + here[state_of[new]][1])]
                if place < len(codes):
                    c, after = codes[place], best[place + 1]
                    ways.append((after[q][0] + 4, "D" + after[q][1]))
                    if c != "-":
                        cut, low = 3 * c.isupper(), c.lower()
                        ways.append((after[state_of[new]][0] + 3 + cut, "R" + after[state_of[new]][1]))
                        if low == new or (low == "s" and q == 0):
                            ways.append((after[state_of[low]][0] + cut, "K" + after[state_of[low]][1]))
                here[q] = min(ways)
        best[place] = here
    return best[0][0]


@pytest.mark.parametrize("span", [24, 3, 1])
def test_cheapest_edits(monkeypatch, span):
    monkeypatch.setattr(conversation_repair, "SPAN", span)
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 4, 5, 6, 9, 14] * 60:
        codes = "".join(rng.choice("suauauaUASx-") for _ in range(size))
        cost, edits, roles = conversation_repair.cheapest_edits(codes)
        assert (cost, edits) == best_edits(codes), codes
        assert re.fullmatch("(s?(ua)+)?", roles.replace("-", "")) and len(roles) == len(edits)


def test_long_conversation_is_repaired():
    rng = random.Random(4)
    codes = "".join(rng.choice("-Ux") if rng.random() < 0.2 else "ua"[i % 2] for i in range(20_000))
    assert conversation_repair.cheapest_edits(codes)[:2] == best_edits_of_many(codes)


def best_edits_of_many(codes):
    """As ``best_edits``, with the first path followed afterwards, so that long strings are not copied."""
    cost = [[10 ** 9] * 4 for _ in range(len(codes) + 1)]
    cost[-1] = [0, 6, 3, 0]
    state_of = {"s": 1, "u": 2, "a": 3}

    def ways(place, q):
        new, c = "a" if q == 2 else "u", codes[place]
        yield "D", 4, place + 1, q
        yield "I", 3, place, state_of[new]
        if c != "-":
            cut, low = 3 * c.isupper(), c.lower()
            if low == new or (low == "s" and q == 0):
                yield "K", cut, place + 1, state_of[low]
            yield "R", 3 + cut, place + 1, state_of[new]
    for place in range(len(codes) - 1, -1, -1):
        for _ in range(4):
            for q in range(4):
                cost[place][q] = min(n + cost[at][to] for _, n, at, to in ways(place, q))
    place, q, out = 0, 0, []
    while place < len(codes):
        edit, _, place, q = next(w for w in ways(place, q) if w[1] + cost[w[2]][w[3]] == cost[place][q])
        out.append(edit)
    return cost[0][0], "".join(out) + {0: "", 1: "II", 2: "I", 3: ""}[q]


def test_repaired_conversations(spark):
    """The turns are made up: lost, repeated, blank and cut-off ones, and roles that do not fit."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."),
            (2, 3, "user", "Hi!"), (2, 0, "user", "One"), (2, None, "tool", " \n"), (3, 5, None, None), (None, 1, "user", "A."),
            (None, 2, "assistant", "B. \n"), (4, 1, "assistant", "x" * 100_000 + "."), (5, 2, "user", "Odd. ")]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, place string")
    every = spark.createDataFrame([(i,) for i in (None, 1, 2, 3, 4, 5, 6)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in queries.repair_report(turns, every).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 1, 0, 1, 4, "KKKD", digest("system:Be kind.", "user:Why?", "assistant:So.")),
        2: (2, 1, 0, 1, 2, 10, "DKR", digest("user:One", "assistant:Hi!")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")), None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A.", "assistant:B. \n")),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:" + "x" * 100_000 + ".")),
        5: (0, 0, 0, 1, 0, 4, "D", digest("")), 6: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert queries.repair_report(turns.where("conv_id = 9"), every.where("conv_id = 9")).count() == 0


def expected_negatives(rows, anchors, percent=80):
    """By scoring every pair; ``rows`` are (id, vector, label)."""
    usable = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for a, v, label in usable:
        if a not in anchors:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a))
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and percent * -positive <= 100 * -x[0] <= 100 * -positive]
            out |= {(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fit[:5], 1)}
    return out


@pytest.mark.parametrize("block", [8192, 5])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=10) + 1).round(2).tolist(), int(rng.integers(4))) for i in range(500)]
    rows += [(600 + i, [0.5] * 10, i % 3) for i in range(60)]  # ties
    rows += [(700, None, 1), (701, [1.0, None], 1), (702, [float("nan")] * 10, 1), (703, [float("inf")] * 10, 2), (704, [1.0] * 10, None),
             (705, [], 1), (706, [9.0] * 3, 2), (707, [0.0] * 10, 1), (None, [5.0] * 10, 1), (708, [-1.0] * 10, 3)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, code int").repartition(3)
    anchors = {i for i in [*range(0, 500, 25), 600, *range(700, 709)]}
    got = hard_negatives.hard_negatives(table, table.where(F.col("vec_id").isin(*anchors)))
    found = [tuple(r) for r in got.collect()]
    assert set(found) == expected_negatives(rows, anchors) and len(found) == len(set(found)) > 200
    twice = hard_negatives.hard_negatives(table.union(table), table.where("vec_id < 60").union(table.where("vec_id < 60")))
    assert {tuple(r) for r in twice.collect()} == expected_negatives(rows, set(range(60)))
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0


def test_intervals_hold_every_score():
    rng = np.random.default_rng(6)
    for width in (1, 3, 64, 100):
        turn = hard_negatives.rotation(width)
        vectors, asked = (rng.integers(-300, 300, (n, width)) * rng.integers(0, 3, (n, 1)) for n in (200, 20))
        none = np.zeros((20, 1), np.int64)
        block = hard_negatives.Queries(np.arange(20), np.zeros(20), asked, none, none).prepared(turn)
        bottom, top = block.intervals(slice(0, 20), *hard_negatives.encoded(vectors, turn))
        scores = asked @ vectors.T
        assert (bottom <= scores).all() and (scores <= top).all()
        lengths = np.linalg.norm(asked, axis=1)[:, None] * np.linalg.norm(vectors, axis=1) + 1
        assert width < 64 or ((top - bottom) / lengths).mean() < 0.7
