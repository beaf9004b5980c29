"""The tree of shared beginnings against a plain restatement, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from evoforest.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows: list[tuple], ids: list[int]) -> list[tuple]:
    turns: dict = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * (len(path[-1][1].split(" ")) if path and path[-1][1] else 0)
    return sorted((convs[0], len(p), members[p[:-1]][0] if p else -1, len(convs), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, convs in members.items())


def found(tree) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect())


def test_tree_equals_a_plain_restatement(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(-40, 160):
        for turn in range(rng.choice([1, 2, 4, 5, 9, 14])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else None, rng.choice(["hi there", "hi there", "yes", None]), "x"))
    rows += [(500 + c, t, "user", "the same long talk", "x") for c in range(120) for t in range(11)]
    rows += [(700, None, "user", "first"), (700, 3, None, None), (None, 1, "user", "lost")]
    rows = [(*r, "x")[:5] for r in rows] + [(701, t, "user", f"turn {t}", "x") for t in range(700)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(900,), (-900,), (700,), (None,)], "conv_id long")
    assert found(conversation_tree(turns, ids)) == expected(rows, [900, -900])
    assert conversation_tree(turns.limit(0)).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 1, "user", "a b", "x")] * 2 + [(2, 1, "user", "a b", "x")] * 3
    assert found(conversation_tree(spark.createDataFrame(rows, SCHEMA))) == expected(rows, [])
