import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from surveytab.llm.prefix_tree import conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """Nodes by brute force: every beginning of every conversation, with all that start with it."""
    full = {c: tuple((r or "", t or "") for _, r, t in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))) for c, turns in conversations.items()}
    nodes = {turns[:d] for turns in full.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in full.items() if turns[: len(n)] == n) for n in nodes}
    leaves = [n for n in nodes if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes)]
    saved = {n: (len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n in nodes}
    rows = []
    for n in nodes:
        ends = ",".join(str(c) for c in members[n] if full[c] == n)
        rows.append((
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]),
            sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes), sum(m[: len(n)] == n for m in leaves),
            sum(v for m, v in saved.items() if m[: len(n)] == n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def check(spark, conversations, **options):
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = conversation_tree(spark.createDataFrame(rows, TURNS), ids, **options)
    assert sorted((tuple(r) for r in tree.collect()), key=str) == plain_tree(conversations)


def talk(dice, length):
    return [(i, ("user", "assistant")[i % 2], dice.choice(["a b", "c", "d  e f"])) for i in range(length)]


@pytest.mark.parametrize("local_nodes", [1000, 5])
def test_equals_comparing_all_beginnings(spark, local_nodes):
    dice = random.Random(7)
    check(spark, {c: talk(dice, dice.randint(0, 6)) for c in range(60)}, local_nodes=local_nodes)


def test_one_long_chain_with_branches(spark):
    chain = [(i, "user", f"turn {i}") for i in range(50)]
    branches = {c: chain[: 5 * c] + [(100, "user", f"end {c}")] for c in range(1, 10)}
    check(spark, {0: chain, **branches, 20: chain, 21: []}, local_nodes=4)


def test_nulls_empty_texts_and_repeated_turns(spark):
    check(spark, {
        5: [(None, None, None), (0, "user", "")], 6: [(None, "", ""), (0, "user", None)],
        7: [(0, "user", "x"), (0, "user", "x")], 8: [(0, "us", "erx")], 9: [(0, "user", "a b \x00 " * 2000)],
    }, local_nodes=1)


def test_empty_table_null_ids_and_other_columns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_tree(none).count() == 0
    rows = spark.createDataFrame([(1, 0, "user", "x"), (None, 0, "user", "y")], TURNS)
    more = rows.withColumns({"node": F.lit(1), "depth": F.lit("x"), "words": F.lit(None), "parent": F.lit(2)})
    assert [(r.conv_id, r.depth, r.n_convs) for r in conversation_tree(more).orderBy("depth").collect()] == [(1, 0, 1), (1, 1, 1)]
