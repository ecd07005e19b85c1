"""The tree of shared beginnings against one built turn by turn; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from kursbuch.llm import conversation_trie, joins, queries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the tree, with each node's members listed."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_one_built_turn_by_turn(spark):
    rng = random.Random(3)
    said = ["ä", "", "yes", "no, thanks"]
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(said)) for _ in range(rng.randint(1, 4))] for c in range(-3, 120)}
    made |= {c: made[5] for c in range(40_000, 40_040)} | {c: made[5] + [("user", "more")] * 30 for c in range(50_000, 50_003)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    made |= {900: [], 901: []}
    got = queries.trie_with_digests(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == plain_tree(made)
    assert got.count() == len(plain_tree(made))


def test_null_turns_come_first_and_empty_tables_give_no_nodes(spark):
    rows = [(1, 2, "b", "b", ""), (1, None, "a", "a", ""), (2, 0, "a", "a", ""), (2, 1, "b", "b", ""), (2, 1, "b", "b", "")]
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    got = {(r.depth, r.conv_id, r.n_convs, r.saved_bytes) for r in nodes.collect()}
    assert got == {(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 1), (3, 2, 1, 0)} and ends.count() == 2
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_look_up_of_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_FREQUENT", 3)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 50 + [2] * 3 + [3, None])], "k long, i long")
    values = spark.createDataFrame([(1, "a", 50), (2, "b", 3)], "k long, v string, uses long")
    got = joins.look_up(rows, values, "k", "uses").groupBy("k", "v").agg(F.count("*").alias("n")).collect()
    assert {tuple(r) for r in got} == {(1, "a", 50), (2, "b", 3), (3, None, 1), (None, None, 1)}
