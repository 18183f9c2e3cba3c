"""The trie of conversation openings against one built in plain Python."""

import random
from collections import defaultdict

import pytest

from tidemark.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node long, rank long"


def _nodes(conversations):
    """Every opening with what the trie says of it."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, ids in members.items():
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += (len(ids) - 1) * len(opening[-1][1].split()) if opening else 0
            leaves[opening[:depth]] += not children[opening]
    return sorted((ids[0], len(o), members[o[:-1]][0] if o else -1, len(ids), children[o], leaves[o],
                   saved[o]) for o, ids in members.items())


def _built(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs,
                   r.n_children, r.n_leaves, r.saved_tokens) for r in trie.nodes.collect())


@pytest.mark.parametrize("piece", [3, 10_000])
def test_trie_of_shared_openings(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    # Turns made up for the test: many conversations begin alike, one is very long.
    dice = random.Random(5)
    made = {i: [("user", f"say {dice.randrange(3)} words") for _ in range(dice.randrange(1, 7))]
            for i in range(60)}
    made[7] = [("user", f"turn {i}") for i in range(150)]
    rows = [(i, t, role, text, 0, 0) for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    trie = prefix_trie.build(spark.createDataFrame(rows, TURNS))
    assert _built(trie) == _nodes(made)
    assert sorted(r.conv_id for r in trie.ends.collect()) == sorted(made)


def test_odd_turns(spark):
    rows = [(1, None, "user", None), (1, 4, None, "a b"), (1, 4, None, "a b"), (2, 0, "user", ""),
            (None, 1, "user", "lost"), (3, 9, "user", "x " * 40_000)]
    known = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    trie = prefix_trie.build(spark.createDataFrame([(*r, 0, 0) for r in rows], TURNS), known)
    assert _built(trie) == _nodes({
        1: [("user", ""), ("", "a b"), ("", "a b")], 2: [("user", "")], 3: [("user", "x " * 40_000)], 5: []})


def test_no_conversation_and_one_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.build(none).nodes.count() == 0
    silent = prefix_trie.build(none, spark.createDataFrame([(4,)], "conv_id long"))
    assert _built(silent) == [(4, 0, -1, 1, 0, 1, 0)]
