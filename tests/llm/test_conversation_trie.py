"""The trie of conversations against one built in a dictionary of all beginnings."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

# Chat turns made up for the test: shared openings, empty and null parts, a repeated turn, a null turn number.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (1, 2, "user", "bye"),
    (2, 0, "user", "hi"), (2, 1, "bot", "hello"),
    (3, 0, "user", "hi"), (3, 1, "bot", "hello"), (3, 2, "user", "more 日本"),
    (4, None, "user", "hi"), (4, 7, "bot", "no"),
    (5, 0, None, ""), (6, 0, "", None), (7, 0, "userh", "i"),
    (-8, 3, "bot", "x"), (-8, 3, "bot", "x"), (9, 0, "user", "long " * 5000),
    (None, 0, "user", "left out"),
]


def expected(turns, listed):
    held = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(held.get(c, []))] for c in listed if c is not None}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least_shared", [0, 2, 1000])
def test_trie_equals_dictionary_of_beginnings(spark, monkeypatch, least_shared):
    monkeypatch.setattr(trie, "LEAST_SHARED", least_shared)
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(c,) for c in [*range(1, 10), -8, 77, 77, None]], "conv_id long")
    rows = trie.conversation_trie(turns, listed).select(*COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == expected(TURNS, [*range(1, 10), -8, 77])


def test_other_columns_are_ignored_and_an_empty_table_has_no_nodes(spark):
    schema = "conv_id long, turn int, role string, text string, node string, size string, above int"
    turns = spark.createDataFrame([(1, 0, "user", "hi", "a", "b", 1)], schema)
    assert {r.depth: r.n_convs for r in trie.conversation_trie(turns).collect()} == {0: 1, 1: 1}
    assert trie.conversation_trie(turns.limit(0)).collect() == []


def test_places_are_minimal_and_tell_all_keys_apart():
    keys = np.random.default_rng(1).integers(0, 1 << 60, (5000, 2)).astype(np.uint64)
    keys[:10, 0] = 7  # keys that agree in one half
    repeated = np.concatenate([keys, keys[::3]])
    places, n = trie.node_places(repeated)
    assert n == 5000 and sorted(places[:5000]) == list(range(5000))
    assert (places[5000:] == places[:5000:3]).all()
    assert trie.node_places(keys[:0])[1] == 0
