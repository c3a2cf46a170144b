"""The prefix trie against one built from every prefix of every conversation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from colscope.llm.prefix_trie import prefix_trie, turn_lists

#: Invented chat turns: (conv_id, turn, role, text).
TURNS = "conv_id long, turn long, role string, text string, digest string"


def _expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The rows that the trie should have."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _trie(spark, rows):
    return prefix_trie(turn_lists(spark.createDataFrame(rows, TURNS)))


def test_nodes_of_odd_conversations(spark):
    said = [("user", "hi"), ("bot", "hé"), ("user", "more"), ("bot", ""), ("user", "x" * 5000)]
    convs = {c: [said[(i * i * (c % 3) + i) % 5] for i in range(n)]
             for c, n in enumerate([5, 5, 1, 9, 23, 23, 4, 8, 7, 16, 17, 2])}
    rows = [(c, i, role, text, "clash") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    # a null turn comes first; null role and text are empty; ids far apart share a list of ends
    convs |= {-70000: [("", ""), ("user", "hi")], 70000: [("", ""), ("user", "hi")], 9999999: [("", ""), ("user", "hi")]}
    for c in (-70000, 70000, 9999999):
        rows += [(c, -5, "user", "hi", None), (c, None, None, None, None)]
    rows.append((None, 1, "user", "nobody's turn", None))
    assert {tuple(r) for r in _trie(spark, rows).collect()} == _expected(convs)


def test_conversations_without_turns(spark):
    assert _trie(spark, []).collect() == []
    schema = "conv_id long, turns array<struct<digest:string,bytes:long>>"
    got = prefix_trie(spark.createDataFrame([(4, None), (11, []), (2, [("a", 3)])], schema)).collect()
    digests = [hashlib.sha256(ids).hexdigest() for ids in (b"4,11", b"2")]
    assert {tuple(r) for r in got} == {(2, 0, None, 3, 1, 1, 0, digests[0]), (2, 1, 2, 1, 0, 1, 0, digests[1])}
