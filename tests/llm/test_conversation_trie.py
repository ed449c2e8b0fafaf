"""The conversation trie against all prefixes listed one by one. The turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from churnwatch.llm.conversation_trie import BurstTrie, conversation_trie, gather_turns

TURNS = "conv_id long, turn long, role string, text string, depth string"


def made_turns(n: int) -> list[tuple]:
    draw, rows = random.Random(3), []
    for c in range(n):
        length = draw.choice([1, 2, 3, 5, 9, 20])
        rows += [(c, i, "user" if i % 2 == 0 else "assistant", "hello" if i < draw.randrange(12) else f"reply {draw.randrange(3)} é", "own") for i in range(length)]
    return rows


def all_prefixes(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "")):
        turns[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, told in turns.items():
        for d in range(len(told) + 1):
            members[tuple(told[:d])].append(c)
    below = {n: [m for m in members if len(m) >= len(n) and m[: len(n)] == n] for n in members}
    inner = {m[:-1] for m in members if m}
    out = []
    for n, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(turns[c]) == len(n))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m)
        out.append((min(found), len(n), min(members[n[:-1]]) if n else None, len(found), sum(len(m) == len(n) + 1 for m in below[n]), sum(m not in inner for m in below[n]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [50, 200_000])
def test_equals_all_prefixes(spark, shard_turns):
    rows = made_turns(150)
    rows += [(1000 + i, 0, "user", "one opening", "own") for i in range(200)]  # copies that fill more than a container
    rows += [(5000, None, None, None, "own"), (5000, 1, "user", None, "own"), (5000, 1, "user", None, "own"), (None, 0, "user", "lost", "own"), (5001, None, "", "", "own")]
    nodes = conversation_trie(gather_turns(spark.createDataFrame(rows, TURNS)), shard_turns)
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == all_prefixes(rows)


def test_empty_tables_and_conversations(spark):
    assert conversation_trie(gather_turns(spark.createDataFrame([], TURNS))).count() == 0
    silent = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<struct<id:binary,bytes:long>>")
    assert [tuple(r)[:7] for r in conversation_trie(silent).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_containers_of_every_size_give_the_same_nodes():
    draw = random.Random(5)
    told = [(c, [bytes([draw.randrange(2)]) for _ in range(draw.randrange(9))]) for c in range(300)]
    found = []
    for size in (1, 7, 1000):
        trie = BurstTrie(size)
        for c, ids in told:
            trie.add(c, ids, [*range(len(ids))])
        found.append(sorted((*node[:7], sorted(node[7])) for node in trie.nodes()))
    assert found[0] == found[1] == found[2]
