"""A prefix trie of conversations: what share their first turns, and what storing each prefix once saves.

Conversations are dealt out in shards. Each shard keeps its conversations as a
burst trie. A container holds suffixes under the head they share. One that grows
too large bursts: it becomes a node, and its suffixes move to new containers by
their next turn id. The containers that remain are sorted, and a sweep over
neighbours makes their nodes. Shards send nodes, not conversations, so a first
turn that a third of all conversations share is one row for each shard.

The nodes of all shards are merged by the hash of their turns. Sums over subtrees
are made by doubling: after k rounds a node has the sums of the 2^k levels from
itself down. Each node knows its ancestors 1, 2, 4, ... levels up, so a round is
one aggregation, and a trie of depth 1000 needs ten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import store

#: Suffixes that a container holds before it bursts.
CONTAINER = 64
#: Turns of one shard at most; a longer conversation is a shard of its own.
SHARD_TURNS = 200_000
#: Conversation ids of one node are listed in pieces that span this many id values.
LISTED = 4096

_NODES = "node binary, depth long, conv_id long, n_convs long, bytes long, above array<binary>, childless boolean, ends array<long>"


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation: (conv_id, turns), from (conv_id, turn, role, text).

    `turns` is an array of (id, bytes) in the order of `turn`, null first. The id
    is a hash of role and text, and `bytes` the UTF-8 length of the text. A null
    role or text counts as empty. Turns with the same number are put in order of
    role and id, and repeated rows are repeated turns. Rows without a conv_id are
    left out. A conversation's turn ids must fit in one row (24 bytes each).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), role.alias("role"), named.alias("id"), F.octet_length(text).cast("long").alias("bytes")).alias("row")
    )
    ordered = F.sort_array(F.collect_list("row"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["id"].alias("id"), x["bytes"].alias("bytes"))).alias("turns"))


class BurstTrie:
    """The trie of one shard. `nodes()` lists its nodes: (key, depth, smallest conversation, conversations, bytes, ancestors' keys, childless, ends)."""

    def __init__(self, container: int = CONTAINER):
        self.container = container
        self.suffixes: list[tuple[list[bytes], int, list[int]]] = []

    def add(self, conversation: int, ids: list[bytes], sizes: list[int]) -> None:
        self.suffixes.append((ids, conversation, sizes))

    def nodes(self) -> Iterator[tuple]:
        # A waiting container: its conversations, how many first turns they share, and the keys of the nodes on the way to it.
        waiting = [(self.suffixes, 0, [hashlib.blake2b(b"", digest_size=16).digest()])] if self.suffixes else []
        while waiting:
            held, depth, keys = waiting.pop()
            if len(held) <= self.container:
                yield from self._sweep(sorted(held, key=lambda x: (x[0][depth:], x[1])), depth, keys)
                continue
            by_next: dict[bytes, list] = {}
            ends = []
            for suffix in held:
                if len(suffix[0]) > depth:
                    by_next.setdefault(suffix[0][depth], []).append(suffix)
                else:
                    ends.append(suffix[1])
            yield self._node(keys, depth, min(x[1] for x in held), len(held), held[0][2], not by_next, ends)
            waiting += [(found, depth + 1, [*keys, self._below(keys[-1], turn)]) for turn, found in by_next.items()]

    def _sweep(self, held: list, depth: int, keys: list[bytes]) -> Iterator[tuple]:
        """Nodes of a sorted container. `open` holds, for each depth from the head down, what the node there has so far."""
        keys, before = list(keys), held[0][0]
        opened: list[list] = []  # smallest conversation, conversations, sizes, childless, ends

        def close(least: int) -> Iterator[tuple]:
            while depth + len(opened) > least:
                smallest, n, sizes, childless, ends = opened.pop()
                yield self._node(keys, depth + len(opened), smallest, n, sizes, childless, ends)
                if opened:
                    above = opened[-1]
                    above[0], above[1], above[3] = min(above[0], smallest), above[1] + n, False
                    keys.pop()

        for ids, conversation, sizes in held:
            shared = depth
            while shared < len(ids) and shared < len(before) and ids[shared] == before[shared]:
                shared += 1
            yield from close(shared + 1)
            for at in range(depth + len(opened), len(ids) + 1):
                if at > depth:
                    keys.append(self._below(keys[-1], ids[at - 1]))
                opened.append([conversation, 0, sizes, True, []])
            opened[-1][0], opened[-1][1] = min(opened[-1][0], conversation), opened[-1][1] + 1
            opened[-1][4].append(conversation)
            before = ids
        yield from close(depth)

    @staticmethod
    def _below(key: bytes, turn: bytes) -> bytes:
        return hashlib.blake2b(key + turn, digest_size=16).digest()

    @staticmethod
    def _node(keys: list[bytes], depth: int, smallest: int, n: int, sizes: list[int], childless: bool, ends: list[int]) -> tuple:
        above = [keys[depth - (1 << k)] for k in range(depth.bit_length())]
        return keys[depth], depth, smallest, n, sizes[depth - 1] if depth else 0, above, childless, ends


def _shard_nodes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _NODES.split(", ")]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.bool_(), pa.list_(pa.int64())]

    def listed(trie: BurstTrie) -> Iterator[pa.RecordBatch]:
        rows = []
        for node in trie.nodes():
            rows.append(node)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)

    trie, turns = BurstTrie(), 0
    for batch in batches:
        lists = batch.column("turns")
        ends = np.asarray(lists.offsets)
        flat = lists.values
        for conversation, first, last in zip(batch.column("conv_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
            if turns and turns + last - first > most:
                yield from listed(trie)
                trie, turns = BurstTrie(), 0
            rows = flat[first:last]
            trie.add(conversation, rows.field("id").to_pylist(), rows.field("bytes").to_pylist())
            turns += last - first + 1
    yield from listed(trie)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's listed ids, from its pieces in order. A list may go on over any number of batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done), [pa.binary(), pa.string()])], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the prefix trie of `conversations` (conv_id, turns), as gather_turns makes them.

    Each distinct sequence of first turns is a node, from the root without a turn.
    A node's members are the conversations that begin with it. Returns conv_id (its
    smallest member), depth, parent_conv_id (null at the root), n_convs, n_children,
    n_leaves (childless nodes in its subtree), saved_tokens (what its subtree saves
    in UTF-8 bytes if every text is stored once instead of once for each member) and
    ends_sha256 (of the ids of the conversations that end here, in numeric order,
    joined by commas). No conversations have no nodes.
    """
    shards = store(conversations.mapInArrow(lambda batches: _shard_nodes(batches, shard_turns), _NODES), "trie-shards")
    merged = shards.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("bytes").alias("bytes"),
        F.first("above").alias("above"), F.min("childless").alias("childless"),
    )
    own = merged.select("node", "depth", "conv_id", "n_convs", "above", F.lit(0).cast("long").alias("n_children"), F.col("childless").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    nodes = store(own, "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    kept, sums = ["depth", "conv_id", "n_convs", "above"], ["n_children", "n_leaves", "saved_tokens"]
    for k in range(deepest.bit_length()):
        up = F.get("above", F.lit(k))
        itself = F.struct("node", *kept, *sums)
        nothing = [F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in kept]
        child = F.lit(int(k == 0)).cast("long").alias("n_children")
        upwards = F.struct(up.alias("node"), *nothing, child, *sums[1:])
        sent = nodes.select(F.explode(F.when(up.isNull(), F.array(itself)).otherwise(F.array(itself, upwards))).alias("sent")).select("sent.*")
        nodes = sent.groupBy("node").agg(*(F.first(c, ignorenulls=True).alias(c) for c in kept), *(F.sum(c).alias(c) for c in sums))
    nodes = store(nodes.withColumn("parent", F.get("above", F.lit(0))).drop("above"), "trie-sums")

    ends = shards.where("size(ends) > 0").select("node", F.explode("ends").alias("end"))
    pieces = ends.groupBy("node", F.floor(F.col("end") / LISTED).alias("part")).agg(F.concat_ws(",", F.sort_array(F.collect_list("end")).cast("array<string>")).alias("piece"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "piece").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(digests, "node", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", *kept[2:3], *sums, F.coalesce("ends_sha256", none).alias("ends_sha256"))
    )
