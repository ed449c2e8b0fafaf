"""Approximate nearest neighbours on robust-pruned directed graphs.

Vectors are dealt by hash into shards of bounded size, and each shard gets a
graph. To place a vector, a greedy search proposes neighbours; pruning with a
relaxed distance then keeps near ones that point in different directions, so
that later searches find a way from anywhere. A query goes through every shard
with a beam search, and the best of all shards are its answer. Equal vectors
are one node of the graph, which stands for all their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.llm.tables import store
from churnwatch.llm.vectors import matrix, usable_vectors
from churnwatch.sources.tables import scan_table

#: Vectors of a shard, on average, and queries of a block that meets a shard in one task.
SHARD = 4096
BLOCK = 512
#: Edges of a node, and how much longer a detour may be for a pruned edge.
DEGREE = 24
RELAXED = 1.2
#: Nodes that a search keeps in view while building and while answering, and expands at once.
BUILD_BEAM, QUERY_BEAM, EXPANDED = 48, 128, 4
#: Nodes that are placed together.
PLACED = 256


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nodes nearest to each query that a search finds, nearest first, and their squared distances.

    Missing ones are -1 at an infinite distance.
    """
    rows, norms, own = np.arange(len(queries))[:, None], _squares(points), _squares(queries)
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    nodes = np.broadcast_to(entries, (len(queries), len(entries)))
    beam_nodes, beam_far = np.full((len(queries), beam), -1), np.full((len(queries), beam), np.inf, dtype=np.float32)
    beam_done = np.ones((len(queries), beam), dtype=bool)
    while True:
        far = norms[nodes] + own[:, None] - 2 * np.matmul(points[nodes], queries[:, :, None])[:, :, 0]
        far = np.where((nodes < 0) | seen[rows, nodes], np.inf, far).astype(np.float32)
        seen[rows, nodes] = True
        all_nodes, all_far = np.concatenate([beam_nodes, nodes], axis=1), np.concatenate([beam_far, far], axis=1)
        all_done = np.concatenate([beam_done, ~np.isfinite(far)], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        beam_nodes, beam_far, beam_done = all_nodes[rows, order], all_far[rows, order], all_done[rows, order]
        open_first = np.argsort(beam_done, axis=1, kind="stable")[:, :EXPANDED]
        fresh = ~beam_done[rows, open_first]
        if not fresh.any():
            return np.where(np.isfinite(beam_far), beam_nodes, -1), beam_far
        beam_done[rows, open_first] = True
        nodes = np.where(fresh[:, :, None], graph[beam_nodes[rows, open_first]], -1).reshape(len(queries), -1)
        nodes = np.sort(nodes, axis=1)
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE neighbours for each node of `of`, from rows of candidates (-1: none)."""
    rows = np.arange(len(of))
    near = points[candidates]
    far = ((near - points[of][:, None]) ** 2).sum(axis=2)
    far[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1), near[rows[:, None], order]
    sizes = (near**2).sum(axis=2)
    between = sizes[:, :, None] + sizes[:, None] - 2 * near @ near.transpose(0, 2, 1)
    kept = np.full((len(of), DEGREE), -1)
    for k in range(DEGREE):
        best = np.argmax(np.isfinite(far), axis=1)
        alive = np.isfinite(far[rows, best])
        if not alive.any():
            break
        kept[alive, k] = candidates[rows, best][alive]
        far[relaxed**2 * between[rows, best] <= far] = np.inf
        far[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each point (rows of DEGREE node numbers, -1: none) and the entry nodes of searches."""
    n, draw = len(points), np.random.default_rng(seed)
    entries = np.unique(np.append(draw.integers(0, n, 15), np.argmin(_squares(points - points.mean(axis=0)))))
    graph = np.where(np.arange(DEGREE) < DEGREE // 2, draw.integers(0, n, (n, DEGREE)), -1)
    for relaxed in (1.0, RELAXED):
        order = draw.permutation(n)
        for at in range(0, n, PLACED):
            placed = order[at : at + PLACED]
            found, _ = beam_search(points, graph, entries, points[placed], BUILD_BEAM)
            graph[placed] = robust_prune(points, placed, np.concatenate([found, graph[placed]], axis=1), relaxed)
            back, source = graph[placed].ravel(), np.repeat(placed, DEGREE)
            source, back = source[back >= 0], back[back >= 0]
            by = np.argsort(back, kind="stable")
            targets, first, counts = np.unique(back[by], return_index=True, return_counts=True)
            for low in range(0, counts.max(initial=0), DEGREE):  # each node gets its new edges, some at a time
                some = counts > low
                spot = first[some][:, None] + low + np.arange(DEGREE)
                new = np.where(low + np.arange(DEGREE) < counts[some][:, None], source[by][np.minimum(spot, len(by) - 1)], -1)
                new[(new[:, :, None] == graph[targets[some]][:, None]).any(axis=2)] = -1
                graph[targets[some]] = robust_prune(points, targets[some], np.concatenate([graph[targets[some]], new], axis=1), relaxed)
    return graph, entries


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("vec_id")
    points, node = np.unique(matrix(shard["vector"]), axis=0, return_inverse=True)
    order = np.argsort(node.ravel(), kind="stable")
    graph, entries = build_graph((points - points.mean(axis=0)).astype(np.float32))
    parts = {"points": points, "ids": shard["vec_id"].to_numpy()[order], "sizes": np.bincount(node.ravel()), "graph": graph.astype(np.int32), "entries": entries}
    return pd.DataFrame({"width": [shard["width"].iloc[0]], "shard": [shard["shard"].iloc[0]]} | {k: [x.tobytes()] for k, x in parts.items()})


def _answers(neighbours: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        row, asked = index.iloc[0], matrix(queries["vector"])
        points = np.frombuffer(row["points"]).reshape(-1, asked.shape[1])
        sizes = np.frombuffer(row["sizes"], dtype=np.int64)
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(row["ids"], dtype=np.int64)
        middle = points.mean(axis=0)
        graph = np.frombuffer(row["graph"], dtype=np.int32).reshape(-1, DEGREE)
        found, _ = beam_search((points - middle).astype(np.float32), graph, np.frombuffer(row["entries"], dtype=np.int64), (asked - middle).astype(np.float32), max(QUERY_BEAM, 2 * neighbours))
        out = []
        for query, point, nodes in zip(queries["vec_id"].tolist(), asked, found):
            nodes = nodes[nodes >= 0]
            counts = np.minimum(sizes[nodes], neighbours + 1)  # ids of a node ascend, and one may be the query itself
            spots = np.repeat(starts[nodes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            far = np.repeat(np.sqrt(((points[nodes] - point) ** 2).sum(axis=1)), counts)
            near = ids[spots]
            near, far = near[near != query], far[near != query]
            best = np.lexsort((near, far))[:neighbours]
            out.append(pd.DataFrame({"query_id": query, "vec_id": near[best], "score": far[best]}))
        return pd.concat(out)

    return search


def nearest_neighbours(embeddings: DataFrame, is_query: Column, neighbours: int = 10) -> DataFrame:
    """The nearest other vectors of each query row, by Euclidean distance: query_id, rank from 1, vec_id, score.

    `is_query` is a condition on vec_id. See usable_vectors for rows that take
    no part. Vectors are compared with those of their own length only. Ties go
    to the smaller id. A table with fewer candidates gives fewer rows.
    """
    vectors = store(usable_vectors(embeddings).withColumn("width", F.size("vector")), "search-vectors")
    shards = max(1, math.ceil(vectors.count() / SHARD))
    queries = vectors.where(is_query)
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = store(
        dealt.groupBy("width", "shard").applyInPandas(_index, "width int, shard int, points binary, ids binary, sizes binary, graph binary, entries binary"), "search-graphs"
    )
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["width", "shard", "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_answers(neighbours), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all vectors."""
    return nearest_neighbours(scan_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
