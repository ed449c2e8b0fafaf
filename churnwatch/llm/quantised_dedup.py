"""Near-duplicate vectors by product quantisation.

A coarse quantiser puts every vector into an inverted list. What remains of it
after taking off the list's centre is stored as one code for each of a few
subspaces. A vector is compared with its own list and with all those whose
border is no farther away than a partner can be. It is first compared with what
the codes stand for. The code's own error is known for each vector. So neither
step drops a partner, and exact cosines then decide.

The vectors are dealt evenly into blocks that fit a task's memory, and a pair
of blocks is the unit of work. A vector is sent once for each block, not for each
list that it is compared with. A pair of blocks returns the number of links for
each vector and only as many links as hold its groups together, however many
pairs there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.tables import connected_components, least_reached, store
from churnwatch.llm.vectors import matrix, usable_vectors
from churnwatch.sources.tables import scan_table

#: Vectors of a list aimed at, and lists at most.
LIST, LISTS = 1024, 4096
#: Bytes of a block's vectors at most, and the number of blocks that smaller tables are dealt into for the sake of parallel work.
BLOCK_BYTES, BLOCKS = 32 << 20, 8
#: Pairs that a task compares at once.
TILE = 1 << 18
#: Subspaces of a code, codes of each, and the vectors that both quantisers are fitted on at most.
SUBSPACES, CODES, SAMPLE = 8, 256, 20_000


def _means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    centres = points[np.random.default_rng(seed).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        which = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        counts = np.bincount(which, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, which, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Centres of the lists, and the code vectors of each subspace."""

    centres: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _means(sample, lists)
        rest = sample - centres[np.argmin((centres**2).sum(axis=1) - 2 * sample @ centres.T, axis=1)]
        return cls(centres, [_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])

    def split(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.codes), axis=1)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The vectors that lists and codes stand for."""
        return self.centres[lists] + np.concatenate([table[x] for table, x in zip(self.codes, codes.T)], axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each decoded residual is off."""
        parts = self.split(rest)
        chosen = [np.argmin((codes**2).sum(axis=1) - 2 * part @ codes.T, axis=1) for part, codes in zip(parts, self.codes)]
        missed = sum(((part - codes[x]) ** 2).sum(axis=1) for part, codes, x in zip(parts, self.codes, chosen))
        return np.stack(chosen, axis=1).astype(np.uint8), np.sqrt(missed)


def _place(quantiser):
    """Own list, codes and error of each vector."""

    def run(batches):
        for batch in batches:
            if batch.empty:
                continue
            model, rows = quantiser.value, matrix(batch["vector"])
            sizes = (model.centres**2).sum(axis=1)
            own = np.concatenate([np.argmin(sizes - 2 * some @ model.centres.T, axis=1) for some in np.array_split(rows, -(-len(rows) // 1024))])
            codes, missed = model.encode(rows - model.centres[own])
            yield batch[["class_id", "copies", "vector"]].assign(list=own, codes=[x.tobytes() for x in codes], missed=missed)

    return run


def _near_lists(centres: np.ndarray, rows: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
    """Which lists' borders lie within `reach` of each row, its own list included: a column for each list."""
    sizes = (centres**2).sum(axis=1)
    gaps = np.sqrt(np.maximum(sizes[:, None] + sizes - 2 * centres @ centres.T, 1e-12))
    near = np.empty((len(rows), len(centres)), dtype=bool)
    for at in range(0, len(rows), 1024):
        some, mine = rows[at : at + 1024], own[at : at + 1024]
        far = sizes - 2 * some @ centres.T
        near[at : at + 1024] = far - far[np.arange(len(some)), mine][:, None] <= 2 * reach * gaps[mine]
    return near


def _links(quantiser, least: float):
    """Number of links and the smallest connected id for the vectors of two blocks, or of one block with itself."""
    reach = math.sqrt(2 - 2 * least)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        model, ids, vectors = quantiser.value, rows["class_id"].to_numpy(), matrix(rows["vector"])
        lists, block, within = rows["list"].to_numpy(), rows["block"].to_numpy(), key[0] == key[1]
        guests, members = np.flatnonzero(block == key[0]), np.flatnonzero(block == key[1])
        coded = model.decode(lists, np.stack([np.frombuffer(x, dtype=np.uint8) for x in rows["codes"]]))
        # A unit vector x is near enough to a coded one y if |x - y| is at most the reach and y's error, or x.y at least this.
        enough = ((1 - (reach + rows["missed"].to_numpy()) ** 2 + (coded**2).sum(axis=1)) / 2 - 1e-5).astype(np.float32)
        coded, rough = coded.astype(np.float32), vectors.astype(np.float32)
        visits = _near_lists(model.centres, vectors[guests], lists[guests], reach + 1e-6)
        left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        members = members[np.argsort(lists[members], kind="stable")]
        for ours in np.split(members, np.flatnonzero(np.diff(lists[members])) + 1):
            if not len(ours):
                continue
            which = lists[ours[0]]
            theirs = guests[visits[:, which]]
            step = max(1, TILE // len(ours))
            for at in range(0, len(theirs), step):
                some = theirs[at : at + step]
                near = rough[some] @ coded[ours].T >= enough[ours]
                if within:
                    near &= ids[some][:, None] > ids[ours]
                i, j = np.nonzero(near)
                if len(i) * 16 < near.size:
                    sure = np.einsum("ij,ij->i", vectors[some[i]], vectors[ours[j]]) >= least
                    i, j = i[sure], j[sure]
                else:
                    i, j = np.nonzero(near & (vectors[some] @ vectors[ours].T >= least))
                left.append(some[i])
                right.append(ours[j])
        a, b, copies = np.concatenate(left), np.concatenate(right), rows["copies"].to_numpy()
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(counts)
        order = np.argsort(ids)
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        root = ids[order][least_reached(len(ids), place[a], place[b])][place]
        return pd.DataFrame({"class_id": ids[linked], "n_links": counts[linked].astype(np.int64), "root": root[linked]})

    return run


def _block_pairs(placed: DataFrame, blocks: int) -> DataFrame:
    """Each row once for every block that its own block meets: (a, b) names the pair, a <= b."""
    own = placed.withColumn("block", F.pmod(F.xxhash64("class_id", F.lit("block")), F.lit(blocks)).cast("int"))
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return met.select(F.least("block", "met").alias("a"), F.greatest("block", "met").alias("b"), "block", *placed.columns)


def _named_classes(classes: DataFrame, least: float) -> DataFrame:
    """Links and component of each class of equal vectors, all of one length: (same, n_links, component_id)."""
    n = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("class_id", F.lit("fit")), F.lit(1 << 30)) < int(min(1.0, SAMPLE / n) * (1 << 30))).select("class_id", "vector").toPandas().sort_values("class_id")
    if sample.empty:
        sample = classes.limit(1).select("class_id", "vector").toPandas()
    quantiser = classes.sparkSession.sparkContext.broadcast(Quantiser.fit(matrix(sample["vector"]), min(LISTS, max(1, n // LIST))))
    placed = classes.select("class_id", "copies", "vector").mapInPandas(
        _place(quantiser), "class_id long, copies long, vector array<double>, list int, codes binary, missed double"
    )
    blocks = max(-(-n * 8 * len(sample["vector"].iloc[0]) // BLOCK_BYTES), min(BLOCKS, -(-n // LIST)))
    pairs = _block_pairs(placed, blocks).repartition(blocks * (blocks + 1) // 2, "a", "b")
    found = pairs.groupBy("a", "b").applyInPandas(_links(quantiser, least), "class_id long, n_links long, root long")
    found = store(found, "vector-links")
    counts = found.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(found.select("class_id", "root")).withColumnRenamed("node", "class_id")
    named = classes.select("same", "class_id", "copies").join(counts, "class_id", "left").join(roots, "class_id", "left")
    return named.select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "class_id").alias("component_id"))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is `least` or more: vec_id, n_links, component_id, kept.

    A row for each id. component_id is the smallest id that links reach; kept
    marks the rows it names. Vectors that usable_vectors leaves out are linked
    with nothing. Only vectors of equal length are compared; each length is
    searched by itself. Equal directions in equal numbers are one class with
    copies.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = usable_vectors(embeddings).withColumn("norm", norm).withColumn("vector", F.transform("vector", lambda x: x / F.col("norm"))).drop("norm")
    unit = store(unit.withColumn("same", F.xxhash64("vector")).withColumn("width", F.size("vector")), "unit-vectors")
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    classes = unit.groupBy("width", "same").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
    widths = [r["width"] for r in unit.select("width").distinct().orderBy("width").collect()]
    if not widths:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    named = [_named_classes(store(classes.where(F.col("width") == width).drop("width"), "vector-classes"), least).withColumn("width", F.lit(width)) for width in widths]
    linked = unit.select("vec_id", "width", "same").join(reduce(DataFrame.unionByName, named), ["width", "same"]).drop("width", "same")
    component = F.coalesce("component_id", "vec_id")
    return every.join(linked, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings whose cosine is 0.9 or more."""
    return near_duplicate_vectors(scan_table(spark, data_dir, "embeddings"))
