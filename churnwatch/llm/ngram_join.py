"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

An exact join: two texts are linked when their sets of n-grams are at least as
similar as asked, and every text gets the smallest id that its links reach.

How candidates are found. Let a set have n grams; a partner shares at least T
of them. Order all grams the same way everywhere. The first shared gram then
lies among the first n - T + 1 grams of both sets, their prefix. With rare
grams first, most texts have only grams of their own in the prefix and drop
out. If the first shared gram is rare, it alone is the index key. If it is
frequent, both sets are "crowded", and for those the prefix is extended until
it must hold two shared grams with no other gram of either set between them.
There are at most D unshared grams, so D + 2 shared ones are enough. The index
keys of crowded sets are these pairs of neighbours, which are far more
selective than the frequent grams alone, and their number grows with the text
only linearly.

How groups stay cheap. Copies with equal sets are one class. In each bucket of
the index, every class is first compared with one other. Classes of a bucket
that are then still in different groups are all compared. In small buckets this
is a join. The members of large buckets, which often overlap, are dealt into
blocks; two blocks that meet in any bucket are compared once, by a matrix
product, and return only the links that hold their groups together. So no link
between groups is lost, and no list of all pairs is ever made.

Hashes of 63 bits stand for n-grams and for whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.tables import add_text_columns, connected_components, in_small_batches, key_filter, least_reached, may_hold, store, temporary_tables
from churnwatch.llm.text import groups, mix_int, shingle_sets, text_bytes
from churnwatch.sources.tables import scan_table

#: A gram in more texts than this is frequent, and no index key by itself.
FREQUENT = 32
#: Members of a bucket that are compared by a join at most, and members of a block, on average.
SMALL, BLOCK = 16, 1024


def _set_key(grams: np.ndarray) -> int:
    return mix_int(int(grams.sum(dtype=np.uint64)) + 0x9E3779B97F4A7C15 * len(grams))


def _least_shared(n: int, percent: int) -> int:
    """Grams that a set of n shares at least with any partner."""
    return -(-percent * n // 100)


def _neighbours_within(n: int, percent: int) -> int:
    """Length of the prefix that holds two neighbouring shared grams of a set of n."""
    t = Fraction(percent, 100)
    unshared = (2 - 3 * t / (1 + t)) * n + (1 - 3 * t / (1 + t)) * _least_shared(n, percent)
    return min(n, int(unshared) + 3)


def _sketches(width: int, percent: int):
    """Per text: its id, set key, set size and the grams that can come into its prefix."""
    pool = ((100 - percent) / 100 + 0.12) * 2.0**63

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in groups(offsets):
                at = offsets[first : last + 1]
                keys, sizes, pooled, kept = [], [], [], []
                for grams in shingle_sets(data[at[0] : at[-1]], at - at[0], width):
                    n = len(grams)
                    inside = int(np.searchsorted(grams, np.uint64(min(pool, 2.0**63 - 1024))))
                    keys.append(_set_key(grams) if n else None)
                    sizes.append(n)
                    pooled.append(inside)
                    kept.append(grams[: max(inside, n - _least_shared(n, percent) + 1)] if n else grams)
                lengths = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array(keys, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(pooled, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(kept).view(np.int64))),
                    ],
                    ["doc_id", "set_key", "n_shingles", "pooled", "grams"],
                )

    return run


def _known_grams(bits: np.ndarray):
    """The grams of each set that a filter may hold, one a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("grams")
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(counts)), counts)
            keep = may_hold(bits.value, flat)
            rows = pa.array(of[keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key").take(rows), batch.column("n_shingles").take(rows), batch.column("pooled").take(rows), pa.array(counts[of[keep]]).cast(pa.int32()), pa.array(flat[keep])],
                ["set_key", "n_shingles", "pooled", "kept", "gram"],
            )

    return run


def _whole_sets(bits: np.ndarray, width: int):
    """The whole gram sets of the texts whose id a filter may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            wanted = may_hold(bits.value, ids.fill_null(0).to_numpy(zero_copy_only=False)) | ids.is_null().to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(wanted))
            data, offsets = text_bytes(batch.column("text"))
            for first, last in groups(offsets):
                at = offsets[first : last + 1]
                sets = list(shingle_sets(data[at[0] : at[-1]], at - at[0], width))
                lengths = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                short = (np.concatenate(sets) >> np.uint64(31)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array([_set_key(x) if len(x) else None for x in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(lengths), pa.array(short))],
                    ["doc_id", "set_key", "grams"],
                )

    return run


def _neighbour_pairs(percent: int):
    """Index keys of crowded sets: neighbouring grams within the extended prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("grams")
            flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            keys, sets = [], []
            for key, start, end in zip(batch.column("set_key").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
                grams = flat[start : start + _neighbours_within(end - start, percent)]
                keys.append((grams[:-1] << np.uint64(32) | grams[1:]).view(np.int64))
                sets.append(np.full(len(keys[-1]), key, dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sets))], ["key", "set_key"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    both = F.size("grams_a") + F.size("grams_b")
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (both - shared)).select("a", "b")


def _index(sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Index keys (key, set_key), and whole sets (set_key, grams), of the texts that can have partners."""
    sc = docs.sparkSession.sparkContext
    shared = store(
        sketches.select("set_key", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("texts"), F.min("set_key").alias("least"), F.max("set_key").alias("most"))
        .where("least != most")
        .select("gram", "texts"),
        "shared-grams",
    )
    bits = sc.broadcast(key_filter(shared.select("gram")))
    known = sketches.where("set_key is not null").select("set_key", "n_shingles", "pooled", "grams").mapInArrow(_known_grams(bits), "set_key long, n_shingles long, pooled int, kept int, gram long")
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    own = F.col("kept") - F.size("found")
    first = (
        known.join(shared, "gram")
        .groupBy("set_key", "n_shingles", "pooled", "kept")
        .agg(F.sort_array(F.collect_set(F.struct("texts", "gram"))).alias("found"))
        .select("set_key", F.when(F.col("pooled") <= prefix, F.col("found")).otherwise(F.slice("found", 1, F.greatest(F.lit(0), prefix - own).cast("int"))).alias("found"))
        .where(F.size("found") > 0)
    )
    first = store(first, "prefixes")
    chosen = first.select("set_key").join(sketches.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "set_key")
    bits = sc.broadcast(key_filter(chosen.where("doc_id is not null").select("doc_id")))
    whole = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_whole_sets(bits, width), "doc_id long, set_key long, grams array<int>")
    sets = store(
        whole.join(chosen.withColumnRenamed("doc_id", "first_id"), "set_key").where("doc_id <=> first_id").groupBy("set_key").agg(F.first("grams").alias("grams")),
        "gram-sets",
    )
    rare = first.select("set_key", F.explode("found").alias("x")).where(F.col("x.texts") <= FREQUENT).select(F.col("x.gram").alias("key"), "set_key")
    crowded = first.where(F.exists("found", lambda x: x["texts"] > FREQUENT)).select("set_key")
    pairs = sets.join(crowded, "set_key", "left_semi").mapInArrow(_neighbour_pairs(percent), "key long, set_key long")
    return store(rare.unionByName(pairs), "gram-index"), sets


def _block_links(percent: int):
    """Links (a, b) that connect what the links between the sets of two blocks connect."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        grams = [*left["grams"], *right["grams"]]
        sizes = np.array([*map(len, grams)])
        of = np.repeat(np.arange(len(grams)), sizes)
        _, gram, texts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        column = np.where(texts > 1, np.cumsum(texts > 1) - 1, -1)[gram]
        shared = np.zeros((len(left), len(right)), dtype=np.float32)
        for low in range(0, column.max(initial=-1) + 1, 2048):
            some = (column >= low) & (column < low + 2048)
            marks = np.zeros((len(grams), 2048), dtype=np.float32)
            marks[of[some], column[some] - low] = 1
            shared += marks[: len(left)] @ marks[len(left) :].T
        both = sizes[: len(left), None] + sizes[len(left) :]
        a, b = np.nonzero(100 * shared >= percent * (both - shared))
        ids, place = np.unique(np.concatenate([left["set_key"], right["set_key"]]), return_inverse=True)
        root = least_reached(len(ids), place[a], place[len(left) + b])
        linked = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})

    return compare


def _large_bucket_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within buckets (key, set_key, members) by comparing blocks of sets.

    A set's block is a part of the largest bucket that it is in, so that sets
    which meet in many buckets are mostly in one block.
    """
    largest = buckets.groupBy("set_key").agg(F.max(F.struct("members", "key")).alias("in"))
    part = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("in.members") / BLOCK))
    dealt = store(largest.select("set_key", F.xxhash64("in.key", part).alias("block")), "set-blocks")
    met = buckets.join(dealt, "set_key").select("key", "block").distinct()
    pairs = store(
        met.withColumnRenamed("block", "block_a").join(met.withColumnRenamed("block", "block_b"), "key").where("block_a <= block_b").select("block_a", "block_b").distinct(), "block-pairs"
    )
    held = store(dealt.join(sets, "set_key"), "block-sets")
    left = held.withColumnRenamed("block", "block_a").join(pairs, "block_a").select("block_a", "block_b", "set_key", "grams")
    right = held.withColumnRenamed("block", "block_b").join(pairs, "block_b").select("block_a", "block_b", "set_key", "grams").toDF("block_a", "block_b", "set_key", "grams")
    return left.groupBy("block_a", "block_b").cogroup(right.groupBy("block_a", "block_b")).applyInPandas(_block_links(percent), "a long, b long")


def _set_links(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect exactly the sets which all links connect."""
    least = index.groupBy("key").agg(F.min("set_key").alias("a"), F.max("set_key").alias("most")).where("a != most").select("key", "a")
    stars = index.join(least, "key").groupBy(F.col("set_key").alias("b")).agg(F.min("a").alias("a")).where("a < b")
    links = store(_verified(stars, sets, percent), "first-links")
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    grouped = index.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    open_keys = grouped.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("members")).where("x != y").select("key", "members")
    grouped = store(grouped.join(open_keys, "key"), "open-buckets")
    small = grouped.where(F.col("members") <= SMALL)
    left = small.select("key", F.col("set_key").alias("a"), F.col("root").alias("root_a"))
    right = small.select("key", F.col("set_key").alias("b"), F.col("root").alias("root_b"))
    rest = left.join(right, "key").where("a < b and root_a != root_b").select("a", "b").distinct()
    large = _large_bucket_links(grouped.where(F.col("members") > SMALL).select("key", "set_key", "members"), sets, percent)
    return links.unionByName(_verified(rest, sets, percent)).unionByName(large)


def add_set_keys(docs: DataFrame, width: int, keep: list[str]) -> DataFrame:
    """Add `set_key` to the `keep` columns: a key of the text's set of n-grams, null without words."""

    def keys(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        found = []
        for first, last in groups(offsets):
            at = offsets[first : last + 1]
            found += [_set_key(grams) if len(grams) else None for grams in shingle_sets(data[at[0] : at[-1]], at - at[0], width)]
        return [pa.array(found, pa.int64())]

    return add_text_columns(docs, keys, "set_key long", keep)


def ngram_jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, keys: bool = False) -> DataFrame:
    """Group texts whose sets of `width`-word n-grams have a Jaccard similarity of `percent` % or more.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns a row
    for each input row: doc_id, n_shingles (distinct n-grams; a text with fewer
    words is one n-gram), component_id (the smallest doc_id that links reach).
    Null and wordless texts have 0 n-grams and are linked with nothing. Rows
    that repeat an id are texts of their own. Rows with a null id take part,
    but no component is named after them unless it has no other id.

    As ids may repeat, component_id doesn't always tell components apart. With
    `keys`, two more columns do: set_key, as add_set_keys gives it, and
    component_key. Both are null for texts without n-grams.
    """
    if not 67 <= percent <= 100:  # less similar crowded sets need not have two neighbouring grams in common
        raise ValueError("percent must be from 67 to 100")
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with temporary_tables(docs.sparkSession):
        sketches = store(
            texts.mapInArrow(_sketches(width, percent), "doc_id long, set_key long, n_shingles long, pooled int, grams array<long>"),
            "gram-sketches",
        )
        rows = store(sketches.select("doc_id", "n_shingles", "set_key"), "gram-counts", lasting=True)
        index, sets = _index(sketches, texts, width, percent)
        roots = store(connected_components(_set_links(index, sets, percent)), "linked-sets", lasting=True).withColumnRenamed("node", "set_key")
    classes = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id")).join(roots, "set_key", "left")
    linked = classes.where("root is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = classes.join(linked, "root", "left").select("set_key", F.coalesce("least_id", "first_id").alias("component_id"), F.coalesce("root", "set_key").alias("component_key"))
    more = ["set_key", "component_key"] if keys else []
    return rows.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *more)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles are at least 90 % the same."""
    return ngram_jaccard_groups(scan_table(spark, data_dir, "documents"), width=3, percent=90)
