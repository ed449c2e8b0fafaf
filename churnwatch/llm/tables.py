"""Stored intermediate tables, bounded key filters and linked groups, shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwatch.sources.workspace import checkpoint_root

#: Folders that store() has written for each open temporary_tables(), innermost last.
_temporary: list[list[str]] = []

#: A key filter always has this many bits (8 MB), however many keys it holds.
FILTER_BITS = 1 << 26


#: Rows that a Python worker gets at once. Spark's default of 10,000 whole texts takes too much memory.
BATCH_ROWS = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same table, in a session whose Arrow batches hold few enough whole texts; smaller settings stay."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name) or 0) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def store(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from the stored copy: a lost executor doesn't lead
    back to the texts, and only the columns in use are read again.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex}")
    if _temporary and not lasting:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, the folders that store() writes meanwhile, but for `lasting` ones.

    Results that are used later must not read from them.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for folder in _temporary.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a long column take.

    Rows whose bit is unset have none of the keys, so they can be skipped
    before a shuffle; the others need an exact join. The size is fixed. More
    keys only make it less selective.
    """
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        keys.select((place / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(({keys.columns[0]} & 63) as int))").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(bit)").alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the integer keys a filter made by key_filter may hold."""
    place = keys.astype(np.int64) & np.int64(FILTER_BITS - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of n items that each one reaches by the links a[i] - b[i]."""
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root).

    `links` has two columns of the same orderable type. Rounds of large-star
    and small-star contraction turn the links into a star around each root;
    every round is a few aggregations and joins, and is checkpointed. A root
    with very many neighbours is one side of a join, which Spark can split.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u")
        edges = near.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def add_text_columns(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], added: str, keep: list[str]) -> DataFrame:
    """The `keep` columns of a table, and those that `compute` makes from Arrow batches of its `text`.

    `added` gives the new columns as a schema string. An existing column with
    the name of a new one gives way to it.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c.lower() not in {n.lower() for n in new.names}]
    source = in_small_batches(docs).select(*(F.col(f"`{c}`") for c in keep), F.col("text").cast("string").alias("text being read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns - 1
            yield pa.RecordBatch.from_arrays(batch.columns[:n] + compute(batch.column(n)), keep + new.names)
        pa.default_memory_pool().release_unused()  # the worker lives on and shares memory with others

    return source.mapInArrow(run, StructType(source.schema.fields[:-1] + new.fields))
