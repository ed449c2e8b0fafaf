"""Mix sources to target weights by fitting subset sums.

Every source gets a budget of words. Documents are counted by their exact
length, so a source is a short table of lengths and counts. From it, each
length first gives its proportional share, and bounded-knapsack dynamic
programming then finds counts that use up the rest of the budget to the word,
where that is possible. Last, a seeded order picks that many documents of each
length. A source whose budget exceeds its size is taken once whole and then
in part again.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.llm.tables import add_text_columns, store
from churnwatch.llm.text import SPACE, text_bytes
from churnwatch.sources.tables import scan_table

#: Words of the budget that are left to dynamic programming at first, and how many of the longest documents are if that misses.
FINE_WORDS, FINE_DOCUMENTS = 1 << 15, 16
#: Documents that are ordered in one task at most, on average.
ORDERED = 1 << 16


def word_counts(column: pa.Array) -> list[pa.Array]:
    """Words of each text: runs of anything but ASCII white space."""
    data, offsets = text_bytes(column)
    begins = ~SPACE[data]
    begins[1:] &= SPACE[data[:-1]]
    begins[offsets[offsets < len(data)]] = ~SPACE[data[offsets[offsets < len(data)]]]
    total = np.concatenate([[0], np.cumsum(begins)])
    return [pa.array(np.diff(total[offsets]))]


def _fill(lengths: np.ndarray, counts: np.ndarray, take: np.ndarray, left: int) -> int:
    """Add documents to `take` for up to `left` words, as many as can be reached exactly; returns the words still left."""
    reached, steps = [1], []
    whole = (1 << (left + 1)) - 1
    for i in np.argsort(lengths):
        length, spare = int(lengths[i]), int(counts[i] - take[i])
        spare, size = min(spare, left // length) if length else 0, 1
        while spare and not reached[-1] >> left & 1:
            size = min(size, spare)
            reached.append((reached[-1] | reached[-1] << size * length) & whole)
            steps.append((i, size))
            spare, size = spare - size, size * 2
        if reached[-1] >> left & 1:
            break
    at = best = reached[-1].bit_length() - 1
    for before, (i, size) in zip(reached[-2::-1], steps[::-1]):
        if not before >> at & 1:
            take[i] += size
            at -= size * int(lengths[i])
    return left - best


def _share_out(lengths: np.ndarray, counts: np.ndarray, budget: int, shared: int, rest: int) -> tuple[np.ndarray, int]:
    """Each length's share of `shared` words, then longest documents until at most `rest` of the budget is left; returns what is left too."""
    total = int((lengths * counts).sum())
    take = np.array([int(c) * shared // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((lengths * take).sum())
    order = np.argsort(-lengths)
    for i in chain(order, order):
        if left <= rest:
            break
        more = min(int(counts[i] - take[i]), 1, left // max(1, int(lengths[i])))
        take[i] += more
        left -= more * int(lengths[i])
    return take, left


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to `budget` from below as found.

    Each length gives its proportional share first. If the rest can't be met
    exactly, a rest as large as many of the longest documents is fitted as
    well. A budget no larger than that is fitted from nothing.
    """
    if budget >= int((lengths * counts).sum()):
        return counts.copy()
    take, left = _share_out(lengths, counts, budget, budget, FINE_WORDS)
    missed = _fill(lengths, counts, take, left)
    # All sums are multiples of the lengths' common divisor, so a smaller gap can't be closed.
    if missed >= np.gcd.reduce(lengths[counts > 0]):
        rest = max(FINE_WORDS, FINE_DOCUMENTS * int(lengths[counts > 0].max()))
        anew, left = _share_out(lengths, counts, budget, max(0, budget - rest), rest)
        if _fill(lengths, counts, anew, left) < missed:
            return anew
    return take


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Add `target` to a row for each source (source, source_size).

    The weights go round the sources in code point order, nulls last. Together
    the targets are `share` times all words. None exceeds `repeats` times its
    source; what is above goes to the others by weight. So the target is
    min(cap, level * weight), and the level follows from running sums over
    sources in the order in which a rising level reaches their caps.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (
        totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
        .withColumn("cap", F.col("source_size") * float(repeats))
        .withColumn("reach", F.col("cap") / F.col("weight"))
    )
    before = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - used) / (F.sum("weight").over(everything) - weighed)
    found = ranked.withColumn("level", level).withColumn("level", F.min(F.when(F.col("reach") >= F.col("level"), F.struct("reach", "level"))).over(everything)["level"])
    return found.withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap")).select("source", "source_size", "target")


def _fitted(group: pd.DataFrame) -> pd.DataFrame:
    total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    copies = int(target // total) if total else 0
    group = group.sort_values("size", ignore_index=True)
    group["copies"] = copies
    group["more"] = fit_counts(group["size"].to_numpy(), group["n"].to_numpy(), round(target - copies * total)) if total else 0
    return group[["key", "size", "n", "source_size", "target", "copies", "more"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 7) -> DataFrame:
    """Say how often a mix takes each document of `docs` (doc_id, source, text).

    Returns a row for each input row: doc_id, text_hash, size (words; 0 for a
    null text), source_size, target (both of its source), copies (times it is
    taken, 0 to `repeats`). Sources may be null, which counts as one more
    source. Equal rows are interchangeable. Runs with one seed agree.
    """
    sizes = store(
        add_text_columns(docs.withColumn("text_hash", F.xxhash64("text")), word_counts, "size long", ["doc_id", "source", "text_hash"])
        .withColumn("key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
        .withColumn("draw", F.xxhash64("doc_id", "text_hash", F.lit(seed))),
        "document-sizes",
    )
    lengths = store(sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "document-lengths")
    totals = lengths.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals.drop("key"), weights, share, repeats).withColumn("key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
    fitted = store(
        lengths.select("key", "size", "n").join(targets.drop("source"), "key").groupBy("key").applyInPandas(_fitted, "key string, size long, n long, source_size long, target double, copies int, more long"),
        "fitted-lengths",
    )
    # A length with very many documents is ordered in parts: the first parts are taken whole, and one in part.
    part = F.pmod(F.col("draw"), F.ceil(F.col("n") / ORDERED))
    rows = sizes.drop("source").join(fitted, ["key", "size"]).withColumn("part", part)
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("key", "size", "part").agg(F.count("*").alias("in_part")).withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0))).drop("in_part")
    order = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc_id"))
    taken = F.col("copies") + (F.col("before") + order <= F.col("more")).cast("int")
    return rows.join(parts, ["key", "size", "part"]).select("doc_id", "text_hash", "size", "source_size", "target", taken.alias("copies"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, weighted 3, 1, 2 in turn, to one and a half times their words."""
    mixed = mix_sources(scan_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
