"""Text quality by a generalised additive model with pairwise interactions.

A text is described by some twenty measures of form: how long its words are, how
much of it is signs, capitals or digits, how often lines and words repeat. Each
measure is cut into bins. Boosting visits the measures in turn, again and again,
and each time adds a small step of a shallow tree over that measure's bins to its
lookup table. Then the pairs of measures that explain most of what is left get
tables over both bins in the same way. A score is a sum of table entries, so one
can read off what each measure contributed.

The model is fitted on a bounded sample of labelled texts. Whole texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.kernel_language import held_out
from churnwatch.llm.tables import add_text_columns
from churnwatch.llm.text import LOWER, groups, span_hashes, text_bytes, words
from churnwatch.sources.tables import scan_table

MEASURES = (
    "bytes", "words", "word length", "longest word", "long words", "distinct words", "one-letter words", "short words", "signs", "capitals", "digits",
    "marked words", "words after a sentence end", "lines", "bytes a line", "short lines", "repeated lines", "repeated neighbours", "commonest byte", "other scripts",
    "signs between words", "shouted words",
)
#: Bins of one measure at most.
BINS = 32

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_SMALL = np.zeros(256, dtype=bool)
_SMALL[97:123] = True


def _distinct(hashes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """How many different hashes each text has."""
    of = np.repeat(np.arange(len(per_text)), per_text)
    order = np.lexsort((hashes, of))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    return np.bincount(of[order][fresh], minlength=len(per_text))


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MEASURES for each text, given as bytes and offsets. Empty texts have zeros."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    if not len(data):
        return np.zeros((n, len(MEASURES)))

    def total(marks: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[at]).astype(np.float64)

    found = words(data, offsets)
    ends = np.concatenate([[0], np.cumsum(found.per_text)])
    lengths = found.ends - found.starts
    longest = np.zeros(n)
    full = found.per_text > 0
    if full.any():
        longest[full] = np.maximum.reduceat(lengths, ends[:-1][full])
    signs = np.concatenate([[0], np.cumsum(_SIGN[data])])
    capitals, small = (np.concatenate([[0], np.cumsum(x[data])]) for x in (_CAPITAL, _SMALL))
    in_word = signs[found.ends] - signs[found.starts]
    shouted = (capitals[found.ends] - capitals[found.starts] > 1) & (small[found.ends] == small[found.starts])
    inner = np.ones(len(lengths), dtype=bool)  # words that follow one in the same text
    inner[ends[:-1][full]] = False
    after = inner & np.isin(data[np.roll(found.ends, 1) - 1], [33, 46, 63])
    same = inner & (found.hashes == np.roll(found.hashes, 1))

    breaks = data == 10
    begins = np.zeros(len(data), dtype=bool)
    begins[offsets[:-1][sizes > 0]] = True
    begins[1:] |= breaks[:-1]
    starts = np.flatnonzero(begins)
    line_ends = np.append(starts[1:], len(data))
    lines = np.diff(np.searchsorted(starts, offsets))
    line_sizes = line_ends - starts
    repeated = lines - _distinct(span_hashes(data, starts, line_ends), lines)
    commonest = np.zeros(n)
    for i in np.flatnonzero(sizes).tolist():
        counts = np.bincount(LOWER[data[offsets[i] : offsets[i + 1]]], minlength=256)
        counts[0x20] = 0
        commonest[i] = counts.max()

    def per(x: np.ndarray, of: np.ndarray) -> np.ndarray:
        return x / np.maximum(of, 1)

    n_words = found.per_text
    return np.column_stack([
        sizes, n_words, per(total(lengths, ends), n_words), longest, per(total(lengths > 12, ends), n_words), per(_distinct(found.hashes, n_words), n_words),
        per(total(lengths == 1, ends), n_words), per(total(lengths <= 3, ends), n_words), per(total(_SIGN[data]), sizes), per(total(_CAPITAL[data]), sizes),
        per(total((data >= 48) & (data < 58)), sizes), per(total(in_word > 1, ends), n_words), per(total(after, ends), n_words), lines, per(sizes, lines),
        per(np.diff(np.concatenate([[0], np.cumsum(line_sizes < 20)])[np.searchsorted(starts, offsets)]), lines), per(repeated, lines), per(total(same, ends), n_words),
        per(commonest, sizes), per(total(data > 127), sizes), per(total((in_word == lengths) & (lengths > 0), ends), n_words), per(total(shouted, ends), n_words),
    ])


@dataclass
class AdditiveModel:
    """Bin edges and a table for each measure, tables for pairs of measures, and the intercept."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    intercept: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, rows[:, i], side="right") for i, edges in enumerate(self.edges)]).astype(np.int64)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that a text with these measures has label 1."""
        bins = self.bins(rows)
        total = self.intercept + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """A shallow tree over ordered bins: up to `leaves` ranges of them, each with its Newton step."""
    down, across = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def gain(low: int, high: int) -> tuple[float, int]:
        cuts = np.arange(low + 1, high)
        if not len(cuts):
            return 0.0, low
        g, w = down[cuts] - down[low], across[cuts] - across[low]
        rest, left = down[high] - down[low] - g, across[high] - across[low] - w
        gains = g**2 / (w + 1) + rest**2 / (left + 1) - (g + rest) ** 2 / (w + left + 1)
        gains[(w < least) | (left < least)] = 0
        best = int(gains.argmax())
        return float(gains[best]), int(cuts[best])

    ranges = [(0, len(gradient))]
    while len(ranges) < leaves:
        (most, cut), at = max((gain(*x), i) for i, x in enumerate(ranges))
        if most <= 0:
            break
        low, high = ranges[at]
        ranges[at : at + 1] = [(low, cut), (cut, high)]
    out = np.zeros(len(gradient))
    for low, high in ranges:
        out[low:high] = (down[high] - down[low]) / (across[high] - across[low] + 1)
    return out


def _pair_step(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[np.ndarray, float]:
    """A tree with one cut on each of two measures, and what it gains. The arrays have one row and column for each bin."""
    down, across = (np.pad(x.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0))) for x in (gradient, weight))
    g, w = ([x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]] for x in (down, across))
    gains = sum(a**2 / (b + 1) for a, b in zip(g, w)) - down[-1, -1] ** 2 / (across[-1, -1] + 1)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    out = np.zeros(gradient.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            if weight[rows, columns].sum() >= least:
                out[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1)
    return out, float(gains[i, j])


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 10, rate: float = 0.1, leaves: int = 3, least: float = 1.0) -> AdditiveModel:
    """Boost lookup tables for single measures in `rounds` cycles, then for the best `pairs` of them in a third as many.

    `labels` are 0 or 1. Every leaf weighs at least `least`, in units of the variance of its predictions.
    With one label only, every text gets that label's share.
    """
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for i in range(rows.shape[1])]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, np.zeros((rows.shape[1], BINS)), [], np.zeros((0, BINS, BINS)), float(np.log(share / (1 - share))))
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i in range(rows.shape[1]):
            gradient, weight = (np.bincount(bins[:, i], x, BINS) for x in slopes())
            step = rate * _step(gradient, weight, leaves, least)
            model.tables[i] += step
            total += step[bins[:, i]]
    codes = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(rows.shape[1]), 2)}

    def pair_step(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return _pair_step(*(np.bincount(codes[pair], x, BINS * BINS).reshape(BINS, BINS) for x in slopes()), least)

    model.pairs = sorted(codes, key=lambda pair: (-pair_step(pair)[1], pair))[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(rounds // 3):
        for table, pair in zip(model.pair_tables, model.pairs):
            step = rate * pair_step(pair)[0]
            table += step
            total += step.reshape(-1)[codes[pair]]
    return model


def _measured(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    rows = [np.zeros((0, len(MEASURES)))]
    for first, last in groups(offsets):
        rows.append(measures(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]))
    return np.concatenate(rows)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> AdditiveModel:
    """Fit on about `per_class` hash-chosen texts of each label in `labels` (doc_id, quality).

    Null ids and labels don't count; an id with both labels counts as 0. Only the
    sample's measures, not its texts, reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.broadcast(known.where(draw < F.when(F.col("quality") > 0, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")
    rows = add_text_columns(sample, lambda x: [pa.array([*_measured(x)], pa.list_(pa.float64()))], "measures array<double>", ["doc_id", "quality"]).toArrow()
    measured = rows["measures"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    given = rows["quality"].to_numpy().astype(np.float64)
    order = np.lexsort((*measured.T, given))  # the fit doesn't depend on which task came first
    return fit_additive_model(measured[order], given[order])


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """Add `score`, 0 to 1, to the `keep` columns of `docs`. Null texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, lambda x: [pa.array(shared.value.score(_measured(x)))], "score double", keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model that learns from three quarters of the labelled ones."""
    docs = scan_table(spark, data_dir, "documents")
    labels = scan_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out(4, 2))
    scored = score_quality(docs.withColumn("held_out", held_out(4, 2)), fit_quality_model(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
