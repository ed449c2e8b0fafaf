"""Toxicity by weak supervision.

Terms are whole words and word beginnings, so that inflected and compound forms
count too. Terms that stand out in a bounded sample of labelled texts become
lexicon voters, beside a short list of common insults and a few patterns of
style. A generative label model estimates how accurate each voter is, and how
far voters only repeat one another, and gives each sample text a probability of
being toxic; the given label is one voter among them. A linear classifier over
terms learns from these probabilities and then scores every text, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.kernel_language import held_out
from churnwatch.llm.tables import add_text_columns, in_small_batches, store
from churnwatch.llm.text import LOWER, groups, shingle_sets, span_hashes, text_bytes, words
from churnwatch.sources.tables import scan_table

#: Common insults: voters from the start, also where few texts are labelled.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "imbecile", "pathetic", "worthless", "disgusting", "trash", "scum", "loser", "clown",
    "filth", "vermin", "degenerate", "retard", "bastard", "bitch", "asshole", "fuck", "fucking", "slut", "whore", "cunt",
)
#: Lengths in bytes of the word beginnings that are terms.
BEGINNINGS = (4, 5, 6, 8)
#: Patterns of style: many capitals, many signs, shouted sentence ends.
PATTERNS = 3
#: Voters of the label model at most.
VOTERS = 256

_WORD = LOWER.copy()
_WORD[:128][~np.isin(np.arange(128), [*range(65, 91), *range(97, 123)])] = 0x20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in some texts, and the text of each."""
    text = _WORD[data]
    found = words(text, offsets)
    of = np.repeat(np.arange(len(offsets) - 1), found.per_text)
    if not len(of):
        return found.hashes, of
    hashes, texts = [found.hashes], [of]
    for n in BEGINNINGS:
        longer = found.ends - found.starts > n
        if longer.any():
            hashes.append(span_hashes(text, found.starts[longer], found.starts[longer] + n) + np.uint64(n))
            texts.append(of[longer])
    return np.concatenate(hashes), np.concatenate(texts)


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 0/1 for each text and pattern."""
    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    letters = per_text(_WORD[data] != 0x20)
    capitals = per_text((data >= 65) & (data <= 90))
    signs = per_text((data > 32) & (data < 48) | (data > 57) & (data < 65))
    return np.stack([capitals * 2 > letters, signs * 4 > letters, per_text(data == 33) * 50 > letters], axis=1) & (letters > 0)[:, None]


@dataclass
class ToxicityModel:
    """Sorted term hashes and their weights, the patterns' weights, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    patterns: np.ndarray
    intercept: float


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms and patterns of labelled texts, and two signatures that near copies share."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in groups(offsets):
            at = offsets[first : last + 1] - offsets[first]
            raw = data[offsets[first] : offsets[last]]
            hashes, of = _terms(raw, at)
            sets = [np.unique(hashes[of == i]).view(np.int64) for i in range(last - first)]
            runs = [x if len(x) else np.zeros(1, dtype=np.uint64) for x in shingle_sets(raw, at, 3)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic")[first:last],
                    pa.array([int(x.min()) for x in runs]),
                    pa.array([int(x.max()) for x in runs]),
                    pa.array([x.tolist() for x in _patterns(raw, at)], pa.list_(pa.bool_())),
                    pa.array(sets, pa.list_(pa.int64())),
                ],
                ["toxic", "least", "most", "patterns", "terms"],
            )


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 votes and given 0/1 labels.

    Each voter fires with one probability on toxic rows and another on clean
    rows. Voters that still agree within a class are correlated, and their
    evidence is shared out between them instead of being counted twice. The
    given labels start the estimate and stay a voter of estimated accuracy.
    """
    every = np.column_stack([votes, labels]).astype(np.float64)
    chance = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 0.01, 0.99)
        on = (chance @ every + 0.5) / (chance.sum() + 1)
        off = ((1 - chance) @ every + 0.5) / ((1 - chance).sum() + 1)
        rest = every - chance[:, None] * on - (1 - chance)[:, None] * off
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        agree = np.abs(rest.T @ rest / len(rest) / spread / spread[:, None])
        agree = np.where(agree > 0.2, agree, 0)
        np.fill_diagonal(agree, 1)
        evidence = (every * np.log(on / off) + (1 - every) * np.log((1 - on) / (1 - off))) / agree.sum(axis=0)
        chance = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence.sum(axis=1), -30, 30)))
    return chance


def _fit_linear(rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, width: int, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features against probabilities, by accelerated gradient steps."""
    weights, intercept, n = np.zeros(width), 0.0, max(1, len(targets))
    ahead, bias, speed = weights, intercept, 4.0 / (1 + np.sqrt(max(1, np.bincount(rows, minlength=1).max(initial=1))))
    for step in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(rows, ahead[columns], n) + bias, -30, 30))) - targets
        new = ahead - speed * (np.bincount(columns, miss[rows], width) / n + penalty * ahead)
        base = bias - speed * miss.mean()
        ahead, bias = new + step / (step + 3) * (new - weights), base + step / (step + 3) * (base - intercept)
        weights, intercept = new, base
    return weights, intercept


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 5000, terms: int = 4096) -> ToxicityModel:
    """Fit on about `per_class` hash-chosen texts of each label in `labels` (doc_id, toxic).

    Null ids and labels don't count; an id with both labels is toxic. `terms`
    bounds the classifier's vocabulary. Texts with the same label whose runs of
    three words have the same lowest and highest hash are copies, and count once.
    The same rows always give the same model.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") > 0, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = F.broadcast(known.where(draw < share))
    sample = in_small_batches(docs).select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select("text", "toxic")
    sample = sample.mapInArrow(_sampled, "toxic int, least long, most long, patterns array<boolean>, terms array<long>")
    one = F.min(F.struct("terms", "patterns")).alias("one")
    sample = store(sample.groupBy("toxic", "least", "most").agg(one).select("toxic", "least", "most", "one.*"), "toxicity-sample")
    seeds = np.concatenate([_terms(np.frombuffer(x.encode(), dtype=np.uint8), np.array([0, len(x)]))[0][:1] for x in INSULTS]).view(np.int64)

    toxic, n = (sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first())
    expected = F.col("n") * float(max(toxic, 1) / max(n, 1))
    excess = (F.col("toxic") - expected) / F.sqrt(expected)
    listed = (
        sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where((F.col("toxic") >= 5) & (F.col("toxic") >= 0.9 * F.col("n")) & (excess > 2))
        .orderBy(excess.desc(), "term").limit(terms).toArrow()["term"].to_numpy()
    )
    vocabulary, voters = np.unique(np.concatenate([listed, seeds])), np.unique(np.concatenate([listed[:VOTERS], seeds]))

    def listed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(vocabulary, x)) for x in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("patterns"), pa.array(found, pa.list_(pa.int64()))], ["toxic", "patterns", "places"])

    ordered = sample.orderBy("toxic", "least", "most").select("toxic", "patterns", "terms")  # so that every fit adds up alike
    rows = ordered.mapInArrow(listed_terms, "toxic int, patterns array<boolean>, places array<long>").toArrow()
    # Each listed insult also counts as a few short toxic texts, and as many texts without terms as clean ones.
    # So the insults have weight before any text is labelled.
    places = rows["places"].to_pylist() + [[int(np.searchsorted(vocabulary, x))] for x in seeds for _ in range(3)] + [[]] * (3 * len(seeds))
    extra = 6 * len(seeds)
    styles = np.concatenate([np.array(rows["patterns"].to_pylist(), dtype=bool).reshape(-1, PATTERNS), np.zeros((extra, PATTERNS), dtype=bool)])
    given = np.concatenate([rows["toxic"].to_numpy(), np.ones(extra // 2), np.zeros(extra // 2)])
    row, column = np.repeat(np.arange(len(places)), [*map(len, places)]), np.array([x for found in places for x in found], dtype=np.int64)
    votes = np.zeros((len(places), len(voters) + PATTERNS), dtype=bool)
    votes[:, len(voters) :] = styles
    voting = np.isin(vocabulary[column], voters)
    votes[row[voting], np.searchsorted(voters, vocabulary[column[voting]])] = True
    chance = label_model(votes, given)
    styled, style = np.nonzero(styles)
    weights, intercept = _fit_linear(np.concatenate([row, styled]), np.concatenate([column, len(vocabulary) + style]), chance, len(vocabulary) + PATTERNS)
    return ToxicityModel(vocabulary, weights[: len(vocabulary)], weights[len(vocabulary) :], float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Add `score`, 0 to 1, to the `keep` columns of `docs`. Null and empty texts get the score of a text without any term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        likely = np.zeros(1 << 20, dtype=bool)
        likely[model.terms & ((1 << 20) - 1)] = True
        data, offsets = text_bytes(column)
        out = np.zeros(len(column))
        for first, last in groups(offsets):
            at = offsets[first : last + 1] - offsets[first]
            raw = data[offsets[first] : offsets[last]]
            hashes, of = _terms(raw, at)
            hashes = hashes.view(np.int64)
            maybe = likely[hashes & ((1 << 20) - 1)]
            hashes, of = hashes[maybe], of[maybe]
            place = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
            sure = model.terms[place] == hashes
            pairs = np.unique(of[sure] * len(model.terms) + place[sure])
            total = np.bincount(pairs // len(model.terms), model.weights[pairs % len(model.terms)], last - first)
            out[first:last] = total + _patterns(raw, at) @ model.patterns + model.intercept
        return [pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))]

    return add_text_columns(docs, score, "score double", keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model that learns from two thirds of the labelled ones."""
    docs = scan_table(spark, data_dir, "documents")
    labels = scan_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(3, 1))
    scored = score_toxicity(docs.withColumn("held_out", held_out(3, 1)), fit_toxicity_model(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
