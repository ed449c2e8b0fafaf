"""Language identification with a string kernel.

The kernel of two texts is the cosine of their sets of byte n-grams of one to
four bytes (letters in lower case; all else is one separator). The sets are
hashed to a fixed number of bits. Landmark texts give the Nyström approximation
of the kernel, and ridge regression on it fits one scorer per language against
the rest. Both need only a bounded sample of labelled texts. Scoring a batch is
two matrix products, and whole texts are read.

The scorers only compare languages. Whether a text is in its best language at
all is told by the share of its n-grams that the language's landmarks have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.tables import add_text_columns
from churnwatch.llm.text import LOWER, groups, text_bytes
from churnwatch.sources.tables import scan_table

#: Hashed n-grams that a text can have.
GRAMS = 1 << 14
#: Longest n-gram in bytes.
LONGEST = 4
#: A text is cut into equal windows of about this many bytes.
WINDOW = 4096
#: Rows of one matrix product.
ROWS = 256
#: Part of a language's labelled texts that may be unlike the others.
UNLIKE = 0.01
#: What texts without a letter are called.
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


@dataclass
class LanguageModel:
    """Languages, the landmarks' n-gram bits, and each landmark's weight for each language.

    `members` averages over the landmarks of each language. `least` is the
    share of n-grams that a text has in common with them at least.
    """

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    members: np.ndarray
    least: np.ndarray

    @classmethod
    def empty(cls) -> LanguageModel:
        nothing = np.zeros((0, 0), dtype=np.float32)
        return cls([], np.zeros((0, GRAMS // 8), dtype=np.uint8), nothing, nothing, np.zeros(0))


def _has_letter(column: pa.Array) -> np.ndarray:
    return np.array([text is not None and (text.isascii() and text.islower() or any(map(str.isalpha, text))) for text in column.to_pylist()], dtype=bool)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of all windows of some texts, and how many each text has (an empty one has one)."""
    sizes = np.diff(offsets)
    per_text = np.maximum(1, (sizes + WINDOW // 2) // WINDOW)
    of = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return np.append(offsets[of] + nth * sizes[of] // per_text[of], offsets[-1]), per_text


def presence(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of windows as 0/1 rows over hashed n-grams, each with its first row's number."""
    for first, last in groups(offsets):
        for row in range(first, last, ROWS):
            at = offsets[row : min(row + ROWS, last) + 1]
            codes = _LETTER[LOWER[data[at[0] : at[-1]]]]
            text = np.repeat(np.arange(len(at) - 1, dtype=np.int64) * GRAMS, np.diff(at))
            block = np.zeros((len(at) - 1) * GRAMS, dtype=np.float32)
            gram = np.zeros(len(codes), dtype=np.uint32)
            for n in range(LONGEST):
                gram = gram[: len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(1)
                inside = text[: len(gram)] == text[n:]
                spot = (gram * np.uint32(0x85EBCA6B)) >> np.uint32(18)
                block[text[: len(gram)][inside] + spot[inside]] = 1
                if len(codes) <= n + 1:
                    break
            yield row, block.reshape(-1, GRAMS)


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))[None]
    return rows @ landmarks.T / sizes


def _common(kernel: np.ndarray, grams: np.ndarray, marks: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The share of each text's n-grams that a landmark of each language has on average, from their kernel and numbers of n-grams."""
    return (kernel * np.sqrt(marks)) @ members / np.sqrt(np.maximum(grams, 1))[:, None]


def _least_common(common: np.ndarray, own: np.ndarray, marks: int) -> float:
    """The limit halfway from what other languages' texts have in common with a language to what nearly all of its own have.

    The first `marks` of its own texts are its landmarks, which don't count as
    their own company.
    """
    mine = common[own]
    mine[:marks] = (mine[:marks] * marks - 1) / max(1, marks - 1)
    usual = float(np.quantile(mine, UNLIKE))
    return min(usual, (usual + (0.0 if own.all() else float(np.median(common[~own])))) / 2)


def fit_language_model(labelled: DataFrame, per_language: int = 500, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Fit on about `per_language` hash-chosen texts of each language in `labelled` (doc_id, text, lang).

    Rows whose text or language is null, or whose text has no letter, don't
    count. The middle window of each text is learned from. Without any labelled
    row, every text will be unknown.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.empty()
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, per_language / n).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def bits(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        at, per_text = windows(offsets)
        middle = np.cumsum(per_text) - per_text + per_text // 2
        packed = []
        for row, block in presence(data, at):
            packed.append(np.packbits(block[middle[(middle >= row) & (middle < row + len(block))] - row] > 0, axis=1))
        return [pa.array([x.tobytes() for block in packed for x in block], pa.binary()), pa.array(_has_letter(column))]

    sample = add_text_columns(usable.where(draw < share).withColumn("draw", draw), bits, "grams binary, letters boolean", ["lang", "draw", "doc_id"]).where("letters").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    langs = np.array(sample["lang"].to_pylist(), dtype=object)
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel.empty()
    packed = np.frombuffer(b"".join(sample["grams"].to_pylist()), dtype=np.uint8).reshape(-1, GRAMS // 8)
    chosen = np.concatenate([np.flatnonzero(langs == x)[: max(1, landmarks // len(languages))] for x in languages])
    marks = np.unpackbits(packed[chosen], axis=1).astype(np.float32)
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    near = np.concatenate([_kernel(np.unpackbits(packed[i : i + ROWS], axis=1).astype(np.float32), marks) for i in range(0, len(packed), ROWS)])
    features = near @ root
    targets = np.where(langs[:, None] == np.array(languages, dtype=object)[None], 1.0, -1.0)
    weight = 1 / np.array([(langs == x).sum() for x in langs])[:, None]
    fitted = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(len(marks)), features.T @ (targets * weight))
    members = (langs[chosen][:, None] == np.array(languages, dtype=object)[None]).astype(np.float32)
    common = _common(near, np.bitwise_count(packed).sum(axis=1), marks.sum(axis=1), members / members.sum(axis=0))
    least = np.array([_least_common(common[:, i], langs == x, int(members[:, i].sum())) for i, x in enumerate(languages)])
    return LanguageModel(languages, packed[chosen], (root @ fitted).astype(np.float32), members / members.sum(axis=0), least)


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add lang_pred, score (0 to 1) and fits to the `keep` columns of `docs`.

    `fits` tells whether the text is like the labelled texts of lang_pred; one
    in a language that the model doesn't know is not. Null texts and texts
    without a letter get `und` and score 0, and don't fit. Equal scores go to
    the first language by name. A model without languages can't tell what is
    unlike them: every text with a letter gets `und` and score 0, but fits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        silent = ~_has_letter(column)
        found, scores, fits = np.full(len(column), len(model.languages)), np.zeros(len(column)), ~silent
        if model.languages:
            marks = np.unpackbits(model.landmarks, axis=1).astype(np.float32)
            data, offsets = text_bytes(column)
            at, per_text = windows(offsets)
            of = np.repeat(np.arange(len(column)), per_text)
            values, common = np.zeros((2, len(column), len(model.languages)))
            for row, block in presence(data, at):
                near, texts = _kernel(block, marks), of[row : row + len(block)]
                np.add.at(values, texts, near @ model.weights)
                np.add.at(common, texts, _common(near, block.sum(axis=1), marks.sum(axis=1), model.members))
            values, common = values / per_text[:, None], common / per_text[:, None]
            found = values.argmax(axis=1)
            fits &= common[np.arange(len(column)), found] >= model.least[found]
            scores = np.clip((values.max(axis=1, initial=-1) + 1) / 2, 0, 1)
            found[silent], scores[silent] = len(model.languages), 0
        return [pa.array(np.array([*model.languages, UNKNOWN], dtype=object)[found], pa.string()), pa.array(scores), pa.array(fits)]

    return add_text_columns(docs, predict, "lang_pred string, score double, fits boolean", keep)


def held_out(of: int, remainder: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo `of`, is `remainder`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on four fifths of the labelled documents."""
    docs = scan_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    model = fit_language_model(docs.where("doc_id is not null and not held_out").select("doc_id", "text", "lang"))
    return predict_language(docs, model, ["doc_id", "held_out"]).drop("fits")
