"""Token counts of texts under a SentencePiece BPE vocabulary, by array merging.

Texts are cut where no vocabulary piece can reach across: before a run of
spaces and around line feeds. Each distinct cut-out ("pre-token") is counted
once in a task. New pre-tokens are merged together: their characters lie in one
flat array, and in every round each pre-token joins its own lowest-ranked pair.
The symbols that survive are the tokens. A character outside the vocabulary
counts as its UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.packing import vocabulary_file
from churnwatch.llm.tables import add_text_columns
from churnwatch.llm.text import groups, span_hashes, text_bytes
from churnwatch.sources.tables import scan_table

MARK = "▁"
NEVER = np.int64(1) << 40
#: Slots of each level of the table of pairs; a power of two.
SLOTS = 1 << 19
#: Pre-tokens whose counts a task remembers at most, and characters that are merged at once.
REMEMBERED = 400_000
MERGED_BYTES = 1 << 20


class PieceCounter:
    """Counts tokens as the vocabulary's own library does, without begin or end tokens."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        normal.sort(key=lambda i: -model.get_score(i))
        pieces = {model.id_to_piece(i): rank for rank, i in enumerate(normal)}
        if any("\n" in p or MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the vocabulary has pieces that reach over spaces or line feeds")
        self.symbols = np.full(0x110000, -1, dtype=np.int64)
        for piece, rank in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = rank
        self.symbols[0x20] = self.symbols[ord(MARK)]
        pairs = {(pieces[p[:i]] << 20 | pieces[p[i:]]): rank for p, rank in pieces.items() for i in range(1, len(p)) if p[:i] in pieces and p[i:] in pieces}
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.array(list(pairs), dtype=np.int64)
        while len(left):  # pairs that share a slot go to the next level
            slots, first = np.unique(self._slots(left, len(self.levels)), return_index=True)
            keys, ranks = np.full(SLOTS, -2), np.full(SLOTS, NEVER)
            keys[slots], ranks[slots] = left[first], [pairs[x] for x in left[first].tolist()]
            self.levels.append((keys, ranks))
            left = np.delete(left, first)
        self.known: dict[int, int] = {}

    @staticmethod
    def _slots(keys: np.ndarray, level: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) & 0xFFFFFFFFFFFFFFFF)
        return (keys.view(np.uint64) * factor >> np.uint64(65 - SLOTS.bit_length())).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that two symbols make, or NEVER."""
        keys = np.where((left < 0) | (right < 0), -1, left << 20 | right)
        found = np.full(len(keys), NEVER)
        for level, (held, ranks) in enumerate(self.levels):
            slots = self._slots(keys, level)
            found = np.where(held[slots] == keys, ranks[slots], found)
        return found

    def merge(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token, given the code points of all (none is empty)."""
        symbols = self.symbols[characters]
        width = 1 + (characters > 0x7F).astype(np.int64) + (characters > 0x7FF) + (characters > 0xFFFF)
        weights = np.where(symbols < 0, width, 1)
        of = np.repeat(np.arange(len(lengths)), lengths)
        tokens = np.zeros(len(lengths), dtype=np.int64)
        ranks = np.full(len(symbols), NEVER)
        ranks[:-1] = np.where(of[1:] == of[:-1], self._rank(symbols[:-1], symbols[1:]), NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(of)))
            done = best == NEVER
            if done.any():
                tokens[of[starts[done]]] = np.add.reduceat(weights, starts)[done]
                alive = np.repeat(~done, sizes)
                symbols, weights, of, ranks = symbols[alive], weights[alive], of[alive], ranks[alive]
                best, sizes = best[~done], sizes[~done]
                if not len(symbols):
                    break
            lowest = np.repeat(best, sizes)
            at = np.flatnonzero(ranks == lowest)
            # Of overlapping pairs, as in a run of one letter, every other one is joined, from the left.
            fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])
            begun = np.flatnonzero(fresh)
            at = at[(np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))) % 2 == 0]
            first = np.concatenate([[True], of[at[1:]] != of[at[:-1]]])
            if not first.all():
                at = at[first | ~self._overtaken(symbols, of, at, lowest)]
            merged = lowest[at]
            symbols[at], weights[at] = merged, 1
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            symbols, weights, of, ranks = symbols[stay], weights[stay], of[stay], ranks[stay]
            touched = np.zeros(len(symbols), dtype=bool)
            touched[place[at]] = touched[np.maximum(place[at] - 1, 0)] = True
            changed = np.flatnonzero(touched)
            inner = changed[changed + 1 < len(symbols)]
            ranks[changed] = NEVER
            ranks[inner] = np.where(of[inner] == of[inner + 1], self._rank(symbols[inner], symbols[inner + 1]), NEVER)
        return tokens

    def _overtaken(self, symbols: np.ndarray, of: np.ndarray, at: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Whether joining some pair of a pre-token makes a pair of lower rank, which must then come before the others."""
        merged, last = lowest[at], len(symbols) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        sooner = (self._rank(symbols[before], merged) < merged) | (self._rank(merged, symbols[after]) < merged) | (self._rank(merged, merged) < merged)
        return np.isin(of[at], of[at[sooner]])

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text, given as bytes and offsets."""
        if not len(data):
            return np.zeros(len(offsets) - 1, dtype=np.int64)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)  # every text begins with a space mark
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        # Byte 0x81 may end a space mark in the text itself, which merges with spaces.
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81) | (data[1:] == 0x0A) | (data[:-1] == 0x0A)
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.known.clear()
        counts = np.array([self.known.get(key, -1) for key in keys.tolist()], dtype=np.int64)
        new = np.flatnonzero(counts < 0)
        raw, sizes = data.tobytes(), np.concatenate([[0], np.cumsum((ends - starts)[first[new]])])
        for low, high in groups(sizes, MERGED_BYTES):
            parts = [raw[starts[i] : ends[i]].decode() for i in first[new[low:high]].tolist()]
            characters = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)
            counts[new[low:high]] = self.merge(characters, np.array([*map(len, parts)]))
        self.known.update(zip(keys[new].tolist(), counts[new].tolist()))
        return np.diff(np.concatenate([[0], np.cumsum(counts[which])])[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens to the `keep` columns of `docs`; a null text counts as empty."""

    def count(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        tokens = [np.zeros(0, dtype=np.int64)]
        for first, last in groups(offsets):
            at = offsets[first : last + 1]
            tokens.append(_counter(model_file).count(data[at[0] : at[-1]], at - at[0]))
        return [pa.array(np.diff(offsets)), pa.array(np.concatenate(tokens))]

    return add_text_columns(docs, count, "n_bytes long, n_tokens long", keep)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and mark those over 4096."""
    counts = count_tokens(scan_table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"), ["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
