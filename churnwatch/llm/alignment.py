"""Align the tokens that two vocabularies give for the same texts.

Byte-level BPE (A) and SentencePiece BPE (B) cut one text in different places.
Where tokens of both end at the same byte, a group of A tokens and B tokens that
cover the same bytes is complete. A model trained with one vocabulary can be
compared with, or distilled into, one that uses the other along these groups.

Two rising arrays of token ends are compared by run skipping. While tokens match
one to one, the arrays are equal at the current shift between their indices, so
spans of doubling length are compared at once. Where they stop being equal, the
group is resolved token by token, and the shift becomes what it is after it.

Both vocabularies cut before a single space, so each distinct stretch of text
between such spaces is aligned once and looked up afterwards. How often two
tokens are linked is counted over all documents: tasks count the pairs of large
blocks of text, and only these counts are shuffled.

Tokens of a null or empty text don't exist. Neither do those of a text that one
of the vocabularies can't give back byte by byte.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwatch.llm.packing import SPLIT, vocabulary_file
from churnwatch.llm.tables import add_text_columns, in_small_batches, store
from churnwatch.llm.text import groups, span_hashes, text_bytes
from churnwatch.sources.tables import scan_table

#: Stretches of text whose alignment a task remembers at most.
REMEMBERED = 200_000
#: Bytes of text whose pairs of tokens are counted together; a longer text is counted by itself.
BLOCK_BYTES = 1 << 22
#: Stretches that are hashed at once when a text's groups are digested.
DIGESTED = 1 << 16

# A stretch may begin at a space before one of these bytes: none of them begins a white space character.
_AFTER_SPACE = np.zeros(256, dtype=bool)
_AFTER_SPACE[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end: the indices of those ends that both rising arrays have.

    Both arrays must have the same last value.
    """
    a = b = 0
    cuts_a, cuts_b = [], []
    while a < len(ends_a):
        begin, span = a, 1
        while a < len(ends_a) and ends_a[a : a + span] == ends_b[b : b + span]:
            a, b, span = a + span, b + span, 2 * span
        while span > 1:  # the run ends within the last span
            span //= 2
            if a < len(ends_a) and ends_a[a : a + span] == ends_b[b : b + span]:
                a, b = a + span, b + span
        a, b = (len(ends_a), len(ends_b)) if a >= len(ends_a) else (a, b)
        cuts_a.append(range(begin, a))
        cuts_b.append(range(b - (a - begin), b))
        if a < len(ends_a):
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            cuts_a.append((a,))
            cuts_b.append((b,))
            a, b = a + 1, b + 1
    return np.fromiter(chain.from_iterable(cuts_a), dtype=np.int64), np.fromiter(chain.from_iterable(cuts_b), dtype=np.int64)


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of several slices, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class TokenAligner:
    """Groups and links of the tokens of two vocabularies, remembered for each distinct stretch of text."""

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.widths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.widths_a[list(ranks.values())] = [*map(len, ranks)]
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]
        self.widths_b = np.array([*map(len, self.bytes_b)])
        # How an id is written before the next one of its side, and at the end of its side of a group.
        self.written = [f"{i}{sign}".encode() for sign, n in ((",", len(self.widths_a)), ("|", len(self.widths_a)), (",", len(self.widths_b)), (";", len(self.widths_b))) for i in range(n)]
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.texts: list[bytes] = []
        self.sizes = np.zeros((0, 4), dtype=np.int64)  # A tokens, B tokens, groups, and whether both sides give the bytes back
        self.starts, self.pairs = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _tokens_a(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches, and how many each has. White space at a beginning could merge with the stretch before, so such a one goes alone."""
        alone = [i for i, x in enumerate(parts) if len(x) < 2 or not _AFTER_SPACE[x[1]]]
        joined = np.delete(np.arange(len(parts)), alone)
        ids = np.array(self.encoding.encode_ordinary(b"".join([parts[i] for i in joined.tolist()]).decode()), dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.widths_a[ids]), np.cumsum([len(parts[i]) for i in joined.tolist()]), side="left") + 1
        found = [*zip(joined.tolist(), np.split(ids, ends[:-1]))] if len(joined) else []
        if alone:
            found = sorted(found + [(i, np.array(self.encoding.encode_ordinary(parts[i].decode()), dtype=np.int64)) for i in alone], key=lambda x: x[0])
            return np.concatenate([x for _, x in found]), np.array([len(x) for _, x in found])
        return ids, np.diff(ends, prepend=0)

    def _learn(self, keys: list[int], parts: list[bytes]) -> None:
        """Align new stretches, all together."""
        encoded = self.model.encode([x[1:].decode() for x in parts], num_threads=1)
        whole = np.ones(len(parts), dtype=bool)
        if b"".join([self.bytes_b[i] for i in chain.from_iterable(encoded)]) != b"".join(parts):
            whole = np.array([b"".join([self.bytes_b[i] for i in ids]) == x for ids, x in zip(encoded, parts)])
        good = [x for x, ok in zip(parts, whole.tolist()) if ok]
        sizes = np.zeros((len(parts), 4), dtype=np.int64)
        texts, links, pairs = [b""] * len(parts), np.zeros(len(parts), dtype=np.int64), self.pairs[:0]
        if good:
            a, n_a = self._tokens_a(good)
            n_b = np.array([len(ids) for ids, ok in zip(encoded, whole.tolist()) if ok])
            b = np.fromiter(chain.from_iterable(ids for ids, ok in zip(encoded, whole.tolist()) if ok), dtype=np.int64)
            ends_a, ends_b = np.cumsum(self.widths_a[a]), np.cumsum(self.widths_b[b])
            cuts_a, cuts_b = common_ends(ends_a.tolist(), ends_b.tolist())
            of_a, of_b = np.searchsorted(cuts_a, np.arange(len(a))), np.searchsorted(cuts_b, np.arange(len(b)))  # each token's group
            groups_before = np.searchsorted(cuts_a, np.cumsum(n_a), side="left")
            sizes[whole] = np.column_stack([n_a, n_b, np.diff(groups_before, prepend=0), np.ones(len(good), dtype=np.int64)])
            # Each place where a token of either side ends closes the bytes that one A token shares with one B token.
            either = np.union1d(ends_a, ends_b)
            pairs = a[np.searchsorted(ends_a, either)] * len(self.widths_b) + b[np.searchsorted(ends_b, either)]
            links[whole] = np.diff(np.searchsorted(either, ends_a[np.cumsum(n_a) - 1], side="right"), prepend=0)
            last_a, last_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
            last_a[cuts_a] = last_b[cuts_b] = True
            order = np.zeros(len(a) + len(b), dtype=np.int64)
            order[np.arange(len(a)) + np.append(0, cuts_b + 1)[of_a]] = a + last_a * len(self.widths_a)
            order[np.arange(len(b)) + cuts_a[of_b] + 1] = 2 * len(self.widths_a) + b + last_b * len(self.widths_b)
            signs = [self.written[i] for i in order.tolist()]
            ends = np.cumsum(n_a + n_b).tolist()
            for i, first, last in zip(np.flatnonzero(whole).tolist(), [0, *ends], ends):
                texts[i] = b"".join(signs[first:last])
        self.places.update(zip(keys, range(len(self.texts), len(self.texts) + len(keys))))
        self.texts += texts
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(links)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered place of each stretch of some texts, and the offsets of each text's stretches."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)  # both vocabularies read a space before the text
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
        begins = np.zeros(len(data), dtype=bool)
        begins[1:-1] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & _AFTER_SPACE[data[2:]]
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.places) + len(keys) > REMEMBERED:
            self.forget()
        raw, names = data.tobytes(), keys.tolist()
        new = [i for i, key in enumerate(names) if key not in self.places]
        if new:
            self._learn([names[i] for i in new], [raw[starts[first[i]] : ends[first[i]]] for i in new])
        return np.array([self.places[key] for key in names])[which], np.searchsorted(starts, offsets)

    def written_groups(self, places: np.ndarray) -> Iterator[bytes]:
        """A text's groups as `a1,a2|b1;a3|b2,b3`, in parts, from the places of its stretches."""
        for i in range(0, len(places), DIGESTED):
            part = b"".join([self.texts[x] for x in places[i : i + DIGESTED].tolist()])
            yield part if i + DIGESTED < len(places) else part[:-1]


@lru_cache(maxsize=1)
def _aligner(ranks_file: str, model_file: str) -> TokenAligner:
    return TokenAligner(ranks_file, model_file)


def _aligned_texts(aligner: TokenAligner, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens, tokens and groups of each text (one row each), and the places of its stretches."""
    places, at = aligner.stretches(data, offsets)
    sums = np.concatenate([np.zeros((1, 4), dtype=np.int64), np.cumsum(aligner.sizes[places], axis=0)])
    sizes = sums[at[1:]] - sums[at[:-1]]
    exact = sizes[:, 3] == np.diff(at)
    return sizes[:, :3] * exact[:, None], [places[i:j] if ok else places[:0] for i, j, ok in zip(at[:-1].tolist(), at[1:].tolist(), exact.tolist())]


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, keep: list[str]) -> DataFrame:
    """Add n_a, n_b, n_groups and `groups` to the `keep` columns of `docs`.

    `groups` lists the token ids of both sides as `a1,a2|b1;a3|b2,b3`, in order.
    A text without tokens has zeros and an empty string.
    """
    def align(column: pa.Array) -> list[pa.Array]:
        aligner, (data, offsets) = _aligner(ranks_file, model_file), text_bytes(column)
        counts, texts = [np.zeros((0, 3), dtype=np.int64)], []
        for first, last in groups(offsets):
            sizes, places = _aligned_texts(aligner, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            counts.append(sizes)
            texts += [b"".join(aligner.written_groups(x)).decode() for x in places]
        return [*map(pa.array, np.concatenate(counts).T.copy()), pa.array(texts, pa.string())]

    return add_text_columns(docs, align, "n_a long, n_b long, n_groups long, groups string", keep)


def _linked(ranks_file: str, model_file: str, keep: list[str]):
    """Counts, digest and links of each text. The first text of a block also has the block's pairs and how many of its texts hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(ranks_file, model_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            for first, last in groups(offsets, BLOCK_BYTES):
                counts, digests, linked = [], [], []
                code = len(aligner.widths_a) * len(aligner.widths_b)
                for low, high in groups(offsets[first : last + 1]):
                    low, high = first + low, first + high
                    sizes, places = _aligned_texts(aligner, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                    for at in places:
                        digest = hashlib.sha256()
                        for part in aligner.written_groups(at):
                            digest.update(part)
                        digests.append(digest.hexdigest() if len(at) else "")
                    counts.append(sizes)
                    every = np.concatenate(places)
                    links = aligner.starts[every + 1] - aligner.starts[every]
                    of = np.repeat(np.repeat(np.arange(low - first, high - first), [*map(len, places)]), links)
                    linked.append(np.unique(of * code + aligner.pairs[_flat(aligner.starts[every], links)], return_counts=True))
                keys, times = np.concatenate([x for x, _ in linked]), np.concatenate([x for _, x in linked])
                pairs, which, held = np.unique(keys % code, return_inverse=True, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(last - first + 1) * code)

                def packed(values: np.ndarray) -> pa.Array:
                    ends = pa.py_buffer((cuts * 4).astype(np.int64))
                    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, ends, pa.py_buffer(values.astype("<u4"))]).cast(pa.binary())

                of_block = [[x.tobytes()] + [None] * (last - first - 1) for x in (pairs.astype("<i8"), held.astype("<i8"))]
                yield pa.RecordBatch.from_arrays(
                    [*(x[first:last] for x in batch.columns[:-1]), pa.array(np.full(last - first, block)), *map(pa.array, np.concatenate(counts).T.copy()),
                     pa.array(digests, pa.string()), packed(which), packed(times), *(pa.array(x, pa.binary()) for x in of_block)],
                    [*keep, "block", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times", "pairs", "held"],
                )
                block += 1

    return run


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, held in zip(*(x.to_pylist() for x in batch.columns)):
            pairs = np.frombuffer(pairs, dtype="<i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(np.arange(len(pairs))), pa.array(pairs), pa.array(np.frombuffer(held, dtype="<i8"))], ["block", "nth", "pair", "held"])


def link_statistics(docs: DataFrame, ranks_file: str, model_file: str, keep: list[str]) -> DataFrame:
    """How surely each text's tokens of one vocabulary correspond to those of the other.

    Two tokens are linked where they share bytes. A pair of ids counts as often
    as there are documents in which it is linked. Returns the `keep` columns and
    n_a, n_b, n_groups, n_links, n_best (links whose pair counts most among all
    pairs of their A id), count_sum (the counts of all links together) and
    groups_sha256 (of the groups as align_tokens writes them; empty without tokens).
    A kept column that has one of these names gives way to it.
    """
    added = StructType.fromDDL("block long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, times binary, pairs binary, held binary")
    keep = [c for c in keep if c.lower() not in {*added.names, "n_links", "n_best", "count_sum"}]
    source = in_small_batches(docs).select(*(F.col(f"`{c}`") for c in keep), F.col("text").cast("string").alias("text being read"))
    rows = store(source.mapInArrow(_linked(ranks_file, model_file, keep), StructType(source.schema.fields[:-1] + added.fields)), "aligned")
    pairs = rows.where("pairs is not null").select("block", "pairs", "held").mapInArrow(_pair_rows, "block long, nth long, pair long, held long")
    pieces_b = _aligner(ranks_file, model_file).model.get_piece_size()
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("docs")).withColumn("a", F.floor(F.col("pair") / pieces_b))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    judged = counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    known = pairs.select("block", "nth", "pair").join(judged, "pair").select("block", "nth", "docs", "best")
    out = StructType([*source.schema.fields[:-1], *StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").fields])

    def summed(texts: pa.Table, known: pa.Table) -> pa.Table:
        nth = known["nth"].to_numpy()
        docs, best = np.zeros(len(nth), dtype=np.int64), np.zeros(len(nth), dtype=np.int64)
        docs[nth], best[nth] = known["docs"].to_numpy(), known["best"].to_numpy()
        (links, ends), (times, _) = text_bytes(texts["links"]), text_bytes(texts["times"])
        links, times, ends = links.view("<u4"), times.view("<u4").astype(np.int64), ends // 4
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (times, times * best[links], times * docs[links])]
        return pa.Table.from_arrays([*(texts[c] for c in [*keep, "n_a", "n_b", "n_groups"]), *map(pa.array, sums), texts["groups_sha256"]], out.names)

    return rows.drop("pairs", "held").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(summed, out)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of every document under the byte-level and the SentencePiece vocabulary."""
    return link_statistics(scan_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"), ["doc_id"])
