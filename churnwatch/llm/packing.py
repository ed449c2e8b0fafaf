"""Pack documents into training sequences: concatenate all, cut at fixed places.

The first pass turns each text into token ids and stores them with their place
in the task's own stream. Prefix sums over the tasks' token totals, one number
for each task, then give every document its place in one global stream. The
second pass cuts that stream into windows. A window that lies within one task's
rows comes out whole; the parts of the others are boundary records, which are
put together by sequence. Only the last sequence can be short.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.tables import in_small_batches, store
from churnwatch.llm.text import groups, span_hashes, text_bytes
from churnwatch.sources.tables import scan_table

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Id after each document.
END = 0
#: Pieces of text whose ids a task remembers at most.
REMEMBERED = 250_000

# A piece may begin at a space before one of these bytes: none of them begins a white space character.
_AFTER_SPACE = np.zeros(256, dtype=bool)
_AFTER_SPACE[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


class TokenEncoder:
    """Token ids of texts. Each distinct piece between spaces is encoded once and then looked up."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.widths = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, dtype=np.int64)
        for token, rank in chain(ranks.items(), SPECIAL.items()):
            self.widths[rank] = len(token)
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ends, self.ids, self.used = np.zeros(1 << 17, dtype=np.int64), np.zeros(1 << 18, dtype=np.uint16), 0

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that may follow one another in a text, and the end of each piece's ids."""
        ids = np.array(self.encoding.encode(b"".join(pieces).decode(), allowed_special="all", disallowed_special=()), dtype=np.int64)
        ends = np.cumsum([len(x) for x in pieces])
        return ids, np.searchsorted(np.cumsum(self.widths[ids]), ends, side="left") + 1

    def _remember(self, keys: list[int], pieces: list[bytes]) -> None:
        """Encode new pieces. Those that don't begin with a space could merge with the one before, so each goes alone."""
        spaced = [i for i, piece in enumerate(pieces) if piece[0] == 0x20]
        runs = [spaced] * bool(spaced) + [[i] for i, piece in enumerate(pieces) if piece[0] != 0x20]
        for run in runs:
            ids, ends = self._encode_pieces([pieces[i] for i in run])
            place = len(self.places)
            while place + len(run) >= len(self.ends):
                self.ends = np.resize(self.ends, 2 * len(self.ends))
            while self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * len(self.ids))
            self.ends[place + 1 : place + 1 + len(run)] = self.used + ends
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.places.update(zip([keys[i] for i in run], range(place, place + len(run))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts given as bytes and offsets, and the offsets of each text's ids."""
        if not len(data):
            return np.zeros(0, dtype=np.uint16), np.zeros(len(offsets), dtype=np.int64)
        begins = np.zeros(len(data), dtype=bool)
        begins[:-1] = (data[:-1] == 0x20) & _AFTER_SPACE[data[1:]]
        begins[offsets[offsets < len(data)] - 1] = False  # a last space whose next byte is another text's
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.places) + len(keys) > REMEMBERED:
            self.forget()
        raw, names = data.tobytes(), keys.tolist()
        new = [i for i, key in enumerate(names) if key not in self.places]
        self._remember([names[i] for i in new], [raw[starts[first[i]] : ends[first[i]]] for i in new])
        places = np.array([self.places[key] for key in names])[which]
        lengths = self.ends[places + 1] - self.ends[places]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[places] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


def _encoded(ranks_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, done = TokenEncoder(ranks_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in groups(offsets):
                at = offsets[first : last + 1]
                ids, ends = encoder.encode(data[at[0] : at[-1]], at - at[0])
                ids = np.insert(ids, ends[1:], END)
                ends = ends + np.arange(len(ends))
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer((ends * 2).astype(np.int64)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(np.full(last - first, task)), pa.array(done + ends[:-1]), raw.cast(pa.binary())], ["doc_id", "task", "place", "ids"]
                )
                done += int(ends[-1])

    return run


def encode_stream(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of each document (doc_id, text) and their place in one global stream: (doc_id, place, ids).

    `ids` are little-endian 16-bit numbers and end with id 0. Null texts count
    as empty. The table is stored, so that places stay as they are.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stored = store(texts.mapInArrow(_encoded(ranks_file), "doc_id long, task long, place long, ids binary"), "token-ids")
    totals = stored.groupBy("task").agg(F.max(F.col("place") + F.length("ids") / 2).cast("long").alias("n")).toArrow()
    tasks, sizes = totals["task"].to_numpy(), totals["n"].to_numpy()
    bases = np.zeros(int(tasks.max(initial=-1)) + 2, dtype=np.int64)
    bases[tasks + 1] = sizes
    shared = docs.sparkSession.sparkContext.broadcast(np.cumsum(bases))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy() + shared.value[batch.column("task").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(place), batch.column("ids")], ["doc_id", "place", "ids"])

    return stored.mapInArrow(placed, "doc_id long, place long, ids binary")


def cut_pieces(stream: DataFrame, length: int = 1024) -> DataFrame:
    """The pieces into which sequences of `length` tokens cut the documents.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset (in the sequence).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("ids"))
            tokens, ends = data.view("<u2").astype("<u4"), ends // 2
            places, sizes = batch.column("place").to_numpy(), np.diff(ends)
            windows = (places + sizes - 1) // length - places // length + 1
            row = np.repeat(np.arange(len(places)), windows)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            sequence = places[row] // length + nth
            begin = np.maximum(places[row], sequence * length)
            size = np.minimum(places[row] + sizes[row], (sequence + 1) * length) - begin
            at = np.concatenate([[0], np.cumsum(size)])  # pieces follow one another without gaps, as the ids do
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(at * 4), pa.py_buffer(tokens)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (begin - places[row], size)), ids, *map(pa.array, (sizes[row], sequence, begin - sequence * length))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return stream.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_sequences(stream: DataFrame, length: int = 1024) -> DataFrame:
    """The packed sequences: (sequence_id, tokens, doc_ids), each of `length` tokens but for the last.

    `doc_ids` names the documents that have tokens in the sequence, in order. A
    repeated document is named as often as it occurs, and one without an id is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)

        def out(begins: np.ndarray, end: int, tokens: np.ndarray, docs: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
            """Parts that begin at these places and have no gap between them; `docs` begin at `starts`."""
            ends = np.append(begins[1:], end)
            first, last = np.searchsorted(starts, begins, side="right") - 1, np.searchsorted(starts, ends, side="left")
            named = last - first
            rows = np.repeat(first - np.cumsum(named) + named, named) + np.arange(named.sum())
            return pa.RecordBatch.from_arrays(
                [pa.array(begins // length), pa.array(begins % length), lists(pa.array(tokens.astype(np.int32)), ends - begins), lists(docs.take(pa.array(rows)), named)],
                ["sequence_id", "offset", "tokens", "doc_ids"],
            )

        rest, at, docs, starts = np.zeros(0, dtype="<u2"), 0, pa.array([], pa.int64()), np.zeros(0, dtype=np.int64)
        for batch in batches:
            data, ends = text_bytes(batch.column("ids"))
            tokens, places = data.view("<u2"), batch.column("place").to_numpy()
            jumps = np.flatnonzero(places[1:] != places[:-1] + np.diff(ends)[:-1] // 2) + 1
            for first, last in zip([0, *jumps.tolist()], [*jumps.tolist(), len(places)]):
                if last == first:
                    continue
                run_of, new_docs, new_starts = tokens[ends[first] // 2 : ends[last] // 2], batch.column("doc_id")[first:last], places[first:last]
                if len(rest) and places[first] == at + len(rest):
                    run_of, docs, starts = np.concatenate([rest, run_of]), pa.concat_arrays([docs, new_docs]), np.concatenate([starts, new_starts])
                else:
                    if len(rest):
                        yield out(np.array([at]), at + len(rest), rest, docs, starts)
                    at, docs, starts = int(places[first]), new_docs, new_starts
                cuts = np.arange((at // length + 1) * length, at + len(run_of) + 1, length)
                if len(cuts):
                    end = int(cuts[-1])
                    yield out(np.concatenate([[at], cuts[:-1]]), end, run_of[: end - at], docs, starts)
                    open_doc = int(np.searchsorted(starts, end, side="right")) - 1
                    at, run_of, docs, starts = end, run_of[end - at :], docs[open_doc:], starts[open_doc:]
                rest = run_of.copy()
        if len(rest):
            yield out(np.array([at]), at + len(rest), rest, docs, starts)

    parts = stream.mapInArrow(run, "sequence_id long, offset long, tokens array<int>, doc_ids array<long>")
    whole = F.size("tokens") == length
    in_order = F.sort_array(F.collect_list(F.struct("offset", "tokens", "doc_ids")))
    joined = [F.flatten(F.col(f"parts.{c}")).alias(c) for c in ("tokens", "doc_ids")]
    rest = parts.where(~whole).groupBy("sequence_id").agg(in_order.alias("parts")).select("sequence_id", *joined)
    return parts.where(whole).select("sequence_id", "tokens", "doc_ids").unionByName(rest)


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and list the pieces."""
    stream = encode_stream(scan_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
    return cut_pieces(stream).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
