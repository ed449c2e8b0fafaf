"""Vectorised byte-level text helpers for Arrow batches.

A batch of texts is handled as one byte buffer with offsets, so words and their
64-bit hashes come out of a few numpy passes instead of a Python loop per word.
Nulls count as empty texts. Words are runs of anything but ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, to bound memory. A longer text is a group of its own.
GROUP_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about `size` bytes."""
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


@dataclass
class Words:
    """The words of a group of texts: `per_text[i]` words belong to text i, in order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts given as bytes and offsets that start at 0."""
    n = len(data)
    if not n:
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty, empty, np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64))
    full = ~SPACE[data]
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = ~full[:-1]
    edge[offsets[offsets < n]] = True
    starts = np.flatnonzero(full & edge[:n])
    edge[:] = True
    edge[1:n] = ~full[1:]
    edge[offsets] = True
    ends = np.flatnonzero(full & edge[1:]) + 1
    per_text = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return Words(starts, ends, np.zeros(0, dtype=np.uint64), per_text)
    return Words(starts, ends, span_hashes(data, starts, ends, full), per_text)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of ascending, non-empty byte spans; bytes between spans don't count."""
    lengths = ends - starts
    first, last = int(starts[0]), int(ends[-1])
    gaps = np.diff(np.append(starts, last))
    place = np.arange(first, last, dtype=np.int64) - np.repeat(starts, gaps)
    powers = _POWERS if gaps.max() <= len(_POWERS) else _powers(int(gaps.max()))
    values = _BYTE[data[first:last]] * powers[place]
    if inside is None:
        values[place >= np.repeat(lengths, gaps)] = 0
    else:
        values[~inside[first:last]] = 0
    return mix(np.add.reduceat(values, starts - first) + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def mix_int(x: int) -> int:
    """`mix` of one integer, as a signed 64-bit integer."""
    return int(mix(np.array([x & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64)).view(np.int64)[0])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 63-bit hashes of its runs of `width` words.

    A text with fewer words counts as one run; one without words has none.
    A-Z are taken as lower case.
    """
    found = words(LOWER[data], offsets)
    ends = np.cumsum(found.per_text)
    runs = np.zeros(max(0, len(found.hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        runs += found.hashes[i : i + len(runs)] * np.uint64((2 * i + 3) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF | 1)
    runs = mix(runs) >> np.uint64(1)
    for end, n in zip(ends.tolist(), found.per_text.tolist()):
        if n >= width:
            yield np.unique(runs[end - n : end - width + 1])
        elif n:
            whole = found.hashes[end - n : end] * np.arange(3, 2 * n + 3, 2, dtype=np.uint64)
            yield mix(np.array([whole.sum() + np.uint64(n)], dtype=np.uint64)) >> np.uint64(1)
        else:
            yield runs[:0]
