"""Texts of an Arrow batch as flat byte arrays, with words found and hashed by numpy.

Working on the UTF-8 bytes of many documents at once avoids a Python object per word.
A word's hash is a polynomial over its bytes modulo 2**64, read off one running sum, and
then mixed, so equal words get equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
"""The separators of words written ``[^\\x20\\x09-\\x0D]+``."""

NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
"""Separators of words made of ASCII letters, digits and every non-ASCII character."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
"""ASCII lower-casing by byte; other bytes stay."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * BLOCK_BYTES:
            _powers[name] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal spans hash alike."""
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of("up", _BASE, len(data)), out=running[1:])
    return mix((running[ends] - running[starts]) * _powers_of("down", _BASE_INVERSE, len(data) + 1)[starts])


@dataclass
class Words:
    """Words of a block: byte positions, hashes, and ``first[d]``, the index of document d's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def per_document(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_document)


def spans_between(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separators; no run crosses a document's end."""
    n = len(separator)
    inside = ~separator
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= separator[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= separator[1:]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``span_hashes`` of ordered, disjoint spans, piece by piece, so that long texts need little memory."""
    hashes = np.empty(len(start), dtype=np.uint64)
    low = 0
    while low < len(start):
        base = start[low]
        high = max(low + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        piece = slice(low, high)
        hashes[piece] = span_hashes(data[base : end[high - 1]], start[piece] - base, end[piece] - base)
        low = high
    return hashes


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``hashes[start:end]``; equal runs hash alike. Runs may overlap."""
    running = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers_of("up", _BASE, len(hashes)), out=running[1:])
    return mix((running[end] - running[start]) * _powers_of("down", _BASE_INVERSE, len(hashes) + 1)[start])


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """All words of a block of documents."""
    start, end = spans_between(separators[data], offsets)
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, offsets, "left"))


def repeats(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in the same document, and which occur there at all elsewhere."""
    own = keys ^ mix(document.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, any_copy = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return later, any_copy | later


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole documents: (first row, end row, bytes, offsets).

    A block has about ``block_bytes``, or one longer document. Null texts count as empty.
    """
    # Arrow keeps the pages of earlier batches, a hundred megabytes and more, until told otherwise.
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def sums_per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each document, zero where it has none."""
    running = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[first])
