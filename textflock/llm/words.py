"""Words of whole text columns, as arrays of 64-bit hashes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.  These bytes
never occur inside a longer UTF-8 sequence, so splitting bytes and splitting
characters give the same words.  Texts are handled as one byte array, which
costs a few passes of numpy over it instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # numpy's temporary arrays then stay in the processor's cache
_CHUNK = 1 << 16
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit constants."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN + np.uint64(seed)) | np.uint64(1)




@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0xD1342543DE82EF95
    pair = []
    for factor in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, factor, np.uint64)
        p[0] = 1
        pair.append(np.cumprod(p, dtype=np.uint64))
    return pair[0], pair[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    raw = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.empty(0, np.uint8)
    return raw, offsets - first


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_edges(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the bytes that are the first and the last one of a word."""
    inside = (raw != 0x20) & (raw - np.uint8(9) > 4)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    return first, last


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of the first word of each row."""
    first, last = word_edges(raw, offsets)
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + _CHUNK, "right")))
        size = int(ends[j - 1]) - lo
        power, inverse = _powers(max(_CHUNK, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((raw[lo:lo + size] + np.uint64(1)) * power[:size], out=total[1:])
        s = starts[i:j] - lo
        out[i:j] = (total[ends[i:j] - lo] - total[s]) * inverse[s]
        i = j
    return mix(out)


def hash_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the number of the first word of each row.

    ``lower`` folds A-Z only.
    """
    raw, offsets = text_bytes(column)
    starts, ends, first = word_spans(raw, offsets)
    if lower:
        raw = raw | ((raw - np.uint8(65) < 26) * np.uint8(32))
    return hash_spans(raw, starts, ends), first


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    total = int(counts.sum())
    if not total:
        return np.empty(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - counts), counts)


def run_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, at the run's first word.

    Runs that cross from one row to the next are included; callers leave them out.
    """
    n = max(0, len(words) - size + 1)
    out, done, block, width = np.zeros(n, np.uint64), 0, words, 1
    scale = constants(2 * size.bit_length(), 1000 + seed)
    for bit in range(size.bit_length()):  # runs of 1, 2, 4, ... words, each from two of half its size
        if size >> bit & 1:
            out += block[done:done + n] * scale[2 * bit]
            done += width
        block = block[:-width] * scale[2 * bit + 1] + block[width:]
        width *= 2
    return mix(out)


def run_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of ``size`` words inside each row, and their count by row."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ragged(first[:-1], counts), counts


def shingle_sets(column: pa.Array, size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole sequence as one run; a row without words has none.
    """
    words, first = hash_words(column, lower)
    runs = run_hashes(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(runs[a:b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield run_hashes(words[a:b], b - a, seed=b - a)
        else:
            yield runs[:0]
