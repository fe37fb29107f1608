"""Words, lines and their fingerprints for whole Arrow batches of text at a time.

A word is a run of bytes outside space and tab to carriage return. Texts stay
UTF-8 bytes: those separators never occur inside a multi-byte character.
Fingerprints are 64-bit polynomial hashes over random byte values, so every
step is a vector operation over the bytes of many documents.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15  # odd multipliers, hence invertible modulo 2**64
WORD_BASE = 0xD6E8FEB86659FD93

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of ``base`` and of its inverse modulo 2**64; only the longest tables asked for are kept."""
    if base not in _powers or len(_powers[base][0]) < n:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(1 << max(12, int(n).bit_length()), b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers[base] = both[0], both[1]
    return _powers[base]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprint of each ``values[start:end]``; equal content has equal fingerprints."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Texts:
    """Bytes of a slice of texts with the places of their words.

    ``rows[i]:rows[i + 1]`` are the bytes of text ``i``, ``first[i]:first[i + 1]``
    its words, and ``starts`` and ``ends`` the bytes of each word.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        rows = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[rows[0]: rows[-1]]
        self.rows = rows - rows[0]
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~IS_SPACE[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.rows[1:-1]
        opens[edges] = inside[edges]
        closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        self.inside = inside[:-1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.rows)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        values = (LOWER_VALUES if lower else BYTE_VALUES)[self.data]
        return span_hashes(values, self.starts, self.ends, BASE)

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.n_words)


def windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` items that lie inside one row, and each row's number of them."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return runs(first[:-1], counts), counts


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` entries for each pair."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i]:rows[i + 1]]`` for each row."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[rows])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    table = np.zeros(1 << 16, bool)
    table[(twice & np.uint64(0xFFFF)).astype(np.int64)] = True
    found = table[(keys & np.uint64(0xFFFF)).astype(np.int64)]
    maybe = np.flatnonzero(found)
    at = np.minimum(np.searchsorted(twice, keys[maybe]), len(twice) - 1)
    found[maybe] = twice[at] == keys[maybe]
    return found


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts pass ``size`` bytes; a longer text forms a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset: lengths.offset + len(lengths) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def release_memory() -> None:
    """Give memory that is free again back to the system; allocators keep much of it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def released(result: pa.Table) -> pa.Table:
    """``result``, after memory that its making has left free is released."""
    release_memory()
    return result


Batches = Iterator[pa.RecordBatch]


def lean(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function``, releasing its memory at the end: Spark keeps Python workers for later tasks, idle ones too."""

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return run


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take ``counts`` values in turn."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
