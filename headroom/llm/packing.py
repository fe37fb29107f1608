"""Pack pieces of documents into sequences of fixed capacity by bin completion.

Lengths are whole numbers up to the capacity, so the number of pieces of each
length describes the whole problem, however many pieces there are. A search on
those counts decides which lengths share a sequence and how often; the pieces
then take the places of their length in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import tokens
from headroom.llm import words as w
from headroom.llm.order import running_total
from headroom.llm.storage import Scratch

SLICE_BYTES = tokens.SLICE_BYTES // 2  # a task of the packing stage holds less at once
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of every document: its ids and an end id, cut only beyond ``capacity``.

    All pieces of a cut document are full but the first. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in w.slices(batches, "text", SLICE_BYTES):
            ids, rows = encoder.encode(batch.column("text"))
            n_rows = len(rows) - 1
            ids = np.insert(ids, rows[1:], end_id).astype("<u4")
            rows = rows + np.arange(n_rows + 1)
            sizes = np.diff(rows)
            pieces = -(-sizes // capacity)
            of = np.repeat(np.arange(n_rows), pieces)
            piece = w.runs(np.zeros(n_rows, np.int64), pieces)
            ends = rows[of + 1] - (pieces[of] - 1 - piece) * capacity
            starts = np.maximum(ends - capacity, rows[of])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(of)), "piece": piece.astype(np.int32),
                "start": starts - rows[of], "length": ends - starts,
                "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], np.int64)})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(w.lean(cut), f"doc_id {kind}, {PIECE_COLUMNS}")


@lru_cache(maxsize=64)
def reachable(lengths: int, space: int) -> list[int]:
    """Totals up to ``space`` that 0, 1, 2, ... pieces can have; sets of numbers are bits of an integer."""
    sizes = [k for k in range(1, space + 1) if lengths >> k & 1]
    sums, within = [1], (2 << space) - 1
    while sums[-1]:
        sums.append(reduce(int.__or__, (sums[-1] << k for k in sizes), 0) & within)
    return sums[:-1]


def many_pieces(counts: np.ndarray, total: int, space: int) -> tuple[int, ...]:
    """The fewest of the lengths left, three or more, that sum to ``total``; none if that fails.

    Of the lengths that fit, the one most pieces have is taken each time, so that no length is left over at the end.
    """
    sizes = [int(k) for k in np.flatnonzero(counts[: space + 1])]
    sums = reachable(sum(1 << k for k in sizes), space)
    pieces = next((m for m in range(3, len(sums)) if sums[m] >> total & 1), 0)
    chosen: list[int] = []
    while pieces:
        pieces -= 1
        fit = [k for k in sizes if k <= total and sums[pieces] >> (total - k) & 1 and chosen.count(k) < counts[k]]
        if not fit:
            return ()
        size = max(fit, key=lambda k: (counts[k] / (chosen.count(k) + 1), k))
        chosen.append(size)
        total -= size
    return tuple(chosen)


def fillings(counts: np.ndarray, space: int, most_waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``space`` with the lengths left, least waste first and then fewest pieces.

    A filling is dominated if another puts one length where it puts several that
    sum to no more: the single length leaves the small ones for later.
    """
    there = counts > 0
    for total in range(space, max(0, space - most_waste - 1), -1):
        if there[total]:
            yield (total,)
            return  # it dominates every filling with less or equal content
        half = np.arange((total + 1) // 2, total)
        pairs = half[there[half] & there[total - half] & ((half * 2 != total) | (counts[half] > 1))]
        for a in pairs[::-1]:
            yield int(a), int(total - a)
        if len(pairs):
            continue
        for a in np.flatnonzero(there[:total])[::-1][:16]:
            rest = total - a
            b = np.arange((rest + 1) // 2, min(rest, a + 1))
            need = 1 + (b == a).astype(int) + (rest - b == a)
            b = b[there[b] & there[rest - b] & (counts[a] >= need) & ((b * 2 != rest) | (counts[b] > 1))]
            if len(b):
                yield int(a), int(b[-1]), int(rest - b[-1])
                break
        else:
            if filling := many_pieces(counts, total, space):
                yield filling


def best_fit(counts: np.ndarray, space: int) -> tuple[int, ...]:
    """Repeatedly the largest length that still fits."""
    left, chosen = counts.copy(), []
    while space > 0 and len(fits := np.flatnonzero(left[: space + 1])):
        chosen.append(int(fits[-1]))
        left[fits[-1]] -= 1
        space -= chosen[-1]
    return tuple(chosen)


def complete_bins(counts: np.ndarray, capacity: int, max_nodes: int = 5_000) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is used, in as few sequences as the search finds.

    Depth-first branch and bound: the largest length left opens a sequence, its
    undominated completions are the branches. The first descent takes best-fit
    completions and gives the first incumbent. A branch is cut when its waste
    rules out fewer sequences than the incumbent has; the search ends at the
    lower bound of total length over capacity, or after ``max_nodes`` nodes.
    """
    content = int((counts * np.arange(len(counts))).sum())
    bound = -(-content // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    best_size, nodes = np.inf, 0

    def used(pattern: tuple[int, ...], left: np.ndarray) -> int:
        sizes, each = np.unique(pattern, return_counts=True)
        return int((left[sizes] // each).min())

    def descend(left: np.ndarray, first_branch: int, prefix: list, waste: int, size: int) -> Iterator[tuple]:
        """Complete all sequences from here; yields the alternatives passed on the way."""
        nonlocal best, best_size, nodes
        left, patterns = left.copy(), list(prefix)
        while len(sizes := np.flatnonzero(left)):
            nodes += 1
            largest = int(sizes[-1])
            left[largest] -= 1
            space = capacity - largest
            found = []
            for filling in fillings(left, space, 8) if space else ():
                found.append(filling)
                if len(found) > first_branch + 1:
                    break
            found = found or [best_fit(left, space)]
            left[largest] += 1
            if first_branch + 1 < len(found):
                yield left.copy(), first_branch + 1, list(patterns), waste, size
            pattern = (largest, *found[min(first_branch, len(found) - 1)])
            first_branch = 0
            times = used(pattern, left)
            for length in pattern:
                left[length] -= times
            waste += times * (capacity - sum(pattern))
            size += times
            patterns.append((pattern, times))
            if -(-(content + waste) // capacity) >= best_size:
                return
        if size < best_size:
            best, best_size = patterns, size

    stack = [descend(counts, 0, [], 0, 0)]
    while stack and best_size > bound and (nodes < max_nodes or not best):
        branch = next(stack[-1], None)
        if branch is None:
            stack.pop()
        elif not best:
            later = list(stack[-1])  # finish the first descent, then try its last alternatives
            stack[-1] = iter(())
            stack += [descend(*b) for b in [branch, *later][-200:]]
        else:
            stack.append(descend(*branch))
    return best


def pack(pieces: DataFrame, capacity: int, length: str = "length", max_nodes: int = 5_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Offsets of a sequence run from 0 without gaps. Other columns pass through
    and may hold nulls or repeats; an empty table gives an empty result. At most
    ``capacity`` counts and the patterns that use them up pass through the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy(length).count().collect():
        counts[row[length]] = row["count"]
    patterns = complete_bins(counts, capacity, max_nodes)

    # Places of each length in turn: from rank ``first`` on, ``each`` per sequence from ``sequence`` on, at ``offset``.
    taken, places, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for pattern, times in patterns:
        offset = 0
        for size in sorted(set(pattern), reverse=True):
            each = pattern.count(size)
            places.append((size, taken[size], each, sequence, offset))
            taken[size] += each * times
            offset += each * size
        sequence += times
    places = np.array(sorted(places) or np.zeros((0, 5)), np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0].astype(np.float64) * 2.0**40 + places[:, 1]
        for batch in batches:
            size = batch.column("_length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            place = places[np.searchsorted(keys, size * 2.0**40 + rank, "right") - 1]
            step, nth = np.divmod(rank - place[:, 1], place[:, 2])
            kept = batch.select(range(batch.num_columns - 2))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(place[:, 3] + step), pa.array(place[:, 4] + nth * size)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    columns = pieces.columns
    ranked = pieces.withColumns({"_length": F.col(length).cast("long"), "_one": F.lit(1).cast("long"),
                                 "_order": F.xxhash64(*columns)})
    ranked = running_total(ranked, "_length", "_order", "_one", "_rank", int(counts.sum()))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns, "_length", "_rank").mapInArrow(assign, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece."""
    pieces = Scratch(docs.sparkSession).store(cut_documents(docs, tokenizer, capacity, end_id, doc_id, text))
    return pack(pieces, capacity)
