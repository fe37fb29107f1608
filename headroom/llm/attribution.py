"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections one by one would cut tokens that run across their borders.
Here a document is encoded once; each token's byte span follows from the lengths
of the tokens before it and is matched with the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import tokens
from headroom.llm import words as w

SECTIONS = "array<struct<name:string,first:int,end:int>>"


def token_bytes(tokenizer) -> np.ndarray:
    """Bytes of text that each id of a byte-level tokenizer stands for."""
    special = {i: len(t.content.encode()) for i, t in tokenizer.get_added_tokens_decoder().items()}
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for text, i in tokenizer.get_vocab().items():
        sizes[i] = special.get(i, len(text))  # one character of a vocabulary entry stands for one byte
    return sizes


def lines(texts: w.Texts) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lines as sections: names (numbers from 1), first byte, end, and lines per text. A line keeps its line feed."""
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.rows[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds + 1, texts.rows[1:]]))
    counts = np.diff(np.searchsorted(feeds, texts.rows)) + 1
    return pa.array(w.runs(np.ones(len(counts), np.int64), counts)).cast(pa.string()), starts, ends, counts


def given(texts: w.Texts, sections: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sections given by characters, in bytes and in ascending order."""
    counts = sections.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    flat = sections.flatten()
    of = np.repeat(np.arange(len(counts)), counts)
    characters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    before = np.searchsorted(characters, texts.rows)
    first, end = (np.minimum(characters[np.minimum(before[of] + flat.field(k).to_numpy(zero_copy_only=False), before[of + 1])],
                             texts.rows[of + 1]) for k in ("first", "end"))
    order = np.lexsort([end, first, of])  # empty sections before others at the same place
    return flat.field("name").take(pa.array(order)), first[order], end[order], counts


def best_sections(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, end: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """For each token the section it goes to and how many of its bytes lie there; none where no section has any."""
    section = np.searchsorted(first, starts, "right") - 1  # the last one that starts at or before the token
    taken, most, open_tokens = section.copy(), np.zeros(len(starts), np.int64), np.arange(len(starts))
    while len(open_tokens):
        t, s = open_tokens, section[open_tokens]
        shared = np.where(s < 0, 0, np.minimum(ends[t], end[s]) - np.maximum(starts[t], first[s]))
        better = shared > (most[t] if rule == "most" else np.where(most[t] > 0, np.inf, 0))
        taken[t[better]], most[t[better]] = s[better], shared[better]
        section[t] += 1
        t = t[section[t] < len(first)]
        open_tokens = t[first[section[t]] < ends[t]]
    return taken, most


def attribute_tokens(docs: DataFrame, tokenizer: str, sections: str | None = None, rule: str = "most",
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of each section of every whole document.

    ``sections`` names a column of type ``array<struct<name,first,end>>`` with
    character positions that do not overlap; without it each line is a section.
    A token that crosses a border goes whole to the section with most of its
    bytes, the earlier one if they are equal (``rule="most"``), or to the one with
    its first byte (``rule="first"``). ``n_crossing`` counts those a section got.

    One row per section: doc_id, section, n_tokens, n_crossing. Tokens outside all
    sections are counted in a row whose section is null. Null texts count as
    empty; repeated rows give repeated results; an empty table an empty one.
    """
    if rule not in ("most", "first"):
        raise ValueError(f"unknown rule {rule!r}")

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        sizes = token_bytes(encoder.tokenizer)
        for batch in w.slices(batches, "text", tokens.SLICE_BYTES):
            texts = w.Texts(batch.column("text"))
            ids, _ = encoder.encode(batch.column("text"))
            ends = np.cumsum(sizes[ids])
            starts = ends - sizes[ids]
            names, first, end, counts = given(texts, batch.column("sections")) if sections else lines(texts)
            taken, most = best_sections(starts, ends, first, end, rule)
            inside = most > 0
            crossing = inside & (most < ends - starts)
            row = np.repeat(np.arange(len(counts)), counts)
            left = np.bincount(np.searchsorted(texts.rows, starts[~inside], "right") - 1, minlength=len(counts))
            rest = np.flatnonzero(left)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(np.concatenate([row, rest]))),
                "section": pa.concat_arrays([names, pa.nulls(len(rest), pa.string())]),
                "n_tokens": np.concatenate([np.bincount(taken[inside], minlength=len(first)), left[rest]]),
                "n_crossing": np.concatenate([np.bincount(taken[crossing], minlength=len(first)), np.zeros(len(rest), np.int64)])})

    kind = docs.schema[doc_id].dataType.simpleString()
    spans = F.col(sections).cast(SECTIONS) if sections else F.lit(None).cast(SECTIONS)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), spans.alias("sections"))
    return rows.mapInArrow(attribute, f"doc_id {kind}, section string, n_tokens long, n_crossing long")
