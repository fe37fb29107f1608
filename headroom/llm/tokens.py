"""Token ids of whole Arrow batches of text.

Word-like tokenizers split text before they merge, so a text's ids are the ids
of its pieces in turn when it is cut where such a split always falls. Each
distinct piece of a batch is encoded once.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa

from headroom.llm import words as w

# After a space, these bytes may begin another white-space character; no cut there.
UNSAFE_NEXT = np.zeros(256, bool)
UNSAFE_NEXT[:0x21] = True
UNSAFE_NEXT[[0x7F, 0xC2, 0xCC, 0xCD, 0xE1, 0xE2, 0xE3, 0xEF]] = True
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# ASCII marks end a word; the bar stays, as it occurs inside special tokens.
IS_MARK = np.zeros(256, bool)
IS_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "|"]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
MEMO_PIECES = 800_000
ENCODED_AT_ONCE = 10_000
SLICE_BYTES = 1 << 22  # larger slices repeat more of their pieces


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Encodes texts with one tokenizer and remembers the ids of recent pieces.

    Pieces are not kept themselves but known by a 64-bit hash and a checksum, in sorted
    arrays: some 30 bytes each with their ids. Should two pieces ever share a hash, the
    texts that hold them are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.int64)  # ascending
        self.checks = np.zeros(0, np.uint32)
        self.places = np.zeros(0, np.int32)  # of each known piece among the starts
        self.starts = np.zeros(1, np.int64)  # the piece at place i has ids[starts[i]:starts[i + 1]]
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), ENCODED_AT_ONCE):  # an encoding takes far more memory than its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at: at + ENCODED_AT_ONCE], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the known ones; -1 if it does not."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def _places(self, pieces: list[bytes]) -> np.ndarray | None:
        """Place of each distinct piece among the remembered ones, after encoding new ones; null if hashes clash."""
        hashes = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        checks = np.fromiter(map(crc32, pieces), np.uint32, len(pieces))
        at = self._find(hashes)
        new = np.flatnonzero(at < 0)
        if len(self.hashes) and len(self.hashes) + len(new) > MEMO_PIECES:
            self._forget()
            new = np.arange(len(pieces))
        if len(new):
            ids, lengths = self._encode([pieces[i].decode() for i in new])
            order = np.argsort(hashes[new])
            to = np.searchsorted(self.hashes, hashes[new[order]])
            self.places = np.insert(self.places, to, order.astype(np.int32) + len(self.places))
            self.checks = np.insert(self.checks, to, checks[new[order]])
            self.hashes = np.insert(self.hashes, to, hashes[new[order]])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
            at = self._find(hashes)
        return self.places[at] if (self.checks[at] == checks).all() else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (one more entry than texts)."""
        t = w.Texts(texts)
        spaces = np.flatnonzero(t.data[:-1] == 0x20)
        spaces = spaces[~UNSAFE_NEXT[t.data[spaces + 1]]]
        is_cut = np.zeros(len(t.data) + 1, bool)
        is_cut[t.rows] = is_cut[spaces] = True
        is_cut[1:-1] |= IS_LETTER[t.data[:-1]] & IS_MARK[t.data[1:]]
        cuts = np.flatnonzero(is_cut)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(t.rows), np.int64)
        data = t.data
        if self.lowers and b"<|" not in data.tobytes():  # special tokens are told apart by case
            data = LOWER[data]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())
        if places is None:
            ids, counts = self._encode(texts.fill_null("").to_pylist())
            return ids, np.concatenate([[0], np.cumsum(counts)])
        places = places[coded.indices.to_numpy()]
        counts = self.starts[places + 1] - self.starts[places]
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[w.runs(self.starts[places], counts)], before[np.searchsorted(cuts, t.rows)]


@cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)
