"""Token ids of whole text columns, with each distinct word tokenized once.

The word-end BPE tokenizer never merges across white space, nor between a
letter and a following mark of punctuation.  So a text's ids are the ids of
such units in order.  Words repeat, which makes a lookup several times faster
than running the merges on every text.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa

from textflock.llm import words as W

TOKENIZER_FILE = "word_bpe_49k.json"
_SLOTS_BITS, _MOST_UNITS = 21, 3_000_000
_ALNUM, _MARK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[c for c in range(128) if chr(c).isalnum()]] = _ALNUM
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = _MARK  # 's and the like are units of the tokenizer


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's file as text, to be sent to tasks.

    ``path`` defaults to the word-end BPE file in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def unit_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every unit, and the number of the first unit of each row."""
    first, last = W.word_edges(raw, offsets)
    kind = _KIND[raw]
    mark, alnum = kind == _MARK, kind == _ALNUM
    letter = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)  # also the Latin letters from À to ÿ
    letter |= alnum[1:]
    between = mark[:-1] & alnum[1:]
    between[1:] |= letter[:-1] & mark[2:]
    if len(raw) > 1:
        between[0] |= alnum[0] & mark[1]
    first[1:] |= between
    last[:-1] |= between
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without marks of punctuation and with A-Z folded, and each row's first."""
    raw, offsets = W.text_bytes(column)
    raw = raw | ((raw - np.uint8(65) < 26) * np.uint8(32))
    starts, ends, first = unit_spans(raw, offsets)
    word = _KIND[raw[starts]] != _MARK
    return W.hash_spans(raw, starts[word], ends[word]), np.concatenate(([0], np.cumsum(word)))[first]


class UnitEncoder:
    """Ids of texts by lookup; units not met yet go through the tokenizer."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # special tokens' names in a text are text
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(1 << _SLOTS_BITS, np.uint64)
        self.unit = np.zeros(1 << _SLOTS_BITS, np.int32)
        self.first = np.zeros(1, np.int64)  # of unit i's ids; unit i ends where i + 1 begins
        self.ids = np.empty(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and the number of each row's first id."""
        if len(self.first) > _MOST_UNITS:
            self._clear()
        raw, offsets = W.text_bytes(column)
        raw = raw | ((raw - np.uint8(65) < 26) * np.uint8(32))  # the tokenizer folds case
        starts, ends, first = unit_spans(raw, offsets)
        hashes = W.hash_spans(raw, starts, ends)
        slot = (hashes >> np.uint64(64 - _SLOTS_BITS)).astype(np.int64)
        unit = self.unit[slot].astype(np.int64)
        new = np.flatnonzero((self.hashes[slot] != hashes) | (hashes == 0))
        if len(new):
            distinct, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data = raw.tobytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[new[at]].tolist(), ends[new[at]].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            known = len(self.first) - 1
            self.first = np.concatenate((self.first, self.first[-1] + np.cumsum([len(x) for x in found])))
            self.ids = np.concatenate((self.ids, np.fromiter((i for x in found for i in x), np.uint32)))
            unit[new] = known + which
            self.hashes[slot[new[at]]] = distinct
            self.unit[slot[new[at]]] = known + np.arange(len(distinct))
        counts = self.first[unit + 1] - self.first[unit]
        ends_ = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[W.ragged(self.first[unit], counts)], ends_[first]


_ENCODERS: dict[int, UnitEncoder] = {}


def encoder(tokenizer: str) -> UnitEncoder:
    """This process's encoder; Spark's Python workers serve many tasks in turn."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = UnitEncoder(tokenizer)
    return _ENCODERS[key]


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind the ids of every row."""
    return np.insert(ids, first[1:], end_id).astype(np.uint32), first + np.arange(len(first))
