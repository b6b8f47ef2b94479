"""Tokenising whole columns with a word-based BPE vocabulary.

The vocabulary drops white space and never merges across it, so a text's ids
are its words' ids in a row.  Each distinct word is encoded once per worker and
looked up by hash afterwards.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aulytics.llm.text import TextSlice

#: Distinct words remembered by a worker before it starts afresh.
MAX_WORDS = 1_000_000
#: Places of the table that answers most look-ups; a word has one place in it.
_TABLE = 1 << 21

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_PUNCT = np.zeros(256, bool)
_PUNCT[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"]] = True


class WordTokenizer:
    """Ids of whole texts, equal to encoding them in one call without special tokens."""

    def __init__(self, definition: str):
        self._encoder = Tokenizer.from_str(definition)
        self._encoder.encode_special_tokens = True
        self._model = self._encoder.model
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self._index: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)
        self._seen_hash = np.zeros(_TABLE, np.uint64)
        self._seen_slot = np.full(_TABLE, -1, np.int64)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Words of Latin letters are single pieces and go straight to the model; the rest take the full path."""
        out: list = [None] * len(words)
        for i, word in enumerate(words):
            if word.isalpha() and max(word) < "\u0100":
                low = word.lower()
                piece = low if low.isascii() else self._bytes.pre_tokenize_str(low)[0][0]
                out[i] = [t.id for t in self._model.tokenize(piece)]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self._encoder.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    def _learn(self, keys: list[int], words: list[str]) -> None:
        encoded = self._encode_words(words)
        first, base = len(self._index), int(self._ends[len(self._index)])
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(counts.sum())
        while first + len(keys) + 1 > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while base + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[base : base + total] = np.fromiter((i for ids in encoded for i in ids), np.uint32, total)
        self._ends[first + 1 : first + len(keys) + 1] = base + np.cumsum(counts)
        self._index.update(zip(keys, range(first, first + len(keys)), strict=True))

    def _slots(self, texts: TextSlice, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of each word among the remembered ones; new words are encoded first."""
        place = (hashes & np.uint64(_TABLE - 1)).astype(np.int64)
        slot = np.where(self._seen_hash[place] == hashes, self._seen_slot[place], -1)
        missing = np.flatnonzero(slot < 0)
        if not len(missing):
            return slot
        distinct, where, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
        if len(self._index) + len(distinct) > MAX_WORDS and self._index:
            self._forget()
            return self._slots(texts, hashes, start, end)
        keys, where = distinct.tolist(), missing[where]
        new = [i for i, k in enumerate(keys) if k not in self._index]
        if new:
            body, at = texts.data.tobytes(), where[new]
            self._learn([keys[i] for i in new],
                        [body[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)])
        found = np.fromiter((self._index[k] for k in keys), np.int64, len(keys))
        self._seen_hash[place[where]], self._seen_slot[place[where]] = distinct, found
        slot[missing] = found[inverse]
        return slot

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice in a row, and the number of ids of each document."""
        start, end, doc = texts.words()
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        start, end, doc = _split_marks(texts.data, start, end, doc)
        hashes = texts.span_hash(texts.prefix_hash(lower=True), start, end)
        slot = self._slots(texts, hashes, start, end)
        begin, count = self._ends[slot], self._ends[slot + 1] - self._ends[slot]
        before = np.cumsum(count) - count
        ids = self._ids[np.arange(int(count.sum())) + np.repeat(begin - before, count)]
        return ids, np.bincount(doc, count, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def _split_marks(data, start, end, doc):
    """Cut punctuation off the end of words, which keeps the distinct words few.

    Only a cut after an ASCII letter or digit is safe: the vocabulary's own
    rule ends a piece there as well.
    """
    plain = np.flatnonzero(~_PUNCT[data])
    last = np.searchsorted(plain, end) - 1
    cut = np.where(last >= 0, plain[np.maximum(last, 0)] + 1 if len(plain) else 0, 0)
    split = (cut > start) & (cut < end)
    split[split] = _ALNUM[data[cut[split] - 1]]
    if not split.any():
        return start, end, doc
    k = np.repeat(np.arange(len(start)), 1 + split)
    second = np.zeros(len(k), bool)
    second[1:] = k[1:] == k[:-1]
    return np.where(second, cut[k], start[k]), np.where(split[k] & ~second, cut[k], end[k]), doc[k]
