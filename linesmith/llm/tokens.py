"""Token ids of whole text columns, for tokenizers that drop white space."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from linesmith.llm.words import HashIndex, ragged, split_words

#: One run of plain letters, then perhaps marks: the two parts are encoded and kept apart.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words that a process remembers before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Encodes each distinct word once and puts texts together from the words' ids.

    Fits tokenizers that split at white space and drop it, so that a text's ids are those of its
    words in turn; others are refused. The ids equal those of ``Tokenizer.encode`` on the text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = False
        probe = " The quick\n\tbrown, fox's 12 \r\n Über-dog.  "
        if self._ids(self.full, [probe])[0] != sum(self._ids(self.full, probe.split()), []):
            raise ValueError(f"{path}: this tokenizer keeps white space")
        # For single runs of letters in lower case nothing is left to normalise or split.
        self.letters = Tokenizer(self.full.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = ["quick", "über", "señor"]
        self.plain = self._ids(self.letters, plain) == self._ids(self.full, [w.upper() for w in plain])
        self.vocabulary = self.full.get_vocab_size()
        self._forget()

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _forget(self) -> None:
        self.index = HashIndex()
        self.marks: dict[str, list[int]] = {}
        self.start, self.length = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.flat, self.used = np.zeros(4096, np.uint32), 0

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word."""
        if not self.plain:
            return self._ids(self.full, words)
        found = [_PLAIN.fullmatch(w) for w in words]
        plain = iter(self._ids(self.letters, [m[1].lower() for m in found if m]))
        other = iter(self._ids(self.full, [w for w, m in zip(words, found) if not m]))
        for marks in {m[2] for m in found if m} - self.marks.keys():
            self.marks[marks] = self._ids(self.full, [marks])[0]
        return [next(plain) + self.marks[m[2]] if m else next(other) for m in found]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode(words)
        n, m = self.index.size, self.index.size + len(ids)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total = self.used + int(lengths.sum())
        while len(self.start) < m:
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)])
                                       for x in (self.start, self.length))
        while len(self.flat) < total:
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.start[n:m], self.length[n:m] = self.used + np.cumsum(lengths) - lengths, lengths
        self.flat[self.used:total] = np.fromiter(chain.from_iterable(ids), np.uint32,
                                                 total - self.used)
        self.used = total
        self.index.add(hashes)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and where each text's ids start (with the total at the end).

        ``end_id`` follows each text if given; a null text is empty.
        """
        words = split_words(texts)
        hashes = words.hashes()
        if self.index.size > REMEMBERED_WORDS:
            self._forget()
        row = self.index.find(hashes)
        new = np.flatnonzero(row < 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            self._learn(distinct, [words.text(i) for i in new[at]])
            row[new] = self.index.find(hashes[new])
        length = self.length[row]
        ids = self.flat[ragged(self.start[row], length)]
        first = np.concatenate([[0], np.cumsum(length)])[words.first]
        if end_id is None:
            return ids, first
        return np.insert(ids, first[1:], np.uint32(end_id)), first + np.arange(len(first))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for a file; its words are kept between tasks."""
    return WordTokenizer(path)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The slices of an array as little-endian bytes, one row for each slice."""
    width = values.dtype.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer((offsets * width).astype(np.int64)), data]
                                 ).cast(pa.binary())
