"""Token ids of whole text columns, each distinct word encoded once per worker.

The tokenizer must drop white space and never join characters across it, as
word-level BPE with end-of-word marks does: a text's ids are then the ids of
its blank-separated words, one after another. Tokenizer files are read by the
caller and travel with the task, so executors need no copy of them.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from .words import Words, find_words


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for ``length[0]`` values, then the same for the next range."""
    ends = np.cumsum(length)
    return np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)


class TokenTable:
    """Ids of the words seen so far, found by word hash.

    Holds at most ``limit`` words and starts afresh beyond it; that only
    costs encoding some words again.
    """

    def __init__(self, tokenizer: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._ids = np.zeros(0, np.uint32)
        #: Sorted word hashes with first id and number of ids; the second part takes new words.
        self._parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))] * 2

    def _encode(self, words: list[str], group: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each."""
        groups = [words[i:i + group] for i in range(0, len(words), group)]
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for own, found in zip(groups, self._tokenizer.encode_batch([" ".join(g) for g in groups],
                                                                   add_special_tokens=False)):
            starts = np.cumsum([0] + [len(w) + 1 for w in own])
            at = np.fromiter((o[0] for o in found.offsets), np.int64, len(found.ids))
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(own)))
        return np.concatenate(ids), np.concatenate(counts)

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        ids, counts = self._encode(words)
        starts = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate([self._ids, ids])
        new = (keys, starts.astype(np.int32), counts.astype(np.int32))
        old, recent = self._parts
        merge = lambda a, b: (lambda o, c: tuple(x[o] for x in c))(
            np.argsort(np.concatenate([a[0], b[0]]), kind="stable"), [np.concatenate(x) for x in zip(a, b)])
        recent = merge(recent, new)
        self._parts = ([merge(old, recent), tuple(x[:0] for x in recent)] if len(recent[0]) > len(old[0]) / 4
                       else [old, recent])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, count, known = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        for own, starts, counts in self._parts:
            if len(own):
                at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
                hit = own[at] == keys
                start[hit], count[hit] = starts[at[hit]], counts[at[hit]]
                known |= hit
        return start, count, known

    def lookup(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words of the texts, with first id and number of ids for each word."""
        words = find_words(texts)
        keys, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._parts[0][0]) + len(keys) > self._limit:
            self._clear()
        start, count, known = self._find(keys)
        if not known.all():
            new = first[~known]
            self._add(keys[~known], [words.raw[s:e].tobytes().decode() for s, e in
                                     zip(words.start[new].tolist(), words.end[new].tolist())])
            start, count, known = self._find(keys)
        return words, start[back], count[back]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by ``end_id``, and the bounds of each text."""
        words, start, count = self.lookup(texts)
        before = np.r_[0, np.cumsum(count)]
        bounds = before[words.bounds] + np.arange(len(words.bounds))
        ids = np.full(bounds[-1], end_id, np.uint32)
        ids[ranges(before[:-1] + words.text_of(), count)] = self._ids[ranges(start, count)]
        return ids, bounds

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        words, _, count = self.lookup(texts)
        before = np.r_[0, np.cumsum(count)]
        return np.diff(before[words.bounds])


@functools.lru_cache(maxsize=2)
def token_table(tokenizer: str) -> TokenTable:
    """The table of this worker process, kept from task to task."""
    return TokenTable(tokenizer)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file (the ``tokenizers`` library's JSON)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
