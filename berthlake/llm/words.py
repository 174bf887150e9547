"""Words of whole text columns as numpy arrays, for use inside Arrow tasks.

Texts are handled as UTF-8 bytes: every separator is an ASCII byte, so words
are runs of non-separator bytes and multi-byte characters stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Separators of plain words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Separators of alphanumeric words: every ASCII character but digits and letters.
NOT_ALNUM = (_BYTES < 0x80) & ~(((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))
#: Lower case of A-Z, all other bytes unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_BLOCK = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a slice holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the byte bounds of each text. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


@dataclass
class Words:
    """All words of some texts: byte bounds and 64-bit hash per word, word bounds per text."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[:len(at)]
        at = at[at + n <= ends]
        return at, sequence_hash(self.hash, at, n)


def sequence_hash(h: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of the ``n`` word hashes from each position of ``at`` on."""
    total = max(0, len(h) - n + 1)
    out = np.zeros(total, np.uint64)
    for j in range(n):
        out *= np.uint64(_STEP)
        out += h[j:j + total]
    return mix(out[at])


def _hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, from prefix sums over blocks of words."""
    out = np.empty(len(start), np.uint64)
    at, ahead, back = 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        size = int(end[to - 1] - low)
        if size > len(ahead):
            ahead = np.cumprod(np.r_[np.uint64(1), np.full(size, _STEP, np.uint64)])
            back = np.cumprod(np.r_[np.uint64(1), np.full(size, _BACK, np.uint64)])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw[low:low + size]] * ahead[:size], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * back[s]
        at = to
    return mix(out + (end - start).astype(np.uint64))


def count_words(texts: pa.Array, separators: np.ndarray = SPACES) -> np.ndarray:
    """How many words ``find_words`` finds in each text, at most about a megabyte of texts at a time."""
    counts = [np.zeros(0, np.int64)]
    for chunk in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        raw, bounds = text_bytes(chunk["text"])
        word = ~separators[raw]
        first = word.copy()
        first[1:] &= ~word[:-1]
        head = bounds[:-1][bounds[1:] > bounds[:-1]]
        first[head] = word[head]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(first), bounds)))
    return np.concatenate(counts)


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Split texts into words, the longest runs of bytes that are not separators."""
    raw, bounds = text_bytes(texts)
    if lower:
        raw = LOWER[raw]
    word = ~separators[raw]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = bounds[1:] > bounds[:-1]
    head, tail = bounds[:-1][full], bounds[1:][full] - 1
    first[head], last[tail] = word[head], word[tail]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(raw, start, end, np.searchsorted(start, bounds), _hashes(raw, start, end))
