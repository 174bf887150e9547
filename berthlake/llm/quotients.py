"""Counting quotient filters: exact counters of packed word-id n-grams, small enough to shuffle.

A key is one to three 64-bit word ids. ``spread`` permutes a key invertibly, so
that its leading bits are even whatever words are common. The leading bits, the
quotient, are stored only as the length of the run that each quotient holds; the
remainder is stored in full, so filters count without error and give every key back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from .words import mix

#: Quotient bits of a filter; more where the keys are dealt into more than 2^18 blocks.
QUOTIENT_BITS = 18
_MORE = 255


def spread(ids: list[np.ndarray]) -> list[np.ndarray]:
    """The first id masked by a mix of all others; ``gather`` undoes it."""
    return [ids[0] ^ _mask(ids[1:]), *ids[1:]]


def gather(key: list[np.ndarray]) -> list[np.ndarray]:
    return [key[0] ^ _mask(key[1:]), *key[1:]]


def _mask(ids: list[np.ndarray]) -> np.ndarray | np.uint64:
    mask = np.uint64(0)
    for ahead in reversed(ids):
        mask = mix((ahead ^ mask) + np.uint64(1))
    return mask


@dataclass
class CountedKeys:
    """Distinct spread keys in ascending order with their counts."""

    key: list[np.ndarray]
    count: np.ndarray

    @classmethod
    def merged(cls, key: list[np.ndarray], count: np.ndarray) -> tuple[CountedKeys, np.ndarray]:
        """Equal keys added up, and for each distinct key a place where it stood."""
        order = np.lexsort(key[::-1])
        key = [part[order] for part in key]
        new = np.ones(len(order), bool)
        if len(order):
            new[1:] = np.logical_or.reduce([part[1:] != part[:-1] for part in key])
        first = np.flatnonzero(new)
        total = np.add.reduceat(count[order], first) if len(first) else count[:0]
        return cls([part[first] for part in key], total), order[first]

    def blocks(self, bits: int) -> np.ndarray:
        """Where each of the 2^bits blocks of leading bits starts, and the end."""
        return np.r_[0, np.searchsorted(_high(self.key[0], bits), np.arange(1, 1 << bits)), len(self.count)]


def _high(part: np.ndarray, bits: int) -> np.ndarray:
    return part >> np.uint64(64 - bits) if bits else np.zeros(len(part), np.uint64)


def _remainder_bytes(quotient_bits: int) -> int:
    return (64 - quotient_bits + 7) // 8


def pack(keys: CountedKeys, low: int, high: int, bits: int) -> tuple[bytes, bytes, bytes]:
    """One block of ``keys`` as a filter: run lengths, remainders, counters.

    A counter is one byte; those of 255 or more follow in full.
    """
    quotient_bits = max(QUOTIENT_BITS, bits)
    slots = 1 << (quotient_bits - bits)
    first = keys.key[0][low:high]
    runs = np.bincount((_high(first, quotient_bits) & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    width = _remainder_bytes(quotient_bits)
    remainders = [first.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()]
    remainders += [part[low:high].astype("<u8").tobytes() for part in keys.key[1:]]
    count = keys.count[low:high]
    many = count >= _MORE
    return (runs.astype("<u4").tobytes(), b"".join(remainders),
            np.where(many, _MORE, count).astype(np.uint8).tobytes() + count[many].astype("<i8").tobytes())


def unpack(block: int, bits: int, width: int, packed: tuple[bytes, bytes, bytes]) -> CountedKeys:
    """The keys of ``width`` ids and the counts that ``pack`` was given."""
    quotient_bits = max(QUOTIENT_BITS, bits)
    runs = np.frombuffer(packed[0], "<u4")
    size = int(runs.sum())
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) + np.uint64(block * len(runs))
    kept = _remainder_bytes(quotient_bits)
    first = np.zeros((size, 8), np.uint8)
    first[:, :kept] = np.frombuffer(packed[1], np.uint8, size * kept).reshape(size, kept)
    rest = np.uint64((1 << (64 - quotient_bits)) - 1)
    first = (first.reshape(-1).view("<u8") & rest) | (quotient << np.uint64(64 - quotient_bits))
    others = np.frombuffer(packed[1], "<u8", size * (width - 1), size * kept).reshape(width - 1, size)
    count = np.frombuffer(packed[2], np.uint8, size).astype(np.int64)
    count[count == _MORE] = np.frombuffer(packed[2], "<i8", offset=size)
    return CountedKeys([first, *others], count)


def merge(filters: Iterator[CountedKeys], width: int) -> tuple[CountedKeys, np.ndarray]:
    """Filters of one block as one, and for each key its place in the filters laid end to end."""
    filters = list(filters)
    return CountedKeys.merged([np.concatenate([f.key[i] for f in filters]) for i in range(width)],
                              np.concatenate([f.count for f in filters]))
