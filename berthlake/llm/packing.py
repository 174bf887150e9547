"""Packing documents into training sequences of a fixed number of tokens.

Each window is filled by minimum bin slack: the longest waiting piece opens
it, then a subset-sum table kept as the bits of one integer tells which totals
the waiting lengths can reach, and backtracking through the table gives how
many pieces of each length to take so that the window ends closest to full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from .tokens import token_table
from .words import chunks


def fullest_subset(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their total comes closest to ``room`` from below.

    Bit s of ``reach`` says that some pieces total s. A length with many
    pieces enters in groups of 1, 2, 4, ... pieces, and the table is followed
    back from the best total to the groups that made it.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(group, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, group = left - take, group * 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= length * take
    return taken


class _Packer:
    """Pieces that wait for a place, and the sequences made from them."""

    def __init__(self, window: int, max_padding: int, first_sequence: int):
        self.window, self.max_padding, self.sequence = window, max_padding, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.total = 0
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Whole windows leave a long document at once; the rest of it waits."""
        full = len(ids) // self.window * self.window
        for start in range(0, full, self.window):
            self._place([(doc_id, start, ids[start:start + self.window], len(ids))])
        if full < len(ids):
            self._wait((doc_id, full, ids[full:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), []).append(piece)
        self.total += len(piece[2])

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.total -= length
        return piece

    def _cut(self, length: int, room: int) -> tuple:
        """The first ``room`` ids of a waiting piece; the rest goes on waiting."""
        doc_id, start, ids, size = self._take(length)
        if room < length:
            self._wait((doc_id, start + room, ids[room:], size))
        return doc_id, start, ids[:room], size

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, size in pieces:
            self.placed.append((doc_id, start, ids, size, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def pack(self, keep: int) -> None:
        """Fill windows while more than ``keep`` ids, and at least a window's worth, wait."""
        while self.total >= max(keep, self.window):
            pieces = [self._take(max(self.waiting))]
            room = self.window - len(pieces[0][2])
            for length, n in fullest_subset({k: len(v) for k, v in self.waiting.items()}, room).items():
                pieces += [self._take(length) for _ in range(n)]
                room -= length * n
            if room > self.max_padding:
                pieces.append(self._cut(max(self.waiting), room))
            self._place(pieces)

    def finish(self) -> None:
        """What is left makes sequences whose sizes are powers of two, which need no padding."""
        self.pack(0)
        while self.total:
            room, pieces = 1 << self.total.bit_length() - 1, []
            while room:
                longest = max(self.waiting)
                pieces.append(self._cut(longest, min(longest, room)))
                room -= len(pieces[-1][2])
            self._place(pieces)

    def settle(self) -> None:
        """Copy waiting ids, so that they don't keep whole chunks in memory."""
        self.waiting = {n: [(d, s, ids.copy(), size) for d, s, ids, size in own] for n, own in self.waiting.items()}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
                   max_padding: int = 16) -> DataFrame:
    """Sequences of at most ``window`` token ids, as the pieces of documents that make them up.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the content of a
    tokenizer file. A document's ids are those of its whole text, then
    ``end_id``; a null or empty text gives ``end_id`` alone, repeated rows are
    packed each on its own, and an empty table gives no pieces. Other columns
    are left out. Documents are cut where they exceed a window and where no
    choice of whole pieces fills a window up to ``max_padding`` ids.

    Each task packs its own rows, a bounded number of waiting ids at a time,
    so nothing is shuffled. Its last ids make up to log2(window) shorter
    sequences.

    Result, a row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids (unsigned
    32-bit, little-endian).
    """
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, T.LongType()) for n in
                          ("start", "length", "doc_tokens", "sequence_id", "offset")]
                          + [T.StructField("ids", T.BinaryType())])

    def pieces(packer: _Packer, kind: pa.DataType) -> pa.RecordBatch:
        placed, packer.placed = packer.placed, []
        column = lambda i: [p[i] for p in placed]
        return pa.RecordBatch.from_arrays([
            pa.array(column(0), kind), pa.array(column(1), pa.int64()), pa.array([len(p[2]) for p in placed], pa.int64()),
            pa.array(column(3), pa.int64()), pa.array(column(4), pa.int64()), pa.array(column(5), pa.int64()),
            pa.array([p[2].astype("<u4").tobytes() for p in placed], pa.binary())], schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(tokenizer)
        packer = _Packer(window, max_padding, TaskContext.get().partitionId() << 33)
        kind = None
        for chunk in chunks(batches):
            kind = chunk["doc_id"].type
            ids, bounds = table.encode(chunk["text"], end_id)
            for doc_id, a, b in zip(chunk["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                packer.add(doc_id, ids[a:b])
            packer.pack(keep=32 * window)
            yield pieces(packer, kind)
            packer.settle()
        if kind is not None:
            packer.finish()
            yield pieces(packer, kind)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
