"""Helpers for finding and joining groups of equal or linked rows without gathering them anywhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

#: A prime by which ids are spread over parts, whatever step they are numbered in.
_SPREAD = 1_000_003


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_part(column: str, parts: int) -> Column:
    """The part, of ``parts``, that ``smaller_owners`` puts an id in."""
    return F.pmod(F.pmod(F.col(column), F.lit(_SPREAD)), F.lit(parts)).cast("int")


def _runs(ids: np.ndarray) -> np.ndarray:
    """First index of every run of equal values."""
    return np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)


def _smallest(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by value, and for each row the smallest id that has its value."""
    order = np.argsort(values, kind="stable")
    values, ids = values[order], ids[order]
    first = _runs(values)
    return values, ids, np.repeat(np.minimum.reduceat(ids, first), np.diff(np.r_[first, len(ids)])) if len(ids) else ids


def smaller_owners(df: DataFrame, extract: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]
                   ) -> DataFrame:
    """For each id, its values that some smaller id has too.

    ``extract`` turns the batches of ``df`` into pairs of arrays, 64-bit values
    and ids. Result: rows of packed arrays ``ids``, ``values`` and ``owners`` (a
    smaller id with that value; following owners leads to the smallest one), and
    ``part``, the same for all rows of an id: ``id_part`` of it.

    Values are dealt to tasks by their high bits, as packed arrays. A value
    repeated within a chunk is settled there and goes on once, so that a value
    which very many ids share doesn't fill one task.
    """
    parts = shuffle_partitions(df)

    def packed(part: int, values: np.ndarray, ids: np.ndarray, owners: np.ndarray | None) -> tuple:
        order = np.argsort(ids, kind="stable")
        values, ids = values[order], ids[order]
        runs = _runs(ids)
        return (part, values.tobytes(), ids[runs].tobytes(), np.diff(np.r_[runs, len(ids)]).astype(np.int32).tobytes(),
                None if owners is None else owners[order].tobytes())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for values, ids in extract(batches):
            values, ids, owner = _smallest(values, ids.astype(np.int64))
            again = ids > owner
            first = ~again & np.r_[True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1])][:len(ids)]
            part = ((values[first] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            at = np.searchsorted(part, np.arange(parts + 1))
            rows = [packed(p, values[first][a:b], ids[first][a:b], None)
                    for p, (a, b) in enumerate(zip(at[:-1], at[1:])) if a < b]
            if again.any():
                rows.append(packed(turn % parts, values[again], ids[again], owner[again]))
                turn += 1
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))], ["part", "v", "i", "n", "o"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = [], []
        for batch in batches:
            for _, v, i, n, o in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.int32))
                v = np.frombuffer(v, np.uint64)
                if o is None:
                    open_.append((v, ids))
                else:
                    done.append((v, ids, np.frombuffer(o, np.int64)))
        if open_:
            values, ids, owner = _smallest(*(np.concatenate(x) for x in zip(*open_)))
            done.append((values[ids > owner], ids[ids > owner], owner[ids > owner]))
            open_.clear()
        if done:
            values, ids, owner = (np.concatenate(x) for x in zip(*done))
            part = ids % _SPREAD % parts
            order = np.argsort(part, kind="stable")
            at = np.searchsorted(part[order], np.arange(parts + 1))
            own = [(p, order[a:b]) for p, (a, b) in enumerate(zip(at[:-1], at[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in own], pa.int32()), *(
                pa.array([x[o].tobytes() for _, o in own], pa.binary()) for x in (ids, values, owner))],
                ["part", "ids", "values", "owners"])

    dealt = df.mapInArrow(deal, "part int, v binary, i binary, n binary, o binary")
    return dealt.repartitionById(parts, "part").mapInArrow(settle, "part int, ids binary, values binary, owners binary")


def in_block_pairs(df: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """Split large groups so that all their pairs still meet, in tasks of bounded size.

    ``size`` is the size of a row's whole group. A group over ``limit`` is dealt
    into blocks by ``key``, and each row goes to every pair of blocks that has
    its own. Adds ``block`` (the row's own), ``block_a`` and ``block_b``; pairs
    within a block belong to where both are equal.
    """
    blocks = F.greatest(F.lit(1), F.ceil(size / limit)).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    return (df.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other"))
            .drop("other"))
