"""Finding documents that are near copies of each other by the passages they share.

Documents are compared as sets of word shingles. Candidates come from a
multi-index Hamming join: each set has a signature of b-bit minimum hashes,
the signature is split into chunks, and two signatures that differ in few
places must agree, but for a few errors, in some chunk. Looking up every chunk
with every choice of allowed errors left out finds all such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from berthlake.operators.components import connected, cut

from .groups import in_block_pairs, smaller_owners
from .tokens import ranges
from .words import chunks, find_words, mix, sequence_hash

#: Places of a signature. Sets with a similarity of 0.85 differ in 10 of them on average, and in over 23 once in 10^5 pairs.
PLACES, DISTANCE = 64, 23
#: Members of one bucket that one task compares; larger buckets are compared in pairs of blocks.
BUCKET = 4096
_ODD = np.random.default_rng(64).integers(1, 2**62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every ``size`` words in a row, sorted within each text, and the bounds of each text.

    A text of fewer words has its whole sequence as its only shingle.
    """
    words = find_words(texts, lower=True)
    at, hashes = words.windows(size)
    text = np.searchsorted(words.bounds, at, "right") - 1
    count = np.diff(words.bounds)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            text = np.r_[text, short]
            hashes = np.r_[hashes, mix(sequence_hash(words.hash, words.bounds[short], n) + np.uint64(n))]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of each of the minimum hashes of every set; sets must not be empty."""
    out = np.empty((len(bounds) - 1, PLACES), np.uint16)
    for k in range(PLACES):
        least = np.minimum.reduceat((hashes * _ODD[k]) ^ (hashes >> np.uint64(29)), bounds[:-1])
        out[:, k] = mix(least) & np.uint64(0xFFFF)
    return out


def chunk_keys(sig: np.ndarray, distance: int) -> np.ndarray:
    """A column of keys for each chunk and choice of places in it to leave out.

    With c chunks, one of them has at most distance // c errors. So two rows
    within ``distance`` are equal in some column.
    """
    parts = np.array_split(np.arange(sig.shape[1]), distance // 2 + 1)
    errors = distance // len(parts)
    columns = []
    for part in parts:
        for left_out in combinations(part, min(errors, len(part) - 1)):
            key = np.full(len(sig), len(columns) + 1, np.uint64)
            for place in np.setdiff1d(part, left_out):
                key = mix(key * np.uint64(31) + sig[:, place])
            columns.append(key)
    return np.stack(columns, axis=1)


def _bucket_links(sig: np.ndarray, n: np.ndarray, block: np.ndarray, two: bool, similarity: int, distance: int
                  ) -> list[tuple[int, int]]:
    """Pairs within ``distance``, and of sizes that allow the similarity, enough to connect all such members of a bucket."""
    label, found = np.arange(len(n)), []
    for a in range(len(n) - 1):
        b = a + 1 + np.flatnonzero(label[a + 1:] != label[a])
        if two:
            b = b[block[b] != block[a]]
        b = b[(100 * n[b] >= similarity * n[a]) & (100 * n[a] >= similarity * n[b])]
        for c in b[(sig[b] != sig[a]).sum(1) <= distance]:
            if label[c] != label[a]:
                found.append((a, c))
                label[label == label[c]] = label[a]
    return found


def _in_buckets(similarity: int, distance: int):
    """Executor function: link the members of each bucket, in rows sorted by bucket, whose signatures are near."""
    keys = ["key", "block_a", "block_b"]

    def linked(rows: pa.Table) -> pa.RecordBatch:
        bucket = np.stack([np.asarray(rows[c]) for c in keys])
        sig = np.frombuffer(b"".join(rows["sig"].to_pylist()), np.uint16).reshape(-1, PLACES)
        ids, n, block = (np.asarray(rows[c]) for c in ("id", "n_shingles", "block"))
        start = np.flatnonzero(np.r_[True, (bucket[:, 1:] != bucket[:, :-1]).any(0)])
        first = np.repeat(start, np.diff(np.r_[start, len(ids)]))
        near = ((sig != sig[first]).sum(1) <= distance) & (100 * n >= similarity * n[first]) & (100 * n[first] >= similarity * n)
        two = bucket[1, start] != bucket[2, start]
        pairs = [np.c_[first[near], np.flatnonzero(near)]]
        # Where all are near the first one, nothing is left to compare.
        for i in np.flatnonzero(~np.logical_and.reduceat(near, start)):
            low, high = start[i], start[i + 1] if i + 1 < len(start) else len(ids)
            if high - low > 2:
                more = _bucket_links(sig[low:high], n[low:high], block[low:high], two[i], similarity, distance)
                pairs.append(np.array(more, np.int64).reshape(-1, 2) + low)
        pairs = np.unique(np.sort(ids[np.concatenate(pairs)], axis=1), axis=0)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last bucket of a batch may go on in the next one.
            last = np.logical_and.reduce([np.asarray(batch[c]) == batch[c][-1].as_py() for c in keys])
            cut_at = int(len(last) - np.argmin(last[::-1])) if not last.all() else 0
            if open_ and any(open_[-1][c][-1] != batch[c][0] for c in keys):
                yield linked(pa.Table.from_batches(open_))
                open_ = []
            if cut_at:
                yield linked(pa.Table.from_batches([*open_, batch.slice(0, cut_at)]))
                open_ = []
            open_.append(batch.slice(cut_at))
        if open_:
            yield linked(pa.Table.from_batches(open_))

    return run


def _links(similarity: int, distance: int):
    """Compares the sets of one group, or of two blocks of it, and returns links enough to connect all that belong together."""

    def compare(table: pa.Table) -> pa.Table:
        n = np.asarray(table["n_shingles"])
        order = np.argsort(n, kind="stable")
        n, ids, block = n[order], np.asarray(table["id"])[order], np.asarray(table["block"])[order]
        sig = np.frombuffer(b"".join(table["sig"].to_pylist()), np.uint16).reshape(-1, PLACES)[order]
        sets = table["shingles"].to_pylist()
        codes = np.unique(np.frombuffer(b"".join(sets[i] for i in order), np.uint64), return_inverse=True)[1]
        bounds = np.r_[0, np.cumsum(n)]
        marked, label, found = np.zeros(codes.max() + 1, bool), np.arange(len(n)), []
        two = table["block_a"][0].as_py() != table["block_b"][0].as_py()
        for a in range(len(n) - 1):
            # A larger set than this can't be similar enough even if it holds all of this one.
            to = np.searchsorted(n, n[a] * 100 // similarity, "right")
            other = label[a + 1:to] != label[a]
            if two:
                other &= block[a + 1:to] != block[a]
            b = a + 1 + np.flatnonzero(other)
            b = b[(sig[b] != sig[a]).sum(1) <= distance]
            if len(b):
                marked[codes[bounds[a]:bounds[a + 1]]] = True
                shared = np.add.reduceat(marked[codes[ranges(bounds[b], n[b])]], np.cumsum(n[b]) - n[b], dtype=np.int64)
                marked[codes[bounds[a]:bounds[a + 1]]] = False
                for c in b[100 * shared >= similarity * (n[a] + n[b] - shared)]:
                    if label[c] != label[a]:
                        found.append((ids[a], ids[c]))
                        label[label == label[c]] = label[a]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return compare


def near_copies(docs: DataFrame, size: int = 5, similarity: int = 85, distance: int = DISTANCE,
                block: int = 1_000_000) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``similarity`` percent alike or more.

    ``docs`` has an integer ``doc_id`` and ``text``; words are what stands
    between white space, A-Z in lower case. Two documents are linked if 100
    times the shingles they share is at least ``similarity`` times those in
    either; groups are what links connect.

    Result, a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether the document is that one).
    Null and empty texts have no shingles and stay alone, as do rows with a null
    ``doc_id``, which are kept. Rows that repeat an id are each judged by their
    own text, so exact repeats share their fate. Other columns are left out.

    Documents with equal sets count as one from the start. The others meet in the
    buckets of their signatures' keys. Only those whose signatures are within
    ``distance`` of each other form groups, and only groups are compared by their
    whole sets. A large bucket, and a group of over ``block`` shingles, is compared
    in pairs of blocks by several tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, bounds = shingle_sets(chunk["text"], size)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            sums = np.zeros((2, len(n)), np.uint64)
            sig: list[bytes | None] = [None] * len(n)
            if len(some):
                edges = np.r_[bounds[some], bounds[-1]]
                sums[0, some] = np.add.reduceat(mix(hashes), edges[:-1])
                sums[1, some] = np.add.reduceat(mix(hashes ^ _ODD[0]), edges[:-1])
                for i, s in zip(some, signatures(hashes, edges)):
                    sig[i] = s.tobytes()
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(n, pa.int64()), pa.array(sums[0].view(np.int64)),
                                              pa.array(sums[1].view(np.int64)), pa.array(sig, pa.binary())],
                                             ["doc_id", "n_shingles", "sum_a", "sum_b", "sig"])

    same = ["n_shingles", "sum_a", "sum_b"]
    every = cut(docs.mapInArrow(sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, sig binary"))
    sets = cut(every.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min("doc_id").alias("first_id"), F.first("sig").alias("sig"))
               .withColumn("id", F.monotonically_increasing_id()))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                found = chunk_keys(np.frombuffer(b"".join(batch["sig"].to_pylist()), np.uint16).reshape(-1, PLACES), distance)
                yield found.reshape(-1), np.repeat(np.asarray(batch["id"]), found.shape[1])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*(batch[c].to_pylist() for c in ("values", "ids", "owners"))):
                key, own, other = (np.frombuffer(x, np.int64) for x in packed)
                both = np.unique(np.c_[np.r_[key, key], np.r_[own, other]], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["key", "id"])

    buckets = cut(smaller_owners(sets.select("id", "sig"), keys).mapInArrow(members, "key long, id long").distinct())
    large = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > BUCKET)
    signed = (buckets.join(sets.select("id", "n_shingles", "sig"), "id").join(large, "key", "left"))
    bucket = ["key", "block_a", "block_b"]
    met = connected(in_block_pairs(signed, "id", F.coalesce("members", F.lit(1)), BUCKET).drop("members")
                    .repartition(*bucket).sortWithinPartitions(*bucket)
                    .mapInArrow(_in_buckets(similarity, distance), "a long, b long"))
    met = met.join(sets, "id")
    met = met.join(met.groupBy("component").agg(F.sum("n_shingles").alias("total")), "component")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, bounds = shingle_sets(chunk["text"], size)
            own = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            # Where an id has several texts, this is the one that the signature was made from.
            fits = [n == b - a and np.add.reduce(mix(hashes[a:b])).view(np.int64) == known for n, known, a, b in zip(
                chunk["n_shingles"].to_pylist(), chunk["sum_a"].to_pylist(), bounds[:-1], bounds[1:])]
            columns = ["id", "component", "total", "n_shingles", "sig"]
            yield pa.RecordBatch.from_arrays([*(chunk[c] for c in columns), own], [*columns, "shingles"]).filter(pa.array(fits, pa.bool_()))

    compared = (docs.join(met.withColumnRenamed("first_id", "doc_id"), "doc_id")
                .select("text", "id", "component", "total", "n_shingles", "sum_a", "sig")
                .mapInArrow(with_sets, "id long, component long, total long, n_shingles long, sig binary, shingles binary"))
    links = (in_block_pairs(compared, "id", F.col("total"), block)
             .groupBy("component", "block_a", "block_b").applyInArrow(_links(similarity, distance), "a long, b long"))
    groups = sets.select("id", "first_id").join(connected(links), "id")
    least = groups.groupBy("component").agg(F.min("first_id").alias("least"))
    sets = sets.join(groups.join(least, "component").select("id", "least"), "id", "left").select(
        *same, F.coalesce("least", "first_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (every.drop("sig").join(sets, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
