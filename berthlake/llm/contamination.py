"""Finding benchmark passages in training documents with a stored positional inverted index.

``write_index`` stores the postings of all documents, partitioned by term: a
row says at which positions of a segment, some documents in a row, a term
stands. ``find_benchmark`` reads the postings of the benchmark's terms only,
brings those of one segment together, and looks every benchmark window up by
its terms from the rarest on: the first list, shifted by the term's place in
the window, gives candidate positions, and each further list keeps those where
its term stands at the right distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from berthlake.session import new_work_dir

from .tokens import ranges
from .words import NOT_ALNUM, Words, chunks, count_words, find_words

#: Positions of benchmark words that are looked at together.
PLACES = 1 << 20
#: The term under which a segment's row of texts is stored.
TEXTS = 0
#: Columns of the stored index: positions as differences (32-bit), and for TEXTS each text's word count and key.
INDEX = "segment long, term long, positions binary, texts binary"


@dataclass
class Windows:
    """Distinct windows of some benchmark items, as rows of term numbers padded with -1."""

    terms: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    window_of: np.ndarray
    item_of: np.ndarray
    items: list[str]


def make_windows(item_ids: list, texts: list, size: int) -> Windows:
    """All runs of ``size`` words of each item; an item of fewer words, but not none, is one window."""
    items = ["" if i is None else str(i) for i in item_ids]
    words = find_words(pa.array(texts, pa.string()), NOT_ALNUM, lower=True)
    terms, codes, uses = np.unique(words.hash, return_inverse=True, return_counts=True)
    rows, owner = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if a < b:
            own = codes[a:b] if b - a >= size else np.r_[codes[a:b], np.full(size - (b - a), -1)]
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
            owner.append(np.full(len(rows[-1]), i))
    rows, back = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    rarity = np.where(rows < 0, np.iinfo(np.int64).max, uses[rows] if len(terms) else 0)
    pairs = np.unique(np.c_[back.reshape(-1), np.concatenate(owner)], axis=0)
    return Windows(terms, rows, (rows >= 0).sum(1), rarity.argmin(1) if len(rows) else np.zeros(0, np.int64),
                   pairs[:, 0], pairs[:, 1], items)


def postings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, how often each stands in the texts, and its positions, term after term."""
    position = np.argsort(words.hash, kind="stable")
    terms, counts = np.unique(words.hash, return_counts=True)
    return terms, counts, position


class PositionalIndex:
    """Postings of the terms ``wanted`` in some texts with the word bounds ``bounds``, as one sorted array."""

    def __init__(self, bounds: np.ndarray, wanted: np.ndarray, terms: np.ndarray, counts: np.ndarray, position: np.ndarray):
        self.bounds, self.span = bounds, int(bounds[-1]) + 1
        at = np.minimum(np.searchsorted(wanted, terms), max(0, len(wanted) - 1))
        known = wanted[at] == terms if len(wanted) else np.zeros(len(terms), bool)
        position = position[np.repeat(known, counts)]
        term = np.repeat(at[known], counts[known])
        order = np.argsort(term, kind="stable")
        self.position = position[order]
        self.postings = term[order] * self.span + self.position
        self.lists = np.searchsorted(term[order], np.arange(len(wanted) + 1))

    def count(self, term: np.ndarray) -> np.ndarray:
        return self.lists[term + 1] - self.lists[term]

    def stands(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the term stands anywhere from position ``low`` to ``high``."""
        low, high = np.clip(low, 0, self.span - 1), np.clip(high, -1, self.span - 2)
        base = term * self.span
        return np.searchsorted(self.postings, base + low) < np.searchsorted(self.postings, base + high, "right")

    def occurring(self, w: Windows) -> np.ndarray:
        """The windows whose words all stand somewhere in the documents."""
        return np.flatnonzero(((w.rows < 0) | (self.count(np.maximum(w.rows, 0)) > 0)).all(1))

    def _listed(self, window: np.ndarray, term: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each window with every posting of its term, about ``PLACES`` postings (or one list) at a time."""
        n = self.count(term)
        part = np.cumsum(n) // PLACES
        for own in np.split(np.arange(len(term)), np.flatnonzero(np.diff(part)) + 1):
            which = np.repeat(own, n[own])
            first = np.repeat(self.lists[term[own]] - (np.cumsum(n[own]) - n[own]), n[own])
            yield window[which], self.position[first + np.arange(len(which))]

    def phrases(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Exact occurrences: window number and position of its first word."""
        counts = np.where(w.rows < 0, np.iinfo(np.int64).max, self.count(np.maximum(w.rows, 0)))
        order = np.argsort(counts, axis=1, kind="stable")
        alive, found = self.occurring(w), [np.zeros((2, 0), np.int64)]
        for window, position in self._listed(alive, w.rows[alive, order[alive, 0]]):
            start = position - order[window, 0]
            for rank in range(1, w.rows.shape[1]):
                place = order[window, rank]
                term = w.rows[window, place]
                fits = (term < 0) | self.stands(np.maximum(term, 0), start + place, start + place)
                window, start = window[fits], start[fits]
            ends = self.bounds[np.searchsorted(self.bounds, start, "right")] if len(start) else start
            inside = (start >= 0) & (start + w.sizes[window] <= ends)
            found.append(np.stack([window[inside], start[inside]]))
        return tuple(np.concatenate(found, axis=1))

    def near(self, w: Windows, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose words all stand within ``slop`` words of their rarest one, in any order.

        Each comes with the first such position in every text that has one.
        """
        alive, found = self.occurring(w), [np.zeros((2, 0), np.int64)]
        for window, position in self._listed(alive, w.rows[alive, w.anchor[alive]]):
            text = np.searchsorted(self.bounds, position, "right")
            low = np.maximum(position - slop, self.bounds[text - 1])
            high = np.minimum(position + slop, self.bounds[np.minimum(text, len(self.bounds) - 1)] - 1)
            for place in range(w.rows.shape[1]):
                term = w.rows[window, place]
                fits = (term < 0) | self.stands(np.maximum(term, 0), low, high)
                window, position, text, low, high = (x[fits] for x in (window, position, text, low, high))
            # A window's postings follow each other by position, so those in one text do too.
            new = np.r_[True, (np.diff(window) != 0) | (np.diff(text) != 0)][:len(window)]
            found.append(np.stack([window[new], position[new]]))
        return tuple(np.concatenate(found, axis=1))


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each row, with those that overlap or touch made one."""
    if not len(row):
        return row, start, end
    step = int(end.max()) + 2
    low, high = row * step + start, row * step + end
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    first = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
    last = np.r_[first[1:], len(low)] - 1
    return low[first] // step, low[first] % step, reach[last] % step


def _pairs(row: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` rows its ranges as a flat list of starts and ends; ``row`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(row, np.arange(n + 1)), pa.int32()),
                                    pa.array(np.c_[start, end].reshape(-1), pa.int64()))


def _names(text: np.ndarray, values: np.ndarray, n: int, names: list[str]) -> pa.Array:
    """For each of ``n`` texts the names of its values."""
    own = np.unique(np.c_[text, values], axis=0)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(own[:, 0], np.arange(n + 1)), pa.int32()),
                                    pa.array(names, pa.string()).take(pa.array(own[:, 1], pa.int64())))


def _blocks(benchmark: DataFrame, words: int) -> Iterator[tuple[list, list]]:
    """Benchmark items in blocks of about ``words`` words, read one at a time."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "") // 2 + 1
        if size >= words:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def text_key(text: str) -> Column:
    """What the index knows a text by: equal texts have equal matches, whatever documents they belong to."""
    return F.unhex(F.md5(text))


@F.arrow_udf(T.LongType())
def word_counts(texts: pa.Array) -> pa.Array:
    """Words of each text; null has none."""
    return pa.array(count_words(texts, NOT_ALNUM))


def write_index(docs: DataFrame, path: str, segment_bytes: int = 4 << 20) -> None:
    """Store the positions of all words of ``docs`` (column ``text``) as a new Parquet folder, for any number of benchmarks.

    Rows are those of ``INDEX``, partitioned and sorted by term; a term that
    fills more than its share is split over several files. A segment is
    ``segment_bytes`` of text, or one longer text. ``docs`` has to give the same
    rows in the same order when a lost task reads it again, as a stored table does.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for chunk in chunks(batches, limit=segment_bytes):
            words = find_words(chunk["text"], NOT_ALNUM, lower=True)
            terms, counts, position = postings(words)
            first = np.r_[0, np.cumsum(counts)]
            steps = np.diff(position, prepend=0)
            steps[first[:-1]] = position[first[:-1]]
            steps = np.r_[np.diff(words.bounds), steps].astype("<i4")
            bounds = 4 * np.r_[0, chunk.num_rows + first]
            keys = b"".join(chunk["key"].to_pylist())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(terms) + 1, segment)), pa.array(np.r_[np.int64(TEXTS), terms.view(np.int64)]),
                pa.Array.from_buffers(pa.binary(), len(terms) + 1,
                                      [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(steps)]),
                pa.array([keys] + [None] * len(terms), pa.binary())], ["segment", "term", "positions", "texts"])
            segment += 1

    (docs.where("text is not null").select("text", text_key("text").alias("key")).mapInArrow(index, INDEX)
     .hint("rebalance", "term").sortWithinPartitions("term").write.parquet(path))


def _search(index: DataFrame, w: Windows, slop: int) -> DataFrame:
    """Key, matched ranges, matching and near items of each stored text that has any."""
    schema = "key binary, hits array<long>, items array<string>, near array<string>"

    def search(segment: pa.Table) -> pa.Table:
        term = np.asarray(segment["term"]).view(np.uint64)
        lists = segment["positions"].to_pylist()
        texts = int(np.flatnonzero(term == TEXTS)[0])
        keys = segment["texts"][texts].as_py()
        bounds = np.r_[0, np.cumsum(np.frombuffer(lists[texts], "<i4"), dtype=np.int64)]
        lists[texts] = b""
        counts = np.array([len(x) // 4 for x in lists])
        steps = np.frombuffer(b"".join(lists), "<i4").astype(np.int64)
        ends = np.r_[0, np.cumsum(steps)]
        position = ends[1:] - np.repeat(ends[np.cumsum(counts) - counts], counts)
        found = PositionalIndex(bounds, w.terms, term, counts, position)
        window, start = found.phrases(w)
        close, place = found.near(w, slop)
        text_of = lambda p: np.searchsorted(bounds, p, "right") - 1
        # Only texts with a match go on, numbered from 0.
        some, row = np.unique(np.r_[text_of(start), text_of(place)], return_inverse=True)
        hit, by = row[:len(start)], bounds[some[row[:len(start)]]]
        names = []
        for number, text in ((window, hit), (close, row[len(start):])):
            low = np.searchsorted(w.window_of, number)
            many = np.searchsorted(w.window_of, number, "right") - low
            names.append(_names(np.repeat(text, many), w.item_of[ranges(low, many)], len(some), w.items))
        return pa.table([pa.array([keys[16 * i:16 * i + 16] for i in some.tolist()], pa.binary()),
                         _pairs(*_merged(hit, start - by, start - by + w.sizes[window]), len(some)), *names],
                        ["key", "hits", "items", "near"])

    terms = index.sparkSession.createDataFrame(pa.table({"term": np.r_[np.int64(TEXTS), w.terms.view(np.int64)]}))
    return index.join(terms, "term", "left_semi").groupBy("segment").applyInArrow(search, schema)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one of the ranges that different blocks of the benchmark matched."""
    for batch in batches:
        flat = np.asarray(batch["hits"].flatten(), np.int64).reshape(-1, 2)
        row = np.repeat(np.arange(batch.num_rows), np.asarray(batch["hits"].value_lengths()) // 2)
        row, start, end = _merged(row, flat[:, 0], flat[:, 1])
        words = np.bincount(row, end - start, batch.num_rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch["key"], _pairs(row, start, end, batch.num_rows), pa.array(words),
                                          batch["items"], batch["near"]], ["key", "hits", "words", "items", "near"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), size: int = 13,
                   slop: int = 20, block_words: int = 1_000_000, index: str | None = None) -> DataFrame:
    """Where the items of a benchmark occur in each document.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. Texts are
    compared as lower-case alphanumeric words (other alphabets included). An
    item matches where ``size`` consecutive words of it occur in a row, or all
    of its words if it has fewer.

    A row per document, in no order: the columns ``keep`` of ``docs``, then
    bench_words (words of the document), bench_hits (start and end word of each
    matched range, flat), bench_hit_words (words in any match), bench_items
    (ids of matching items as sorted distinct strings) and bench_near (items
    with a window whose words all stand within ``slop`` words of its rarest
    one, in any order). Null and empty texts have no words and match nothing; a
    null item id reads as an empty string. Repeated rows are each answered.

    ``index`` is a folder that ``write_index`` made of these texts, or of more;
    without one, an index is stored in the shared work folder. The benchmark
    goes to the executors in blocks of bounded size, and each block reads the
    postings of its own terms.
    """
    spark = docs.sparkSession
    if index is None:
        index = new_work_dir(spark, "postings")
        write_index(docs, index)
    stored = spark.read.schema(INDEX).parquet(index)
    found = [_search(stored, make_windows(*block, size), slop) for block in _blocks(benchmark, block_words)]
    own = docs.select(*keep, text_key("text").alias("bench_key"),
                      word_counts("text").alias("bench_words"))
    none = {"bench_hits": "array<long>", "bench_hit_words": "long", "bench_items": "array<string>", "bench_near": "array<string>"}
    if not found:
        return own.select(*keep, "bench_words", *(
            (F.lit(0) if kind == "long" else F.array()).cast(kind).alias(c) for c, kind in none.items()))
    # Copies of a text match alike, so a set holds one entry for each block.
    every = lambda c: F.flatten(F.collect_set(c))
    matched = (reduce(DataFrame.union, found).groupBy("key")
               .agg(every("hits").alias("hits"), F.array_sort(F.array_distinct(every("items"))).alias("items"),
                    F.array_sort(F.array_distinct(every("near"))).alias("near"))
               .mapInArrow(_together, "key binary, hits array<long>, words long, items array<string>, near array<string>")
               .toDF("bench_key", *none))
    return own.join(matched, "bench_key", "left").select(*keep, "bench_words", *(
        F.coalesce(c, (F.lit(0) if kind == "long" else F.array()).cast(kind)).alias(c) for c, kind in none.items()))
