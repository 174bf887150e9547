"""Removing passages that an earlier document holds already."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .groups import id_part, shuffle_partitions, smaller_owners
from .tokens import ranges
from .words import Words, chunks, find_words


def _spell(words: Words, passages: np.ndarray) -> np.ndarray:
    """Each word as three characters, with one more row of them after each text.

    Words of the passages are spelled in a small alphabet of their own for each
    of the three places, which keeps the automaton's nodes narrow and its
    matches on word bounds; all other words are spelled alike.
    """
    known = np.unique(words.hash[passages])
    base = int(np.ceil(len(known) ** (1 / 3))) + 1
    code = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    letters = np.c_[code // base**2 + 0x100, code // base % base + 0x10000, code % base + 0x20000]
    letters[known[code] != words.hash] = 1
    spelled = np.full((len(words.hash) + len(words.bounds) - 1, 3), 2, "<u4")
    spelled[np.arange(len(words.hash)) + words.text_of()] = letters
    return spelled


def _occurrences(words: Words, start: np.ndarray, size: np.ndarray, owner: np.ndarray,
                 shard: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every place where a passage occurs: first word, number of words, smallest owner of the passage.

    Passages are given by the place of one occurrence. Each automaton takes
    passages of about ``shard`` words in all.
    """
    order = np.argsort(-owner, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    part = np.cumsum(size) // shard
    for p in np.unique(part):
        own = part == p
        spelled = _spell(words, ranges(start[own], size[own]))
        slot = start[own] + np.searchsorted(words.bounds, start[own], "right") - 1
        automaton = ahocorasick.Automaton()
        for a, n, d in zip(slot.tolist(), size[own].tolist(), owner[own].tolist()):
            automaton.add_word(spelled[a:a + n].tobytes().decode("utf-32-le"), (n, d))
        automaton.make_automaton()
        found = np.array([(end, n, d) for end, (n, d) in automaton.iter(spelled.tobytes().decode("utf-32-le"))], np.int64)
        if len(found):
            first = found[:, 0] // 3 + 1 - found[:, 1]
            ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
            yield first - np.searchsorted(ends, first), found[:, 1], found[:, 2]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    place = np.flatnonzero(kept)
    bounds = np.searchsorted(place, words.bounds)
    size = words.end[place] - words.start[place] + 1
    raw = np.append(words.raw, np.uint8(0x20))[ranges(words.start[place], size)]
    ends = np.cumsum(size)
    raw[ends - 1] = 0x20
    full = bounds[1:] > bounds[:-1]
    raw = np.delete(raw, ends[bounds[1:][full] - 1] - 1)
    size[bounds[1:][full] - 1] -= 1
    offsets = np.r_[0, np.cumsum(size)][bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                      pa.py_buffer(raw)])


def remove_repeats(docs: DataFrame, size: int = 13, shard: int = 500_000) -> DataFrame:
    """Remove each word covered by ``size`` consecutive words that also stand in a document with a smaller id.

    ``docs`` has an integer ``doc_id`` and ``text``; words are what stands
    between white space. Passages are judged on the texts as given, so the
    first document that holds a passage keeps it. Result, a row per row of
    ``docs``: doc_id, n_words, n_removed and kept_text, the words left joined
    by one blank. Null and empty texts have no words; a null ``doc_id`` comes
    before no other, and its text stays as it is; rows with the same id aren't
    each other's copies. Other columns are left out.

    First, windows that recur are confirmed by hash over the whole table. Then
    each batch of documents compiles its recurring passages, the longest runs
    of such windows, into Aho-Corasick automata of about ``shard`` words, and
    streams its texts through them to find every occurrence.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunks(batches):
            words = find_words(chunk["text"])
            at, hashes = words.windows(size)
            yield hashes, np.asarray(chunk["doc_id"])[np.searchsorted(words.bounds, at, "right") - 1]

    parts = shuffle_partitions(docs)
    recurring = smaller_owners(docs.where("doc_id is not null"), extract)
    # One shuffle brings each document together with its recurring windows, which come first in a task.
    together = (docs.select(F.coalesce(id_part("doc_id", parts), F.pmod(F.crc32("text"), F.lit(parts)).cast("int"), F.lit(0)
                                       ).alias("part"), "*", F.lit(None).cast("binary").alias("ids"),
                            F.lit(None).cast("binary").alias("values"))
                .union(recurring.select("part", F.lit(None), F.lit(None), "ids", "values"))
                .repartitionById(parts, "part").sortWithinPartitions(F.isnull("ids")))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, known = [], None
        for chunk in chunks(batches, limit=1 << 20):
            phrases = chunk.filter(pc.is_valid(chunk["ids"]))
            packed += zip(phrases["ids"].to_pylist(), phrases["values"].to_pylist())
            chunk = chunk.filter(pc.is_null(chunk["ids"]))
            if not chunk.num_rows:
                continue
            if known is None:
                owner, known = (np.frombuffer(b"".join(x), k) for x, k in zip(zip(*packed) if packed else [(), ()],
                                                                              (np.int64, np.uint64)))
                order = np.argsort(owner, kind="stable")
                owner, known = owner[order], known[order]
            words = find_words(chunk["text"])
            at, hashes = words.windows(size)
            bounds = np.searchsorted(at, words.bounds)
            ids = np.asarray(chunk["doc_id"].fill_null(np.iinfo(np.int64).min))
            again = np.zeros(len(at), bool)
            own = np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right")
            for i in np.flatnonzero(own[1] > own[0]):
                low, high = bounds[i:i + 2]
                again[low:high] = np.isin(hashes[low:high], known[own[0][i]:own[1][i]])
            start = at[again]
            text = np.searchsorted(words.bounds, start, "right") - 1
            run = np.flatnonzero(np.r_[True, (np.diff(start) > 1) | (np.diff(text) > 0)][:len(start)])
            length = start[np.r_[run[1:], len(start)][:len(run)] - 1] - start[run] + size
            edges = np.zeros(len(words.hash) + 1, np.int64)
            # A passage repeats a smaller document wherever it stands in its owner or a later document.
            for first, n, of in _occurrences(words, start[run], length, ids[text[run]], shard):
                later = ids[np.searchsorted(words.bounds, first, "right") - 1] >= of
                np.add.at(edges, first[later], 1)
                np.add.at(edges, (first + n)[later], -1)
            removed = np.cumsum(edges)[:-1] > 0
            gone = np.r_[0, np.cumsum(removed)][words.bounds]
            yield pa.RecordBatch.from_arrays([
                chunk["doc_id"], pa.array(np.diff(words.bounds), pa.int64()), pa.array(np.diff(gone), pa.int64()),
                _joined(words, ~removed).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return together.mapInArrow(strip, schema)
