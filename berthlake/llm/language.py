"""Telling a text's language from which of its n-grams each language knows.

All languages share one Bloom filter whose slots hold a bit per language. One
lookup of an n-gram therefore returns every language that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from .words import LOWER, NOT_ALNUM, chunks, mix, text_bytes

_BYTES = np.arange(256)
#: Lower-case letters and bytes of other alphabets as they are, everything else as a blank.
_LETTERS = np.where(NOT_ALNUM | ((_BYTES >= 0x30) & (_BYTES <= 0x39)), 0x20, LOWER).astype(np.uint8)


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every four bytes in a row of each text as one number, and the bounds of each text.

    Texts start and end with a blank; runs of nothing but blanks are left out.
    """
    raw, bounds = text_bytes(texts)
    n = len(bounds) - 1
    padded = np.full(len(raw) + 2 * n, 0x20, np.uint8)
    padded[np.arange(len(raw)) + np.repeat(2 * np.arange(n) + 1, np.diff(bounds))] = _LETTERS[raw]
    bounds = bounds + 2 * np.arange(n + 1)
    if len(padded) < 4:
        return np.zeros(0, np.uint32), np.zeros(n + 1, np.int64)
    p = padded.astype(np.uint32)
    grams = p[:-3] << 24 | p[1:-2] << 16 | p[2:-1] << 8 | p[3:]
    inside = grams != 0x20202020
    for gap in (1, 2, 3):
        across = bounds[1:-1] - gap
        inside[across[(across >= 0) & (across < len(inside))]] = False
    return grams[inside], np.r_[0, np.cumsum(inside)][np.minimum(bounds, len(inside))]


@dataclass
class LanguageFilter:
    """A Bloom filter with a bit for each language in every slot."""

    languages: list[str]
    slots: np.ndarray
    hashes: int

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray, hashes: int = 2) -> LanguageFilter:
        """Sized for a false answer in about 1 of 100 lookups of the language with the most n-grams."""
        most = int(np.bincount(language, minlength=1).max()) if len(language) else 1
        size = 1 << int(np.ceil(np.log2(10 * hashes * most + 64)))
        out = cls(languages, np.zeros((max(1, -(-len(languages) // 8)), size), np.uint8), hashes)
        for slot in out._places(grams):
            np.bitwise_or.at(out.slots, (language // 8, slot), (1 << language % 8).astype(np.uint8))
        return out

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        h = mix(grams.astype(np.uint64) + np.uint64(1))
        for _ in range(self.hashes):
            yield (h & np.uint64(self.slots.shape[1] - 1)).astype(np.int64)
            h = h >> np.uint64(32)

    def shares(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language has, less the false answers to expect."""
        masks = None
        for slot in self._places(grams):
            masks = self.slots[:, slot] if masks is None else masks & self.slots[:, slot]
        n = np.maximum(np.diff(bounds), 1)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            bit = np.uint8(1 << i % 8)
            false = ((self.slots[i // 8] & bit) > 0).mean() ** self.hashes
            known = np.diff(np.r_[0, np.cumsum((masks[i // 8] & bit) > 0)][bounds])
            out[:, i] = np.clip((known / n - false) / (1 - false), 0, 1)
        return out


def learn_languages(texts: DataFrame, rare: float = 1e-5, minor: float = 0.1) -> LanguageFilter:
    """Learn from all rows of ``texts`` (text and lang) which n-grams each language has.

    A language has an n-gram that makes up a share of ``rare`` or more of its
    text, and at least ``minor`` of the share it has in any other language; so
    stray foreign passages don't count. There are at most 1 / ``rare`` such
    n-grams a language, which bounds what reaches the driver. Rows with a null
    text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=4 << 20):
            for lang in pc.unique(chunk["lang"]):
                grams, _ = letter_grams(chunk.filter(pc.equal(chunk["lang"], lang))["text"])
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()),
                                                  pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = (texts.where("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Summed before the shuffle: a window would bring all n-grams of a language into one task.
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    shares = counts.join(sizes, "lang").select("lang", "gram", (F.col("n") / F.col("size")).alias("share"))
    known = (shares.where(F.col("share") >= rare)
             .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
             .where(F.col("share") >= minor * F.col("most")).select("lang", "gram").toArrow())
    names = sorted(set(known["lang"].to_pylist()))
    language = np.searchsorted(np.array(names, object), np.array(known["lang"].to_pylist(), object)) if names else np.zeros(0, int)
    return LanguageFilter.build(names, np.asarray(known["gram"]).astype(np.uint32), language.astype(np.int64))


def identify_language(docs: DataFrame, known: LanguageFilter, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language that has most of each whole text's n-grams.

    ``docs`` has ``text``. Result, a row per row of ``docs``: the columns
    ``keep``, then lang_pred and lang_score, the best language's part of what
    all languages have of the text. Texts that are null or hold no letter are
    ``und`` with score 0; of equal languages the first by name wins.
    """
    schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL("lang_pred string, lang_score double")])
    names = np.array([*known.languages, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lettered = np.asarray(pc.fill_null(pc.match_substring_regex(chunk["text"], r"\p{L}"), False))
            best, score = np.full(len(lettered), -1), np.zeros(len(lettered))
            if known.languages:
                shares = known.shares(*letter_grams(chunk["text"]))
                best = np.where(lettered, shares.argmax(1), -1)
                score = np.where(lettered, shares.max(1) / np.maximum(shares.sum(1), 1e-12), 0)
            yield pa.RecordBatch.from_arrays([*(chunk[c] for c in keep), pa.array(names[best], pa.string()),
                                              pa.array(score)], schema.names)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, schema)
