"""Grading how toxic documents are with cumulative-link ordinal regression.

One weight per text feature is shared by all grades; ordered thresholds turn a
document's score into the chance of reaching each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .words import NOT_ALNUM, _hashes as byte_hashes, chunks, find_words, mix

#: Lengths in bytes of the word beginnings that count as features beside whole words.
_STEMS = (4, 5, 6)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and word beginnings of each text as 32-bit codes, and the bounds of each text."""
    words = find_words(texts, NOT_ALNUM, lower=True)
    text = words.text_of()
    codes = [words.hash, *(mix(byte_hashes(words.raw, words.start, np.minimum(words.end, words.start + n))
                               + np.uint64(n)) for n in _STEMS)]
    both = np.unique((np.tile(text, len(codes)).astype(np.uint64) << np.uint64(32))
                     | (np.concatenate(codes) >> np.uint64(32)))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Feature codes (sorted) with their weights, and a threshold for each grade above 0."""

    codes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance of each text to reach each grade above 0."""
        value = np.zeros(len(found))
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, found), len(self.codes) - 1)
            value = np.where(self.codes[at] == found, self.weights[at], 0)
        score = np.diff(np.r_[0, np.cumsum(value)][bounds])
        return _sigmoid(score[:, None] - self.thresholds)


def _telling(found: np.ndarray, row: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Features that stand in toxic texts far more often than in others, or the other way round."""
    codes, at = np.unique(found, return_inverse=True)
    bad = np.bincount(at, toxic[row], len(codes))
    good = np.bincount(at, ~toxic[row], len(codes))
    n, m = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = (bad + good) / (n + m)
    z = (bad / n - good / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    pick = np.flatnonzero((bad + good >= 4) & (np.abs(z) > 5))
    return np.sort(codes[pick[np.argsort(-np.abs(z[pick]), kind="stable")[:most]]])


def one_of_each_text(found: np.ndarray, bounds: np.ndarray, rare: float = 0.02) -> np.ndarray:
    """Indices of texts that aren't near copies of an earlier one.

    Otherwise the words of one toxic text with many copies would all look
    toxic. Texts count as copies if the same of their rare features comes first
    in either of two random orders; texts of common features only all stay.
    """
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    _, at, uses = np.unique(found, return_inverse=True, return_counts=True)
    common = uses[at] > max(2, rare * n)
    keep = np.diff(bounds) > 0
    for salt in (1, 2):
        order = mix(found.astype(np.uint64) + np.uint64(salt << 40)) >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)
        first = np.zeros(n, np.uint64)
        full = np.diff(bounds) > 0
        first[full] = np.minimum.reduceat(order, bounds[:-1][full]) if full.any() else 0
        new = first >> np.uint64(63) > 0
        new[np.unique(first, return_index=True)[1]] = True
        keep &= new
    return np.flatnonzero(keep)


def spread_grades(found: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, grades: int) -> np.ndarray:
    """Grades 1 to ``grades`` for toxic texts by their number of telling features, 0 for the others.

    For labels that only say whether a text is toxic: texts with more of what
    sets toxic ones apart count as more severe, in groups of about equal size.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    telling = np.isin(found, _telling(found, row, toxic, 4096))
    amount = np.bincount(row, telling, len(toxic))
    edges = np.quantile(amount[toxic], np.arange(1, grades) / grades) if toxic.any() else np.zeros(grades - 1)
    return np.where(toxic, 1 + np.searchsorted(edges, amount, "left"), 0)


def fit_severity(found: np.ndarray, bounds: np.ndarray, grade: np.ndarray, most: int = 4096, penalty: float = 1e-4,
                 steps: int = 600) -> SeverityModel:
    """Maximum likelihood of the grades under shared weights and ordered thresholds, with an L2 penalty."""
    top = max(1, int(grade.max(initial=0)))
    row = np.repeat(np.arange(len(grade)), np.diff(bounds))
    codes = _telling(found, row, grade > 0, most)
    known = np.isin(found, codes)
    row, column = row[known], np.searchsorted(codes, found[known])
    rates = np.array([(np.sum(grade >= k) + 0.5) / (len(grade) + 1) for k in range(1, top + 1)])
    theta = np.log(1 / rates - 1)
    x, moment, spread = np.r_[np.zeros(len(codes)), theta], 0.0, 0.0
    every = np.arange(len(grade))
    for step in range(1, steps + 1 if len(grade) else 1):
        w, theta = x[:len(codes)], x[len(codes):]
        score = np.bincount(row, w[column], len(grade))
        chance = np.c_[np.ones(len(grade)), _sigmoid(score[:, None] - theta), np.zeros(len(grade))]
        here, above = chance[every, grade], chance[every, grade + 1]
        slope = here + above - 1  # of the negative log-likelihood by the score
        p = np.maximum(here - above, 1e-9)
        by_theta = np.bincount(grade, here * (1 - here) / p, top + 2)[1:top + 1] - np.bincount(
            grade + 1, above * (1 - above) / p, top + 2)[1:top + 1]
        gradient = np.r_[np.bincount(column, slope[row], len(codes)) / len(grade) + penalty * w, by_theta / len(grade)]
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        x = x - 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        x[len(codes):] = np.maximum.accumulate(x[len(codes):] + 1e-6 * np.arange(top))
    return SeverityModel(codes, x[:len(codes)], x[len(codes):])


def learn_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", grades: int = 3,
                   sample: int = 6_000) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents, half of them toxic if there are as many, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``grade``, 0 for harmless texts; null grades
    are left out. If it knows no grade above 1, toxic texts are spread over
    ``grades`` grades by how much sets them apart. Only features of the sampled
    documents reach the driver.
    """
    known = (labels.where(F.col(grade).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(grade).cast("int").alias("grade")))
    pick = lambda rows: rows.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample // 2)
    picked = pick(known.where("grade > 0")).union(pick(known.where("grade <= 0")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found, bounds = features(chunk["text"])
            yield pa.RecordBatch.from_arrays([chunk["grade"], pa.array(
                [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["grade", "features"])

    # The picked labels are few by the bound above, so they go to the documents and not the other way round.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "grade")
            .mapInArrow(extract, "grade int, features binary").toArrow())
    def joined(own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(own), np.uint32), np.r_[0, np.cumsum([len(x) // 4 for x in own])].astype(np.int64)

    own, level = rows["features"].to_pylist(), np.asarray(rows["grade"], np.int64)
    distinct = one_of_each_text(*joined(own))
    (found, bounds), level = joined([own[i] for i in distinct]), level[distinct]
    if level.max(initial=0) <= 1:
        level = spread_grades(found, bounds, level > 0, grades)
    return fit_severity(found, bounds, level)


def grade_toxicity(docs: DataFrame, model: SeverityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Expected severity of each whole text, and whether it is toxic at all.

    ``docs`` has ``text``. Result, a row per row of ``docs``: the columns
    ``keep``, then toxic_severity (expected grade), toxic_chance (of grade 1 or
    more) and toxic (whether that is over a half). Null and empty texts have no
    features and get severity 0.
    """
    schema = T.StructType([*(docs.schema[c] for c in keep),
                           *T.StructType.fromDDL("toxic_severity double, toxic_chance double, toxic boolean")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found, bounds = features(chunk["text"])
            reach = model.reach(found, bounds) * (np.diff(bounds) > 0)[:, None]
            yield pa.RecordBatch.from_arrays([*(chunk[c] for c in keep), pa.array(reach.sum(1)), pa.array(reach[:, 0]),
                                              pa.array(reach[:, 0] > 0.5)], schema.names)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)
