"""Removed passages against a search of every window of every document."""

import random
import re

import pytest

from berthlake.llm.repeats import remove_repeats

from .conftest import ODD_TEXTS


@pytest.mark.parametrize("shard", [20, 500_000])
def test_against_every_window(spark, shard):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("a b c éa A . x,".split()) + rng.choice([" ", "\n", "\t  "]) for _ in range(n))
    shared = [text(6), text(9), text(30)]
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [
        (100 + rng.randrange(10**6), text(rng.randrange(12)) + rng.choice(shared) + text(rng.randrange(12))) for _ in range(60)]
    docs += [docs[20], (None, shared[2])]
    size, first = 5, {}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    windows = lambda w: [tuple(w[k:k + size]) for k in range(len(w) - size + 1)]
    for i, t in docs:
        if i is not None:
            for x in windows(split(t)):
                first[x] = min(first.get(x, i), i)
    expected = []
    for i, t in docs:
        w = split(t)
        gone = {k + j for k, x in enumerate(windows(w)) if i is not None and first[x] < i for j in range(size)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), size, shard)
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_empty_table(spark, odd_documents):
    assert remove_repeats(odd_documents.where("false")).count() == 0
