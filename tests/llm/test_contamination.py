"""Benchmark matches against a search of every window in every document."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from berthlake.llm import contamination
from berthlake.llm.contamination import PositionalIndex, find_benchmark, make_windows, postings, write_index
from berthlake.llm.words import NOT_ALNUM, count_words, find_words

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_against_every_window(spark, block_words):
    rng = random.Random(5)
    vocabulary = ["a", "B", "the", "of", "éa", "x1", "Zz"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 5, 7, 30]))) for i in range(14)] + [(3, "the of"), (None, "zz zz zz"), (99, None)]
    docs = ODD_TEXTS + [text(rng.randrange(60)) for _ in range(40)] + [text(5) + (items[k][1] or "") + text(4) for k in range(14)]
    size = 5
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, bench_hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark(frame.select("doc_id", "text"), bench, size=size, block_words=block_words).collect()}
    assert len(found) == len(docs)
    for i, t in enumerate(docs):
        own, hit, matched = words(t), set(), set()
        for item_id, item in items:
            w = words(item)
            windows = [w] if 0 < len(w) < size else [w[k:k + size] for k in range(len(w) - size + 1)]
            for x in windows:
                for k in range(len(own) - len(x) + 1):
                    if x and own[k:k + len(x)] == x:
                        hit.update(range(k, k + len(x)))
                        matched.add("" if item_id is None else str(item_id))
        r = found[i]
        assert (r.bench_words, r.bench_hit_words, r.bench_items) == (len(own), len(hit), sorted(matched)), t
        spans = list(zip(r.bench_hits[::2], r.bench_hits[1::2]))
        assert {k for a, b in spans for k in range(a, b)} == hit
        assert set(r.bench_items) <= set(r.bench_near)


def test_places_are_looked_at_in_parts(monkeypatch):
    # Made-up arithmetic questions, and a text of nothing but numbers that holds some of them.
    rng = random.Random(6)
    items = [f"{rng.randrange(9)} plus {rng.randrange(9)} is {rng.randrange(9)}" for _ in range(200)]
    texts = [" ".join(str(rng.randrange(9)) for _ in range(3000)), " ".join(items[:20]), "plus is " * 50]
    windows = make_windows(list(range(len(items))), items, 13)
    words = find_words(pa.array(texts), NOT_ALNUM, lower=True)
    index = PositionalIndex(words.bounds, windows.terms, *postings(words))
    whole = index.phrases(windows), index.near(windows, 20)
    monkeypatch.setattr(contamination, "PLACES", 100)
    sizes = [len(position) for _, position in index._listed(np.arange(len(windows.rows)), windows.rows[:, 0])]
    assert len(sizes) > 10 and max(sizes) < 1000
    parts = index.phrases(windows), index.near(windows, 20)
    assert all((a == b).all() for x, y in zip(whole, parts) for a, b in zip(x, y))
    assert len(whole[0][0]) >= 20


def test_shuffled_words_are_near(spark):
    item = "alpha beta gamma delta epsilon"
    docs = spark.createDataFrame([(1, "epsilon alpha so beta gamma delta"), (2, "alpha beta gamma delta"),
                                  (3, "alpha beta gamma delta " + "filler " * 30 + "epsilon")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark(docs, bench, size=5, slop=8).collect()}
    assert [found[k].bench_near for k in (1, 2, 3)] == [["q"], [], []]
    assert all(not r.bench_items for r in found.values())


def test_counted_words_are_those_found():
    texts = pa.array([*(t for t in ODD_TEXTS), None, "", "a", " a", "a ", ",;", "éa-b" * 9])
    assert count_words(texts, NOT_ALNUM).tolist() == [len(words(t)) for t in texts.to_pylist()]
    assert count_words(texts[3:6], NOT_ALNUM).tolist() == [len(words(t)) for t in texts[3:6].to_pylist()]


def test_one_index_answers_many_benchmarks(spark, tmp_path):
    texts = ["one two three four", "Two, three! " * 40, "", None, "four three two one", "one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = str(tmp_path / "postings")
    write_index(docs, path, segment_bytes=30)
    stored = spark.read.parquet(path)
    assert stored.select("segment").distinct().count() > 2
    for item, expected in (("two three", {0: 2, 1: 80, 5: 2}), ("three two one", {4: 3}), ("five", {}), ("three four", {0: 2, 5: 2})):
        bench = spark.createDataFrame([(1, item)], "item_id long, text string")
        found = {r.doc_id: r.bench_hit_words for r in find_benchmark(docs, bench, size=3, index=path).collect()}
        assert found == {i: expected.get(i, 0) for i in range(len(texts))}, item


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, none).first().bench_hit_words == 0
    assert find_benchmark(docs.where("false"), none).count() == 0
