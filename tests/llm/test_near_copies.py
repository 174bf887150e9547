"""Near-copy groups of documents and vectors against a comparison of all pairs."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from berthlake.llm import near_text
from berthlake.llm.near_text import chunk_keys, near_copies
from berthlake.llm.near_vectors import near_vectors

from .conftest import ODD_TEXTS


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_documents_against_all_pairs(spark, block):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    docs = list(ODD_TEXTS)
    for _ in range(6):
        base = [word() for _ in range(rng.choice([4, 30, 150]))]
        docs.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append("  ".join(copy).upper() if rng.random() < 0.2 and copy[0].isascii() else "\n".join(copy))
    order = rng.sample(range(len(docs)), len(docs))
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for i, t in zip(order, docs):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = components(sets, links)
    frame = spark.createDataFrame([*zip(order, docs, docs), (None, "a b", "")], "doc_id long, text string, kept string").repartition(3)
    found = {r.doc_id: r for r in near_copies(frame, block=block).collect()}
    assert found.pop(None).kept
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_an_id_with_two_texts_keeps_the_links_of_others(spark):
    # Made-up texts: near copies 1 to 7, of which id 1 also has a longer text of its own.
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:i * 15], "changed", *words[i * 15:]])) for i in range(1, 8)]
    rows += [(1, " ".join(f"x{i}" for i in range(300))), (3, rows[2][1])]
    found = [tuple(r) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {(i, c) for i, n, c, _ in found if n < 200} == {(i, 1) for i in range(1, 8)} and len(found) == len(rows)


def test_pages_of_one_template_are_not_compared_by_their_texts(spark, monkeypatch):
    # Made-up pages: a third of each comes from a template that all share.
    rng = random.Random(8)
    frame = " ".join(f"menu{i}" for i in range(80))
    pages = [(i, frame + " " + " ".join(f"p{rng.randrange(10**9)}" for _ in range(90))) for i in range(2000)]
    pages.append((2000, pages[7][1] + " more"))
    monkeypatch.setattr(near_text, "BUCKET", 100)
    monkeypatch.setattr(near_text, "_links", lambda *limits: lambda table: pa.table({"a": table["id"][:1], "b": table["id"][-1:]})
                        if len(table) == 2 else 1 / 0)
    found = near_copies(spark.createDataFrame(pages, "doc_id long, text string")).where("not kept").collect()
    assert [tuple(r)[::2] for r in found] == [(2000, 7)]


def test_keys_find_every_signature_within_the_distance():
    rng = np.random.default_rng(1)
    for errors in range(24):
        a = rng.integers(0, 2**16, (1, 64), dtype=np.uint16)
        b = a.copy()
        b[0, rng.choice(64, errors, replace=False)] ^= 1
        assert (chunk_keys(a, 23) == chunk_keys(b, 23)).any()


@pytest.mark.parametrize("leaf,block", [(40, 15), (10_000, 2_000)])
def test_vectors_against_all_pairs(spark, leaf, block):
    rng = np.random.default_rng(6)
    rows = [(rng.normal(size=16) * 3).tolist() for _ in range(150)]
    for i in range(60):
        rows.append((np.array(rows[i % 12]) + rng.normal(size=16) * rng.choice([0, 0.3, 1.2])).tolist())
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a, b in np.argwhere(near).tolist() if a < b]
    label = components(range(len(rows)), links)
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)] + [(None, rows[0], 0)],
                                  "vec_id long, embedding array<double>, n_links int").repartition(3)
    found = {r.vec_id: r for r in near_vectors(frame, leaf=leaf, block=block).collect()}
    assert (found[None].n_links, found.pop(None).kept) == (0, True)
    for i in range(len(rows), len(rows) + len(odd)):
        assert tuple(found[i]) == (i, 0, i, True)
    exact = {i: (int(near[i].sum()) - 1, label[i]) for i in range(len(rows))}
    got = {i: (found[i].n_links, found[i].component_id) for i in range(len(rows))}
    assert all(got[i][0] <= exact[i][0] for i in exact)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in exact.values())
    if leaf > len(rows):
        assert got == exact


def test_links_inside_a_large_group_of_near_vectors(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(9000, 32))
    rows[::3] = rows[0] + rng.normal(size=(3000, 32)) * 0.25 * np.linalg.norm(rows[0]) / 32**0.5
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>").repartition(3)
    found = {r.vec_id: r for r in near_vectors(frame, leaf=100, sample=2000, block=700).collect()}
    exact = near.sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert exact.sum() > 8_000_000 and (got <= exact).all()
    assert got.sum() >= 0.999 * exact.sum()
    assert {found[i].component_id for i in range(0, len(rows), 3)} == {0}


def test_every_length_of_vectors_is_compared(spark):
    rng = np.random.default_rng(3)
    rows = [v.tolist() for length, n in ((8, 300), (12, 120), (5, 2)) for v in rng.normal(size=(n, length))]
    rows += [rows[0], rows[300], rows[420], [1.0, 2.0, 3.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").repartition(3)
    found = {r.vec_id: tuple(r)[1:3] for r in near_vectors(frame, cosine=0.999, leaf=50).collect()}
    copies = {422: 0, 423: 300, 424: 420}
    assert len(found) == len(rows) and found[425] == (0, 425)
    assert all(found[a] == found[b] == (1, b) for a, b in copies.items())


def test_empty_tables(spark, odd_documents):
    assert near_copies(odd_documents.where("false")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
