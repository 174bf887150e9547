"""Frequent phrases against a plain count of everything."""

import re
from collections import Counter, defaultdict

import numpy as np

from berthlake.llm.phrases import mine_phrases
from berthlake.llm.quotients import CountedKeys, gather, pack, spread, unpack


def plain(rows, least, top, inside):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(100 * n >= inside * a for q, n in f.items() if len(q) == 3 and n >= least and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def texts():
    # Made-up texts: few words, so that many phrases repeat; odd characters, breaks and blanks among them.
    rng = np.random.default_rng(5)
    words = ["new", "york", "York", "city", "été", "of", "the", "日本", "a\x00b", "\x1c", "x-1", "\U0001f600", "THE", "pier"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "?", "\v"]
    weights = np.arange(len(words), 0, -1) ** 1.5
    for i in range(300):
        n = int(rng.integers(1, 40))
        yield ("".join(w + e for w, e in zip(rng.choice(words, n, p=weights / weights.sum()), rng.choice(ends, n))),
               [None, "en", "de", "und"][i % 4])
    yield from [(None, "en"), ("", "fr"), (" \t", None), ("the pier " * 400, "en"), ("one", "once")]


def test_phrases_equal_a_plain_count(spark):
    rows = list(texts())
    docs = spark.createDataFrame([(t, lang, "other", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    for least, top, inside in ((10, 2000, 50), (3, 7, 80)):
        found = mine_phrases(docs.repartition(5), least, top, inside).collect()
        assert sorted(map(tuple, found)) == plain(rows, least, top, inside)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_filters_give_back_every_key_and_count():
    rng = np.random.default_rng(1)
    for width in (1, 2, 3):
        ids = [rng.integers(0, 1 << 64, 5000, dtype=np.uint64)[rng.integers(0, 3000, 5000)] for _ in range(width)]
        assert all((a == b).all() for a, b in zip(gather(spread(ids)), ids))
        keys, _ = CountedKeys.merged(spread(ids), rng.integers(1, 600, 5000))
        for bits in (0, 3, 20):
            at = keys.blocks(bits)
            back = [unpack(int(b), bits, width, pack(keys, at[b], at[b + 1], bits)) for b in np.flatnonzero(np.diff(at))]
            assert all((np.concatenate([f.key[i] for f in back]) == keys.key[i]).all() for i in range(width))
            assert (np.concatenate([f.count for f in back]) == keys.count).all()
