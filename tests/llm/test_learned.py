"""Learned operators on made-up texts that were held out, and on odd ones."""

import random

import numpy as np

from berthlake.llm.language import LanguageFilter, identify_language, learn_languages
from berthlake.llm.toxicity import fit_severity, grade_toxicity, learn_severity

from .conftest import ODD_TEXTS


def test_ordered_grades_are_recovered():
    rng = np.random.default_rng(8)
    sets = [np.flatnonzero(rng.random(40) < 0.3).astype(np.uint32) for _ in range(3000)]
    strength = np.r_[np.linspace(0, 3, 20), np.zeros(20)]
    score = np.array([strength[s].sum() for s in sets]) + rng.logistic(size=3000)
    grade = np.searchsorted([8, 11, 14], score)
    join = lambda own: (np.concatenate(own), np.r_[0, np.cumsum([len(s) for s in own])])
    model = fit_severity(*join(sets[:2000]), grade[:2000])
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    expected = model.reach(*join(sets[2000:])).sum(1)
    assert np.corrcoef(expected, grade[2000:])[0, 1] > 0.75


def test_toxic_texts_held_out(spark):
    rng = random.Random(1)
    # Made-up insults and filler.
    bad, plain = ["blorp", "snarg", "wuzzle", "grumf"], ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    docs = [(i, " ".join(rng.choice(plain) for _ in range(50)) + (" " + " ".join(rng.sample(bad, 2 + i // 5 % 3)) if i % 5 == 0 else ""))
            for i in range(1000)]
    frame = spark.createDataFrame(docs + [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in grade_toxicity(frame, learn_severity(frame, labels)).collect()}
    assert len(found) == 1000 + len(ODD_TEXTS)
    assert np.mean([found[i].toxic == (i % 5 == 0) for i in range(600, 1000)]) > 0.98
    assert not any(found[2000 + i].toxic for i in range(len(ODD_TEXTS)))
    nothing = learn_severity(frame, labels.where("false"))
    assert not grade_toxicity(frame, nothing).where("toxic").count()


def test_languages_held_out(spark):
    rng = random.Random(3)
    # Made-up languages of random syllables.
    syllables = {lang: ["".join(rng.choice("bdklmnprst") + rng.choice("aeiouäé") for _ in range(2)) for _ in range(40)]
                 for lang in ("xa", "xb", "xc")}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(2)) for _ in range(30))
    train = spark.createDataFrame([(text(k), k) for k in syllables for _ in range(80)] + [(None, "xa"), ("abc", None)], "text string, lang string")
    known = learn_languages(train)
    test = [(i, text(k), k) for i, k in enumerate(list(syllables) * 30)]
    test += [(1000 + i, t, None) for i, t in enumerate(["", None, "123 ?!", " "])]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(test, "doc_id long, text string, lang_pred string"), known).collect()}
    assert all(found[i].lang_pred == (k or "und") and 0 <= found[i].lang_score <= 1 for i, _, k in test)
    nothing = learn_languages(train.where("false"))
    assert {r.lang_pred for r in identify_language(train.selectExpr("1 doc_id", "text"), nothing).collect()} == {"und"}


def test_filter_returns_every_language_of_a_gram():
    rng = np.random.default_rng(0)
    own = [rng.choice(2**32, 3000, replace=False).astype(np.uint32) for _ in range(11)]
    known = LanguageFilter.build([str(i) for i in range(11)], np.concatenate(own), np.repeat(np.arange(11), 3000))
    shares = known.shares(np.concatenate(own), np.arange(12) * 3000)
    assert np.allclose(np.diag(shares), 1) and shares[~np.eye(11, dtype=bool)].max() < 0.02
