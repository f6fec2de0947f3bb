"""Language identification on made-up languages, against a plain scorer."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from demand_engine.llm import language_id
from demand_engine.llm.language_id import fit_languages, predict_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ung", "ber"], "cc": ["eau", "que", "ré", "ion"]}


def sentence(lang: str, seed: int, words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def rows(spark, texts):
    return spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, score string")


def test_held_out_sentences_are_recognised(spark):
    model = fit_languages(rows(spark, [(sentence(k, i), k) for i in range(60) for k in SYLLABLES] + [(None, "aa"), ("x", None), ("12 34", "dd")]))
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(sentence(k, 1000 + i, 5), k) for i in range(40) for k in SYLLABLES]
    found = predict_languages(rows(spark, fresh), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = [(None, "aa"), ("", None), ("12 — 34!", "aa"), ("K", None), (sentence("bb", 5, 60_000).upper(), None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(rows(spark, odd), model).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3 and found[3][0] in SYLLABLES and found[4][0] == "bb"


def test_scores_equal_a_plain_count_of_runs(spark):
    texts = [(sentence(k, i, 4), k) for i in range(5) for k in SYLLABLES]

    def runs(text):
        bins, start, end = language_id.run_bins([text])
        return [int(b) for row in bins for b in row[start[0] : end[0]]]

    counts, number = defaultdict(Counter), Counter()
    for text, lang in texts:
        counts[lang].update(runs(text))
        number[lang] += 1
    model = fit_languages(rows(spark, texts))
    asked = ["ka sch", "eau"]
    for r in predict_languages(rows(spark, [(t, None) for t in asked]), model).collect():
        total = {}
        for lang, c in counts.items():
            size = sum(c.values()) + language_id.SMOOTHING * language_id.BINS
            total[lang] = math.log(number[lang] / len(texts)) + sum(math.log((c[b] + language_id.SMOOTHING) / size) for b in runs(asked[r.doc_id]))
        best = max(total, key=total.get)
        assert r.lang_pred == best
        assert math.isclose(r.score, 1 / sum(math.exp(v - total[best]) for v in total.values()), rel_tol=1e-4)


def test_nothing_learned(spark):
    model = fit_languages(rows(spark, [("text", None)]))
    assert [(r.lang_pred, r.score) for r in predict_languages(rows(spark, [("text", "aa")]), model).collect()] == [("und", 0.0)]
    assert predict_languages(rows(spark, []), model).collect() == []
