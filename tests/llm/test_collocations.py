"""Phrase mining against a plain version that counts every phrase. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from demand_engine.llm.collocations import mine_collocations
from demand_engine.llm.scratch import Scratch


def plain(rows, least, top, cover):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in known.items():
            if any(
                cover * a <= 100 * b and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in known.items() if len(q) > len(p)
            ):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -s))
    return sorted(found)


def made_texts(seed: int):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("k", "T", "é", "'") for b in "aeiou"] + ["the", "of", "(x)", "|"]
    weights = [1 / (i + 1) for i in range(len(words))]
    passages = [rng.choices(words, weights, k=rng.randint(3, 7)) for _ in range(25)]
    rows = []
    for i in range(160):
        parts = []
        for _ in range(rng.randint(0, 12)):
            parts += rng.choice(passages) if rng.random() < 0.7 else rng.choices(words, weights, k=4)
            parts.append(rng.choice([",", ".", "", "\n", "\t", " ; "]))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), " ".join(parts)))
    return rows + [("en", None), (None, ""), ("de", "short"), ("en", "ka ke " * 2000), ("one", None), ("en", " .,; \v \f ")]


@pytest.mark.parametrize("least, top, cover, seed", [(5, 4, 80, 1), (4, 2000, 80, 2), (3, 15, 60, 3)])
def test_phrases_equal_counting_all(spark, least, top, cover, seed):
    rows = made_texts(seed)
    documents = spark.createDataFrame([(*r, "x", 0) for r in rows], "lang string, text string, score string, w1 long").repartition(4)
    out = mine_collocations(documents, Scratch(spark, "test"), least, top, cover)
    assert sorted(map(tuple, out.collect())) == plain(rows, least, top, cover)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mine_collocations(empty, Scratch(spark, "test")).collect() == []
