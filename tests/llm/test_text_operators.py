"""Text operators against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_engine.llm import fingerprints, jaccard_join, language_model, toxicity
from demand_engine.llm.scratch import Scratch

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, families of edited copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5)))
    found = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for family in range(6):
        base = [word() for _ in range(100)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(100)] = word()
            found.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    found += [f"{passage} {' '.join(word() for _ in range(rng.randint(10, 60)))}" for _ in range(40)]
    found += [None, "", "  \t\n", "one", "ONE", "one two three four", "x " * 3000, found[0], found[0].upper(), "a\u0000b", "y" * 5000]
    return list(enumerate(found, 1))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in texts], "doc_id long, text string, digest string, component int")


def plain_components(texts):
    sets = {}
    for i, t in texts:
        w = split(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("part_sets", [1024, 3])
def test_jaccard_components_equal_brute_force(spark, texts, documents, part_sets):
    found = jaccard_join.jaccard_components(documents, Scratch(spark, "test"), part_sets=part_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(texts)
    assert jaccard_join.jaccard_components(documents.limit(0), Scratch(spark, "test")).count() == 0


def test_winnowing_keeps_the_rightmost_smallest(spark, documents):
    text = "abcabcabcabxyzabcabcabc" * 3
    hashes, positions = fingerprints.winnow(text, 3, 4)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    every = (fingerprints.gram_hashes(codes, 3) >> np.uint64(32)).tolist()
    want = sorted({max((-every[k], k) for k in range(a, a + 4))[1] for a in range(len(every) - 3)})
    assert positions.tolist() == want and hashes.tolist() == [every[k] for k in want]
    found = {r.doc_id: r.hashes for r in fingerprints.fingerprint_documents(documents).collect()}
    assert found[1] == found[len(found) - 3] and found[173] == []


def test_half_edited_short_texts_keep_a_common_hash():
    # Made-up sentences of 80 to 200 characters, each with its second half replaced.
    rng = random.Random(6)
    draw = lambda n: "".join(rng.choice("abcdefghij    ") for _ in range(n))
    for size in range(80, 200):
        text = draw(size)
        edited, other = text[: size - size // 2] + draw(size // 2), draw(size)
        hashes = [fingerprints.winnow(t)[0] for t in (text, edited, other)]
        assert fingerprints.likeness(hashes[0], hashes[1]) > 0 == fingerprints.likeness(hashes[0], hashes[2])


def test_language_model_counts_and_beats_the_base(spark, texts, documents):
    held = F.col("doc_id") % 4 == 0
    found = {r.doc_id: r for r in language_model.score_texts(documents, held, Scratch(spark, "test")).collect()}
    words = {i: [*split(t), None] for i, t in texts}
    count = Counter(w for i, ws in words.items() if i % 4 for w in ws)
    total = sum(count.values())
    for i, ws in words.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), total)
        assert found[i].base_score == pytest.approx(base)
    apart = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)


@pytest.fixture(scope="module")
def small_model():
    rng = np.random.default_rng(3)
    rare = np.zeros(language_model.BANDS)
    rare[[0, 1, 5, 9]] = 40, 30, 20, 100
    words = np.sort(rng.integers(20, 500, 60))[::-1]
    vocabulary = language_model.Vocabulary(9000, 900, 50, rng.integers(0, 1 << 62, 60).astype(np.uint64), words, rare)
    model = language_model.LogBilinear.start(vocabulary)
    for part in model.parts():
        part += rng.normal(0, 0.5, part.shape).astype(np.float32)
    return vocabulary, model


def plain_probability(vocabulary, model, target, one, two):
    """Both softmaxes written out for one token."""
    query = model.context[one] * model.position[0] + model.context[two] * model.position[1]
    kind = vocabulary.class_of[target]
    score = np.exp(model.classes @ query + model.class_bias) * (vocabulary.class_tokens > 0)
    found = score[kind] / score.sum()
    if target >= language_model.FIRST_WORD:
        same = vocabulary.class_of[language_model.FIRST_WORD :] == kind
        score = np.exp(model.words @ query + model.word_bias) * same
        found *= score[target - language_model.FIRST_WORD] / score.sum()
    return found


def test_language_model_is_normalised_and_equals_plain_softmaxes(small_model):
    vocabulary, model = small_model
    bands = language_model.FIRST_RARE + language_model.CELLS * np.array([0, 1, 5, 9])
    every = np.concatenate([[language_model.END, language_model.UNKNOWN], bands, language_model.FIRST_WORD + np.arange(60)])
    first = language_model.FIRST_WORD
    for one, two in [(0, 0), (first + 3, first + 40), (first + 40, first + 3), (bands[1] + 7, 2)]:
        found = 10 ** model.log_probabilities(vocabulary, every, np.full(len(every), one), np.full(len(every), two))
        assert found.sum() == pytest.approx(1, abs=1e-5)
        assert found == pytest.approx([plain_probability(vocabulary, model, t, one, two) for t in every], rel=1e-4)


def test_language_model_tells_known_words_apart(spark):
    # Made-up texts in which a word decides the next but one; all words are about equally frequent.
    rng, rows = random.Random(8), []
    for i in range(3000):
        pairs = [rng.randrange(30) for _ in range(20)]
        rows.append((i, " ".join(f"a{p} b{p}" for p in pairs)))
    rows += [(-1, "a1 b1 a2 b2 a3 b3"), (-2, "a1 b2 a2 b1 a3 b3")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < 0, Scratch(spark, "test")).collect()}
    assert found[-1].base_score == pytest.approx(found[-2].base_score)
    assert found[-1].score > found[-2].score + 0.5


def test_vectors_grow_with_the_training_tokens(spark):
    counts = lambda n: spark.range(n).selectExpr("id as word", "1 + id % 50 as count")
    few, many = (language_model.gather_vocabulary(counts(n), 1) for n in (10_000, 80_000))
    assert len(many.words) == pytest.approx(2 * len(few.words), rel=0.01)
    for v in (few, many):
        assert v.rare_tokens.sum() + v.word_tokens.sum() + v.texts == v.tokens and (v.rare_tokens >= 0).all()


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: the word "grumble" stands for an insult.
    rng = random.Random(1)
    text = lambda bad: " ".join([rng.choice(["sun", "tree", "river", "walk", "green"]) for _ in range(30)] + ["grumble!"] * bad)
    rows = [(i, text(i % 5 == 0), 0, int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int")
    chain = toxicity.train_chain(table, table.where("doc_id < 400").drop("text"), toxicity.CATEGORIES)
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: r.is_toxic for r in toxicity.score_documents(table.select("doc_id", "text").union(odd), chain).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(400, 600)) and not found[-1] and not found[-2]
