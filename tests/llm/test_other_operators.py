"""Vectors, mixtures, archives and conversations against plain versions and round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from demand_engine.llm import archives, mixing, vector_search
from demand_engine.llm.scratch import Scratch


def test_vector_search_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    x = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 0.4).astype(np.float32)
    x[10:40] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [rows[i] for i in (50, 100, 100, *range(9, 40))]
    rows += [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 50 = 0")
    found = {}
    for r in vector_search.nearest_vectors(table, queries, 10, Scratch(spark, "test")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        near = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len(set(near) & {i for i, _ in found[q]})
        assert len(found[q]) == 10 and all(s == pytest.approx(distance[i]) for i, s in found[q])
    assert hits >= 0.95 * 600
    assert vector_search.nearest_vectors(table.limit(0), table, 10, Scratch(spark, "test")).count() == 0
    few = table.where("vec_id between 0 and 3")
    assert vector_search.nearest_vectors(few, few, 10, Scratch(spark, "test")).count() == 12


def plain_schedule(parts, slots):
    """Look through all sources at every slot for the released block that is due first."""
    whole, taken, order = sum(parts), [0] * len(parts), []
    for slot in range(slots):
        due = [(-(-(n + 1) * whole // p), i) for i, (n, p) in enumerate(zip(taken, parts)) if n * whole // p <= slot]
        order.append(min(due)[1])
        taken[order[-1]] += 1
    return order


def test_every_block_keeps_its_release_and_deadline():
    rng = np.random.default_rng(4)
    sets = [np.exp(rng.normal(size=rng.integers(1, 12)) * 2.5) for _ in range(120)]
    sets += [np.array(w) for w in ([0.001, 0.5, 0.499], [0.5] + [0.5 / 299] * 299, [305.1] + [92.7] * 19)]
    for weights in sets:
        slots = 3000
        order = mixing.schedule(np.full(len(weights), slots), weights)[:slots]
        parts = mixing.whole_shares(weights)
        whole = sum(parts)
        for i, part in enumerate(parts):
            own = np.flatnonzero(order == i)
            assert all(j * whole // part <= slot < -(-(j + 1) * whole // part) for j, slot in enumerate(own.tolist()))
            count = np.bincount(own, minlength=slots).cumsum()
            assert np.abs(count - weights[i] / weights.sum() * np.arange(1, slots + 1)).max() < 1
        assert order[:400].tolist() == plain_schedule(parts, 400)


def test_larger_corpus_gets_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SLOTS", 50)
    table = spark.range(3000).selectExpr("id as doc_id", "cast(id % 3 as string) as source")
    found = mixing.mix_sources(table).collect()
    assert len({r.position for r in found}) == 3000 and len({r.slot for r in found}) == 51


def test_mixture_follows_the_weights_passed_in(spark):
    weights = {"a": 0.5, "b": 0.499, "c": 0.001}
    table = spark.range(12_050).selectExpr("id as doc_id", "case when id < 6000 then 'a' when id < 12000 then 'b' else 'c' end as source")
    found = [r.source for r in mixing.mix_sources(table, weights, 1).orderBy("position").collect()][:11_900]
    for source, weight in weights.items():
        count = np.cumsum([s == source for s in found])
        assert np.abs(count - weight * np.arange(1, len(found) + 1)).max() < 1


def test_mixture_keeps_every_row(spark):
    rows = [(i, "big" if i % 3 else None if i % 7 else "small") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    found = mixing.mix_sources(table, {"big": 2.0, None: 1.0}, 4).orderBy("position").collect()
    assert sorted(r.doc_id for r in found) == list(range(500)) and len({r.position for r in found}) == 500
    assert {r.source for r in found[-20:]} == {"small"}
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    # Made-up pages; one holds the text of a record header.
    same = "WARC/1.1\r\n\r\n" + "é" * 100
    rows = [(5, "http://a", same), (2, None, same), (9, "http://b\r\nX: y", same), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, None, same)]
    scratch = Scratch(spark, "test")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch.path("warc"))
    found = {r.page_id: r for r in archives.resolve_revisits(archives.read_archives(spark, scratch.path("warc"))).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload) and found[page].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {p: r.refers_to for p, r in found.items()} == {5: 2, 9: 2, 2: None, 1: None, 3: None, 4: None, None: None}
    assert bytes(found[2].payload).decode() == same
