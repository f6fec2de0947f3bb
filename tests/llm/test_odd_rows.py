"""Every operator and stage on empty tables and on rows with nulls, repeats and clashing columns.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from demand_engine.llm import archives, jaccard_join, mixing, toxicity
from demand_engine.llm.scratch import Scratch

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, position string, row string, component_id string, toxic string, _id string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long_text, copied, other = prose(1, 60_000), prose(2, 90), prose(3, 90)
    texts = [(i, prose(100 + i, 40)) for i in range(10, 40)]
    texts += [(1, copied), (1, copied), (2, copied), (None, copied.upper()), (2, other), (3, other + " end"), (None, None), (4, None), (4, None)]
    texts += [(5, ""), (6, " \t "), (7, long_text), (None, prose(4, 50)), (None, prose(4, 50)), (8, "one"), (9, "One")]
    return [(i, t, None, [None, "a", "b"][k % 3], None, "p", "r", "c", "t", "x") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    """A folder with the odd documents and labels, some of them null or repeated."""
    folder = str(tmp_path_factory.mktemp("odd"))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(10, 30)] + [(10, 1, 0), (None, 1, 1), (11, None, 1), (12, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def as_bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_near_copies_are_judged_by_text_not_by_id(documents):
    found = jaccard_join.jaccard_components(documents, Scratch(documents.sparkSession, "test")).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.doc_id, []).append((r.n_shingles, r.component_id))
    assert len(found) == documents.count()
    assert by_id[1] == [(86, 1)] * 2 and sorted(by_id[2]) == [(86, 1), (86, 2)] and by_id[3] == [(87, 2)]
    assert sorted(by_id[None], key=str) == [(0, None), (46, None), (46, None), (86, 1)]
    assert by_id[4] == [(0, 4)] * 2 and by_id[8] == by_id[9] == [(1, 8)]


def test_one_row_of_each_group_stays(spark, rows, documents, tables):
    kept = as_bag(jaccard_join.first_of_each_group(spark, documents, tables))
    short = Counter((r[0], r[1]) for r in kept.elements())
    want = Counter((r[0], r[1]) for r in rows)
    copied, lonely = rows[30][1], rows[-3][1]
    want[1, copied] = want[None, lonely] = 1
    for gone in [(2, copied), (None, copied.upper()), (3, rows[35][1]), (9, "One")]:
        del want[gone]
    assert short == want and set(kept) <= set(rows)


def test_stages_take_empty_tables(spark, documents, tables):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents.limit(0), tables)
        assert found.count() == 0, name
        added = [mixing.PLACE] if name == "mix sources to target weights" else []
        assert name == "pack into sequences" or found.columns == documents.columns + added


def test_repeated_page_ids_keep_their_own_payloads(spark):
    same, other = "a" * 200, "b" * 150
    table = spark.createDataFrame([(1, "u", same), (2, "u", same), (2, "u", other), (2, "u", same), (1, "u", same)], "page_id long, url string, html string")
    scratch = Scratch(spark, "test")
    archives.write_archives(table, scratch.path("warc"))
    found = archives.resolve_revisits(archives.read_archives(spark, scratch.path("warc")))
    assert as_bag(found.select("page_id", "payload_bytes", "refers_to")) == Counter({(1, 200, None): 2, (2, 200, 1): 2, (2, 150, None): 1})


def test_toxic_rows_leave_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = {r.doc_id for r in toxicity.toxic_documents(spark, folder).where("is_toxic").collect()}
    kept = {r.doc_id for r in toxicity.without_toxic(spark, documents, folder).select("doc_id").collect()}
    assert toxic and kept == {r.doc_id for r in documents.select("doc_id").collect()} - toxic
