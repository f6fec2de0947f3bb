"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demand_engine.llm.alignment import align_texts, byte_letters, pair_documents, with_pair_counts
from demand_engine.llm.scratch import Scratch

TEXTS = [
    "The quick brown foxes weren't jumping; naïve café 1234567!",
    "The quick brown foxes weren't jumping; naïve café 1234567!",
    " leading and  double   blanks \n \n and\ttabs   x ",
    "line one\nline two\r\n\r\n  indented <|endoftext|> <s> </s> <0x0A>",
    "日本語のテキスト 😀👍🏽 ok é ﬁ",
    "holds the mark ▁ itself",
    "\x00 control \x1c chars \x85 here",
    "",
    None,
    " ",
    "   ",
    "a",
    "word " * 3000,
    "x" * 5000,
    "| a | b |\n|---|---|\n| 1 | 2 |",
]


def plain(texts, folder):
    tok = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tok.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    entry = {i: bytes(letters.get(c, 63) for c in t) for t, i in tok.get_vocab().items()}

    def spans(ids, sizes):
        at, out = 0, []
        for i, n in zip(ids, sizes):
            out.append((i, at, at + n))
            at += n
        return out

    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        a = tok.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not (b"".join(entry[i] for i in a) == b"".join(b_bytes) == (" " + text).encode()):
            found.append(None)
            continue
        a, b = spans(a, [len(entry[i]) for i in a]), spans(b, map(len, b_bytes))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, low = [], 0
        for e in ends:
            groups.append("|".join(",".join(str(i) for i, s, t in side if low <= s and t <= e) for side in (a, b)) if len(ends) < 400 else "")
            low = e
        links, k = [], 0
        for i, s, t in a:
            while b[k][2] <= s:
                k += 1
            m = k
            while m < len(b) and b[m][1] < t:
                links.append((i, b[m][0]))
                m += 1
        found.append((len(a), len(b), ends, links, groups))
    documents = Counter(p for f in found if f for p in set(f[3]))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, ends, links, groups = f
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if len(ends) < 400 else None
        rows.append((a, b, len(ends), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links), digest))
    return rows


@pytest.mark.parametrize("sent_pairs", [10**6, 0])
def test_alignment_equals_comparing_every_pair(spark, sent_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, best string").repartition(3)
    scratch = Scratch(spark, "test")
    aligned = scratch.keep(align_texts(frame, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), "aligned")
    out = with_pair_counts(aligned, scratch.keep(pair_documents(aligned), "pairs"), sent_pairs).orderBy("doc_id").collect()
    assert [r.doc_id for r in out] == list(range(len(TEXTS))) and {r.best for r in out} == {"kept"}
    for r, wanted, text in zip(out, plain(TEXTS, folder), TEXTS):
        got = (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
        assert got[:6] == wanted[:6], text
        assert wanted[6] is None or got[6] == wanted[6], text


def test_no_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    scratch = Scratch(spark, "test")
    aligned = scratch.keep(align_texts(empty, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), "aligned")
    assert with_pair_counts(aligned, scratch.keep(pair_documents(aligned), "pairs")).agg(F.count("*")).first()[0] == 0
