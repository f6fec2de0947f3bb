"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokenizer A is a byte-level BPE that reads a blank before the text, B a sentence-piece BPE
that adds the blank itself, so both cover the same bytes. For the tokens of a batch, an as-of
merge finds for every token start the other side's token that covers it; both directions
together give every pair of overlapping tokens. The merge is keyed by document through the
start itself: it counts on from text to text, so every document has a range of its own, at
whose beginning both sides have a token. Places where tokens of both sides end cut a text
into groups.

No token of either side crosses a blank between two words, so a text's tokens are those of
its words with the blank before them. Each process encodes a word once and looks it up later.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from demand_engine.llm.scratch import Scratch
from demand_engine.llm.textarrays import portions
from demand_engine.session import table_path

#: How the byte-level tokenizer cuts a text before it merges bytes.
CUT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and their characters, that a process keeps; beyond either, it starts anew.
KEPT_WORDS = 400_000
KEPT_CHARACTERS = 40_000_000
PORTION = 1 << 21
#: Counts of so many id pairs go to every task (12 bytes each); more are joined by a shuffle.
SENT_PAIRS = 12_000_000
HELD_PAIRS = 8_000_000

_ODD_BLANK = re.compile(r" (?:$|\s|(?<=^ )|(?<=\s ))")
_WORD_BLANK = re.compile(r" (?=\S)(?<=\S )")

_encoders: dict[tuple[str, str], "WordPairs"] = {}


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others, in order, are the
    characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordPairs(dict):
    """Tokens of both sides for every word met so far: word -> place, and ids by place."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in spec["model"]["vocab"].items() if entry not in special}
        self.a = tiktoken.Encoding("words", pat_str=CUT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = {i: b for b, i in ranks.items()}
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        self.a_size = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(b) for b in self.a_bytes.values()]
        self.b_size = np.array([len(b) for b in self.b_bytes], np.int64)
        numbers = [str(i) for i in range(max(len(self.a_size), len(self.b_size)))]
        #: Every id as it is written in front of each mark.
        self.written = pa.array([n + mark for mark in ",|;" for n in numbers], pa.large_string())
        self.numbers = len(numbers)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.characters = 0
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.first = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.right = np.zeros(0, bool)

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.fresh.append(word)
        return place

    def places(self, words: list[str]) -> np.ndarray:
        """Places of ``words``, after encoding those that are new."""
        if len(self) > KEPT_WORDS or self.characters > KEPT_CHARACTERS:
            self.forget()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.fresh:
            mine = [self.a.encode_ordinary(" " + w) for w in self.fresh]
            other = self.b.encode(self.fresh, num_threads=1)
            for side, ids in enumerate((mine, other)):
                ends = self.first[side][-1] + np.cumsum([len(x) for x in ids])
                self.first[side] = np.concatenate([self.first[side], ends])
                self.ids[side] = np.concatenate([self.ids[side], np.fromiter(chain.from_iterable(ids), np.int32)])
            right = [
                b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == (" " + w).encode()
                for w, x, y in zip(self.fresh, mine, other)
            ]
            self.right = np.concatenate([self.right, right])
            self.characters += sum(map(len, self.fresh))
            self.fresh = []
        return found

    def tokens(self, place: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one side for words at ``place``, and how many each word has."""
        begin, end = self.first[side][place], self.first[side][place + 1]
        size = end - begin
        before = np.cumsum(size) - size
        return self.ids[side][np.repeat(begin - before, size) + np.arange(size.sum())], size


def encoder(byte_path: str, piece_path: str) -> WordPairs:
    """This process's tokens for the two tokenizer files."""
    if (byte_path, piece_path) not in _encoders:
        _encoders[byte_path, piece_path] = WordPairs(byte_path, piece_path)
    return _encoders[byte_path, piece_path]


def text_words(text: str | None) -> list[str]:
    """Words of a text, each without the one blank before it; other white space stays in them."""
    if not text:
        return []
    return _WORD_BLANK.split(text) if text[0] == " " or _ODD_BLANK.search(text) else text.split(" ")


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (token of ``a``, token of ``b``) that share bytes, from tokens by start.

    A pair's later start lies inside the other token, so each pair is found from one side,
    or from both if the starts are equal; those of the second direction are left out then.
    """
    covered = pd.merge_asof(a, b.rename(columns={"token": "other"}), on="start")
    covering = pd.merge_asof(b, a.assign(begin=a["start"]).rename(columns={"token": "other"}), on="start")
    later = covering[covering["begin"] != covering["start"]]
    return (
        np.concatenate([covered["token"].to_numpy(), later["other"].to_numpy()]),
        np.concatenate([covered["other"].to_numpy(), later["token"].to_numpy()]),
    )


class Aligned:
    """Tokens, groups and links of some texts."""

    def __init__(self, texts: list[str | None], both: WordPairs):
        split = [text_words(t) for t in texts]
        sizes = np.array([len(w) for w in split])
        place = both.places(list(chain.from_iterable(split)))
        row = np.repeat(np.arange(len(texts)), sizes)
        wrong = np.bincount(row[~both.right[place]], minlength=len(texts)) > 0
        place, row = place[~wrong[row]], row[~wrong[row]]
        self.ids, self.rows, starts, ends = [], [], [], []
        for side, length in enumerate((both.a_size, both.b_size)):
            ids, size = both.tokens(place, side)
            end = np.cumsum(length[ids])
            self.ids.append(ids)
            self.rows.append(np.repeat(row, size))
            starts.append(end - length[ids])
            ends.append(end)
        frames = [pd.DataFrame({"start": s, "token": np.arange(len(s))}) for s in starts]
        self.links = overlaps(*frames)
        self.count = len(texts)
        self.both = both
        ending = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, bool)
        ending[ends[0]] = True
        closes_b = ending[ends[1]]
        ending[:] = False
        ending[ends[1]] = True
        self.closes = ending[ends[0]], closes_b

    def per_text(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=self.count)

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2``; empty for texts without tokens."""
        (a, b), (a_last, b_last), n = self.ids, self.closes, self.both.numbers
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        a_until, b_until = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_until[a_group]] = a + np.where(a_last, n, 0)
        order[np.arange(len(b)) + a_until[b_group + 1]] = b + np.where(b_last, 2 * n, 0)
        text = self.both.written.take(pa.array(order))
        edges = np.concatenate([[0], np.cumsum(self.per_text(self.rows[0]) + self.per_text(self.rows[1]))])
        if not len(order):
            return [""] * self.count
        offsets = np.frombuffer(text.buffers()[1], np.int64)[edges]
        data = memoryview(text.buffers()[2])
        return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct id pairs of every text: offsets by text, A ids, B ids, and how many links each has."""
        mine, other = self.links
        scale = self.both.numbers
        key = (self.rows[0][mine] * scale + self.ids[0][mine]) * scale + self.ids[1][other]
        found, times = np.unique(key, return_counts=True)
        text, pair = np.divmod(found, scale * scale)
        return np.searchsorted(text, np.arange(self.count + 1)), pair // scale, pair % scale, times


def align_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every text.

    Returns all columns but text, and n_a, n_b, n_groups, n_links, groups_sha256, and the
    distinct linked id pairs a[i], b[i] with the number of links each has, times[i]. Texts that
    are null or empty, or whose bytes a tokenizer does not give back, have no tokens.
    """
    columns = [c for c in texts.columns if c != "text"]
    schema = texts.select(*columns).schema
    for name, kind in ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("groups_sha256", "string"):
        schema = schema.add(name, kind)
    for name in ("a", "b", "times"):
        schema = schema.add(name, ArrayType(IntegerType()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoder(byte_path, piece_path)
        for batch in batches:
            for row, end, _, _ in portions(batch.column(0), PORTION):
                part = batch.slice(row, end - row)
                found = Aligned(part.column(0).to_pylist(), both)
                edges, *lists = found.pairs()
                numbers = [found.per_text(r) for r in (*found.rows, found.rows[0][found.closes[0]], found.rows[0][found.links[0]])]
                arrays = [*part.columns[1:], *map(pa.array, numbers), pa.array(found.group_digests(), pa.string())]
                arrays += [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in lists]
                yield pa.RecordBatch.from_arrays(arrays, schema.fieldNames())

    return texts.select("text", *columns).mapInArrow(align, schema)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many texts hold each id pair linked, and whether that is most for its A id."""

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair >> 32), pa.array(pair & 0xFFFFFFFF), pa.array(n)], ["a", "b", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            a, b = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (0, 1))
            held.append(a << 32 | b)
            size += len(a)
            if size >= HELD_PAIRS:
                yield tally(held)
                held, size = [], 0
        if size:
            yield tally(held)

    counts = aligned.select("a", "b").mapInArrow(count, "a long, b long, documents long").groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("documents") == most)


def with_pair_counts(aligned: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add n_best and count_sum to aligned texts, and leave out their pairs.

    Up to ``sent_pairs`` pairs go to every task; more are joined with the pairs of the texts.
    ``aligned`` and ``counts`` must be written tables.
    """
    if counts.count() > sent_pairs:
        marked = aligned.withColumn("_row", F.monotonically_increasing_id())
        each = marked.select("_row", F.explode(F.arrays_zip("a", "b", "times")).alias("_p")).select("_row", "_p.a", "_p.b", "_p.times")
        sums = each.join(counts, ["a", "b"]).groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
        return marked.join(sums, "_row", "left").drop("_row", "a", "b", "times").fillna(0, ["n_best", "count_sum"])

    table = counts.select((F.shiftleft(F.col("a"), 32) + F.col("b")).alias("pair"), F.when(F.col("best"), F.col("documents")).otherwise(-F.col("documents")).alias("n")).toArrow()
    pair, n = (table.column(k).to_numpy() for k in ("pair", "n"))
    order = np.argsort(pair)
    small = np.int32 if not len(n) or np.abs(n).max() < 1 << 31 else np.int64
    sent = aligned.sparkSession.sparkContext.broadcast((pair[order], n[order].astype(small)))
    columns = [c for c in aligned.columns if c not in ("a", "b", "times")]
    schema = aligned.select(*columns).schema.add("n_best", "long").add("count_sum", "long")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, signed = sent.value
        for batch in batches:
            a, b, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in range(3))
            n = signed[np.searchsorted(pairs, a << 32 | b)].astype(np.int64)
            edges = np.concatenate([[0], np.cumsum(batch.column(0).value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * (n > 0), times * np.abs(n))]
            yield pa.RecordBatch.from_arrays([*batch.columns[3:], *[pa.array(s[edges[1:]] - s[edges[:-1]]) for s in sums]], schema.fieldNames())

    return aligned.select("a", "b", "times", *columns).mapInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of both tokenizers' tokens in every document, with the pairs' counts over all documents."""
    folder = (tokenizer_dir or os.environ["TOKENIZER_DIR"]).rstrip("/")
    scratch = Scratch(spark, "alignment")
    texts = spark.read.parquet(table_path(data_dir, "documents")).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = scratch.keep(align_texts(texts, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), "aligned")
    return with_pair_counts(aligned, scratch.keep(pair_documents(aligned), "pairs"))
