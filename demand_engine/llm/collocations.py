"""Phrases whose words keep together, mined per language by best-first branch and bound.

A phrase of count a that is cut into parts of counts l and r scores 2000000 * a / (l + r),
rounded down; its lowest-scoring cut counts. Phrases grow word by word. No phrase that
begins with the prefix p, whose first word is w, scores above 2000000 * f(p) / (f(w) + f(p)),
since its count is at most f(p) and its first cut has l = f(w). So each round grows only the
prefixes whose bound reaches the round's threshold. A language is settled once as many
phrases as it reports survive at or above the threshold; only the others go on to a lower one.

Every round counts phrases in one pass over the whole corpus per length. Tasks know the
prefixes to grow from bitmaps of a fixed size; a phrase that a bitmap lets through by chance
is counted in full as well, so counts are exact at any size. Words are told apart by 64-bit
hashes of word and language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.llm.scratch import Scratch
from demand_engine.llm.textarrays import mix, portions, words
from demand_engine.session import table_path

LONGEST = 4
SCALE = 2_000_000
NO_LANGUAGE = "und"
#: Bits of each set of phrases that tasks look up (8 MB), and those of one row of it.
FILTER_BITS = 1 << 26
ROW_BITS = 1 << 15
#: Phrases that a task gathers before it counts them.
HELD_PHRASES = 800_000
PORTION = 1 << 21

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATOR = _PIECE_END.copy()
_SEPARATOR[[9, 32]] = True
_TURN = 13


@dataclass
class Growth:
    """Which phrases of ``size`` words to count: those whose first words are in ``heads`` or whose last are in ``tails``."""

    size: int
    heads: Broadcast
    tails: Broadcast | None = None


@dataclass
class TextWords:
    """Words of a portion: ids that differ by language, and whether the next word follows in the same piece."""

    ids: np.ndarray
    linked: np.ndarray
    spelled: list[slice]
    data: np.ndarray
    row: np.ndarray


# ------------------------------------------------------------------ sets of phrases


def slots(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Bit of the phrase of ``size`` words that begins at each of ``at``."""
    out = ids[at]
    for k in range(1, size):
        later, turn = ids[at + k], np.uint64(_TURN * k)
        out = out ^ ((later << turn) | (later >> (np.uint64(64) - turn)))
    return (out & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def slot_of(columns: list[str]) -> Column:
    """The same bit, of phrases in a table."""
    turned = [
        F.shiftleft(c, _TURN * k).bitwiseOR(F.shiftrightunsigned(c, 64 - _TURN * k)) if k else F.col(c)
        for k, c in enumerate(columns)
    ]
    return reduce(Column.bitwiseXOR, turned).bitwiseAND(FILTER_BITS - 1)


def bits_of(phrases: DataFrame, columns: list[str]) -> Broadcast:
    """The set of phrases in ``columns`` as a bitmap, the same size for any number of them."""
    rows = (
        phrases.select(slot_of(columns).alias("slot"))
        .groupBy((F.shiftright("slot", 15)).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(ROW_BITS - 1)).alias("bits"))
    )
    table = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for r in rows.collect():
        table[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table.reshape(-1))


def among(bits: Broadcast, slot: np.ndarray) -> np.ndarray:
    return (bits.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


# ------------------------------------------------------------------ counting


def text_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[TextWords, list[str]]]:
    """Words of (lang, text) rows, some megabytes at a time, with the language of every row."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        salt = {x: np.uint64(int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")) for x in set(languages)}
        for row, end, data, offsets in portions(batch.column(1), PORTION):
            w = words(data, offsets, _SEPARATOR)
            if not len(w.hash):
                continue
            own = languages[row:end]
            rows = np.repeat(np.arange(end - row), np.diff(w.first))
            piece = np.cumsum(_PIECE_END[data], dtype=np.int32)[w.start]
            linked = np.zeros(len(rows), bool)
            linked[:-1] = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
            ids = mix(w.hash ^ np.array([salt[x] for x in own], np.uint64)[rows])
            yield TextWords(ids, linked, [w.start, w.end], data, rows), own


def tallied(held: list[np.ndarray], width: int) -> pa.RecordBatch:
    """Distinct phrases of the gathered ones, each a row of ``width`` word ids, with their number."""
    every = np.concatenate(held, axis=1)
    weight = np.array([0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019 & (1 << 64) - 1 | 1 for k in range(width)], np.uint64)
    _, first, n = np.unique(mix((every * weight[:, None]).sum(0, dtype=np.uint64)), return_index=True, return_counts=True)
    columns = [pa.array(c.view(np.int64)) for c in every[:, first]]
    return pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*word_columns(width), "a"])


def word_columns(size: int, first: int = 1) -> list[str]:
    return [f"w{k}" for k in range(first, first + size)]


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, w1, a): how often each word occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w, languages in text_words(batches):
            ids, first, n = np.unique(w.ids, return_index=True, return_counts=True)
            own = pa.array(languages, pa.string()).take(pa.array(w.row[first]))
            yield pa.RecordBatch.from_arrays([own, pa.array(ids.view(np.int64)), pa.array(n)], ["lang", "w1", "a"])

    return texts.mapInArrow(count, "lang string, w1 long, a long").groupBy("lang", "w1").agg(F.sum("a").alias("a"))


def count_pairs(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """(w1, w2, a) of neighbouring words in the set ``frequent``."""

    def found(w: TextWords) -> list[np.ndarray]:
        known = among(frequent, slots(w.ids, np.arange(len(w.ids)), 1))
        at = np.flatnonzero(w.linked[:-1] & known[:-1] & known[1:])
        return [np.stack([w.ids[at], w.ids[at + 1]])]

    return counted(texts, found, 2)


def count_phrases(texts: DataFrame, pairs: Broadcast, growths: list[Growth]) -> DataFrame:
    """(w1, ..., a) of the phrases that ``growths`` ask for and whose neighbours are all in the set ``pairs``.

    Phrases shorter than the longest have 0 for the words they lack.
    """
    width = max(g.size for g in growths)

    def found(w: TextWords) -> list[np.ndarray]:
        near = np.flatnonzero(w.linked)
        linked = np.zeros(len(w.ids), bool)
        linked[near] = among(pairs, slots(w.ids, near, 2))
        parts = []
        for g in growths:
            if len(w.ids) < g.size:
                continue
            run = linked[: len(linked) - g.size + 1].copy()
            for k in range(1, g.size - 1):
                run &= linked[k : len(linked) - g.size + 1 + k]
            at = np.flatnonzero(run)
            wanted = among(g.heads, slots(w.ids, at, g.size - 1))
            if g.tails is not None:
                wanted |= among(g.tails, slots(w.ids, at + 1, g.size - 1))
            at = at[wanted]
            rows = np.zeros((width, len(at)), np.uint64)
            for k in range(g.size):
                rows[k] = w.ids[at + k]
            parts.append(rows)
        return parts

    return counted(texts, found, width)


def counted(texts: DataFrame, found, width: int) -> DataFrame:
    """Sum up the phrases that ``found`` picks from every portion of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for w, _ in text_words(batches):
            held += found(w)
            size += sum(x.shape[1] for x in held[-2:])
            if size >= HELD_PHRASES:
                yield tallied(held, width)
                held, size = [], 0
        if size:
            yield tallied(held, width)

    names = word_columns(width)
    rows = texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "a"]))
    return rows.groupBy(*names).agg(F.sum("a").alias("a"))


def spelled_words(texts: DataFrame, wanted: Broadcast) -> DataFrame:
    """(id, word) of the words in the set ``wanted``, with A-Z as a-z."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for w, _ in text_words(batches):
            at = np.flatnonzero(among(wanted, slots(w.ids, np.arange(len(w.ids)), 1)))
            ids, first = np.unique(w.ids[at], return_index=True)
            start, end = w.spelled
            fresh = [(i, k) for i, k in zip(ids.view(np.int64).tolist(), at[first].tolist()) if i not in seen]
            seen = seen if len(seen) < HELD_PHRASES else set()
            seen.update(i for i, _ in fresh)
            if fresh:
                texts_of = [w.data[start[k] : end[k]].tobytes().lower().decode() for _, k in fresh]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in fresh]), pa.array(texts_of)], ["id", "word"])

    return texts.mapInArrow(spell, "id long, word string").distinct()


# ------------------------------------------------------------------ scores and bounds


def _exact(count: str) -> Column:
    """A count whose products cannot overflow."""
    return F.col(count).cast("decimal(20,0)")


def _share(a: str, l: str, r: str) -> Column:
    """SCALE * a / (l + r), rounded down."""
    return F.expr(f"({SCALE} * cast({a} as decimal(20,0))) div (cast({l} as decimal(20,0)) + cast({r} as decimal(20,0)))")


def score_phrases(phrases: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """Add lang, head (count of the first word), bound, and score, l and r of the lowest-scoring cut.

    ``counts`` holds the counts of shorter phrases by size. Phrases with a part that is not
    among them are left out: they lie below every threshold so far.
    """
    out = phrases
    for k in range(1, size):
        for side, length, first in (("l", k, 1), ("r", size - k, k + 1)):
            names = word_columns(length, first)
            part = counts[length].select(
                *[F.col(a).alias(b) for a, b in zip(word_columns(length), names)],
                F.col("a").alias(f"{side}{k}"),
                *(["lang"] if side == "l" and k == 1 else []),
            )
            out = out.join(part, names)
    cuts = F.array(
        *[F.struct(_share("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, size)]
    )
    return (
        out.withColumn("cut", F.array_min(cuts))
        .withColumn("bound", _share("a", "l1", "a"))
        .select("lang", *word_columns(size), "a", "bound", "cut.score", "cut.l", "cut.r")
    )


def within(column: str) -> Column:
    """Whether a bound or score is at or above this round's threshold and below the last one."""
    return (F.col(column) >= F.col("low")) & (F.col("high").isNull() | (F.col(column) < F.col("high")))


def largest_cover(phrases: DataFrame, longer: DataFrame, size: int, cover: int) -> DataFrame:
    """Leave out phrases that lie inside a longer one with at least ``cover`` percent of their count.

    One word more on either side is enough to look at, as still longer ones are rarer.
    """
    names = word_columns(size)
    sides = [longer.select(*[F.col(b).alias(a) for a, b in zip(names, word_columns(size, first))], F.col("a").alias("most")) for first in (1, 2)]
    most = sides[0].union(sides[1]).groupBy(*names).agg(F.max("most").alias("most"))
    return phrases.join(most, names, "left").where(F.col("most").isNull() | (100 * _exact("most") < cover * _exact("a"))).drop("most")


def mine_collocations(documents: DataFrame, scratch: Scratch, least: int = 30, top: int = 2000, cover: int = 80) -> DataFrame:
    """The first ``top`` phrases of two to four words of every language.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score, by
    score, then a, descending, then phrase. Phrases occur at least ``least`` times within
    pieces between ``.,;:!?`` or line ends. A null lang is ``und``, a null text empty. Phrases
    inside a longer one with ``cover`` percent of their count are left out.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    every = scratch.keep(count_words(texts), "words")
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = every.where(F.col("a") >= least)
    pairs = count_pairs(texts, bits_of(frequent, ["w1"])).where(F.col("a") >= least)
    counts = {1: frequent, 2: scratch.keep(score_phrases(pairs, 2, {1: frequent}), "phrases-2")}
    known = bits_of(counts[2], ["w1", "w2"])
    triples = quads = None
    limits, reach = totals.select("lang", F.lit(None).cast("long").alias("high"), F.lit(False).alias("settled")), 2 * top
    turn = 0
    while True:
        ranked = counts[2].withColumn("_place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"))))
        lower = ranked.where(F.col("_place") == reach).select("lang", F.col("score").alias("_next"))
        low = F.when(F.col("settled"), F.col("high")).otherwise(F.coalesce("_next", F.lit(0)))
        limits = scratch.keep(limits.join(lower, "lang", "left").select("lang", "high", low.alias("low")), f"limits-{turn}")

        near = counts[2].join(limits, "lang")
        grown = count_phrases(
            texts, known, [Growth(3, bits_of(near.where(within("bound")), ["w1", "w2"]), bits_of(near.where(within("score")), ["w1", "w2"]))]
        ).where(F.col("a") >= least)
        triples = merged(triples, grown, 3)
        counts[3] = scratch.keep(score_phrases(triples, 3, counts), f"grown-3-{turn}")

        near = counts[3].join(limits, "lang")
        heads = near.where(within("bound"))
        longest = count_phrases(
            texts,
            known,
            [Growth(4, bits_of(heads, word_columns(3)), bits_of(near.where(within("score")), word_columns(3))), Growth(3, bits_of(heads, ["w2", "w3"]))],
        ).where(F.col("a") >= least)
        longest = scratch.keep(longest, f"grown-4-{turn}")
        triples = scratch.keep(merged(triples, longest.where("w4 = 0").drop("w4"), 3), f"counted-3-{turn}")
        quads = scratch.keep(merged(quads, longest.where("w4 != 0"), 4), f"counted-4-{turn}")
        counts[3] = scratch.keep(score_phrases(triples, 3, counts), f"phrases-3-{turn}")
        fours = score_phrases(quads, 4, counts)

        blank = lambda df, size: df.select("lang", *word_columns(size), *[F.lit(0).cast("long").alias(c) for c in word_columns(4 - size, size + 1)], "a", "score", "l", "r")
        reached = lambda df: df.join(limits, "lang").where(F.col("score") >= F.col("low"))
        kept = [largest_cover(reached(counts[2]), triples, 2, cover), largest_cover(reached(counts[3]), quads, 3, cover), reached(fours)]
        survivors = scratch.keep(reduce(DataFrame.union, [blank(df, size) for size, df in zip((2, 3, 4), kept)]), f"survivors-{turn}")
        number = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
        settled = (F.coalesce("_n", F.lit(0)) >= top) | (F.col("low") == 0)
        limits = limits.join(number, "lang", "left").select("lang", F.col("low").alias("high"), settled.alias("settled"))
        limits = scratch.keep(limits, f"settled-{turn}")
        if limits.where("not settled").isEmpty():
            return report(texts, survivors, totals, top)
        turn, reach = turn + 1, reach * 4


def merged(before: DataFrame | None, now: DataFrame, size: int) -> DataFrame:
    """Counts of this round and earlier ones; a phrase counted twice has the same count."""
    return now if before is None else before.union(now.select(before.columns)).dropDuplicates(word_columns(size))


def report(texts: DataFrame, survivors: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Rank the survivors of each language and spell them out."""
    order = [F.desc("score"), F.desc("a")]
    first = survivors.withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_place") <= top)
    names = word_columns(LONGEST)
    single = reduce(DataFrame.union, [first.select(F.col(c).alias("id")) for c in names])
    spelled = spelled_words(texts, bits_of(single, ["id"]))
    for c in names:
        first = first.join(spelled.select(F.col("id").alias(c), F.col("word").alias(f"{c}_word")), c, "left")
    first = first.withColumn("phrase", F.concat_ws(" ", *[f"{c}_word" for c in names])).join(totals, "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return first.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of every language of ``documents``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return mine_collocations(documents, Scratch(spark, "collocations"))
