"""Score texts with a log-bilinear neural language model trained on the corpus.

The probability of a word is that of its class, given the two words before, times that of
the word within its class, given the same two. Frequent words have vectors of their own, as
context and as output; their number grows with the cube root of the training tokens. They
form classes of about equal use, so that normalising over a class, then over its words,
costs about the square root of normalising over all. Each band of rarer words, the end of
the text and unknown words are classes as well. A rare word's share of its band is that of
its count; as context it has the vector of its band and one of ``CELLS`` hash cells.

The context words' vectors, scaled by position, add up to a query, whose inner product with
an output vector, plus a bias, is a score. Classes and words are both trained with
noise-contrastive estimation on every training text, and scored by batched matrix products.

The word counts behind shares and classes cover the whole training part of the corpus.
They never travel as a whole: texts are kept in blocks of word numbers, each block asks for
the counts of its own distinct words, and gets back just those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.scratch import Scratch
from demand_engine.llm.textarrays import portions, words
from demand_engine.session import table_path

BLOCK_TEXT_BYTES = 32 << 20
#: Words with vectors of their own, for each unit of the cube root of the training tokens.
WORDS_PER_ROOT = 64
#: Bands of rare words: one for each count up to 8, then one for each doubling.
BANDS = 40
SINGLE_COUNTS = 8
CELLS = 256
BEGIN, END, UNKNOWN, FIRST_RARE = 0, 1, 2, 3
FIRST_WORD = FIRST_RARE + BANDS * CELLS
FIRST_GROUP = FIRST_RARE + BANDS
DIMENSIONS = 16
NOISE = 16
WORD_NOISE = 4
BATCH = 8192
SCORED_AT_ONCE = 1 << 16
SCORES_AT_ONCE = 1 << 17


def number_words(documents: DataFrame, held_out: Column) -> DataFrame:
    """Texts as numbers into the distinct words of their block, and one row per block with those words.

    Text rows: block, doc_id, held_out, numbers (bytes of uint32). Word rows: block, words,
    and how often each occurs in the block's training texts.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "doc_id", "held_out", "numbers", "words", "counts"]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        task, made = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32, 0
        for batch in batches:
            for row, end, _, _ in portions(batch.column(1), BLOCK_TEXT_BYTES):
                part = batch.slice(row, end - row)
                # Each portion is reduced to its distinct words at once, so the block's hashes never lie in memory together.
                sets, places, sizes = [], [], []
                for _, _, data, offsets in portions(part.column(1)):
                    w = words(data, offsets)
                    own, place = np.unique(w.hash, return_inverse=True)
                    sets.append(own)
                    places.append(place.astype(np.uint32))
                    sizes.append(np.diff(w.first))
                size = np.concatenate(sizes)
                distinct = np.unique(np.concatenate(sets))
                places = [np.searchsorted(distinct, own).astype(np.uint32)[place] for own, place in zip(sets, places)]
                count = sum(np.bincount(p, minlength=len(distinct)) for p in places)
                order = np.argsort(-count, kind="stable")
                place = np.empty(len(order), np.uint32)
                place[order] = np.arange(len(order), dtype=np.uint32)
                numbers = np.concatenate([place[p] for p in places])
                out = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                train = np.bincount(numbers[np.repeat(~out, size)], minlength=len(order))
                stops = np.concatenate([[0], np.cumsum(size)])
                block = task + made
                made += 1
                texts = [numbers[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]
                n = len(texts)
                columns = [np.full(n, block), part.column(0), part.column(2), texts, [None] * n, [None] * n]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names)
                values = [[block], [None], [None], [None], [distinct[order].view(np.int64)], [train]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(values, kinds)], names)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return texts.mapInArrow(
        number, "block long, doc_id long, held_out boolean, numbers binary, words array<long>, counts array<long>"
    )


def band(count: np.ndarray) -> np.ndarray:
    """Band of a rare word that occurs ``count`` times, from 0."""
    doubling = SINGLE_COUNTS - 4 + np.frexp(np.maximum(count - 1, 0).astype(float))[1]
    return np.where(count <= SINGLE_COUNTS, np.maximum(count - 1, 0), np.minimum(doubling, BANDS - 1))


@dataclass
class Vocabulary:
    """Totals of the training part, and the words with vectors of their own, most frequent first.

    Token codes are BEGIN, END, UNKNOWN, a band and cell for rare words, and ``FIRST_WORD``
    plus rank for the others. Classes are the first three, the bands, and groups of words.
    """

    tokens: int
    distinct: int
    texts: int
    words: np.ndarray
    word_tokens: np.ndarray
    rare_tokens: np.ndarray

    def __post_init__(self) -> None:
        groups = math.ceil(math.sqrt(len(self.words)))
        before = np.cumsum(self.word_tokens) - self.word_tokens
        group = np.unique(before * groups // max(int(self.word_tokens.sum()), 1), return_inverse=True)[1]
        #: First word of every group, and the end.
        self.edges = np.concatenate([np.flatnonzero(np.diff(group, prepend=-1)), [len(group)]])
        self.class_of = np.concatenate([[BEGIN, END, UNKNOWN], FIRST_RARE + np.repeat(np.arange(BANDS), CELLS), FIRST_GROUP + group])
        group_tokens = np.bincount(group, weights=self.word_tokens)
        #: Tokens of each class; an unknown word counts once.
        self.class_tokens = np.concatenate([[0, self.texts, 1], self.rare_tokens, group_tokens])
        self.word_share = self.word_tokens / group_tokens[group]
        self.by_hash = np.argsort(self.words)

    @property
    def code_type(self) -> type:
        return np.uint16 if len(self.class_of) <= 1 << 16 else np.uint32

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.tokens + self.distinct + 1))

    def codes(self, word: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Codes of words that occur in training."""
        found = FIRST_RARE + band(count) * CELLS + (word % np.uint64(CELLS)).astype(np.int64)
        if len(self.words):
            at = self.by_hash[np.minimum(np.searchsorted(self.words, word, sorter=self.by_hash), len(self.words) - 1)]
            found = np.where(self.words[at] == word, FIRST_WORD + at, found)
        return found


def gather_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Totals of ``counts`` (word, count > 0), with one end for each of the training ``texts``."""
    level = F.when(F.col("count") <= SINGLE_COUNTS, F.col("count") - 1).otherwise(
        F.least(F.length(F.bin(F.col("count") - 1)) + SINGLE_COUNTS - 4, F.lit(BANDS - 1))
    )
    bands = counts.groupBy(level.alias("level")).agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()
    tokens = int(sum(r["tokens"] for r in bands))
    top = counts.orderBy(F.desc("count"), "word").limit(math.ceil(WORDS_PER_ROOT * tokens ** (1 / 3))).toPandas()
    word_tokens = top["count"].to_numpy(np.int64)
    rare = np.zeros(BANDS)
    for r in bands:
        rare[int(r["level"])] = r["tokens"]
    rare -= np.bincount(band(word_tokens), weights=word_tokens, minlength=BANDS)
    distinct = sum(r["words"] for r in bands) + (texts > 0)
    return Vocabulary(tokens + texts, distinct, texts, top["word"].to_numpy(np.int64).view(np.uint64), word_tokens, rare)


CODED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, share_score double, codes binary"


def encode(numbered: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as a sequence of codes, with everything that does not depend on its contexts."""
    asked = numbered.where("words is not null").select(F.col("block").alias("of"), F.posexplode("words").alias("place", "word"))
    answered = asked.join(counts, "word").select("of", "place", "word", "count")

    def fill(texts: pa.Table, known: pa.Table) -> pa.Table:
        numbers = [np.frombuffer(x, np.uint32) for x in texts.column("numbers").to_pylist()]
        place = known.column("place").to_numpy()
        size = max([int(place.max(initial=-1)) + 1, *(int(n.max(initial=0)) + 1 for n in numbers)])
        count = np.zeros(size, np.int64)
        count[place] = known.column("count").to_numpy()
        code = np.full(size, UNKNOWN, vocabulary.code_type)
        code[place] = vocabulary.codes(known.column("word").to_numpy().view(np.uint64), count[place])
        rare = (code >= FIRST_RARE) & (code < FIRST_WORD)
        share = np.zeros(size)
        share[rare] = np.log10(count[rare] / vocabulary.class_tokens[vocabulary.class_of[code[rare]]])
        base, end = vocabulary.base(count), float(vocabulary.base(np.array([vocabulary.texts]))[0])
        stop = np.array([END], vocabulary.code_type).tobytes()
        columns = [
            texts.column("doc_id"),
            texts.column("held_out"),
            pa.array([len(n) + 1 for n in numbers], pa.int64()),
            pa.array([int((count[n] > 0).sum()) + (vocabulary.texts > 0) for n in numbers], pa.int64()),
            pa.array([float(base[n].sum()) + end for n in numbers], pa.float64()),
            pa.array([float(share[n].sum()) for n in numbers], pa.float64()),
            pa.array([code[n].tobytes() + stop for n in numbers], pa.binary()),
        ]
        return pa.table(columns, names=[c.split()[0] for c in CODED.split(", ")])

    texts = numbered.where("numbers is not null").select("block", "doc_id", "held_out", "numbers")
    return texts.groupBy("block").cogroup(answered.groupBy("of")).applyInArrow(fill, CODED)


def without_itself(codes: np.ndarray) -> np.ndarray:
    """Codes of training tokens as if the occurrence at hand were not counted.

    So words seen once stand for unknown ones, and the model learns where new words occur.
    """
    few = (codes >= FIRST_RARE) & (codes < FIRST_RARE + SINGLE_COUNTS * CELLS)
    return np.where(few, np.maximum(codes.astype(np.int64) - CELLS, UNKNOWN), codes)


def contexts(sequences: list[bytes], code_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens, the two before each (BEGIN at the start), and where texts begin."""
    begin = np.array([BEGIN, BEGIN], code_type).tobytes()
    joined = np.frombuffer(begin.join([b"", *sequences]), code_type)
    sizes = np.array([len(s) // np.dtype(code_type).itemsize for s in sequences], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    at = np.arange(int(sizes.sum())) + np.repeat(2 * np.arange(1, len(sequences) + 1), sizes)
    return joined[at], joined[at - 1], joined[at - 2], first


@dataclass
class LogBilinear:
    """Context vectors of codes, their scaling by position, and output vectors and biases of classes and words."""

    context: np.ndarray
    position: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, seed: int = 11) -> LogBilinear:
        rng = np.random.default_rng(seed)
        draw = lambda rows: rng.normal(0, 0.1, (rows, DIMENSIONS)).astype(np.float32)
        return cls(
            draw(len(vocabulary.class_of)),
            np.ones((2, DIMENSIONS), np.float32),
            draw(len(vocabulary.class_tokens)),
            np.log(noise_share(vocabulary)).astype(np.float32),
            draw(len(vocabulary.words)),
            np.log(vocabulary.word_share).astype(np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.position, self.classes, self.class_bias, self.words, self.word_bias]

    def copy(self) -> LogBilinear:
        return LogBilinear(*(p.copy() for p in self.parts()))

    def query(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.context[one] * self.position[0] + self.context[two] * self.position[1]

    def log_probabilities(self, vocabulary: Vocabulary, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 P(target | one before, two before); for rare words, that of their band."""
        query, kind = self.query(one, two), vocabulary.class_of[target]
        possible = np.where(vocabulary.class_tokens > 0, self.class_bias, -np.inf).astype(np.float32)
        found = chosen(query, self.classes, possible, kind)
        order = sorting(kind)
        stops = np.searchsorted(kind[order], FIRST_GROUP + np.arange(len(vocabulary.edges)))
        for group in np.flatnonzero(np.diff(stops)):
            a, b = vocabulary.edges[group : group + 2]
            if b - a > 1:
                at = order[stops[group] : stops[group + 1]]
                found[at] += chosen(query[at], self.words[a:b], self.word_bias[a:b], target[at].astype(np.int64) - FIRST_WORD - a)
        return found / math.log(10)


def chosen(query: np.ndarray, output: np.ndarray, bias: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Natural log of the normalised probability of each query's ``choice`` among the rows of ``output``."""
    found, step = np.empty(len(query)), max(SCORES_AT_ONCE // len(bias), 1)
    for at in range(0, len(query), step):
        score = query[at : at + step] @ output.T
        score += bias
        score -= score.max(1, keepdims=True)
        picked = score[np.arange(len(score)), choice[at : at + step]]
        found[at : at + step] = picked - np.log(np.exp(score, out=score).sum(1))
    return found


def noise_share(vocabulary: Vocabulary) -> np.ndarray:
    """Share of each class among the training tokens as ``without_itself`` has them."""
    tokens = vocabulary.class_tokens.astype(float)
    few = slice(FIRST_RARE, FIRST_RARE + SINGLE_COUNTS)
    tokens[UNKNOWN : FIRST_RARE + SINGLE_COUNTS] = [*tokens[few], 0]
    tokens += 1
    return tokens / tokens.sum()


def sorting(index: np.ndarray) -> np.ndarray:
    """Stable order of small whole numbers; NumPy sorts those of 16 bits by radix."""
    return np.argsort(index.astype(np.uint16) if index.max(initial=0) < 1 << 16 else index, kind="stable")


def grouped_sums(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``index`` and the sums of their ``rows``."""
    order = sorting(index)
    index = index[order]
    starts = np.flatnonzero(np.diff(index, prepend=-1))
    return index[starts], np.add.reduceat(rows[order], starts, axis=0)


class Trainer:
    """Noise-contrastive estimation with Adagrad, changing ``model`` in place.

    Each batch tells the classes of its tokens apart from ``NOISE`` classes drawn by their
    share, and each token's word from ``WORD_NOISE`` words drawn evenly from its class.
    """

    def __init__(self, model: LogBilinear, vocabulary: Vocabulary, seed: int, rate: float = 0.1):
        self.model, self.vocabulary, self.rate = model, vocabulary, rate
        self.rng = np.random.default_rng(seed)
        self.share = noise_share(vocabulary)
        self.seen = [np.full(p.shape, 1.0, np.float32) for p in model.parts()]
        #: How often each row was trained, as its weight in a mean of several models.
        self.uses = [np.full(len(p), 1e-6) for p in model.parts()]

    def step(self, part: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        p, s = self.model.parts()[part], self.seen[part]
        total = s[rows] + gradient * gradient
        s[rows] = total
        p[rows] -= self.rate * gradient / np.sqrt(total)

    def learn(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        for begin in range(0, len(target), BATCH):
            self.learn_batch(*(x[begin : begin + BATCH].astype(np.int64) for x in (target, one, two)))
        for part, codes in ((0, np.concatenate([one, two])), (4, target[target >= FIRST_WORD].astype(np.int64) - FIRST_WORD)):
            self.uses[part] += np.bincount(codes, minlength=len(self.uses[part]))
        self.uses[5] = self.uses[4]
        for part in (1, 2, 3):
            self.uses[part] += len(target)

    def learn_batch(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        model, v = self.model, self.vocabulary
        order = sorting(v.class_of[target])
        target, one, two = target[order], one[order], two[order]
        kind, query = v.class_of[target], model.query(one, two)
        drawn = self.rng.choice(len(self.share), NOISE, p=self.share)
        noise_log = np.log(NOISE * self.share).astype(np.float32)
        out, fakes = model.classes[kind], model.classes[drawn]
        real = sigmoid(np.einsum("ij,ij->i", query, out) + model.class_bias[kind] - noise_log[kind]) - 1
        fake = sigmoid(query @ fakes.T + model.class_bias[drawn] - noise_log[drawn])
        to_query = real[:, None] * out + fake @ fakes
        rows, sums = grouped_sums(
            np.concatenate([kind, drawn]),
            np.concatenate([np.column_stack([real[:, None] * query, real]), np.column_stack([fake.T @ query, fake.sum(0)])]),
        )
        self.step(2, rows, sums[:, :-1])
        self.step(3, rows, sums[:, -1])

        begin = int(np.searchsorted(kind, FIRST_GROUP))
        if begin < len(kind):
            to_query[begin:] += self.learn_words(target[begin:] - FIRST_WORD, kind[begin:] - FIRST_GROUP, query[begin:])
        by_position = [np.einsum("ij,ij->j", to_query, model.context[c]) for c in (one, two)]
        rows, sums = grouped_sums(np.concatenate([one, two]), np.concatenate([to_query * model.position[0], to_query * model.position[1]]))
        self.step(0, rows, sums)
        self.step(1, np.arange(2), np.array(by_position) / len(target))

    def learn_words(self, word: np.ndarray, group: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Train words within their groups, sorted by ``group``; returns the gradient of ``query``."""
        model, edges = self.model, self.vocabulary.edges
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        first, size = edges[group[starts]], edges[group[starts] + 1] - edges[group[starts]]
        drawn = first[:, None] + (self.rng.random((len(starts), WORD_NOISE)) * size[:, None]).astype(np.int64)
        tokens = np.diff(starts, append=len(group))
        noise_log = np.repeat(np.log(WORD_NOISE / size).astype(np.float32), tokens)
        out, fakes = model.words[word], np.repeat(model.words[drawn], tokens, axis=0)
        real = sigmoid(np.einsum("ij,ij->i", query, out) + model.word_bias[word] - noise_log) - 1
        score = np.einsum("ikj,ij->ik", fakes, query)
        fake = sigmoid(score + np.repeat(model.word_bias[drawn], tokens, axis=0) - noise_log[:, None])
        to_fakes = np.add.reduceat(fake[:, :, None] * query[:, None, :], starts, axis=0)
        rows, sums = grouped_sums(
            np.concatenate([word, drawn.ravel()]),
            np.concatenate([
                np.column_stack([real[:, None] * query, real]),
                np.column_stack([to_fakes.reshape(-1, DIMENSIONS), np.add.reduceat(fake, starts, axis=0).ravel()]),
            ]),
        )
        self.step(4, rows, sums[:, :-1])
        self.step(5, rows, sums[:, -1])
        return real[:, None] * out + np.einsum("ik,ikj->ij", fake, fakes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(coded: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on all training texts: each task on its own, from a common start, then the mean of all.

    A first pass over a sixteenth of the texts gives that start. Rows of the model are
    weighted by how often a task trained them.
    """
    model = LogBilinear.start(vocabulary)
    texts = coded.where("not held_out")
    for part in (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0), texts):
        start = model

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = None
            for batch in batches:
                trainer = trainer or Trainer(start.copy(), vocabulary, TaskContext.get().partitionId())
                for at in range(0, batch.num_rows, 1000):
                    target, one, two, _ = contexts(batch.column(0).slice(at, 1000).to_pylist(), vocabulary.code_type)
                    trainer.learn(*(without_itself(c) for c in (target, one, two)))
            if trainer:
                sums = [p.T * u for p, u in zip(trainer.model.parts(), trainer.uses)]
                values = np.concatenate([x.ravel() for x in (*sums, *trainer.uses)])
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["sums"])

        sums = part.select("codes").mapInArrow(learn, "sums binary").rdd.map(lambda r: np.frombuffer(bytes(r[0])))
        sizes = [p.size for p in start.parts()] + [len(p) for p in start.parts()]
        total = sums.treeAggregate(np.zeros(sum(sizes)), lambda x, y: x + y, lambda x, y: x + y)
        if total.any():
            found = np.split(total, np.cumsum(sizes)[:-1])
            means = [(x.reshape(p.T.shape) / u).T for x, u, p in zip(found[:6], found[6:], start.parts())]
            model = LogBilinear(*(np.ascontiguousarray(m, np.float32) for m in means))
    return model


def score_texts(documents: DataFrame, held_out: Column, scratch: Scratch) -> DataFrame:
    """Log10 probabilities of every text in ``documents`` (doc_id, text), learnt from those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (each token by its smoothed count alone) and score
    (the model's). A null ``held_out`` counts as false. Null and empty texts consist of their end. Without training texts every
    word is unknown.
    """
    numbered = scratch.keep(number_words(documents, held_out), "numbered")
    counts = (
        numbered.where("words is not null")
        .select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
        .where("n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )
    counts = scratch.keep(counts, "counts")
    vocabulary = gather_vocabulary(counts, numbered.where("numbers is not null and not held_out").count())
    coded = scratch.keep(encode(numbered, counts, vocabulary), "coded")
    model = fit(coded, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                *codes, first = contexts(part.column("codes").to_pylist(), vocabulary.code_type)
                spans = range(0, len(codes[0]), SCORED_AT_ONCE)
                each = [model.log_probabilities(vocabulary, *(c[a : a + SCORED_AT_ONCE] for c in codes)) for a in spans]
                found = np.add.reduceat(np.concatenate(each), first)
                columns = [*part.columns[:4], pa.array(np.full(len(first), vocabulary.tokens)), part.column("base_score")]
                total = pa.array(found + part.column("share_score").to_numpy())
                yield pa.RecordBatch.from_arrays([*columns, total], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return coded.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by a checksum of doc_id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")), held_out, Scratch(spark, "language-model"))
