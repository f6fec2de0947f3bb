"""Toxic documents by a chain of linear classifiers.

The chain predicts one labelled category after another. Each model is a logistic
regression on the presence of words, a few figures on the text's make-up, and the
probabilities of the categories before it. Those come from out-of-fold predictions in
training, so a later model never sees an earlier model's view of its own training rows.

The models are fitted on at most ``TRAINING_ROWS`` labelled documents; every document is
scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.textarrays import portions, words
from demand_engine.session import table_path

TRAINING_ROWS = 12_000
#: Words kept as features, those that tell the labels apart best.
FEATURE_WORDS = 1000
FOLDS = 5
CATEGORIES = ("low_quality", "toxic")
FIGURES = 5

#: Letters, digits and all non-ASCII bytes belong to words; everything else parts them.
_PARTS_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_SPACE = np.array([b == 32 or 9 <= b < 14 for b in range(256)])


@dataclass
class Chain:
    """Fitted models: feature words (ascending hashes), scaling, and weights by category."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    threshold: float


def read_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the text each belongs to, and the figures of each text."""
    w = words(data, offsets, _PARTS_WORDS)
    counts = np.diff(w.first)
    size = np.diff(offsets)
    total = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets])
    letters, digits, blanks = total(_LETTER), total(_DIGIT), total(_SPACE)
    seen = np.maximum(size - blanks, 1)
    figures = np.stack(
        [
            np.log1p(counts),
            letters / np.maximum(counts, 1),
            digits / seen,
            (size - blanks - letters - digits) / seen,
            blanks / np.maximum(size, 1),
        ],
        axis=1,
    )
    return w.hash, np.repeat(np.arange(len(counts)), counts), figures


def design(vocabulary: np.ndarray, hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Presence of each vocabulary word in each text."""
    x = np.zeros((texts, len(vocabulary)), np.float32)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        x[owner[known], at[known]] = 1
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray | None = None, penalty: float = 1.0, steps: int = 250) -> np.ndarray:
    """Weights and intercept (last) by accelerated gradient descent with an L2 penalty.

    ``rows`` marks the rows to learn from; the matrix is never copied.
    """
    use = np.ones(len(x), np.float32) if rows is None else rows.astype(np.float32)
    v = np.ones(x.shape[1] + 1, np.float32)
    top = 1.0
    for _ in range(12):
        r = (x @ v[:-1] + v[-1]) * use
        v = np.append(x.T @ r, r.sum())
        top = float(np.linalg.norm(v)) + 1e-12
        v /= top
    rate = 1 / (0.27 * top + penalty)
    hold = np.append(np.full(x.shape[1], penalty, np.float32), np.float32(0))
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for t in range(steps):
        r = (apply_linear(ahead, x) - y) * use
        new = ahead - np.float32(rate) * (np.append(x.T @ r, r.sum()) + hold * ahead)
        ahead = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return w


def apply_linear(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])


def choose_words(every: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The ``FEATURE_WORDS`` words whose presence departs most from any label's share."""
    words_, index, df = np.unique(every, return_inverse=True, return_counts=True)
    score = np.zeros(len(words_))
    for y in labels.T:
        p = y.mean() if len(y) else 0.0
        hits = np.bincount(index, weights=y[owner], minlength=len(words_))
        score = np.maximum(score, np.abs(hits - p * df) / np.sqrt(np.maximum(df * p * (1 - p), 1e-9) + 1))
    score[df < 3] = 0
    chosen = np.sort(np.argsort(-score, kind="stable")[:FEATURE_WORDS])
    return words_[chosen[score[chosen] > 0]]


def fit_chain(hashes: list[np.ndarray], figures: np.ndarray, labels: np.ndarray, categories: tuple[str, ...]) -> Chain:
    """Fit the chain on texts given as distinct word hashes, with one label column per category."""
    texts = len(hashes)
    owner = np.repeat(np.arange(texts, dtype=np.int32), [len(h) for h in hashes])
    every = np.concatenate(hashes) if texts else np.zeros(0, np.uint64)
    vocabulary = choose_words(every, owner, labels)
    centre, scale = (figures.mean(0), figures.std(0) + 1e-6) if texts else (np.zeros(FIGURES), np.ones(FIGURES))
    x = np.column_stack([design(vocabulary, every, owner, texts), ((figures - centre) / scale).astype(np.float32)])
    fold = np.random.default_rng(0).permutation(texts) % FOLDS
    weights, apart = [], np.zeros(texts, np.float32)
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        apart = np.zeros(texts, np.float32)
        for f in range(FOLDS):
            apart[fold == f] = apply_linear(fit_logistic(x, y, fold != f), x)[fold == f]
        x = np.column_stack([x, apart])
    return Chain(categories, vocabulary, centre, scale, weights, best_threshold(apart, labels[:, -1]))


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1 on out-of-fold probabilities, midway to the next lower one."""
    if not y.any():
        return 1.0
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    at = int(f1.argmax())
    below = p[order[at + 1]] if at + 1 < len(p) else 0.0
    return float((p[order[at]] + below) / 2)


def predict(chain: Chain, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Probabilities of each category for the texts laid out by ``offsets``."""
    hashes, owner, figures = read_texts(data, offsets)
    x = np.column_stack([design(chain.vocabulary, hashes, owner, len(figures)), (figures - chain.centre) / chain.scale])
    found = []
    for w in chain.weights:
        found.append(apply_linear(w, x))
        x = np.column_stack([x, found[-1]])
    return found


def is_toxic(chain: Chain, found: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """Whether the last category reaches the threshold; never so for an empty text."""
    return (found[-1] >= chain.threshold) & (np.diff(offsets) > 0)


def train_chain(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...], rows: int = TRAINING_ROWS) -> Chain:
    """Fit a chain on up to ``rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` holds doc_id and one 0/1 column per category; rows with a null label are
    left out.
    """
    full = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories).dropDuplicates(["doc_id"])
    drawn = full.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in portions(batch.column(1)):
                hashes, owner, figures = read_texts(data, offsets)
                cuts = np.searchsorted(owner, np.arange(end - row + 1))
                distinct = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(distinct, pa.binary()), pa.array(list(figures), pa.list_(pa.float64()))],
                    ["doc_id", "hashes", "figures"],
                )

    # At most ``rows`` ids: small enough to send everywhere.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
    measured = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, hashes binary, figures array<double>"
    )
    found = measured.join(F.broadcast(drawn), "doc_id").orderBy("doc_id").toPandas()
    figures = np.stack(found["figures"].to_numpy()) if len(found) else np.zeros((0, FIGURES))
    y = found[list(categories)].to_numpy(np.float32).reshape(len(found), len(categories))
    return fit_chain([np.frombuffer(h, np.uint64) for h in found["hashes"]], figures, y, categories)


def score_documents(documents: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, one probability per category, is_toxic) for every document.

    ``is_toxic`` says that the last category reaches the chain's threshold. Null and empty
    texts are never toxic.
    """
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in portions(batch.column(1)):
                found = predict(chain, data, offsets)
                toxic = is_toxic(chain, found, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *(pa.array(p, pa.float64()) for p in found), pa.array(toxic)],
                    ["doc_id", *names, "is_toxic"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, ", ".join(["doc_id long", *(f"{n} double" for n in names), "is_toxic boolean"])
    )


def _chain_of_labels(spark: SparkSession, documents: DataFrame, data_dir: str) -> Chain:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_chain(documents, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and the toxic flag of every row of ``documents``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return score_documents(documents, _chain_of_labels(spark, documents, data_dir))


def without_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without the rows whose text the chain finds toxic; all others stay as they are."""
    chain = _chain_of_labels(spark, spark.read.parquet(table_path(data_dir, "documents")), data_dir)
    at = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in portions(batch.column(at)):
                yield batch.slice(row, end - row).filter(pa.array(~is_toxic(chain, predict(chain, data, offsets), offsets)))

    return documents.mapInArrow(clean, documents.schema)
