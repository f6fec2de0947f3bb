"""Language identification by multinomial naive Bayes over hashed character n-grams.

Runs of one to four characters of the lower-case text are hashed into a fixed number of
bins. Training sums the bins of each language over all labelled texts; the table of
log-probabilities, bins times languages, goes to every task. A text's score for a language
is the sum over its runs, taken for a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.textarrays import portions
from demand_engine.session import table_path

BINS = 1 << 16
LONGEST_RUN = 4
#: Added to every bin's count.
SMOOTHING = 0.5
UNKNOWN = "und"
PORTION = 1 << 20
_STEPS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]


@dataclass
class LanguageModel:
    """Log-probabilities of every bin and of each language as a whole."""

    languages: list[str]
    bins: np.ndarray
    prior: np.ndarray


def run_bins(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of all runs that begin at each character of the joined texts, and where each text begins and ends."""
    lowered = [f" {t.lower()} " for t in texts]
    gap = " " * LONGEST_RUN
    codes = np.frombuffer((gap.join(lowered) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) for t in lowered])
    start = np.concatenate([[0], np.cumsum(size + LONGEST_RUN)[:-1]])
    total = len(codes) - LONGEST_RUN + 1
    bins, run = np.empty((LONGEST_RUN, total), np.int32), np.zeros(total, np.uint32)
    for k, step in enumerate(_STEPS):
        run = (run + codes[k : k + total] + np.uint32(k + 1)) * step
        run ^= run >> np.uint32(15)
        bins[k] = run & np.uint32(BINS - 1)
    return bins, start, start + size


def text_portions(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of the batches of about a megabyte of text, with their texts; a null one is empty."""
    for batch in batches:
        for row, end, _, _ in portions(batch.column(column), PORTION):
            part = batch.slice(row, end - row)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) with a lang and a letter in the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part, texts in text_portions(batches, 0):
            bins, start, end = run_bins(texts)
            for a, b, lang in zip(start.tolist(), end.tolist(), part.column(1).to_pylist()):
                own = sums.setdefault(lang, np.zeros(BINS + 1, np.int64))
                own[BINS] += 1
                if b - a > BINS // 8:
                    own[:BINS] += np.bincount(bins[:, a:b].ravel(), minlength=BINS)
                else:
                    np.add.at(own, bins[:, a:b].ravel(), 1)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bin", "n"])

    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sums = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums.column("lang").to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((BINS + 1, len(languages)))
    table[sums.column("bin").to_numpy(), [place[x] for x in sums.column("lang").to_pylist()]] = sums.column("n").to_numpy()
    counts, texts = table[:BINS] + SMOOTHING, table[BINS]
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(texts / max(texts.sum(), 1)))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Give lang_pred and score, the probability of that language, in place of the column text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    nothing was learned. Ties go to the first language by name.
    """
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast((model.languages, model.bins, model.prior))
    columns = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = documents.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, prior = table.value
        for part, texts in text_portions(batches, 0):
            named, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = np.flatnonzero(part.column(1).to_numpy(zero_copy_only=False)) if languages else []
            if len(known):
                bins, start, end = run_bins([texts[i] for i in known])
                edges = np.stack([start, end], axis=1).ravel()
                total = np.tile(prior, (len(known), 1))
                for i in range(len(languages)):
                    own = np.ascontiguousarray(weights[:, i])
                    runs = own[bins[0]].astype(np.float64)
                    for row in bins[1:]:
                        runs += own[row]
                    total[:, i] += np.add.reduceat(runs, edges)[::2]
                best = total.argmax(1)
                sure[known] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                for i, k in zip(known.tolist(), best.tolist()):
                    named[i] = languages[k]
            yield pa.RecordBatch.from_arrays([*part.columns[2:], pa.array(named, pa.string()), pa.array(sure)], names=[*columns, "lang_pred", "score"])

    return documents.select("text", readable.alias("_readable"), *columns).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out quarter."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    rows = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_languages(rows.where("not held_out"))
    return predict_languages(rows.drop("lang"), model)
