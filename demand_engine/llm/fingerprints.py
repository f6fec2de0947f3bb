"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash; of each window of ``WINDOW``
successive hashes the smallest is kept with its position, the rightmost of equals. Two
texts that share a passage of at least ``GRAM + WINDOW - 1`` characters share a kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.llm.textarrays import BLOCK_BYTES, mix, powers

#: Texts that share 40 characters share a hash; about one run in 13 is kept.
GRAM = 16
WINDOW = 25
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` code points, as 32 high bits."""
    total = len(codes) - gram + 1
    parts = []
    for a in range(0, total, BLOCK_BYTES):
        b = min(total, a + BLOCK_BYTES)
        run = codes[a : b + gram - 1].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0x2545F4914F6CDD1D)
        power, inverse = powers(len(run))
        sums = np.zeros(len(run) + 1, np.uint64)
        np.cumsum(run * power, out=sums[1:])
        parts.append(mix((sums[gram:] - sums[:-gram]) * inverse[: b - a]) & ~_LOW)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, by position.

    A text shorter than ``gram`` is one run; one with fewer runs than a window keeps its
    smallest; an empty text keeps nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    key = gram_hashes(codes, min(gram, len(codes)))
    key |= _LOW - np.arange(len(key), dtype=np.uint64)
    size = min(window, len(key))
    low, span = key, 1
    while 2 * span <= size:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < size:
        low = np.minimum(low[: len(low) - (size - span)], low[size - span :])
    fresh = np.ones(len(low), bool)
    np.not_equal(low[1:], low[:-1], out=fresh[1:])
    kept = low[fresh]
    return (kept >> np.uint64(32)).astype(np.uint32), (_LOW - (kept & _LOW)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' distinct hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def spelled(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: 8 hex digits of hash and 8 of position for each kept run."""
    return np.stack([hashes, positions], axis=1).astype(">u4").tobytes().hex()


def fingerprint_documents(documents: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """(doc_id, hashes, positions) of every document; null and empty texts have empty lists."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t or "", gram, window) for t in batch.column(1).to_pylist()]
            lists = [pa.array([f[k].astype(np.int64) for f in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "hashes", "positions"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, hashes array<long>, positions array<long>"
    )


def compare_versions(texts: DataFrame, others: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint ``text`` and compare it with the texts in the columns ``others``.

    Returns doc_id, n_chars, fingerprint, and for every other column c the text's
    ``c_sha256`` and ``c_fingerprint`` and the likeness ``near_c`` of the latter to that of
    ``text``. Null texts count as empty. Texts that repeat from row to row are
    fingerprinted once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            text = text or ""
            if text not in recent:
                if len(recent) > 2 * len(others):
                    del recent[next(iter(recent))]
                recent[text] = winnow(text, gram, window)
            return recent[text]

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns = [c.to_pylist() for c in part.columns[1:]]
                rows = []
                for text, *rest in zip(*columns):
                    first = of(text)
                    values = [len(text or ""), spelled(*first)]
                    for other in rest:
                        found = of(other)
                        digest = hashlib.sha256((other or "").encode("utf-8", "surrogatepass")).hexdigest()
                        values += digest, spelled(*found), likeness(first[0], found[0])
                    rows.append(values)
                arrays = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names)

    names = ["doc_id", "n_chars", "fingerprint"]
    names += [n for c in others for n in (f"{c}_sha256", f"{c}_fingerprint", f"near_{c}")]
    kinds = ["long", "long", "string", *("string", "string", "double") * len(others)]
    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others).mapInArrow(
        compare, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    )
