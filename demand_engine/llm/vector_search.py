"""Nearest vectors by randomly rotated one-bit codes.

Vectors are dealt to cells around centroids fitted on a bounded sample. Inside its cell a
vector is stored as one bit per dimension of its randomly rotated offset from the centroid,
with two scalars: the offset's length and its inner product with its own code. From these
the distance to a query is estimated, with an error bound; only vectors whose lower bound
beats the best exact distances found so far are compared in full.

How many cells a query visits is set from the sample: enough that ``SAMPLE_RECALL`` of the
true neighbours inside the sample lie in visited cells. Every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.llm.runs import runs_of_equal
from demand_engine.llm.scratch import Scratch
from demand_engine.session import table_path

#: Rows that centroids and the number of visited cells are fitted on.
SAMPLE_ROWS = 20_000
SAMPLE_RECALL = 0.98
CELL_ROWS = 256
MOST_CELLS = 1024
PART_ROWS = 4096
#: Error bounds hold with about this many standard deviations.
BOUND = 2.5


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def fit_cells(sample: np.ndarray, cells: int, k: int, seed: int = 7) -> tuple[np.ndarray, int]:
    """Centroids of ``sample`` by k-means, and how many cells a query must visit."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(10):
        cell = squared(sample, centroids).argmin(1)
        count = np.bincount(cell, minlength=cells)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, sample)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    cell = squared(sample, centroids).argmin(1)
    probe = rng.choice(len(sample), min(len(sample), 500), replace=False)
    distance = squared(sample[probe], sample)
    distance[np.arange(len(probe)), probe] = np.inf
    near = np.argsort(distance, axis=1)[:, : min(k, len(sample) - 1)]
    place = np.argsort(np.argsort(squared(sample[probe], centroids), axis=1), axis=1)
    needed = np.take_along_axis(place, cell[near], axis=1).ravel()
    return centroids, int(np.quantile(needed, SAMPLE_RECALL)) + 1 if len(needed) else 1


def encode(vectors: np.ndarray, centroid: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of rotated offsets, the offsets' lengths, and their agreement with the code."""
    offset = (vectors - centroid) @ rotation
    length = np.sqrt((offset * offset).sum(1))
    agree = np.abs(offset).sum(1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return np.packbits(offset > 0, axis=1), length, np.where(length > 0, agree, 1.0)


def nearest_in_part(
    query: np.ndarray, skip: int, k: int, ids: np.ndarray, vectors: np.ndarray, signs: np.ndarray,
    length: np.ndarray, agree: np.ndarray, centroid: np.ndarray, rotation: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest ids and exact distances in one part, opening few vectors in full."""
    turned = (query - centroid) @ rotation
    reach = np.sqrt((turned * turned).sum())
    dims = len(turned)
    inner = signs @ turned.astype(np.float32) / np.sqrt(dims) / agree
    error = BOUND * reach * np.sqrt(np.maximum(1 - agree * agree, 0)) / agree / np.sqrt(max(dims - 1, 1)) + 1e-5 * reach
    base = length * length + reach * reach
    low = base - 2 * length * (inner + error)
    low[ids == skip] = np.inf
    order = np.argsort(base - 2 * length * inner + np.where(ids == skip, np.inf, 0))[:k]
    first = ((vectors[order] - query) ** 2).sum(1)
    worst = first.max() if len(order) == k else np.inf
    opened = np.flatnonzero((low <= worst * (1 + 1e-9)) & (ids != skip))
    opened = np.union1d(opened, order[ids[order] != skip])
    exact = np.sqrt(((vectors[opened] - query) ** 2).sum(1))
    best = np.lexsort((ids[opened], exact))[:k]
    return ids[opened][best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scratch: Scratch, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` nearest other rows.

    Both tables hold ``vec_id`` and ``embedding``. The score is the Euclidean distance in
    double precision; ties go to the smaller vec_id, and a row never answers itself. Null
    and zero vectors, vectors with null or non-finite components, and those of another
    length than most take no part. Of rows that share a vec_id the smallest vector counts.
    Fewer than ``k`` other rows are all returned.
    """
    shape = F.size("embedding")
    sound = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    top = sound.groupBy(shape.alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    out = "query_id long, rank int, vec_id long, score double"
    if top is None:
        return vectors.sparkSession.createDataFrame([], out)
    dims, rows = top["dims"], top["count"]
    pick = lambda df: df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    sound = pick(sound.where(shape == dims))
    asked = pick(queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (shape == dims)))

    drawn = sound.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(SAMPLE_ROWS).toPandas()
    sample = np.stack(drawn["embedding"].to_numpy())
    cells = int(min(MOST_CELLS, max(1, rows // CELL_ROWS), max(1, len(sample) // 16)))
    centroids, visited = fit_cells(sample, cells, k, seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = squared(matrix(batch.column(1)), centroids).argmin(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", "vec_id", "embedding"])

    indexed = scratch.keep(sound.mapInArrow(place, "cell int, vec_id long, embedding array<double>"), "cells")
    sizes = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}
    filled = np.array([sizes.get(c, 0) for c in range(cells)])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = np.argsort(squared(matrix(batch.column(1)), centroids), axis=1)
            before = np.cumsum(filled[near], axis=1) - filled[near]
            row, place = np.nonzero((np.arange(cells) < visited) | (before < 4 * (k + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(near[row, place].astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)],
                ["cell", "vec_id", "embedding"],
            )

    visits = asked.mapInArrow(visit, "cell int, vec_id long, embedding array<double>")
    parts = [int(-(-n // PART_ROWS)) or 1 for n in filled]
    shifts = [int(-(-n // (PART_ROWS * 100))) or 1 for n in filled]
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cell") + 1)
    spread = lambda values: F.explode(F.sequence(F.lit(0), of(values) - 1))
    deal = lambda values: F.pmod(F.xxhash64("vec_id"), of(values)).cast("int")
    columns = ["cell", "part", "shift", "kind", "vec_id", "embedding"]
    stored = indexed.withColumn("part", deal(parts)).withColumn("shift", spread(shifts)).withColumn("kind", F.lit(0))
    asking = visits.withColumn("part", spread(parts)).withColumn("shift", deal(shifts)).withColumn("kind", F.lit(1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_equal(batches, 3):
            kind = rows.column("kind").to_numpy()
            held, queries_at = np.flatnonzero(kind == 0), np.flatnonzero(kind == 1)
            if not len(held) or not len(queries_at):
                continue
            ids, every = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding").combine_chunks())
            centroid = centroids[rows.column("cell")[0].as_py()]
            bits, length, agree = encode(every[held], centroid, rotation)
            signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
            found = [
                (ids[q], *nearest_in_part(every[q], ids[q], k, ids[held], every[held], signs, length, agree, centroid, rotation))
                for q in queries_at
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[2] for f in found]), pa.float64()),
                ],
                ["query_id", "vec_id", "score"],
            )

    found = (
        stored.select(columns)
        .union(asking.select(columns))
        .repartition("cell", "part", "shift")
        .sortWithinPartitions("cell", "part", "shift")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth row of ``embeddings``, among all rows."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10, Scratch(spark, "vector-search"))
