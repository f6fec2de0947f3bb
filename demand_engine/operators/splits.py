"""Train/test splits: chronological for the hourly series, seeded and exact-size for
row-level tables.

The seeded splits never rank all rows of a class in one task. Identical rows are
interchangeable, so rows are first grouped into distinct contents with their
multiplicity (a partial aggregation: a group of copies holding a third of the table
becomes one row). Contents are ordered by a seeded hash, running totals are taken
per hash bucket (see ``ordering``), and each content gets the number of its copies
that falls inside its class's test quota. The copies are then re-emitted in chunks
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_engine.operators.ordering import sums_before

# Rows re-emitted per chunk when a content's copies are expanded back into rows.
CHUNK_ROWS = 4096
# Hash buckets used to spread the ordering of distinct contents.
HASH_BUCKETS = 1024


def chronological_split(df: DataFrame, order: list, train: float = 0.8) -> DataFrame:
    """Mark the first ``floor(train * n)`` rows in ``order`` 'train', the rest 'test'.

    The table is one hourly series, bounded by the hours of its span, so one ordered
    window over it is cheap.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(train))
    rn = F.row_number().over(Window.orderBy(*order))
    return df.withColumn("split", F.when(rn <= cut, "train").otherwise("test"))


def _quotas(class_counts: DataFrame, label: str, test: float) -> DataFrame:
    """Exact test rows per class: ``t = ceil(test * n)`` shared by largest remainder.

    Each class gets ``floor(t * n_c / n)``; the leftover rows go one each to the
    classes with the largest fractional part, ties to the larger class.
    """
    whole = Window.partitionBy()
    n = F.sum("n_c").over(whole)
    t = F.ceil(n * F.lit(test))
    exact = t * F.col("n_c") / n
    with_base = class_counts.withColumns(
        {"_t": t, "_base": F.floor(exact), "_frac": exact - F.floor(exact)}
    )
    left = F.col("_t") - F.sum("_base").over(whole)
    order = Window.orderBy(F.col("_frac").desc(), F.col("n_c").desc(), F.col(label).asc())
    return with_base.withColumn(
        "quota",
        (F.col("_base") + F.when(F.row_number().over(order) <= left, 1).otherwise(0)).cast(
            "long"
        ),
    ).select(label, "quota")


def seeded_split(
    df: DataFrame,
    label: str | None = None,
    test: float = 0.2,
    seed: int = 42,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Exact-size seeded split; with ``label``, each class keeps its share exactly.

    Returns the input's columns plus ``split``. The same input gives the same split
    whatever its row order or partitioning.
    """
    cols = df.columns
    cls = label or "_all"
    base = df if label else df.withColumn("_all", F.lit(0))
    groups = base.groupBy(*cols, *([] if label else ["_all"])).agg(
        F.count(F.lit(1)).alias("_m")
    )
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    groups = groups.withColumn("_h", h).withColumn(
        "_bucket", F.pmod(F.col("_h"), F.lit(HASH_BUCKETS))
    )
    class_counts = groups.groupBy(cls).agg(F.sum("_m").alias("n_c"))
    quotas = _quotas(class_counts, cls, test)
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    # Bucket by residue, order inside a bucket by the hash: a fixed permutation.
    ranked = sums_before(groups, "_bucket", order, ["_m"], keys=(cls,))
    marked = ranked.join(quotas, cls, "inner").withColumn(
        "_test",
        F.least(F.greatest(F.col("quota") - F.col("_m_before"), F.lit(0)), F.col("_m")),
    )
    parts = marked.select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.lit("test").alias("split"), F.col("_test").alias("_k")),
                F.struct(F.lit("train").alias("split"), (F.col("_m") - F.col("_test")).alias("_k")),
            )
        ).alias("_p"),
    ).select(*cols, F.col("_p.split").alias("split"), F.col("_p._k").alias("_k"))
    return expand_counts(parts.where(F.col("_k") > 0), "_k", chunk_rows)


def expand_counts(df: DataFrame, count: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Turn each row with ``count = k`` into k rows, in chunks of ``chunk_rows``.

    A row standing for millions of copies is cut into chunks first, and the chunks
    are spread over tasks before they are expanded, so no task materializes a whole
    group.
    """
    cols = [c for c in df.columns if c != count]
    k = F.col(count)
    n_chunks = F.ceil(k / F.lit(chunk_rows)).cast("int")
    chunks = df.select(
        *cols, k, F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk")
    ).withColumn(
        "_size", F.least(F.lit(chunk_rows), k - F.col("_chunk") * F.lit(chunk_rows))
    )
    spread = chunks.repartition(*[F.col(c) for c in cols], "_chunk")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))).alias("_r")).drop(
        "_r"
    )
