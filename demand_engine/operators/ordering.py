"""Running totals in a global order without funnelling rows through one task.

A window with no ``partitionBy`` sorts every row in a single task. Instead, rows are
assigned to ordered buckets (bucket ``i`` holds only keys below those of bucket
``i + 1``), each bucket is totalled, the small table of bucket totals gives each
bucket its starting offset, and the running total is finished by a window inside
each bucket. Only the bucket totals (a few rows per bucket) are ever ordered as a
whole.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sums_before(
    df: DataFrame,
    bucket: str,
    order: list,
    values: list[str],
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows strictly earlier in the order.

    The order is (``keys`` partition, then ``bucket``, then ``order``); ``bucket``
    must be monotone in ``order`` within each partition.
    """
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"_t_{v}").over(prior), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = df.join(offsets, [*keys, bucket], "inner")
    return joined.withColumns(
        {
            f"{v}_before": F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inner), F.lit(0))
            for v in values
        }
    ).drop(*[f"_o_{v}" for v in values])


def quantile_buckets(
    df: DataFrame, col: str, out: str, buckets: int = 64, rel_error: float = 0.001
) -> DataFrame:
    """Add ``out``: an ordered bucket index of ``col`` from approximate quantiles.

    The edges are a fixed-size summary (``buckets`` numbers) computed once; equal
    values always fall in the same bucket, and buckets are roughly equal in size.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(df.approxQuantile(col, probs, rel_error))) if buckets > 1 else []
    splits = [float("-inf"), *edges, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)
