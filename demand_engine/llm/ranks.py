"""Positions of rows within their key, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key's rows are numbered in this many separate slices per shuffle partition.
SLICES_PER_PARTITION = 4


def number_within(df: DataFrame, key: str, order: Column, name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: a gapless number from 0 among the rows of equal ``key``.

    Rows are dealt into slices by a hash of ``order`` (which must be unique within the
    key), numbered within (key, slice), and shifted by the sizes of the slices before.
    The hash makes every slice a fair share of its key, so a key with a third of all
    rows is as cheap as any other. ``key`` may be null.
    """
    if slices is None:
        slices = SLICES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_order", order).withColumn("_slice", F.pmod(F.xxhash64("_order"), F.lit(slices)))
    sizes = cut.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"),
    )
    inner = Window.partitionBy(key, "_slice").orderBy("_order")
    numbered = cut.withColumn("_within", F.row_number().over(inner) - 1)
    joined = numbered.join(shifts, numbered[key].eqNullSafe(shifts["_key"]) & (numbered["_slice"] == shifts["_of"]))
    return joined.select(*df.columns, (F.col("_shift") + F.col("_within")).cast("long").alias(name))
