"""Intermediate tables of one job run, in the shared folder the cluster names.

Every run gets a folder of its own under ``spark.checkpoint.dir``, so runs never read
each other's files, and a lost executor costs a reread, not a recomputation. The tables
stay until the owner of that folder clears it, since results are read from them lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from demand_engine.session import workspace


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = workspace(spark, "runs", f"{job}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and go on from the written table."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
