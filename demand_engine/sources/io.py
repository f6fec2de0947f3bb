"""Writing and reading derived tables: Parquet outputs, headed CSV folders, data
fingerprints and saved models. Writers replace only the output they are given.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing the previous table; read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Every other failure to read is raised, so a stored table is never taken for missing.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; earlier rows stay."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing the previous one.

    Every string is quoted, with embedded quotes doubled, so commas, quotes and
    leading or trailing blanks survive; a null is written as an empty unquoted field
    and an empty string as ``""``, so the two stay apart.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    casts: dict[str, str] | None = None,
    date_columns: tuple[str, ...] = ("date", "datetime"),
) -> DataFrame:
    """Read a headed CSV folder with inferred types.

    Columns named like date columns (``date``, ``datetime`` or ending in ``_on`` /
    ``_at`` / ``_date``) are parsed as dates or timestamps; ``casts`` sets the type of
    other columns by name.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    out = {}
    for f in df.schema.fields:
        name = f.name
        if casts and name in casts:
            out[name] = F.col(name).cast(casts[name])
        elif name in date_columns or name.endswith(("_on", "_date")):
            if not isinstance(f.dataType, T.DateType):
                out[name] = F.to_date(F.col(name))
        elif name.endswith("_at") and not isinstance(f.dataType, T.TimestampNTZType):
            out[name] = F.col(name).cast("timestamp_ntz")
    return df.withColumns(out) if out else df


def row_hash(df: DataFrame, seed: int) -> F.Column:
    """A 64-bit hash of every column, with null flags so null, empty and NaN differ."""
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts)


def fingerprint(df: DataFrame, *keys: str) -> DataFrame:
    """Row count and an order-free fingerprint of the multiset of rows, for each value of ``keys`` if given.

    The fingerprint is the sum of two independent 64-bit row hashes, as exact decimals:
    it does not depend on row order or partitioning, and adding, removing, repeating or
    changing a row changes it (a sum, unlike XOR, does not cancel repeats).
    """
    h1 = row_hash(df, 42).cast("decimal(38,0)")
    h2 = row_hash(df, 7).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h1), F.lit(0).cast("decimal(38,0)")).alias("_s1"),
        F.coalesce(F.sum(h2), F.lit(0).cast("decimal(38,0)")).alias("_s2"),
    ).select(
        *keys,
        "rows",
        F.concat_ws(
            ":", F.col("rows").cast("string"), F.col("_s1").cast("string"), F.col("_s2").cast("string")
        ).alias("fingerprint"),
    )


def text_key(text: str) -> str:
    """A short name for ``text``, for use in paths."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def fingerprint_value(df: DataFrame) -> str:
    """The fingerprint of ``df`` as a string (one small aggregate)."""
    return fingerprint(df).first()["fingerprint"]


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline (encoders, regressor, target transform), replacing it."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
