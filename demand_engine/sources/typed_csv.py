"""Read headed CSV files under a declared schema and set malformed records aside with their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MALFORMED = "malformed_record"
OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "columnNameOfCorruptRecord": MALFORMED,
    "mode": "PERMISSIVE",
}


def read_typed_csv(spark: SparkSession, path: str, schema: str, required: tuple[str, ...] = ()) -> DataFrame:
    """The records of all CSV files under ``path``, typed by ``schema``.

    Fields may be quoted and then hold commas and doubled quotes; a record takes one line.
    A record with too few or too many fields, with text that isn't of the declared type, or
    without a ``required`` field is malformed: it keeps only its text, in
    ``malformed_record``. Each file's header and empty lines are left out. Folders named
    ``column=value`` add that column.
    """
    fields = StructType.fromDDL(schema).fieldNames()
    lines = spark.read.option("lineSep", "\n").text(path).where((F.col("value") != "") & (F.col("value") != ",".join(fields)))
    record = F.from_csv("value", f"{schema}, {MALFORMED} string", OPTIONS)
    read = lines.withColumn("_record", record)
    sound = F.col(f"_record.{MALFORMED}").isNull()
    for name in required:
        sound = sound & F.col(f"_record.{name}").isNotNull()
    others = [c for c in lines.columns if c != "value"]
    return read.withColumn("_sound", sound).select(
        *others,
        *[F.when(F.col("_sound"), F.col(f"_record.{name}")).alias(name) for name in fields],
        F.when(~F.col("_sound"), F.col("value")).alias(MALFORMED),
    )
