"""Load headed trip CSV files with a declared layout.

A line is checked field by field against the layout before any cast, so a word in place
of a number or an impossible date sets the line aside instead of turning into a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.sources import io
from demand_engine.sources.published import publish_tables, read_published
from demand_engine.sources.typed_csv import MALFORMED, read_typed_csv

# Each column of a trip file: its type and the text it may hold.
TRIP_FIELDS = {
    "id": ("bigint", r"\A[0-9]{1,18}\z"),
    "datetime": ("timestamp_ntz", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
    "user_id": ("bigint", r"\A[0-9]{0,18}\z"),
    "location_id": ("bigint", r"\A[0-9]{0,18}\z"),
}
HEADER = ",".join(TRIP_FIELDS)


def read_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the CSV files under ``folder/file_name=<name>/``, header and empty lines left out.

    Returns file_name, line, the typed columns and ``well_formed``.
    """
    lines = (
        spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
        .where((F.col("value") != "") & (F.col("value") != HEADER))
        .select("file_name", F.col("value").alias("line"), F.split("value", ",", -1).alias("fields"))
    )
    typed, sound = {}, F.size("fields") == len(TRIP_FIELDS)
    for at, (name, (kind, pattern)) in enumerate(TRIP_FIELDS.items()):
        text = F.get("fields", F.lit(at))
        typed[name] = text.try_cast(kind)
        sound = sound & text.rlike(pattern) & (typed[name].isNotNull() | (text == ""))
    return lines.withColumns({**typed, "well_formed": F.coalesce(sound, F.lit(False))}).drop("fields")


def load_trip_files(spark: SparkSession, folder: str, table: str, quarantine: str) -> DataFrame:
    """Write the well-formed lines as the typed ``table`` and the others, as text, to ``quarantine``.

    Both replace what their paths held. Repeated lines are kept.
    """
    lines = read_trip_lines(spark, folder)
    io.write_table(lines.where("not well_formed").select("file_name", "line"), quarantine)
    return io.write_table(lines.where("well_formed").select("file_name", *TRIP_FIELDS), table)


NAMED_TRIPS = "id bigint, datetime timestamp_ntz, user_id bigint, station string"


def load_named_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trips of the CSV files under ``folder/source=<log>/`` that name their station.

    Trips become ``named_trips``, malformed records ``malformed_trip_records``; returns both.
    """
    records = read_typed_csv(spark, folder, NAMED_TRIPS, required=("datetime",))
    malformed = F.col(MALFORMED).isNotNull()
    run_id = publish_tables(
        spark, {"named_trips": records.where(~malformed).drop(MALFORMED), "malformed_trip_records": records.where(malformed).select("source", MALFORMED)}
    )
    return read_published(spark, "named_trips", run_id).unionByName(read_published(spark, "malformed_trip_records", run_id), allowMissingColumns=True)
