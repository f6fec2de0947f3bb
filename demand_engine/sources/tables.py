"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema keeps types stable across files (no inference at
each read) and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_engine.session import table_path

TRIPS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("perceived_temperature_c", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed_kmh", T.DoubleType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("holiday", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

PASSENGERS = T.StructType(
    [
        T.StructField("sex", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("family_size", T.IntegerType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("first_class", T.IntegerType()),
        T.StructField("second_class", T.IntegerType()),
        T.StructField("third_class", T.IntegerType()),
        T.StructField("survived", T.IntegerType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("lag_1h", T.DoubleType()),
        T.StructField("lag_168h", T.DoubleType()),
    ]
)

READINGS = T.StructType([f for f in WEATHER if f.name != "conditions"])

SCHEMAS: dict[str, T.StructType] = {
    "registered_rentals": TRIPS,
    "direct_rentals": TRIPS,
    "weather_hours": WEATHER,
    "weather_readings": READINGS,
    "holidays": HOLIDAYS,
    "holiday_notices": HOLIDAYS,
    "stations": STATIONS,
    "passengers": PASSENGERS,
    "demand_requests": REQUESTS,
}

# The two trip logs and the source label each one carries downstream.
TRIP_SOURCES: dict[str, str] = {
    "registered": "registered_rentals",
    "direct": "direct_rentals",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in double columns, so NaN counts as missing."""
    doubles = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        and (cols is None or f.name in cols)
    ]
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles}
    )


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours with NaN measures turned into null."""
    return nan_to_null(read_table(spark, data_dir, "weather_hours"))


def read_trip_logs(
    spark: SparkSession, data_dir: str, sources: dict[str, str] | None = None
) -> DataFrame:
    """Both trip logs as one DataFrame with a ``source`` column first."""
    sources = sources or TRIP_SOURCES
    frames = [
        read_table(spark, data_dir, table).select(F.lit(label).alias("source"), "*")
        for label, table in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
