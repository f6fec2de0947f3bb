"""Named jobs of the demand pipeline, each a function of (spark, data_dir).

``data_dir`` is a folder holding the raw Parquet tables (``registered_rentals``,
``direct_rentals``, ``weather_hours``, ``holidays``, ``stations``). Jobs that publish
a table write it under the session's shared checkpoint folder (see
``demand_engine.session``) and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import wall_clock
from demand_engine.operators import demand as D
from demand_engine.operators import profile as P
from demand_engine.operators import quality as Q
from demand_engine.session import run_folder
from demand_engine.sources import io
from demand_engine.sources.published import publish, publish_paths, publish_tables, published_path, read_published
from demand_engine.sources.tables import (
    read_table,
    read_trip_logs,
    read_weather,
)

# Rows that landed before this instant form the first build of the incremental jobs.
LANDING_CUTOFF = dt.datetime(2024, 7, 1, 0, 0)


# ------------------------------------------------------------------ lazy builders


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_logs(spark, data_dir)


def build_hourly(spark: SparkSession, data_dir: str, trip_rows: DataFrame | None = None) -> DataFrame:
    return D.hourly_counts(trip_rows if trip_rows is not None else trips(spark, data_dir))


def build_prepared(spark: SparkSession, data_dir: str, hourly: DataFrame | None = None) -> DataFrame:
    hourly = hourly if hourly is not None else build_hourly(spark, data_dir)
    return D.prepare(hourly, read_weather(spark, data_dir), read_table(spark, data_dir, "holidays"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.engineer(build_prepared(spark, data_dir))


def build_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.station_hourly_counts(trips(spark, data_dir), read_table(spark, data_dir, "stations"))


# ------------------------------------------------------------------ published jobs


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip table: one row per (source, id) with a time; null times quarantined."""
    raw = trips(spark, data_dir)
    cols = ["source", "id", "datetime", "user_id", "location_id", "landed_at"]
    io.write_table(D.quarantined_trips(raw).select(*cols), run_folder(spark, "trips_quarantine"))
    return io.write_table(D.distinct_trips(raw).select(*cols), run_folder(spark, "trips_clean"), ["source"])


def trip_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.trip_quality(trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly registered, direct and total trips, written and read back."""
    return publish(build_hourly(spark, data_dir), "hourly_demand")


def prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-column modelling table, written and read back."""
    return publish(build_prepared(spark, data_dir), "prepared_dataset")


def prepared_dataset_first_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    table = D.prepare_first_layout(
        build_hourly(spark, data_dir), read_weather(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
    return publish(table, "prepared_dataset_first_layout")


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(build_features(spark, data_dir), "engineered_features")


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_station_hourly(spark, data_dir)


def station_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.station_lags(build_station_hourly(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations written as a headed CSV folder and read back with inferred types."""
    path = run_folder(spark, "stations_csv")
    io.write_csv(read_table(spark, data_dir, "stations"), path)
    run_id = publish_paths(spark, {"stations_csv": path})
    back = io.read_csv(spark, published_path(spark, "stations_csv", run_id), casts={"location_id": "bigint", "capacity": "int", "zone": "string", "name": "string"})
    return back.select("location_id", "name", "zone", "capacity", "opened_on")


# Tables a training run or a refresh depends on.
FINGERPRINTED_TABLES = [
    "registered_rentals",
    "direct_rentals",
    "weather_hours",
    "holidays",
    "stations",
    "passengers",
    "demand_requests",
]


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        io.fingerprint(read_table(spark, data_dir, t)).select(F.lit(t).alias("table"), "rows", "fingerprint")
        for t in FINGERPRINTED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, trips, first and last hour of an hourly table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_count"), F.lit(0)).cast("long").alias("total_trips"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
    )


def snapshot_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared-table snapshots of two runs, read back by run id."""
    raw = trips(spark, data_dir)
    runs = {"before": raw.where(F.col("landed_at") < wall_clock(LANDING_CUTOFF)), "after": raw}
    for run_id, rows in runs.items():
        publish_tables(spark, {"prepared_snapshot": build_prepared(spark, data_dir, D.hourly_counts(rows))}, run_id)
    parts = [table_summary(read_published(spark, "prepared_snapshot", r)).select(F.lit(r).alias("run_id"), "*") for r in runs]
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ coverage audits


def _hour_sources(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    tables = {
        "hourly": lambda: build_hourly(spark, data_dir).select("datetime"),
        "prepared": lambda: build_prepared(spark, data_dir).select("datetime"),
        "weather": lambda: read_table(spark, data_dir, "weather_hours").select("datetime"),
    }
    return {n: tables[n]() for n in names}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    srcs = _hour_sources(spark, data_dir, ("hourly", "prepared", "weather"))
    return _union(
        [Q.coverage(spark, df).select(F.lit(n).alias("source"), "*") for n, df in srcs.items()]
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    srcs = _hour_sources(spark, data_dir, ("hourly", "weather"))
    return _union(
        [Q.missing_hours(spark, df).select(F.lit(n).alias("source"), "datetime") for n, df in srcs.items()]
    )


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gap_ranges(missing_hours(spark, data_dir)).select("source", "gap_start", "gap_end", "hours")


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    srcs = _hour_sources(spark, data_dir, ("prepared", "weather"))
    return _union(
        [Q.duplicate_times(df).select(F.lit(n).alias("source"), "datetime", "rows") for n, df in srcs.items()]
    )


def dataset_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        "hourly": build_hourly(spark, data_dir),
        "prepared": build_prepared(spark, data_dir),
        "features": build_features(spark, data_dir),
    }
    return _union([Q.series_invariants(df).select(F.lit(n).alias("table"), "*") for n, df in tables.items()])


def time_span_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    srcs = _hour_sources(spark, data_dir, ("hourly", "weather"))
    return _union([Q.time_span(df).select(F.lit(n).alias("source"), "*") for n, df in srcs.items()])


def first_hours_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return build_hourly(spark, data_dir).orderBy("datetime").limit(n)


# ------------------------------------------------------------------------ profiles


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mean_by(build_prepared(spark, data_dir), "hour", "total_count")


def hourly_profile_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_by_flag(
        build_prepared(spark, data_dir), "hour", "is_weekend", "total_count", "weekday_mean", "weekend_mean"
    )


def hourly_profile_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_by_flag(
        build_prepared(spark, data_dir), "hour", "is_holiday", "total_count", "non_holiday_mean", "holiday_mean"
    )


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_mean(build_prepared(spark, data_dir), "datetime", "total_count")


def conditions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_summary(build_prepared(spark, data_dir), "conditions", "total_count")


DESCRIBED_COLUMNS = ["total_count", "temperature_c", "perceived_temperature_c", "humidity", "windspeed_kmh"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(build_prepared(spark, data_dir), DESCRIBED_COLUMNS)


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    prepared = build_prepared(spark, data_dir)
    raw = prepared.select(F.col("total_count").cast("double").alias("v"))
    logged = prepared.select(F.log1p(F.col("total_count").cast("double")).alias("v"))
    return P.histogram(raw, "v", bins).select(F.lit("raw").alias("scale"), "*").unionByName(
        P.histogram(logged, "v", bins).select(F.lit("log1p").alias("scale"), "*")
    )


CORRELATED_COLUMNS = [
    "total_count",
    "hour",
    "day_of_month",
    "month",
    "year",
    "week",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "temperature_c",
    "perceived_temperature_c",
    "humidity",
    "windspeed_kmh",
]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = build_prepared(spark, data_dir).withColumns(
        {"is_weekend": F.col("is_weekend").cast("int"), "is_holiday": F.col("is_holiday").cast("int")}
    )
    return P.correlations(prepared, CORRELATED_COLUMNS)


def approx_station_hour_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_percentiles(build_station_hourly(spark, data_dir), "location_id", "total_count")


def prepared_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_profile(build_prepared(spark, data_dir))

