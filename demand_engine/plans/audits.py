"""Named audits of the raw tables, each a function of (spark, data_dir).

They find what would bend a forecast unnoticed: stations with gaps, impossible weather
values, faulty holiday rows, trips before a station opened, trips sent under new ids, hours
not yet settled, and model inputs unlike those of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import floor_hour
from demand_engine.operators import quality as Q
from demand_engine.operators.demand import distinct_trips, engineer
from demand_engine.operators.models import DEMAND_NUMERIC
from demand_engine.plans.demand import build_hourly, build_prepared
from demand_engine.plans.forecasting import materialized_split
from demand_engine.plans.scoring import request_features
from demand_engine.session import run_folder
from demand_engine.sources import io
from demand_engine.sources.published import publish
from demand_engine.sources.tables import read_table, read_trip_logs

# Least and greatest possible value of each weather measure.
MEASURE_RANGES = {
    "temperature_c": (None, None),
    "perceived_temperature_c": (None, None),
    "humidity": (0.0, 100.0),
    "windspeed_kmh": (0.0, None),
}


def station_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly coverage and gaps of every start station's series, stations without trips included."""
    trips = read_trip_logs(spark, data_dir).dropna("any", subset=["datetime", "location_id"])
    hours = trips.select("location_id", floor_hour("datetime").alias("datetime")).distinct()
    return Q.series_coverage(hours, read_table(spark, data_dir, "stations"), "location_id")


def weather_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and impossible values by month and measure, in the hourly table and the raw readings."""
    hours, readings = (
        Q.measure_quality(read_table(spark, data_dir, table), MEASURE_RANGES).select(F.lit(source).alias("source"), "*")
        for source, table in (("hours", "weather_hours"), ("readings", "weather_readings"))
    )
    return hours.unionByName(readings)


def repair_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather table completed from sensor readings, published so that fewer hours are lost to training."""
    hours, readings = (read_table(spark, data_dir, table) for table in ("weather_hours", "weather_readings"))
    return publish(Q.repaired_weather(hours, readings, MEASURE_RANGES), "repaired_weather")


def holiday_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty rows of the holiday calendar and of the notices it is made from."""
    calendar, notices = (
        Q.calendar_faults(read_table(spark, data_dir, table)).select(F.lit(table).alias("source"), "*")
        for table in ("holidays", "holiday_notices")
    )
    return calendar.unionByName(notices)


def station_opening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per station, and how many start before its opening day."""
    return Q.trips_before_opening(read_trip_logs(spark, data_dir), read_table(spark, data_dir, "stations"))


def copied_trip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered again under fresh ids, which inflate hourly demand."""
    return Q.repeated_under_new_ids(read_trip_logs(spark, data_dir))


def count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete trip counts are by days since the trip, to tell when an hour is settled."""
    return Q.completeness_by_delay(Q.in_period(distinct_trips(read_trip_logs(spark, data_dir)), Q.SPAN_START, Q.SPAN_END))


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the lags used in training, which count rows, are from the clock-hour lags of requests."""
    hourly = io.write_table(build_hourly(spark, data_dir), run_folder(spark, "audited_hourly"))
    features = engineer(build_prepared(spark, data_dir, hourly))
    return Q.lag_differences(features, hourly, {"lag_1h": 1, "lag_168h": 168})


def input_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test hours and requests with inputs outside the range seen in training."""
    split = materialized_split(spark, data_dir)
    sources = {"test": split.where("split = 'test'"), "requests": request_features(spark, data_dir)}
    return Q.outside_ranges(split.where("split = 'train'"), sources, DEMAND_NUMERIC)
