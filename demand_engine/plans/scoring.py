"""Named jobs over raw prediction requests, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import floor_hour, wall_clock
from demand_engine.operators import requests as R
from demand_engine.operators.forecasts import forecast_hours, latest_conditions
from demand_engine.operators.quality import SPAN_END, SPAN_START, expected_hours, in_period
from demand_engine.plans.demand import hourly_demand
from demand_engine.plans.forecasting import SHIPPED_MODEL_NAME, shipped_model
from demand_engine.session import run_folder
from demand_engine.sources import io
from demand_engine.sources.published import publish
from demand_engine.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_requests")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests; invalid ones are also written to a quarantine table."""
    checked = R.validate(requests(spark, data_dir))
    io.write_table(checked.where(F.col("error").isNotNull()), run_folder(spark, "requests_quarantine"))
    return checked


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.features(R.validate(requests(spark, data_dir)))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the shipped model (loaded once), write and read back."""
    model, record = shipped_model(spark, data_dir)
    out = R.score(requests(spark, data_dir), model, SHIPPED_MODEL_NAME, record["run_id"])
    io.write_table(out.where(F.col("error").isNotNull()), run_folder(spark, "scored_requests_quarantine"))
    return io.write_table(out, run_folder(spark, "scored_requests"))


def _count_before(counts: DataFrame, hours: int, name: str) -> DataFrame:
    """(datetime, name): the trips counted ``hours`` clock hours before ``datetime``."""
    return counts.select(F.timestamp_add("HOUR", F.lit(hours), "datetime").alias("datetime"), F.col("total_count").alias(name))


def served_forecast_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions, and the lags that callers sent, beside the trips counted in the end."""
    model, record = shipped_model(spark, data_dir)
    scored = R.score(
        requests(spark, data_dir), model, SHIPPED_MODEL_NAME, record["run_id"], keep=("ts", "lag_1h", "lag_168h")
    ).where(F.col("error").isNull())
    reviewed = in_period(scored.withColumn("datetime", floor_hour("ts")), SPAN_START, SPAN_END)
    counts = hourly_demand(spark, data_dir)
    observed = {}
    for hours, name in ((0, "actual_total_count"), (1, "observed_lag_1h"), (168, "observed_lag_168h")):
        reviewed = reviewed.join(_count_before(counts, hours, name), "datetime", "left")
        known = F.timestamp_add("HOUR", F.lit(-hours), F.col("datetime")) >= wall_clock(SPAN_START)
        observed[name] = F.when(known, F.coalesce(name, F.lit(0))).cast("long")
    return reviewed.withColumns(observed).select(
        "request_id",
        "datetime",
        "predicted_total_count",
        "actual_total_count",
        (F.col("actual_total_count") - F.col("predicted_total_count")).alias("error"),
        "lag_1h",
        "lag_168h",
        "observed_lag_1h",
        "observed_lag_168h",
    )


def forecast_week(spark: SparkSession, data_dir: str, first: dt.datetime = dt.datetime(2024, 12, 25), hours: int = 168) -> DataFrame:
    """Forecast the ``hours`` (168 at most) from ``first`` on, as if no trip in them were known."""
    if not 0 < hours <= 168:
        raise ValueError("a forecast reaches 1 to 168 hours ahead: later hours lack last week's counts")
    model, _ = shipped_model(spark, data_dir)
    counts = hourly_demand(spark, data_dir)
    named = read_table(spark, data_dir, "holidays").where(F.col("holiday").isNotNull())
    days = named.select(F.col("date").alias("_date"), F.lit(True).alias("is_holiday")).distinct()
    ahead = expected_hours(spark, first, first + dt.timedelta(hours=hours))
    asked = io.write_table(
        latest_conditions(ahead, read_table(spark, data_dir, "weather_hours"))
        .join(days, F.to_date("datetime") == F.col("_date"), "left")
        .join(_count_before(counts, 168, "before"), "datetime", "left")
        .join(_count_before(counts, 0, "actual"), "datetime", "left")
        .select(
            "datetime",
            "conditions",
            F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
            F.coalesce("before", F.lit(0)).cast("double").alias("lag_168h"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual_total_count"),
        ),
        run_folder(spark, "forecast_inputs"),
    )
    last = in_period(counts, first - dt.timedelta(hours=1), first).first()
    found = forecast_hours(model, asked, float(last["total_count"]) if last else 0.0)
    rows = [(first + dt.timedelta(hours=i), *row) for i, row in enumerate(found)]
    forecasts = spark.createDataFrame(rows, "datetime timestamp_ntz, lag_1h double, predicted_total_count long")
    table = asked.join(forecasts, "datetime").select(
        "datetime", "conditions", "is_holiday", "lag_1h", "lag_168h", "predicted_total_count", "actual_total_count"
    )
    return publish(table, "week_forecast")
