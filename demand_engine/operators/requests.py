"""Prediction requests: field validation, model inputs and scoring.

Requests are rows of a DataFrame (a batch or a stream), so validation and scoring
are map-only: no shuffle besides the de-duplication of re-sent requests. The model
inputs are built with the same column expressions as the training features, so a
request and a training row with equal inputs get equal features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_engine.functions.columns import (
    collapse_conditions,
    day_of_week,
    hour_cos,
    hour_sin,
    is_peak_hour,
    to_count,
)

# Weather labels a request may carry, exactly as written.
VALID_CONDITIONS = ("clear", "clouds", "light_rain", "heavy_rain")

# Date, 'T' or one blank, time, optional fraction, optional 'Z' or +hh:mm / -hh:mm.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

REQUEST_FEATURES = [
    "request_id",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "is_peak_hour",
    "lag_1h",
    "lag_168h",
    "conditions",
]


def parse_request_time(text: Column) -> Column:
    """Wall-clock time as written, any offset ignored; null unless well formed and real.

    The date and time fields are checked by rebuilding the value from them, so an
    impossible date (February 30th, hour 24) gives null rather than rolling over.
    """
    well_formed = F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    hour = F.substring(text, 12, 2).try_cast("int")
    minute = F.substring(text, 15, 2).try_cast("int")
    fraction = F.regexp_extract(text, r"^.{19}(\.\d+)", 1)
    seconds = F.concat(F.substring(text, 18, 2), F.when(fraction != "", F.substring(fraction, 1, 7)).otherwise(F.lit("")))
    valid_fields = (
        month.between(1, 12)
        & day.between(1, 31)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & F.substring(text, 18, 2).try_cast("int").between(0, 59)
    )
    rebuilt = F.try_make_timestamp_ntz(
        year, month, day, hour, minute, seconds.try_cast("decimal(16,6)")
    )
    same_day = F.dayofmonth(rebuilt) == day
    return F.when(well_formed & valid_fields & same_day, rebuilt)


def valid_lag(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def validate(requests: DataFrame) -> DataFrame:
    """One row per request id: parsed ``ts``, holiday default and the first error.

    ``error`` names the first invalid field in the order timestamp, conditions,
    lag_1h, lag_168h, or is null. NaN lags become null.
    """
    ts = parse_request_time(F.col("timestamp"))
    lag1, lag168 = F.col("lag_1h"), F.col("lag_168h")
    error = (
        F.when(ts.isNull(), F.lit("timestamp"))
        .when(~F.coalesce(F.col("conditions").isin(*VALID_CONDITIONS), F.lit(False)), F.lit("conditions"))
        .when(~valid_lag(lag1), F.lit("lag_1h"))
        .when(~valid_lag(lag168), F.lit("lag_168h"))
    )
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        ts.alias("ts"),
        "conditions",
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
        F.when(~F.isnan(lag1), lag1).alias("lag_1h"),
        F.when(~F.isnan(lag168), lag168).alias("lag_168h"),
        error.alias("error"),
    )


def _inputs(checked: DataFrame) -> DataFrame:
    dow = day_of_week("ts")
    return (
        checked.withColumns(
            {
                "hour": F.hour("ts").cast("int"),
                "day_of_week": dow,
                "is_weekend": (dow >= 5).cast("int"),
                "is_holiday": F.col("is_holiday").cast("int"),
                "conditions": collapse_conditions("conditions"),
            }
        )
        .withColumns(
            {
                "hour_sin": hour_sin("hour"),
                "hour_cos": hour_cos("hour"),
                "is_peak_hour": is_peak_hour("hour", "is_weekend"),
            }
        )
    )


def features(valid: DataFrame) -> DataFrame:
    """The demand model's inputs of valid requests, with the training rules."""
    return _inputs(valid.where(F.col("error").isNull())).select(*REQUEST_FEATURES)


# Stand-in inputs for invalid requests, so that every row passes the model in one
# map-only pass; their predictions are discarded.
_PLACEHOLDER_TIME = "2000-01-01 00:00:00"


def score(
    requests: DataFrame, model: PipelineModel, model_name: str, model_version: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Validate, featurize and score requests: a rounded non-negative count or an error.

    Valid requests get ``max(0, round(prediction))`` (halves to even); invalid ones
    keep their error and a null prediction. ``keep`` adds validated columns of the request
    (``ts``, ``lag_1h``, ``lag_168h``). One pass over the requests, so it works
    the same on a batch or a streaming DataFrame.
    """
    from demand_engine.operators.models import predict

    checked = validate(requests)
    safe = checked.withColumns(
        {
            "ts": F.coalesce(F.col("ts"), F.lit(_PLACEHOLDER_TIME).cast("timestamp_ntz")),
            "lag_1h": F.coalesce(F.col("lag_1h"), F.lit(0.0)),
            "lag_168h": F.coalesce(F.col("lag_168h"), F.lit(0.0)),
            "conditions": F.coalesce(F.col("conditions"), F.lit("")),
        }
    )
    scored = predict(model, _inputs(safe).select(*REQUEST_FEATURES, "ts", "error"))
    return scored.select(
        "request_id",
        F.when(F.col("error").isNull(), to_count("prediction")).alias("predicted_total_count"),
        F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"),
        "error",
        *keep,
    )
