"""Recursive hourly forecasts, and one small linear model per series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_engine.operators import models as M
from demand_engine.operators import requests as R


def latest_conditions(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """``hours`` with the conditions of the latest weather row at or before each, ties to the least id.

    The window runs over the hourly weather table, whose size the calendar sets.
    """
    known = weather.where(F.col("conditions").isNotNull()).select("datetime", "id", "conditions", F.lit(False).alias("asked"))
    asked = hours.select("datetime", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("conditions"), F.lit(True).alias("asked"))
    order = Window.orderBy("datetime", "asked", F.desc("id"))
    return (
        known.unionByName(asked)
        .withColumn("conditions", F.last("conditions", ignorenulls=True).over(order))
        .where("asked")
        .select("datetime", "conditions")
    )


def forecast_hours(model: PipelineModel, hours: DataFrame, first_lag: float) -> list[tuple[float | None, int | None]]:
    """``lag_1h`` and forecast of each hour in order, every hour building on the forecast before it.

    ``hours`` holds the requests of one forecast horizon (``datetime``, ``conditions``,
    ``is_holiday``, ``lag_168h``), so there are as many rows as hours ahead. Their inputs are
    built like those of any request; only the regressor is then asked hour by hour. An hour
    whose request is invalid has no forecast, and neither have those after it.
    """
    numbered = hours.withColumn("request_id", F.row_number().over(Window.orderBy("datetime")).cast("long"))
    checked = R.validate(
        numbered.withColumns({"timestamp": F.substring(F.col("datetime").cast("string"), 1, 19), "lag_1h": F.lit(0.0)})
    )
    end = next(i for i, stage in enumerate(model.stages) if isinstance(stage, VectorAssembler))
    inputs = PipelineModel(model.stages[: end + 1]).transform(R.features(checked))
    vectors = {r["request_id"]: r["features"].toArray() for r in inputs.select("request_id", "features").collect()}
    slot, tree = M.feature_names(model).index("lag_1h"), M.regressor(model)
    in_logs = end + 2 < len(model.stages)
    found, lag = [], first_lag
    for number in range(1, hours.count() + 1):
        value = None
        if lag is not None and number in vectors:
            vectors[number][slot] = lag
            raw = tree.predict(Vectors.dense(vectors[number]))
            value = max(0, round(math.expm1(raw) if in_logs else raw))
        found.append((lag, value))
        lag = None if value is None else float(value)
    return found


SERIES_MODEL = (
    "train_rows long, test_rows long, rmse double, mae double, naive_rmse double, "
    "intercept double, weights array<double>, means array<double>, scales array<double>"
)


def fit_series_models(
    rows: DataFrame, key: str, inputs: list[str], target: str, naive: str, train_share: float = 0.8, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge model to each series and measure it on the series' last rows.

    The first ``train_share`` of a series' rows in time train, the rest test; series of one
    row have no model. Inputs are scaled with the training rows' mean and population
    deviation (1 for a constant input). Returns one row per series: sizes, test errors of
    the model and of the forecast ``naive``, and the model itself. A group is one hourly
    series, bounded by the hours of the span.
    """

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("datetime")
        cut = math.floor(train_share * len(series))
        x, y = series[inputs].to_numpy(float), series[target].to_numpy(float)
        means = x[:cut].mean(0) if cut else np.zeros(len(inputs))
        if len(series) < 2:
            return pd.DataFrame(columns=[key, *names])
        scales = np.where(np.ptp(x[:cut], axis=0) > 0, x[:cut].std(0), 1.0)
        z = (x - means) / scales
        intercept = y[:cut].mean()
        weights = np.linalg.solve(z[:cut].T @ z[:cut] + penalty * np.eye(len(inputs)), z[:cut].T @ (y[:cut] - intercept))
        error = y[cut:] - (intercept + z[cut:] @ weights)
        last = y[cut:] - series[naive].to_numpy(float)[cut:]
        root = lambda e: round(float(np.sqrt(np.mean(e * e))), 6)
        row = [series[key].iloc[0], cut, len(series) - cut, root(error), round(float(np.abs(error).mean()), 6), root(last)]
        return pd.DataFrame([[*row, float(intercept), weights, means, scales]], columns=[key, *names])

    names = [part.split()[0] for part in SERIES_MODEL.split(", ")]
    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "datetime", target, *inputs).groupBy(key).applyInPandas(fit, f"{key} {kind}, {SERIES_MODEL}")
