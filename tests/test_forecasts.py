"""Forecasts, series models, trip files and stored classifiers against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_engine.operators import forecasts, models, requests
from demand_engine.session import run_folder
from demand_engine.sources.trip_files import load_trip_files
from demand_engine.streaming import refresh

START = dt.datetime(2024, 3, 4)


@pytest.fixture(scope="module")
def demand_rows(spark):
    """Made-up requests with a count that follows the hour and the last count."""
    rng = np.random.default_rng(0)
    rows = [
        (i, str(START + dt.timedelta(hours=i)), ["clear", "clouds", "light_rain"][i % 3], i % 50 == 0, float(rng.integers(0, 30)), float(rng.integers(0, 30)))
        for i in range(400)
    ]
    table = spark.createDataFrame(rows, "request_id long, timestamp string, conditions string, is_holiday boolean, lag_1h double, lag_168h double")
    return requests.features(requests.validate(table)).withColumn("total_count", (F.col("hour") + F.col("lag_1h") / 2).cast("long"))


@pytest.mark.parametrize("log_target", [False, True])
def test_each_forecast_equals_the_served_answer(spark, demand_rows, log_target):
    spec = models.boosted_spec("default", log_target)
    spec.params["rounds"] = 3
    model = models.fit_regression(demand_rows, spec)
    hours = spark.createDataFrame(
        [(START + dt.timedelta(hours=i), ["clear", "heavy_rain"][i % 2], i > 20, float(i)) for i in range(30)],
        "datetime timestamp_ntz, conditions string, is_holiday boolean, lag_168h double",
    )
    found = forecasts.forecast_hours(model, hours, 12.0)
    assert [lag for lag, _ in found] == [12.0, *(float(count) for _, count in found[:-1])]
    asked = [(i, str(START + dt.timedelta(hours=i)), ["clear", "heavy_rain"][i % 2], i > 20, found[i][0], float(i)) for i in range(30)]
    table = spark.createDataFrame(asked, "request_id long, timestamp string, conditions string, is_holiday boolean, lag_1h double, lag_168h double")
    served = {r.request_id: r.predicted_total_count for r in requests.score(table, model, "m", "1").collect()}
    assert [served[i] for i in range(30)] == [count for _, count in found]


def test_latest_conditions_take_the_least_id_of_ties(spark):
    weather = spark.createDataFrame(
        [(2, START, "clouds"), (1, START, "clear"), (3, START + dt.timedelta(hours=1), None), (4, START + dt.timedelta(hours=2), "heavy_rain")],
        "id long, datetime timestamp_ntz, conditions string",
    )
    hours = spark.createDataFrame([(START + dt.timedelta(hours=i),) for i in range(-1, 4)], "datetime timestamp_ntz")
    found = [r.conditions for r in forecasts.latest_conditions(hours, weather).orderBy("datetime").collect()]
    assert found == [None, "clear", "clear", "heavy_rain", "heavy_rain"]


def test_series_models_minimise_their_penalised_error(spark):
    rng = np.random.default_rng(4)
    rows = [(s, START + dt.timedelta(hours=i), int(rng.integers(0, 9)), float(rng.integers(0, 9)), 1.0) for s, n in ((1, 40), (2, 2), (3, 1)) for i in range(n)]
    table = spark.createDataFrame(rows, "station long, datetime timestamp_ntz, total_count long, before double, same double")
    found = {r.station: r for r in forecasts.fit_series_models(table, "station", ["before", "same"], "total_count", "before").collect()}
    assert set(found) == {1, 2} and (found[2].train_rows, found[2].test_rows) == (1, 1)
    x = np.array([r[3] for r in rows[:40]])
    y = np.array([r[2] for r in rows[:40]], float)
    z = (x - x[:32].mean()) / x[:32].std()
    weight = (z[:32] @ (y[:32] - y[:32].mean())) / (z[:32] @ z[:32] + 1)
    error = y[32:] - y[:32].mean() - weight * z[32:]
    assert found[1].rmse == pytest.approx(np.sqrt((error**2).mean()), abs=1e-6)
    assert found[1].naive_rmse == pytest.approx(np.sqrt(((y - x)[32:] ** 2).mean()), abs=1e-6)
    assert found[1].weights == pytest.approx([weight, 0]) and found[1].scales[1] == 1


def test_trip_files_load_or_set_aside_every_line(spark):
    good = ["1,2024-02-29 23:59:59,7,8", "1,2024-02-29 23:59:59,7,8", "2,2024-03-10 02:30:00,,"]
    # Deliberately broken lines.
    bad = ["3,2023-02-29 00:00:00,1,1", "4,2024-01-01 24:00:00,1,1", "x,2024-01-01 00:00:00,1,1", '5,"2024-01-01 00:00:00",1,1', "6,2024-01-01 00:00:00,1", "7,2024-01-01 00:00:00,1,1,", "  ", "8,2024-01-01 00:00:00, 1,1", "9,2024-01-01 00:00:00,1,1\r"]
    folder = tempfile.mkdtemp(prefix="run-")
    os.mkdir(f"{folder}/file_name=007")
    with open(f"{folder}/file_name=007/a.csv", "w", newline="") as f:
        f.write("\n".join(["id,datetime,user_id,location_id", *good, "", *bad]) + "\n")
    aside = run_folder(spark, "test")
    found = [tuple(r) for r in load_trip_files(spark, folder, run_folder(spark, "test"), aside).orderBy("id").collect()]
    leap = ("007", 1, dt.datetime(2024, 2, 29, 23, 59, 59), 7, 8)
    assert found == [leap, leap, ("007", 2, dt.datetime(2024, 3, 10, 2, 30), None, None)]
    assert sorted(r.line for r in spark.read.parquet(aside).collect()) == sorted(bad)


def test_recounted_period_is_stable_and_later_merges_skip_its_trips(spark):
    trip = "source string, id long, datetime timestamp_ntz"
    early = spark.createDataFrame([("direct", 1, START), ("direct", 2, START + dt.timedelta(days=1))], trip)
    late = spark.createDataFrame([("direct", 3, START), ("registered", 1, START + dt.timedelta(days=1))], trip)
    base = run_folder(spark, "test")
    refresh.build_incremental(spark, early, base)
    counts = lambda table: sorted((r.datetime.day, r.registered_count, r.direct_count) for r in table.collect())
    for _ in range(2):
        table = refresh.recount_period(spark, early.union(late), base, START, START + dt.timedelta(days=1))
        assert counts(table) == [(4, 0, 2), (5, 0, 1)]
    assert counts(refresh.merge_trips(spark, late, base)) == [(4, 0, 2), (5, 1, 1)]
    with pytest.raises(ValueError):
        refresh.recount_period(spark, late, base, START + dt.timedelta(minutes=1), START + dt.timedelta(days=1))


def test_stored_classifier_is_exact(spark):
    scaler = models.ScalerParams(["a", "b"], [0.1, 2 / 3], [1 / 3, 0.0])
    path = run_folder(spark, "test")
    models.save_logistic(spark, scaler, models.LogisticWeights(["a", "b"], [1e-17, -0.3], 0.7), path)
    found, weights = models.load_logistic(spark.newSession(), path)
    assert found == scaler and (weights.weights, weights.bias) == ([1e-17, -0.3], 0.7)
