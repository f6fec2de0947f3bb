"""Hand-built cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_engine.functions.columns import calendar_columns, floor_hour, is_peak_hour, sigmoid, to_count
from demand_engine.operators import demand as D
from demand_engine.operators import evaluate as E
from demand_engine.operators import models as M
from demand_engine.operators import profile as P
from demand_engine.operators import quality as Q
from demand_engine.operators import requests as R
from demand_engine.operators.splits import seeded_split
from demand_engine.sources import io

TRIPS = "source string, id bigint, datetime timestamp_ntz, user_id bigint, location_id bigint, landed_at timestamp_ntz"


def ts(h, m=0, day=1):
    return dt.datetime(2024, 1, day, h, m)


def test_one_sided_hours_and_null_times(spark):
    rows = [
        ("registered", 1, ts(0, 10), 1, 1, ts(1)),
        ("registered", 2, ts(0, 50), 1, 1, ts(1)),
        ("registered", 3, None, 1, 1, ts(1)),
        ("direct", 1, ts(0, 59), None, 1, ts(1)),
        ("direct", 2, ts(2, 0), None, 1, ts(3)),
        ("direct", 2, ts(2, 0), None, 1, ts(3)),
    ]
    out = D.hourly_counts(spark.createDataFrame(rows, TRIPS)).orderBy("datetime").collect()
    assert [(r.datetime, r.registered_count, r.direct_count, r.total_count) for r in out] == [
        (ts(0), 2, 1, 3),
        (ts(2), 0, 1, 1),
    ]


def test_lags_count_rows_not_hours(spark):
    df = spark.createDataFrame([(ts(0), 5), (ts(1), 6), (ts(3), 7)], "datetime timestamp_ntz, total_count bigint")
    out = D.with_row_lags(df, "total_count", [F.col("datetime")], lags=(1,)).orderBy("datetime").collect()
    assert [r.lag_1h for r in out] == [None, 5.0, 6.0]


def test_floor_hour_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2011, 3, 13, 2, 30),)], "t timestamp_ntz")
        assert df.select(floor_hour("t").alias("h")).first().h == dt.datetime(2011, 3, 13, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Etc/UTC")


def test_year_boundary_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 1, 1, 8),)], "datetime timestamp_ntz")
    r = df.select(*[v.alias(k) for k, v in calendar_columns().items()]).first()
    assert (r.week, r.year, r.day_of_week, r.is_weekend) == (52, 2011, 5, True)


def test_peak_hour_edges(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    weekday = df.select(F.sum(is_peak_hour("hour", F.lit(False)))).first()[0]
    weekend = df.select(F.sum(is_peak_hour("hour", F.lit(True)))).first()[0]
    assert (weekday, weekend) == (6, 5)


def test_coverage_counts_and_gaps(spark):
    seen = [ts(0), ts(0), ts(0), ts(3), ts(5)]
    df = spark.createDataFrame([(t,) for t in seen], "datetime timestamp_ntz")
    cov = Q.coverage(spark, df, start=ts(0), end=ts(6)).first()
    assert (cov.expected, cov.actual, cov.missing, cov.duplicated, cov.out_of_range) == (6, 3, 3, 1, 0)
    missing = Q.missing_hours(spark, df, start=ts(0), end=ts(6)).withColumn("source", F.lit("x"))
    gaps = sorted((r.gap_start, r.gap_end, r.hours) for r in Q.gap_ranges(missing).collect())
    assert gaps == [(ts(1), ts(2), 2), (ts(4), ts(4), 1)]


def test_unseen_category_gets_zeros(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "c string, y double")
    cats = M.training_categories(train, "c")
    row = spark.createDataFrame([("z",)], "c string").select(*M.one_hot_columns("c", cats).values()).first()
    assert tuple(row) == (0, 0, 0)


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 4.0), (3.0, 4.0)], "a double, b double")
    params = M.fit_scaler(df, ["a", "b"])
    out = df.select(*[v.alias(k) for k, v in params.columns().items()]).orderBy("a").collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_stratified_sizes_are_exact(spark):
    rows = [(i, 1) for i in range(330)] + [(1000 + i, 0) for i in range(487)]
    df = spark.createDataFrame(rows, "k int, survived int")
    split = seeded_split(df, label="survived", test=0.2, seed=42)
    counts = {(r.survived, r.split): r["count"] for r in split.groupBy("survived", "split").count().collect()}
    assert counts[(1, "test")] == 66 and counts[(0, "test")] == 98
    assert split.count() == 817
    again = seeded_split(df.repartition(3), label="survived", test=0.2, seed=42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_split_keeps_identical_rows(spark):
    df = spark.createDataFrame([(1, 0)] * 50 + [(2, 1)] * 50, "k int, y int")
    split = seeded_split(df, label=None, test=0.2, chunk_rows=7)
    assert split.count() == 100
    assert split.where("split = 'test'").count() == 20


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = P.describe(df, ["v"]).first()
    assert (r.p25, r.p50) == (1.75, 2.5)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    r = {(x.a, x.b): x.r for x in P.correlations(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "a")] is None and r[("b", "b")] == pytest.approx(1.0)


def test_round_clamp(spark):
    df = spark.createDataFrame([(-0.7,), (2.5,), (3.5,), (None,)], "x double")
    assert [r.c for r in df.select(to_count("x").alias("c")).collect()] == [0, 2, 4, None]


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "y int, s double")
    assert E.roc_auc(df, "y", "s").first().auc == pytest.approx(0.875)


def test_roc_curve_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.7), (0, 0.6), (1, 0.5)], "y int, s double")
    pts = [(r.point, r.fpr, r.tpr) for r in E.roc_curve(df, "y", "s").orderBy("point").collect()]
    assert pts[0] == (0, 0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    assert [p[0] for p in pts] == list(range(len(pts)))
    assert len(pts) == 4


def test_no_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    r = E.classification_metrics(df, "y", "p").first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_first_descent_loss_is_ln2(spark):
    df = spark.createDataFrame([(0.5, 1), (-1.0, 0), (2.0, 1)], "x double, y int")
    fit = M.fit_logistic_gd(df, ["x"], "y", max_iter=3)
    assert fit.losses[0] == pytest.approx(math.log(2))


def test_descent_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-3, 4, (200, 2)).astype(float)
    y = (x[:, 0] + rng.normal(size=200) > 0).astype(float)
    fit = M.fit_logistic_gd(spark.createDataFrame([(*a, b) for a, b in zip(x.tolist(), y.tolist())], "a double, b double, y double"), ["a", "b"], "y", max_iter=40)
    w, bias, losses = np.zeros(2), 0.0, []
    for step in range(40):
        p = 1 / (1 + np.exp(-(x @ w + bias)))
        losses.append(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
        w, bias = w - 0.1 * x.T @ (p - y) / len(y), bias - 0.1 * np.mean(p - y)
        if step and abs(losses[-1] - losses[-2]) < 1e-6:
            break
    assert fit.steps == len(losses) and fit.losses == pytest.approx(losses)
    assert fit.weights == pytest.approx(w.tolist()) and fit.bias == pytest.approx(bias)


def test_stable_sigmoid(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "z double")
    assert [r.p for r in df.select(sigmoid("z").alias("p")).collect()] == [0.0, 0.5, 1.0]


def test_bad_requests(spark):
    # Made-up requests for the test.
    rows = [
        (1, "2024-03-05T08:00:00", "rain", False, 1.0, 1.0),
        (2, "2024-03-05 08:00:00+02:00", "clear", None, -1.0, 1.0),
        (3, "2024-03-05T08:00:00Z", "clear", True, float("nan"), 1.0),
        (4, None, "clear", True, 1.0, 1.0),
        (5, "2024-02-30T08:00:00", "clear", True, 1.0, 1.0),
        (6, "2024-03-05T08:30:00.5", "clouds", None, 1.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, timestamp string, conditions string, is_holiday boolean, lag_1h double, lag_168h double")
    out = {r.request_id: r for r in R.validate(df).collect()}
    assert [out[i].error for i in range(1, 7)] == ["conditions", "lag_1h", "lag_1h", "timestamp", "timestamp", None]
    assert out[2].ts == dt.datetime(2024, 3, 5, 8) and out[3].lag_1h is None
    assert out[6].ts == dt.datetime(2024, 3, 5, 8, 30, 0, 500000) and out[6].is_holiday is False


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = 3 + x @ np.array([2.0, -1.0]) + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    spec = M.RegressionSpec(name="r", numeric=["a", "b"], categorical=None, estimator="ridge", params={"alpha": 1.0})
    model = M.fit_regression(df, spec, "y")
    lin = M.regressor(model)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(2), xc.T @ yc)
    assert lin.coefficients.toArray() == pytest.approx(w, abs=1e-6)
    assert lin.intercept == pytest.approx(y.mean() - x.mean(0) @ w, abs=1e-6)


def test_fingerprint_is_order_free_and_sensitive(spark):
    base = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "k int, s string")
    fp = io.fingerprint_value(base)
    assert io.fingerprint_value(base.repartition(3).orderBy(F.desc("k"))) == fp
    assert io.fingerprint_value(base.union(base.limit(1))) != fp
    swapped = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "k int, s string")
    assert io.fingerprint_value(swapped) != fp


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    h = {r.bin: r for r in P.histogram(df, "v", 10).collect()}
    assert len(h) == 10 and h[10].rows == 1 and h[1].rows == 1 and h[2].rows == 1
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    hc = sorted(P.histogram(const, "v", 2).collect(), key=lambda r: r.bin)
    assert (hc[0].lower, hc[-1].upper, sum(r.rows for r in hc)) == (4.5, 5.5, 2)


def test_repeated_holiday_doubles_rows(spark):
    hourly = spark.createDataFrame([(ts(8), 3)], "datetime timestamp_ntz, total_count bigint")
    hol = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "A"), (2, dt.date(2024, 1, 1), "B")], "id bigint, date date, holiday string"
    )
    assert D.with_holidays(hourly, hol).where("is_holiday").count() == 2
