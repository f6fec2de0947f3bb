"""Streaming refresh and streaming scoring agree with their batch counterparts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import as_bag
from demand_engine.operators import demand as D
from demand_engine.operators import models as M
from demand_engine.operators import requests as R
from demand_engine.session import workspace
from demand_engine.sources.tables import TRIP_SOURCES, read_table, read_trip_logs
from demand_engine.streaming.refresh import build_incremental, merge_trips, refresh_hourly
from demand_engine.streaming.scoring import score_stream

CUTOFF = dt.datetime(2024, 7, 1)


def _area(spark, name):
    return workspace(spark, "test_runs", name, uuid.uuid4().hex)


def test_refresh_equals_batch_and_survives_restart(spark, sf0001):
    area = _area(spark, "refresh")
    landing = {label: f"{area}/landing/{label}" for label in TRIP_SOURCES}
    versions = []
    cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
    for i, cond in enumerate([F.col("landed_at") < cutoff, F.col("landed_at") >= cutoff]):
        for label, table in TRIP_SOURCES.items():
            rows = read_table(spark, sf0001, table).where(cond)
            rows.withColumn("_m", F.month("landed_at")).write.partitionBy("_m").parquet(f"{landing[label]}/stage={i}")
        refresh_hourly(spark, landing, f"{area}/out", f"{area}/ckpt", lambda v, h: versions.append(v), 3)
    final = refresh_hourly(spark, landing, f"{area}/out", f"{area}/ckpt", lambda v, h: versions.append(v), 3)
    batch = D.hourly_counts(read_trip_logs(spark, sf0001))
    assert as_bag(final.collect()) == as_bag(batch.select(*final.columns).collect())
    # Two data versions, and the rerun with nothing new reports the last one again.
    assert len(set(versions)) == 2 and versions[-1] == versions[-2]


def test_a_month_of_stored_trips_is_one_file_per_batch(spark):
    area = _area(spark, "few_files")
    trips = spark.range(0, 1200, 1, 4).selectExpr(
        "id", "timestamp_ntz'2024-01-01' + make_interval(0, id % 12) as datetime", "id as user_id", "id as location_id", "datetime as landed_at"
    )
    landing = {label: f"{area}/landing/{label}" for label in TRIP_SOURCES}
    # Small tables keep their tasks, as large ones do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for batch in range(2):
            for folder in landing.values():
                # The second batch sends half of the first again.
                trips.withColumn("id", F.col("id") + 600 * batch).write.parquet(f"{folder}/{batch}")
            hourly = refresh_hourly(spark, landing, f"{area}/out", f"{area}/ckpt")
        build_incremental(spark, trips.withColumn("source", F.lit("direct")), f"{area}/base")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.total_count for r in hourly.collect()} == {2 * 150}
    assert len(spark.read.parquet(f"{area}/out/trips").inputFiles()) == 2 * 12
    assert len(spark.read.parquet(f"{area}/base/trip_ids").inputFiles()) == 12


def test_incremental_merge_is_idempotent(spark, sf0001):
    base = _area(spark, "merge")
    raw = read_trip_logs(spark, sf0001)
    cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
    build_incremental(spark, raw.where(F.col("landed_at") < cutoff), base)
    once = merge_trips(spark, raw.where(F.col("landed_at") >= cutoff), base).collect()
    twice = merge_trips(spark, raw.where(F.col("landed_at") >= cutoff), base).collect()
    assert as_bag(once) == as_bag(twice)
    batch = D.hourly_counts(raw)
    assert as_bag([r[:4] for r in once]) == as_bag(batch.collect())


def test_stream_scoring_equals_batch(spark, sf0001):
    area = _area(spark, "score")
    reqs = read_table(spark, sf0001, "demand_requests")
    train = R.features(R.validate(reqs)).withColumn("total_count", F.col("lag_1h"))
    model = M.fit_regression(train, M.RegressionSpec(name="t", numeric=M.DEMAND_NUMERIC), "total_count")
    for i, cond in enumerate([F.col("request_id") <= 100, F.col("request_id") > 100]):
        reqs.where(cond).withColumn("_p", F.pmod("request_id", F.lit(3))).write.partitionBy("_p").parquet(
            f"{area}/landing/stage={i}"
        )
        score_stream(spark, f"{area}/landing", model, "m", "1", f"{area}/out", f"{area}/ckpt", 2)
    streamed = score_stream(spark, f"{area}/landing", model, "m", "1", f"{area}/out", f"{area}/ckpt", 2)
    batch = R.score(reqs, model, "m", "1")
    assert as_bag(streamed.collect()) == as_bag(batch.select(*streamed.columns).collect())
    assert streamed.count() == streamed.select("request_id").distinct().count()


class _CountingModel:
    """Predicts 1 for every row and counts the rows that it is asked for."""

    def __init__(self, spark):
        self.asked = spark.sparkContext.accumulator(0)

    def transform(self, rows):
        asked = self.asked

        def predict(_):
            asked.add(1)
            return 1.0

        return rows.withColumn("prediction", F.udf(predict, "double")("request_id"))


def test_stream_asks_the_model_once_per_request(spark, sf0001):
    area = _area(spark, "score_once")
    requests = read_table(spark, sf0001, "demand_requests")
    model = _CountingModel(spark)
    requests.repartition(4).write.parquet(f"{area}/landing/first")
    scored = score_stream(spark, f"{area}/landing", model, "m", "1", f"{area}/out", f"{area}/ckpt")
    assert model.asked.value == scored.count() == requests.select("request_id").distinct().count()
    # Requests sent again are not scored again.
    requests.limit(50).write.parquet(f"{area}/landing/again")
    assert score_stream(spark, f"{area}/landing", model, "m", "1", f"{area}/out", f"{area}/ckpt").count() == model.asked.value
