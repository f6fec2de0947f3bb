"""Incremental hourly counts: build from the trips that had landed by a cutoff, then
upsert the trips that landed after it, as a job of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import wall_clock
from demand_engine.plans.demand import LANDING_CUTOFF, trips
from demand_engine.session import run_folder
from demand_engine.streaming.refresh import HOURLY_COLUMNS, build_incremental, merge_trips, recount_period


def incremental_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly table built from trips landed before the cutoff, then merged with the rest.

    The merge is run twice; the second run finds every trip id already counted and
    leaves the table as it was.
    """
    base = run_folder(spark, "incremental_hourly")
    raw = trips(spark, data_dir)
    cutoff = wall_clock(LANDING_CUTOFF)
    build_incremental(spark, raw.where(F.col("landed_at") < cutoff), base)
    late = raw.where(F.col("landed_at") >= cutoff)
    merge_trips(spark, late, base)
    return merge_trips(spark, late, base)


def backfill_period(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 6, 1),
    end: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """Hourly table built from trips landed before the cutoff, with one period recounted from all trips."""
    base = run_folder(spark, "backfilled_hourly")
    raw = trips(spark, data_dir)
    build_incremental(spark, raw.where(F.col("landed_at") < wall_clock(LANDING_CUTOFF)), base)
    return recount_period(spark, raw, base, start, end).select(*HOURLY_COLUMNS)
