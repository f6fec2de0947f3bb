"""Results are wall-clock times, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from demand_engine.functions.columns import wall_clock
from demand_engine.plans import audits, demand, incremental

JOBS = [
    demand.coverage_summary,
    demand.missing_hours,
    demand.gap_ranges,
    demand.snapshot_outputs,
    demand.trip_quality_summary,
    audits.station_coverage_summary,
    incremental.incremental_hourly_merge,
    incremental.backfill_period,
]


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_ignore_the_time_zone(spark, sf0001, in_zone, job):
    found = []
    for zone in ("America/New_York", "UTC"):
        in_zone(zone)
        found.append(sorted(map(str, job(spark, sf0001).collect())))
    assert found[0] == found[1]


def test_constants_are_wall_clock_times(spark, in_zone):
    times = [dt.datetime(2023, 1, 1), dt.datetime(2024, 3, 10, 2, 30), dt.datetime.min]
    in_zone("America/New_York")
    assert list(spark.range(1).select(*[wall_clock(t).alias(f"t{i}") for i, t in enumerate(times)]).first()) == times
