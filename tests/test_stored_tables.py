"""Stored tables: overlapping jobs keep apart, read errors are raised, empty loads work."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.errors import AnalysisException
from demand_engine.operators.requests import validate
from demand_engine.plans import  passengers
from demand_engine.session import workspace
from demand_engine.sources import io
from demand_engine.sources.tables import REQUESTS, TRIPS
from demand_engine.streaming import refresh


def test_overlapping_jobs_return_their_own_data(spark, sf001, sf0001):
    alone = passengers.confusion_matrix(spark, sf001).collect()
    first = passengers.confusion_matrix(spark, sf001)
    passengers.confusion_matrix(spark, sf0001).collect()
    assert first.collect() == alone


def trips(spark, rows):
    return spark.createDataFrame([(s, *r) for s, r in rows], "source string, id bigint, datetime timestamp_ntz")


def test_failed_read_leaves_the_stored_table(spark, monkeypatch):
    import datetime as dt

    base = workspace(spark, "test", uuid.uuid4().hex)
    hour = dt.datetime(2024, 1, 1, 5)
    refresh.build_incremental(spark, trips(spark, [("registered", (1, hour)), ("direct", (1, hour))]), base)
    late = trips(spark, [("registered", (2, hour))])

    def fail(*_):
        raise AnalysisException("made-up read error of the test")

    with monkeypatch.context() as m:
        m.setattr(io, "read_if_written", fail)
        with pytest.raises(AnalysisException):
            refresh.merge_trips(spark, late, base)
    merged = refresh.merge_trips(spark, late, base).collect()
    assert [(r.registered_count, r.direct_count, r.total_count) for r in merged] == [(2, 1, 3)]


def test_empty_first_load(spark):
    base = workspace(spark, "test", uuid.uuid4().hex)
    assert refresh.build_incremental(spark, trips(spark, []), base).count() == 0
    assert refresh.merge_trips(spark, trips(spark, []), base).count() == 0


def test_time_with_a_line_end_is_refused(spark):
    # Made-up requests for the test.
    rows = [(1, "2024-03-05T08:00:00", "clear", False, 1.0, 1.0), (2, "2024-03-05T08:00:00\n", "clear", False, 1.0, 1.0)]
    found = {r.request_id: r.error for r in validate(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert found[1] is None and found[2]


def test_stored_trips_are_read_by_month(spark):
    import datetime as dt

    base = workspace(spark, "test", uuid.uuid4().hex)
    hours = [dt.datetime(2024, m, 1, 5) for m in range(1, 7)]
    refresh.build_incremental(spark, trips(spark, [("direct", (m, hour)) for m, hour in enumerate(hours)]), base)
    stored = spark.read.schema(f"{refresh.TRIP_IDS}, version int").parquet(f"{base}/trip_ids")
    again = trips(spark, [("direct", (2, hours[2])), ("direct", (9, hours[2]))])
    left = refresh._not_stored(refresh._trip_keys(again), stored)
    assert [r.id for r in left.collect()] == [9]
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2024-03-01", left._jdf.queryExecution().toString())
    merged = {r.datetime: r.total_count for r in refresh.merge_trips(spark, again, base).collect()}
    assert merged == {hour: 1 + (hour == hours[2]) for hour in hours}
