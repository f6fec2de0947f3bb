"""Weather repair on hand-made hours: own values first, then readings, conditions carried on."""

from __future__ import annotations

import datetime as dt

from demand_engine.operators.quality import repaired_weather


def test_gaps_are_filled_from_readings(spark):
    at = lambda hour, minute=0: dt.datetime(2023, 1, 1, hour, minute)
    kind = "id long, datetime timestamp_ntz, conditions string, humidity double"
    hours = [(5, at(1), "rain", 50.0), (4, at(1), "clear", 999.0), (6, at(3), None, 40.0), (7, at(3, 30), "clouds", 1.0), (8, None, "snow", 1.0)]
    readings = [(1, at(1, 5), None, 20.0), (1, at(1, 5), None, 20.0), (2, at(1, 59), None, 40.0), (3, at(1, 7), None, float("nan"))]
    readings += [(4, at(3, 1), None, 90.0), (5, at(4), None, -1.0), (6, None, None, 3.0)]
    found = repaired_weather(
        spark.createDataFrame(hours, kind), spark.createDataFrame(readings, kind).drop("conditions"), {"humidity": (0.0, 100.0)}, at(0), at(5)
    )
    assert [tuple(r) for r in found.orderBy("datetime").collect()] == [
        (at(0), None, None, 0), (at(1), "clear", 30.0, 1), (at(2), "clear", None, 0), (at(3), "clear", 40.0, 0), (at(4), "clouds", None, 0),
    ]
