"""From trip logs to the hourly modelling table.

The trip logs are the only inputs that grow with the data. They are reduced to one
row per (hour, source, trip id) with a partial (map-side) aggregation before any
shuffle, so re-sent copies of a trip, however many, never travel twice and never
gather in one task. Everything after ``hourly_counts`` works on at most one row per
hour of the span (times the weather and holiday multiplicities), a table whose
size is set by the calendar, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_engine.functions.columns import (
    calendar_columns,
    collapse_conditions,
    floor_hour,
    hour_cos,
    hour_sin,
    is_peak_hour,
    time_of_day,
)

WEATHER_COLUMNS = [
    "conditions",
    "temperature_c",
    "perceived_temperature_c",
    "humidity",
    "windspeed_kmh",
]

PREPARED_COLUMNS = [
    "datetime",
    "total_count",
    "hour",
    "day_of_month",
    "month",
    "year",
    "week",
    "day_of_week",
    "is_weekend",
    *WEATHER_COLUMNS,
    "is_holiday",
]

FIRST_LAYOUT_COLUMNS = [
    "datetime",
    "registered_count",
    "direct_count",
    "total_count",
    "hour",
    "date",
    "day",
    "is_weekend",
    "time_of_day",
    *WEATHER_COLUMNS,
    "is_holiday",
]

LAGS = (1, 24, 168)

FEATURE_COLUMNS = [
    *PREPARED_COLUMNS,
    "hour_sin",
    "hour_cos",
    "is_peak_hour",
    *[f"lag_{k}h" for k in LAGS],
]


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per (source, id) with a non-null ``datetime``.

    Re-sent copies carry the same id and values, so the first row of each id is the
    trip. Rows without a time are left out (see ``quarantined_trips``).
    """
    return trips.where(F.col("datetime").isNotNull()).dropDuplicates(["source", "id"])


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """Rows that cannot be placed in time: null ``datetime``."""
    return trips.where(F.col("datetime").isNull())


def trip_hours(trips: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (keys, hour, source, id) of timed trips.

    Copies of a trip share their hour, so grouping on the hour and id de-duplicates
    and buckets in one partial-plus-final aggregation.
    """
    return (
        trips.where(F.col("datetime").isNotNull())
        .select(*keys, floor_hour("datetime").alias("datetime"), "source", "id")
        .distinct()
    )


def count_by_source(hours: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Registered, direct and total trips per (keys, hour)."""
    return (
        hours.groupBy(*keys, "datetime")
        .agg(
            F.count_if(F.col("source") == "registered").alias("registered_count"),
            F.count_if(F.col("source") == "direct").alias("direct_count"),
        )
        .withColumn("total_count", F.col("registered_count") + F.col("direct_count"))
    )


def hourly_counts(trips: DataFrame) -> DataFrame:
    """One row per hour with at least one trip: per-source and total counts.

    ``trips`` carries a ``source`` column (``registered`` or ``direct``). Hours with
    no trip in either log have no row; no row has a null hour.
    """
    return count_by_source(trip_hours(trips)).select(
        "datetime", "registered_count", "direct_count", "total_count"
    )


def station_hourly_counts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly trip counts per start station, with the station's name and zone.

    Trips without a station are left out; stations absent from ``stations`` are kept
    with null name and zone. ``stations`` is a dimension of one row per station, so
    the optimizer broadcasts it when its measured size allows.
    """
    counts = count_by_source(
        trip_hours(trips.where(F.col("location_id").isNotNull()), ("location_id",)),
        ("location_id",),
    )
    return counts.join(
        stations.select("location_id", "name", "zone"), "location_id", "left"
    ).select(
        "location_id",
        "datetime",
        "name",
        "zone",
        "registered_count",
        "direct_count",
        "total_count",
    )


def with_calendar(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumns(calendar_columns(ts))


def with_weather(df: DataFrame, weather: DataFrame, on: str = "datetime") -> DataFrame:
    """Left join of weather on the exact hour; unmatched hours keep null weather.

    No key is de-duplicated: an hour matching k weather rows yields k rows.
    """
    w = weather.select(F.col("datetime").alias(on), *WEATHER_COLUMNS)
    return df.join(w, on, "left")


def with_holidays(df: DataFrame, holidays: DataFrame, ts: str = "datetime") -> DataFrame:
    """Left join of holidays on the calendar date; ``is_holiday`` = name present.

    Each matching holiday row yields its own row; unmatched rows get false.
    """
    h = holidays.select(F.col("date").alias("_holiday_date"), F.col("holiday").alias("_holiday"))
    joined = df.join(h, F.to_date(F.col(ts)) == F.col("_holiday_date"), "left")
    return joined.withColumn("is_holiday", F.col("_holiday").isNotNull()).drop(
        "_holiday_date", "_holiday"
    )


def prepare(hourly: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """The 15-column modelling table: counts, calendar, weather, holiday flag."""
    return (
        hourly.select("datetime", "total_count")
        .transform(with_calendar)
        .transform(with_weather, weather)
        .transform(with_holidays, holidays)
        .select(*PREPARED_COLUMNS)
    )


def prepare_first_layout(
    hourly: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """The earlier 15-column layout: per-source counts, date, weekday, time of day."""
    cal = calendar_columns("datetime")
    return (
        hourly.select("datetime", "registered_count", "direct_count", "total_count")
        .withColumns(
            {
                "hour": cal["hour"],
                "date": F.to_date("datetime"),
                "day": cal["day_of_week"],
                "is_weekend": cal["is_weekend"],
            }
        )
        .withColumn("time_of_day", time_of_day("hour"))
        .transform(with_weather, weather)
        .transform(with_holidays, holidays)
        .select(*FIRST_LAYOUT_COLUMNS)
    )


def series_order(df: DataFrame, first: str = "datetime") -> list:
    """Total order of a table: ``first``, then every other column ascending, nulls first."""
    return [F.col(first).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c != first
    ]


def with_row_lags(
    df: DataFrame,
    value: str,
    order: list,
    lags: tuple[int, ...] = LAGS,
    keys: tuple[str, ...] = (),
    suffix: str = "h",
) -> DataFrame:
    """``lag_<k><suffix>`` = ``value`` of the row k positions earlier, as double.

    Offsets count **rows** in ``order`` within each ``keys`` partition, not clock
    time: after a gap in the series a lag reaches further back than k hours. Gaps are
    not filled. Each partition is one hourly series, so its size is bounded by the
    hours of the span rather than by the trip volume.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {f"lag_{k}{suffix}": F.lag(F.col(value).cast("double"), k).over(w) for k in lags}
    )


def engineer(prepared: DataFrame) -> DataFrame:
    """The 21-column feature table.

    Flags become 0/1, rain labels merge, the hour gets a cyclic encoding and a peak
    flag, and lags are taken by row offset over the table's total order. Only then are
    rows with any null dropped, so a row without weather still feeds later lags.
    """
    order = series_order(prepared.select(*PREPARED_COLUMNS))
    featured = (
        prepared.select(*PREPARED_COLUMNS)
        .transform(with_row_lags, "total_count", order)
        .withColumns(
            {
                "is_weekend": F.col("is_weekend").cast("int"),
                "is_holiday": F.col("is_holiday").cast("int"),
                "conditions": collapse_conditions("conditions"),
                "hour_sin": hour_sin("hour"),
                "hour_cos": hour_cos("hour"),
            }
        )
        .withColumn("is_peak_hour", is_peak_hour("hour", "is_weekend"))
    )
    return featured.select(*FEATURE_COLUMNS).dropna("any")


def station_lags(station_hourly: DataFrame) -> DataFrame:
    """Row-offset lags of each station's own hourly series; nothing is dropped."""
    base = station_hourly.select("location_id", "datetime", "total_count")
    return with_row_lags(
        base, "total_count", [F.col("datetime").asc()], keys=("location_id",)
    )
