"""Data-quality audits: trip-log health, hourly coverage, gaps, repeats, invariants.

Every audit is one or two aggregations. The expected-hour spine is generated with
``spark.range`` (one row per hour, split across tasks), never as one big array.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.functions.columns import floor_hour, wall_clock

# The two calendar years the rental system covers: first hour and the first hour after.
SPAN_START = dt.datetime(2023, 1, 1, 0, 0)
SPAN_END = dt.datetime(2025, 1, 1, 0, 0)


def hours_between(first: Column, last: Column) -> Column:
    """Whole wall-clock hours from ``first`` to ``last``, also across a change to summer time."""
    return (last - first).cast("interval hour").cast("long")


def expected_hours(
    spark: SparkSession, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END
) -> DataFrame:
    """Every hour from ``start`` (inclusive) to ``end`` (exclusive) as ``datetime``."""
    n = int((end - start).total_seconds() // 3600)
    return spark.range(n).select(
        F.timestamp_add("HOUR", F.col("id"), wall_clock(start)).alias("datetime")
    )


def in_period(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "datetime") -> DataFrame:
    """Rows whose wall-clock ``ts`` lies from ``start`` (included) to ``end`` (excluded).

    Plain comparisons with constants, so the filter reaches the table scan.
    """
    return df.where((F.col(ts) >= wall_clock(start)) & (F.col(ts) < wall_clock(end)))


def trip_quality(trips: DataFrame, start=SPAN_START, end=SPAN_END, late_hours: int = 24) -> DataFrame:
    """Per source: rows, distinct ids, repeats, nulls, out-of-span and late rows."""
    ts = F.col("datetime")
    late_limit = F.timestamp_add("HOUR", F.lit(late_hours), ts)
    return (
        trips.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(ts.isNull()).alias("null_datetime"),
            F.count_if(F.col("user_id").isNull()).alias("null_user"),
            F.count_if(F.col("location_id").isNull()).alias("null_location"),
            F.count_if(ts.isNotNull() & ((ts < wall_clock(start)) | (ts >= wall_clock(end)))).alias(
                "out_of_span"
            ),
            F.count_if(ts.isNotNull() & (F.col("landed_at") > late_limit)).alias(
                "late_rows"
            ),
        )
        .select(
            "source",
            "rows",
            "distinct_ids",
            (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
            "null_datetime",
            "null_user",
            "null_location",
            "out_of_span",
            "late_rows",
        )
    )


def timestamp_counts(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Rows per non-null timestamp, as ``datetime``, ``rows``."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.col(ts).alias("datetime"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def coverage(
    spark: SparkSession,
    df: DataFrame,
    ts: str = "datetime",
    start: dt.datetime = SPAN_START,
    end: dt.datetime = SPAN_END,
) -> DataFrame:
    """Expected, actual, missing, duplicated and out-of-range counts, and ``ok``.

    ``actual`` counts distinct in-range timestamps (an off-hour one counts but fills
    no slot); ``duplicated`` counts distinct in-range timestamps seen more than once;
    ``out_of_range`` counts rows and does not affect ``ok``.
    """
    last = end - dt.timedelta(hours=1)
    seen = timestamp_counts(df, ts).withColumn(
        "in_range", F.col("datetime").between(wall_clock(start), wall_clock(last))
    )
    spine = expected_hours(spark, start, end).withColumn("expected", F.lit(True))
    both = spine.join(seen, "datetime", "full")
    expected = F.col("expected").isNotNull()
    observed = F.col("rows").isNotNull()
    return both.agg(
        F.count_if(expected).alias("expected"),
        F.count_if(observed & F.col("in_range")).alias("actual"),
        F.count_if(expected & ~observed).alias("missing"),
        F.count_if(observed & F.col("in_range") & (F.col("rows") > 1)).alias("duplicated"),
        F.coalesce(F.sum(F.when(observed & ~F.col("in_range"), F.col("rows"))), F.lit(0))
        .cast("long")
        .alias("out_of_range"),
    ).withColumn("ok", (F.col("missing") == 0) & (F.col("duplicated") == 0))


def missing_hours(
    spark: SparkSession,
    df: DataFrame,
    ts: str = "datetime",
    start: dt.datetime = SPAN_START,
    end: dt.datetime = SPAN_END,
) -> DataFrame:
    """Expected hours that no timestamp of ``df`` equals exactly."""
    seen = df.where(F.col(ts).isNotNull()).select(F.col(ts).alias("datetime")).distinct()
    return expected_hours(spark, start, end).join(seen, "datetime", "left_anti")


def gap_ranges(missing: DataFrame, keys: tuple[str, ...] = ("source",)) -> DataFrame:
    """Merge runs of consecutive missing hours into (gap_start, gap_end, hours).

    Gaps and islands: within a run, hour index minus row number is constant. Each
    window partition is one source's missing hours, bounded by the span.
    """
    w = Window.partitionBy(*keys).orderBy("datetime")
    idx = hours_between(wall_clock(dt.datetime(1970, 1, 1)), F.col("datetime"))
    return (
        missing.withColumn("_run", idx - F.row_number().over(w))
        .groupBy(*keys, "_run")
        .agg(
            F.min("datetime").alias("gap_start"),
            F.max("datetime").alias("gap_end"),
            F.count(F.lit(1)).alias("hours"),
        )
        .drop("_run")
    )


def duplicate_times(
    df: DataFrame, ts: str = "datetime", limit: int = 20, keys: tuple[str, ...] = ()
) -> DataFrame:
    """The ``limit`` earliest timestamps that occur in more than one row."""
    dup = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.col(ts).alias("datetime"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    w = Window.partitionBy(*keys).orderBy("datetime")
    return dup.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit).drop("_n")


def series_invariants(df: DataFrame, ts: str = "datetime", count: str = "total_count") -> DataFrame:
    """Rows, null hours, repeated hours and bad counts of an hourly table, with ``ok``."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ts).isNull()).alias("null_hours"),
        F.count_distinct(F.col(ts)).alias("_distinct"),
        F.count_if(F.col(count).isNull() | (F.col(count) < 0)).alias("bad_counts"),
    )
    return agg.select(
        "rows",
        "null_hours",
        (F.col("rows") - F.col("_distinct") - F.col("null_hours")).alias("repeated_hours"),
        "bad_counts",
    ).withColumn(
        "ok",
        (F.col("null_hours") == 0) & (F.col("repeated_hours") == 0) & (F.col("bad_counts") == 0),
    )


def time_span(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """First and last time, hours the span implies (span + 1), rows and shortfall."""
    t = F.col(ts)
    return (
        df.where(t.isNotNull())
        .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("rows"))
        .withColumn("expected_hours", hours_between(F.col("first"), F.col("last")) + 1)
        .select(
            "first",
            "last",
            "expected_hours",
            "rows",
            (F.col("expected_hours") - F.col("rows")).alias("shortfall"),
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count (NaN counts as missing), missing and rows."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        present = c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            present = present & ~F.isnan(c)
        exprs.append(F.count_if(present).alias(f"nn_{f.name}"))
    agg = df.agg(*exprs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"nn_{f.name}").alias("non_null"),
            (F.col("_rows") - F.col(f"nn_{f.name}")).alias("missing"),
            F.col("_rows").alias("rows"),
        )
        for f in df.schema.fields
    ]
    return agg.select(F.inline(F.array(*entries)))


def duplicate_stats(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (null equals null), duplicates and their share."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias(
            "duplicate_share"
        ),
    )


def domain_check(df: DataFrame, cols: list[str], allowed=(0, 1)) -> DataFrame:
    """Per column, rows whose value is outside ``allowed`` (null counts as invalid)."""
    agg = df.agg(
        *[
            F.count_if(~F.coalesce(F.col(c).isin(*allowed), F.lit(False))).alias(c)
            for c in cols
        ]
    )
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(c).alias("invalid")) for c in cols
    ]
    return agg.select(F.inline(F.array(*entries))).withColumn("ok", F.col("invalid") == 0)


def one_hot_check(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose indicators (null as 0) do not sum to exactly 1."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0)))
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(total != 1).alias("violations")
    ).withColumn("ok", F.col("violations") == 0)


def domain_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: negatives, distinct values, distinct floors, min and max.

    Each column is first reduced to its distinct values (a partial aggregation), so a
    value repeated in a third of the rows costs no more than any other.
    """
    parts = []
    for c in cols:
        values = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("double").alias("v"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            values.agg(
                F.coalesce(F.sum(F.when(F.col("v") < 0, F.col("n"))), F.lit(0))
                .cast("long")
                .alias("negatives"),
                F.count(F.lit(1)).alias("distinct_values"),
                F.count_distinct(F.floor("v")).alias("distinct_after_floor"),
                F.min("v").alias("min"),
                F.max("v").alias("max"),
            ).select(F.lit(c).alias("column"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def series_coverage(
    series: DataFrame, members: DataFrame, key: str, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END
) -> DataFrame:
    """Coverage and gaps of many hourly series over the hours from ``start`` to ``end``.

    ``series`` holds distinct (key, datetime) hours; every ``key`` in it or in ``members``
    gets a row. A gap is a run of missing hours, also at either end of the span. Each
    window partition is one series, bounded by the hours of the span.
    """
    expected = int((end - start).total_seconds() // 3600)
    before = wall_clock(start - dt.timedelta(hours=1))
    inside = (F.col("datetime") >= wall_clock(start)) & (F.col("datetime") < wall_clock(end))
    order = Window.partitionBy(key, "inside").orderBy("datetime")
    hours = series.withColumn("inside", inside).withColumn(
        "gap", F.when(F.col("inside"), hours_between(F.coalesce(F.lag("datetime").over(order), before), F.col("datetime")) - 1)
    )
    found = hours.groupBy(key).agg(
        F.count_if("inside").alias("actual"),
        F.count_if(F.col("gap") > 0).alias("gaps"),
        F.max("gap").alias("longest_gap"),
        F.min(F.when(F.col("inside"), F.col("datetime"))).alias("first_hour"),
        F.max(F.when(F.col("inside"), F.col("datetime"))).alias("last_hour"),
        F.count_if(~F.col("inside")).alias("out_of_range"),
    )
    tail = hours_between(F.coalesce(F.col("last_hour"), before), wall_clock(end)) - 1
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return (
        members.select(key).distinct().join(found, key, "full")
        .select(
            key,
            F.lit(expected).cast("long").alias("expected"),
            count("actual").alias("actual"),
            (F.lit(expected) - count("actual")).alias("missing"),
            (count("gaps") + (tail > 0).cast("long")).alias("gaps"),
            F.greatest(count("longest_gap"), tail.cast("long")).alias("longest_gap"),
            "first_hour",
            "last_hour",
            count("out_of_range").alias("out_of_range"),
        )
        .withColumn("ok", F.col("missing") == 0)
    )


def measure_quality(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]], ts: str = "datetime") -> DataFrame:
    """Per month and measure: rows, nulls, NaNs and values outside the measure's range.

    ``ranges`` maps each measure to its least and greatest possible value, None for no
    limit. Rows without a time form a month of their own, null.
    """
    totals = [F.count(F.lit(1)).alias("rows")]
    for name, (least, most) in ranges.items():
        value = F.col(name)
        low = value < least if least is not None else F.lit(False)
        high = value > most if most is not None else F.lit(False)
        totals.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count_if(value.isNull()).alias("nulls"),
                F.count_if(F.isnan(value)).alias("nans"),
                F.count_if(~F.isnan(value) & (low | high)).alias("out_of_range"),
            ).alias(name)
        )
    months = df.groupBy(F.trunc(F.to_date(ts), "month").alias("month")).agg(*totals)
    return months.select("month", "rows", F.inline(F.array(*ranges))).select(
        "month", "measure", "rows", "nulls", "nans", "out_of_range"
    )


def usable(name: str, least: float | None, most: float | None) -> Column:
    """The measure ``name`` where it is finite and possible, else null."""
    value = F.col(name)
    possible = F.abs(value) < float("inf")
    if least is not None:
        possible &= value >= least
    if most is not None:
        possible &= value <= most
    return F.when(possible, value)


def repaired_weather(
    hours: DataFrame,
    readings: DataFrame,
    ranges: dict[str, tuple[float | None, float | None]],
    start: dt.datetime = SPAN_START,
    end: dt.datetime = SPAN_END,
) -> DataFrame:
    """Weather of every hour from ``start`` to ``end`` (excluded), with gaps filled from sensor readings.

    A measure is that of the hour's own row if usable, else the mean of the usable readings
    within the hour, else null; ``repaired`` counts those from readings. Of several rows for an
    hour the one with the least id counts, and of a reading sent again one copy. Conditions
    carry on from the last row that has any.
    """
    good = {name: usable(name, *limits) for name, limits in ranges.items()}
    own = hours.groupBy("datetime").agg(F.min_by(F.struct(*(v.alias(n) for n, v in good.items())), F.coalesce("id", F.lit(2**63 - 1))).alias("own"))
    sensed = (
        in_period(readings, start, end)
        .groupBy(floor_hour("datetime").alias("datetime"), "id")
        .agg(*(F.min(v).alias(n) for n, v in good.items()))
        .groupBy("datetime")
        .agg(F.struct(*(F.avg(n).alias(n) for n in good)).alias("sensed"))
    )
    # The first hour at which a row's conditions can be known.
    since = F.greatest(floor_hour(F.timestamp_add("MICROSECOND", F.lit(3_599_999_999), F.col("datetime"))), wall_clock(start))
    known = (
        hours.where(F.col("conditions").isNotNull() & F.col("datetime").isNotNull())
        .groupBy(since.alias("hour"))
        .agg(F.max_by("conditions", F.struct("datetime", -F.col("id"))).alias("conditions"))
        .withColumnRenamed("hour", "datetime")
    )
    # One row per hour of the span, whatever the number of readings.
    so_far = Window.orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    every = expected_hours(hours.sparkSession, start, end)
    for part in (own, sensed, known):
        every = every.join(part, "datetime", "left")
    filled = [F.col(f"own.{n}").isNull() & F.col(f"sensed.{n}").isNotNull() for n in good]
    return every.select(
        "datetime",
        F.last("conditions", ignorenulls=True).over(so_far).alias("conditions"),
        *(F.coalesce(f"own.{n}", f"sensed.{n}").alias(n) for n in good),
        sum((f.cast("int") for f in filled), F.lit(0)).alias("repaired"),
    )


def calendar_faults(days: DataFrame, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> DataFrame:
    """Holiday rows without a name, with a date that another row has too, or outside the span."""
    same_date = Window.partitionBy("date")
    return days.select(
        "id",
        "date",
        "holiday",
        (~F.coalesce(F.col("holiday").rlike(r"(?U)\S"), F.lit(False))).alias("missing_name"),
        (F.col("date").isNotNull() & (F.count(F.lit(1)).over(same_date) > 1)).alias("repeated_date"),
        F.coalesce((F.col("date") < F.lit(start.date())) | (F.col("date") >= F.lit(end.date())), F.lit(False)).alias(
            "outside_span"
        ),
    ).where("missing_name OR repeated_date OR outside_span")


def trips_before_opening(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: its trips, and those dated before its opening day (null where that is unknown).

    Trips are counted per station and day before they meet the stations, so a busy
    station costs one row a day.
    """
    days = (
        trips.where(F.col("datetime").isNotNull() & F.col("location_id").isNotNull())
        .select("source", "id", "location_id", F.to_date("datetime").alias("day"))
        .distinct()
        .groupBy("location_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    early = F.coalesce(F.sum(F.when(F.col("day") < F.col("opened_on"), F.col("n"))), F.lit(0))
    return (
        stations.select("location_id", "opened_on")
        .join(days, "location_id", "left")
        .groupBy("location_id", "opened_on")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
            F.when(F.col("opened_on").isNotNull(), early).alias("trips_before_opening"),
        )
    )


def repeated_under_new_ids(trips: DataFrame) -> DataFrame:
    """Trips of one source with equal time, rider and station but different ids, one row per burst."""
    same = ["source", "datetime", "user_id", "location_id"]
    return (
        trips.dropna("any", subset=same)
        .groupBy(*same, "id")
        .agg(F.max("landed_at").alias("landed_at"))
        .groupBy(*same)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("id").alias("first_id"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("trips") > 1)
    )


def completeness_by_delay(trips: DataFrame) -> DataFrame:
    """Per source and whole days from trip to landing: trips, those landed by then, and their share of all.

    ``trips`` holds every trip once. A trip that landed before its time counts as day 0.
    """
    days = (F.col("landed_at") - F.col("datetime")).cast("interval day").cast("int")
    counts = trips.groupBy("source", F.greatest(days, F.lit(0)).alias("delay_days")).agg(F.count(F.lit(1)).alias("trips"))
    # One row per source and day: a small table to sum up in order.
    landed = F.sum("trips").over(Window.partitionBy("source").orderBy("delay_days"))
    every = F.sum("trips").over(Window.partitionBy("source"))
    return counts.withColumns({"landed_trips": landed, "completeness": landed / every})


def lag_differences(features: DataFrame, hourly: DataFrame, lags: dict[str, int], start: dt.datetime = SPAN_START) -> DataFrame:
    """Per lag and month, how far lags that count rows are from the trips so many clock hours before.

    An hour without trips counts as 0; rows whose clock hour lies before ``start`` are left out.
    """
    parts = []
    for lag, hours in lags.items():
        before = hourly.select(F.timestamp_add("HOUR", F.lit(hours), "datetime").alias("datetime"), F.col("total_count").alias("_served"))
        compared = features.where(F.timestamp_add("HOUR", F.lit(-hours), F.col("datetime")) >= wall_clock(start))
        gap = F.abs(F.col(lag) - F.coalesce("_served", F.lit(0)))
        parts.append(
            compared.join(before, "datetime", "left")
            .groupBy(F.lit(lag).alias("lag"), F.trunc("datetime", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(gap != 0).alias("differing"), F.avg(gap).alias("mean_abs_difference"))
        )
    return reduce(DataFrame.unionByName, parts)


def outside_ranges(train: DataFrame, sources: dict[str, DataFrame], features: list[str]) -> DataFrame:
    """Per source and feature, the rows below and above the feature's range in ``train``."""
    long = lambda df: df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "value")
    limits = long(train).groupBy("feature").agg(F.min("value").alias("train_min"), F.max("value").alias("train_max"))
    parts = []
    for source, rows in sources.items():
        counted = (
            long(rows)
            .join(limits, "feature")
            .groupBy("feature")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("value") < F.col("train_min")).alias("below"),
                F.count_if(F.col("value") > F.col("train_max")).alias("above"),
            )
        )
        # Features of a source without rows are listed as well.
        parts.append(limits.join(counted, "feature", "left").fillna(0, ["rows", "below", "above"]).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts).select("source", "feature", "rows", "train_min", "train_max", "below", "above")
