"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement runs over views named after the raw tables and returns what the job of
the same name returns; tests compare the two. The SQL is written independently of the
Spark code, from the definition of each result.
"""

from __future__ import annotations

# Distinct timed trips of both logs with their wall-clock hour.
_TRIPS = """
trips AS (
  SELECT DISTINCT 'registered' AS source, id, date_trunc('hour', datetime) AS hour
  FROM registered_rentals WHERE datetime IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'direct' AS source, id, date_trunc('hour', datetime) AS hour
  FROM direct_rentals WHERE datetime IS NOT NULL
)"""

_HOURLY = _TRIPS + """,
hourly AS (
  SELECT hour AS datetime,
         count(*) FILTER (WHERE source = 'registered') AS registered_count,
         count(*) FILTER (WHERE source = 'direct') AS direct_count,
         count(*) AS total_count
  FROM trips GROUP BY hour
)"""

_WEATHER = """
weather AS (
  SELECT datetime, conditions,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
         CASE WHEN isnan(perceived_temperature_c) THEN NULL ELSE perceived_temperature_c END AS perceived_temperature_c,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(windspeed_kmh) THEN NULL ELSE windspeed_kmh END AS windspeed_kmh
  FROM weather_hours
)"""

_PREPARED = _HOURLY + "," + _WEATHER + """,
prepared AS (
  SELECT h.datetime, h.total_count,
         CAST(hour(h.datetime) AS INTEGER) AS hour,
         CAST(day(h.datetime) AS INTEGER) AS day_of_month,
         CAST(month(h.datetime) AS INTEGER) AS month,
         CAST(year(h.datetime) AS INTEGER) AS year,
         CAST(week(h.datetime) AS INTEGER) AS week,
         CAST(isodow(h.datetime) - 1 AS INTEGER) AS day_of_week,
         isodow(h.datetime) - 1 >= 5 AS is_weekend,
         w.conditions, w.temperature_c, w.perceived_temperature_c, w.humidity, w.windspeed_kmh,
         hol.holiday IS NOT NULL AS is_holiday
  FROM hourly h
  LEFT JOIN weather w ON w.datetime = h.datetime
  LEFT JOIN holidays hol ON hol.date = CAST(h.datetime AS DATE)
)"""

_ORDER = """datetime NULLS FIRST, total_count NULLS FIRST, hour NULLS FIRST,
  day_of_month NULLS FIRST, month NULLS FIRST, year NULLS FIRST, week NULLS FIRST,
  day_of_week NULLS FIRST, is_weekend NULLS FIRST, conditions NULLS FIRST,
  temperature_c NULLS FIRST, perceived_temperature_c NULLS FIRST, humidity NULLS FIRST,
  windspeed_kmh NULLS FIRST, is_holiday NULLS FIRST"""

_FEATURES = _PREPARED + f""",
lagged AS (
  SELECT *,
         CAST(lag(total_count, 1) OVER w AS DOUBLE) AS lag_1h,
         CAST(lag(total_count, 24) OVER w AS DOUBLE) AS lag_24h,
         CAST(lag(total_count, 168) OVER w AS DOUBLE) AS lag_168h
  FROM prepared WINDOW w AS (ORDER BY {_ORDER})
),
features AS (
  SELECT datetime, total_count, hour, day_of_month, month, year, week, day_of_week,
         CAST(is_weekend AS INTEGER) AS is_weekend,
         CASE WHEN conditions IN ('light_rain', 'heavy_rain') THEN 'rain' ELSE conditions END AS conditions,
         temperature_c, perceived_temperature_c, humidity, windspeed_kmh,
         CAST(is_holiday AS INTEGER) AS is_holiday,
         sin(2 * pi() * hour / 24) AS hour_sin,
         cos(2 * pi() * hour / 24) AS hour_cos,
         CASE WHEN NOT is_weekend AND (hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19) THEN 1
              WHEN is_weekend AND hour BETWEEN 12 AND 16 THEN 1 ELSE 0 END AS is_peak_hour,
         lag_1h, lag_24h, lag_168h
  FROM lagged
  WHERE datetime IS NOT NULL AND total_count IS NOT NULL AND conditions IS NOT NULL
    AND temperature_c IS NOT NULL AND perceived_temperature_c IS NOT NULL
    AND humidity IS NOT NULL AND windspeed_kmh IS NOT NULL
    AND lag_1h IS NOT NULL AND lag_24h IS NOT NULL AND lag_168h IS NOT NULL
)"""

_SPLIT = _FEATURES + """,
numbered AS (
  SELECT *, row_number() OVER (ORDER BY datetime, total_count, hour, conditions NULLS FIRST,
                               temperature_c, perceived_temperature_c, humidity, windspeed_kmh, is_holiday) AS rn,
         count(*) OVER () AS n
  FROM features
),
split AS (
  SELECT *, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM numbered
)"""

HOURLY_DEMAND_SQL = "WITH" + _HOURLY + "\nSELECT * FROM hourly"

PREPARED_DATASET_SQL = "WITH" + _PREPARED + "\nSELECT * FROM prepared"

PREPARED_FIRST_LAYOUT_SQL = "WITH" + _HOURLY + "," + _WEATHER + """
SELECT h.datetime, h.registered_count, h.direct_count, h.total_count,
       CAST(hour(h.datetime) AS INTEGER) AS hour,
       CAST(h.datetime AS DATE) AS date,
       CAST(isodow(h.datetime) - 1 AS INTEGER) AS day,
       isodow(h.datetime) - 1 >= 5 AS is_weekend,
       CAST(floor(hour(h.datetime) / 6) AS INTEGER) AS time_of_day,
       w.conditions, w.temperature_c, w.perceived_temperature_c, w.humidity, w.windspeed_kmh,
       hol.holiday IS NOT NULL AS is_holiday
FROM hourly h
LEFT JOIN weather w ON w.datetime = h.datetime
LEFT JOIN holidays hol ON hol.date = CAST(h.datetime AS DATE)"""

ENGINEERED_FEATURES_SQL = "WITH" + _FEATURES + "\nSELECT * FROM features"

INGEST_TRIPS_SQL = """
SELECT DISTINCT 'registered' AS source, id, datetime, user_id, location_id, landed_at
FROM registered_rentals WHERE datetime IS NOT NULL
UNION ALL
SELECT DISTINCT 'direct' AS source, id, datetime, user_id, location_id, landed_at
FROM direct_rentals WHERE datetime IS NOT NULL"""

_QUALITY_ONE = """
SELECT '{label}' AS source, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS repeated_rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_datetime,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE location_id IS NULL) AS null_location,
       count(*) FILTER (WHERE datetime < TIMESTAMP '2023-01-01' OR datetime >= TIMESTAMP '2025-01-01') AS out_of_span,
       count(*) FILTER (WHERE datetime IS NOT NULL AND landed_at > datetime + INTERVAL 24 HOUR) AS late_rows
FROM {table}"""

TRIP_QUALITY_SUMMARY_SQL = (
    _QUALITY_ONE.format(label="registered", table="registered_rentals")
    + "\nUNION ALL"
    + _QUALITY_ONE.format(label="direct", table="direct_rentals")
)

_STATION_HOURLY = """
strips AS (
  SELECT DISTINCT 'registered' AS source, id, location_id, date_trunc('hour', datetime) AS hour
  FROM registered_rentals WHERE datetime IS NOT NULL AND location_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'direct' AS source, id, location_id, date_trunc('hour', datetime) AS hour
  FROM direct_rentals WHERE datetime IS NOT NULL AND location_id IS NOT NULL
),
station_hourly AS (
  SELECT t.location_id, t.hour AS datetime, s.name, s.zone,
         count(*) FILTER (WHERE source = 'registered') AS registered_count,
         count(*) FILTER (WHERE source = 'direct') AS direct_count,
         count(*) AS total_count
  FROM strips t LEFT JOIN stations s ON s.location_id = t.location_id
  GROUP BY t.location_id, t.hour, s.name, s.zone
)"""

STATION_HOURLY_DEMAND_SQL = "WITH" + _STATION_HOURLY + "\nSELECT * FROM station_hourly"

STATION_LAG_FEATURES_SQL = "WITH" + _STATION_HOURLY + """
SELECT location_id, datetime, total_count,
       CAST(lag(total_count, 1) OVER w AS DOUBLE) AS lag_1h,
       CAST(lag(total_count, 24) OVER w AS DOUBLE) AS lag_24h,
       CAST(lag(total_count, 168) OVER w AS DOUBLE) AS lag_168h
FROM station_hourly WINDOW w AS (PARTITION BY location_id ORDER BY datetime)"""

_SPINE = """
spine AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS datetime
)"""


def _coverage(label: str, source_sql: str) -> str:
    return f"""
SELECT '{label}' AS source,
       (SELECT count(*) FROM spine) AS expected,
       (SELECT count(DISTINCT t) FROM ({source_sql}) s(t) WHERE t BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-31 23:00:00') AS actual,
       (SELECT count(*) FROM spine WHERE datetime NOT IN (SELECT t FROM ({source_sql}) s(t) WHERE t IS NOT NULL)) AS missing,
       (SELECT count(*) FROM (SELECT t FROM ({source_sql}) s(t) WHERE t BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-31 23:00:00' GROUP BY t HAVING count(*) > 1)) AS duplicated,
       (SELECT count(*) FROM ({source_sql}) s(t) WHERE t IS NOT NULL AND (t < TIMESTAMP '2023-01-01' OR t > TIMESTAMP '2024-12-31 23:00:00')) AS out_of_range"""


COVERAGE_SUMMARY_SQL = (
    "WITH" + _PREPARED + "," + _SPINE + "\nSELECT *, missing = 0 AND duplicated = 0 AS ok FROM ("
    + _coverage("hourly", "SELECT datetime FROM hourly")
    + "\nUNION ALL"
    + _coverage("prepared", "SELECT datetime FROM prepared")
    + "\nUNION ALL"
    + _coverage("weather", "SELECT datetime FROM weather_hours")
    + ")"
)

_MISSING = """
missing AS (
  SELECT 'hourly' AS source, datetime FROM spine WHERE datetime NOT IN (SELECT datetime FROM hourly)
  UNION ALL
  SELECT 'weather' AS source, datetime FROM spine
  WHERE datetime NOT IN (SELECT datetime FROM weather_hours WHERE datetime IS NOT NULL)
)"""

MISSING_HOURS_SQL = "WITH" + _HOURLY + "," + _SPINE + "," + _MISSING + "\nSELECT * FROM missing"

GAP_RANGES_SQL = "WITH" + _HOURLY + "," + _SPINE + "," + _MISSING + """,
runs AS (
  SELECT source, datetime,
         epoch(datetime) / 3600 - row_number() OVER (PARTITION BY source ORDER BY datetime) AS run
  FROM missing
)
SELECT source, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS hours
FROM runs GROUP BY source, run"""

DUPLICATE_HOURS_SQL = "WITH" + _PREPARED + """,
dups AS (
  SELECT 'prepared' AS source, datetime, count(*) AS rows FROM prepared GROUP BY datetime HAVING count(*) > 1
  UNION ALL
  SELECT 'weather' AS source, datetime, count(*) AS rows FROM weather_hours
  WHERE datetime IS NOT NULL GROUP BY datetime HAVING count(*) > 1
)
SELECT source, datetime, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY datetime) AS rn FROM dups
) WHERE rn <= 20"""


def _invariants(label: str, table: str) -> str:
    return f"""
SELECT '{label}' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_hours,
       count(*) - count(DISTINCT datetime) - count(*) FILTER (WHERE datetime IS NULL) AS repeated_hours,
       count(*) FILTER (WHERE total_count IS NULL OR total_count < 0) AS bad_counts
FROM {table}"""


DATASET_INVARIANTS_SQL = (
    "WITH" + _FEATURES + "\nSELECT *, null_hours = 0 AND repeated_hours = 0 AND bad_counts = 0 AS ok FROM ("
    + _invariants("hourly", "hourly")
    + "\nUNION ALL"
    + _invariants("prepared", "prepared")
    + "\nUNION ALL"
    + _invariants("features", "features")
    + ")"
)

TIME_SPAN_GAP_SQL = "WITH" + _HOURLY + """,
spans AS (
  SELECT 'hourly' AS source, min(datetime) AS first, max(datetime) AS last, count(*) AS rows FROM hourly
  UNION ALL
  SELECT 'weather' AS source, min(datetime), max(datetime), count(*) FROM weather_hours WHERE datetime IS NOT NULL
)
SELECT source, first, last, date_diff('hour', first, last) + 1 AS expected_hours, rows,
       date_diff('hour', first, last) + 1 - rows AS shortfall
FROM spans"""

FIRST_HOURS_PREVIEW_SQL = "WITH" + _HOURLY + "\nSELECT * FROM hourly ORDER BY datetime LIMIT 5"

HOURLY_PROFILE_SQL = "WITH" + _PREPARED + """
SELECT hour, count(*) AS rows, avg(total_count) AS mean_total_count FROM prepared GROUP BY hour"""

HOURLY_PROFILE_BY_WEEKEND_SQL = "WITH" + _PREPARED + """
SELECT hour, avg(total_count) FILTER (WHERE NOT is_weekend) AS weekday_mean,
       avg(total_count) FILTER (WHERE is_weekend) AS weekend_mean
FROM prepared GROUP BY hour"""

HOURLY_PROFILE_BY_HOLIDAY_SQL = "WITH" + _PREPARED + """
SELECT hour, avg(total_count) FILTER (WHERE NOT is_holiday) AS non_holiday_mean,
       avg(total_count) FILTER (WHERE is_holiday) AS holiday_mean
FROM prepared GROUP BY hour"""

MONTHLY_MEAN_SQL = "WITH" + _PREPARED + """
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS rows,
       avg(total_count) AS mean_total_count
FROM prepared GROUP BY 1"""

CONDITIONS_SUMMARY_SQL = "WITH" + _PREPARED + """,
s AS (
  SELECT conditions, count(*) AS rows, avg(total_count) AS mean_total_count,
         median(total_count) AS median_total_count
  FROM prepared WHERE conditions IS NOT NULL GROUP BY conditions
)
SELECT *, CAST(row_number() OVER (ORDER BY mean_total_count DESC, conditions) AS INTEGER) AS rank FROM s"""


def _describe(col: str) -> str:
    qs = ", ".join(
        f"quantile_cont({col}, {q}) AS p{int(q * 100):02d}" for q in (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
    )
    return f"""
SELECT '{col}' AS "column", count({col}) AS count, avg({col}) AS mean, stddev_samp({col}) AS std,
       CAST(min({col}) AS DOUBLE) AS min, {qs}, CAST(max({col}) AS DOUBLE) AS max
FROM prepared"""


DESCRIBE_COLUMNS_SQL = "WITH" + _PREPARED + "\n" + "\nUNION ALL".join(
    _describe(c)
    for c in ("total_count", "temperature_c", "perceived_temperature_c", "humidity", "windspeed_kmh")
)

_PREPARED_COLUMNS = [
    ("datetime", "timestamp_ntz"),
    ("total_count", "bigint"),
    ("hour", "int"),
    ("day_of_month", "int"),
    ("month", "int"),
    ("year", "int"),
    ("week", "int"),
    ("day_of_week", "int"),
    ("is_weekend", "boolean"),
    ("conditions", "string"),
    ("temperature_c", "double"),
    ("perceived_temperature_c", "double"),
    ("humidity", "double"),
    ("windspeed_kmh", "double"),
    ("is_holiday", "boolean"),
]

PREPARED_NULL_PROFILE_SQL = "WITH" + _PREPARED + "\n" + "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", '{t}' AS type, count({c}) AS non_null, count(*) - count({c}) AS missing, count(*) AS rows
FROM prepared"""
    for c, t in _PREPARED_COLUMNS
)

_PASSENGER_COLUMNS = [
    ("sex", "int"),
    ("age", "double"),
    ("family_size", "int"),
    ("fare", "double"),
    ("first_class", "int"),
    ("second_class", "int"),
    ("third_class", "int"),
    ("survived", "int"),
]

NULL_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", '{t}' AS type,
       count(*) FILTER (WHERE {c} IS NOT NULL {"AND NOT isnan(" + c + ")" if t == "double" else ""}) AS non_null,
       count(*) - count(*) FILTER (WHERE {c} IS NOT NULL {"AND NOT isnan(" + c + ")" if t == "double" else ""}) AS missing,
       count(*) AS rows
FROM passengers"""
    for c, t in _PASSENGER_COLUMNS
)

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS duplicate_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers))) / count(*) END AS duplicate_share
FROM passengers"""

BINARY_DOMAIN_CHECK_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN (0, 1)) AS invalid,
       count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN (0, 1)) = 0 AS ok
FROM passengers"""
    for c in ("sex", "first_class", "second_class", "third_class", "survived")
)

ONE_HOT_CHECK_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE coalesce(first_class, 0) + coalesce(second_class, 0) + coalesce(third_class, 0) <> 1) AS violations,
       count(*) FILTER (WHERE coalesce(first_class, 0) + coalesce(second_class, 0) + coalesce(third_class, 0) <> 1) = 0 AS ok
FROM passengers"""

NUMERIC_DOMAIN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} < 0) AS negatives,
       count(DISTINCT {c}) AS distinct_values, count(DISTINCT floor({c})) AS distinct_after_floor,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM passengers"""
    for c in ("age", "fare", "family_size")
)

CLASS_BALANCE_SQL = """
SELECT survived, count(*) AS rows, count(*) / (SELECT count(*) FROM passengers) AS share
FROM passengers GROUP BY survived"""

SURVIVAL_RATE_BY_GROUP_SQL = """
SELECT 'sex' AS group_column, sex AS group_value, count(*) AS rows, avg(survived) AS survival_rate
FROM passengers GROUP BY sex
UNION ALL
SELECT 'first_class', 1, count(*), avg(survived) FROM passengers WHERE first_class = 1
UNION ALL
SELECT 'second_class', 1, count(*), avg(survived) FROM passengers WHERE second_class = 1
UNION ALL
SELECT 'third_class', 1, count(*), avg(survived) FROM passengers WHERE third_class = 1"""

PASSENGER_CLEANING_SQL = """
SELECT sex, CAST(floor(age) AS INTEGER) AS age, first_class, second_class, survived,
       CASE WHEN family_size < 4 THEN 1 ELSE 0 END AS family_size_lt4
FROM (SELECT DISTINCT * FROM passengers)"""

CHRONOLOGICAL_SPLIT_SQL = "WITH" + _SPLIT + "\nSELECT datetime, total_count, split FROM split"

SPLIT_SUMMARY_SQL = "WITH" + _SPLIT + """
SELECT split, count(*) AS rows, min(datetime) AS first_hour, max(datetime) AS last_hour,
       avg(total_count) AS mean_total_count
FROM split GROUP BY split"""

REGRESSION_METRICS_SQL = "WITH" + _SPLIT + """
SELECT split, count(*) AS rows, sqrt(avg((total_count - lag_168h) ^ 2)) AS rmse,
       avg(abs(total_count - lag_168h)) AS mae,
       CASE WHEN var_pop(total_count) = 0 THEN NULL
            ELSE 1 - sum((total_count - lag_168h) ^ 2) / (var_pop(total_count) * count(*)) END AS r2
FROM split GROUP BY split"""

RESIDUALS_BY_HOUR_SQL = "WITH" + _SPLIT + """
SELECT hour, count(*) AS rows, avg(total_count - lag_168h) AS mean_residual,
       stddev_samp(total_count - lag_168h) AS std_residual
FROM split WHERE split = 'test' GROUP BY hour"""

INCREMENTAL_HOURLY_MERGE_SQL = """
WITH trips AS (
  SELECT 'registered' AS source, id, date_trunc('hour', datetime) AS hour, landed_at
  FROM registered_rentals WHERE datetime IS NOT NULL
  UNION ALL
  SELECT 'direct', id, date_trunc('hour', datetime), landed_at
  FROM direct_rentals WHERE datetime IS NOT NULL
),
per_trip AS (
  SELECT source, id, hour, min(landed_at) < TIMESTAMP '2024-07-01' AS before_cutoff FROM trips GROUP BY source, id, hour
)
SELECT hour AS datetime,
       count(*) FILTER (WHERE source = 'registered') AS registered_count,
       count(*) FILTER (WHERE source = 'direct') AS direct_count,
       count(*) AS total_count,
       bool_or(NOT before_cutoff) AS changed
FROM per_trip GROUP BY hour"""

SNAPSHOT_OUTPUTS_SQL = """
WITH t AS (
  SELECT 'registered' AS source, id, datetime, landed_at FROM registered_rentals WHERE datetime IS NOT NULL
  UNION ALL
  SELECT 'direct', id, datetime, landed_at FROM direct_rentals WHERE datetime IS NOT NULL
),
runs AS (
  SELECT 'before' AS run_id, * FROM t WHERE landed_at < TIMESTAMP '2024-07-01'
  UNION ALL
  SELECT 'after' AS run_id, * FROM t
),
hourly AS (
  SELECT run_id, date_trunc('hour', datetime) AS datetime, count(DISTINCT source || ':' || id) AS total_count
  FROM runs GROUP BY run_id, 2
),
prepared AS (
  SELECT h.run_id, h.datetime, h.total_count FROM hourly h
  LEFT JOIN weather_hours w ON w.datetime = h.datetime
  LEFT JOIN holidays hol ON hol.date = CAST(h.datetime AS DATE)
)
SELECT run_id, count(*) AS rows, sum(total_count) AS total_trips, min(datetime) AS first_hour,
       max(datetime) AS last_hour
FROM prepared GROUP BY run_id"""

# Job name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "hourly_demand": HOURLY_DEMAND_SQL,
    "prepared_dataset": PREPARED_DATASET_SQL,
    "prepared_dataset_first_layout": PREPARED_FIRST_LAYOUT_SQL,
    "engineered_features": ENGINEERED_FEATURES_SQL,
    "ingest_trips": INGEST_TRIPS_SQL,
    "trip_quality_summary": TRIP_QUALITY_SUMMARY_SQL,
    "station_hourly_demand": STATION_HOURLY_DEMAND_SQL,
    "station_lag_features": STATION_LAG_FEATURES_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "missing_hours": MISSING_HOURS_SQL,
    "gap_ranges": GAP_RANGES_SQL,
    "duplicate_hours": DUPLICATE_HOURS_SQL,
    "dataset_invariants": DATASET_INVARIANTS_SQL,
    "time_span_gap": TIME_SPAN_GAP_SQL,
    "first_hours_preview": FIRST_HOURS_PREVIEW_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "hourly_profile_by_weekend": HOURLY_PROFILE_BY_WEEKEND_SQL,
    "hourly_profile_by_holiday": HOURLY_PROFILE_BY_HOLIDAY_SQL,
    "monthly_mean": MONTHLY_MEAN_SQL,
    "conditions_summary": CONDITIONS_SUMMARY_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "prepared_null_profile": PREPARED_NULL_PROFILE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_row_count": DUPLICATE_ROW_COUNT_SQL,
    "binary_domain_check": BINARY_DOMAIN_CHECK_SQL,
    "one_hot_check": ONE_HOT_CHECK_SQL,
    "numeric_domain_profile": NUMERIC_DOMAIN_PROFILE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "survival_rate_by_group": SURVIVAL_RATE_BY_GROUP_SQL,
    "passenger_cleaning": PASSENGER_CLEANING_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "residuals_by_hour": RESIDUALS_BY_HOUR_SQL,
    "incremental_hourly_merge": INCREMENTAL_HOURLY_MERGE_SQL,
    "snapshot_outputs": SNAPSHOT_OUTPUTS_SQL,
}

_STATION_HOURS = """
station_hours AS (
  SELECT DISTINCT location_id, date_trunc('hour', datetime) AS hour
  FROM (SELECT * FROM registered_rentals UNION ALL SELECT * FROM direct_rentals)
  WHERE datetime IS NOT NULL AND location_id IS NOT NULL
)"""

REFERENCE_SQL["station_coverage_summary"] = f"""
WITH {_STATION_HOURS},
members AS (SELECT location_id FROM stations UNION SELECT location_id FROM station_hours),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31 23:00', INTERVAL 1 HOUR)) AS hour),
absent AS (
  SELECT m.location_id, s.hour FROM members m CROSS JOIN spine s
  ANTI JOIN station_hours h ON h.location_id = m.location_id AND h.hour = s.hour
),
runs AS (
  SELECT location_id, count(*) AS n FROM (
    SELECT location_id, epoch(hour) / 3600 - row_number() OVER (PARTITION BY location_id ORDER BY hour) AS run FROM absent
  ) GROUP BY location_id, run
),
gaps AS (SELECT location_id, count(*) AS gaps, max(n) AS longest, sum(n) AS missing FROM runs GROUP BY location_id),
seen AS (
  SELECT location_id, min(hour) FILTER (WHERE ok) AS first_hour, max(hour) FILTER (WHERE ok) AS last_hour,
         count(*) FILTER (WHERE NOT ok) AS out_of_range
  FROM (SELECT *, hour >= '2023-01-01' AND hour < '2025-01-01' AS ok FROM station_hours) GROUP BY location_id
)
SELECT m.location_id, 17544 AS expected, 17544 - coalesce(missing, 0) AS actual, coalesce(missing, 0) AS missing,
       coalesce(gaps, 0) AS gaps, coalesce(longest, 0) AS longest_gap, first_hour, last_hour,
       coalesce(out_of_range, 0) AS out_of_range, coalesce(missing, 0) = 0 AS ok
FROM members m LEFT JOIN gaps USING (location_id) LEFT JOIN seen USING (location_id)
"""

REFERENCE_SQL["weather_quality_summary"] = """
WITH rows AS (
  SELECT 'hours' AS source, datetime, temperature_c, perceived_temperature_c, humidity, windspeed_kmh FROM weather_hours
  UNION ALL
  SELECT 'readings', datetime, temperature_c, perceived_temperature_c, humidity, windspeed_kmh FROM weather_readings
),
measures AS (
  SELECT source, datetime, 'temperature_c' AS measure, temperature_c AS v, false AS bad FROM rows
  UNION ALL SELECT source, datetime, 'perceived_temperature_c', perceived_temperature_c, false FROM rows
  UNION ALL SELECT source, datetime, 'humidity', humidity, humidity NOT BETWEEN 0 AND 100 FROM rows
  UNION ALL SELECT source, datetime, 'windspeed_kmh', windspeed_kmh, windspeed_kmh < 0 FROM rows
)
SELECT source, CAST(date_trunc('month', datetime) AS DATE) AS month, measure, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE isnan(v)) AS nans,
       count(*) FILTER (WHERE bad AND NOT isnan(v)) AS out_of_range
FROM measures GROUP BY ALL
"""

REFERENCE_SQL["holiday_calendar_check"] = """
WITH rows AS (
  SELECT 'holidays' AS source, * FROM holidays UNION ALL SELECT 'holiday_notices', * FROM holiday_notices
),
flags AS (
  SELECT source, id, date, holiday, NOT regexp_matches(coalesce(holiday, ''), '[^\\s]') AS missing_name,
         count(*) OVER (PARTITION BY source, date) > 1 AS repeated_date,
         date < '2023-01-01' OR date > '2024-12-31' AS outside_span
  FROM rows
)
SELECT * FROM flags WHERE missing_name OR repeated_date OR outside_span
"""

_LOGS = """
logs AS (
  SELECT 'registered' AS source, * FROM registered_rentals WHERE datetime IS NOT NULL
  UNION SELECT 'direct', * FROM direct_rentals WHERE datetime IS NOT NULL
)"""

REFERENCE_SQL["station_opening_audit"] = f"""
WITH {_LOGS}
SELECT s.location_id, s.opened_on, count(t.id) AS trips,
       CASE WHEN s.opened_on IS NOT NULL THEN count(t.id) FILTER (WHERE CAST(t.datetime AS DATE) < s.opened_on) END
         AS trips_before_opening
FROM stations s LEFT JOIN logs t USING (location_id) GROUP BY s.location_id, s.opened_on
"""

REFERENCE_SQL["copied_trip_bursts"] = f"""
WITH {_LOGS}
SELECT source, datetime, user_id, location_id, count(DISTINCT id) AS trips, min(id) AS first_id, max(landed_at) AS last_landed_at
FROM logs WHERE user_id IS NOT NULL AND location_id IS NOT NULL
GROUP BY source, datetime, user_id, location_id HAVING count(DISTINCT id) > 1
"""

REFERENCE_SQL["backfill_period"] = """
WITH trips AS (
  SELECT 'registered' AS source, * FROM registered_rentals UNION ALL SELECT 'direct', * FROM direct_rentals
),
counted AS (
  SELECT DISTINCT source, id, date_trunc('hour', datetime) AS hour FROM trips
  WHERE datetime IS NOT NULL AND (landed_at < '2024-07-01' OR datetime >= '2024-06-01' AND datetime < '2024-07-01')
)
SELECT hour AS datetime, count(*) FILTER (WHERE source = 'registered') AS registered_count,
       count(*) FILTER (WHERE source = 'direct') AS direct_count, count(*) AS total_count
FROM counted GROUP BY hour
"""

REFERENCE_SQL["count_completeness"] = """
WITH trips AS (
  SELECT DISTINCT 'registered' AS source, id, datetime, landed_at FROM registered_rentals
  UNION ALL SELECT DISTINCT 'direct', id, datetime, landed_at FROM direct_rentals
), days AS (
  SELECT source, greatest(0, CAST(floor((epoch_us(landed_at) - epoch_us(datetime)) / 86400000000) AS INTEGER)) AS delay_days
  FROM trips WHERE datetime >= TIMESTAMP '2023-01-01' AND datetime < TIMESTAMP '2025-01-01'
), counts AS (SELECT source, delay_days, count(*) AS trips FROM days GROUP BY ALL)
SELECT *, sum(trips) OVER (PARTITION BY source ORDER BY delay_days) AS landed_trips,
       sum(trips) OVER (PARTITION BY source ORDER BY delay_days) / sum(trips) OVER (PARTITION BY source) AS completeness
FROM counts"""

REFERENCE_SQL["lag_alignment_audit"] = "WITH" + _FEATURES + """,
compared AS (
  SELECT 'lag_1h' AS lag, f.datetime, f.lag_1h AS trained, f.datetime - INTERVAL 1 HOUR AS hour FROM features f
  UNION ALL SELECT 'lag_168h', f.datetime, f.lag_168h, f.datetime - INTERVAL 168 HOUR FROM features f
), gaps AS (
  SELECT c.lag, CAST(date_trunc('month', c.datetime) AS DATE) AS month, abs(c.trained - coalesce(h.total_count, 0)) AS gap
  FROM compared c LEFT JOIN hourly h ON h.datetime = c.hour WHERE c.hour >= TIMESTAMP '2023-01-01'
)
SELECT lag, month, count(*) AS rows, count(*) FILTER (WHERE gap <> 0) AS differing, avg(gap) AS mean_abs_difference
FROM gaps GROUP BY lag, month"""

REFERENCE_SQL["repair_weather_hours"] = """
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01 00:00', TIMESTAMP '2024-12-31 23:00', INTERVAL 1 HOUR)) AS datetime
), own AS (
  SELECT datetime, CASE WHEN isfinite(temperature_c) THEN temperature_c END AS t,
    CASE WHEN isfinite(perceived_temperature_c) THEN perceived_temperature_c END AS p,
    CASE WHEN isfinite(humidity) AND humidity BETWEEN 0 AND 100 THEN humidity END AS h,
    CASE WHEN isfinite(windspeed_kmh) AND windspeed_kmh >= 0 THEN windspeed_kmh END AS w
  FROM weather_hours QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY id) = 1
), sensed AS (
  SELECT date_trunc('hour', datetime) AS datetime, avg(temperature_c) FILTER (isfinite(temperature_c)) AS t,
    avg(perceived_temperature_c) FILTER (isfinite(perceived_temperature_c)) AS p,
    avg(humidity) FILTER (isfinite(humidity) AND humidity BETWEEN 0 AND 100) AS h,
    avg(windspeed_kmh) FILTER (isfinite(windspeed_kmh) AND windspeed_kmh >= 0) AS w
  FROM (SELECT DISTINCT * FROM weather_readings) GROUP BY 1
), known AS (
  SELECT datetime, arg_min(conditions, id) AS conditions FROM weather_hours WHERE conditions IS NOT NULL GROUP BY datetime
)
SELECT e.datetime, k.conditions, coalesce(o.t, s.t) AS temperature_c, coalesce(o.p, s.p) AS perceived_temperature_c,
  coalesce(o.h, s.h) AS humidity, coalesce(o.w, s.w) AS windspeed_kmh,
  (o.t IS NULL AND s.t IS NOT NULL)::INT + (o.p IS NULL AND s.p IS NOT NULL)::INT
    + (o.h IS NULL AND s.h IS NOT NULL)::INT + (o.w IS NULL AND s.w IS NOT NULL)::INT AS repaired
FROM hours e ASOF LEFT JOIN known k ON e.datetime >= k.datetime
LEFT JOIN own o ON o.datetime = e.datetime LEFT JOIN sensed s ON s.datetime = e.datetime"""
