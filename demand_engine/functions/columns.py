"""Column expressions shared by training and scoring.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Time is naive wall-clock time (``TIMESTAMP_NTZ``): nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: dt.datetime) -> Column:
    """A constant wall-clock time, the same in every session time zone.

    It is built from text: a plain literal would be read in Python's time zone and shown in
    the session's.
    """
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def floor_hour(ts: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to its hour, keeping ``TIMESTAMP_NTZ``.

    ``date_trunc`` would return a zoned timestamp and shift hours on daylight-saving
    days; rebuilding the value from its fields does not.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_of_week(ts: ColumnOrName) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def calendar_columns(ts: ColumnOrName = "datetime") -> dict[str, Column]:
    """Calendar fields of the modelling table, as wall-clock values.

    ``week`` is the ISO 8601 week paired with the calendar year (so the first days of
    a January can be week 52 or 53 of that same year).
    """
    t = _col(ts)
    dow = day_of_week(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "day_of_week": dow,
        "is_weekend": dow >= 5,
    }


def time_of_day(hour: ColumnOrName) -> Column:
    """Hours 0-5 -> 0, 6-11 -> 1, 12-17 -> 2, 18-23 -> 3."""
    return F.floor(_col(hour) / 6).cast("int")


def hour_sin(hour: ColumnOrName, period: int = 24) -> Column:
    return F.sin(F.lit(2 * math.pi) * _col(hour) / F.lit(period))


def hour_cos(hour: ColumnOrName, period: int = 24) -> Column:
    return F.cos(F.lit(2 * math.pi) * _col(hour) / F.lit(period))


def is_peak_hour(hour: ColumnOrName, is_weekend: ColumnOrName) -> Column:
    """1 on weekdays at 7-9 and 17-19 and on weekends at 12-16 (inclusive), else 0.

    ``is_weekend`` may be boolean or 0/1.
    """
    h = _col(hour)
    weekend = _col(is_weekend).cast("int") == 1
    weekday_peak = h.between(7, 9) | h.between(17, 19)
    weekend_peak = h.between(12, 16)
    return (
        F.when(~weekend & weekday_peak, 1)
        .when(weekend & weekend_peak, 1)
        .otherwise(0)
        .cast("int")
    )


# Weather labels merged into one category for modelling.
RAIN_LABELS = {"light_rain": "rain", "heavy_rain": "rain"}


def collapse_conditions(conditions: ColumnOrName) -> Column:
    """``light_rain`` and ``heavy_rain`` become ``rain``; other values pass through."""
    c = _col(conditions)
    return F.when(c.isin(*RAIN_LABELS), F.lit("rain")).otherwise(c)


def below(value: ColumnOrName, limit: float = 4) -> Column:
    """0/1 flag for ``value < limit``; a missing value gives 0."""
    return F.when(_col(value) < limit, 1).otherwise(0).cast("int")


def floor_int(value: ColumnOrName) -> Column:
    """Floor a float to an integer, null staying null."""
    return F.floor(_col(value)).cast("int")


def to_log(value: ColumnOrName) -> Column:
    return F.log1p(_col(value).cast("double"))


def from_log(value: ColumnOrName) -> Column:
    return F.expm1(_col(value))


def to_count(value: ColumnOrName) -> Column:
    """``max(0, round(x))`` with halves to even; null stays null."""
    x = _col(value)
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), F.bround(x, 0))).cast("long")


def sigmoid(z: ColumnOrName) -> Column:
    """Logistic function written so that neither branch overflows."""
    x = _col(z)
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def flags_to_int(df: DataFrame, cols: list[str]) -> DataFrame:
    """Boolean columns to 0/1 integers."""
    return df.withColumns({c: F.col(c).cast("int") for c in cols})
