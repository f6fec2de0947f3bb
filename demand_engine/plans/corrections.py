"""Keep the hourly counts and the demand model right when raw files are corrected.

A refresh fingerprints every month of every input table and compares it with the months of
the last refresh. Only trips of changed months are counted again, and any change trains the
model once for the new data version. Month fingerprints, hourly table, model and version are
published in one entry, so an interrupted refresh is simply done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import wall_clock
from demand_engine.operators.demand import hourly_counts
from demand_engine.plans.forecasting import train_shipped
from demand_engine.session import run_folder
from demand_engine.sources import io
from demand_engine.sources.published import publish_paths, read_published
from demand_engine.sources.tables import TRIP_SOURCES, read_table, read_trip_logs

#: The time column of every input.
INPUT_TIMES = {"registered_rentals": "datetime", "direct_rentals": "datetime", "weather_hours": "datetime", "holidays": "date"}


def input_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, month, rows, fingerprint) of all inputs; rows without a time form a month of their own, null."""
    parts = []
    for table, time in INPUT_TIMES.items():
        rows = read_table(spark, data_dir, table).withColumn("month", F.trunc(F.to_date(time), "month"))
        parts.append(io.fingerprint(rows, "month").select(F.lit(table).alias("table"), "month", "rows", "fingerprint"))
    return reduce(DataFrame.unionByName, parts)


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of each table's months in two versions, and whether any row differs."""
    b, a = before.alias("b"), after.alias("a")
    same = (F.col("b.table") == F.col("a.table")) & F.col("b.month").eqNullSafe(F.col("a.month"))
    return b.join(a, same, "full").select(
        F.coalesce("b.table", "a.table").alias("table"),
        F.coalesce("b.month", "a.month").alias("month"),
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("a.rows", F.lit(0)).alias("rows_after"),
        (~F.col("b.fingerprint").eqNullSafe(F.col("a.fingerprint"))).alias("changed"),
    )


def within_months(months: list[dt.date]) -> Column:
    """Whether ``datetime`` lies in one of ``months``, as plain comparisons that reach the table scan."""
    spans: list[list[dt.datetime]] = []
    for month in sorted(months):
        start = dt.datetime(month.year, month.month, 1)
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        if spans and spans[-1][1] == start:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    time = F.col("datetime")
    return reduce(Column.__or__, [(time >= wall_clock(a)) & (time < wall_clock(b)) for a, b in spans], F.lit(False))


def train_model(spark: SparkSession, data_dir: str, hourly: DataFrame) -> str:
    """Train the shipped model on the inputs at hand; returns its path."""
    return train_shipped(spark, data_dir, hourly)[2]["model_path"]


def refresh_corrected(
    spark: SparkSession, data_dir: str, name: str = "refreshed", train: Callable[[SparkSession, str, DataFrame], str] | None = train_model
) -> DataFrame:
    """Bring the tables published under ``name`` up to date with the inputs in ``data_dir``.

    Publishes ``<name>_months``, ``<name>_hourly`` and ``<name>_model``, together with the data
    version. Without a change it counts, trains and publishes nothing. The first refresh finds
    every month new. ``train`` may be None to keep counts only. Returns each table's months
    with their rows before and after, and whether they changed.
    """
    months_path, hourly_path = run_folder(spark, f"{name}_months"), run_folder(spark, f"{name}_hourly")
    after = io.write_table(input_months(spark, data_dir), months_path)
    try:
        before, hourly = read_published(spark, f"{name}_months"), read_published(spark, f"{name}_hourly")
    except LookupError:
        before, hourly = after.limit(0), None
    months = compare_months(before, after)
    changed = months.where("changed").select("table", "month").collect()
    if not changed:
        return months
    recount = within_months(list({r["month"] for r in changed if r["month"] and r["table"] in TRIP_SOURCES.values()}))
    counts = hourly_counts(read_trip_logs(spark, data_dir).where(recount))
    counts = io.write_table(counts if hourly is None else hourly.where(~recount).unionByName(counts), hourly_path)
    outputs = {f"{name}_months": months_path, f"{name}_hourly": hourly_path}
    if train:
        outputs[f"{name}_model"] = train(spark, data_dir, counts)
    publish_paths(spark, outputs, data_version=io.fingerprint_value(after))
    return months
