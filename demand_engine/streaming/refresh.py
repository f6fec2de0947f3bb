"""Keep the hourly counts current as trip files land, and upsert late trips.

Streaming refresh (``refresh_hourly``): both trip logs are read as file streams and
processed with ``foreachBatch``. Each micro-batch

1. reduces its rows to distinct (source, id, hour) trips,
2. drops trips already stored by an earlier batch (an anti-join on source, id and hour with
   the stored trips of the same months),
3. writes the new trips, by month, and their per-hour counts under its own ``batch_id``
   partitions by dynamic overwrite, so a replayed batch rewrites exactly what it wrote
   before and nothing is counted twice,

and after the run ``on_new_version`` is told the data version (the hourly table's
fingerprint), so a retrain can be keyed by it.

No watermark is used: a trip landing months late still counts, and the stored trip
ids stand in for unbounded streaming state. The hourly table is the sum of the
per-batch counts. The stream's checkpoint records which files were processed, so a
restart resumes without loss or double counting, and a run with no new files does
nothing.

Batch upsert (``merge_trips``): a stored hourly table is updated with trips that
landed after it was built: new hours are inserted, touched hours updated and
flagged ``changed``, other hours left alone; a trip id counted before is never
counted again. Every merge writes a new numbered version, so a repeated merge is a
no-op on the contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import floor_hour
from demand_engine.operators.demand import count_by_source
from demand_engine.operators.quality import in_period
from demand_engine.sources import io
from demand_engine.sources.tables import TRIPS

COUNTS = "datetime timestamp_ntz, registered_count bigint, direct_count bigint, total_count bigint"
TRIP_IDS = "source string, id bigint, datetime timestamp_ntz, month date"
HOURLY_COLUMNS = ["datetime", "registered_count", "direct_count", "total_count"]


def _trip_keys(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("datetime").isNotNull())
        .select("source", "id", floor_hour("datetime").alias("datetime"))
        .distinct()
        .withColumn("month", F.trunc("datetime", "month"))
    )


def _not_stored(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct trips of ``trips`` that are not among the ``stored`` ones.

    Copies of a trip have its time, so only the months at hand are read: the work follows
    the new trips, not the history. The join is on the columns that make a trip distinct, so
    the new trips are shuffled once for both.
    """
    timed = trips.where(F.col("datetime").isNotNull())
    months = [row["month"] for row in timed.select(F.trunc("datetime", "month").alias("month")).distinct().collect()]
    earlier = stored.where(F.col("month").isin(months)).select("source", "id", "datetime")
    return _trip_keys(trips).join(earlier, ["source", "id", "datetime"], "left_anti")


def _gathered(trips: DataFrame) -> DataFrame:
    """``trips`` with the rows of a month together, for writing by month.

    Else every task holds trips of every month and writes a file for each, so that the files
    grow with tasks times months. A month too large for one task is split by Spark.
    """
    return trips.hint("rebalance", "month")


def hourly_from_counts(counts: DataFrame) -> DataFrame:
    """Sum stored per-batch hourly counts into the hourly table."""
    return (
        counts.groupBy("datetime")
        .agg(
            F.sum("registered_count").cast("long").alias("registered_count"),
            F.sum("direct_count").cast("long").alias("direct_count"),
        )
        .withColumn("total_count", F.col("registered_count") + F.col("direct_count"))
        .select(*HOURLY_COLUMNS)
    )


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = io.read_if_written(spark, f"{out_dir}/hourly_counts", f"{COUNTS}, batch_id bigint")
    if counts is None:
        return spark.createDataFrame([], COUNTS)
    return hourly_from_counts(counts)


def refresh_hourly(
    spark: SparkSession,
    landing: dict[str, str],
    out_dir: str,
    checkpoint_dir: str,
    on_new_version: Callable[[str, DataFrame], None] | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Process every trip file that has landed since the last run; return the hourly table.

    ``landing`` maps a source label (``registered``, ``direct``) to the folder its
    files land in (searched recursively). After the run, ``on_new_version(version,
    hourly)`` is called with the fingerprint of the hourly table; it must skip a
    version it has already handled (so an unchanged version, or a rerun after a crash,
    does no second retrain).
    """
    reader = spark.readStream.schema(TRIPS).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    streams = [reader.parquet(path).select(F.lit(label).alias("source"), "*") for label, path in landing.items()]
    trips = streams[0]
    for s in streams[1:]:
        trips = trips.unionByName(s)
    trips_path = f"{out_dir}/trips"
    counts_path = f"{out_dir}/hourly_counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = io.read_if_written(session, trips_path, f"{TRIP_IDS}, batch_id bigint")
        if stored is None:
            new_trips = _trip_keys(batch)
        else:
            new_trips = _not_stored(batch, stored.where(F.col("batch_id") < batch_id))
        # The trips checked against lie in the partitions of earlier batches, which this leaves alone.
        (
            _gathered(new_trips)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(trips_path)
        )
        added = session.read.schema(f"{TRIP_IDS}, batch_id bigint").parquet(trips_path).where(F.col("batch_id") == batch_id)
        (
            count_by_source(added.drop("batch_id", "month"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(counts_path)
        )

    query = (
        trips.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    hourly = read_hourly(spark, out_dir)
    if on_new_version is not None:
        on_new_version(io.fingerprint_value(hourly), hourly)
    return hourly


# ------------------------------------------------------------------ batch upsert


def _latest(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    table = io.read_if_written(spark, path, f"{COUNTS}, changed boolean, version int")
    if table is None:
        return None, -1
    last = table.agg(F.max("version")).first()[0]
    last = -1 if last is None else int(last)
    return table.where(F.col("version") == last).drop("version"), last


def build_incremental(spark: SparkSession, trips: DataFrame, base_dir: str) -> DataFrame:
    """Start an upsertable hourly table from ``trips`` (version 0), replacing any old one."""
    keys = _gathered(_trip_keys(trips))
    keys.withColumn("version", F.lit(0)).write.mode("overwrite").partitionBy("month", "version").parquet(
        f"{base_dir}/trip_ids"
    )
    ids = spark.read.schema(f"{TRIP_IDS}, version int").parquet(f"{base_dir}/trip_ids")
    hourly = count_by_source(ids.drop("version", "month")).select(*HOURLY_COLUMNS).withColumn("changed", F.lit(False))
    hourly.withColumn("version", F.lit(0)).write.mode("overwrite").partitionBy("version").parquet(
        f"{base_dir}/hourly"
    )
    return _latest(spark, f"{base_dir}/hourly")[0]


def _write_version(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` as its ``version`` partition, replacing only that partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "version").parquet(path)


def merge_trips(spark: SparkSession, new_rows: DataFrame, base_dir: str) -> DataFrame:
    """Upsert trips landed since the last build into the stored hourly table.

    Trip ids already stored are skipped; the remaining ones are added to their hour
    (inserting hours not yet present) and flag it ``changed``. The result is written
    as the next version and returned.
    """
    current, version = _latest(spark, f"{base_dir}/hourly")
    if current is None:
        return build_incremental(spark, new_rows, base_dir)
    # Only ids of committed versions count: a merge interrupted before its hourly
    # version was written is redone from scratch, overwriting its own partitions.
    ids = spark.read.schema(f"{TRIP_IDS}, version int").parquet(f"{base_dir}/trip_ids").where(F.col("version") <= version)
    fresh = _not_stored(new_rows, ids)
    nxt = version + 1
    _write_version(_gathered(fresh).withColumn("version", F.lit(nxt)), f"{base_dir}/trip_ids", "month")
    added = spark.read.schema(f"{TRIP_IDS}, version int").parquet(f"{base_dir}/trip_ids").where(F.col("version") == nxt).drop("version", "month")
    delta = count_by_source(added).select(
        "datetime",
        F.col("registered_count").alias("d_reg"),
        F.col("direct_count").alias("d_dir"),
    )
    merged = current.join(delta, "datetime", "full").select(
        "datetime",
        (F.coalesce("registered_count", F.lit(0)) + F.coalesce("d_reg", F.lit(0))).cast("long").alias("registered_count"),
        (F.coalesce("direct_count", F.lit(0)) + F.coalesce("d_dir", F.lit(0))).cast("long").alias("direct_count"),
        (F.coalesce("changed", F.lit(False)) | (F.coalesce("d_reg", F.lit(0)) + F.coalesce("d_dir", F.lit(0)) > 0)).alias("changed"),
    ).withColumn("total_count", F.col("registered_count") + F.col("direct_count"))
    _write_version(merged.select(*HOURLY_COLUMNS, "changed").withColumn("version", F.lit(nxt)), f"{base_dir}/hourly")
    return _latest(spark, f"{base_dir}/hourly")[0]


def recount_period(spark: SparkSession, trips: DataFrame, base_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rebuild the stored hours from ``start`` (included) to ``end`` (excluded) from ``trips``.

    Both ends are whole hours. Hours outside the period stay as they are, so a late trip
    there stays uncounted until it is merged. The ids counted now are stored, and no later
    merge counts them again. The result is the next version; running it again gives an
    equal one. A table never built before is built from the period alone.
    """
    if any((t.minute, t.second, t.microsecond) != (0, 0, 0) for t in (start, end)):
        raise ValueError("a period starts and ends on a whole hour")
    current, version = _latest(spark, f"{base_dir}/hourly")
    period = in_period(trips, start, end)
    if current is None:
        return build_incremental(spark, period, base_dir)
    ids = spark.read.schema(f"{TRIP_IDS}, version int").parquet(f"{base_dir}/trip_ids").where(F.col("version") <= version)
    nxt = version + 1
    fresh = _not_stored(period, ids)
    _write_version(_gathered(fresh).withColumn("version", F.lit(nxt)), f"{base_dir}/trip_ids", "month")
    stored_hours = in_period(current, start, end).select("datetime", F.col("total_count").alias("_before"), "changed")
    recounted = (
        count_by_source(_trip_keys(period).drop("month"))
        .join(stored_hours, "datetime", "left")
        .withColumn("changed", F.coalesce("changed", F.lit(False)) | ~F.col("total_count").eqNullSafe(F.col("_before")))
        .select(*HOURLY_COLUMNS, "changed")
    )
    outside = current.join(stored_hours.select("datetime"), "datetime", "left_anti").select(*HOURLY_COLUMNS, "changed")
    _write_version(outside.unionByName(recounted).withColumn("version", F.lit(nxt)), f"{base_dir}/hourly")
    return _latest(spark, f"{base_dir}/hourly")[0]
