"""Score prediction requests as they arrive, with the same answers as batch scoring.

Requests are read as a file stream and scored in ``foreachBatch`` with a model
loaded once when the stream starts. A request id already written by an earlier
batch is skipped (re-sent requests are copies), and each batch writes its rows
under its own ``batch_id`` partition by dynamic overwrite, so a replayed batch
rewrites its own output and a restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.operators.requests import score
from demand_engine.sources import io
from demand_engine.sources.tables import REQUESTS

SCORED_COLUMNS = ["request_id", "predicted_total_count", "model_name", "model_version", "error"]


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*SCORED_COLUMNS)


def score_stream(
    spark: SparkSession,
    source_dir: str,
    model: PipelineModel,
    model_name: str,
    model_version: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Score every request file that has landed since the last run; return all scores."""
    reader = spark.readStream.schema(REQUESTS).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    incoming = reader.parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch
        stored = io.read_if_written(session, out_dir, "request_id bigint, batch_id bigint")
        if stored is not None:
            rows = rows.join(stored.where(F.col("batch_id") < batch_id).select("request_id"), "request_id", "left_anti")
        # Written as it is scored: the earlier batches that it was checked against lie in other partitions.
        (
            score(rows, model, model_name, model_version)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    query = (
        incoming.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_scored(spark, out_dir)
