"""Prepare a corpus for training: drop toxic documents and near copies, mix sources, pack sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is written and reread as
the documents of the next one. The last returns packed pieces, the others documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demand_engine.llm.jaccard_join import first_of_each_group
from demand_engine.llm.mixing import in_mixed_order
from demand_engine.llm.packing import packed
from demand_engine.llm.scratch import Scratch
from demand_engine.llm.toxicity import without_toxic
from demand_engine.session import table_path

STAGES = [
    ("drop toxic documents", without_toxic),
    ("keep one of each group of near copies", first_of_each_group),
    ("mix sources to target weights", in_mixed_order),
    ("pack into sequences", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the cleaned ``documents`` in ``data_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
