"""Where jobs keep the tables and models they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and a restarted driver can reach it). The setting is read from the
session; only a local session may leave it unset.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_NAME = "demand_engine"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a folder of its own, once. A cluster must name a
    shared folder, as its machines do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), WORKSPACE_NAME, *parts])


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A path that no other job run uses, so that overlapping runs keep apart."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
