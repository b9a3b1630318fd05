"""Where jobs write tables, and how.

Jobs that materialise a table (typed incidents, quarantined rows, keyed
merges, stream sinks and checkpoints) write under the shared folder the cluster
names in ``spark.checkpoint.dir``, so that every executor and a restarted driver
see the same files. On a cluster nothing is written to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (one
    machine, so any local folder is shared by all executors), a fresh
    temporary folder is created and set as the session's checkpoint folder.
    On a cluster the setting is required.
    """
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="beatlens-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            f"{SHARED_DIR_SETTING} is not set; point it at a folder shared by the driver and all executors"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/beatlens/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write a DataFrame as a Parquet table and return the table read back (which also cuts lineage)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
