"""Where jobs put the stores, text outputs and staging tables they write.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor, and a rerun after a lost
executor, sees the same files.  Only a local session without that setting gets
a folder of its own, and it is recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    base = tempfile.mkdtemp(prefix="kvspark-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/kvspark/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and read it back.

    Cuts the lineage, so later stages and task retries read fixed rows
    instead of recomputing a plan whose result may depend on partitioning.
    """
    spark = df.sparkSession
    path = new_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
