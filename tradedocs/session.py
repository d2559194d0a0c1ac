"""Where jobs keep their intermediate and output tables.

Jobs that write (staging, records, run history, streaming checkpoints) put
their files under the session's checkpoint folder, which on a cluster is
shared storage named by ``spark.checkpoint.dir``.  Only a local session may go
without one; it gets a folder under its SQL warehouse.  Every run takes a fresh sub-folder, so nothing earlier is
overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    folder = f"{warehouse}/_tradedocs_work"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a store's folder exists, on whatever file system it lies."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def table_path(sf_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def table_files(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    """The folder and the name pattern of a table's files: one file in the data folder, or a folder of its own."""
    path = table_path(sf_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory():
        return path, "*"
    return sf_dir, os.path.basename(path)


def stash(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the work directory and read it back.

    Used where one expensive intermediate (such as per-document signatures)
    feeds several branches of a plan: each branch reads the stored table
    instead of recomputing it, and the lineage is cut there.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
