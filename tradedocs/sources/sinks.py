"""Writing staged files, records, rejects and run summaries."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_VERSION = "version-"


def write_records(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store records as the newest version under ``path``, and return them as stored.

    Each call writes a folder of its own there, which replaces the last one for readers
    of ``read_records`` once it is complete; a run that fails leaves them the last one.
    Earlier versions stay until their owner removes them.  CSV gets a header row; a
    sorted DataFrame keeps its order across the part files, which are numbered in sort order.
    """
    version = f"{path}/{_VERSION}{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    df.write.option("header", fmt == "csv").format(fmt).save(version)
    return df.sparkSession.read.schema(df.schema).option("header", fmt == "csv").format(fmt).load(version)


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the last complete version that ``write_records`` stored under ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    store = jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(jvm_path(path))]
    versions = (f"{path}/{n}" for n in sorted(names, reverse=True) if n.startswith(_VERSION))
    found = next((v for v in versions if store.exists(jvm_path(f"{v}/_SUCCESS"))), None)
    if found is None:
        raise FileNotFoundError(f"no complete output under {path}")
    return found


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """What the last complete ``write_records`` to ``path`` stored; CSV values come as text."""
    return spark.read.option("header", fmt == "csv").format(fmt).load(newest_version(spark, path))


def stage_by_bank(staged: DataFrame, path: str) -> None:
    """Store staged attachments in one folder per bank at ``path``, which must not exist yet."""
    staged.write.partitionBy("bank").parquet(path)


def read_like(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, which was written with the columns of ``df``.

    Naming the schema keeps a store readable that holds no rows yet, and the
    types of its partition columns as they were written.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (e.g. one run or one batch)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
