"""Where intermediate tables live.

Intermediate layers are written as Parquet under the shared folder the cluster names
in `spark.checkpoint.dir`, which cuts lineage and survives lost executors. Jobs that
need one fail when the session names none.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the session has none."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for intermediate tables under the checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("this job writes tables: set spark.checkpoint.dir to a folder that the whole cluster shares")
    return os.path.join(root, "civiclake", *parts)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one job's outputs."""
    return scratch_folder(spark, label, uuid.uuid4().hex)


def token(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def files_version(spark: SparkSession, folder: str) -> str:
    """A token of each table under a folder: when it last changed, its number of files and their total size.

    The file system sums a table up itself, so this costs two calls a table however many files it has.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in system.listStatus(path):
        whole = system.getContentSummary(table.getPath())
        found.append(f"{table.getPath()} {table.getModificationTime()} {whole.getFileCount()} {whole.getLength()}")
    return token(*sorted(found))


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table in a folder, or None if there is none; a schema keeps folder names such as `run_id=0007` as text."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:  # a folder that does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def writer(df: DataFrame, mode: str = "errorifexists") -> DataFrameWriter:
    """A writer of large tables: mostly ids and texts, which zstd packs much smaller than Spark's default codec."""
    return df.write.mode(mode).option("compression", "zstd")


def materialize(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `df` to `folder`, in folders by some columns if asked, and read it back."""
    writer(df, "overwrite").partitionBy(*partition_by).parquet(folder)
    if not partition_by:
        return df.sparkSession.read.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def export_csv(df: DataFrame, folder: str) -> None:
    """A small table as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(folder)
