"""Intermediate tables of the document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civiclake.storage import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a new folder that the whole cluster shares, and read from there.

    This cuts lineage, so a lost executor costs a re-read and not the work before it.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
