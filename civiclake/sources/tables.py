"""Reading the input tables.

Inputs are Parquet datasets named after the table, inside one base folder
(`<base>/<name>.parquet`). Columns are selected by the operators, so Catalyst prunes
the scan to what each query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civiclake import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; a declared schema is used when the table has one."""
    reader = spark.read
    schema = schemas.INPUT_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
