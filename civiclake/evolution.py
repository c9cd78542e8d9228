"""Stored tables whose columns have changed since they were written.

A set of tables keeps a history of its schemas beside the data. Reading a table takes the latest one, and
Parquet gives nulls for columns that a file lacks, so old files are never rewritten. A column never changes
its type and is never dropped: one that the current schema no longer names stays readable after the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civiclake import storage

HISTORY_SCHEMA = "table_name string, version int, schema string"


def schema_history(spark: SparkSession, root: str) -> dict[str, tuple[int, StructType]]:
    """The latest version and schema of each table that has been aligned."""
    history = storage.read_or_none(spark, os.path.join(root, "_schemas"), HISTORY_SCHEMA)
    if history is None:
        return {}
    latest = history.groupBy("table_name").agg(F.max("version"), F.max_by("schema", "version")).collect()  # one row for each table
    return {name: (version, StructType.fromJson(json.loads(text))) for name, version, text in latest}


def widened(stored: StructType, current: StructType) -> StructType:
    """The current columns, then the stored ones it lacks; all may be null, as older rows have no value for new ones."""
    kinds = {f.name: f.dataType for f in stored}
    for field in current:
        if kinds.get(field.name, field.dataType) != field.dataType:
            raise TypeError(f"column {field.name} is stored as {kinds[field.name].simpleString()}, not {field.dataType.simpleString()}")
    fields = [*current, *(f for f in stored if f.name not in current.names)]
    return StructType([StructField(f.name, f.dataType, True) for f in fields])


def align(spark: SparkSession, root: str, current: Mapping[str, StructType]) -> None:
    """Brings a stored set up to the current tables and columns. Aligned sets stay as they are."""
    known, news = schema_history(spark, root), []
    for name, schema in current.items():
        folder = os.path.join(root, name)
        table = storage.read_or_none(spark, folder)
        if table is None:
            spark.createDataFrame([], schema).write.parquet(folder)
        version, stored = known.get(name, (0, table.schema if table is not None else StructType([])))
        wanted = widened(stored, schema)
        if name not in known or wanted != stored:
            news.append((name, version + 1, wanted.json()))
    if news:
        spark.createDataFrame(news, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "_schemas"))


def read_aligned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of an aligned set with its latest columns."""
    return spark.read.schema(schema_history(spark, root)[name][1]).parquet(os.path.join(root, name))
