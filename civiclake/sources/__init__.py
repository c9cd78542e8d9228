"""Readers and writers at the edges of the pipeline."""

from civiclake.sources.tables import read_table

__all__ = ["read_table"]
