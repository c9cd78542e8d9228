"""Composed jobs: the layered lakehouse and the named queries over it."""
