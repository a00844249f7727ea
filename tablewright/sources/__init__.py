"""Declared schemas and readers for the raw inputs."""

from tablewright.sources.tables import SCHEMAS, read_table
from tablewright.sources.labels import label_dictionary

__all__ = [
    "SCHEMAS",
    "read_table",
    "label_dictionary",
]
