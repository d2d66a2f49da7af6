"""Helpers for working with column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
