"""Helpers for quoting and resolving column names, and common column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from plumbline.config import ConfigError


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a reference to the top-level column with the given name."""
    return F.expr(quoted(name))


def find_field(df: DataFrame, name: str) -> StructField | None:
    """Resolve a field case-insensitively, like Spark SQL. Return None if missing or ambiguous."""
    matches = [field for field in df.schema if field.name.lower() == name.lower()]
    return matches[0] if len(matches) == 1 else None


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, or raise ``ConfigError`` if it is missing or ambiguous."""
    field = find_field(df, name)
    if field is None:
        raise ConfigError(f"unknown or ambiguous column {name!r}")
    return field.dataType


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of top-level columns of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def constant(value: list | dict, ddl: str) -> Column:
    """Convert nested Python data to a typed literal, allowing config lookups without a join."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def any_of(flags: Iterable[Column]) -> Column:
    """Return the logical OR of non-null flags without building a deeply nested expression."""
    return F.array_contains(F.array(F.lit(False), *flags), True)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")
