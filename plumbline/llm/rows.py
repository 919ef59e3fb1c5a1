"""Helpers for adding operator results to a DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.columns import named
from plumbline.operators.joins import lookup_join


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null.

    Rows with the same id and text share a key.
    """
    return F.struct(
        named(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def with_struct_fields(df: DataFrame, struct_column: Column, ddl: str) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    return df.withColumns(
        {name: struct_column[name] for name in StructType.fromDDL(ddl).names}
    )


def join_findings(
    df: DataFrame,
    key: Column,
    findings: DataFrame,
    columns: Mapping[str, Column],
    **inputs: Column,
) -> DataFrame:
    """Left join ``findings`` (one row per ``key``) and add or replace ``columns``.

    The column expressions may reference the findings, which are null for unmatched rows, and the
    named ``inputs``, which are computed from ``df``. The original columns are wrapped in a struct
    during the join to avoid name collisions.
    """
    row_struct = F.struct(
        *[named(name) for name in df.columns if name.lower() not in columns]
    )
    input_columns = [column.alias(name) for name, column in inputs.items()]
    wrapped = df.select(row_struct.alias("row"), key.alias("key"), *input_columns)
    joined = lookup_join(wrapped, findings, ["key"], "left")
    return joined.select(
        "row.*", *[column.alias(name) for name, column in columns.items()]
    )
