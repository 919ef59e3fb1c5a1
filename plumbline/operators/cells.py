"""Unpivot tables to one row per cell, so all columns share a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.columns import constant, quoted, get_column_type
from plumbline.functions.keys import KEY_FIELD_TYPES, key_fields_sql
from plumbline.functions.text import string_literal, text_sql

VALUE_KEY = ("_position", *KEY_FIELD_TYPES)
IS_PRESENT = (
    "(" + " OR ".join(f"{field} IS NOT NULL" for field in KEY_FIELD_TYPES) + ")"
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(
    dfs: Mapping[str, DataFrame], tag_col: str = "source_name"
) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def unnest(df: DataFrame, entries: Column, *keep_cols: Column | str) -> DataFrame:
    """Explode the non-empty array ``entries`` to one row per struct, retaining ``keep_cols``.

    Projecting the array first keeps the explode and downstream operators in whole-stage codegen,
    even when the input table is too wide for it.
    """
    packed_df = df.select(*keep_cols, entries.alias("_entries"))
    return packed_df.select("*", F.inline_outer("_entries")).drop("_entries")


def project_with_barrier(
    df: DataFrame, fields: Column, *keep_cols: Column | str
) -> DataFrame:
    """Expand a struct into columns that the optimizer will not inline downstream.

    With a plain projection, Spark would re-evaluate an expensive expression in every filter on it.
    """
    return unnest(df, F.array(fields), *keep_cols)


def _unnest_sql(
    df: DataFrame, entries: list[str], ddl: str, keep_cols: Sequence
) -> DataFrame:
    if not entries:
        return unnest(df, F.lit(None).cast(f"array<struct<{ddl}>>"), *keep_cols).filter(
            F.lit(False)
        )
    return unnest(df, F.expr(f"array({', '.join(entries)})"), *keep_cols)


def unpivot_value_keys(
    df: DataFrame,
    columns: Sequence[str],
    *keep_cols: Column | str,
    first_position: int = 0,
) -> DataFrame:
    """Unpivot to one ``VALUE_KEY`` row per cell: the column position and a compact, exact key."""
    entries = [
        f"struct({position} AS _position, {key_fields_sql(quoted(name), get_column_type(df, name))})"
        for position, name in enumerate(columns, first_position)
    ]
    key_ddl = ", ".join(
        f"{field} {field_type}" for field, field_type in KEY_FIELD_TYPES.items()
    )
    return _unnest_sql(df, entries, f"_position int, {key_ddl}", keep_cols)


def column_positions(spark: SparkSession, num_columns: int) -> DataFrame:
    """Return one row per ``_position``, to pad counts so an empty table still lists its columns."""
    return spark.range(0, num_columns, numPartitions=1).selectExpr(
        "int(id) AS _position"
    )


def name_at_position(columns: Sequence[str]) -> Column:
    """Look up the ``column`` name for a row's ``_position``."""
    return F.get(constant(list(columns), "array<string>"), "_position").alias("column")


def text_cells(
    df: DataFrame, columns: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Unpivot to ``column`` and ``value`` rows, formatting values as untruncated strings."""
    value_exprs = {
        name: text_sql(quoted(name), get_column_type(df, name)) for name in columns
    }
    return _unpivot_named(df, value_exprs, "string", keep_cols)


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    *keep_cols: Column | str,
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to ``column`` and ``value`` rows, casting values to a common numeric type."""
    value_exprs = {name: f"CAST({quoted(name)} AS {as_type})" for name in columns}
    return _unpivot_named(df, value_exprs, as_type, keep_cols)


def pad_with_null_cells(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null cell per column so null-ignoring aggregates list an empty table's columns."""
    nulls = column_positions(cells_df.sparkSession, len(columns)).select(
        name_at_position(columns)
    )
    return cells_df.unionByName(nulls, allowMissingColumns=True)


def _unpivot_named(
    df: DataFrame, value_exprs: Mapping[str, str], value_type: str, keep_cols: Sequence
) -> DataFrame:
    entries = [
        f"struct({string_literal(name)} AS `column`, {expr} AS value)"
        for name, expr in value_exprs.items()
    ]
    return _unnest_sql(df, entries, f"`column` string, value {value_type}", keep_cols)
