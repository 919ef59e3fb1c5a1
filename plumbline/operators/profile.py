"""Column profiling for typed tables. Unlike in a quality summary, NaN counts as missing here."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from plumbline.functions.columns import (
    get_columns_by_type,
    constant,
    named,
    quoted,
    share,
)
from plumbline.functions.text import FLOATING, NESTED, string_literal
from plumbline.operators.cells import (
    IS_PRESENT,
    VALUE_KEY,
    column_positions,
    unpivot_value_keys,
    text_cells,
    union_all,
)
from plumbline.operators.ranking import most_frequent

PROFILE_SCHEMA = (
    "source_name string, position int, column string, null_count bigint, unique_count bigint,"
    " data_type string, min double, max double"
)
# Types for which a profile reports a minimum and maximum; booleans count as 0 and 1.
MEASURABLE_TYPES = (NumericType, BooleanType)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in top-level columns."""
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(field.name)}, NULL) AS {quoted(field.name)}"
                if isinstance(field.dataType, FLOATING)
                else quoted(field.name)
            )
            for field in df.schema
        ]
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact distinct count, type, min and max of each table's columns.

    Each table is scanned once, and a single aggregation counts values across all tables.
    """
    metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        unpivoted_dfs.append(
            unpivot_value_keys(
                nan_as_null(df), df.columns, first_position=len(metadata)
            )
        )
        metadata += [
            _column_metadata(name, *column) for column in enumerate(df.schema, 1)
        ]
    fields = "source_name:string,position:int,column:string,data_type:string,measurable:boolean"
    metadata_struct = F.get(constant(metadata, f"array<struct<{fields}>>"), "_position")
    numeric_value = F.expr("coalesce(double(_whole), _real, try_cast(_text AS DOUBLE))")
    measurable_value = F.when(metadata_struct["measurable"], numeric_value)
    zero_counts_df = column_positions(
        unpivoted_dfs[0].sparkSession, len(metadata)
    ).withColumn("count", F.lit(0))
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy(*VALUE_KEY)
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("_position")
        .agg(
            F.expr(f"sum(IF({IS_PRESENT}, 0, count)) AS null_count"),
            F.expr(f"count_if({IS_PRESENT}) AS unique_count"),
            F.min(measurable_value).alias("min"),
            F.max(measurable_value).alias("max"),
        )
    )
    return stats_df.withColumn("about", metadata_struct).select(
        "about.source_name",
        "about.position",
        "about.column",
        "null_count",
        "unique_count",
        "about.data_type",
        "min",
        "max",
    )


def _column_metadata(table_name: str, position: int, field: StructField) -> dict:
    return {
        "source_name": table_name,
        "position": position,
        "column": field.name,
        "data_type": field.dataType.simpleString(),
        "measurable": isinstance(field.dataType, MEASURABLE_TYPES),
    }


def profile_nested(df: DataFrame) -> DataFrame:
    """Profile every leaf ``field`` in a table's array, struct and map columns.

    Field paths look like ``scanner.dpi`` or ``tags[]``. Counts are per occurrence of the field,
    so a null array or struct contributes nothing.
    """
    leaf_dfs = {}
    for name in get_columns_by_type(df, *NESTED):
        leaf_dfs.update(_iter_leaf_fields(name, df.select(named(name).alias("value"))))
    if not leaf_dfs:
        raise ValueError("the table has no nested columns")
    profile_df = profile_tables(leaf_dfs).drop("position", "column")
    return profile_df.withColumnRenamed("source_name", "field")


def _iter_leaf_fields(
    path: str, values_df: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    data_type = values_df.schema["value"].dataType
    if isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(
            f"{path}[]", values_df.selectExpr("explode(value) AS value")
        )
    elif isinstance(data_type, MapType):
        yield from _iter_leaf_fields(
            path, values_df.selectExpr("map_entries(value) AS value")
        )
    elif isinstance(data_type, StructType):
        for name in data_type.names:
            field_df = values_df.filter("value IS NOT NULL").selectExpr(
                f"value.{quoted(name)} AS value"
            )
            yield from _iter_leaf_fields(f"{path}.{name}", field_df)
    else:
        yield path, values_df


def text_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column`` and non-null ``value``, with values formatted as strings."""
    return (
        text_cells(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column", "value")
        .count()
    )


def top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's most frequent values and their share of its non-null rows."""
    counts_df = text_counts(df, columns)
    totals_df = counts_df.groupBy("column").agg(F.sum("count").alias("present"))
    top_df = most_frequent(counts_df, ["column"], limit).join(totals_df, "column")
    return top_df.select(
        "column", "rank", "value", "count", share("count", "present").alias("share")
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per exact set of missing columns, to show which are missing together."""
    columns = sorted(df.columns)
    null_labels = [
        f"IF({quoted(name)} IS NULL, {string_literal(name)}, NULL)" for name in columns
    ]
    null_flags = [f"{quoted(name)} IS NULL" for name in columns]
    patterns_df = (
        nan_as_null(df)
        .groupBy(
            F.expr(f"concat_ws(',', {', '.join(null_labels)}) AS missing_columns"),
            F.expr(
                f"size(array_remove(array({', '.join(null_flags)}), false)) AS column_count"
            ),
        )
        .count()
    )
    return patterns_df.withColumn(
        "share", share("count", df.select(F.count("*")).scalar())
    )
