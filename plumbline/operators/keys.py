"""Single-table key checks: duplicates, composite key uniqueness and conflicting versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from plumbline.functions.columns import named, quoted, share, total, get_column_type
from plumbline.functions.keys import bounded_text_key_sql
from plumbline.functions.text import NESTED, string_literal, text_sql
from plumbline.operators.cells import union_with_tag, text_cells
from plumbline.operators.joins import lookup_join


def comparison_key_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return SQL for a compact comparison key per column, aliased ``_0``, ``_1``, ..."""
    key_exprs = {}
    for index, name in enumerate(columns):
        value_sql = quoted(name)
        data_type = get_column_type(df, name)
        if isinstance(data_type, (StringType, BinaryType, *NESTED)):
            value_sql = bounded_text_key_sql(text_sql(value_sql, data_type))
        key_exprs[f"_{index}"] = f"{value_sql} AS _{index}"
    return key_exprs


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], entity_key: str
) -> DataFrame:
    """Return duplicate values with their row ``count`` and distinct entity count (``holders``)."""
    return (
        text_cells(df, columns, named(entity_key).alias("_holder"))
        .filter("value IS NOT NULL")
        .groupBy("column", "value", "_holder")
        .count()
        .groupBy("column", "value")
        .agg(F.sum("count").alias("count"), F.count("_holder").alias("holders"))
        .filter("count > 1")
    )


def key_uniqueness(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute uniqueness and distinctness for each labelled column set, using null-safe equality.

    Rows where every key column is null are excluded. Each key scans only its own columns.
    """

    def compute_key_metrics(columns: Sequence[str]) -> DataFrame:
        key_exprs = comparison_key_exprs(df, columns)
        has_value = " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
        key_counts_df = (
            df.filter(has_value)
            .selectExpr(*key_exprs.values())
            .groupBy(*key_exprs)
            .count()
        )
        return key_counts_df.agg(
            total("count").alias("rows_counted"),
            F.expr("count(*) AS distinct_count"),
            F.expr("count_if(count = 1) AS unique_count"),
            F.expr("coalesce(max(count), 0) AS largest_group"),
        )

    metrics_df = union_with_tag(
        {label: compute_key_metrics(columns) for label, columns in keys.items()},
        "key_columns",
    )
    return metrics_df.withColumns(
        {
            "distinctness": share("distinct_count", "rows_counted"),
            "uniqueness": share("unique_count", "rows_counted"),
        }
    )


def find_conflicting_versions(
    df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the number of distinct ``versions`` and the differing columns per duplicate key.

    A single version means exact duplicates with no conflict. Comparisons are null-safe. Keys are
    counted first, so that full rows are shuffled only for duplicate keys.
    """
    key_counts_df = df.groupBy(named(key)).agg(F.count("*").alias("_rows"))
    duplicates_df = lookup_join(
        df, key_counts_df.filter("_rows > 1").drop("_rows"), [key], "left_semi"
    )
    compare_columns = sorted(
        name for name in df.columns if name != key and name not in ignore
    )
    compare_exprs = comparison_key_exprs(df, compare_columns)
    diff_exprs = [
        f"IF(min({alias}) != max({alias}) OR count({alias}) BETWEEN 1 AND count(*) - 1,"
        f" {string_literal(name)}, NULL)"
        for name, alias in zip(compare_columns, compare_exprs)
    ]
    return (
        duplicates_df.selectExpr(f"{quoted(key)} AS _key", *compare_exprs.values())
        .groupBy("_key", *compare_exprs)
        .count()
        .groupBy(F.col("_key").alias(key))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS versions"),
            F.concat_ws(",", *map(F.expr, diff_exprs)).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )
