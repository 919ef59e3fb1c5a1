"""Profile string columns for character patterns and data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumbline.functions.columns import get_columns_by_type, share, total
from plumbline.functions.keys import bounded_text_key_sql
from plumbline.functions.text import folded, shape
from plumbline.operators.cells import text_cells, pad_with_null_cells
from plumbline.operators.profile import text_counts

# Strings commonly entered in place of a missing value.
PLACEHOLDERS = ("n/a", "na", "null", "none", "unknown", "tbc", "-", "?", ".")


def profile_text_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count character patterns such as ``AA9 9AA`` in code-like columns, with an example of each."""
    counts_df = text_counts(df, columns)
    patterns_df = counts_df.groupBy("column", shape("value").alias("shape")).agg(
        F.sum("count").alias("count"),
        F.count("*").alias("distinct_count"),
        F.min("value").alias("example"),
    )
    column_totals_df = counts_df.groupBy("column").agg(F.sum("count").alias("present"))
    # Safe to broadcast: there is only one row per column.
    joined_df = patterns_df.join(F.broadcast(column_totals_df), "column")
    return joined_df.withColumn("share", share("count", "present")).drop("present")


def profile_text_quality(
    df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Profile lengths and blank, padded, placeholder and non-ASCII values per string column.

    ``folded_count`` is the distinct count after trimming spaces and normalizing ASCII case. Its
    difference from ``distinct_count`` is the number of variants that normalization would remove.
    """
    value = F.col("value")
    trimmed = F.trim("value")
    length = F.length("value")
    conditions = {
        "present": value.isNotNull(),
        "blank": trimmed == "",
        "padded": (trimmed != "") & (trimmed != value),
        "placeholders": F.col("folded").isin(*placeholders),
        "non_ascii": F.octet_length(value) != length,
    }

    # Flags depend only on the value, so they can be grouping keys. Long strings shuffle as digests.
    columns = get_columns_by_type(df, StringType)
    value_counts_df = (
        pad_with_null_cells(text_cells(df, columns), columns)
        .withColumn("folded", folded(value))
        .groupBy(
            "column",
            F.expr(bounded_text_key_sql("value")).alias("value_key"),
            F.expr(bounded_text_key_sql("folded")).alias("folded_key"),
            length.alias("length"),
            *[condition.alias(name) for name, condition in conditions.items()],
        )
        .count()
    )
    normalized_stats_df = value_counts_df.groupBy("column", "folded_key").agg(
        *[
            total(F.when(F.col(name), F.col("count"))).alias(name)
            for name in conditions
        ],
        F.count("value_key").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.expr("sum(length * count) AS characters"),
    )
    return normalized_stats_df.groupBy("column").agg(
        *[F.sum(name).alias(name) for name in (*conditions, "distinct_count")],
        F.count("folded_key").alias("folded_count"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        share(F.sum("characters"), F.sum("present")).alias("mean_length"),
    )
