"""Reconciliation checks for data that was lost, modified or duplicated during ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import named, share, total
from plumbline.functions.text import text_sql
from plumbline.operators.cells import (
    IS_PRESENT,
    VALUE_KEY,
    column_positions,
    unpivot_value_keys,
    name_at_position,
    union_with_tag,
)
from plumbline.operators.ranking import running_totals


def column_differences(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count values ``lost`` and ``gained`` per column with the same name and type in both tables.

    Columns are compared as multisets, including nulls, so no join key is needed and duplicate
    keys do not affect the result. A changed value counts as one lost and one gained.
    """
    common_cols = [
        name
        for name, data_type in after_df.dtypes
        if (name, data_type) in before_df.dtypes
    ]
    unpivoted_dfs = {
        "before": unpivot_value_keys(before_df, common_cols),
        "after": unpivot_value_keys(after_df, common_cols),
    }
    metric_exprs = {
        "rows_before": "was",
        "rows_after": "now",
        "missing_before": f"IF({IS_PRESENT}, 0, was)",
        "missing_after": f"IF({IS_PRESENT}, 0, now)",
        "lost": "greatest(was - now, 0)",
        "gained": "greatest(now - was, 0)",
    }
    return (
        union_with_tag(unpivoted_dfs, "side")
        .groupBy(*VALUE_KEY)
        .agg(
            F.expr("count_if(side = 'before') AS was"),
            F.expr("count_if(side = 'after') AS now"),
        )
        .unionByName(
            column_positions(before_df.sparkSession, len(common_cols)),
            allowMissingColumns=True,
        )
        .groupBy("_position")
        .agg(*[total(F.expr(expr)).alias(name) for name, expr in metric_exprs.items()])
        .select(name_at_position(common_cols), *metric_exprs)
    )


def count_redeliveries(
    df: DataFrame, content_cols: Sequence[str], day: Column
) -> DataFrame:
    """Count the rows per ``day`` that duplicate content from the same day or an earlier one.

    High ``same_day_copies`` indicates a load that ran twice. High ``from_earlier_days``, mostly
    from one ``origin_day``, indicates a replayed load. Rows are pre-aggregated by content hash and
    day, so each window partition has at most one row per day.
    """
    records_df = df.select(
        day.alias("day"), F.struct(*map(named, content_cols)).alias("content")
    )
    content_text = F.expr(text_sql("content", records_df.schema["content"].dataType))
    is_replayed = F.expr("origin < day")
    same_day_duplicates = total(F.when(~is_replayed, F.expr("count - contents")))
    replayed_count = total(F.when(is_replayed, F.col("count")))
    return (
        records_df.groupBy(F.unhex(F.sha2(content_text, 256)).alias("digest"), "day")
        .count()
        .withColumn("origin", F.min("day").over(Window.partitionBy("digest")))
        .groupBy("day", "origin")
        .agg(F.sum("count").alias("count"), F.count("*").alias("contents"))
        .groupBy("day")
        .agg(
            F.sum("count").alias("total_count"),
            same_day_duplicates.alias("same_day_copies"),
            replayed_count.alias("from_earlier_days"),
            share(same_day_duplicates + replayed_count, F.sum("count")).alias(
                "repeated_share"
            ),
            F.max(F.when(is_replayed, F.struct("count", "origin")))["origin"].alias(
                "origin_day"
            ),
        )
    )


def find_sequence_gaps(values_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find the ranges of missing integers between each group's minimum and maximum ``value``.

    Each value emits an opening boundary at ``value`` and a closing one at ``value + 1``, which
    cancel out for consecutive values. Only the remaining boundaries are sorted, so the sort is
    cheap when there are few gaps.
    """
    boundaries_df = (
        values_df.filter("value IS NOT NULL")
        .select(*group_by, "value")
        .distinct()
        .select(
            *group_by,
            F.expr("stack(2, value + 0BD, 1, value + 1BD, -1) AS (edge, step)"),
        )
        .groupBy(*group_by, "edge")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("closes", F.expr("int(step < 0)"))
    )
    # A gap spans a closing boundary and the next opening one; both share a `closes_through`.
    return (
        running_totals(boundaries_df, group_by, ["edge"], ["closes"])
        .filter("closes_through BETWEEN 1 AND closes_total - 1")
        .groupBy(*group_by, "closes_through")
        .agg(
            F.expr("bigint(min(edge)) AS first_missing"),
            F.expr("bigint(max(edge) - 1) AS last_missing"),
            F.expr("try_cast(max(edge) - min(edge) AS BIGINT) AS missing_count"),
        )
        .drop("closes_through")
    )
