"""Exact distribution statistics: quartiles, histograms, outliers, drift and timeliness.

Rows are pre-aggregated by value, which collapses frequent values before the shuffle. Ranks then
come from ``running_totals``, which distributes even a single large group across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import named, quoted, share, total, get_column_type
from plumbline.functions.keys import bounded_text_key_sql
from plumbline.functions.text import string_literal, text_sql
from plumbline.operators.cells import unpivot_numeric, unnest
from plumbline.operators.joins import lookup_join
from plumbline.operators.profile import nan_as_null
from plumbline.operators.ranking import quantile, running_totals
from plumbline.runtime import collect_small


def numeric_stats(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation and exact quartiles of ``value`` per group.

    Null, NaN and infinite values are ignored, but a group with no other values still gets a row.
    Deviations are computed from the group mean for numerical stability on large values.
    """
    finite_value = F.expr("IF(abs(value) < double('Infinity'), value, NULL)")
    counts = cells_df.withColumn("value", finite_value).groupBy(*group_cols, "value")
    counts = counts.agg(F.count("value").alias("count")).selectExpr(
        "*", "value * count AS mass"
    )
    sum_squares = "sum(count * pow(value - try_divide(mass_total, count_total), 2))"
    return (
        running_totals(counts, group_cols, ["value"], ["count", "mass"])
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(count) AS present"),
            F.expr("sum(IF(value = 0, count, 0)) AS zeros"),
            F.expr("sum(IF(value < 0, count, 0)) AS negatives"),
            F.expr(
                "IF(count(value) = 1, min(value), try_divide(sum(mass), sum(count))) AS mean"
            ),
            F.expr(
                "CASE WHEN sum(count) < 2 THEN NULL WHEN count(value) = 1 THEN 0.0D"
                f" ELSE sqrt(try_divide({sum_squares}, sum(count) - 1)) END AS stddev"
            ),
            quantile(25).alias("q1"),
            quantile(50).alias("median"),
            quantile(75).alias("q3"),
        )
    )


def cumulative_value_counts(
    cells_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``count`` and running totals of each distinct non-null ``value`` per group."""
    counts = (
        cells_df.filter("value IS NOT NULL")
        .groupBy(*map(named, group_cols), "value")
        .count()
    )
    return running_totals(counts, group_cols, ["value"], ["count"])


def column_quantiles(
    df: DataFrame, columns: Sequence[str], **percentiles: int
) -> DataFrame:
    """Compute exact percentiles, named by keyword, omitting columns with only nulls or NaN."""
    ranked = cumulative_value_counts(
        unpivot_numeric(nan_as_null(df), columns), ["column"]
    )
    return ranked.groupBy("column").agg(
        *[quantile(p).alias(name) for name, p in percentiles.items()]
    )


def equal_depth_bins(
    cells_df: DataFrame, group_cols: Sequence[str], bins: int = 20
) -> DataFrame:
    """Build bins with roughly equal row counts. Equal values share a bin, so some may be empty."""
    bin_no = F.expr(f"int(1 + {bins} * (count_through - count) DIV count_total)")
    return (
        cumulative_value_counts(cells_df, group_cols)
        .groupBy(*group_cols, bin_no.alias("bin"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("count").alias("count"),
            F.count("*").alias("distinct_count"),
        )
    )


def find_outliers(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    iqr_factor: int = 3,
    min_rows: int = 20,
) -> DataFrame:
    """Return rows more than ``iqr_factor`` interquartile ranges outside their group's quartiles.

    Each row includes its group's ``low_fence`` and ``high_fence``. Grouping is null-safe. Groups
    with fewer than ``min_rows`` values are too small to evaluate and are skipped.
    """
    group_key = F.struct(*map(named, group_cols)).alias("by")
    q1, q3 = quantile(25), quantile(75)
    fences = (
        cumulative_value_counts(
            nan_as_null(df.select(group_key, named(column).alias("value"))), ["by"]
        )
        .filter(F.col("count_total") >= min_rows)
        .groupBy("by")
        .agg(
            (q1 - iqr_factor * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_factor * (q3 - q1)).alias("high_fence"),
        )
        .select("by.*", "low_fence", "high_fence")
    )
    value = named(column)
    is_outlier = ~value.between(F.col("low_fence"), F.col("high_fence")) & ~F.isnan(
        value
    )
    return lookup_join(df, fences, group_cols, nulls_match=True).filter(is_outlier)


def compute_timeliness(
    df: DataFrame,
    event_time_col: str,
    arrival_time_col: str,
    group_cols: Sequence[str],
    late_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Summarize event-to-arrival lag in whole seconds. Percentiles exclude negative lags."""
    lag = F.floor(
        (named(arrival_time_col) - named(event_time_col)).cast("decimal(20,6)")
    ).cast("bigint")
    group_exprs = [named(name) for name in group_cols]
    counts = df.groupBy(*group_exprs, lag.alias("lag")).agg(F.count("*").alias("_rows"))
    counts = counts.selectExpr("*", "IF(lag >= 0, _rows, 0) AS _timed")

    def count_where(condition: str) -> Column:
        return total(F.expr(f"IF({condition}, _rows, 0)"))

    return (
        running_totals(counts, group_cols, ["lag"], ["_timed"])
        .groupBy(*group_exprs)
        .agg(
            F.sum("_rows").alias("total_count"),
            count_where("lag IS NULL").alias("undated"),
            count_where("lag < 0").alias("early"),
            count_where(f"lag > {int(late_after.total_seconds())}").alias("late"),
            quantile(50, "lag", "_timed").alias("median_lag"),
            quantile(95, "lag", "_timed").alias("p95_lag"),
            quantile(100, "lag", "_timed").alias("max_lag"),
        )
    )


def drift(
    df: DataFrame,
    period: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Measure each column's distribution drift since the previous ``period``, from 0 to 1.

    For categorical columns, ``distance`` is the total variation distance, including nulls. For
    numeric columns it is the exact Kolmogorov-Smirnov distance, excluding nulls and NaN.
    """
    df = nan_as_null(df).withColumn("_period", period).filter("_period IS NOT NULL")
    periods = sorted(
        row[0] for row in collect_small(df.select("_period").distinct(), "periods")
    )
    period_array = F.lit(periods).cast(
        f"array<{df.schema['_period'].dataType.simpleString()}>"
    )
    is_categorical = F.col("column").isin(*categorical_cols)
    period_index = (
        F.array_position(period_array, F.col("_period")).cast("int").alias("index")
    )
    period_counts = (
        unnest(df, _drift_cells(df, categorical_cols, numeric_cols), period_index)
        .groupBy("column", "index", "category", "measure")
        .agg(F.count_if(is_categorical | F.isnotnull("measure")).alias("n"))
    )
    # Emit each period twice: as the current side of its own comparison and the next one's baseline.
    paired_counts = (
        period_counts.selectExpr(
            "*", "stack(2, index, 0L, n, index + 1, n, 0L) AS (step, was, now)"
        )
        .filter(F.col("step").between(2, len(periods)))
        .groupBy("column", "step", "category", "measure")
        .agg(F.sum("was").alias("was"), F.sum("now").alias("now"))
    )

    def abs_diff(suffix: str) -> Column:
        return F.abs(
            share(f"was{suffix}", "was_total") - share(f"now{suffix}", "now_total")
        )

    distance = F.when(is_categorical, F.sum(abs_diff("")) / 2).otherwise(
        F.max(abs_diff("_through"))
    )
    return (
        running_totals(
            paired_counts, ["column", "step"], ["category", "measure"], ["was", "now"]
        )
        .groupBy(F.element_at(period_array, F.col("step")).alias("period"), "column")
        .agg(
            F.sum("was").alias("rows_before"),
            F.sum("now").alias("rows_now"),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )


def _drift_cells(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> Column:
    """Build an array of structs, each with a ``column`` and its ``category`` or ``measure``."""

    def entry_sql(name: str, category: str = "NULL", measure: str = "NULL") -> str:
        return (
            f"struct({string_literal(name)} AS `column`, string({category}) AS category,"
            f" double({measure}) AS measure)"
        )

    entries = [
        entry_sql(
            name,
            category=bounded_text_key_sql(
                text_sql(quoted(name), get_column_type(df, name))
            ),
        )
        for name in categorical_cols
    ] + [entry_sql(name, measure=quoted(name)) for name in numeric_cols]
    return F.expr(f"array({', '.join(entries)})")
