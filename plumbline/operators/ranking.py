"""Top-N, running totals and exact quantiles without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.runtime import checkpoint


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Each input partition is reduced to its own top rows before the final shuffle. Spark does this
    automatically for small limits (``WindowGroupLimit``); larger ones need an explicit step.
    """
    group_cols = [named(name) for name in group_by]

    def keep_top_n(candidates_df: DataFrame, *partition_cols: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partitioned_df = df.withColumn("_slice", F.spark_partition_id())
        df = keep_top_n(partitioned_df, *group_cols, F.col("_slice")).drop(
            "_slice", "rank"
        )
    return keep_top_n(df, *group_cols)


def most_frequent(
    counts_df: DataFrame, group_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top rows by ``count``, breaking ties by lowest ``value``, nulls last."""
    return top_n_per_group(
        counts_df, group_by, [F.desc("count"), F.asc_nulls_last("value")], limit
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<amount>_through`` and the group sum ``<amount>_total``.

    ``order`` must be unique within a group, as it is after counting rows per value. Rows are
    range-partitioned evenly and summed within each partition. Only groups that cross a partition
    boundary need offsets from other partitions, so the offset table has at most two rows per
    partition and is broadcast.
    """
    group_cols = [named(name) for name in group_by]
    order_cols = [named(name) for name in order]
    range_partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    partitioned_df = checkpoint(
        range_partitioned_df.selectExpr(
            "*", "spark_partition_id() AS _slice", "true AS _any"
        )
    )
    # A struct join key is null-safe. `_any` gives the struct a field when `group_by` is empty.
    partitioned_df = partitioned_df.withColumn("_group", F.struct("_any", *group_cols))

    partition_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name in amount_cols:
        running_total = F.sum(name).over(running_window) + F.coalesce(
            f"_carried.{name}", F.lit(0)
        )
        group_total = F.coalesce(f"_totals.{name}", F.sum(name).over(full_window))
        sum_cols += [
            running_total.alias(f"{name}_through"),
            group_total.alias(f"{name}_total"),
        ]
    joined_df = partitioned_df.join(
        F.broadcast(_compute_slice_offsets(partitioned_df, amount_cols)),
        ["_group", "_slice"],
        "left",
    )
    return joined_df.select(*map(named, df.columns), *sum_cols)


def _compute_slice_offsets(
    partitioned_df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets (``_carried``) and ``_totals`` for multi-partition groups."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy("_group", "_slice").agg(
        *[F.sum(c).alias(c) for c in amount_cols]
    )
    return subtotals_df.select(
        "_group",
        "_slice",
        F.count("*").over(group_window).alias("_slices"),
        F.struct(
            *[F.sum(c).over(preceding_window).alias(c) for c in amount_cols]
        ).alias("_carried"),
        F.struct(*[F.sum(c).over(group_window).alias(c) for c in amount_cols]).alias(
            "_totals"
        ),
    ).filter("_slices > 1")


def quantile(
    percent: int, value_col: str = "value", count_col: str = "count"
) -> Column:
    """Aggregate running totals to the nearest-rank quantile, at ``ceil(n * percent / 100)``."""
    rank_reached = f"{count_col} > 0 AND {count_col}_through * 100 >= {count_col}_total * {percent}"
    return F.expr(f"min(IF({rank_reached}, {value_col}, NULL))")
