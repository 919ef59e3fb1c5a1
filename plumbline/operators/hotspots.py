"""Find a small set of disjoint data slices where invalid rows are concentrated."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import (
    any_of,
    constant,
    named,
    quoted,
    total,
    get_column_type,
)
from plumbline.runtime import checkpoint_with_metrics, create_small_df


def find_hotspots(
    df: DataFrame,
    is_invalid: Column,
    dimensions: Sequence[str],
    limit: int = 10,
    max_dimensions: int = 2,
) -> DataFrame:
    """Greedily select the slices with the largest ``excess`` of invalid rows.

    A slice fixes up to ``max_dimensions`` dimensions to non-null values. Its excess is its invalid
    row count minus the count expected from the failure rate of all remaining rows. Each selected
    slice is removed before the next step. The table is scanned once to count rows per combination
    of dimension values; each ``step`` aggregates those counts and collects one row.
    """
    keys = [f"_{index}" for index in range(len(dimensions))]
    counts_df = df.groupBy(
        *[named(name).alias(key) for name, key in zip(dimensions, keys)]
    ).agg(F.count("*").alias("size"), F.count_if(is_invalid).alias("bad"))
    remaining_df, metrics = checkpoint_with_metrics(
        counts_df, size=total("size"), bad=total("bad")
    )
    grouping_masks = [
        [key in slice_keys for key in keys]
        for count in range(1, max_dimensions + 1)
        for slice_keys in combinations(keys, count)
    ]
    has_null_key = " OR ".join(
        f"fixed[{i}] AND {key} IS NULL" for i, key in enumerate(keys)
    )
    group_columns = [
        F.expr(f"IF(fixed[{i}], {key}, NULL) AS {key}") for i, key in enumerate(keys)
    ]

    hotspots = []
    row_count = metrics["size"]
    invalid_count = metrics["bad"]
    while len(hotspots) < limit and 0 < invalid_count < row_count:
        # Scaling the excess by the remaining row count gives an integer, so comparisons are exact.
        scaled_excess = F.expr(f"bad * {row_count}BD - size * {invalid_count}BD")
        top_slice = (
            remaining_df.withColumn(
                "fixed", F.explode(constant(grouping_masks, "array<array<boolean>>"))
            )
            .filter(f"NOT ({has_null_key})")
            .groupBy(*group_columns)
            .agg(F.sum("size").alias("size"), F.sum("bad").alias("bad"))
            .filter(scaled_excess > 0)
            .orderBy(scaled_excess.desc(), *keys)
            .first()
        )
        if top_slice is None:
            break
        hotspots.append(
            (
                len(hotspots) + 1,
                *top_slice,
                (top_slice.bad * row_count - top_slice.size * invalid_count)
                / row_count,
            )
        )
        row_count = row_count - top_slice.size
        invalid_count = invalid_count - top_slice.bad
        slice_keys = [key for key in keys if top_slice[key] is not None]
        remaining_df = remaining_df.filter(
            any_of(~F.equal_null(key, F.lit(top_slice[key])) for key in slice_keys)
        )

    dimension_fields = [
        f"{quoted(name)} {get_column_type(df, name).simpleString()}"
        for name in dimensions
    ]
    schema = f"step int, {', '.join(dimension_fields)}, slice_rows bigint, bad_rows bigint, excess double"
    return create_small_df(df.sparkSession, hotspots, schema)
