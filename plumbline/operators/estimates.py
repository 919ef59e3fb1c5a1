"""Approximate versions of the exact checks, based on bounded-size sketches and on sampling.

Each task builds one sketch per group. Sketches are merged in two stages, first per merge bucket,
because a single task would otherwise have to read the sketches from every task of a large scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import Rule
from plumbline.functions.columns import constant, named, quoted, share, get_column_type
from plumbline.functions.keys import hash_sql
from plumbline.functions.rules import rule_details
from plumbline.operators.cells import (
    column_positions,
    name_at_position,
    unpivot_numeric,
    unnest,
)
from plumbline.operators.invalid import find_violations
from plumbline.operators.profile import MEASURABLE_TYPES, nan_as_null
from plumbline.operators.rule_stats import per_rule

# 2**14 registers give a standard error of 0.8%, so 5% is six standard errors.
SKETCH_BITS = 14
# At this sample size, the standard error of an estimated ratio is below 0.003.
SAMPLED_VALUES = 1 << 17
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
TRACKED_VALUES = 1_000
MERGE_BUCKETS = 512


def _lane() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("_lane")


def _unpivot_hashed(
    df: DataFrame, columns: Sequence[str], *id_columns: Column
) -> DataFrame:
    """Unpivot to one row per cell, with column ``_position``, ``hash`` and optional ``number``."""
    structs = []
    for position, name in enumerate(columns):
        value_sql = quoted(name)
        data_type = get_column_type(df, name)
        number_sql = value_sql if isinstance(data_type, MEASURABLE_TYPES) else "NULL"
        structs.append(
            f"struct({position} AS _position, {hash_sql(value_sql, data_type)} AS hash,"
            f" double({number_sql}) AS number)"
        )
    cells_df = unnest(df, F.expr(f"array({', '.join(structs)})"), *id_columns)
    return cells_df.withColumn("is_null", F.isnull("hash"))


def _build_sketches(cells_df: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate hashed cells into null and non-null counts, an HLL sketch and min/max per group."""
    partial_df = cells_df.groupBy(*group_by, _lane()).agg(
        F.count_if("is_null").alias("null_count"),
        F.count("hash").alias("present"),
        F.hll_sketch_agg("hash", SKETCH_BITS).alias("sketch"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
    )
    return partial_df.groupBy(*group_by).agg(
        F.sum("null_count").alias("null_count"),
        F.sum("present").alias("present"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Profile each column using HyperLogLog distinct counts, without shuffling raw values."""
    cells_df = _unpivot_hashed(nan_as_null(df), df.columns)
    positions_df = column_positions(df.sparkSession, len(df.columns))
    return _build_sketches(
        cells_df.unionByName(positions_df, allowMissingColumns=True), "_position"
    ).select(
        name_at_position(df.columns),
        "null_count",
        F.least("present", F.hll_sketch_estimate("sketch")).alias("unique_estimate"),
        "min",
        "max",
    )


def daily_sketches(df: DataFrame, columns: Sequence[str], day: Column) -> DataFrame:
    """Return the non-null count and an HLL ``sketch`` (at most 17 kB) per column and ``day``."""
    sketches_df = _build_sketches(
        _unpivot_hashed(df, columns, day.alias("day")), "_position", "day"
    )
    return sketches_df.select(name_at_position(columns), "day", "present", "sketch")


def unique_counts_by_window(
    sketches_df: DataFrame, trailing_days: int = 28
) -> DataFrame:
    """Estimate daily, rolling and cumulative distinct counts from daily sketches."""
    day_window = Window.partitionBy("column").orderBy(F.unix_date("day"))
    windows = {
        "day": day_window.rangeBetween(0, 0),
        f"last_{trailing_days}": day_window.rangeBetween(1 - trailing_days, 0),
        "to_date": day_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    structs = [
        F.struct(
            F.lit(name).alias("span"),
            F.sum("present").over(window).alias("present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                "unique_estimate"
            ),
        )
        for name, window in windows.items()
    ]
    estimates_df = unnest(sketches_df, F.array(*structs), "column", "day")
    return estimates_df.withColumn(
        "unique_estimate", F.least("present", "unique_estimate")
    )


def estimate_uniqueness(
    df: DataFrame, columns: Sequence[str], sample_size: int = SAMPLED_VALUES
) -> DataFrame:
    """Estimate uniqueness and distinctness by sampling distinct values rather than rows.

    All rows of a value are sampled if its hash is below a threshold (Gibbons, 2001). Its count is
    then exact, so frequent values do not bias the result. The first scan sets each column's
    sampling rate so that at most about ``sample_size`` values are shuffled.
    """
    non_null_counts = list(
        df.selectExpr(*[f"count({quoted(name)})" for name in columns]).first()
    )
    sample_rates = [min(1.0, sample_size / max(count, 1)) for count in non_null_counts]
    sample_rate = F.get(constant(sample_rates, "array<double>"), "_position")
    sample_counts_df = (
        _unpivot_hashed(df, columns)
        .filter(_hash_to_fraction(F.col("hash")) < sample_rate)
        .groupBy("_position", "hash")
        .count()
        .unionByName(
            column_positions(df.sparkSession, len(columns)), allowMissingColumns=True
        )
        .groupBy("_position")
        .agg(F.expr("count(hash) AS different"), F.expr("count_if(count = 1) AS once"))
    )
    non_null_count = F.get(constant(non_null_counts, "array<bigint>"), "_position")

    def estimate_ratio(count_column: str) -> Column:
        return F.when(
            non_null_count > 0,
            F.least(
                F.lit(1.0), share(F.col(count_column) / sample_rate, non_null_count)
            ),
        )

    return sample_counts_df.select(
        name_at_position(columns),
        non_null_count.alias("present"),
        estimate_ratio("once").alias("uniqueness"),
        estimate_ratio("different").alias("distinctness"),
    )


def _hash_to_fraction(hash_column: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(hash_column, 11) / float(1 << 53)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles per group with KLL sketches. Each estimate is an actual column value."""
    sorted_percentiles = sorted(percentiles)
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in sorted_percentiles)
    group_columns = [*map(named, group_by), "column"]
    merge_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    quantiles_df = (
        unpivot_numeric(nan_as_null(df), columns, *map(named, group_by))
        .filter("value IS NOT NULL")
        .groupBy(*group_columns, _lane())
        .agg(
            F.expr("count(*) AS present"),
            F.expr(
                f"kll_sketch_agg_double(value + 0.0D, {QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(present) AS present"),
            F.expr(
                f"kll_sketch_get_quantile_double({merge_sql}, array({ranks_sql})) AS estimate"
            ),
        )
    )
    estimates = F.arrays_zip(F.lit(sorted_percentiles).alias("percentile"), "estimate")
    return unnest(quantiles_df, estimates, *group_columns, "present").select(
        *group_columns, "percentile", "present", "estimate"
    )


def frequent_invalid_values(
    df: DataFrame, rules: Sequence[Rule], min_support: float = 0.015
) -> DataFrame:
    """Find the values causing at least ``min_support`` of each rule's failures, in bounded memory.

    Uses one frequent-items sketch per rule instead of exact value counts. The count error is at
    most a quarter of ``min_support``, as a fraction of the rule's failing rows (``broken``).
    """
    top_k = int(2 / min_support)
    max_tracked = max(TRACKED_VALUES, int(14 / min_support))
    top_k_df = (
        find_violations(df, rules)
        .groupBy(F.col("dq_rule_id").alias("rule_id"), _lane())
        .agg(
            F.expr("count(*) AS broken"),
            F.expr(f"approx_top_k_accumulate(dq_value, {max_tracked}) AS sketch"),
        )
        .groupBy("rule_id")
        .agg(
            F.expr("sum(broken) AS broken"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .withColumn("frequent", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return (
        top_k_df.select("rule_id", "broken", F.inline_outer("frequent"))
        .filter(F.col("count") >= F.col("broken") * min_support)
        .selectExpr("rule_id", "item AS value", "broken", "count AS count_estimate")
    )


def estimate_validity(
    df: DataFrame,
    rules: Sequence[Rule],
    fraction: float,
    row_id: Sequence[Column],
    seed: int = 0,
) -> DataFrame:
    """Estimate each rule's pass rate by evaluating it on a sample of rows.

    Rows are sampled by a hash of ``row_id``, such as the file path and row index, so the sample
    does not depend on how the files are partitioned.
    """
    sample_hash = _hash_to_fraction(F.xxhash64(F.lit(seed), *row_id))
    sample_counts_df = per_rule(
        df.filter(sample_hash < fraction), rules, valid=lambda rule: rule.holds
    )
    return sample_counts_df.withColumnRenamed("total_count", "sample_rows").select(
        "rule_id",
        rule_details(rules)["column"].alias("column"),
        df.select(F.count("*")).scalar().alias("total_count"),
        "sample_rows",
        share("valid", "sample_rows").alias("valid_estimate"),
    )
