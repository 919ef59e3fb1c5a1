"""Metrics derived from a summary, assertions on them, and comparisons between two runs.

A summary has one row per rule, so the size of every DataFrame here is bounded by the config.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import RuleSet
from plumbline.operators.cells import unnest

# Maps each metric name to the summary column that holds its value.
METRICS = {
    "Completeness": "complete_pct",
    "Uniqueness": "unique_pct",
    "Compliance": "valid_pct",
    "Distinctness": "distinct_pct",
}

Assertion = Callable[[Column], Column]


def declared_metrics(summary: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per metric declared by the rules. A zero denominator gives a null value."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.when(F.lit(metric == "Compliance"), F.col("rule_id")).alias("rule_id"),
            F.col(value_col).alias("value"),
        )
        for metric, value_col in METRICS.items()
    ]
    metric = F.col("metric")
    return (
        unnest(summary, F.array(*metric_structs), "column")
        .filter((metric != "Uniqueness") | F.col("column").isin(*rules.unique_columns))
        .filter((metric != "Compliance") | F.col("rule_id").isNotNull())
        .select("metric", "column", "rule_id", "value")
        .distinct()
    )


def metrics_to_long_format(summary: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the non-null metrics as ``entity``, ``instance``, ``name`` and ``value`` rows."""
    return (
        declared_metrics(summary, rules)
        .filter(F.col("value").isNotNull())
        .select(
            F.lit("Column").alias("entity"),
            F.col("column").alias("instance"),
            F.col("metric").alias("name"),
            "rule_id",
            "value",
        )
    )


def evaluate_assertions(
    summary: DataFrame,
    rules: RuleSet,
    assertions: Mapping[str, Assertion] | None = None,
    level: str = "Error",
    check_name: str | None = None,
) -> DataFrame:
    """Evaluate each metric's assertion and report the status per constraint and per check.

    A metric must be 1 unless overridden in ``assertions``, for example
    ``{"Completeness": lambda value: value >= 0.95}``. A null metric fails. The constraints on one
    metric type form a check, whose status is ``level`` if any of them fails. If given,
    ``check_name`` is added as the first column to distinguish checks stored in the same table.
    """
    assertions = assertions or {}
    if unknown_metrics := assertions.keys() - METRICS.keys():
        raise ValueError(f"unknown metrics: {sorted(unknown_metrics)}")
    value = F.col("value")
    passed = value >= 1
    for metric, assertion in assertions.items():
        passed = F.when(F.col("metric") == metric, assertion(value)).otherwise(passed)
    passed = F.coalesce(passed, F.lit(False))
    all_passed = F.bool_and(passed).over(Window.partitionBy("metric"))
    check_name_cols = (
        [] if check_name is None else [F.lit(check_name).alias("check_name")]
    )
    return declared_metrics(summary, rules).select(
        *check_name_cols,
        "*",
        F.lit(level).alias("level"),
        F.when(passed, "Success").otherwise("Failure").alias("status"),
        F.when(all_passed, "Success").otherwise(level).alias("check_status"),
    )


def compare_summaries(
    before_df: DataFrame, after_df: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare two summaries, setting ``worse`` where a rate dropped by more than ``tolerance``.

    A column or rule present in only one summary is kept, with nulls for the other.
    """

    def select_metrics(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.selectExpr(
            "struct(`column`, rule_id) AS line",
            f"total_count AS total_{suffix}",
            f"complete_pct AS complete_{suffix}",
            f"valid_pct AS valid_{suffix}",
            f"total_count - missing AS complete_rows_{suffix}",
            f"valid_count AS valid_rows_{suffix}",
        )

    def build_rate_drop_sql(count_prefix: str) -> str:
        """Cross-multiply counts so rounding error never flags a drop of exactly the tolerance."""
        total_before, total_after = (
            f"CAST(total_{suffix} AS DECIMAL(15, 0))" for suffix in ("before", "after")
        )
        threshold = f"floor({tolerance}BD * {total_before} * {total_after})"
        return f"{count_prefix}_before * {total_after} - {count_prefix}_after * {total_before} > {threshold}"

    joined_df = select_metrics(before_df, "before").join(
        select_metrics(after_df, "after"), "line", "full"
    )
    return joined_df.selectExpr(
        "line.*",
        "total_before",
        "total_after",
        "complete_before",
        "complete_after",
        "valid_before",
        "valid_after",
        f"coalesce({build_rate_drop_sql('complete_rows')} OR {build_rate_drop_sql('valid_rows')}, false) AS worse",
    )
