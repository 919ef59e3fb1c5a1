"""Data quality monitoring: daily load audits, breach periods and metric anomaly detection.

The table is aggregated to one row per day in a single scan. Every window runs over those daily
rows, so its size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import Rule, RuleSet
from plumbline.functions.columns import named
from plumbline.operators.rule_stats import per_rule

MAX_FAILURE_RATE = Fraction(1, 10)


def in_breach(max_failure_rate: Fraction, failure_count_col: str = "broken") -> Column:
    """Check whether failures exceed ``max_failure_rate`` of ``total_count``, using integers."""
    return (
        F.col(failure_count_col) * max_failure_rate.denominator
        > F.col("total_count") * max_failure_rate.numerator
    )


def audit_days(
    df: DataFrame,
    rules: Sequence[Rule],
    day_col: str,
    max_failure_rate: Fraction = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each day's most violated rule and its ``decision``: ``published`` or ``held``."""
    failure_counts = F.array(F.lit(0), *[F.count_if(rule.broken) for rule in rules])
    rule_ids = F.lit([None, *[rule.rule_id for rule in rules]]).cast("array<bigint>")
    max_failures = F.array_max("_broken")
    return (
        df.groupBy(day_col)
        .agg(
            F.count("*").alias("total_count"),
            failure_counts.cast("array<bigint>").alias("_broken"),
        )
        .select(
            day_col,
            "total_count",
            rule_ids[F.array_position("_broken", max_failures) - 1].alias(
                "worst_rule_id"
            ),
            max_failures.alias("worst_broken"),
        )
        .withColumn(
            "decision",
            F.when(in_breach(max_failure_rate, "worst_broken"), "held").otherwise(
                "published"
            ),
        )
    )


def find_breach_periods(
    df: DataFrame,
    rules: Sequence[Rule],
    day: Column,
    max_failure_rate: Fraction = MAX_FAILURE_RATE,
) -> DataFrame:
    """Find each period of consecutive days a rule was in breach, ignoring days without rows."""
    daily_df = per_rule(
        df.withColumn("_day", day), rules, ["_day"], broken=lambda rule: rule.broken
    )
    rule_window = Window.partitionBy("rule_id").orderBy("_day")
    flagged_df = daily_df.withColumns(
        {
            "_good_days": F.count_if(~in_breach(max_failure_rate)).over(rule_window),
            "_is_latest": F.lead("_day").over(rule_window).isNull(),
        }
    )
    return (
        flagged_df.filter(in_breach(max_failure_rate))
        .groupBy("rule_id", "_good_days")
        .agg(
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.sum("broken").alias("broken"),
            F.max(F.col("broken") / F.col("total_count")).alias("worst_share"),
            F.bool_or("_is_latest").alias("ongoing"),
        )
        .drop("_good_days")
    )


def daily_metrics(df: DataFrame, rules: RuleSet, day: Column) -> DataFrame:
    """Compute the ``rows``, ``complete:<column>`` and ``valid:<id>`` metrics for each ``day``."""
    row_count = F.count("*")
    metrics = {"rows": row_count.cast("double")}
    metrics |= {
        f"complete:{name}": F.count(named(name)) / row_count for name in rules.columns
    }
    metrics |= {
        f"valid:{rule.rule_id}": F.count_if(rule.holds) / row_count
        for rule in rules.rules
    }
    metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    wide_df = df.groupBy(day.alias("day")).agg(metric_map.alias("_metrics"))
    return wide_df.select("day", F.explode_outer("_metrics").alias("metric", "value"))


def detect_anomalies(
    metrics_df: DataFrame,
    history_days: int = 28,
    min_history: int = 14,
    mad_multiplier: float = 6.0,
    abs_tolerance: float = 0.01,
) -> DataFrame:
    """Flag anomalies using the median and median absolute deviation (MAD) of preceding days.

    Medians keep a single outlier from widening the expected range. ``abs_tolerance`` keeps a
    previously constant metric from alerting on a tiny change.
    """

    def compute_median(values: Column) -> Column:
        sorted_values = F.sort_array(values)
        size = F.size(values)
        lower_index = F.shiftright(size - 1, 1)
        upper_index = F.shiftright(size, 1)
        return (
            F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)
        ) / 2

    history_window = (
        Window.partitionBy("metric").orderBy("day").rowsBetween(-history_days, -1)
    )
    expected, epsilon = F.col("expected"), 1e-9
    threshold = F.col("spread") * mad_multiplier + abs_tolerance
    return (
        metrics_df.withColumn("_history", F.collect_list("value").over(history_window))
        .filter(F.size("_history") >= min_history)
        .withColumn("expected", compute_median(F.col("_history")))
        .withColumn(
            "_gaps", F.transform("_history", lambda value: F.abs(value - expected))
        )
        .withColumn("spread", compute_median(F.col("_gaps")))
        .withColumn("anomalous", F.abs(F.col("value") - expected) - threshold > epsilon)
        .select("metric", "day", "value", "expected", "spread", "anomalous")
    )
