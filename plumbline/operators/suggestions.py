"""Infer candidate rules from training data and evaluate them on test data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumbline.config import Rule, RuleSet
from plumbline.functions.columns import get_columns_by_type, quoted, get_column_type
from plumbline.functions.keys import DIGEST_BYTES, bounded_text_key_sql
from plumbline.functions.text import FLOATING, string_literal
from plumbline.operators.cells import text_cells
from plumbline.operators.distributions import column_quantiles
from plumbline.operators.rule_stats import per_rule
from plumbline.runtime import run_in_parallel, create_small_df

COMMON_PERCENT = 1
COVERED_PERCENT = 95


@dataclass(frozen=True)
class Suggestion:
    """An inferred rule of a given ``kind``, with the statistics used to build its ``condition``."""

    column: str
    kind: str
    condition: str
    description: str
    low: float | None = None
    high: float | None = None
    allowed: str | None = None


def learn_suggestions(df: DataFrame, measures: Sequence[str]) -> list[Suggestion]:
    """Suggest not-null (``complete``), ``range`` and ``allowed`` value rules.

    A range spans the 1st to the 99th percentile of a measure. Allowed values are suggested when
    the strings that each make up at least 1% of a column's non-null values cover at least 95%.
    """
    counts_df = df.selectExpr(
        "count(*)", *[f"count({quoted(name)})" for name in df.columns]
    )
    row_count, *column_counts = counts_df.first()
    non_null_counts = dict(zip(df.columns, column_counts))
    not_null_suggestions = [
        Suggestion(name, "complete", f"{quoted(name)} IS NOT NULL", "always given")
        for name in df.columns
        if 0 < non_null_counts[name] == row_count
    ]
    range_suggestions, allowed_suggestions = run_in_parallel(
        df.sparkSession,
        [
            lambda: _suggest_ranges(df, measures),
            lambda: _suggest_allowed_values(df, non_null_counts),
        ],
    )
    return not_null_suggestions + range_suggestions + allowed_suggestions


def to_rule_set(suggestions: Sequence[Suggestion]) -> RuleSet:
    """Convert suggestions to a rule set, with rule IDs starting at 1."""
    return RuleSet(
        Rule(rule_id, suggestion.column, suggestion.condition, suggestion.description)
        for rule_id, suggestion in enumerate(suggestions, 1)
    )


def evaluate_suggestions(df: DataFrame, suggestions: Sequence[Suggestion]) -> DataFrame:
    """Count violations of each suggestion, using the exact condition that would be configured."""
    suggestions_df = create_small_df(
        df.sparkSession,
        [
            (i, s.column, s.kind, s.low, s.high, s.allowed)
            for i, s in enumerate(suggestions, 1)
        ],
        "rule_id bigint, column string, kind string, low double, high double, allowed string",
    )
    results_df = per_rule(
        df, to_rule_set(suggestions).rules, violations=lambda rule: rule.broken
    )
    return results_df.join(suggestions_df, "rule_id").select(
        *suggestions_df.columns[1:],
        F.col("total_count").alias("test_rows"),
        "violations",
    )


def _suggest_ranges(df: DataFrame, measures: Sequence[str]) -> list[Suggestion]:
    def double_literal(number: float) -> str:
        return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"

    suggestions = []
    for name, low, high in sorted(
        column_quantiles(df, measures, low=1, high=99).collect()
    ):
        condition = (
            f"{quoted(name)} BETWEEN {double_literal(low)} AND {double_literal(high)}"
        )
        if isinstance(get_column_type(df, name), FLOATING):
            condition += f" OR isnan({quoted(name)})"
        suggestions.append(
            Suggestion(name, "range", condition, f"from {low} to {high}", low, high)
        )
    return suggestions


def _suggest_allowed_values(
    df: DataFrame, non_null_counts: dict[str, int]
) -> list[Suggestion]:
    """Suggest allowed values from frequent strings, collecting at most 100 per column.

    Long strings are counted by digest and are only rescanned if one of them is frequent.
    """
    count_map = F.map_from_arrays(
        F.lit(list(non_null_counts)), F.lit(list(non_null_counts.values()))
    )
    cells_df = text_cells(df, get_columns_by_type(df, StringType)).filter(
        "value IS NOT NULL"
    )
    key = F.expr(bounded_text_key_sql("value"))
    is_frequent = F.col("count") * 100 >= count_map[F.col("column")] * COMMON_PERCENT
    counts = cells_df.groupBy("column", key).count().filter(is_frequent).collect()
    if any(len(value) == DIGEST_BYTES for _, value, _ in counts):
        candidates_df = cells_df.filter(key.isin([value for _, value, _ in counts]))
        counts = (
            candidates_df.groupBy("column", "value")
            .count()
            .filter(is_frequent)
            .collect()
        )
    frequent_values = defaultdict(dict)
    for name, value, count in sorted(counts):
        frequent_values[name][value] = count
    return [
        Suggestion(
            name,
            "allowed",
            f"{quoted(name)} IN ({', '.join(map(string_literal, value_counts))})",
            "one of the usual values",
            allowed=",".join(value_counts),
        )
        for name, value_counts in frequent_values.items()
        if sum(value_counts.values()) * 100 >= non_null_counts[name] * COVERED_PERCENT
    ]
