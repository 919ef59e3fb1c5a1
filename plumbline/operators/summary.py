"""Data quality summary: completeness, uniqueness, distinctness and validity per column.

All four metrics are computed in a single scan. Each row is unpivoted to one row per configured
column, with the outcomes of that column's rules. These rows are counted per value, so frequent
values are partially aggregated before the shuffle, and the counts are then summed per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.config import RuleSet, Source
from plumbline.functions.columns import constant, named, quoted
from plumbline.operators.cells import (
    IS_PRESENT,
    VALUE_KEY,
    column_positions,
    unpivot_value_keys,
    unnest,
)

COUNTS = ("total_count", "missing", "distinct", "unique", "valid_count", "invalid")
REPORT_SCHEMA = (
    "complete_pct double, unique_pct double, distinct_pct double, valid_pct double,"
    " validityRuleDescription string, column string, total_count bigint, unique bigint,"
    " missing bigint, valid_count bigint, invalid bigint, distinct bigint, missing_pct double,"
    " table_name string, database_name string, rule_id bigint"
)


def summarize(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per rule, and per configured column with no rule, for each ``by`` group.

    ``missing`` counts nulls, but not NaN or empty strings. ``distinct`` counts distinct values.
    ``unique`` counts values that occur exactly once, for flagged columns only. ``valid_count``
    counts rows where the rule is true. ``invalid`` is the total minus the missing and valid rows,
    so it can be negative if a rule accepts null. Ratios range from 0 to 1.
    """
    column_counts_df = column_counts(value_counts(df, rules, by), rules, by)
    return with_ratios(rule_counts(column_counts_df, rules, by), by)


def outcome_column_names(rules: RuleSet) -> list[str]:
    """Return the outcome column names for a column's first rule, second rule, and so on."""
    max_rules = max((len(rules.on(column)) for column in rules.columns), default=0)
    return [f"_valid_{slot}" for slot in range(max_rules)]


def evaluate_cells(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the configured columns to one row per cell, with its value key and rule outcomes."""
    outcome_cols = outcome_column_names(rules)
    rules_per_column = [rules.on(column) for column in rules.columns]
    default = F.lit(False)
    outcomes = [
        F.array(
            *[
                col_rules[slot].holds if slot < len(col_rules) else default
                for col_rules in rules_per_column
            ]
        ).alias(name)
        for slot, name in enumerate(outcome_cols)
    ]
    cells_df = unpivot_value_keys(df, rules.columns, *map(named, by), *outcomes)
    return cells_df.withColumns(
        {name: F.expr(f"{name}[_position]") for name in outcome_cols}
    )


def value_counts(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Count all rows (``_rows``) and rows passing each rule per column and value, including null."""
    valid_counts = [
        F.expr(f"count_if({name}) AS {name}_rows")
        for name in outcome_column_names(rules)
    ]
    grouped = evaluate_cells(df, rules, by).groupBy(*map(named, by), *VALUE_KEY)
    return grouped.agg(F.expr("count(*) AS _rows"), *valid_counts)


def column_counts(
    value_counts_df: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    seen_before: str = "0",
) -> DataFrame:
    """Aggregate value counts per column.

    For an incremental load, ``seen_before`` is a SQL expression for the value's row count in
    previous loads. The result is then the delta that this load contributes to each count.
    """
    valid_count_cols = [f"{name}_rows" for name in outcome_column_names(rules)]
    group_cols = [quoted(name) for name in by]
    deltas_df = value_counts_df.selectExpr(
        *group_cols,
        "_position",
        "_rows AS total_count",
        f"IF({IS_PRESENT}, 0, _rows) AS missing",
        f"IF({IS_PRESENT} AND {seen_before} = 0, 1, 0) AS `distinct`",
        f"IF({IS_PRESENT}, int({seen_before} + _rows = 1) - int({seen_before} = 1), 0) AS `unique`",
        *valid_count_cols,
    )
    count_cols = [
        quoted(name)
        for name in ("total_count", "missing", "distinct", "unique", *valid_count_cols)
    ]
    if not by:
        positions_df = column_positions(
            value_counts_df.sparkSession, len(rules.columns)
        )
        zeros = [f"0 AS {name}" for name in count_cols]
        deltas_df = deltas_df.unionByName(positions_df.selectExpr("_position", *zeros))
    sums = [F.expr(f"sum({name}) AS {name}") for name in count_cols]
    return deltas_df.groupBy(*group_cols, "_position").agg(*sums)


def rule_counts(
    column_counts_df: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """Explode each column's counts to one row per rule, with the rule's ID and description."""
    metadata = []
    for column in rules.columns:
        column_metadata = {"column": column, "_flagged": column in rules.unique_columns}
        rule_metadata = [
            {
                **column_metadata,
                "rule_id": rule.rule_id,
                "_description": rule.description,
                "_slot": slot,
            }
            for slot, rule in enumerate(rules.on(column))
        ]
        metadata.append(rule_metadata or [column_metadata])
    metadata_type = "struct<column:string,_flagged:boolean,rule_id:bigint,_description:string,_slot:int>"
    metadata_array = F.get(
        constant(metadata, f"array<array<{metadata_type}>>"), "_position"
    )
    valid_counts_sql = ", ".join(
        [*[f"{name}_rows" for name in outcome_column_names(rules)], "0L"]
    )
    return unnest(column_counts_df, metadata_array, "*").selectExpr(
        *map(quoted, by),
        "`column`",
        "rule_id",
        "_description AS validityRuleDescription",
        "total_count",
        "missing",
        "`distinct`",
        "IF(_flagged, `unique`, NULL) AS `unique`",
        f"get(array({valid_counts_sql}), _slot) AS valid_count",
    )


def with_ratios(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the invalid count and the ratio columns from the exact counts."""
    non_null_count = "(total_count - missing)"
    return counts_df.selectExpr(
        *map(quoted, by),
        "`column`",
        "rule_id",
        "validityRuleDescription",
        "total_count",
        "missing",
        f"IF({non_null_count} > 0, `distinct`, NULL) AS `distinct`",
        f"IF({non_null_count} > 0, `unique`, NULL) AS `unique`",
        "valid_count",
        f"{non_null_count} - valid_count AS invalid",
        f"try_divide({non_null_count}, total_count) AS complete_pct",
        "try_divide(missing, total_count) AS missing_pct",
        f"try_divide(`unique`, {non_null_count}) AS unique_pct",
        f"try_divide(`distinct`, {non_null_count}) AS distinct_pct",
        "try_divide(valid_count, total_count) AS valid_pct",
    )


def select_counts(summary_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select a summary's key and count columns, dropping its ratios and labels."""
    return summary_df.select(*leading_cols, "column", "rule_id", *COUNTS)


def build_summary_report(summary_df: DataFrame, source: Source) -> DataFrame:
    """Add the source table and database names and select the ``REPORT_SCHEMA`` columns."""
    tags = {"table_name": source.table, "database_name": source.database}
    tagged_df = summary_df.withColumns(
        {name: F.lit(tag).cast("string") for name, tag in tags.items()}
    )
    return tagged_df.select(*[field.split()[0] for field in REPORT_SCHEMA.split(",")])
