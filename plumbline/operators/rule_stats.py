"""Reports on rule outcomes. Each is a single aggregation, partially computed before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import Rule, RuleSet
from plumbline.functions.columns import constant, named, share, total
from plumbline.functions.rules import violates_any_rule, rule_details
from plumbline.operators.cells import unnest
from plumbline.runtime import create_small_df


def per_rule(
    df: DataFrame,
    rules: Sequence[Rule],
    group_by: Sequence[str] = (),
    **conditions: Callable[[Rule], Column],
) -> DataFrame:
    """Return ``total_count`` and a row count for each named condition, per group and ``rule_id``.

    All rules are counted in one wide aggregation, and only the aggregated result is unpivoted.
    """
    count_structs = [
        F.struct(
            F.expr(f"{rule.rule_id}L"),
            *[F.count_if(condition(rule)) for condition in conditions.values()],
        )
        for rule in rules
    ]
    fields = ",".join(f"{name}:bigint" for name in ("rule_id", *conditions))
    group_cols = [named(name) for name in group_by]
    wide_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("total_count"),
        F.array(*count_structs).cast(f"array<struct<{fields}>>").alias("_rules"),
    )
    return wide_df.select(*group_cols, "total_count", F.inline("_rules"))


def count_rule_outcomes(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count null values, passing rows and failing rows per group and rule."""
    return per_rule(
        df,
        rules,
        group_by,
        missing=lambda rule: F.isnull(named(rule.column)),
        valid_count=lambda rule: rule.holds,
        broken=lambda rule: rule.broken,
    )


def reconcile_invalid_counts(
    extraction_df: DataFrame,
    base_df: DataFrame,
    rules: Sequence[Rule],
    listable_rules: Sequence[Rule],
) -> DataFrame:
    """Reconcile a summary's ``invalid`` count with the total of the invalid-value list.

    The summary derives its count as a remainder: ``broken + undecided_present - decided_missing``.
    The list counts failing rows, using the base rows instead of the extraction (``source_gap``).
    """

    def is_missing(rule: Rule) -> Column:
        return F.isnull(named(rule.column))

    extraction_counts_df = per_rule(
        extraction_df,
        rules,
        broken=lambda rule: rule.broken,
        undecided_present=lambda rule: F.isnull(rule.holds) & ~is_missing(rule),
        decided_missing=lambda rule: F.isnotnull(rule.holds) & is_missing(rule),
    )
    listed_counts_df = per_rule(
        base_df, listable_rules, listed=lambda rule: rule.broken
    )
    return (
        extraction_counts_df.join(
            listed_counts_df.select("rule_id", "listed"), "rule_id", "left"
        )
        .fillna(0, "listed")
        .withColumn("column", rule_details(rules)["column"])
        .selectExpr(
            "rule_id",
            "`column`",
            "broken + undecided_present - decided_missing AS summary_invalid",
            "broken",
            "undecided_present",
            "decided_missing",
            "listed",
            "listed - broken AS source_gap",
        )
    )


def find_cofailures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find rule pairs that fail on the same rows, with their ``overlap`` (Jaccard) and ``lift``.

    Rows are pre-aggregated by their set of failed rules, so pairs are built from rule ids only.
    """
    failure_flags = F.array(*[rule.broken for rule in rules]).cast("array<boolean>")
    patterns_df = df.groupBy(failure_flags.alias("flags")).count()
    failed_rule_ids = F.filter(
        constant([rule.rule_id for rule in rules], "array<bigint>"),
        lambda _, i: F.get("flags", i),
    )
    # Self-pairs hold each rule's own failure count. Use explode_outer because Spark would
    # otherwise infer a filter on `ids` and evaluate it on every input row.
    pairs_df = (
        patterns_df.select("count", failed_rule_ids.alias("ids"))
        .selectExpr("count", "ids", "explode_outer(ids) AS rule_a")
        .selectExpr(
            "count", "rule_a", "explode(filter(ids, id -> id >= rule_a)) AS rule_b"
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("broken_both"))
    )
    rule_failure_count = F.max(F.expr("IF(rule_a = rule_b, broken_both, NULL)"))
    counts_df = pairs_df.withColumns(
        {
            "broken_a": rule_failure_count.over(Window.partitionBy("rule_a")),
            "broken_b": rule_failure_count.over(Window.partitionBy("rule_b")),
            "all_rows": df.select(F.count("*")).scalar(),
        }
    )
    return counts_df.filter("rule_a < rule_b").selectExpr(
        "rule_a",
        "rule_b",
        "broken_a",
        "broken_b",
        "broken_both",
        "broken_both / (broken_a + broken_b - broken_both) AS overlap",
        "double(broken_both) * all_rows / (double(broken_a) * broken_b) AS lift",
    )


def compute_change_impact(
    df: DataFrame, current: RuleSet, proposed: RuleSet
) -> DataFrame:
    """Count rows whose outcome changes under the proposed rules, per column and overall (``*``)."""
    rule_columns = dict.fromkeys(rule.column for rule in current.rules + proposed.rules)
    rules_by_scope = {
        column: (current.on(column), proposed.on(column)) for column in rule_columns
    }
    rules_by_scope["*"] = (current.rules, proposed.rules)
    failure_flags_df = df.select(
        F.array(
            *[violates_any_rule(rules) for rules, _ in rules_by_scope.values()]
        ).alias("now"),
        F.array(
            *[violates_any_rule(rules) for _, rules in rules_by_scope.values()]
        ).alias("next"),
    )
    patterns_df = failure_flags_df.groupBy("now", "next").count()
    scope_names = constant(list(rules_by_scope), "array<string>").alias("column")
    conditions = {
        "failing_now": "now",
        "failing_next": "next",
        "newly_failing": "next AND NOT now",
        "newly_passing": "now AND NOT next",
    }
    no_failures = F.array_repeat(F.lit(False), len(rules_by_scope))
    zero_counts_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        no_failures, no_failures, "id"
    )
    return (
        unnest(
            patterns_df.union(zero_counts_df),
            F.arrays_zip(scope_names, "now", "next"),
            "count",
        )
        .groupBy("column")
        .agg(
            *[
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )


def build_scorecard(
    df: DataFrame,
    rules: RuleSet,
    key_col: str,
    hierarchy_df: DataFrame,
    levels: dict[str, str],
) -> DataFrame:
    """Roll up completeness, validity and clean-row rates to each hierarchy level and to ``all``.

    ``levels`` maps each level's name to its column, coarsest first, ending with ``key_col``.
    ``hierarchy_df`` has one row per key with its parent-level columns. Rows are pre-aggregated by
    key, so a hot key cannot skew the join. Every level weights rows equally.
    """

    def sum_counts(counts: list[Column]) -> Column:
        return F.aggregate(
            F.array(F.lit(0), *counts), F.expr("0L"), lambda acc, x: acc + x
        )

    key_counts_df = df.groupBy(named(key_col)).agg(
        F.count("*").alias("_rows"),
        sum_counts([F.count(named(column)) for column in rules.columns]).alias(
            "_present"
        ),
        sum_counts([F.count_if(rule.holds) for rule in rules.rules]).alias("_valid"),
        F.count_if(~violates_any_rule(rules.rules)).alias("_clean"),
    )
    level_cols = [named(column) for column in levels.values()]
    joined_df = key_counts_df.join(hierarchy_df.select(*level_cols), key_col, "left")
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                F.when(F.lit(i < depth), named(c)).alias(c)
                for i, c in enumerate(levels.values())
            ],
        )
        for depth, level in enumerate(["all", *levels])
    ]
    placeholder_df = create_small_df(df.sparkSession, [("all",)], "level string")
    return (
        unnest(
            joined_df, F.array(*grouping_sets), "_rows", "_present", "_valid", "_clean"
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("level", *level_cols)
        .agg(
            total("_rows").alias("total_count"),
            share(F.sum("_present"), F.sum("_rows") * len(rules.columns)).alias(
                "complete_pct"
            ),
            share(F.sum("_valid"), F.sum("_rows") * len(rules.rules)).alias(
                "valid_pct"
            ),
            share(F.sum("_clean"), F.sum("_rows")).alias("clean_pct"),
        )
    )
