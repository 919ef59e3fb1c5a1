"""Tests for invalid values, failing rows and rule outcome reports."""

import math
from collections import Counter

from plumbline import Rule, RuleSet
from plumbline.operators import invalid, rule_stats
from plumbline.plans.exports import export_failing_rows, quarantine_rows
from plumbline.runtime import settings
from tests.support import assert_rows_equal, get_physical_plan

RULES = [Rule(2, "x", "x BETWEEN 1 AND 9"), Rule(10, "y", "y IS NOT NULL AND y != ''")]
SCHEMA = "x double, y string"
ROWS = [(1.0, "a"), (0.0, "a"), (-0.0, None), (math.nan, ""), (None, "a"), (None, "a")]


def test_invalid_values_exclude_null_outcomes_but_include_null_values(table):
    assert_rows_equal(
        invalid.invalid_values(table(SCHEMA, *ROWS), RULES),
        [(2, "0.0", 2), (2, "NaN", 1), (10, None, 1), (10, "", 1)],
    )


def test_report_without_rules_is_empty_with_expected_schema(table):
    report_df = invalid.build_invalid_report(
        invalid.invalid_values(table(SCHEMA, *ROWS), []), [], "t"
    )
    assert report_df.isEmpty()
    assert report_df.dtypes == table(invalid.REPORT_SCHEMA).dtypes


def test_extra_config_column_does_not_shadow_report_column(table):
    rules = [Rule(1, "y", "y != 'a'", extras=(("Value", "high"),))]
    report_df = invalid.build_invalid_report(
        invalid.invalid_values(table(SCHEMA, *ROWS), rules), rules, "t"
    )
    assert_rows_equal(report_df.select("value", "config_Value"), [("a", "high")])


def test_top_invalid_values_break_ties_lexicographically_with_nulls_last(table):
    df = table("y string", *zip([None, *map(str, range(60)), "9"]))
    top_df = invalid.top_invalid_values(
        invalid.invalid_values(df, [Rule(1, "y", "false")])
    )
    expected = ["9", *sorted(map(str, range(60)))[:49]]
    assert [row.value for row in top_df.orderBy("rank").collect()] == expected


def test_top_invalid_values_scan_once_and_limit_before_shuffle(spark, data_root):
    claims_df = spark.read.parquet(str(data_root / "sf0.001" / "claims.parquet"))
    rules = [
        Rule(i, name, f"{name} IS NULL") for i, name in enumerate(claims_df.columns)
    ]
    invalid_df = invalid.invalid_values(claims_df, rules)
    plan = get_physical_plan(invalid.top_invalid_values(invalid_df))
    assert plan.count("FileScan") == 1 and "50, Partial" in plan
    expected = invalid.top_invalid_values(invalid_df).collect()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_rows_equal(invalid.top_invalid_values(invalid_df), expected)


def test_failing_row_export_keeps_all_columns_and_partitions_by_rule(table, tmp_path):
    exported_df = export_failing_rows(table(SCHEMA, *ROWS), RULES, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("dq_*")) == [
        "dq_rule_id=10",
        "dq_rule_id=2",
    ]
    assert exported_df.columns == ["x", "y", "dq_rule_id", "dq_value", "dq_column"]
    assert Counter(row.dq_column for row in exported_df.collect()) == {"x": 3, "y": 2}


def test_quarantine_preserves_all_rows_and_overwrites_on_rerun(table, tmp_path):
    output_dirs = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    clean_df, quarantined_df = quarantine_rows(
        table(SCHEMA, *ROWS), RULES, *output_dirs
    )
    assert_rows_equal(clean_df, [(1.0, "a", 0), (None, "a", 1), (None, "a", 1)])
    assert_rows_equal(
        quarantined_df,
        [(0.0, "a", 0, "2"), (-0.0, None, 0, "2,10"), (math.nan, "", 0, "2,10")],
    )
    clean_df, quarantined_df = quarantine_rows(table(SCHEMA, *ROWS), [], *output_dirs)
    assert (clean_df.count(), quarantined_df.count()) == (len(ROWS), 0)


def test_failing_key_samples_are_deterministic_and_unbiased(spark):
    df = spark.range(4000).selectExpr("IF(id < 2000, 0, id % 200) AS key")
    rules = [Rule(rule_id, "key", "key >= 100") for rule_id in range(30)]
    sample = invalid.sample_failing_keys(df, rules, "key", 20).collect()
    assert_rows_equal(
        invalid.sample_failing_keys(df.repartition(3), rules, "key", 20), sample
    )
    assert Counter(row.pick for row in sample) == dict.fromkeys(range(1, 21), 30)
    assert len({(row.rule_id, row.key) for row in sample}) == len(sample)
    assert {row.failing for row in sample} == {100}
    key_counts = Counter(row.key for row in sample)
    assert (
        max(key_counts) < 100 and len(key_counts) > 90 and max(key_counts.values()) < 18
    )


def test_invalid_counts_fully_reconcile_with_summary(table):
    df = table("x int, y int", (1, 2), (3, 2), (1, None), (None, 2))
    rules = [Rule(1, "x", "x < y"), Rule(2, "x", "x IS NULL OR x < 2")]
    assert_rows_equal(
        rule_stats.reconcile_invalid_counts(df, df.union(df), rules, rules[1:]),
        [(1, "x", 2, 1, 1, 0, 0, -1), (2, "x", 0, 1, 0, 1, 2, 1)],
    )


def test_cofailures(table):
    assert_rows_equal(
        rule_stats.find_cofailures(table(SCHEMA, *ROWS), RULES),
        [(2, 10, 3, 2, 2, 2 / 3, 2.0)],
    )
    assert rule_stats.find_cofailures(table(SCHEMA, *ROWS), []).isEmpty()


def test_change_impact_covers_columns_of_either_rule_set(table):
    current = RuleSet(RULES[:1])
    proposed = RuleSet([Rule(1, "y", "y != 'a'")])
    assert_rows_equal(
        rule_stats.compute_change_impact(table(SCHEMA, *ROWS), current, proposed),
        [("x", 3, 0, 0, 3), ("y", 0, 4, 4, 0), ("*", 3, 4, 3, 2)],
    )
    zero_impact_df = rule_stats.compute_change_impact(table(SCHEMA), current, proposed)
    assert_rows_equal(zero_impact_df, [(column, 0, 0, 0, 0) for column in "xy*"])


def test_scorecard_distinguishes_null_groups_from_rollup_totals(table):
    df = table("shop string, x int", ("a", 1), ("a", -1), ("unknown", None), (None, 1))
    shops_df = table("shop string, area string", ("a", "north"))
    rules = RuleSet([Rule(1, "x", "x > 0")])
    levels = {"area": "area", "shop": "shop"}
    assert_rows_equal(
        rule_stats.build_scorecard(df, rules, "shop", shops_df, levels),
        [
            ("shop", "north", "a", 2, 1.0, 0.5, 0.5),
            ("shop", None, "unknown", 1, 0.0, 0.0, 1.0),
            ("shop", None, None, 1, 1.0, 1.0, 1.0),
            ("area", "north", None, 2, 1.0, 0.5, 0.5),
            ("area", None, None, 2, 0.5, 0.5, 1.0),
            ("all", None, None, 4, 0.75, 0.5, 0.75),
        ],
    )
    empty_scorecard_df = rule_stats.build_scorecard(
        df.limit(0), rules, "shop", shops_df, levels
    )
    assert_rows_equal(empty_scorecard_df, [("all", None, None, 0, None, None, None)])
