"""Tests for the data quality summary and its derived metrics, assertions and comparisons."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from plumbline import ConfigError, Rule, RuleSet
from plumbline.operators.metrics import (
    compare_summaries,
    metrics_to_long_format,
    evaluate_assertions,
)
from plumbline.operators.summary import select_counts, summarize
from plumbline.plans.quality_run import RUN_SETTINGS
from plumbline.runtime import settings
from tests.support import assert_rows_equal, get_physical_plan

POSITIVE_RULES = RuleSet([Rule(1, "x", "x > 0", check_uniqueness=True)])


def test_segment_counts_match_python_reference(table):
    rng = random.Random(7)
    value_pools = (["a", "b", None], [None, *range(-20, 40)])
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(300)]
    expected = []
    for segment in ("a", "b", None):
        values = [x for name, x in rows if name == segment]
        counts = Counter(x for x in values if x is not None)
        valid = sum(n for x, n in counts.items() if x > 0)
        unique = sum(n == 1 for n in counts.values())
        metrics = (
            len(values),
            values.count(None),
            len(counts),
            unique,
            valid,
            counts.total() - valid,
        )
        expected.append((segment, "x", 1, *metrics))
    summary_df = summarize(
        table("segment string, x int", *rows), POSITIVE_RULES, by=["segment"]
    )
    assert_rows_equal(select_counts(summary_df, "segment"), expected)


def test_multiple_entries_for_a_column_yield_one_row_per_rule(table):
    rules = RuleSet(
        [
            Rule(1, "x", "x > 0", "positive"),
            Rule(2, "x", "x IS NULL OR x < 5", "small or absent"),
            Rule(3, "x", " ", "withdrawn", check_uniqueness=True),
            Rule(4, "y", None, "no rule"),
            Rule(5, None, "x > 1", "no column"),
        ]
    )
    summary_df = summarize(
        table("x int, y string", (1, ""), (1, None), (-2, "a"), (None, "a")), rules
    )
    assert_rows_equal(
        summary_df.select(
            "column", "validityRuleDescription", "unique", "valid_count", "invalid"
        ),
        [
            ("x", "positive", 1, 2, 1),
            ("x", "small or absent", 1, 4, -1),
            ("y", *[None] * 4),
        ],
    )


@pytest.mark.parametrize(
    ("data_type", "values", "distinct"),
    [
        ("double", [0.0, -0.0, math.nan, -math.nan, 1.0], 3),
        ("bigint", [2**53, 2**53 + 1], 2),
        ("decimal(38,18)", [Decimal("1.000000000000000001"), Decimal(1)], 2),
        ("date", [date(1, 1, 1), date(2024, 1, 1)], 2),
        ("string", ["a", "A", "a ", "", "é", "é"], 6),
        ("string", ["x" * 9000 + "a", "x" * 9000 + "b", "x" * 9000 + "a"], 2),
        ("string", ["x" * 200, sha256(b"x" * 200).hexdigest()], 2),
        ("binary", [b"", b"\xff", b"\xfe"], 3),
        (
            "array<string>",
            [[], [""], [None], ["null"], ["a,b"], ["a", "b"], ["b", "a"]],
            7,
        ),
        ("array<double>", [[0.0, math.nan], [-0.0, math.nan]], 1),
        ("struct<a:int,b:int>", [{"a": None, "b": None}, {"a": 1}, {"b": 1}], 3),
    ],
)
def test_distinct_count_is_exact(table, data_type, values, distinct):
    df = table(f"x {data_type}", *zip([*values, None]))
    summary_row = summarize(df, RuleSet([Rule(1, "x")])).first()
    assert (summary_row.missing, summary_row["distinct"]) == (1, distinct)


def test_ntz_timestamps_stay_distinct_across_dst_transition(spark, table):
    df = table(
        "x timestamp_ntz", *[(datetime(2024, 3, 31, hour, 30),) for hour in (1, 2)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert summarize(df, RuleSet([Rule(1, "x")])).first()["distinct"] == 2


def test_empty_and_all_null_inputs_produce_summary_rows(table):
    columns = (
        "total_count",
        "missing",
        "distinct",
        "unique",
        "valid_count",
        "complete_pct",
    )
    assert_rows_equal(
        summarize(table("x int"), POSITIVE_RULES).select(*columns),
        [(0, 0, None, None, 0, None)],
    )
    null_summary_df = summarize(table("x int", (None,)), POSITIVE_RULES)
    assert_rows_equal(null_summary_df.select(*columns), [(1, 1, None, None, 0, 0.0)])


def test_empty_rule_set_produces_empty_summary(table):
    assert summarize(table("x int", (1,)), RuleSet([])).isEmpty()


def test_column_names_allow_special_characters_and_are_case_insensitive(table):
    df = table("`a.b ``c` int, count int, value int", (1, 1, 1), (1, 2, None))
    rules = RuleSet([Rule(1, "a.b `c"), Rule(2, "COUNT"), Rule(3, "value")])
    summary_df = summarize(df, rules).select("column", "distinct")
    assert_rows_equal(summary_df, [("a.b `c", 1), ("COUNT", 2), ("value", 1)])
    with pytest.raises(ConfigError, match="absent"):
        summarize(df, RuleSet([Rule(1, "absent")]))


def test_computes_all_metrics_in_one_column_pruned_scan(spark, data_root):
    claims_df = spark.read.parquet(str(data_root / "sf0.001" / "claims.parquet"))
    rules = RuleSet(
        [Rule(1, "claim_id", check_uniqueness=True), Rule(2, "status", "channel > ''")]
    )
    plan = get_physical_plan(summarize(claims_df, rules))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "ReadSchema: struct<claim_id:bigint,channel:string,status:string>" in plan


def test_metrics_without_denominator_are_omitted_and_fail_assertions(table):
    summary_df = summarize(table("x int", (None,)), POSITIVE_RULES)
    metrics_df = metrics_to_long_format(summary_df, POSITIVE_RULES).select(
        "name", "value"
    )
    assert_rows_equal(metrics_df, [("Completeness", 0.0), ("Compliance", 0.0)])
    assert [
        row.status for row in evaluate_assertions(summary_df, POSITIVE_RULES).collect()
    ] == ["Failure"] * 4


def test_single_constraint_failure_fails_check_unless_relaxed(table):
    rules = RuleSet([Rule(1, "x"), Rule(2, "y")])
    summary_df = summarize(table("x int, y int", (1, 1), (2, None)), rules)

    def evaluate_completeness(**options):
        results_df = evaluate_assertions(summary_df, rules, **options).filter(
            "metric = 'Completeness'"
        )
        return results_df.select("column", "status", "check_status")

    strict_df = evaluate_completeness(level="Warning")
    assert_rows_equal(
        strict_df, [("x", "Success", "Warning"), ("y", "Failure", "Warning")]
    )
    relaxed_df = evaluate_completeness(
        assertions={"Completeness": lambda value: value >= 0.5}
    )
    assert_rows_equal(
        relaxed_df, [("x", "Success", "Success"), ("y", "Success", "Success")]
    )
    with pytest.raises(ValueError, match="Freshness"):
        evaluate_completeness(assertions={"Freshness": lambda value: value > 0})
    assert {
        row[0]
        for row in evaluate_assertions(summary_df, rules, check_name="Daily").collect()
    } == {"Daily"}


def test_decrease_equal_to_tolerance_is_not_a_regression(spark):
    def build_summary(a_nulls: int, b_nulls: int, *columns: str):
        df = spark.range(1000).selectExpr(
            f"IF(id < {a_nulls}, NULL, id) AS a",
            f"IF(id < {b_nulls}, NULL, id) AS b",
            "id AS c",
        )
        return summarize(df, RuleSet(Rule(i, name) for i, name in enumerate(columns)))

    comparison_df = compare_summaries(
        build_summary(0, 0, "a", "b"), build_summary(1, 2, "a", "b", "c")
    )
    assert_rows_equal(
        comparison_df.select("column", "total_before", "worse"),
        [("a", 1000, False), ("b", 1000, True), ("c", None, False)],
    )


def test_summary_preserves_aqe_skew_join_optimization(spark):
    claims_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 1, id) k", "id x"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    with settings(spark, RUN_SETTINGS | skew_join_conf):
        summary_df = summarize(
            claims_df.join(spark.range(100).toDF("k"), "k", "left"), POSITIVE_RULES
        )
        assert summary_df.collect()[0].total_count == 40_000
        assert "skew=true" in get_physical_plan(summary_df)
