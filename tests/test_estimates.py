"""Tests that estimates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from plumbline import Rule
from plumbline.insurance import estimates as reports
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import estimates
from plumbline.operators.profile import profile_tables
from tests.support import assert_rows_equal, query


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_profile_is_exact_except_for_unique_counts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    estimated = {
        row[:2]: row for row in reports.approx_profile(spark, data_dir).collect()
    }
    exact_df = profile_tables(
        Tables(spark, data_dir).several("claims", "contacts", "quote_forms")
    )
    for exact in exact_df.collect():
        row = estimated.pop((exact.source_name, exact.column))
        assert (row.null_count, row.min, row.max) == (
            exact.null_count,
            exact.min,
            exact.max,
        )
        assert is_close(row.unique_estimate, exact.unique_count)
    assert not estimated


def test_sketches_count_empty_strings_and_signed_zeros_once(table):
    rows = [("", 0.0, None), ("", -0.0, None), (None, math.nan, None)]
    df = table("s string, x double, never int", *rows)
    assert_rows_equal(
        estimates.estimate_profile(df),
        [("s", 1, 1, None, None), ("x", 1, 1, 0.0, 0.0), ("never", 3, 0, None, None)],
    )


def test_uniqueness_estimate_is_accurate_on_skewed_data(spark):
    df = spark.range(1_200_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id ELSE id - id % 6 END AS x",
        "int(NULL) AS never",
    )
    actual = {
        row[0]: row for row in estimates.estimate_uniqueness(df, df.columns).collect()
    }
    assert actual["x"].present == 1_200_000
    assert actual["x"].uniqueness == pytest.approx(1 / 3, abs=0.02)
    assert actual["x"].distinctness == pytest.approx(1 / 2, abs=0.02)
    assert tuple(actual["never"]) == ("never", 0, None, None)


def test_approx_uniqueness_is_close_to_exact_metrics(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = reports.approx_uniqueness(spark, str(data_dir)).collect()
    assert len(actual) == 8
    for table, column, *metrics in actual:
        counts_sql = (
            f"SELECT count({column}) AS n FROM {table} GROUP BY {column} HAVING n > 0"
        )
        exact_sql = f"SELECT sum(n), count_if(n = 1) / sum(n), count(*) / sum(n) FROM ({counts_sql})"
        assert metrics == pytest.approx(query(exact_sql, data_dir)[0], abs=0.02)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_root):
    data_dir = data_root / "sf0.1"
    values_by_group = {}
    for column in ("claimed_amount", "paid_amount", "fraud_score"):
        values_sql = (
            f"SELECT currency, {column}::DOUBLE AS x FROM claims WHERE NOT isnan(x)"
        )
        for currency, values in query(
            f"SELECT currency, list(x) FROM ({values_sql}) GROUP BY 1", data_dir
        ):
            values_by_group[currency, column] = sorted(values)
    actual = reports.approx_quantiles(spark, str(data_dir)).collect()
    assert len(actual) == 7 * len(values_by_group)
    for currency, column, percentile, n, estimate in actual:
        values = values_by_group[currency, column]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert (
            min_rank - n / 1000 - 1 <= n * percentile / 100 <= max_rank + n / 1000 + 1
        )


def test_percentiles_stay_accurate_after_merging_many_sketches(spark):
    df = spark.range(1, 3_000_001, numPartitions=40)
    actual = estimates.estimate_quantiles(df, ["id"], [], [99, 1, 50]).collect()
    expected = {percentile: 30_000 * percentile for percentile in (1, 50, 99)}
    assert {row.percentile: row.estimate for row in actual} == pytest.approx(
        expected, abs=3000
    )


def test_finds_frequent_invalid_values_in_long_tailed_data(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 1000 < 21 THEN NULL WHEN id % 1000 < 42 THEN '' WHEN id % 1000 < 51"
        " THEN 'rare' WHEN id % 1000 < 400 THEN 'common' ELSE string(id) END AS x"
    )
    rules = [Rule(1, "x", "false"), Rule(2, "x", "true")]
    actual = estimates.frequent_invalid_values(df, rules).collect()
    assert {(row.rule_id, row.broken) for row in actual} == {(1, 200_000)}
    counts = {row.value: row.count_estimate for row in actual}
    assert counts == pytest.approx({None: 4200, "": 4200, "common": 69_800}, abs=2000)


def test_frequent_invalid_claim_values_are_within_error_bounds(spark, data_root):
    data_dir = data_root / "sf0.1"
    reported = {
        row[:2]: row
        for row in reports.approx_frequent_invalid(spark, str(data_dir)).collect()
    }
    exact_sql = f"""
        SELECT rule_id, value, count, sum(count) OVER (PARTITION BY rule_id)
        FROM ({sql.invalid_values("FROM claims", "CLAIM")})
    """
    for rule_id, value, count, violations in query(exact_sql, data_dir):
        row = reported.pop((rule_id, value), None)
        if row is None:
            assert count <= 0.02 * violations
        else:
            assert row.broken == violations
            assert abs(row.count_estimate - count) <= 0.01 * violations <= count
    assert not reported


def test_windowed_distinct_counts_roll_up_from_daily_sketches(spark, data_root):
    data_dir = data_root / "sf0.01"
    by_day = defaultdict(lambda: defaultdict(list))
    cells_sql = sql.cells(
        "FROM claims", dict.fromkeys(reports.CLAIM_IDS, ""), "loaded_at::DATE,"
    )
    for day, column, value in query(cells_sql, data_dir):
        by_day[column][day] += [value] if value is not None else []
    actual = reports.approx_distinct_rollup(spark, str(data_dir)).collect()
    assert len(actual) == 3 * sum(map(len, by_day.values()))
    for column, end_date, window, non_null_count, estimate in actual:
        days = {"day": 1, "last_28": 28, "to_date": math.inf}[window]
        in_window = [
            day_values
            for day, day_values in by_day[column].items()
            if 0 <= (end_date - day).days < days
        ]
        values = [value for day_values in in_window for value in day_values]
        assert non_null_count == len(values) and is_close(estimate, len(set(values)))


def test_trailing_window_uses_calendar_days(table):
    rows = [(date(2024, 1, 1), 1), (date(2024, 1, 28), 2), (date(2024, 1, 29), None)]
    sketches_df = estimates.daily_sketches(
        table("d date, x int", *rows), ["x"], F.col("d")
    )
    windows_df = estimates.unique_counts_by_window(sketches_df).filter(
        "day = '2024-01-29'"
    )
    assert_rows_equal(
        windows_df.drop("column", "day"),
        [("day", 0, 0), ("last_28", 1, 1), ("to_date", 2, 2)],
    )


def test_sampled_validity_is_accurate_and_deterministic(spark, data_root):
    data_dir = data_root / "sf0.01"
    exact_sql = f"SELECT rule_id, count_if(holds) / count(*) FROM ({sql.CLAIM_OUTCOMES}) GROUP BY 1"
    pass_rates = dict(query(exact_sql, data_dir))
    actual = reports.sampled_validity(spark, str(data_dir)).collect()
    assert {row.rule_id for row in actual} == pass_rates.keys()
    for rule_id, _, total, sample_size, estimate in actual:
        p = pass_rates[rule_id]
        assert total == 12_000 and abs(sample_size - total / 10) <= 2 * math.sqrt(total)
        assert (
            abs(estimate - p)
            <= 6 * math.sqrt(p * (1 - p) / sample_size) + 6 / sample_size
        )
    assert_rows_equal(reports.sampled_validity(spark, str(data_dir)), actual)


def test_duplicates_are_sampled_independently_and_empty_sample_gives_null_estimate(
    spark,
):
    df = spark.range(10_000).withColumn("x", F.lit(None).cast("int"))
    rules = [Rule(1, "x", "x > 0")]
    row_id = [F.col("id")]
    (actual,) = estimates.estimate_validity(df, rules, 0.1, row_id).collect()
    assert 800 < actual.sample_rows < 1200 and actual.valid_estimate == 0
    assert_rows_equal(
        estimates.estimate_validity(df.repartition(3), rules, 0.1, row_id), [actual]
    )
    assert_rows_equal(
        estimates.estimate_validity(df, rules, 0, row_id), [(1, "x", 10_000, 0, None)]
    )


def test_sampled_claims_fail_their_rule(spark, data_root):
    data_dir = data_root / "sf0.01"
    sampled_ids = defaultdict(set)
    violations_sql = f"FROM ({sql.CLAIM_OUTCOMES}) WHERE NOT holds"
    failing_ids = dict(
        query(
            f"SELECT rule_id, list(DISTINCT claim_id) {violations_sql} GROUP BY 1",
            data_dir,
        )
    )
    for row in reports.invalid_row_samples(spark, str(data_dir)).collect():
        assert row.claim_id in failing_ids[row.rule_id]
        assert row.failing_claims == len(failing_ids[row.rule_id])
        sampled_ids[row.rule_id].add(row.claim_id)
    assert all(
        len(sampled_ids[rule_id]) == min(20, len(ids))
        for rule_id, ids in failing_ids.items()
    )
