"""Tests for detecting missing, modified and redelivered rows."""

import math

import pytest
from pyspark.sql import functions as F

from plumbline.insurance.reconciliation import key_sequence_gaps
from plumbline.operators.reconciliation import (
    column_differences,
    count_redeliveries,
    find_sequence_gaps,
)
from tests.support import assert_rows_equal


def test_columns_are_compared_as_multisets(table):
    before_df = table("x string, retyped int", ("a", 1), ("a", 1), (" b", 1), ("", 1))
    after_df = table(
        "x string, retyped string, new int",
        ("b", "1", 1),
        (None, "1", 1),
        ("a", "1", 1),
    )
    assert_rows_equal(
        column_differences(before_df, after_df), [("x", 4, 3, 0, 1, 3, 2)]
    )


def test_distinguishes_same_day_duplicates_from_redeliveries(table):
    payloads = [(None, 0.0), (None, 0.0), ("a", math.nan)]
    rows = [(1, *payload) for payload in payloads] + [(2, "", 0.0)]
    rows += [(3, None, -0.0), (3, "a", math.nan), (3, "", 0.0), (3, "new", None)]
    assert_rows_equal(
        count_redeliveries(
            table("day int, s string, x double", *rows), ["s", "x"], F.col("day")
        ),
        [(1, 3, 1, 0, 1 / 3, None), (2, 1, 0, 0, 0.0, None), (3, 4, 0, 3, 0.75, 1)],
    )


@pytest.mark.usefixtures("either_size")
def test_finds_sequence_gaps_between_min_and_max(table):
    max_bigint = 2**63 - 1
    groups = {
        "a": [-2, 1, 1, 2, 4, max_bigint, None],
        "whole": [5, 6, 7],
        "sparse": range(0, 90, 3),
    }
    df = table(
        "g string, value bigint", *[(g, value) for g in groups for value in groups[g]]
    )
    expected = [
        ("a", -1, 0, 2),
        ("a", 3, 3, 1),
        ("a", 5, max_bigint - 1, max_bigint - 5),
    ]
    expected += [("sparse", start, start + 1, 2) for start in range(1, 87, 3)]
    assert_rows_equal(find_sequence_gaps(df, ["g"]), expected)


def test_only_missing_claims_are_reported_as_gaps(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    claims_df = spark.read.parquet(str(folder / "claims.parquet"))
    for malformed_ref_filter in ("claim_ref = 'CL-0'", "claim_ref LIKE '% %'"):
        assert not claims_df.filter(malformed_ref_filter).isEmpty()
    assert (
        key_sequence_gaps(spark, str(folder)).filter("source_name = 'claims'").isEmpty()
    )

    min_id = claims_df.selectExpr("min(claim_id)").first()[0]
    filtered_df = claims_df.filter(f"claim_id - {min_id} NOT IN (5, 6, 7, 100)")
    filtered_df.write.parquet(str(tmp_path / "claims.parquet"))
    for name in ("contacts.parquet", "policies.parquet"):
        (tmp_path / name).symlink_to(folder / name)
    gaps_df = key_sequence_gaps(spark, str(tmp_path)).filter("source_name = 'claims'")
    expected = [
        ("claim_id", min_id + 5, min_id + 7, 3),
        ("claim_id", min_id + 100, min_id + 100, 1),
    ]
    assert_rows_equal(gaps_df.drop("source_name"), expected)
