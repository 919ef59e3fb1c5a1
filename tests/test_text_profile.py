"""Tests for text pattern and quality profiles against hand-computed values, and for empty tables."""

from plumbline.insurance import profiles
from plumbline.operators.suggestions import learn_suggestions
from plumbline.operators.text_profile import profile_text_quality, profile_text_patterns
from tests.support import assert_rows_equal

LONG_TEXT = "Long " * 40 + "text"


def test_pattern_profile_counts_rows_and_distinct_values(table):
    codes_df = table(
        "code string", *zip(["N1 9GU", "E2 7AB", "E2 7AB", "n1-é", "", None])
    )
    patterns_df = profile_text_patterns(codes_df, ["code"]).drop("column")
    expected = [
        ("A9 9AA", 3, 2, "E2 7AB", 0.6),
        ("a9-é", 1, 1, "n1-é", 0.2),
        ("", 1, 1, "", 0.2),
    ]
    assert_rows_equal(patterns_df, expected)


def test_text_quality_profile_handles_short_and_long_strings(table):
    notes_df = table(
        "note string",
        *zip([LONG_TEXT, LONG_TEXT, f" {LONG_TEXT.upper()}", "N/A ", " ", "é", None]),
    )
    assert_rows_equal(
        profile_text_quality(notes_df), [("note", 6, 1, 2, 1, 1, 5, 4, 1, 205, 619 / 6)]
    )


def test_frequent_long_string_is_suggested_without_truncation(table):
    suggestions = learn_suggestions(
        table("note string", *zip([LONG_TEXT, "short", None] * 5)), []
    )
    assert [suggestion.allowed for suggestion in suggestions] == [f"{LONG_TEXT},short"]


def test_empty_table_produces_one_row_per_profiled_column(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    claims_df = spark.read.parquet(str(data_dir / "claims.parquet"))
    claims_df.limit(0).write.parquet(str(tmp_path / "claims.parquet"))
    for name in ("contacts.parquet", "quote_forms.parquet"):
        (tmp_path / name).symlink_to(data_dir / name)
    numeric_profile_df = profiles.profile_numeric_stats(spark, str(tmp_path)).filter(
        "source_name = 'claims'"
    )
    numeric_columns = ("claimed_amount", "paid_amount", "fraud_score")
    assert_rows_equal(
        numeric_profile_df,
        [("claims", name, 0, 0, 0, *[None] * 5) for name in numeric_columns],
    )
    text_profile_df = profiles.profile_text_hygiene(spark, str(tmp_path)).filter(
        "source_name = 'claims'"
    )
    string_columns = [
        name for name, data_type in claims_df.dtypes if data_type == "string"
    ]
    assert_rows_equal(
        text_profile_df,
        [("claims", name, *[0] * 7, *[None] * 3) for name in string_columns],
    )
