"""Tests for profiling typed tables and for the profiler's sources and targets."""

import math
from decimal import Decimal

import pytest

from plumbline import cli
from plumbline.operators import profile, text_profile
from plumbline.plans.profile_run import read_profile_parts, run_profile
from plumbline.sources.catalog import scratch_database_name
from plumbline.sources.sql_tables import Database, read_table
from tests.support import assert_rows_equal


def test_nan_counts_as_missing_and_only_numeric_and_boolean_columns_have_min_max(table):
    df = table(
        "x double, ok boolean, big decimal(30,2), text string, list array<double>",
        (math.nan, True, Decimal("1.50"), "12", [math.nan]),
        (-0.0, False, Decimal("-2"), "n/a", []),
        (0.0, None, None, "", None),
    )
    assert_rows_equal(
        profile.profile_tables({"t": df, "empty": table("id int")}),
        [
            ("t", 1, "x", 1, 1, "double", 0.0, 0.0),
            ("t", 2, "ok", 1, 2, "boolean", 0.0, 1.0),
            ("t", 3, "big", 1, 2, "decimal(30,2)", -2.0, 1.5),
            ("t", 4, "text", 0, 3, "string", None, None),
            ("t", 5, "list", 1, 2, "array<double>", None, None),
            ("empty", 1, "id", 0, 0, "int", None, None),
        ],
    )


def test_nested_fields_are_counted_per_occurrence(table):
    df = table(
        "id int, lines array<struct<`a b`:int>>, tags map<string,double>",
        (1, [{"a b": 1}, {"a b": None}, None], [("k", math.nan), ("l", 2.0)]),
        (2, None, []),
    )
    assert_rows_equal(
        profile.profile_nested(df),
        [
            ("lines[].a b", 1, 1, "int", 1.0, 1.0),
            ("tags[].key", 0, 2, "string", None, None),
            ("tags[].value", 1, 1, "double", 2.0, 2.0),
        ],
    )


def test_top_values_break_ties_lexicographically_and_skip_all_null_columns(table):
    df = table(
        "n int, never string", (9, None), (10, None), (2, None), (2, None), (None, None)
    )
    top_values_df = profile.top_values(df, df.columns, limit=2)
    assert_rows_equal(top_values_df, [("n", 1, "2", 2, 0.5), ("n", 2, "10", 1, 0.25)])


def test_missing_patterns(table):
    df = table(
        "b double, a string", (math.nan, None), (None, None), (1.0, ""), (None, "x")
    )
    assert_rows_equal(
        profile.missing_patterns(df),
        [("a,b", 2, 2, 0.5), ("", 0, 1, 0.25), ("b", 1, 1, 0.25)],
    )


def test_text_quality_trims_spaces_and_case_folds_ascii_only(table):
    values = [" N/A", "n/a", "  ", "", "É", "é", "\ta", "😀"]
    df = table("text string, never string", *[(value, None) for value in values])
    assert_rows_equal(
        text_profile.profile_text_quality(df),
        [
            ("text", 8, 2, 1, 2, 3, 8, 6, 0, 4, 1.75),
            ("never", *[0] * 7, None, None, None),
        ],
    )


def test_folder_target_is_overwritten_with_one_part_file_per_source(spark, tmp_path):
    for name in ("a", "b", "007"):
        (tmp_path / f"{name}.csv").write_text("x\n1\n")
    target = tmp_path / "profiles"
    assert (
        cli.main(["profile", "csv", str(tmp_path), "--target", str(target)]) == cli.OK
    )
    assert len(list(target.glob("source_name=*/*.parquet"))) == 3
    run_profile(spark, "csv", str(tmp_path / "0*.csv"), "folder", str(target))
    assert_rows_equal(
        read_profile_parts(spark, str(target)),
        [("007", 1, "x", 0, 1, "bigint", 1.0, 1.0)],
    )


def test_table_target_is_appended_to_only_when_files_match(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    target = f"{scratch_database_name(spark, 'profiles')}.files"
    for pattern, expected_count in (
        ("z*.csv", 0),
        ("a.csv", 1),
        ("*.csv", 2),
        ("z*.csv", 2),
    ):
        run_profile(spark, "csv", str(tmp_path / pattern), "sql", target)
        assert spark.table(target).count() == expected_count


def test_unknown_kinds_and_missing_paths_raise(spark, tmp_path):
    target = str(tmp_path / "profiles")
    with pytest.raises(ValueError, match="source kind"):
        run_profile(spark, "tape", str(tmp_path), "folder", target)
    with pytest.raises(ValueError, match="target kind"):
        run_profile(spark, "csv", str(tmp_path), "printer", target)
    with pytest.raises(FileNotFoundError):
        run_profile(spark, "csv", str(tmp_path / "absent"), "folder", target)


def test_jdbc_table_is_read_in_parallel_and_profile_is_written_to_another_database(
    spark, table, tmp_path
):
    """Uses Spark's bundled Derby engine as an embedded, in-memory database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    source = Database(
        "jdbc:derby:memory:source;create=true", split_on="ID", connections=3
    )
    target = Database("jdbc:derby:memory:target;create=true", connections=1)
    sales_df = table(
        "ID int, PRICE double", *[(i, i % 2 * 1.5) for i in range(30)], (None, None)
    )
    sales_df.write.jdbc(source.url, "sales")
    assert read_table(spark, "sales", source).rdd.getNumPartitions() == 3
    predicate_source = Database(
        source.url, predicates=["ID < 9", "ID >= 9 OR ID IS NULL"]
    )
    assert read_table(spark, "sales", predicate_source).rdd.glom().map(
        len
    ).collect() == [9, 22]
    for _ in range(2):
        databases = {"source_database": source, "target_database": target}
        run_profile(spark, "sql", "sales", "sql", "profiles", **databases)
    expected = [
        ("sales", 1, "ID", 1, 30, "int", 0.0, 29.0),
        ("sales", 2, "PRICE", 1, 2, "double", 0.0, 1.5),
    ]
    assert_rows_equal(read_table(spark, "profiles", target), expected * 2)
    with pytest.raises(ValueError, match="split"):
        read_table(spark, "sales", Database(source.url))
    assert "derby" not in repr(source)
