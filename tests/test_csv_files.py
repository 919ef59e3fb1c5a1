"""Tests for profiling and validating incoming CSV files. All file contents are synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plumbline import ConfigError, cli
from plumbline.functions.csv_cells import infer_cell_type, split_raw_cells, unquoted
from plumbline.insurance import files as file_reports
from plumbline.operators import csv_profile
from plumbline.operators.csv_files import CsvFiles, malformed_lines
from plumbline.plans.profile_run import profile_source
from plumbline.plans.typed_load import TypedFeed
from plumbline.runtime import settings
from plumbline.sources.drop_folder import (
    add_line_numbers,
    read_headers,
    read_raw_lines,
    restore_files,
)
from tests.support import assert_rows_equal, get_physical_plan, stopping_before_record

FILES = {
    "a_1.csv": [
        'n,x,"b,""c""",n,none',
        "007,1.0,TRUE,n,NA",
        '7,-0.0,true,"n",',
        "9007199254740993,0,false",
        "9007199254740992,1e0",
        "",
        "1,2,3,4,5,overlong",
    ],
    "a_2.csv": ["x,n", "x,n", " ,1"],
    "header only+100%.csv": ["p,q"],
    "notes.txt": ["not,a,feed"],
}
EXPECTED_PROFILES = [
    ("a_1", 1, "n", 0, 3, "bigint", 7.0, 9007199254740992.0),
    ("a_1", 2, "x", 0, 2, "double", 0.0, 1.0),
    ("a_1", 3, 'b,"c"', 1, 2, "boolean", 0.0, 1.0),
    ("a_1", 4, "n", 2, 1, "string", None, None),
    ("a_1", 5, "none", 4, 0, "string", None, None),
    ("a_2", 1, "x", 0, 2, "string", None, None),
    ("a_2", 2, "n", 0, 2, "string", None, None),
    ("header only+100%", 1, "p", 0, 0, "string", None, None),
    ("header only+100%", 2, "q", 0, 0, "string", None, None),
]


@pytest.fixture
def archive(table):
    def make_lines_df(files):
        lines = [
            (name, 10 * i + 5, line)
            for name in files
            for i, line in enumerate(files[name])
        ]
        return table(
            "file_name string, line_no bigint, line_text string", *reversed(lines)
        )

    return make_lines_df


@pytest.fixture
def archived(archive):
    return CsvFiles.of_lines(archive(FILES).filter("file_name LIKE '%.csv'"))


def test_line_parsing_matches_python_csv_module(table):
    rng = random.Random(3)
    cells = [
        "",
        " ",
        "a",
        "é",
        '""',
        '"a,b"',
        '""""',
        '"x ""y"", z"',
        "it's",
        "a\\",
        '5" disk',
    ]
    lines = [",".join(rng.choices(cells, k=rng.randint(2, 6))) for _ in range(300)]
    lines.append('"' + 'long ""quoted"", ' * 5000 + '",end')
    parsed_df = table("line string", *zip(lines)).select(
        F.transform(split_raw_cells(F.col("line")), unquoted)
    )
    assert [row[0] for row in parsed_df.collect()] == list(csv.reader(lines))


def test_infers_cell_types(table):
    texts_by_type = {
        "bigint": ["0", "+007", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1e-3", "1E+999"],
        "boolean": ["TRUE", "False"],
        "text": [
            " 1",
            "1 ",
            "1,5",
            "0x1F",
            "1d",
            "inf",
            "٣",
            "e5",
            ".",
            "-",
            "t",
            "yes",
            "falſe",
        ],
        None: [None],
    }
    expected = [
        (text, cell_type)
        for cell_type, texts in texts_by_type.items()
        for text in texts
    ]
    cells_df = table("text string, kind string", *expected)
    assert_rows_equal(cells_df.select("text", infer_cell_type(F.col("text"))), expected)


@pytest.mark.usefixtures("either_size")
def test_profile_infers_types_per_file(archived):
    assert_rows_equal(csv_profile.profile_files(archived), EXPECTED_PROFILES)


def test_restore_preserves_lines_and_profile(spark, archive, tmp_path):
    assert restore_files(archive(FILES), str(tmp_path)) == sorted(FILES)
    assert {name: (tmp_path / name).read_text().splitlines() for name in FILES} == FILES
    assert_rows_equal(profile_source(spark, "csv", str(tmp_path)), EXPECTED_PROFILES)
    assert_rows_equal(
        profile_source(spark, "csv", str(tmp_path / "a_2.csv")), EXPECTED_PROFILES[5:7]
    )


def test_large_file_is_restored_in_parts_and_profiled_as_one_file(
    spark, archive, tmp_path
):
    restore_files(archive(FILES), str(tmp_path), bytes_per_file=40)
    assert len(list((tmp_path / "a_1.csv").glob("part-*"))) == 4
    assert_rows_equal(profile_source(spark, "csv", str(tmp_path)), EXPECTED_PROFILES)


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, tmp_path
):
    lines = ["id", *map(str, range(2000))]
    (tmp_path / "big.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        raw_df = read_raw_lines(spark, str(tmp_path))
        assert raw_df.rdd.getNumPartitions() > 8
        assert_rows_equal(
            add_line_numbers(raw_df).drop("file_name"), enumerate(lines, 1)
        )
        profile_df = profile_source(spark, "csv", str(tmp_path))
        assert_rows_equal(
            profile_df, [("big", 1, "id", 0, 2000, "bigint", 0.0, 1999.0)]
        )


def test_multiline_csv_format_allows_newlines_in_cells(spark, archive, tmp_path):
    restore_files(archive(FILES), str(tmp_path))
    (tmp_path / "m.csv").write_text(
        'note,n\n"two,\n""lines""",1\n"two,\n""lines""",2\n,\n'
    )
    multiline_profiles = [
        ("m", 1, "note", 1, 1, "string", None, None),
        ("m", 2, "n", 1, 2, "bigint", 1.0, 2.0),
    ]
    assert_rows_equal(
        profile_source(spark, "multiline-csv", str(tmp_path)),
        EXPECTED_PROFILES + multiline_profiles,
    )
    assert profile_source(spark, "multiline-csv", str(tmp_path / "z*.csv")).isEmpty()


def test_invalid_utf8_raises(spark, tmp_path):
    (tmp_path / "broken.csv").write_bytes(b"a,b\n\xff\xfe,1\n")
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        profile_source(spark, "csv", str(tmp_path)).collect()


def test_feed_profile_matches_columns_by_first_occurrence_of_name(archived):
    assert_rows_equal(
        csv_profile.profile_feeds(archived)
        .filter("feed = 'a'")
        .drop("feed", "min", "max"),
        [
            ("n", 2, 6, 0, 6, "string"),
            ("x", 2, 6, 0, 6, "string"),
            ('b,"c"', 1, 6, 3, 2, "boolean"),
            ("none", 1, 6, 6, 0, "string"),
        ],
    )


def test_reports_malformed_lines(archived):
    assert_rows_equal(
        malformed_lines(archived).select(
            "line_no", "problem", "expected_cells", "found_cells"
        ),
        [
            (35, "short", 5, 3),
            (45, "short", 5, 2),
            (55, "empty", 5, 0),
            (65, "overlong", 5, 6),
        ],
    )


def test_schema_drift_compares_consecutive_files_within_feed(archive):
    files = {
        "f_1.csv": ["a,b,c,d", "1,1,1,1"],
        "f_2.csv": ["b,a,c,D", "x,1,1,1"],
        "f_3.csv": ["b,a,c,D", "x,1,1,1"],
        "g_1.csv": ["z"],
    }
    drift_df = csv_profile.schema_drift(CsvFiles.of_lines(archive(files)))
    changes = {"a": "moved", "b": "retyped", "d": "removed", "D": "added"}
    assert_rows_equal(
        drift_df.select("file_name", "previous_file", "column", "change"),
        [("f_2.csv", "f_1.csv", *change) for change in changes.items()],
    )


def test_typed_load_is_idempotent_and_quarantines_invalid_lines(
    spark, archive, tmp_path
):
    schema = "day date, amount decimal(4,2), ok boolean"
    first_batch = {
        "p_1.csv": ["amount,other,day", "+1.5,x,2024-02-29", "NA", "", "1,2,3,4"]
    }
    invalid_lines = [
        "2023-02-29,1,no",
        "2024-1-1",
        "0000-01-01",
        ",1.234",
        ",100",
        ", 1",
        ",1,yes",
    ]
    second_batch = {"p_2.csv": ["day,amount,ok", ",,TRUE", *invalid_lines]}
    TypedFeed(spark, str(tmp_path), schema).load(archive(first_batch))
    with stopping_before_record():
        TypedFeed(spark, str(tmp_path), schema).load(
            archive(first_batch | second_batch)
        )
    feed = TypedFeed(spark, str(tmp_path), schema)
    assert feed.records().count() == 2
    for _ in range(2):
        feed.load(archive(first_batch | second_batch))
    assert_rows_equal(
        feed.records().drop("file_name", "line_no"),
        [
            (date(2024, 2, 29), Decimal("1.50"), None),
            (None, None, None),
            (None, None, True),
        ],
    )
    problem_counts_df = feed.quarantine().groupBy("problem").count()
    assert_rows_equal(
        problem_counts_df, [("overlong", 1), ("day", 3), ("amount", 3), ("ok", 1)]
    )
    with pytest.raises(ConfigError):
        TypedFeed(spark, str(tmp_path), "day string")


@pytest.mark.usefixtures("spark")
def test_cli_validates_and_loads_files(tmp_path, capsys):
    (tmp_path / "p_1.csv").write_text("n,m\n1,2\nx\n")
    assert cli.main(["check-files", "malformed", str(tmp_path)]) == cli.OK
    assert "short" in capsys.readouterr().out
    for _ in range(2):
        cli.main(
            [
                "load",
                str(tmp_path),
                "--schema",
                "n int",
                "--into",
                str(tmp_path / "typed"),
            ]
        )
        assert capsys.readouterr().out == "1 records, 1 lines in quarantine\n"


def test_all_file_reports_profile_files_hidden_by_spark(spark, archive, tmp_path):
    names = [
        "_x_20240601",
        ".x_20240602",
        "~_x_20240603",
        "~x_20240604",
        "[x]_20240605",
    ]
    lines_df = archive({f"{name}.csv": ["n", "4"] for name in names})
    lines_df.write.parquet(str(tmp_path / "landing_lines.parquet"))
    for report in (
        "profile_csv_folder",
        "profile_csv_glob_append",
        "stream_profile_files",
    ):
        profile_df = getattr(file_reports, report)(spark, str(tmp_path))
        assert_rows_equal(
            profile_df.select("source_name", "max"), [(name, 4.0) for name in names]
        )


@pytest.mark.parametrize("name", ["_x", ".x"])
def test_hidden_file_raises_until_renamed(spark, tmp_path, name):
    (tmp_path / f"{name}.csv").write_text("n\n1\n")
    with pytest.raises(ValueError, match="put a ~"):
        profile_source(spark, "csv", str(tmp_path))
    (tmp_path / f"{name}.csv").rename(tmp_path / f"~{name}.csv")
    assert (
        profile_source(spark, "csv", f"{tmp_path}/{name}*.csv").first().source_name
        == name
    )


def test_profile_scans_files_once_without_shuffling_raw_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"n,m\r1,\xff\n")
    (tmp_path / "empty.csv").touch()
    assert_rows_equal(read_headers(spark, str(tmp_path)).select("header"), [("n,m",)])
    plan = get_physical_plan(profile_source(spark, "csv", str(tmp_path)))
    assert plan.count("FileScan") == 1 and "Expand" not in plan
    pre_aggregation_plan = plan[: plan.index("FileScan")].rsplit("HashAggregate", 1)[1]
    assert "Exchange" not in pre_aggregation_plan


def test_only_unclosed_quotes_raise(spark, tmp_path):
    (tmp_path / "fine.csv").write_text('a,b\n5" disk,"x,""y"""\n"",""""\n')
    assert_rows_equal(
        profile_source(spark, "csv", str(tmp_path)).select("unique_count"), [(1,), (2,)]
    )
    (tmp_path / "notes.csv").write_text('id,note\n1,"two ""long""\nlines"\n2,one\n')
    with pytest.raises(Exception, match="notes.csv has a quoted cell"):
        profile_source(spark, "csv", str(tmp_path)).collect()


def test_long_strings_stay_distinct_and_long_numbers_stay_numeric(archive):
    long_text = "é" * 100
    long_number = "1." + "0" * 100
    lines = [
        "remark,number",
        f"{long_text}a,{long_number}",
        f"{long_text}b,1",
        f"{long_text}a,2",
    ]
    profile_df = csv_profile.profile_files(CsvFiles.of_lines(archive({"f.csv": lines})))
    assert_rows_equal(
        profile_df.select("unique_count", "data_type"), [(2, "string"), (2, "double")]
    )


def test_line_numbers_are_continuous_across_part_files(spark, archive, tmp_path):
    restore_files(
        archive({"_a.csv": FILES["a_1.csv"]}), str(tmp_path), bytes_per_file=40
    )
    expected = [
        (f"file:{tmp_path}/_a.csv", *line) for line in enumerate(FILES["a_1.csv"], 1)
    ]
    assert_rows_equal(add_line_numbers(read_raw_lines(spark, str(tmp_path))), expected)
