"""Tests for string representations of values and report round trips."""

import math
import random
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plumbline.functions.text import folded, shape, string_literal
from plumbline.operators.cells import text_cells
from plumbline.sources.reports import read_report, write_report
from tests.support import assert_rows_equal

# Synthetic strings that commonly break CSV and SQL quoting.
EDGE_CASE_STRINGS = [None, "", " ", " a ", "a\nb", "a\r\nb", "\r"]
EDGE_CASE_STRINGS += ['"', '""', "\\", 'a\\"', "a,b", "'", "${x}"]


def texts(df):
    return [row.value for row in text_cells(df, df.columns).collect()]


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("decimal(12,2)", Decimal("12.50"), "12.50"),
        ("boolean", True, "true"),
        ("date", date(2024, 1, 31), "2024-01-31"),
        ("timestamp_ntz", datetime(2024, 1, 31, 8, 5), "2024-01-31 08:05:00"),
        (
            "timestamp_ntz",
            datetime(2024, 1, 31, 8, 5, 0, 120000),
            "2024-01-31 08:05:00.12",
        ),
        ("binary", b"\x00\xff", "00FF"),
        ("float", 0.1, "0.1"),
        ("array<string>", ["a,b", None, "null"], '["a,b",null,"null"]'),
        ("struct<a:int,b:string>", {"a": None, "b": None}, '{"a":null,"b":null}'),
        ("struct<a:int>", None, None),
    ],
)
def test_formats_values_as_strings(table, data_type, value, text):
    assert texts(table(f"x {data_type}", (value,))) == [text]


def test_doubles_use_shortest_representation(table):
    expected = {
        0.25: "0.25",
        999.0: "999.0",
        -0.0: "0.0",
        1e7: "1.0E7",
        1e-4: "1.0E-4",
        2e23: "2.0E23",
        -1e23: "-1.0E23",
        2.82879384806159e17: "2.82879384806159E17",
        1.5e-100: "1.5E-100",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    assert texts(table("x double", *zip(expected))) == list(expected.values())


def test_finite_doubles_round_trip_through_strings(table):
    doubles = struct.unpack("2000d", random.Random(1).randbytes(16_000))
    finite_doubles = [value for value in doubles if math.isfinite(value)]
    assert (
        list(map(float, texts(table("x double", *zip(finite_doubles)))))
        == finite_doubles
    )


def test_nested_values_serialize_identically_only_when_equal(table):
    arrays_df = table(
        "x array<double>", ([0.0],), ([-0.0],), ([math.nan],), ([None],), ([],)
    )
    assert len(set(texts(arrays_df))) == 4
    maps_df = table(
        "x map<string,int>", ([("a", 1), ("b", 2)],), ([("b", 2), ("a", 1)],)
    )
    assert len(set(texts(maps_df))) == 1
    timestamp_rows = [
        ([datetime(2024, 1, 1, microsecond=micros)],) for micros in (1, 2)
    ]
    assert len(set(texts(table("x array<timestamp_ntz>", *timestamp_rows)))) == 2


def test_case_folding_and_pattern_masking_affect_only_ascii(table):
    df = table("x string", (" Ab9 ",), ("ÉA\t",), ("",), (None,))
    assert_rows_equal(
        df.select(folded("x"), shape("x")),
        [("ab9", " Aa9 "), ("Éa\t", "ÉA\t"), ("", ""), (None, None)],
    )


def test_string_literals_round_trip(spark):
    values = EDGE_CASE_STRINGS[1:] + ["${system:user.name}"]
    assert (
        list(spark.sql("SELECT " + ", ".join(map(string_literal, values))).first())
        == values
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.none() | st.text('ab ,;"\\\n\r\t#é\0'), min_size=40))
def test_reports_round_trip(spark, table, tmp_path, values):
    rows = [
        (value, i, value)
        for i, value in enumerate([*values, *EDGE_CASE_STRINGS, "x" * 50_000])
    ]
    schema = "first string, number int, last string"
    write_report(table(schema, *rows), str(tmp_path))
    assert_rows_equal(read_report(spark, str(tmp_path), schema), rows)
