"""Tests for running totals and distribution statistics against plain Python references."""

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.operators import distributions
from plumbline.operators.correlations import compute_correlations
from plumbline.operators.ranking import running_totals
from plumbline.runtime import settings
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_partitions_of_large_group(table):
    groups = {
        "large": range(900),
        None: range(40),
        "single": range(1),
        "small": range(3),
    }
    rows = [
        (name, value, value % 7) for name, values in groups.items() for value in values
    ]
    expected = []
    for name, values in groups.items():
        sums = list(accumulate(value % 7 for value in values))
        expected += [
            (name, value, value % 7, sums[value], sums[-1]) for value in values
        ]
    totals_df = running_totals(
        table("g string, value int, n bigint", *rows), ["g"], ["value"], ["n"]
    )
    assert_rows_equal(totals_df, expected)
    partition_rows = (
        totals_df.filter("g = 'large'")
        .select(F.spark_partition_id(), "n_through")
        .collect()
    )
    assert len({row[0] for row in partition_rows}) > 2


def test_numeric_stats(table):
    rng = random.Random(5)
    values = sorted(1e9 + rng.randint(0, 200) / 4 for _ in range(501))
    non_finite = [math.nan, math.inf, -math.inf, None]
    groups = {
        "large": values + non_finite,
        "constant": [0.1] * 7,
        "one": [-0.0],
        "none": non_finite,
    }
    cells_df = table(
        "g string, value double", *[(g, v) for g in groups for v in groups[g]]
    )
    mean_and_stddev = (statistics.fmean(values), statistics.stdev(values))
    assert_rows_equal(
        distributions.numeric_stats(cells_df, ["g"]),
        [
            (
                "large",
                501,
                0,
                0,
                *mean_and_stddev,
                values[125],
                values[250],
                values[375],
            ),
            ("constant", 7, 0, 0, 0.1, 0.0, 0.1, 0.1, 0.1),
            ("one", 1, 1, 0, 0.0, None, 0.0, 0.0, 0.0),
            ("none", 0, 0, 0, *[None] * 5),
        ],
    )


def test_frequent_value_leaves_later_bins_empty(table):
    cells_df = table("g int, value int", *[(0, v) for v in [1, *[2] * 6, 3, None]])
    bins_df = distributions.equal_depth_bins(cells_df, ["g"], bins=4)
    assert_rows_equal(bins_df, [(0, 1, 1, 2, 7, 2), (0, 4, 3, 3, 1, 1)])


def test_outliers_exclude_boundary_values_and_small_groups(table):
    inliers = [10.0] * 10 + [12.0] * 10
    rows = [(None, x) for x in [*inliers, 4.0, 3.9, 18.0, 99.0, 99.0, math.nan, None]]
    rows += [("small", x) for x in [*inliers[2:], 99.0]]
    actual_df = distributions.find_outliers(
        table("g string, x double", *rows), "x", ["g"]
    )
    assert_rows_equal(actual_df, [(None, x, 4.0, 18.0) for x in (3.9, 99.0, 99.0)])


def test_lags_are_rounded_down_and_ignore_session_time_zone(spark, table):
    arrival_time = datetime(2024, 4, 2)
    lags = [-0.5, 0.5, 604800.9, 604801]
    rows = [
        (0, arrival_time - timedelta(seconds=lag), arrival_time) for lag in lags
    ] + [(1, None, arrival_time)]
    events_df = table("g int, happened timestamp_ntz, arrived timestamp_ntz", *rows)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert_rows_equal(
            distributions.compute_timeliness(events_df, "happened", "arrived", ["g"]),
            [
                (0, 4, 0, 1, 1, 604800, 604801, 604801),
                (1, 1, 1, 0, 0, None, None, None),
            ],
        )


def test_drift_compares_with_previous_available_period(table):
    df = table(
        "month int, code string, x double",
        (1, "a", 1.0),
        (1, None, 2.0),
        (4, "a", 2.0),
        (4, "a", 3.0),
        (4, "b", 4.0),
        (4, None, math.nan),
        (5, "c", None),
    )
    assert_rows_equal(
        distributions.drift(df, F.col("month"), ["code"], ["x"]),
        [(4, "code", 2, 4, 0.25), (4, "x", 2, 3, 2 / 3)]
        + [(5, "code", 4, 1, 1.0), (5, "x", 3, 0, None)],
    )
    assert distributions.drift(df.limit(0), F.col("month"), ["code"], ["x"]).isEmpty()


def test_correlations_use_pairwise_complete_rows(spark, table):
    rng = np.random.default_rng(2)
    base = rng.normal(size=400)
    even_mask = np.arange(400) % 2 == 0
    columns = {
        "a": base,
        "b": np.where(rng.random(400) < 0.3, np.nan, -base + rng.normal(size=400)),
        "constant": np.full(400, 0.1),
        "constant_with_half": np.where(even_mask, 0.3, 1e6 * base),
        "half": np.where(even_mask, base**2, np.inf),
        "never": np.full(400, np.nan),
        "once": np.where(np.arange(400) == 7, 1.0, np.nan),
        "shifted": 1e6 + base,
    }
    expected = []
    for (x_name, x), (y_name, y) in combinations(columns.items(), 2):
        x, y = (values[np.isfinite(x) & np.isfinite(y)] for values in (x, y))
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        expected.append(
            (
                x_name,
                y_name,
                len(x),
                float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
            )
        )
    df = table(", ".join(f"{name} double" for name in columns), *zip(*columns.values()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_rows_equal(compute_correlations(df, list(columns)), expected)
    assert_rows_equal(
        compute_correlations(df.limit(0), ["b", "a"]), [("a", "b", 0, None)]
    )
