"""Tests for incremental state: each load is applied exactly once despite replays and interruptions."""

import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plumbline import ConfigError, Rule, RuleSet
from plumbline.insurance.loads import incremental_summary
from plumbline.operators import monitoring
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from plumbline.operators.summary import summarize
from plumbline.plans import incremental
from plumbline.plans.corrections import ChangeFeed, CorrectedTable
from plumbline.plans.load_gate import DailyLoadPublisher
from plumbline.runtime import settings
from plumbline.sources.keyed_table import KeyedTable, merged_count
from plumbline.sources.load_log import LoadLog
from tests.support import (
    assert_rows_equal,
    count_exchanges_per_scan,
    stopping_before_record,
)

RULES = RuleSet(
    [Rule(1, "x", "x > 0", check_uniqueness=True), Rule(2, "x", "x IS NOT NULL")]
)
EVENTS_SCHEMA = "x int, at timestamp_ntz"


def day(number):
    return datetime(2024, 1, 1) + timedelta(days=number - 1)


def test_load_is_not_visible_until_committed(spark, table, tmp_path):
    with stopping_before_record():
        LoadLog(spark, str(tmp_path)).append("a/1", rows=table("x int", (1,), (1,)))
    log = LoadLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read("rows")
    for value in (2, 3):
        log.append("a/1", rows=table("x int", (value,)))
    reopened = LoadLog(spark, str(tmp_path))
    assert "a/1" in reopened
    assert_rows_equal(reopened.read("rows"), [(2,)])


@pytest.mark.usefixtures("either_size")
def test_merged_counts_survive_compaction_and_deletion_of_superseded_parts(
    spark, table, tmp_path
):
    loads = [["a", "b", None], ["a", "a"], [None], ["c", "b"], [], ["a"]]
    for load_id, keys in enumerate(loads):
        counts = KeyedTable(spark, str(tmp_path), ["key"], rewrite_every=3)
        counts.merge(
            str(load_id), table("key string", *zip(keys)), n=merged_count("n", F.lit(1))
        )
    assert_rows_equal(counts.changes("3"), [("b", 2), ("c", 1)])
    assert len(counts.superseded_parts()) >= 3
    for folder in counts.superseded_parts():
        shutil.rmtree(folder)
    assert_rows_equal(counts.rows(), [("a", 4), ("b", 2), ("c", 1), (None, 2)])


@pytest.mark.usefixtures("as_if_large")
def test_merge_does_not_shuffle_stored_rows(spark, tmp_path, monkeypatch):
    shuffles, original_write = [], LoadLog.write

    def inspect_and_write(log, name, rows, buckets):
        shuffles.append(count_exchanges_per_scan(rows))
        original_write(log, name, rows, buckets)

    monkeypatch.setattr(LoadLog, "write", inspect_and_write)
    counts = KeyedTable(spark, str(tmp_path / "with space"), ["key"], rewrite_every=3)
    for load_id in range(4):
        keys_df = spark.range(50).selectExpr(f"double(id + {load_id}) AS key")
        counts.merge(str(load_id), keys_df, n=merged_count("n", F.lit(1)))
    assert shuffles == [[], [0], [0], [0, 0]]
    assert counts.rows().selectExpr("count(*)", "sum(n)").first() == (53, 200)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_spread_across_buckets_and_joined_without_shuffle(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key", "id"], found_by=["key"])
    keyed_table.upsert(
        "first", spark.range(90).selectExpr("greatest(id, 59) AS key", "id", "0 AS x")
    )
    skewed_df = spark.read.parquet(f"{tmp_path}/rows/*").filter("key = 59")
    assert skewed_df.select(F.input_file_name()).distinct().count() > 1
    joined_df = keyed_table.rows_joined(
        table("key int, y int", (59, 1), (60, 2), (99, 3)), 100
    )
    assert count_exchanges_per_scan(joined_df) == [0]
    keyed_table.upsert("second", joined_df.withColumn("x", F.col("y")).drop("y"))
    assert_rows_equal(
        keyed_table.rows().groupBy("x").count(), [(1, 60), (2, 1), (0, 29)]
    )


@pytest.mark.usefixtures("either_size")
def test_incremental_summary_matches_full_recompute(spark, table, tmp_path):
    loads = {
        "nulls": [None],
        "first": [1, 2, 2, -3],
        "second": [1, 2, 4],
        "third": [1, -3, None],
    }

    def add_load(load_id):
        summary = incremental.IncrementalSummary(spark, str(tmp_path), RULES)
        summary.add(load_id, table("x int", *zip(loads[load_id])))
        return summary

    for load_id in ("nulls", "first", "first"):
        add_load(load_id)
    with stopping_before_record("history"):
        add_load("second")
    with pytest.raises(RuntimeError, match="again first"):
        add_load("third")
    add_load("second")
    history_df = add_load("third").history()
    cumulative_values = []
    for load_id, values in loads.items():
        cumulative_values += values
        expected_df = summarize(table("x int", *zip(cumulative_values)), RULES)
        assert_rows_equal(
            history_df.filter(history_df.load == load_id).drop("load"), expected_df
        )


def test_empty_table_has_no_monthly_summaries(spark, data_root, tmp_path):
    folder = data_root / "sf0.001"
    (tmp_path / "dq_rules.parquet").symlink_to(folder / "dq_rules.parquet")
    claims_df = spark.read.parquet(str(folder / "claims.parquet"))
    claims_df.limit(0).write.parquet(str(tmp_path / "claims.parquet"))
    assert incremental_summary(spark, str(tmp_path)).isEmpty()


def test_incremental_summary_rejects_state_from_different_rules(spark, tmp_path):
    incremental.IncrementalSummary(spark, str(tmp_path), RULES)
    with pytest.raises(ConfigError):
        incremental.IncrementalSummary(
            spark, str(tmp_path), RuleSet([Rule(1, "x", "x > 1")])
        )


def test_late_arriving_rows_rewrite_only_their_event_dates(spark, table, tmp_path):
    metrics = incremental.DailyRuleMetrics(
        spark, str(tmp_path), RuleSet(RULES.lines[:1]), "at"
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    metrics.add(
        "january", table(EVENTS_SCHEMA, (1, day(1)), (1, day(2)), (1, None)), january
    )
    for _ in range(2):
        metrics.add("march", table(EVENTS_SCHEMA, (-1, day(1)), (None, None)), march)
    assert_rows_equal(
        metrics.rows(),
        [
            (day(1).date(), 1, 2, 0, 1, 1, 0.5, march),
            (day(2).date(), 1, 1, 0, 1, 0, 1.0, january),
            (None, 1, 2, 1, 1, 0, 0.5, march),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "metrics" / "rows" / "*1")).count() == 2


def test_tracker_classifies_invalid_values_as_new_ongoing_or_gone(
    spark, table, tmp_path
):
    tracker = incremental.InvalidValueTracker(spark, str(tmp_path), RULES, "at")
    tracker.add("first", table(EVENTS_SCHEMA, (-1, day(1)), (None, day(2))))
    for _ in range(2):
        tracker.add("second", table(EVENTS_SCHEMA, (-2, day(32)), (None, day(40))))
    assert_rows_equal(
        tracker.rows(since=date(2024, 2, 1)),
        [
            (1, "-1", 1, day(1), day(1), "gone"),
            (1, "-2", 1, day(32), day(32), "new"),
            (2, None, 2, day(2), day(40), "ongoing"),
        ],
    )


def test_tracker_finds_first_duplicate_across_out_of_order_loads(
    spark, table, tmp_path
):
    loads = [
        [(1, 5), (1, 9), (2, 4), (3, 1), (4, 1), (4, 1), (None, 1), (None, 1)],
        [(1, 7), (2, 1), (2, 2), (2, 3)],
        [(1, 1)],
    ]
    for load_id, rows in enumerate(loads):
        tracker = incremental.DuplicateValueTracker(spark, str(tmp_path), ["x"], "at")
        with settings(spark, {BROADCAST_CONFIG_KEY: "200"}):
            tracker.add(
                str(load_id), table(EVENTS_SCHEMA, *[(x, day(n)) for x, n in rows])
            )
    expected = [("1", 4, 1, 5, 9), ("2", 4, 1, 2, 4), ("4", 2, 1, 1, 1)]
    assert_rows_equal(
        tracker.rows(),
        [("x", x, count, *map(day, days)) for x, count, *days in expected],
    )


def test_publisher_publishes_whole_days_idempotently(spark, table, tmp_path):
    ten_percent_invalid = [(1, day(1))] * 9 + [(0, day(1))]
    tied_failures = [(0, day(2)), (None, day(2))]
    events_df = table(EVENTS_SCHEMA, *ten_percent_invalid, *tied_failures, (1, day(3)))
    with stopping_before_record():
        DailyLoadPublisher(spark, str(tmp_path), RULES).admit(events_df, "at")
    publisher = DailyLoadPublisher(spark, str(tmp_path), RULES)
    publisher.admit(events_df, "at")
    files = set(tmp_path.rglob("*.parquet"))
    publisher.admit(events_df, "at")
    assert set(tmp_path.rglob("*.parquet")) == files
    assert_rows_equal(
        publisher.decisions().drop("load_day"),
        [(10, 1, 1, "published"), (2, 1, 1, "held"), (1, None, 0, "published")],
    )
    assert_rows_equal(
        publisher.published().drop("load_day"), [*ten_percent_invalid, (1, day(3))]
    )
    assert_rows_equal(publisher.held().drop("load_day"), tied_failures)

    publisher.admit(table(EVENTS_SCHEMA, (5, day(2))), "at")
    assert (publisher.published().count(), publisher.held().count()) == (12, 0)

    publisher.admit(table(EVENTS_SCHEMA, (0, day(1))), "at")
    for subfolder, values in (("published", [1, 5]), ("held", [0])):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / subfolder)).select("x"), zip(values)
        )


@pytest.mark.usefixtures("either_size")
def test_latest_correction_is_applied_regardless_of_arrival_order(
    spark, table, tmp_path
):
    def make_corrections(*rows):
        return table("id int, op string, x int, version int", *rows)

    initial_rows = [
        (1, -1, "a"),
        (1, -1, "a"),
        (2, 1, "b"),
        (3, -1, "c"),
        (4, 1, "d"),
        (5, -1, "e"),
    ]
    feed = ChangeFeed("id", ["x"], ["version"])
    corrected_table = CorrectedTable(
        spark, str(tmp_path), feed, RuleSet(RULES.lines[:1])
    )
    corrected_table.start_from(
        table("id int, x int, name string", *initial_rows), make_corrections()
    )
    first_load = [
        (1, "upsert", 7, 5),
        (2, "delete", 0, 1),
        (3, "delete", 0, 1),
        (8, "delete", 0, 9),
    ]
    second_load = [
        (1, "delete", 0, 4),
        (2, "upsert", -2, 2),
        (8, "upsert", 1, 1),
        (9, "upsert", -9, 1),
    ]
    for load_id, rows in enumerate((first_load, second_load, first_load)):
        corrected_table.apply(str(load_id), make_corrections(*rows))
    assert_rows_equal(
        corrected_table.rows().select(
            "id", "x", "name", "dq_correction.version", "dq_broken_count"
        ),
        [(1, 7, "a", 5, 0)] * 2
        + [
            (2, -2, "b", 2, 1),
            (4, 1, "d", None, 0),
            (5, -1, "e", None, 1),
            (9, -9, None, 1, 1),
        ],
    )
    assert_rows_equal(corrected_table.recheck(), [(1, 4, 2, 1, 1, 1, 3)])


def test_days_without_rows_do_not_end_breach_period(table):
    events_df = table(
        EVENTS_SCHEMA, (0, day(1)), (0, day(5)), (1, day(5)), (1, day(6)), (0, day(7))
    )
    assert_rows_equal(
        monitoring.find_breach_periods(events_df, RULES.rules, F.to_date("at")),
        [
            (1, day(1).date(), day(5).date(), 2, 2, 1.0, False),
            (1, day(7).date(), day(7).date(), 1, 1, 1.0, True),
        ],
    )


def test_single_outlier_is_flagged_without_widening_anomaly_bounds(table):
    values = [0.9] * 14 + [0.5, 0.91, 0.92]
    daily_metrics = [
        ("m", day(number).date(), value) for number, value in enumerate(values)
    ]
    result_df = monitoring.detect_anomalies(
        table("metric string, day date, value double", *daily_metrics)
    )
    assert_rows_equal(
        result_df.drop("metric", "day"),
        [(0.5, 0.9, 0.0, True), (0.91, 0.9, 0.0, False), (0.92, 0.9, 0.0, True)],
    )
