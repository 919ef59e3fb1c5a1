"""Tests that streaming checks give consistent results across arrival orders and crash recovery."""

import os
from datetime import datetime, timedelta

import pytest

from plumbline import Rule, RuleSet
from plumbline.sources.replay import await_queries, replay
from plumbline.streaming.files import FileProfiler
from plumbline.streaming.links import LinkMonitor
from plumbline.streaming.rows import (
    QuarantineRouter,
    TopInvalidValues,
    WindowedValidity,
)
from tests.support import assert_rows_equal, stopping_before_record

RULES = RuleSet([Rule(1, "x", "x > 0")])


def timestamp_at_hour(hour_offset):
    return datetime(2024, 3, 30) + timedelta(hours=hour_offset)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, table, source_dir, schema):
        source_dir.mkdir()
        self._table = table
        self._folder = str(source_dir)
        self._schema = schema
        self.stream = (
            table(schema).sparkSession.readStream.schema(schema).parquet(self._folder)
        )

    def deliver(self, *rows):
        self._table(self._schema, *rows).write.parquet(self._folder, mode="append")


def test_replay_emits_all_rows_in_arrival_order(spark, table, tmp_path):
    rows = [(i, timestamp_at_hour(i)) for i in range(1, 31)]
    router = QuarantineRouter(spark, str(tmp_path / "out"), RULES)
    replay([table("x int, at timestamp_ntz", *rows)], "at", router.start)
    assert_rows_equal(router.clean().select("x", "at"), rows)
    batch_dirs = sorted((tmp_path / "out" / "clean").iterdir())
    values = [
        sorted(row.x for row in spark.read.parquet(str(path)).collect())
        for path in batch_dirs
    ]
    assert values == [list(range(start, start + 10)) for start in (1, 11, 21)]


def test_routes_rows_exactly_once_on_batch_retry(spark, table, tmp_path):
    source = FileStreamSource(table, tmp_path / "in", "x int")
    output_dir = str(tmp_path / "out")
    source.deliver((1,), (0,), (0,))
    await_queries(QuarantineRouter(spark, output_dir, RULES).start(source.stream))
    source.deliver((None,), (0,))
    with stopping_before_record():
        await_queries(QuarantineRouter(spark, output_dir, RULES).start(source.stream))
    router = QuarantineRouter(spark, output_dir, RULES)
    query = router.start(source.stream, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_rows_equal(router.clean().select("x"), [(1,), (None,)])
    assert_rows_equal(
        router.quarantine().select("x", "dq_broken_rules"), [(0, "1")] * 3
    )


def test_value_entering_top_n_retains_earlier_counts(spark, table, tmp_path):
    source = FileStreamSource(table, tmp_path / "in", "x int")
    output_dir = tmp_path / "out"

    def process_available():
        top_values = TopInvalidValues(spark, str(output_dir), RULES, limit=2)
        await_queries(top_values.start(source.stream))
        return top_values.rows().select("rank", "value", "count")

    source.deliver(*zip([-1, -1, -1, -2, -2, -3]))
    process_available()
    # Delete the commit log so Spark reprocesses a batch whose output is already written.
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    source.deliver(*zip([-3, -3, -3]))
    with stopping_before_record():
        process_available()
    assert_rows_equal(process_available(), [(1, "-3", 4), (2, "-1", 3)])


def test_out_of_order_rows_update_old_windows_unless_timestamps_are_rejected(
    spark, table, tmp_path
):
    source = FileStreamSource(
        table, tmp_path / "in", "x int, happened timestamp_ntz, arrived timestamp_ntz"
    )
    rejected_rows = [
        (1, None, timestamp_at_hour(0)),
        (1, timestamp_at_hour(1), timestamp_at_hour(0)),
        (1, timestamp_at_hour(0), timestamp_at_hour(169)),
    ]
    first_batch = [
        (1, timestamp_at_hour(6), timestamp_at_hour(174)),
        (1, timestamp_at_hour(960), timestamp_at_hour(960)),
    ]
    for rows in (
        first_batch,
        [(0, timestamp_at_hour(5), timestamp_at_hour(5)), *rejected_rows],
    ):
        source.deliver(*rows)
        windows = WindowedValidity(
            spark, str(tmp_path / "out"), RULES, "happened", "arrived"
        )
        await_queries(windows.start(source.stream))
    expected = [
        (timestamp_at_hour(-18), 1, 1, 0, 1, True),
        (timestamp_at_hour(6), 1, 1, 1, 0, False),
    ]
    expected += [(timestamp_at_hour(start), 1, 2, 1, 1, True) for start in (-12, -6, 0)]
    expected += [
        (timestamp_at_hour(start), 1, 1, 1, 0, False) for start in (942, 948, 954, 960)
    ]
    assert_rows_equal(windows.rows(), expected)
    assert_rows_equal(windows.set_aside(), rejected_rows)


@pytest.mark.usefixtures("either_size")
def test_orphan_findings_are_updated_when_parent_arrives(spark, table, tmp_path):
    children = FileStreamSource(
        table, tmp_path / "children", "key int, at timestamp_ntz"
    )
    parents = FileStreamSource(table, tmp_path / "parents", "key int, at timestamp_ntz")

    def process_available():
        monitor = LinkMonitor(spark, str(tmp_path / "out"), "key", "at")
        await_queries(monitor.start(children.stream, parents.stream))
        return monitor.findings().drop("at")

    children.deliver(*[(key, timestamp_at_hour(0)) for key in (1, 2, 2, 3, 4, 5, None)])
    parents.deliver(
        (1, timestamp_at_hour(0)),
        (5, timestamp_at_hour(9)),
        (None, timestamp_at_hour(0)),
    )
    process_available()
    children.deliver((1, timestamp_at_hour(900)), (2, timestamp_at_hour(0)))
    parents.deliver(
        (2, timestamp_at_hour(168)),
        (2, timestamp_at_hour(170)),
        (3, timestamp_at_hour(169)),
        (5, timestamp_at_hour(-1)),
    )
    with stopping_before_record("findings"):
        process_available()
    expected = [(2, "late_parent", timestamp_at_hour(168))] * 3 + [
        (3, "orphan", None),
        (4, "orphan", None),
    ]
    assert_rows_equal(process_available(), expected)


def test_profiles_each_file_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "watched"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("x\n1\n")
    (input_dir / "a.csv.bak").write_text("x\n1\n")
    await_queries(FileProfiler(spark, state_dir).start(str(input_dir)))
    (input_dir / "b.csv").write_text("x,y\n")
    os.utime(input_dir / "b.csv", (1e9, 1e9))
    with stopping_before_record():
        await_queries(FileProfiler(spark, state_dir).start(str(input_dir)))
    for _ in range(2):
        profiler = FileProfiler(spark, state_dir)
        await_queries(profiler.start(str(input_dir)))
    profiles_df = profiler.profiles().select("source_name", "column", "unique_count")
    assert_rows_equal(profiles_df, [("a", "x", 1), ("b", "x", 0), ("b", "y", 0)])


def test_processes_backlog_in_bounded_batches_without_data_loss(spark, table, tmp_path):
    rows = [(i, timestamp_at_hour(0)) for i in range(1, 10)]
    router = QuarantineRouter(spark, str(tmp_path), RULES)
    backlog_df = table("x int, at timestamp_ntz", *rows).repartitionByRange(3, "x")
    replay([backlog_df], "at", router.start, waves=1, bytes_per_batch=1)
    assert len(list((tmp_path / "clean").iterdir())) == 3
    assert_rows_equal(router.clean().select("x", "at"), rows)


def test_profiles_dataset_once_when_part_files_span_batches(spark, tmp_path):
    dataset_dir = tmp_path / "watched" / "big.csv"
    dataset_dir.mkdir(parents=True)
    for part in range(3):
        (dataset_dir / f"part-{part}").write_text(f"x\n{part}\n")
    profiler = FileProfiler(spark, str(tmp_path / "state"))
    await_queries(profiler.start(str(dataset_dir.parent), files_per_batch=2))
    assert_rows_equal(
        profiler.profiles().select("source_name", "unique_count"), [("big", 3)]
    )
