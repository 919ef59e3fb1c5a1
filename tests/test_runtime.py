"""Tests for shared storage, runtime helpers and running built-in reports from the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from plumbline import cli
from plumbline.runtime import (
    checkpoint,
    collect_small,
    default_settings,
    run_in_parallel,
)
from plumbline.sources import storage


def test_checkpoints_and_temporary_data_use_configured_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_folder.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(shared_folder.glob("*/rdd-*")) > checkpoints_before
    with storage.temporary_folder(spark, "trial") as folder:
        storage.write_text(spark, f"{folder}/note", "é")
        assert (
            shared_folder in Path(folder).parents
            and storage.read_text(spark, f"{folder}/note") == "é"
        )
    assert not Path(folder).exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        storage.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), "rows", limit=5)) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_small(spark.range(6), "rows", limit=5)


def test_default_settings_preserve_session_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    with default_settings(spark, {configured_key: "3", unset_key: "8000"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "8000",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "claims")
    actions = [lambda: context.getLocalProperty("team"), spark.range(2).count]
    assert run_in_parallel(spark, actions) == ["claims", 2]


def test_cli_lists_and_runs_reports_by_name(spark, data_root, tmp_path, capsys):
    assert cli.main(["reports"]) == cli.OK
    assert "profile_missing_patterns" in capsys.readouterr().out
    input_path = str(data_root / "sf0.001")
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["report", "profile_missing_patterns", input_path, "--output", output_path]
        )
        == cli.OK
    )
    assert spark.read.parquet(output_path).groupBy().sum("count").first()[0] == 1200
    assert cli.main(["report", "absent", input_path]) == cli.CANNOT_RUN
