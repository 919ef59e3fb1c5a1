"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from plumbline import runtime
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from plumbline.runtime import settings, create_small_df
from plumbline.sources import keyed_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, e.g. ``table("a int, b string", (1, "x"), (2, None))``."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths: no broadcasts, no partition coalescing, many buckets."""
    monkeypatch.setattr(runtime, "MIN_ROWS_PER_TASK", 2)
    monkeypatch.setattr(keyed_table, "ROWS_PER_SHARD", 1)
    large_data_conf = {
        BROADCAST_CONFIG_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
