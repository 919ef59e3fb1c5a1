"""Spark execution helpers for checkpointing, caching and size-checked collects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.sources.storage import get_shared_folder

Result = TypeVar("Result")

MAX_COLLECTED_ROWS = 100_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 20_000_000


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect config or calendar rows needed to build a plan, raising if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *aggregates)), observation.get


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks for a row count, using all cores unless the input is small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, ceil(rows / MAX_ROWS_PER_TASK))


def spread(rows: DataFrame, exploded_row_count: int) -> DataFrame:
    """Repartition distinct rows based on their expected row count after an explode.

    Spark sizes tasks by their input and cannot predict the fan-out of an explode.
    """
    return rows.repartition(
        choose_task_count(rows.sparkSession, exploded_row_count), *rows.columns
    )


def materialize(rows: DataFrame) -> None:
    """Execute a plan for its side effects, such as populating a cache, and discard the output."""
    rows.write.format("noop").mode("overwrite").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings. Streams started in the context keep them until they stop."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``settings``, but without overriding values already set on the session."""
    defaults = {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }
    return settings(spark, defaults)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
