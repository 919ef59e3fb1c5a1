"""Backfill incremental and streaming jobs by replaying a stored table.

The table is partitioned once into a temporary folder, so each load scans only its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions.columns import truncate_to_month, named
from plumbline.runtime import run_in_parallel
from plumbline.sources import storage

Queries = StreamingQuery | Iterable[StreamingQuery]

BYTES_PER_CORE_AND_BATCH = 256 << 20


def iter_monthly_loads(
    rows: DataFrame, arrived_at: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield one load per arrival month, oldest first. Loads are readable until iteration ends.

    ``arrived_at`` must not be null. An empty table yields one empty load for the current month.
    """
    spark = rows.sparkSession
    current_month = f"{date.today():%Y-%m}-01"
    with storage.temporary_folder(spark, "replay") as folder:
        month_paths = _split(
            rows,
            truncate_to_month(named(arrived_at)),
            f"{folder}/months",
            current_month,
        )
        for month, path in month_paths.items():
            yield date.fromisoformat(month), spark.read.schema(rows.schema).parquet(
                path
            )


def replay(
    tables: Sequence[DataFrame],
    arrived_at: str,
    start_queries: Callable[..., Queries],
    waves: int = 3,
    bytes_per_batch: int | None = None,
) -> None:
    """Replay tables as streams in arrival order, in ``waves`` increments of roughly equal size.

    Each increment calls ``start_queries`` with one stream per table and waits for the queries to
    finish. Micro-batches hold about ``bytes_per_batch``, which defaults to 256 MB per core.
    """
    spark = tables[0].sparkSession
    batch_bytes = (
        bytes_per_batch
        or BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    with storage.temporary_folder(spark, "replay") as folder:
        tables_by_path = {
            f"{folder}/inbox-{index}": df for index, df in enumerate(tables)
        }
        split_tasks = [
            partial(_split_into_batches, df, arrived_at, waves, f"{input_path}-waiting")
            for input_path, df in tables_by_path.items()
        ]
        staged_partitions = dict(
            zip(tables_by_path, run_in_parallel(spark, split_tasks))
        )
        streams = [
            _read_parquet_stream(input_path, df, batch_bytes)
            for input_path, df in tables_by_path.items()
        ]
        for wave in map(str, range(waves)):
            for input_path, partition_paths in staged_partitions.items():
                if wave in partition_paths:
                    storage.move(
                        spark, partition_paths[wave], f"{input_path}/wave-{wave}"
                    )
            await_queries(start_queries(*streams))


def await_queries(queries: Queries) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()


def _read_parquet_stream(
    input_path: str, template_df: DataFrame, bytes_per_batch: int
) -> DataFrame:
    storage.make_folder(template_df.sparkSession, input_path)
    reader = template_df.sparkSession.readStream.option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.schema(template_df.schema).parquet(
        input_path, recursiveFileLookup=True
    )


def _split_into_batches(
    rows: DataFrame, arrived_at: str, waves: int, folder: str
) -> dict[str, str]:
    arrival_micros = F.unix_micros(named(arrived_at).cast("timestamp"))
    quantiles = [wave / waves for wave in range(1, waves + 1)]
    upper_bounds = (
        rows.select(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
        or []
    )
    wave = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return _split(rows, F.coalesce(wave, F.lit(0)), folder, "0")


def _split(
    rows: DataFrame, partition_col: Column, folder: str, empty_partition: str
) -> dict[str, str]:
    """Write one folder per partition value, in one pass with no shuffle, and return their paths."""
    rows.withColumn("dq_piece", partition_col).write.partitionBy("dq_piece").parquet(
        folder
    )
    partition_paths = {
        name.removeprefix("dq_piece="): f"{folder}/{name}"
        for name in storage.list_names(rows.sparkSession, folder)
        if name.startswith("dq_piece=")
    }
    if not partition_paths:
        partition_paths[empty_partition] = f"{folder}/empty"
        rows.write.parquet(partition_paths[empty_partition])
    return partition_paths
