"""Profile files as they arrive in a drop folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators.csv_files import CsvFiles
from plumbline.operators.csv_profile import profile_files
from plumbline.operators.profile import PROFILE_SCHEMA
from plumbline.runtime import collect_small, create_small_df
from plumbline.sources.drop_folder import reject_hidden_files, watch_drop_folder
from plumbline.sources.load_log import LoadLog
from plumbline.streaming.batches import start_foreach_batch

FILES_PER_BATCH = 10_000


class FileProfiler:
    """Appends the profile of each new CSV file to a table exactly once.

    Deliveries must be moved into the watched folder atomically. A backlog is processed in
    micro-batches, and a multipart delivery is profiled in full by the first batch that sees any of
    its parts. Retrying a batch after a restart does not append duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = LoadLog(spark, folder)

    def start(
        self,
        watched_folder: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Profile new files and stop, or keep polling if ``every`` sets a trigger interval."""
        reject_hidden_files(self.spark, f"{watched_folder}/*.csv")
        stream_df = watch_drop_folder(self.spark, watched_folder, files_per_batch)
        return start_foreach_batch(
            stream_df, self.folder, partial(self._add, watched_folder), every
        )

    def profiles(self) -> DataFrame:
        """Return one row per profiled file and column."""
        if not len(self._log):
            return create_small_df(self.spark, [], PROFILE_SCHEMA)
        return self._log.read("profiles")

    def _add(self, watched_folder: str, load_id: str, batch_df: DataFrame) -> None:
        reject_hidden_files(self.spark, f"{watched_folder}/*.csv")
        if load_id in self._log:
            return
        new_paths_df = (
            batch_df.subtract(self._log.read("seen"))
            if len(self._log)
            else batch_df.distinct()
        )
        if paths := collect_small(new_paths_df, "files in one batch"):
            profiles_df = profile_files(
                CsvFiles.read(self.spark, [path for (path,) in paths])
            )
            seen_paths_df = create_small_df(self.spark, paths, "path string").coalesce(
                1
            )
            self._log.append(load_id, profiles=profiles_df, seen=seen_paths_df)
