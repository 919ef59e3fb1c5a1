"""Parquet tables with exactly-once loads that need no table format on the cluster.

A load writes one new part folder per table, then a small commit file. Readers see only committed
parts, so an interrupted load is never partially applied and a retry overwrites its uncommitted
parts. Each folder supports one writer at a time.

::

    <folder>/_loads/<part>-<load_id>
    <folder>/<table>/<part>/
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.config import ConfigError
from plumbline.runtime import run_in_parallel
from plumbline.sources import storage
from plumbline.sources.buckets import read_buckets, write_buckets


def ensure_definition_unchanged(
    spark: SparkSession, folder: str, definition: object
) -> None:
    """Save the definition on first use and reject changes, which would mix incompatible results."""
    file_name = "_definition.json"
    definition_json = json.dumps(definition, sort_keys=True)
    if not storage.exists(spark, f"{folder}/{file_name}"):
        storage.publish_text(spark, folder, file_name, definition_json)
    elif storage.read_text(spark, f"{folder}/{file_name}") != definition_json:
        raise ConfigError(
            f"{folder} holds results of other rules; start from a new folder"
        )


class LoadLog:
    """A set of append-only tables to which each load is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        file_names = storage.list_names(spark, f"{folder}/_loads")
        commit_files = [name for name in file_names if name[0].isdigit()]
        self._parts = {
            unquote(name.split("-", 1)[1]): part
            for part, name in enumerate(commit_files)
        }
        self._latest = {"schemas": {}, "notes": {}}
        if commit_files:
            self._latest = json.loads(
                storage.read_text(spark, f"{folder}/_loads/{commit_files[-1]}")
            )

    def __len__(self) -> int:
        return len(self._parts)

    def __contains__(self, load_id: str) -> bool:
        return load_id in self._parts

    def part_of(self, load_id: str) -> int:
        """Return the 0-based part number of a committed load."""
        return self._parts[load_id]

    @property
    def notes(self) -> dict:
        """The metadata stored with the latest commit."""
        return self._latest["notes"]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._latest["schemas"][table])

    def append(self, load_id: str, **tables: DataFrame) -> None:
        """Atomically append a load to the named tables. Skips already committed loads."""
        if load_id not in self:
            run_in_parallel(
                self.spark, [partial(self.write, *table) for table in tables.items()]
            )
            self.record(load_id, tables, {})

    def write(self, table: str, df: DataFrame, num_buckets: int = 1) -> None:
        """Write a table's next part, which is invisible to readers until its load is committed."""
        if num_buckets > 1:
            write_buckets(df, self.path(table, len(self)), num_buckets)
        else:
            df.write.parquet(self.path(table, len(self)), mode="overwrite")

    def record(
        self, load_id: str, tables: Mapping[str, DataFrame], metadata: dict
    ) -> None:
        """Commit a load, making its newly written parts visible to readers."""
        schemas = {table: df.schema.jsonValue() for table, df in tables.items()}
        commit = {"schemas": schemas, "notes": metadata}
        commit_file = f"{len(self):09d}-{quote(load_id, safe='')}"
        storage.publish_text(
            self.spark, f"{self.folder}/_loads", commit_file, json.dumps(commit)
        )
        self._parts[load_id], self._latest = len(self), commit

    def read(
        self, table: str, parts: Sequence[int] | None = None, num_buckets: int = 1
    ) -> DataFrame:
        """Read the given parts of a table, or all committed parts by default."""
        if not self._parts:
            raise FileNotFoundError(f"nothing has been loaded into {self.folder}")
        parts = range(len(self)) if parts is None else parts
        if num_buckets > 1:
            part_names = ",".join(f"{part:09d}" for part in parts)
            pattern = f"{storage.escape_glob(self.folder)}/{table}/{{{part_names}}}"
            return read_buckets(self.spark, pattern, self.schema(table), num_buckets)
        paths = [storage.escape_glob(self.path(table, part)) for part in parts]
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def latest(self, table: str) -> DataFrame:
        """Read the rows written by the latest committed load."""
        return self.read(table, [len(self) - 1])

    def path(self, table: str, part: int) -> str:
        return f"{self.folder}/{table}/{part:09d}"
