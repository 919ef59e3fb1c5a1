"""Resolve configured sources to DataFrames."""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import Source
from plumbline.functions.columns import quoted
from plumbline.functions.text import string_literal
from plumbline.runtime import run_in_parallel
from plumbline.sources import storage


def scratch_database_name(
    spark: SparkSession, prefix: str, suffix: str | None = None
) -> str:
    """Create a scratch database in the shared folder if needed and return its name.

    Without a suffix, every call creates a new database.
    """
    name = f"{prefix}_{suffix or uuid.uuid4().hex}"
    location = string_literal(storage.new_scratch_path(spark, "database"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location}")
    return name


class Catalog:
    """Resolve tables through the Spark session catalog."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table_name(self, database: str, table: str) -> str:
        """Return the qualified name of a configured table in the session catalog."""
        return f"{quoted(database)}.{quoted(table)}"

    def provide(self, *sql_texts: str | None) -> None:
        """Hook for registering the tables referenced in the given SQL with the session."""

    def extraction(self, source: Source) -> DataFrame:
        """Return the result of the source's unmodified SQL statement.

        ``DESCRIBE QUERY`` runs first to reject non-query commands, which Spark executes eagerly.
        """
        self.provide(source.statement)
        self.spark.sql(f"DESCRIBE QUERY {source.statement}")
        return self.spark.sql(source.statement)

    def base_table(self, source: Source) -> DataFrame:
        """Return the source's unfiltered base table."""
        return self.spark.table(self.table_name(source.database, source.table))


class FolderCatalog(Catalog):
    """A catalog that treats a folder of ``<table>.parquet`` files or folders as a warehouse.

    Statements, filters and rules access the tables as temporary views with unqualified names. A
    base table is registered as an external table in its configured database, whose name is suffixed
    with a hash of the folder and schema to avoid modifying a real database.
    """

    _registering = threading.Lock()
    _views_made: set[str] = set()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")
        self._read: dict[str, DataFrame] = {}
        self._registered: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._read:
            self._read[table] = self.spark.read.parquet(self.path(table))
        return self._read[table]

    def several(self, *tables: str) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, reading their schemas in parallel."""
        readers = [partial(self.__getitem__, table) for table in tables]
        return dict(zip(tables, run_in_parallel(self.spark, readers, workers=8)))

    def table_name(self, database: str, table: str) -> str:
        """Return the table's qualified name, registering the table on first use.

        If the table is not in the folder, the returned name does not resolve.
        """
        stored_name = self._stored_names.get(table.lower())
        schema = self[stored_name].schema if stored_name else None
        suffix = hashlib.sha256(f"{self.folder} {schema}".encode()).hexdigest()[:12]
        qualified_name = super().table_name(f"{database}_{suffix}", table)
        with self._registering:
            if stored_name and qualified_name not in self._registered:
                if self.spark.catalog.tableExists(qualified_name):
                    self.spark.catalog.refreshTable(qualified_name)
                else:
                    scratch_database_name(self.spark, database, suffix)
                    path = storage.qualify_path(self.spark, self.path(stored_name))
                    self.spark.catalog.createTable(
                        qualified_name, path, "parquet", schema
                    )
                self._registered.add(qualified_name)
        return qualified_name

    def provide(self, *sql_texts: str | None) -> None:
        """Register temporary views for the tables referenced in the given SQL.

        Stale views from other folders are dropped so they cannot mask a table missing here.
        """
        stored_names = self._stored_names
        tokens = set(re.findall(r"\w+", " ".join(filter(None, sql_texts)).lower()))
        tables = {
            name: self[stored_names[name]] for name in tokens & stored_names.keys()
        }
        with self._registering:
            for name in (tokens & self._views_made) - stored_names.keys():
                self.spark.catalog.dropTempView(name)
                self._views_made.remove(name)
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
                self._views_made.add(name)

    @cached_property
    def _stored_names(self) -> dict[str, str]:
        entries = storage.list_names(self.spark, self.folder)
        names = [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]
        return {name.lower(): name for name in names}
