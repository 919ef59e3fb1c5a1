"""Profiling job: compute column profiles for files or tables and store the results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.csv_files import CsvFiles
from plumbline.operators.csv_profile import profile_files
from plumbline.operators.profile import PROFILE_SCHEMA, profile_tables
from plumbline.runtime import run_in_parallel
from plumbline.sources.sql_tables import Database, append_to_table, read_table

CSV_READERS = {"csv": CsvFiles.read, "multiline-csv": CsvFiles.read_multiline}
SOURCE_KINDS = (*CSV_READERS, "parquet", "sql")
TARGET_KINDS = ("folder", "sql")


def run_profile(
    spark: SparkSession,
    source_kind: str,
    source: str | Sequence[str],
    target_kind: str,
    target: str,
    *,
    source_database: Database | None = None,
    target_database: Database | None = None,
) -> None:
    """Profile a source and store the result, tagged with ``source_name``.

    A ``csv`` source is a folder, file or glob pattern; use ``multiline-csv`` if fields contain line
    breaks. A ``parquet`` source is a table path and a ``sql`` source is a table name; both accept
    lists. A ``folder`` target is overwritten, with one partition per source. A ``sql`` target is
    appended to. SQL tables are resolved in the session catalog unless a database is given.
    """
    if target_kind not in TARGET_KINDS:
        raise ValueError(
            f"the target kind must be one of {TARGET_KINDS}, not {target_kind!r}"
        )
    profile_df = profile_source(spark, source_kind, source, source_database)
    if target_kind == "sql":
        append_to_table(profile_df, target, target_database)
    else:
        write_profile_parts(profile_df, target)


def profile_source(
    spark: SparkSession,
    kind: str,
    source: str | Sequence[str],
    database: Database | None = None,
) -> DataFrame:
    """Return a source's profile in ``PROFILE_SCHEMA`` without storing it."""
    sources = [source] if isinstance(source, str) else list(source)
    if kind in CSV_READERS:
        if len(sources) != 1:
            raise ValueError("give one folder, file or pattern, such as {a,b}.csv")
        return profile_files(CSV_READERS[kind](spark, sources[0]))
    if kind == "parquet":
        names = [
            path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
            for path in sources
        ]
        readers = [partial(spark.read.parquet, path) for path in sources]
    elif kind == "sql":
        names = [name.rsplit(".", 1)[-1].strip('`"') for name in sources]
        readers = [partial(read_table, spark, name, database) for name in sources]
    else:
        raise ValueError(f"the source kind must be one of {SOURCE_KINDS}, not {kind!r}")
    names_unique = len(set(names)) == len(names)
    return profile_tables(
        dict(zip(names if names_unique else sources, run_in_parallel(spark, readers)))
    )


def write_profile_parts(profile_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with one Parquet file per source and one row per profiled column."""
    sorted_df = profile_df.repartition("source_name").sortWithinPartitions(
        "source_name", "position"
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy="source_name")


def read_profile_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the profiles from a ``folder`` target."""
    profile_df = spark.read.schema(PROFILE_SCHEMA).parquet(folder)
    return profile_df.select("source_name", *profile_df.drop("source_name").columns)
