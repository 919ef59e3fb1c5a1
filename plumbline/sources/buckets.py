"""Parquet folders bucketed by a hash column to avoid shuffles when joining or grouping on it.

Spark tracks bucketing only in its catalog, so a folder is temporarily registered as an external
table while it is written or opened. Dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.functions.text import string_literal
from plumbline.sources import storage
from plumbline.sources.catalog import scratch_database_name

HASH_COLUMN = "_hash"


def write_buckets(df: DataFrame, folder: str, num_buckets: int) -> None:
    """Overwrite a folder with bucketed Parquet data.

    Writes one file per bucket if the input partitioning matches the bucketing.
    """
    spark = df.sparkSession
    with _temp_table_name(spark) as name:
        writer = df.write.bucketBy(num_buckets, HASH_COLUMN)
        writer.saveAsTable(
            name, "parquet", "overwrite", path=storage.qualify_path(spark, folder)
        )


def read_buckets(
    spark: SparkSession, pattern: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read the folders matching a glob as one table. Each must have ``num_buckets`` buckets."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({HASH_COLUMN}) INTO {num_buckets} BUCKETS"
            f" LOCATION {string_literal(storage.qualify_path(spark, pattern))}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"{scratch_database_name(spark, 'plumbline', 'buckets')}.folder_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
