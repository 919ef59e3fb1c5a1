"""Read and append to SQL tables in the session catalog or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds extra Spark JDBC options, such as ``user``.

    Unless ``connections`` is 1, reads require ``split_on`` or ``predicates``. ``split_on`` is a
    numeric, date or timestamp partition column whose range is divided among ``connections`` tasks.
    ``predicates`` are conditions in the database's SQL dialect; each row must match exactly one.
    The URL and options may contain credentials, so they are excluded from ``repr``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: str | None = None
    connections: int = 8
    predicates: Sequence[str] = ()


def read_table(
    spark: SparkSession, table: str, database: Database | None = None
) -> DataFrame:
    """Read a full table from the session catalog, or over JDBC if ``database`` is given."""
    if database is None:
        return spark.table(table)

    def read_jdbc(**options: object) -> DataFrame:
        reader = spark.read.format("jdbc").options(url=database.url, fetchsize=10_000)
        return reader.options(**database.options).options(**options).load()

    if database.predicates:
        options = {"fetchsize": "10000", **database.options}
        partitioned_df = spark.read.jdbc(
            database.url,
            table,
            predicates=list(database.predicates),
            properties=options,
        )
        return partitioned_df.coalesce(database.connections)
    if database.connections == 1:
        return read_jdbc(dbtable=table)
    if database.split_on is None:
        raise ValueError(
            "split the table on a column or by predicates, or ask for one connection"
        )
    partition_col = database.split_on
    min_value, max_value = read_jdbc(
        query=f"SELECT min({partition_col}) AS lo, max({partition_col}) AS hi FROM {table}"
    ).first()
    if min_value is None:
        return read_jdbc(dbtable=table)
    bounds = [
        value if hasattr(value, "isoformat") else int(value)
        for value in (min_value, max_value)
    ]
    return read_jdbc(
        dbtable=table,
        partitionColumn=partition_col,
        lowerBound=bounds[0],
        upperBound=bounds[1],
        numPartitions=database.connections,
    )


def append_to_table(
    df: DataFrame, table: str, database: Database | None = None
) -> None:
    """Append rows to a table, creating it if it does not exist."""
    if database is None:
        df.write.saveAsTable(table, mode="append")
    else:
        options = {"numPartitions": str(database.connections), **database.options}
        df.write.jdbc(database.url, table, mode="append", properties=options)
