"""Read and write CSV reports that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def write_report(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with the DataFrame as CSV with a header, one file per partition.

    Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved.
    """
    df.write.csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def report_reader(spark: SparkSession, separator: str = ",") -> DataFrameReader:
    """Return a CSV reader that preserves nulls, empty strings, quotes and line breaks."""
    # With the default nullValue, Spark would also read a quoted empty string as null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        header=True,
        sep=separator,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
    )


def read_report(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    """Read a CSV report using the given DDL schema."""
    return report_reader(spark).schema(schema_ddl).csv(folder)
