"""Incrementally load a CSV feed into a typed table, ingesting each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.operators.csv_files import CsvFiles, parse_records
from plumbline.sources.load_log import LoadLog, ensure_definition_unchanged


class TypedFeed:
    """A typed table with a quarantine for records that do not match its schema.

    Each load commits its records and file names together, so restarts and redelivered files do
    not create duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.schema = StructType.fromDDL(schema)
        ensure_definition_unchanged(spark, folder, self.schema.jsonValue())
        self._log = LoadLog(spark, folder)

    def load(self, lines: DataFrame) -> None:
        """Load new files from a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
        files = CsvFiles.of_lines(lines)
        if len(self._log):
            files = files.without(self._log.read("files"))
            if not files.file_count:
                return
        valid_df, rejected_df = parse_records(files, self.schema)
        self._log.append(
            f"load-{len(self._log)}",
            records=valid_df,
            quarantine=rejected_df,
            files=files.headers.select("file_name"),
        )

    def records(self) -> DataFrame:
        """Return the typed records with their source ``file_name`` and ``line_no``."""
        return self._log.read("records")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the rejection reason in ``problem``."""
        return self._log.read("quarantine")
