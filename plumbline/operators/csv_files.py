"""Read CSV files with different layouts into a single DataFrame of lines.

Each line is joined to its file's header and split into cells, so a large file can span many
partitions and small files can share one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from plumbline.functions.csv_cells import (
    has_unclosed_quote,
    present,
    split_raw_cells,
    try_cast_cell,
    unquoted,
)
from plumbline.operators.cells import project_with_barrier
from plumbline.operators.joins import lookup_join, estimate_size_bytes
from plumbline.runtime import checkpoint_with_metrics
from plumbline.sources import drop_folder

BYTES_PER_NUMBER = 8


@dataclass(frozen=True)
class CsvFiles:
    """The lines of a set of CSV files, with a header table and its size metrics.

    ``headers`` holds each file's ``header`` line, column ``names``, column count (``width``)
    and, if the lines are numbered, the ``header_line`` number.
    """

    lines: DataFrame
    headers: DataFrame
    header_bytes: int
    file_count: int

    @classmethod
    def of_lines(cls, lines: DataFrame) -> CsvFiles:
        """Build from ``file_name``, ``line_no`` and ``line_text`` columns.

        The lowest-numbered line of each file is its header.
        """
        headers = lines.groupBy("file_name").agg(
            F.min_by("line_text", "line_no").alias("header"),
            F.min("line_no").alias("header_line"),
        )
        return cls._with_headers(lines, headers)

    @classmethod
    def read(cls, spark: SparkSession, path: drop_folder.Paths) -> CsvFiles:
        """Read files with one record per line in a single scan.

        Lines are not numbered, which is sufficient for profiling. A multiline quoted cell fails
        the scan, since it would otherwise be parsed incorrectly.
        """
        line = F.col("line_text")
        message = F.lit(
            " has a quoted cell that its line does not close; read it as multiline-csv"
        )
        guard = F.when(
            has_unclosed_quote(line), F.raise_error(F.concat("file_name", message))
        )
        lines = drop_folder.read_raw_lines(spark, path)
        validated_df = lines.select(
            "file_name", guard.otherwise(line).alias("line_text")
        )
        return cls._with_headers(validated_df, drop_folder.read_headers(spark, path))

    @classmethod
    def read_multiline(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Like ``read``, but support multiline cells. Each file is read by a single task."""
        records = drop_folder.read_raw_records(spark, path)
        return cls._with_headers(
            records.drop("_split"), drop_folder.extract_headers(records)
        )

    @classmethod
    def _with_headers(cls, lines: DataFrame, headers: DataFrame) -> CsvFiles:
        names = F.transform(split_raw_cells(F.col("header")), unquoted)
        parsed_df = headers.withColumn("names", names).withColumn(
            "width", F.size("names")
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            parsed_df, size=estimate_size_bytes(parsed_df), files=F.count("*")
        )
        return cls(lines, checkpointed_df, metrics["size"], metrics["files"])

    def without(self, files: DataFrame) -> CsvFiles:
        """Exclude the files whose ``file_name`` appears in ``files``."""
        return self._with_headers(
            self.lines, self.headers.join(files, "file_name", "left_anti")
        )

    @property
    def is_numbered(self) -> bool:
        return "line_no" in self.lines.columns

    def columns(self) -> DataFrame:
        """Return each header cell with its 1-based ``position`` and a first-occurrence flag."""
        cells_df = self.headers.select(
            "*", F.posexplode("names").alias("_index", "column")
        )
        return cells_df.selectExpr(
            "file_name",
            "_index + 1 AS position",
            "`column`",
            "array_position(names, `column`) = _index + 1 AS first_of_name",
        )

    def body(self, **header_exprs: Column) -> DataFrame:
        """Return the lines after each header, with their raw ``cells`` and the header's ``width``.

        ``header_exprs`` adds columns derived from ``headers``, evaluated once per file.
        """
        if not self.is_numbered:
            raise ValueError("this check needs numbered lines")
        split_df = self._cut({"header_line": F.col("header_line"), **header_exprs})
        return split_df.filter("line_no > header_line")

    def cells(self, **header_exprs: Column) -> DataFrame:
        """Return one row per record and header ``position``, with its ``text`` and ``weight``.

        Empty and overlong lines are dropped, and short lines are padded with nulls. The weight is
        1, with one exception: without line numbers a header is indistinguishable from a record
        with the same text, so it is retained and offset by a copy with weight -1.
        """
        lines = (
            self.body(**header_exprs) if self.is_numbered else self._cut(header_exprs)
        )
        lines = lines.withColumn("weight", F.lit(1))
        if not self.is_numbered:
            header = F.col("header")
            retraction = {
                "line_text": header,
                "cells": split_raw_cells(header),
                "weight": F.lit(-1),
            }
            lines = lines.union(
                self.headers.withColumns(header_exprs | retraction).select(
                    lines.columns
                )
            )
        padded = F.expr(
            "IF(line_text = '' OR size(cells) > width, NULL,"
            " concat(cells, array_repeat(CAST(NULL AS STRING), width - size(cells))))"
        )
        return lines.select(
            "*", F.posexplode(padded).alias("_index", "_raw")
        ).withColumns(
            {"position": F.col("_index") + 1, "text": unquoted(F.col("_raw"))}
        )

    def _cut(self, header_exprs: dict[str, Column]) -> DataFrame:
        """Join lines to their header metadata and split them into raw cells.

        The join key is a 64-bit hash of the file name, so a million files still fit in a broadcast.
        """
        header_cols = [expr.alias(name) for name, expr in header_exprs.items()]
        file_id = F.xxhash64("file_name").alias("_file")
        lookup = self.headers.select(file_id, "width", *header_cols)
        size = self.header_bytes
        if all(isinstance(field.dataType, NumericType) for field in lookup.schema):
            size = self.file_count * BYTES_PER_NUMBER * (len(lookup.columns) + 1)
        joined = lookup_join(
            self.lines.select("*", file_id), lookup, ["_file"], lookup_bytes=size
        )
        return joined.drop("_file").withColumn(
            "cells", split_raw_cells(F.col("line_text"))
        )


def malformed_lines(files: CsvFiles) -> DataFrame:
    """Return lines that are ``empty``, ``short`` or ``overlong`` relative to their header."""
    cell_counts = files.body().selectExpr(
        "*",
        "width AS expected_cells",
        "IF(line_text = '', 0, size(cells)) AS found_cells",
    )
    return cell_counts.filter("found_cells != expected_cells").selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "CASE WHEN found_cells = 0 THEN 'empty' WHEN found_cells < expected_cells THEN 'short'"
        " ELSE 'overlong' END AS problem",
        "expected_cells",
        "found_cells",
    )


def parse_records(files: CsvFiles, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse lines against ``schema`` and return the typed records and the rejected lines.

    Columns are matched by header name in any order. Absent columns and missing cells become null.
    A rejected line's ``problem`` is ``overlong`` or the first column that failed to cast.
    """
    indices = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in schema.names]
    )
    records = files.body(places=indices).filter("line_text != ''")
    text_cols = {field: f"_text_{index}" for index, field in enumerate(schema)}
    raw = {
        col: F.get("cells", F.col("places")[i])
        for i, col in enumerate(text_cols.values())
    }
    records = records.withColumns(raw)
    for transform in (unquoted, present):
        records = records.withColumns(
            {col: transform(F.col(col)) for col in text_cols.values()}
        )

    values = {
        field: try_cast_cell(F.col(col), field.dataType)
        for field, col in text_cols.items()
    }
    problem = F.when(F.size("cells") > F.col("width"), "overlong")
    for field, col in text_cols.items():
        problem = problem.when(F.isnotnull(col) & F.isnull(values[field]), field.name)
    record = F.struct(*[value.alias(field.name) for field, value in values.items()])
    parse_result = F.struct(problem.alias("problem"), record.alias("record"))
    parsed_df = project_with_barrier(
        records, parse_result, "file_name", "line_no", "line_text"
    )
    return (
        parsed_df.filter("problem IS NULL").select("file_name", "line_no", "record.*"),
        parsed_df.filter("problem IS NOT NULL").drop("record"),
    )
