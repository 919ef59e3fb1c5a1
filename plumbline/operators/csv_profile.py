"""Profiling, type inference and schema drift detection for any number of CSV files in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.csv_cells import FLOAT_PATTERN, infer_cell_type, present
from plumbline.functions.file_names import delivery_path, feed_name, source_name
from plumbline.functions.keys import DIGEST_BYTES
from plumbline.operators.csv_files import CsvFiles

KINDS = ("bigint", "double", "boolean", "text")
KIND_COUNTS = tuple(f"{kind}_cells" for kind in KINDS)
MAX_EXACT_DOUBLE_INT = 1 << 53
PROFILE_COLUMNS = ("null_count", "unique_count", "data_type", "min", "max")

# Infer a column's type from its per-type cell counts: the first that fits all non-missing cells.
DATA_TYPE_SQL = """
    CASE
        WHEN text_cells > 0 THEN 'string'
        WHEN boolean_cells > 0 THEN IF(bigint_cells + double_cells = 0, 'boolean', 'string')
        WHEN double_cells > 0 THEN 'double'
        WHEN bigint_cells > 0 THEN 'bigint'
        ELSE 'string'
    END
"""


def profile_files(files: CsvFiles) -> DataFrame:
    """Profile each file separately, returning one row per ``source_name`` and header ``position``.

    ``data_type`` is the first of bigint, double and boolean that fits all non-missing cells, else
    string. Values are compared in that type, so ``007`` equals ``7`` and ``TRUE`` equals ``true``.
    """
    keys = ["_delivery", "position"]
    delivery_id = F.xxhash64(delivery_path())
    counts = _count_distinct_by_type(files.cells(_delivery=delivery_id), keys)
    columns_df = files.columns().select(
        delivery_id.alias("_delivery"),
        source_name().alias("source_name"),
        "position",
        "column",
    )
    profile = _with_profile(
        columns_df.distinct().join(counts, keys, "left"), rows="cells"
    )
    return profile.select("source_name", "position", "column", *PROFILE_COLUMNS)


def profile_feeds(files: CsvFiles) -> DataFrame:
    """Profile all files of a feed as one dataset, matching columns by exact header name.

    If a file lacks a column, that column counts as null for all of the file's records.
    """
    keys = ["feed", "column"]
    counts = _count_distinct_by_type(feed_cells(files), keys)
    columns_df = (
        files.columns()
        .filter("first_of_name")
        .groupBy(feed_name().alias("feed"), "column")
        .agg(F.count_distinct(delivery_path()).alias("file_count"))
    )
    record_count = F.coalesce(
        F.sum("records").over(Window.partitionBy("feed")), F.lit(0)
    )
    joined = columns_df.join(counts, keys, "left").withColumn(
        "record_count", record_count
    )
    profile = _with_profile(joined, rows="record_count")
    return profile.select(*keys, "file_count", "record_count", *PROFILE_COLUMNS)


def feed_cells(files: CsvFiles) -> DataFrame:
    """Return cells with their ``feed`` and ``column``, keeping the first of duplicate columns."""
    first_names_sql = (
        "transform(names, (name, i) -> IF(array_position(names, name) > i, name, NULL))"
    )
    cells_df = files.cells(feed=feed_name(), _names=F.expr(first_names_sql))
    return cells_df.withColumn("column", F.expr("_names[position - 1]")).filter(
        "`column` IS NOT NULL"
    )


def cell_types(files: CsvFiles) -> DataFrame:
    """Count cells by inferred type per file and column, and find the first line with plain text."""
    keys = ["file_name", "position"]
    counts = _classify_cells(files.cells()).groupBy(*keys)
    counts = counts.agg(
        F.expr("count_if(kind IS NULL) AS missing_cells"),
        *_kind_counts("weight"),
        F.expr("min(IF(kind = 'text', line_no, NULL)) AS first_text_line"),
    )
    columns_df = files.columns().select(*keys, "column")
    return columns_df.join(counts, keys, "left").fillna(
        0, ["missing_cells", *KIND_COUNTS]
    )


def schema_drift(files: CsvFiles) -> DataFrame:
    """Find columns ``added``, ``removed``, ``retyped`` or ``moved`` since a feed's prior file."""
    keys = ["delivery", "position"]
    grouped_cells = _classify_cells(files.cells(delivery=delivery_path())).groupBy(
        *keys
    )
    schemas_df = (
        files.columns()
        .filter("first_of_name")
        .withColumn("delivery", delivery_path())
        .join(grouped_cells.agg(*_kind_counts("weight")), keys, "left")
        .selectExpr(*keys, "`column`", f"{DATA_TYPE_SQL} AS type")
    )

    # This window runs over one row per file, not per line.
    window = Window.partitionBy("feed").orderBy(
        F.substring_index("delivery", "/", -1), "delivery"
    )
    file_sequence = (
        files.headers.select(
            feed_name().alias("feed"), delivery_path().alias("delivery")
        )
        .distinct()
        .withColumn("last", F.lag("delivery").over(window))
        .withColumn("next", F.lead("delivery").over(window))
    )
    # Emit each file twice: as the new schema in its own comparison and the old one in the next.
    stacked_df = schemas_df.join(file_sequence, "delivery").selectExpr(
        "*",
        "stack(2, delivery, last, true, next, delivery, false) AS (file_name, previous_file, new)",
    )
    diff_df = (
        stacked_df.filter("file_name IS NOT NULL AND previous_file IS NOT NULL")
        .groupBy("feed", "file_name", "previous_file", "column")
        .agg(
            F.expr("max(position) FILTER (WHERE NOT new) AS old_position"),
            F.expr("max(position) FILTER (WHERE new) AS new_position"),
            F.expr("max(type) FILTER (WHERE NOT new) AS old_type"),
            F.expr("max(type) FILTER (WHERE new) AS new_type"),
        )
    )
    change = F.expr(
        "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'"
        " WHEN old_type != new_type THEN 'retyped'"
        " WHEN old_position != new_position THEN 'moved' END"
    )
    names = diff_df.columns
    return diff_df.filter(change.isNotNull()).select(
        *names[:4], change.alias("change"), *names[4:]
    )


def _classify_cells(cells_df: DataFrame) -> DataFrame:
    """Normalize missing cells to null and add the inferred type of the others as ``kind``."""
    text = F.col("text")
    return cells_df.withColumn("text", present(text)).withColumn(
        "kind", infer_cell_type(text)
    )


def _kind_counts(weight_col: str) -> list[Column]:
    return [
        F.expr(f"sum(IF(kind = '{kind}', {weight_col}, 0)) AS {kind}_cells")
        for kind in KINDS
    ]


def _count_distinct_by_type(cells_df: DataFrame, keys: list[str]) -> DataFrame:
    """Count a column's distinct values under each candidate data type.

    Cells are pre-aggregated by text, so each distinct string is parsed once. Long non-numeric
    strings are hashed before the shuffle. Strings that parse to the same number are then merged.
    """
    text = F.col("text")
    should_hash = (F.octet_length(text) > DIGEST_BYTES) & ~text.rlike(
        rf"\A(?:{FLOAT_PATTERN})\z"
    )
    text_key = F.when(should_hash, F.concat(F.lit("x"), F.sha2(text, 256))).otherwise(
        text
    )
    text_counts = cells_df.groupBy(*keys, text_key.alias("text")).agg(
        F.expr("sum(weight) AS cells"),
        F.expr("sum(IF(position = 1, weight, 0)) AS records"),
    )
    parsed_df = _classify_cells(text_counts.filter("cells > 0")).selectExpr(
        "*",
        "CASE WHEN kind = 'boolean' THEN double(try_cast(text AS BOOLEAN))"
        " WHEN kind != 'text' THEN try_cast(text AS DOUBLE) + 0.0D END AS number",
    )
    # Distinct large integers can round to the same double. Give each an extra row with its exact
    # value and null counts, so it is counted as distinct without inflating the totals.
    is_large_int = f"kind = 'bigint' AND abs(number) >= {MAX_EXACT_DOUBLE_INT}"
    variants = f"IF({is_large_int}, array(NULL, try_cast(text AS BIGINT)), array(bigint(NULL)))"
    masked_cols = {
        n: F.when(F.isnull("huge"), F.col(n)) for n in ("kind", "cells", "records")
    }
    sum_cols = ["cells", "records", "texts", *KIND_COUNTS]
    return (
        parsed_df.selectExpr("*", f"explode({variants}) AS huge")
        .withColumns(masked_cols)
        .groupBy(*keys, "number", "huge")
        .agg(
            *_kind_counts("cells"),
            F.sum("cells").alias("cells"),
            F.sum("records").alias("records"),
            F.count("kind").alias("texts"),
        )
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.expr(
                f"count_if(huge IS NOT NULL OR abs(number) < {MAX_EXACT_DOUBLE_INT}) AS wholes"
            ),
            F.expr("count_if(huge IS NULL AND number IS NOT NULL) AS numbers"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )


def _with_profile(counts: DataFrame, rows: str) -> DataFrame:
    """Add ``PROFILE_COLUMNS``. The input counts are null for a column with no records."""
    return counts.withColumn("data_type", F.expr(DATA_TYPE_SQL)).selectExpr(
        "*",
        f"coalesce({rows}, 0) - coalesce({' + '.join(KIND_COUNTS)}, 0) AS null_count",
        "coalesce(CASE data_type WHEN 'string' THEN texts WHEN 'bigint' THEN wholes"
        " ELSE numbers END, 0) AS unique_count",
        "IF(data_type = 'string', NULL, low) AS min",
        "IF(data_type = 'string', NULL, high) AS max",
    )
