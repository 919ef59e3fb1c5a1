"""Read delivered files as (``file_name``, ``line_no``, ``line_text``) rows and write them back.

Files are read as text, so Spark can split a large file across tasks and read any number of
schemas in one scan. A delivery is either a single file ``name.csv`` or, as written by distributed
tools, a folder ``name.csv`` of ``part-*`` files that each start with the header.

Spark ignores files whose names start with ``_`` or ``.``, so finding one raises an error. Such
deliveries are stored with a ``~`` prefix, which is stripped from the reported name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.csv_cells import split_raw_cells
from plumbline.functions.file_names import delivery_path
from plumbline.operators.joins import lookup_join, materialize_with_size
from plumbline.runtime import (
    checkpoint,
    default_settings,
    run_in_parallel,
    create_small_df,
)
from plumbline.sources import storage
from plumbline.sources.reports import report_reader

BYTES_PER_FILE = 128 << 20
RAW_LINES_SCHEMA = "file_name string, _split bigint, line_text string"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
# Stop Spark from probing glob paths for streaming sink metadata and warning when that fails.
IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

Paths = str | Sequence[str]


def escape_file_name(name: str) -> str:
    """Escape a file name so Spark does not treat it as hidden. ``_file_name`` reverses this."""
    return f"~{name}" if re.match("~*[_.]", name) else name


def _file_name(uri: Column | str = "_metadata.file_path") -> Column:
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    unescaped = F.regexp_replace(path, r"/~(?=~*[_.][^/]*(?:/part-[^/]*)?\z)", "/")
    return (
        F.when(F.contains(uri, F.lit("/~")), unescaped)
        .otherwise(path)
        .alias("file_name")
    )


def read_raw_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read lines from a folder's ``*.csv`` files, a glob pattern or a list of paths.

    A glob may match nothing and a folder may be empty. Any other path must exist.
    """
    if not (patterns := _resolve_patterns(spark, path)):
        return create_small_df(spark, [], RAW_LINES_SCHEMA)
    with default_settings(spark, IGNORE_SINK_METADATA_SETTINGS):
        return _with_file_metadata(
            spark.read.options(**STRICT_READ_OPTIONS).text(patterns)
        )


def read_headers(spark: SparkSession, path: Paths) -> DataFrame:
    """Return each file's ``header``, reading only its first line on the executors.

    Falls back to a Spark scan if PyArrow does not support the file system or compression codec.
    """
    if patterns := _resolve_patterns(spark, path):
        with default_settings(spark, IGNORE_SINK_METADATA_SETTINGS):
            files_df = spark.read.load(patterns, "binaryFile").selectExpr(
                "_metadata.file_path AS uri"
            )
        header_reader = _make_header_reader()
        sample_batches = files_df.limit(1).toArrow().to_batches()
        try:
            list(header_reader(sample_batches))
        except (OSError, pa.ArrowException):
            pass
        else:
            headers_df = files_df.mapInArrow(
                header_reader, "uri string, line binary"
            ).filter("line IS NOT NULL")
            header_text = F.validate_utf8(F.col("line").cast("string"))
            return headers_df.select(_file_name("uri"), header_text.alias("header"))
    return extract_headers(read_raw_lines(spark, path))


def _make_header_reader() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package."""

    def read_first_line(uri: str) -> bytes | None:
        if uri.endswith((".deflate", ".lz4", ".snappy")):
            raise OSError(f"{uri} is compressed in Hadoop's own framing")
        fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with fs.open_input_stream(path) as stream:
            chunks = [stream.read(1 << 16).removeprefix(b"\xef\xbb\xbf")]
            while chunks[-1] and not re.search(b"[\r\n]", chunks[-1]):
                chunks.append(stream.read(1 << 16))
        return re.match(b"[^\r\n]*", b"".join(chunks))[0] if chunks[0] else None

    def append_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(
                map(read_first_line, batch["uri"].to_pylist()), pa.binary()
            )
            yield batch.append_column("line", lines)

    return append_first_lines


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files as one row per record, with the schema of ``read_raw_lines``.

    Quoted line breaks make these files non-splittable, so each file is read by a single task.
    Trailing empty cells are treated as missing.
    """
    max_columns = (
        read_headers(spark, path)
        .select(F.max(F.size(split_raw_cells(F.col("header")))))
        .first()[0]
    )
    if max_columns is None:
        return create_small_df(spark, [], RAW_LINES_SCHEMA)
    # Add one column beyond the widest header so records with extra cells can be detected.
    schema = ", ".join(f"cell_{index} string" for index in range(max_columns + 1))
    reader = report_reader(spark).options(
        header=False, mode="PERMISSIVE", **STRICT_READ_OPTIONS
    )
    with default_settings(spark, IGNORE_SINK_METADATA_SETTINGS):
        records_df = reader.csv(_resolve_patterns(spark, path), schema)
    quote = F.lit('"')
    quoted_cells = [
        F.concat(quote, F.replace(c, quote, F.lit('""')), quote)
        for c in records_df.columns
    ]
    line = F.rtrim(F.array_join(F.array(*quoted_cells), ",", ""), F.lit(","))
    # Keep a record of empty cells distinct from a blank line, which does not count as a record.
    return _with_file_metadata(
        records_df, F.coalesce(F.nullif(line, F.lit("")), F.lit('""'))
    )


def _resolve_patterns(spark: SparkSession, path: Paths) -> list[str]:
    """Return the glob patterns to pass to a Spark reader, or an empty list if no file matches."""
    if not isinstance(path, str):
        return [storage.escape_glob(file_path) for file_path in path]
    if not any(glob_char in path for glob_char in "*?[{"):
        if not storage.exists(spark, path):
            raise FileNotFoundError(path)
        if storage.is_folder(spark, path) and not path.rstrip("/").endswith(".csv"):
            path = f"{path.rstrip('/')}/*.csv"
    reject_hidden_files(spark, path)
    pattern_with_escaped_names = re.sub("/(?=[_.][^/]*$)", "/{,~}", path)
    return (
        [pattern_with_escaped_names]
        if storage.has_glob_match(spark, pattern_with_escaped_names)
        else []
    )


def reject_hidden_files(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` if the pattern matches a hidden file that Spark would silently skip."""
    if hidden_path := storage.find_first_match(spark, pattern, "[_.]*"):
        raise ValueError(f"Spark cannot read {hidden_path}; put a ~ before its name")


def watch_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the delivery ``path`` of each ``*.csv`` file moved into the folder."""
    # By default, the file source skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    files_df = reader.load(
        f"{folder.rstrip('/')}/*.csv",
        "binaryFile",
        LISTING_SCHEMA,
        **STRICT_READ_OPTIONS,
    )
    return files_df.select(delivery_path("path").alias("path"))


def _with_file_metadata(df: DataFrame, line_col: Column | str = "value") -> DataFrame:
    return df.select(
        _file_name(),
        F.col("_metadata.file_block_start").alias("_split"),
        F.validate_utf8(line_col).alias("line_text"),
    )


def extract_headers(raw_lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file's first split as its ``header``."""
    return (
        raw_lines_df.filter("_split = 0")
        .withColumn("_order", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line_text", "_order").alias("header"))
    )


def add_line_numbers(raw_lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per delivery without shuffling the delivery into one partition.

    Row IDs are consecutive within a split, so a line number is the ID plus a per-split offset. A
    multipart delivery is numbered as one logical file, with its repeated headers dropped.
    """
    indexed_df = checkpoint(
        raw_lines_df.withColumn("_order", F.monotonically_increasing_id())
    )
    delivery_window = Window.partitionBy(delivery_path()).orderBy("file_name", "_split")
    has_repeated_header = (F.col("_split") == 0) & (
        F.row_number().over(delivery_window) > 1
    )
    offsets_df = (
        indexed_df.groupBy("file_name", "_split")
        .agg(F.count("*").alias("_lines"), F.max("_order").alias("_last"))
        .withColumn("_lines", F.col("_lines") - has_repeated_header.cast("int"))
        .withColumn("_through", F.sum("_lines").over(delivery_window))
        .withColumn("_delivery", delivery_path())
    )
    return (
        lookup_join(indexed_df, offsets_df, ["file_name", "_split"])
        .filter("_order > _last - _lines")
        .selectExpr(
            "_delivery AS file_name",
            "_order - _last + _through AS line_no",
            "line_text",
        )
    )


def restore_files(
    lines_df: DataFrame, folder: str, bytes_per_file: int = BYTES_PER_FILE
) -> list[str]:
    """Rebuild the source files from archived lines and return their escaped names.

    A file larger than ``bytes_per_file`` becomes a folder of part files, written in parallel.
    """
    spark = lines_df.sparkSession
    staging_folder = f"{folder}/_staging"
    (
        _split_into_parts(lines_df, bytes_per_file)
        .repartition("file_name", "_part")
        .sortWithinPartitions("file_name", "_part", "line_no")
        .selectExpr("file_name", "_part AS part", "line_text")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(staging_folder, compression="none")
    )
    staged_paths = {
        escape_file_name(
            unquote(name.removeprefix("file_name="))
        ): f"{staging_folder}/{name}"
        for name in storage.list_names(spark, staging_folder)
        if name.startswith("file_name=")
    }
    if unsafe_names := [name for name in staged_paths if "/" in name]:
        raise ValueError(f"not plain file names: {unsafe_names}")
    move_tasks = [
        partial(_move_staged_output, spark, staged_paths[name], f"{folder}/{name}")
        for name in staged_paths
    ]
    run_in_parallel(spark, move_tasks, workers=16)
    return sorted(staged_paths)


def _split_into_parts(lines_df: DataFrame, bytes_per_file: int) -> DataFrame:
    """Assign lines to consecutive parts and repeat the header in every part after the first."""
    file_stats_df, size_bytes = materialize_with_size(
        lines_df.groupBy("file_name").agg(
            F.min("line_no").alias("_first"),
            F.max("line_no").alias("_last"),
            F.min_by("line_text", "line_no").alias("_header"),
            F.ceil(F.sum(F.octet_length("line_text") + 1) / bytes_per_file).alias(
                "_parts"
            ),
        )
    )
    part_lines_df = lookup_join(
        lines_df, file_stats_df.drop("_header"), ["file_name"], lookup_bytes=size_bytes
    ).selectExpr(
        "file_name",
        "floor((line_no - _first) / (_last - _first + 1) * _parts) AS _part",
        "line_no",
        "line_text",
    )
    headers_df = file_stats_df.filter("_parts > 1").selectExpr(
        "file_name",
        "explode(sequence(1L, _parts - 1)) AS _part",
        "_first AS line_no",
        "_header AS line_text",
    )
    return part_lines_df.unionByName(headers_df)


def _move_staged_output(spark: SparkSession, staged: str, target: str) -> None:
    part_paths = {
        int(part.removeprefix("part=")): f"{staged}/{part}/{name}"
        for part in storage.list_names(spark, staged)
        for name in storage.list_names(spark, f"{staged}/{part}")
        if name.startswith("part-")
    }
    if len(part_paths) == 1:
        storage.move(spark, part_paths[0], target)
        return
    storage.make_folder(spark, f"{staged}/whole")
    for part, path in part_paths.items():
        storage.move(spark, path, f"{staged}/whole/part-{part:06d}")
    storage.move(spark, f"{staged}/whole", target)
