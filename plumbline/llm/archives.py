"""Convert folders of legacy ARC files to WARC, and read WARC files as a DataFrame.

Tasks stream whole files record by record. Only digests and IDs are shuffled, never payloads.
Folders must be on a file system that the executors can access through PyArrow: a shared mount,
HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.llm.arc import ArcReader
from plumbline.llm.warc import WarcRecord, from_arc, read_warc_records
from plumbline.operators.joins import lookup_join
from plumbline.runtime import checkpoint, create_small_df
from plumbline.sources.storage import make_folder, qualify_path

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, truncated boolean, http_head string, "
    "payload_bytes long, payload binary"
)
MANIFEST_SCHEMA = (
    "archive string, converted_to string, records long, revisits long, truncated long, "
    "skipped_bytes long"
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_ROW_OVERHEAD = 1024


@dataclass(frozen=True)
class ArchiveFolder:
    """A folder whose files can be streamed from inside a task."""

    uri: str

    def sizes(self, extension: str) -> dict[str, int]:
        """Recursively find ``extension`` files, gzipped or not, and map relative paths to sizes."""
        fs, root = FileSystem.from_uri(self.uri)
        return {
            posixpath.relpath(entry.path, root): entry.size
            for entry in fs.get_file_info(FileSelector(root, recursive=True))
            if entry.is_file
            and entry.path.lower().endswith((extension, f"{extension}.gz"))
        }

    def read(self, name: str) -> BinaryIO:
        """Open a file as a binary stream, decompressing it if it is gzipped."""
        fs, root = FileSystem.from_uri(self.uri)
        compression = "gzip" if name.lower().endswith(".gz") else None
        return io.BufferedReader(
            fs.open_input_stream(f"{root}/{name}", compression), 1 << 20
        )

    def write(
        self, name: str, records: Iterable[bytes], compression_level: int
    ) -> None:
        """Write each record as its own gzip member, so that readers can seek to it.

        Output goes to a temporary file that is renamed on completion, so task failures and
        duplicate attempts are safe.
        """
        fs, root = FileSystem.from_uri(self.uri)
        path = f"{root}/{name}"
        fs.create_dir(posixpath.dirname(path))
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in records:
                stream.write(
                    zlib.compress(record, compression_level, zlib.MAX_WBITS | 16)
                )
        fs.move(temp_path, path)


def resolve_archive_folder(spark: SparkSession, folder: str) -> ArchiveFolder:
    """Resolve a path the way Spark does and return it as an ``ArchiveFolder``."""
    uri = re.sub("^s3[an]:", "s3:", qualify_path(spark, folder))
    return ArchiveFolder(quote(uri, safe=":/@"))


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``<name>.warc.gz`` for each ARC file under ``source``, and return a row per file.

    Untruncated responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated
    across files: the one with the lowest ``precedence`` keeps its payload, and the others become
    revisit records that refer to it. ``precedence`` may use any ``RECORD_SCHEMA`` column except the
    payload, and defaults to the date. Nulls sort last, and ties go to the lowest record ID.

    Empty payloads and duplicate records get no special handling. A record cut off by the end of the
    file is marked as truncated, and malformed lines are counted in ``skipped_bytes``. The result is
    empty if the folder has no archives. Reruns write byte-identical output.
    """
    source_folder = resolve_archive_folder(spark, source)
    target_folder = resolve_archive_folder(spark, target)
    files, num_partitions = _list_archives(spark, source_folder, ".arc")

    def read_metadata(archive: str) -> Iterator[tuple]:
        with source_folder.read(archive) as stream:
            for record in ArcReader(stream):
                yield *_record_to_metadata_row(archive, from_arc(record, archive)), None

    def convert_file(archive: str, revisits: list[dict] | None) -> Iterator[tuple]:
        originals = {
            revisit["record_id"]: revisit["original"] for revisit in revisits or []
        }
        counts = Counter()

        def serialize_records(reader: ArcReader) -> Iterator[bytes]:
            for arc_record in reader:
                warc_record = from_arc(arc_record, archive)
                original = originals.get(warc_record.fields["WARC-Record-ID"])
                counts["records"] += 1
                counts["revisits"] += original is not None
                counts["truncated"] += arc_record.truncated
                yield (
                    warc_record.as_revisit(original) if original else warc_record
                ).serialized()

        with source_folder.read(archive) as stream:
            reader = ArcReader(stream)
            output_name = f"{archive}.warc.gz"
            target_folder.write(
                output_name, serialize_records(reader), compression_level
            )
        totals = [counts[metric] for metric in ("records", "revisits", "truncated")]
        yield archive, output_name, *totals, reader.skipped_bytes

    records = _flat_map_files(
        files.repartition(num_partitions), read_metadata, RECORD_SCHEMA
    )
    sort_key = F.col("date") if precedence is None else precedence
    files_with_revisits = files.join(
        _find_revisits(records, min_revisit_bytes, sort_key), "archive", "left"
    )
    make_folder(spark, target)
    return checkpoint(
        _flat_map_files(
            files_with_revisits.repartition(num_partitions),
            convert_file,
            MANIFEST_SCHEMA,
        )
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's WARC files into one ``RECORD_SCHEMA`` row per record. Fail on corrupt input.

    A revisit has an empty payload, and its ``refers_to`` is the ``record_id`` of the original.
    """
    archive_folder = resolve_archive_folder(spark, folder)
    files, num_partitions = _list_archives(spark, archive_folder, ".warc")

    def read_file(archive: str) -> Iterator[tuple]:
        with archive_folder.read(archive) as stream:
            for record in read_warc_records(stream):
                yield *_record_to_metadata_row(archive, record), record.payload

    return _flat_map_files(files.repartition(num_partitions), read_file, RECORD_SCHEMA)


def http_header(name: str) -> Column:
    """Extract a header value from ``http_head``, or null if the header is missing or empty."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract("http_head", pattern, 1), F.lit(""))


def _find_revisits(records: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Collect each archive's ``revisits`` with their originals, bounded by its record count."""
    is_eligible = (
        f"record_type = 'response' AND NOT truncated AND payload_bytes >= {min_bytes}"
    )
    sort_keys = [precedence.isNull().alias("last"), precedence.alias("rank")]
    capture = F.struct(*sort_keys, "record_id", "url", "date").alias("capture")
    captures = checkpoint(
        records.where(is_eligible).select("archive", "payload_digest", capture)
    )
    duplicate_digests = (
        captures.groupBy("payload_digest")
        .agg(
            F.min("capture").dropFields("last", "rank").alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        lookup_join(captures, duplicate_digests, ["payload_digest"])
        .where("capture.record_id != original.record_id")
        .groupBy("archive")
        .agg(
            F.collect_list(F.struct("capture.record_id", "original")).alias("revisits")
        )
    )


def _record_to_metadata_row(archive: str, record: WarcRecord) -> tuple:
    names = ["Record-ID", "Type", "Target-URI", "Date", "Refers-To", "Payload-Digest"]
    fields = [record.fields.get(f"WARC-{name}") for name in names]
    truncated = "WARC-Truncated" in record.fields
    return (
        archive,
        *fields,
        truncated,
        record.head.decode("latin-1"),
        len(record.payload),
    )


def _list_archives(
    spark: SparkSession, folder: ArchiveFolder, extension: str
) -> tuple[DataFrame, int]:
    """Return the names of the non-empty archives and the number of partitions to use for them."""
    sizes = folder.sizes(extension)
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(sum(sizes.values()) / _BYTES_PER_TASK),
    )
    files = create_small_df(
        spark, [(name,) for name in sorted(sizes) if sizes[name]], "archive string"
    )
    return files, max(1, min(len(sizes), target_partitions))


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterator[tuple]], ddl: str
) -> DataFrame:
    """Apply ``process_file`` to each row of ``files``, emitting results in size-bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for file_row in zip(*batch.columns):
                for row in process_file(*(value.as_py() for value in file_row)):
                    buffer.append(row)
                    buffer_bytes += _ROW_OVERHEAD + (
                        len(row[-1]) if isinstance(row[-1], bytes) else 0
                    )
                    if buffer_bytes >= _BYTES_PER_BATCH:
                        yield pa.record_batch(list(zip(*buffer)), schema=schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return files.mapInArrow(process_partition, ddl)
