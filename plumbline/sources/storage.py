"""File system utilities and shared scratch storage for the cluster.

All operations use the Hadoop FileSystem API, so paths resolve the same way as they do in
``spark.read``.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="plumbline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/plumbline/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Create a temporary folder, in scratch storage by default, and delete it on exit."""
    folder = (
        f"{inside}/_{label}-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(spark, label)
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def find_first_match(
    spark: SparkSession, pattern: str, name_pattern: str
) -> str | None:
    """Return the first path matching ``pattern`` whose basename matches ``name_pattern``, if any."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(name_pattern)
    matches = fs.globStatus(hadoop_path, name_filter)
    return matches[0].getPath().toString() if matches else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_aside(spark: SparkSession, path: str, folder: str) -> None:
    """Archive ``path``, if it exists, by moving it into ``folder`` under a unique name."""
    if exists(spark, path):
        make_folder(spark, folder)
        move(spark, path, f"{folder}/{path.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
