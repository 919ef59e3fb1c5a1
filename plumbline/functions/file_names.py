"""Expressions for extracting delivery metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delivery_path(file_name: Column | str = "file_name") -> Column:
    """Return the file's path, or its parent ``.csv`` directory if it is a part file."""
    return F.regexp_replace(file_name, r"(?<=\.csv)/part-[^/]*\z", "")


def delivery_name(file_name: Column | str = "file_name") -> Column:
    return F.substring_index(delivery_path(file_name), "/", -1)


def source_name(file_name: Column | str = "file_name") -> Column:
    """Return the delivery name without the ``.csv`` extension."""
    return F.regexp_replace(delivery_name(file_name), r"\.csv\z", "")


def feed_name(file_name: Column | str = "file_name") -> Column:
    """Return the delivery name up to its first underscore."""
    return F.substring_index(delivery_name(file_name), "_", 1)
