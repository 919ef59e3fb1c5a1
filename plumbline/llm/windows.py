"""Joining every window of a corpus' tokens to an index of windows, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import (
    get_broadcast_threshold,
    lookup_join,
    estimate_size_bytes,
)
from plumbline.runtime import checkpoint, checkpoint_with_metrics

MAX_FILTER_BLOCKS = 1 << 22


def hashed_windows(rows: DataFrame) -> DataFrame:
    """One row per run of ``width`` of a row's ``tokens``: its ``start`` from 0 and ``hash``."""
    starts = F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("width")))
    windows = rows.filter(F.size("tokens") >= F.col("width")).withColumn(
        "start", starts
    )
    return windows.withColumn("hash", F.xxhash64(window_slice("tokens")))


def window_slice(array: str) -> Column:
    """The elements of an array that lie in the row's window."""
    return F.slice(array, F.col("start") + 1, F.col("width"))


def matching_windows(
    rows: DataFrame, index: DataFrame, keep: Sequence[Column | str]
) -> DataFrame:
    """Join all windows of the rows' ``tokens`` to the index rows that have the same ``hash``.

    Windows are taken in every ``width`` that the index holds. The result has ``keep``, the window's
    ``start`` and the columns of the index. A small index is broadcast. A large one is first put
    into a Bloom filter, so that only the few windows that may match are shuffled.
    """
    index, figures = checkpoint_with_metrics(
        index, size=estimate_size_bytes(index), widths=F.collect_set("width")
    )
    widths = F.lit(sorted(figures["widths"])).cast("array<int>")
    windows = hashed_windows(rows.withColumn("width", F.explode(widths)))
    windows = windows.select(*keep, "start", "hash")
    if figures["size"] > get_broadcast_threshold(rows.sparkSession):
        windows = checkpoint(_apply_bloom_filter(windows, index))
    return lookup_join(windows, index, ["hash"], lookup_bytes=figures["size"])


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """A blocked Bloom filter as a table: at most ``MAX_FILTER_BLOCKS`` rows of 64 bits each."""
    block = F.col("hash").bitwiseAND(MAX_FILTER_BLOCKS - 1)
    bits = [
        f"shiftleft(1L, int(shiftright(hash, {at}) & 63))" for at in (32, 38, 44, 50)
    ]
    mask = F.expr(" | ".join(bits))
    blocks = index.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
    passes = (block == F.col("block")) & (F.col("bits").bitwiseAND(mask) == mask)
    return windows.join(F.broadcast(blocks), passes, "left_semi")
