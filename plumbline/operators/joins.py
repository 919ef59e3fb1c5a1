"""Join a large table to a lookup table when the join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from plumbline.functions.columns import constant, named, quoted
from plumbline.functions.text import NESTED
from plumbline.runtime import checkpoint_with_metrics

BROADCAST_CONFIG_KEY = "spark.plumbline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
KEY_BUCKETS = 16_384


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    size_exprs = [str(16 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0L)")
        elif isinstance(field.dataType, NESTED):
            size_exprs.append(
                f"4 * coalesce(octet_length(to_json({quoted(field.name)})), 0L)"
            )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its estimated size in bytes."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, size=estimate_size_bytes(df))
    return checkpointed_df, metrics["size"]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key: inner, left, left_semi or left_anti.

    The lookup is measured first, unless ``lookup_bytes`` is given. A small lookup is broadcast.
    Otherwise skewed keys are salted across tasks, and only their lookup rows are replicated.
    Detecting the skew takes an extra scan of the join keys of ``df``.
    """
    if lookup_bytes is None:
        lookup_df, lookup_bytes = materialize_with_size(lookup_df)
    output_columns = df.columns
    if how in ("inner", "left"):
        output_columns = output_columns + [
            name for name in lookup_df.columns if name not in on
        ]
    if nulls_match:
        join_key = F.struct(*map(named, on))
        df, lookup_df = df.withColumn("_key", join_key), lookup_df.withColumn(
            "_key", join_key
        ).drop(*on)
        on = ["_key"]
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        joined_df = df.join(F.broadcast(lookup_df), list(on), how)
    else:
        joined_df = _salted_join(df, lookup_df, on, how)
    return joined_df.selectExpr(*map(quoted, output_columns))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join after salting each hash bucket of keys in proportion to its row count.

    The number of buckets is independent of key cardinality, and the lookup grows by at most 50%.
    The salt comes from the input partition id: unlike a hash it can separate exact duplicates, and
    unlike a random number it is stable across task retries.
    """
    join_keys = [named(name).cast(df.schema[name].dataType) for name in on]
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(KEY_BUCKETS)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    target_size = max(1, 2 * sum(bucket_sizes.values()) / KEY_BUCKETS)
    salt_counts = [
        max(1, ceil(bucket_sizes.get(index, 0) / target_size))
        for index in range(KEY_BUCKETS)
    ]
    salt_count = F.get(constant(salt_counts, "array<int>"), bucket)
    salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how)
