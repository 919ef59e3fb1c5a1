"""Entity resolution: find entities stored under several ids, which exact uniqueness checks miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import any_of, named, total
from plumbline.functions.text import folded
from plumbline.operators.graph import connected_components
from plumbline.operators.joins import lookup_join, estimate_size_bytes
from plumbline.operators.ranking import top_n_per_group
from plumbline.operators.similar_text import choose_segment_count, find_similar_texts
from plumbline.runtime import checkpoint, checkpoint_with_metrics, choose_task_count

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Normalize an email address for matching, or return null if it has no ``@``."""
    return F.when(email.contains("@"), folded(email))


def normalize_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number, or return null if too few digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def cluster_by_shared_values(
    df: DataFrame, key_col: str, identifiers: Sequence[Column], max_holders: int = 20
) -> DataFrame:
    """Cluster keys that share an identifier value, directly or transitively.

    A value shared by more than ``max_holders`` keys is treated as a placeholder, such as
    ``none@example.com``, and ignored. At most ``max_holders + 1`` keys are collected per value,
    since that is enough to detect a placeholder.
    """
    exploded = F.posexplode(F.array(*identifiers)).alias("kind", "text")
    identifiers_df = df.select(named(key_col).alias("id"), exploded).dropna().distinct()
    edges = (
        top_n_per_group(
            identifiers_df, ["kind", "text"], [F.col("id")], max_holders + 1
        )
        .groupBy("kind", "text")
        .agg(F.collect_list("id").alias("ids"))
        .filter(F.size("ids").between(2, max_holders))
        .select(F.array_min("ids"), F.explode("ids"))
    )
    return connected_components(edges).toDF(key_col, "cluster_id", "cluster_size")


def find_near_duplicate_pairs(
    df: DataFrame, key_col: str, name: Column, blocking_keys: Sequence[Column]
) -> DataFrame:
    """Find pairs ``key_a < key_b`` with equal ``blocking_keys`` and names within edit distance 2.

    Rows with a null name or blocking key are excluded. Only blocks with multiple keys are searched,
    and names are deduplicated within each block, so duplicate records add no comparisons.
    """
    block_cols = [f"_same_{index}" for index in range(len(blocking_keys))]
    non_null_df = df.filter(~any_of(value.isNull() for value in (name, *blocking_keys)))
    records = (
        non_null_df.select(named(key_col), name, *blocking_keys)
        .toDF("id", "text", *block_cols)
        .distinct()
    )
    blocks = (
        records.groupBy(*block_cols)
        .agg(
            choose_segment_count(F.count("*")).alias("segments"),
            F.expr("min(id) < max(id) AS shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    blocked_df = lookup_join(records, blocks, block_cols)
    candidates, metrics = checkpoint_with_metrics(
        blocked_df,
        size=estimate_size_bytes(blocked_df),
        signatures=total(F.expr("3 * segments * segments")),
    )
    size = metrics["size"]
    num_partitions = choose_task_count(df.sparkSession, metrics["signatures"])
    names_df = (
        candidates.drop("id")
        .repartition(num_partitions, *block_cols, "text")
        .distinct()
    )
    matches = checkpoint(find_similar_texts(names_df, None, block_cols))

    def join_ids(pairs: DataFrame, text_col: str, id_alias: str) -> DataFrame:
        ids = candidates.selectExpr(
            *block_cols, f"text AS {text_col}", f"id AS {id_alias}"
        )
        return lookup_join(pairs, ids, [*block_cols, text_col], lookup_bytes=size)

    # Repartition by one id before the second join to avoid skew from very common names.
    pairs = join_ids(
        join_ids(matches, "text", "one").repartition("one"), "other", "two"
    )
    return (
        pairs.filter("one != two")
        .groupBy(
            F.least("one", "two").alias("key_a"),
            F.greatest("one", "two").alias("key_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
