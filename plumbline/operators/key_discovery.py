"""Discover approximate keys: minimal column sets that almost uniquely identify a row.

Every superset of an approximate key is also one, and no subset of a non-key is. One exact distinct
count therefore prunes many candidates, so only a fraction are evaluated. Each pass selects those
that prune the most for either outcome. The search order does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant, quoted, get_column_type
from plumbline.functions.keys import hash_sql
from plumbline.runtime import checkpoint_with_metrics, create_small_df, spread

MAX_COLUMNS = 12
SETS_PER_PASS = 16


def near_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_distinctness: Fraction = Fraction(99, 100),
) -> DataFrame:
    """Find minimal column sets whose distinct count is at least ``min_distinctness`` of the rows.

    Rows are first deduplicated on the given columns. Comparisons are null-safe.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"keys can be searched among at most {MAX_COLUMNS} columns")
    sorted_columns = sorted(columns)
    distinct_df, metrics = checkpoint_with_metrics(
        _hash_cells(df, sorted_columns).distinct(), rows=F.count("*")
    )
    row_count = metrics["rows"]

    # Each column set is encoded as a bitmask over `sorted_columns`.
    full_mask = (1 << len(sorted_columns)) - 1
    keys = {full_mask: row_count} if row_count else {}
    candidates = np.arange(1, full_mask if row_count else 0)
    while candidates.size:
        counts = _distinct_counts(
            distinct_df, row_count, _pick_informative_sets(candidates)
        )
        for mask, count in counts.items():
            if count >= min_distinctness * row_count:
                keys[mask] = count
                candidates = candidates[candidates & mask != mask]
            else:
                candidates = candidates[candidates & mask != candidates]

    minimal_keys = []
    for mask, count in keys.items():
        if not any(other != mask and other & mask == other for other in keys):
            key_columns = [
                name for bit, name in enumerate(sorted_columns) if mask >> bit & 1
            ]
            minimal_keys.append(
                (",".join(key_columns), len(key_columns), count, row_count)
            )
    schema = (
        "key_columns string, column_count int, distinct_count bigint, row_count bigint"
    )
    return create_small_df(df.sparkSession, minimal_keys, schema)


def _pick_informative_sets(candidates: np.ndarray) -> list[int]:
    """Select sets with many candidate subsets and supersets, minimising overlap between picks."""
    is_subset = (candidates[:, None] & candidates == candidates[:, None]).astype(
        np.float32
    )
    weights = np.ones(len(candidates), dtype=np.float32)
    selected: list[int] = []
    for _ in range(min(SETS_PER_PASS, len(candidates))):
        scores = (weights @ is_subset) * (is_subset @ weights)
        scores[selected] = -1
        best_index = int(scores.argmax())
        selected.append(best_index)
        weights[is_subset[best_index] + is_subset[:, best_index] > 0] /= 2
        weights[best_index] = 0
    return candidates[selected].tolist()


def _hash_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash each cell to 128 bits, split across two arrays, with one seed per column and half."""

    def build_hash_array_sql(first_seed: int) -> str:
        hashes = [
            f"coalesce({hash_sql(quoted(name), get_column_type(df, name), seed)}, 0)"
            for seed, name in enumerate(columns, first_seed)
        ]
        return f"array({', '.join(hashes)})"

    return df.selectExpr(
        f"{build_hash_array_sql(0)} AS high",
        f"{build_hash_array_sql(len(columns))} AS low",
    )


def _distinct_counts(
    hashes_df: DataFrame, row_count: int, masks: list[int]
) -> dict[int, int]:
    """Count the distinct value combinations of several column sets in one shuffle.

    Each combination is shuffled as the XOR of its cell hashes, which is as unlikely to collide as
    a hash of the whole combination and has the same small size for any number of columns.
    """

    def build_xor_sql(hash_column: str) -> str:
        bits = range(max(masks).bit_length())
        return " ^ ".join(
            f"(getbit(mask, {bit}) * {hash_column}[{bit}])" for bit in bits
        )

    combinations_df = (
        spread(hashes_df, row_count * len(masks))
        .withColumn("mask", F.explode(constant(masks, "array<int>")))
        .selectExpr(
            "mask", f"{build_xor_sql('high')} AS high", f"{build_xor_sql('low')} AS low"
        )
        .distinct()
    )
    return dict(combinations_df.groupBy("mask").count().collect())
