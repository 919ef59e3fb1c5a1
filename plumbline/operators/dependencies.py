"""Discover approximate functional dependencies between columns.

A row violates a dependency if it does not have the most frequent dependent value in its
determinant group (the g3 error of Kivinen and Mannila, 1995).

To avoid a shuffle for each of hundreds of candidates, a determinant's highest-cardinality column
is used as its partition column (``home``). Rows are shuffled once per partition column and bucketed
by their value in it, so every group of every determinant with that partition column falls within
one bucket and is counted locally. Hot keys, which have too many rows for one bucket, are handled
separately: they use regular aggregations, which benefit from map-side partial aggregation, and
are counted only for candidates that the bucketed pass has not already pruned.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant, total
from plumbline.operators.joins import lookup_join, materialize_with_size
from plumbline.operators.keys import comparison_key_exprs
from plumbline.runtime import (
    cached,
    checkpoint_with_metrics,
    create_small_df,
    choose_task_count,
)

ROWS_PER_BUCKET = 200_000
MANY_VALUES = 1_000
SCHEMA = (
    "determinant string, dependent string, group_count bigint, violations bigint,"
    " violation_share double"
)


class Candidate(NamedTuple):
    """A candidate functional dependency. Columns are indices into the column list."""

    number: int
    determinant: tuple[int, ...]
    dependent: int
    home: int

    def extends(self, other: Candidate) -> bool:
        return self.dependent == other.dependent and set(other.determinant) < set(
            self.determinant
        )


def find_approximate_dependencies(
    rows: DataFrame,
    columns: Sequence[str],
    max_determinant: int = 3,
    max_violation_rate: Fraction = Fraction(1, 20),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return the minimal dependencies whose violation rate is at most ``max_violation_rate``.

    Comparisons are null-safe. ``rows_per_bucket`` controls task size and never affects the result.
    """
    names = sorted(columns)
    key_exprs = comparison_key_exprs(rows, names)
    counts = rows.selectExpr(*key_exprs.values()).groupBy(*key_exprs).count()
    string_casts = ", ".join(f"string({key_col})" for key_col in key_exprs)
    combos, metrics = checkpoint_with_metrics(
        counts.selectExpr(f"array({string_casts}) AS cells", "count"),
        rows=total("count"),
        combos=F.count("*"),
    )
    if not metrics["rows"]:
        return create_small_df(rows.sparkSession, [], SCHEMA)

    allowed = max_violation_rate * metrics["rows"]
    valid = _find_valid_candidates(
        combos, metrics["combos"], max_determinant, allowed, rows_per_bucket
    )
    minimal = [
        (
            ",".join(names[column] for column in candidate.determinant),
            names[candidate.dependent],
            group_count,
            violations,
            violations / metrics["rows"],
        )
        for candidate, (group_count, violations) in valid.items()
        if not any(map(candidate.extends, valid))
    ]
    return create_small_df(rows.sparkSession, minimal, SCHEMA)


def _generate_candidates(
    values: dict[int, int], max_determinant: int, allowed: Fraction
) -> list[Candidate]:
    """Generate the candidates not ruled out by the column cardinalities in ``values``.

    Each group permits one dependent value, so every additional value causes at least one violation.
    """
    feasible = [
        (determinant, dependent, max(determinant, key=values.get))
        for size in range(1, max_determinant + 1)
        for determinant in combinations(sorted(values), size)
        for dependent in sorted(values.keys() - determinant)
        if values[dependent] - prod(map(values.get, determinant)) <= allowed
    ]
    return [
        Candidate(candidate_id, *candidate)
        for candidate_id, candidate in enumerate(feasible)
    ]


def _find_valid_candidates(
    combos: DataFrame,
    combo_count: int,
    max_determinant: int,
    allowed: Fraction,
    rows_per_bucket: int,
) -> dict[Candidate, tuple[int, int]]:
    """Return group and violation counts for every valid candidate, including non-minimal ones.

    ``combos`` holds each distinct row as a ``cells`` array with its ``count``.
    """
    exploded_df = combos.select("*", F.posexplode("cells").alias("home", "value"))
    key_hash = F.xxhash64("home", "value").alias("address")
    with cached(exploded_df.groupBy("home", "value").count()) as value_counts:
        cardinalities = dict(value_counts.groupBy("home").count().collect())
        skewed_values = value_counts.where(F.col("count") > rows_per_bucket)
        hot_keys, hot_key_bytes = materialize_with_size(skewed_values.select(key_hash))
    candidates = _generate_candidates(cardinalities, max_determinant, allowed)

    def join_hot_keys(how: str) -> DataFrame:
        hashed_df = exploded_df.select("home", "cells", "count", key_hash)
        return lookup_join(
            hashed_df, hot_keys, ["address"], how, lookup_bytes=hot_key_bytes
        )

    groups, violations = Counter(), Counter()

    def accumulate_and_prune(counts: DataFrame) -> list[Candidate]:
        totals = counts.groupBy("candidate").sum("groups", "violations")
        for candidate_id, group_count, violation_count in totals.collect():
            groups[candidate_id] += group_count
            violations[candidate_id] += violation_count
        return [
            candidate
            for candidate in candidates
            if violations[candidate.number] <= allowed
        ]

    bucket_counts = _count_in_buckets(
        join_hot_keys("left_anti"), candidates, combo_count, rows_per_bucket
    )
    remaining = accumulate_and_prune(bucket_counts)
    if hot_key_bytes and remaining:
        high_cardinality = {
            column for column, count in cardinalities.items() if count >= MANY_VALUES
        }
        hot_key_counts = _count_by_aggregation(
            join_hot_keys("left_semi"), remaining, len(cardinalities), high_cardinality
        )
        remaining = accumulate_and_prune(hot_key_counts)
    return {c: (groups[c.number], violations[c.number]) for c in remaining}


def _count_in_buckets(
    exploded_df: DataFrame,
    candidates: list[Candidate],
    combo_count: int,
    rows_per_bucket: int,
) -> DataFrame:
    """Count ``groups`` and ``violations`` per bucket and ``candidate``."""
    candidates_by_col: dict[int, dict[tuple, list]] = {}
    for candidate_id, determinant, dependent, partition_col in candidates:
        candidates_by_col.setdefault(partition_col, {}).setdefault(
            determinant, []
        ).append((candidate_id, dependent))

    # Nested so that it is pickled by value and executors need not import this package.
    def count_violations(key: tuple, bucket: pa.Table) -> pa.Table:
        weights = bucket["count"].to_numpy()
        cells = (
            bucket["cells"]
            .combine_chunks()
            .flatten()
            .dictionary_encode(null_encoding="encode")
        )
        codes = (
            cells.indices.to_numpy()
            .reshape(len(weights), -1)
            .T.astype(np.int64, order="C")
        )

        def split_groups(
            group_ids: np.ndarray, column: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Split groups by a column, returning each row's subgroup and each subgroup's parent."""
            subgroup_ids, pairs = pd.factorize(
                group_ids * len(cells.dictionary) + codes[column]
            )
            return subgroup_ids, pairs // len(cells.dictionary)

        counts = []
        for determinant, dependents in candidates_by_col[key[0].as_py()].items():
            group_ids = np.zeros(len(weights), np.int64)
            for column in determinant:
                group_ids, _ = split_groups(group_ids, column)
            for candidate_id, dependent in dependents:
                subgroup_ids, parent_ids = split_groups(group_ids, dependent)
                mode_counts = np.zeros(group_ids.max() + 1)
                np.maximum.at(
                    mode_counts, parent_ids, np.bincount(subgroup_ids, weights)
                )
                counts.append(
                    (
                        candidate_id,
                        len(mode_counts),
                        int(weights.sum() - mode_counts.sum()),
                    )
                )
        return pa.table(list(zip(*counts)), names=["candidate", "groups", "violations"])

    num_buckets = ceil(4 * combo_count / rows_per_bucket)
    num_partitions = choose_task_count(
        exploded_df.sparkSession, combo_count * len(candidates)
    )
    return (
        exploded_df.where(F.col("home").isin(*candidates_by_col))
        .withColumn("bucket", F.pmod("address", F.lit(num_buckets)))
        .drop("address")
        .repartition(num_partitions, "home", "bucket")
        .groupBy("home", "bucket")
        .applyInArrow(
            count_violations, "candidate bigint, groups bigint, violations bigint"
        )
    )


def _count_by_aggregation(
    exploded_df: DataFrame,
    candidates: list[Candidate],
    num_columns: int,
    high_cardinality: set[int],
) -> DataFrame:
    """Count ``groups`` and ``violations`` for hot keys, returning one row per group.

    Candidates with the same partition column and high-cardinality columns form a *family*, whose
    rows are pre-aggregated without the other high-cardinality columns. Within a family,
    candidates over the same *column set* share one aggregation of its value combinations.
    """
    families = defaultdict(lambda: defaultdict(list))
    for candidate_id, determinant, dependent, partition_col in candidates:
        column_set = tuple(sorted((*determinant, dependent)))
        projection = tuple(
            c if c in column_set or c not in high_cardinality else None
            for c in range(num_columns)
        )
        indices = [column_set.index(column) for column in determinant]
        families[partition_col, projection][column_set].append(
            {"id": candidate_id, "picks": indices}
        )
    families_by_col, sets_by_family, candidates_by_set = (
        [[] for _ in range(num_columns)],
        [],
        [],
    )
    for (partition_col, projection), column_sets in families.items():
        families_by_col[partition_col].append(
            {"id": len(sets_by_family), "picks": projection}
        )
        sets_by_family.append(
            [
                {"id": len(candidates_by_set) + i, "picks": indices}
                for i, indices in enumerate(column_sets)
            ]
        )
        candidates_by_set += column_sets.values()

    def count_violations(count_col: str) -> Column:
        return F.sum(count_col) - F.max(count_col)

    counts = exploded_df.selectExpr("home AS id", "cells", "count")
    for level, agg_fn in (
        (families_by_col, F.sum),
        (sets_by_family, F.sum),
        (candidates_by_set, count_violations),
    ):
        positions = range(
            max(
                (len(child["picks"]) for children in level for child in children),
                default=1,
            )
        )
        children = F.get(
            constant(level, "array<array<struct<id:int,picks:array<int>>>>"), "id"
        )
        counts = (
            counts.select("cells", "count", F.inline(children))
            .groupBy(
                "id",
                *[F.expr(f"get(cells, get(picks, {i})) AS v{i}") for i in positions],
            )
            .agg(agg_fn("count").alias("count"))
            .select(
                "id", F.array(*[f"v{i}" for i in positions]).alias("cells"), "count"
            )
        )
    return counts.selectExpr("id AS candidate", "1 AS groups", "count AS violations")
