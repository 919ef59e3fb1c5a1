"""Pairwise Pearson correlations for the numeric columns of a sparse table, in a single scan.

Each pair uses only the rows where both values are finite. Each task reduces its partition to a few
column-by-column moment matrices using matrix products, and only those are shuffled. Moments are
centred and merged as in Chan, Golub and LeVeque (1979) to avoid precision loss on large values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import constant, quoted

MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each pair's correlation, or null for fewer than two rows or a constant column."""
    names = sorted(columns)
    numeric_df = df.selectExpr(*[f"double({quoted(name)})" for name in names])
    # Add an all-null row so every pair is reported, even for an empty table.
    null_row = df.sparkSession.sql(f"SELECT {', '.join(['double(NULL)'] * len(names))}")
    partials = numeric_df.union(null_row).mapInArrow(
        _make_partition_moments_fn(len(names)), MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("a", "b")
    # Offsets are relative to one partition's mean, so they are exactly zero for a constant column.
    offsets = {
        f"off_{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in "ab"
    }

    def moment_sql(x: str, y: str) -> str:
        correction = f"try_divide(sum(n * off_{x}) * sum(n * off_{y}), sum(n))"
        return f"sum({x}{y} + n * off_{x} * off_{y}) - {correction} AS {x}{y}"

    moments_df = (
        partials.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("pair_count"),
            *[F.expr(moment_sql(*xy)) for xy in ("aa", "bb", "ab")],
        )
    )
    labels = constant(names, "array<string>")
    corr_sql = "greatest(-1.0D, least(1.0D, ab / sqrt(aa) / sqrt(bb)))"
    return moments_df.select(
        F.get(labels, "a").alias("column_a"),
        F.get(labels, "b").alias("column_b"),
        "pair_count",
        F.expr(
            f"IF(aa > 0 AND bb > 0 AND aa + bb < double('Infinity'), {corr_sql}, NULL)"
        ).alias("correlation"),
    )


def _make_partition_moments_fn(
    num_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that computes a partition's moments.

    It is nested so that it is pickled by value and executors need not import this package.
    In each matrix, entry ``[i, j]`` describes column ``i`` over rows where ``j`` is also finite.
    """

    def compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        finite = np.isfinite(values)
        centre = np.array(
            [np.median(v[ok]) if ok.any() else 0.0 for v, ok in zip(values, finite)]
        )
        shifted = np.where(finite, values - centre[:, None], 0.0)
        mask = finite.astype(float)
        n = mask @ mask.T
        sums = shifted @ mask.T
        sum_squares = (shifted * shifted) @ mask.T
        offset = sums / np.maximum(n, 1)
        mean = centre[:, None] + offset
        m2 = sum_squares - sums * offset
        comoment = shifted @ shifted.T - sums * offset.T
        # On catastrophic cancellation, re-centre the pair using only its own complete rows.
        unstable = m2 < 1e-6 * sum_squares
        for i, j in zip(*np.nonzero(np.triu(unstable | unstable.T, 1))):
            pair_values = values[[i, j]][:, finite[i] & finite[j]]
            deviations = pair_values - pair_values[:, :1]
            mean[i, j], mean[j, i] = pair_values[:, 0] + deviations.mean(axis=1)
            deviations -= deviations.mean(axis=1, keepdims=True)
            (m2[i, j], comoment[i, j]), (comoment[j, i], m2[j, i]) = (
                deviations @ deviations.T
            )
        return n, mean, m2, comoment

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, m2, comoment = (np.zeros((num_columns, num_columns)) for _ in range(4))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            batch_n, batch_mean, batch_m2, batch_comoment = compute_batch_moments(
                values
            )
            weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_mean - mean
            m2 += batch_m2 + n * weight * delta * delta
            comoment += batch_comoment + n * weight * delta * delta.T
            mean += delta * weight
            n += batch_n
        a, b = np.triu_indices(num_columns, 1)
        yield pa.record_batch(
            {
                "a": a.astype("int32"),
                "b": b.astype("int32"),
                "n": n[a, b].astype("int64"),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "aa": m2[a, b],
                "bb": m2[b, a],
                "ab": comoment[a, b],
            }
        )

    return compute_partition_moments
