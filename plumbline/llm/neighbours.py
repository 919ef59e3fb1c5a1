"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Spark sorts all vectors and queries along each curve. A query's candidates are the rows within a
window of its position; the windows of all curves are merged and ranked by the exact inner product.
The best number of curves and window size depend on the data, so both are tuned against
brute-force results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.llm.batches import find_group_boundaries
from plumbline.llm.hilbert import HilbertCurves, project_to_unit_sphere
from plumbline.operators.ranking import running_totals, top_n_per_group
from plumbline.runtime import checkpoint, checkpoint_with_metrics, create_small_df

RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, "
    "curves int, window long, probe_recall double"
)
MIN_CURVES = 3
CANDIDATE_TOLERANCE = 0.25
_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_RANGE_COMPONENTS = 1 << 20
_MAX_SCORES_PER_BLOCK = 1 << 20


class _Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


class SearchParams(NamedTuple):
    """Number of curves to search, window size (rows per side) and recall on the probe queries."""

    curves: int
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    curves: int = 8,
    recall: float = 0.96,
    probes: int = 256,
    fit_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours, excluding its own id.

    Ties go to the smaller id. Every row is indexed, on grids centred on a sample of ``fit_rows``
    rows. Up to ``probes`` queries are answered by brute force. ``window`` is the smallest number of
    rows per side that reaches the target ``recall`` on them, and ``probe_recall`` is the recall
    achieved. Clustered vectors need narrow windows, while unstructured vectors need a large part of
    the table. Each curve costs a shuffled copy of the vectors, so additional curves, up to
    ``curves``, are searched only if they substantially reduce the candidate count at that recall.

    Rows with a null id, or with a null, empty, zero or non-finite vector, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    inputs = [
        _prepare_vectors(df, id_column, vector_column).withColumn(
            "indexed", F.lit(indexed)
        )
        for indexed, df in enumerate([queries, vectors])
    ]
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    points, metrics = checkpoint_with_metrics(
        inputs[0].unionByName(inputs[1]),
        rows=F.count_if(F.col("indexed") == 1),
        queries=F.count_if(F.col("indexed") == 0),
        dimensions=F.max(F.size("vector")),
        radius=F.max(F.when(F.col("indexed") == 1, norm)),
    )
    if not metrics["rows"] or not metrics["queries"]:
        return create_small_df(vectors.sparkSession, [], RESULT_SCHEMA)
    dimensions = metrics["dimensions"]
    radius = metrics["radius"]

    sample = _to_points(
        _sample(points.filter("indexed = 1"), fit_rows).toArrow(), dimensions
    )
    grids = HilbertCurves.around(
        project_to_unit_sphere(sample.vectors, radius), curves, seed
    )
    positioned = checkpoint(_with_positions(points, grids, dimensions, radius))
    gaps = _compute_probe_gaps(positioned, dimensions, k, probes).reshape(-1, curves)
    params = tune_search_params(gaps, k, recall)
    search_points = positioned.withColumn(
        "positions", F.slice("positions", 1, params.curves)
    )
    candidates = _find_window_candidates(
        search_points, metrics["rows"], dimensions, k, params.window
    )
    return _top_k_per_query(candidates.distinct(), k).select(
        "query_id",
        "rank",
        "vec_id",
        "score",
        F.lit(params.curves).alias("curves"),
        F.lit(params.window).cast("long").alias("window"),
        F.lit(params.recall).alias("probe_recall"),
    )


def tune_search_params(gaps: np.ndarray, k: int, recall: float) -> SearchParams:
    """Choose the fewest leading curves, and a window, that reach ``recall`` with few candidates.

    ``gaps`` has one row per true neighbour of a probe, giving the window needed on each curve.
    Scoring a row is far cheaper than shuffling it, so fewer curves are preferred as long as their
    candidate count exceeds the minimum by at most the fraction ``CANDIDATE_TOLERANCE``.
    """
    min_curves = min(MIN_CURVES, gaps.shape[1])
    if not len(gaps):
        return SearchParams(min_curves, k + 1, 1.0)

    def tune_window(num_curves: int) -> SearchParams:
        required_windows = np.sort(gaps[:, :num_curves].min(axis=1))
        window = max(
            k + 1,
            int(required_windows[max(0, ceil(recall * len(required_windows)) - 1)]),
        )
        return SearchParams(
            num_curves, window, float(np.mean(required_windows <= window))
        )

    options = [
        tune_window(num_curves) for num_curves in range(min_curves, gaps.shape[1] + 1)
    ]
    max_cost = (1 + CANDIDATE_TOLERANCE) * min(
        params.curves * params.window for params in options
    )
    return next(
        params for params in options if params.curves * params.window <= max_cost
    )


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    points = rows.select(named(id_column).cast("long"), named(vector_column)).toDF(
        "id", "vector"
    )
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_points = points.filter(
        f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x != 0)"
    )
    return valid_points.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample(points: DataFrame, size: int) -> DataFrame:
    return points.orderBy(F.xxhash64("id"), "id").limit(size)


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def _with_positions(
    points: DataFrame, grids: HilbertCurves, dimensions: int, radius: float
) -> DataFrame:
    """Add per-curve ``positions``: a row's one-based rank, or the number of rows before a query."""

    @F.arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array, indexed: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, dimensions)
        radii = np.where(indexed.to_numpy(), radius, np.linalg.norm(matrix, axis=1))
        return pa.array(
            list(grids.keys(project_to_unit_sphere(matrix, radii))),
            pa.list_(pa.int64()),
        )

    keys = points.select(
        "id", "indexed", compute_curve_keys("vector", "indexed").alias("keys")
    )
    keys = checkpoint(keys).select(
        "id", "indexed", F.posexplode("keys").alias("curve", "key")
    )
    # Break ties by id so that ranges stay balanced even when a vector is heavily duplicated.
    ranked = running_totals(keys, ["curve"], ["key", "indexed", "id"], ["indexed"])
    by_curve = F.sort_array(F.collect_list(F.struct("curve", "indexed_through")))
    positions = ranked.groupBy("id", "indexed").agg(
        by_curve["indexed_through"].alias("positions")
    )
    return points.join(positions, ["id", "indexed"])


def _compute_probe_gaps(
    positioned: DataFrame, dimensions: int, k: int, probes: int
) -> np.ndarray:
    """Return the distance in rows from each probe query to its true neighbours on each curve."""
    probe_rows = _sample(positioned.filter("indexed = 0"), probes).toArrow()
    probe_points = _to_points(probe_rows, dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _score_top_k_pairs(
                probe_points, _to_points(batch, dimensions), k, True
            )

    indexed_rows = positioned.filter("indexed = 1")
    ground_truth = _top_k_per_query(
        indexed_rows.select("id", "vector").mapInArrow(
            search_brute_force, _PAIR_SCHEMA
        ),
        k,
    )
    # The ground truth is safe to broadcast: it has at most k rows per probe.
    true_neighbours = indexed_rows.join(
        F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
    )
    probe_positions = dict(zip(probe_points.ids, probe_rows["positions"].to_pylist()))
    gaps = [
        [
            max(pos - probe_pos, probe_pos - pos + 1)
            for pos, probe_pos in zip(positions, probe_positions[query_id])
        ]
        for query_id, positions in true_neighbours.select(
            "query_id", "positions"
        ).collect()
    ]
    return np.array(gaps, np.int64)


def _find_window_candidates(
    positioned: DataFrame, rows: int, dimensions: int, k: int, window: int
) -> DataFrame:
    """Partition each curve into fixed-size ranges and search those overlapping a query's window."""
    range_size = max(1024, _RANGE_COMPONENTS // dimensions)
    first_range_sql = f"IF(indexed = 1, position - 1, greatest(position - {window}, 0)) DIV {range_size}"
    last_range_sql = f"(IF(indexed = 1, position, least(position + {window}, {rows})) - 1) DIV {range_size}"
    return (
        positioned.selectExpr(
            "id", "indexed", "vector", "posexplode(positions) AS (curve, position)"
        )
        .selectExpr(
            "*", f"explode(sequence({first_range_sql}, {last_range_sql})) AS key_range"
        )
        .repartitionByRange("curve", "key_range")
        .sortWithinPartitions("curve", "key_range", F.desc("indexed"), "position")
        .mapInArrow(
            partial(_search_ranges, dimensions=dimensions, k=k, window=window),
            _PAIR_SCHEMA,
        )
    )


def _search_ranges(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one range's indexed rows at a time and stream that range's queries against them."""
    buffered_key = None
    buffered_batches = []
    rows = None
    for batch in filter(len, batches):
        boundaries = find_group_boundaries(batch, ["curve", "key_range", "indexed"])
        for start, end in zip(boundaries, boundaries[1:]):
            group = batch[start:end]
            if (
                range_key := (group["curve"][0].as_py(), group["key_range"][0].as_py())
            ) != buffered_key:
                buffered_key = range_key
                buffered_batches = []
                rows = None
            if group["indexed"][0].as_py():
                buffered_batches.append(group)
                continue
            rows = rows or _to_points(pa.concat_batches(buffered_batches), dimensions)
            offsets = (
                group["position"].to_numpy()
                - buffered_batches[0]["position"][0].as_py()
                + 1
            )
            yield from _search_windows(
                _to_points(group, dimensions), offsets, rows, k, window
            )


def _search_windows(
    queries: _Points, offsets: np.ndarray, rows: _Points, k: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Score blocks of adjacent queries against the slice of rows that their windows cover."""
    block_size = max(1, _MAX_SCORES_PER_BLOCK // len(rows.ids))
    for start in range(0, len(offsets), block_size):
        centres = offsets[start : start + block_size, None]
        row_idx = np.arange(
            max(0, centres.min() - window), min(len(rows.ids), centres.max() + window)
        )
        block = _Points(*(column[start : start + block_size] for column in queries))
        candidates = _Points(*(column[row_idx[0] : row_idx[-1] + 1] for column in rows))
        yield _score_top_k_pairs(
            block,
            candidates,
            k,
            (row_idx >= centres - window) & (row_idx < centres + window),
        )


def _score_top_k_pairs(
    queries: _Points, rows: _Points, k: int, allowed
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows among those selected by the ``allowed`` mask.

    Floating-point rounding in a matrix product depends on the block shape, so it is only used to
    shortlist pairs. These are rescored in component order, so a pair scores the same in any block.
    """
    allowed = allowed & (queries.ids[:, None] != rows.ids)
    approx_scores = np.where(allowed, queries.vectors @ rows.vectors.T, -np.inf)
    kth = max(0, len(rows.ids) - k)
    tolerance = 1e-12 * np.abs(queries.vectors).sum(axis=1) * np.abs(rows.vectors).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(allowed & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(queries.vectors.T, rows.vectors.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [queries.ids[query_idx[top_k]], rows.ids[row_idx[top_k]], scores[top_k]]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _to_points(rows: pa.RecordBatch | pa.Table, dimensions: int) -> _Points:
    vectors = pa.chunked_array(rows["vector"]).combine_chunks()
    return _Points(rows["id"].to_numpy(), _to_matrix(vectors, dimensions))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
