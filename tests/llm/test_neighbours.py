"""Tests for nearest neighbour search against a brute-force baseline."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumbline.llm import neighbours
from plumbline.llm.hilbert import hilbert_keys
from plumbline.llm.reports import embedding_neighbours
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, kind="stable")[:, :k]
    true_pairs = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(query_ids, top_k)
        for vec_id in vec_ids
    }
    assert sorted((row.query_id, row.rank) for row in results) == list(
        product(query_ids, range(1, k + 1))
    )
    for row in results:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
    return len(true_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        true_pairs
    )


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_tuning_adds_curves_only_when_they_reduce_candidates():
    no_gain = np.array([[50, 60, 70, 80, 45], [90, 10, 90, 90, 90]])
    assert neighbours.tune_search_params(no_gain, k=4, recall=1) == (3, 50, 1.0)
    assert neighbours.tune_search_params(no_gain, k=4, recall=0.5) == (3, 10, 0.5)
    marginal_gain = np.array([[50, 60, 70, 35, 90]])
    assert neighbours.tune_search_params(marginal_gain, k=4, recall=1) == (3, 50, 1.0)
    fourth_curve_gain = np.array([[50, 60, 70, 2, 1], [90, 3, 90, 90, 90]])
    assert neighbours.tune_search_params(fourth_curve_gain, k=4, recall=1) == (
        4,
        5,
        1.0,
    )
    assert neighbours.tune_search_params(fourth_curve_gain[:, :2], k=4, recall=1) == (
        2,
        50,
        1.0,
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = data_root / "sf0.1"
    embeddings = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = embedding_neighbours(spark, str(data_dir)).collect()
    assert compute_recall(results, vectors, list(range(0, len(vectors), 20)), 20) >= 0.9


def test_clustered_vectors_reach_recall_with_narrow_windows_across_ranges(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "_RANGE_COMPONENTS", 0)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((150, 32))
    vectors = centroids[rng.integers(150, size=6000)] + 0.1 * rng.standard_normal(
        (6000, 32)
    )
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    results = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, probes=100
    )
    results = results.collect()
    assert compute_recall(results, vectors, list(range(0, 6000, 10)), 10) >= 0.9
    assert results[0].window < 300


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (1, [-1.0, 0.0])]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(
        f"{VECTORS_SCHEMA}, id int, score int, indexed int",
        *[(*r, 7, 7, 7) for r in rows],
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        result_df.select(result_df.columns[:4]),
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
    )


def test_returns_smallest_ids_among_duplicate_vectors(table):
    other_vectors = np.random.default_rng(2).uniform(-0.4, 0.4, (600, 4)).tolist()
    vectors_df = table(VECTORS_SCHEMA, *enumerate([[0.5] * 4] * 1500 + other_vectors))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 1400)"), 3
    )
    expected = [(1, 0), (1, 2), (1, 3), (1400, 0), (1400, 1), (1400, 2)]
    assert_rows_equal(result_df.select("query_id", "vec_id"), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(table, rows):
    vectors_df = table(VECTORS_SCHEMA, *rows)
    assert neighbours.find_nearest_neighbours(vectors_df, vectors_df).isEmpty()
