"""Find near-duplicate 64-bit fingerprints by bucketing them on the anchors of a covering code.

Two fingerprints within Hamming distance ``d`` are within ``d // 2`` on at least one half. For 31
bits of each half, the anchors are the 2^26 codewords of the Hamming code, whose covering radius is
1: every half has one *home* anchor at most one bit away. Each fingerprint is replicated to every
anchor within the covering radius plus ``d // 2``, which includes a home anchor of each of its near
duplicates (Afrati et al., 2012). For ``d = 3`` the replication factor is 31, compared with over
10,000 for a radius-1 code on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant
from plumbline.llm.batches import find_group_boundaries, rebatch_by_key
from plumbline.operators.joins import lookup_join

CHECK_BITS = 5
CODE_BITS = (1 << CHECK_BITS) - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7
TILE_ROWS = 1024
_MAX_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct, near-duplicate ``fingerprint`` values.

    The connected components are the same as for all pairs within ``max_distance``. Each anchor
    emits a spanning forest of its matching pairs, so there are fewer edges than replicated rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    return (
        _split_skewed_anchors(assign_anchors(fingerprints, max_distance), tile_rows)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "a long, b long"
        )
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``anchor`` in range, flagging its ``home`` anchors.

    A word's syndrome is the XOR of the 1-based positions of its set bits, and is zero for an
    anchor. A flip mask therefore maps a word to an anchor exactly when their syndromes are equal.
    """
    positions = range(1, CODE_BITS + 1)
    flips_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(COVERING_RADIUS + max_distance // 2 + 1):
        for flipped in combinations(positions, weight):
            flips_by_syndrome[reduce(xor, flipped, 0)].append(
                sum(1 << (pos - 1) for pos in flipped)
            )
    parity_masks = [
        sum(1 << (pos - 1) for pos in positions if pos >> bit & 1)
        for bit in range(CHECK_BITS)
    ]
    parities = [
        f"(bit_count(word & {mask}) & 1) * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    ]
    flip_masks = F.get(
        constant(flips_by_syndrome, "array<array<long>>"), F.expr(" + ".join(parities))
    )
    word_expr = f"shiftright(fingerprint, 32 * half) & {(1 << CODE_BITS) - 1} AS word"
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .selectExpr("*", word_expr)
        .withColumn("flip", F.explode(flip_masks))
        .selectExpr(
            "fingerprint",
            "(word ^ flip) * 2 + half AS anchor",
            f"bit_count(flip) <= {COVERING_RADIUS} AS home",
        )
    )


def _split_skewed_anchors(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed anchor into a grid of tiles that pairs its home rows with all its rows."""
    skewed_anchors = (
        assignments.groupBy("anchor")
        .agg(
            F.expr(f"int(greatest(1, ceil(count_if(home) / {tile_rows}))) AS down"),
            F.expr(f"int(ceil(count(*) / {tile_rows})) AS across"),
        )
        .filter("across > 1")
    )
    with_grid_size = lookup_join(
        assignments, skewed_anchors, ["anchor"], "left"
    ).fillna(1, ["down", "across"])
    column_tiles = "sequence(grid_column, down * across - 1, across)"
    row_tiles = "sequence(grid_row * across, (grid_row + 1) * across - 1)"
    return (
        with_grid_size.selectExpr(
            "*",
            "pmod(hash(fingerprint, 0), down) AS grid_row",
            "pmod(hash(fingerprint, 1), across) AS grid_column",
        )
        .selectExpr(
            "*",
            f"explode(IF(home, array_union({row_tiles}, {column_tiles}), {column_tiles})) AS tile",
        )
        .selectExpr(
            "anchor",
            "tile",
            "fingerprint",
            "home AND tile DIV across = grid_row AS home",
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's home rows with all rows in that tile, vectorized across tiles."""
    for batch in rebatch_by_key(batches, ["anchor", "tile"]):
        fingerprints, boundaries = batch[
            "fingerprint"
        ].to_numpy(), find_group_boundaries(batch, ["anchor", "tile"])
        home_indices = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
        tiles = np.searchsorted(boundaries, home_indices, "right") - 1
        tile_sizes = np.diff(boundaries)[tiles]
        splits = (
            np.flatnonzero(np.diff(np.cumsum(tile_sizes) // _MAX_PAIRS_PER_BATCH)) + 1
        )
        roots = np.arange(len(batch))
        for indices, starts, sizes in zip(
            *(
                np.split(x, splits)
                for x in (home_indices, boundaries[tiles], tile_sizes)
            )
        ):
            left = np.repeat(indices, sizes)
            right = np.arange(len(left)) + np.repeat(
                starts - (np.cumsum(sizes) - sizes), sizes
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_roots(roots, left[is_match], right[is_match])
        is_child = roots != np.arange(len(batch))
        yield pa.record_batch(
            [fingerprints[is_child], fingerprints[roots[is_child]]], names=["a", "b"]
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given row pairs and return each row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
