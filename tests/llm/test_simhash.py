"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from plumbline.llm.covering import assign_anchors, find_near_duplicate_edges
from plumbline.llm.reports import near_duplicate_documents
from plumbline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.support import assert_rows_equal, query

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance, tile_rows", [(0, 1024), (3, 1024), (3, 4), (5, 16)])
def test_connected_components_match_brute_force(table, distance, tile_rows):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [150] + [2] * 400:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max(1, distance)))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    edges = find_near_duplicate_edges(
        table("fingerprint long", *zip(fingerprints)), distance, tile_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_each_fingerprint_half_has_one_home_anchor_and_bounded_fanout(spark):
    fingerprints_df = spark.range(500).selectExpr("xxhash64(id) AS fingerprint")
    assignments = assign_anchors(fingerprints_df, 3).collect()
    assert set(
        Counter(row.fingerprint for row in assignments if row.home).values()
    ) == {2}
    assert max(Counter(row.fingerprint for row in assignments).values()) == 32


def test_report_matches_brute_force_on_sample(spark, sample):
    docs = query("SELECT doc_id, text FROM documents", sample)
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 3)
    )
    members_by_doc = {
        a: [b for b in fingerprints if fingerprints[b] in components[fingerprints[a]]]
        for a in fingerprints
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(members), len(members))
        for doc_id, members in members_by_doc.items()
    ]
    assert_rows_equal(near_duplicate_documents(spark, sample), expected)


def test_fingerprint_handles_short_texts_case_and_whitespace(table):
    texts = ["One", "one\x0bTWO", "a b c d", "É\u00a0x\x1cy", " \t\n", "a a a a a b"]
    groups_df = find_near_duplicate_groups(
        table("doc_id long, text string", *enumerate(texts))
    )
    expected = [
        (doc_id, to_signed_int64(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(groups_df.select("doc_id", "fingerprint"), expected)


@pytest.mark.usefixtures("either_size")
def test_handles_edge_case_rows(odd_docs, prose):
    docs_df = odd_docs(prose(50))
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (None, 3, 3),
        (3, 3, 3),
        (3, 3, 3),
        (3, 3, 1),
        (4, 4, 1),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs_df).drop("fingerprint"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"),
        [(1, "own"), (3, "own"), (3, "own"), (4, "own")],
    )


def test_empty_input_has_no_groups(table):
    docs_df = table("doc_id long, text string")
    assert (
        find_near_duplicate_groups(docs_df).isEmpty()
        and drop_near_duplicates(docs_df).isEmpty()
    )
