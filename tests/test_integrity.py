"""Tests for keys, foreign keys, reference chains and duplicates against brute-force references.

Names and addresses are synthetic.
"""

import math
import random
from itertools import combinations, product

import duckdb
import pytest
from pyspark.sql import functions as F

from plumbline.operators import duplicates, keys, links, similar_text
from plumbline.operators.graph import connected_components, resolve_reference_chains
from plumbline.plans.exports import check_foreign_keys
from plumbline.runtime import checkpoint
from tests.support import assert_rows_equal, edit_distance


def test_composite_keys_distinguish_null_from_empty_and_skip_all_null_rows(table):
    rows = [
        (None, 0.0),
        (None, -0.0),
        ("", 0.0),
        ("a", math.nan),
        ("a", math.nan),
        (None, None),
    ]
    df = table("s string, x double", *rows)
    assert_rows_equal(
        keys.key_uniqueness(df, {"k": ["s", "x"]}), [("k", 5, 3, 1, 2, 0.6, 0.2)]
    )
    assert_rows_equal(
        keys.key_uniqueness(df.limit(0), {"k": ["s"]}), [("k", 0, 0, 0, 0, None, None)]
    )


@pytest.mark.usefixtures("either_size")
def test_distinguishes_duplicates_from_conflicting_versions(table):
    df = table(
        "id int, b string, a string, seen int",
        (1, None, "x", 1),
        (1, None, "x", 2),
        (2, None, "x" * 200, 1),
        (2, "", "x" * 200 + "!", 1),
        (3, "alone", "x", 1),
    )
    assert_rows_equal(
        keys.find_conflicting_versions(df, "id", ["seen"]),
        [(1, 2, 1, ""), (2, 2, 2, "a,b")],
    )


def test_foreign_key_checks_are_unaffected_by_duplicate_and_null_parent_keys(
    spark, table, tmp_path
):
    tables = {
        "people": table("id int, boss int", (1, None), (1, 7), (2, 1), (None, 1)),
        "orders": table("buyer bigint", (1,), (1,), (7,), (7,), (8,), (None,)),
        "returns": table("buyer int"),
    }
    children = [("people", "boss"), ("orders", "buyer"), ("returns", "buyer")]
    foreign_keys = [links.ForeignKey(*child, "people", "id") for child in children]
    assert_rows_equal(
        check_foreign_keys(tables, foreign_keys, str(tmp_path)).drop("parent"),
        [
            ("people.boss", 4, 1, 1, 1, 0.5),
            ("orders.buyer", 6, 1, 3, 2, 2 / 6),
            ("returns.buyer", 0, 0, 0, 0, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "orphans")).select("child", "value", "count"),
        [("people.boss", "7", 1), ("orders.buyer", "7", 2), ("orders.buyer", "8", 1)],
    )


def test_fanout_matches_extra_rows_from_left_join(table):
    left_df = table("k int", *zip([1, 1, 2, 3, None]))
    right_df = table("k int", *zip([1, 1, 1, 2, 4, 4, None, None]))
    assert_rows_equal(links.join_fanout(left_df, right_df, "k"), [(1, 2, 3, 4)])
    assert left_df.join(right_df, "k", "left").count() == 5 + 4


def test_inclusion_dependencies_are_row_weighted_and_require_matching_types(table):
    tables = {
        "a": table("n bigint, copy bigint", *[(1, 1)] * 9, (2, None)),
        "b": table("n bigint, text string", (1, "1"), (3, "2")),
    }
    assert_rows_equal(
        links.find_inclusion_dependencies(tables),
        [("a.n", "b.n", 10, 9, 2, 2, 1), ("a.copy", "b.n", 9, 9, 1, 2, 1)],
    )


@pytest.mark.usefixtures("either_size")
def test_connected_components_of_chain_star_and_random_graphs(table):
    rng = random.Random(11)
    chain = rng.sample(range(1000, 2000), 70)
    edges = list(zip(chain, chain[1:])) + [(-1, -leaf) for leaf in range(2, 40)]
    edges += [tuple(rng.sample(range(120), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        table("a bigint, b bigint", *edges, *edges[:5], (5000, 5000))
    )
    assert_rows_equal(
        actual_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_empty_graph_has_no_components(table):
    assert connected_components(table("a int, b int")).isEmpty()


@pytest.mark.usefixtures("either_size")
def test_reference_chains_are_classified_as_resolved_dangling_or_loop(table):
    rows = [(n, n + 1) for n in range(20)] + [(20, None), (0, None), (1, 0)]
    rows += [(30, 31), (31, 99), (40, 40), (50, 51), (51, 52), (52, 51)]
    expected = [(n, "resolved", 20, 20 - n) for n in range(20)]
    expected += [(30, "dangling", 99, 2), (31, "dangling", 99, 1)]
    expected += [(n, "loop", None, None) for n in (40, 50, 51, 52)]
    assert_rows_equal(
        resolve_reference_chains(table("id bigint, next bigint", *rows), "id", "next"),
        expected,
    )


def test_clustering_ignores_values_shared_by_too_many_ids(table):
    rows = [(n, "none@example.com", None) for n in range(4)]
    rows += [(10, " A@example.com", None)] * 5 + [(11, "a@example.com", "555-01234")]
    rows += [
        (12, "no address", "(555) 01234"),
        (13, "no address", "123"),
        (14, None, "123"),
    ]
    people_df = table("id int, email string, phone string", *rows)
    identifiers = [
        duplicates.normalize_email(F.col("email")),
        duplicates.normalize_phone(F.col("phone")),
    ]
    clusters_df = duplicates.cluster_by_shared_values(
        people_df, "id", identifiers, max_holders=3
    )
    assert_rows_equal(clusters_df, [(n, 10, 3) for n in (10, 11, 12)])


def generate_mistyped_words(seed):
    rng, words = random.Random(seed), {""}
    for length in (1, 2, 3, 5, 7, 8, 9, 13, 17, 24):
        word = "".join(rng.choices("abé😀", k=length))
        for _ in range(14):
            variant = word
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(variant))
                inserted = rng.choice(["", "x", "😀"])
                num_removed = rng.randint(0, 1)
                variant = variant[:pos] + inserted + variant[pos + num_removed :]
            words.add(variant)
    return sorted(words)


@pytest.mark.parametrize(
    "segments",
    [similar_text.FEW_SEGMENTS, similar_text.SOME_SEGMENTS, similar_text.MANY_SEGMENTS],
)
def test_similarity_join_finds_all_pairs_within_edit_distance(table, segments):
    words = generate_mistyped_words(segments)
    texts_df = table(
        "g int, text string, segments int", *[(0, word, segments) for word in words]
    )
    distances = [(0, a, b, edit_distance(a, b)) for a, b in product(words, words)]
    similar_pairs = [pair for pair in distances if pair[-1] <= 2]
    assert_rows_equal(
        similar_text.find_similar_texts(texts_df, texts_df, ["g"]), similar_pairs
    )
    longer_first = [pair for pair in similar_pairs if len(pair[1]) >= len(pair[2])]
    assert_rows_equal(
        similar_text.find_similar_texts(texts_df, None, ["g"]), longer_first
    )


@pytest.mark.usefixtures("either_size")
def test_near_duplicates_use_minimum_distance_per_id_pair(table):
    rng = random.Random(4)
    names = generate_mistyped_words(1) * 2
    areas = [1, 1, 1, 2, None]
    rows = [(rng.randrange(90), name, rng.choice(areas)) for name in names]
    min_distances = {}
    for (id_a, name_a, area_a), (id_b, name_b, area_b) in combinations(
        sorted(rows, key=lambda row: row[0]), 2
    ):
        if (
            id_a != id_b
            and area_a == area_b
            and area_a
            and (distance := edit_distance(name_a, name_b)) <= 2
        ):
            min_distances[id_a, id_b] = min(
                distance, min_distances.get((id_a, id_b), distance)
            )
    people_df = table("id int, name string, area int", *rows, (1, None, 1))
    pairs_df = duplicates.find_near_duplicate_pairs(
        people_df, "id", F.col("name"), [F.col("area")]
    )
    assert_rows_equal(
        pairs_df, [(*pair, distance) for pair, distance in min_distances.items()]
    )


def test_large_similarity_join_is_complete_and_balanced_across_partitions(spark):
    names_df = spark.range(3000).selectExpr(
        "0 AS g",
        "format_string('%04d-and-always-the-same-long-ending', id * 3) AS text",
    )
    texts_df = checkpoint(
        names_df.withColumn("segments", F.lit(similar_text.SOME_SEGMENTS))
    )
    partition_sizes_df = (
        similar_text.candidate_pairs(texts_df, None, ["g"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    comparisons = [count for _, count in partition_sizes_df.collect()]
    assert max(comparisons) < 0.25 * sum(comparisons)

    numbers_sql = "(SELECT printf('%04d', range * 3) AS n FROM range(3000))"
    brute_force = duckdb.sql(
        "SELECT levenshtein(a.n, b.n) AS edits, count(*), sum(a.n::BIGINT * b.n::BIGINT)"
        f" FROM {numbers_sql} a, {numbers_sql} b WHERE edits <= 2 GROUP BY 1"
    )
    by_distance = similar_text.find_similar_texts(texts_df, None, ["g"]).groupBy(
        "distance"
    )
    checksum = F.expr("sum(bigint(left(text, 4)) * bigint(left(other, 4)))")
    assert_rows_equal(by_distance.agg(F.count("*"), checksum), brute_force.fetchall())
