"""Tests for key, dependency, hotspot, repair and rule discovery against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumbline import Rule
from plumbline.insurance import discovery, sql
from plumbline.operators import dependencies, meanings, suggestions
from plumbline.operators.hotspots import find_hotspots
from plumbline.operators.key_discovery import near_keys
from plumbline.operators.repairs import suggest_repairs
from plumbline.operators.unusual import score_unusual_records
from plumbline.operators.validation import filter_valid_rules
from plumbline.sources import config_files
from tests.support import assert_rows_equal, query


@pytest.mark.parametrize("seed", range(3))
def test_minimal_near_keys(table, seed):
    rng, names = random.Random(seed), "abcdef"
    domains = [[None, "", *map(str, range(size))] for size in (0, 1, 3, 8, 20, 400)]
    rows = [tuple(map(rng.choice, domains)) for _ in range(150)] * 2
    distinct_rows, expected = set(rows), {}
    for size in range(1, 7):
        for key in combinations(range(6), size):
            count = len({tuple(row[i] for i in key) for row in distinct_rows})
            if count >= Fraction(9, 10) * len(distinct_rows):
                if not any(set(known_key) < set(key) for known_key in expected):
                    expected[key] = (
                        ",".join(names[i] for i in key),
                        size,
                        count,
                        len(distinct_rows),
                    )
    df = table(", ".join(f"{name} string" for name in names), *rows)
    assert_rows_equal(near_keys(df, list(names), Fraction(9, 10)), expected.values())


def test_empty_table_has_no_keys_or_dependencies(table):
    empty_df = table("a int, b int")
    assert near_keys(empty_df, ["a", "b"]).isEmpty()
    assert dependencies.find_approximate_dependencies(empty_df, ["a", "b"]).isEmpty()


@pytest.mark.parametrize("rows_per_bucket", [1, 25, 10_000])
def test_minimal_dependencies_are_independent_of_bucket_size(
    table, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(dependencies, "MANY_VALUES", 20)
    rng, names, rows = random.Random(9), "abcde", []
    for _ in range(400):
        a = rng.choice([0, rng.randrange(60)])
        b = rng.choice([None, 1, 2])
        noise = rng.random() < 0.04
        rows.append((a, b, (a + noise) % 5, a * 3 + (b or 0), rng.randrange(2)))
    expected = {}
    for size in (1, 2, 3):
        for lhs in combinations(range(5), size):
            for rhs in set(range(5)) - set(lhs):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in lhs)][row[rhs]] += 1
                violations = len(rows) - sum(
                    max(group.values()) for group in groups.values()
                )
                implied = any(
                    set(known_lhs) < set(lhs) and known_rhs == rhs
                    for known_lhs, known_rhs in expected
                )
                if violations * 20 <= len(rows) and not implied:
                    label = ",".join(names[i] for i in lhs)
                    expected[lhs, rhs] = (
                        label,
                        names[rhs],
                        len(groups),
                        violations,
                        violations / 400,
                    )
    df = table(", ".join(f"{name} int" for name in names), *rows)
    actual_df = dependencies.find_approximate_dependencies(
        df, list(names), rows_per_bucket=rows_per_bucket
    )
    assert len(expected) > 3
    assert_rows_equal(actual_df, expected.values())


def reference_greedy_slices(rows, limit=10):
    """Greedily select failure hotspots from rows of three dimensions and a failure flag."""
    hotspots = []
    while rows and len(hotspots) < limit:
        slices, failure_rate = defaultdict(list), Fraction(
            sum(row[3] for row in rows), len(rows)
        )
        for row in rows:
            for fixed_dims in (*combinations(range(3), 1), *combinations(range(3), 2)):
                if all(row[i] is not None for i in fixed_dims):
                    slices[
                        tuple((row[i],) if i in fixed_dims else () for i in range(3))
                    ].append(row[3])
        excess = {
            key: sum(flags) - len(flags) * failure_rate for key, flags in slices.items()
        }
        best = min(excess, key=lambda key: (-excess[key], key), default=None)
        if best is None or excess[best] <= 0:
            break
        values, flags = [part[0] if part else None for part in best], slices[best]
        hotspots.append(
            (len(hotspots) + 1, *values, len(flags), sum(flags), float(excess[best]))
        )
        rows = [
            row
            for row in rows
            if any(part and part[0] != x for part, x in zip(best, row))
        ]
    return hotspots


def test_hotspots_with_ties_and_nulls(table):
    rng = random.Random(2)
    domains = (
        ["", "a", None],
        [1, 2, None],
        [date(2024, 1, 1), date(2024, 1, 2)],
        [True, False],
    )
    rows = [tuple(map(rng.choice, domains)) for _ in range(24)]
    df = table("a string, b int, c date, bad boolean", *rows)
    assert_rows_equal(
        find_hotspots(df, F.col("bad"), ["a", "b", "c"]), reference_greedy_slices(rows)
    )
    assert find_hotspots(df, F.lit(True), ["a", "b", "c"]).isEmpty()


def test_claim_hotspots_match_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    failure_flags_sql = f"""
        SELECT broker_code, channel, loaded_at::DATE, bool_or(holds IS FALSE)
        FROM ({sql.CLAIM_OUTCOMES}) GROUP BY row_no, 1, 2, 3
    """
    expected = reference_greedy_slices(query(failure_flags_sql, data_dir))
    assert_rows_equal(discovery.failure_hotspots(spark, str(data_dir)), expected)


def test_repairs_are_ranked_by_distance_then_frequency_then_value(table):
    codes = [
        "GBP",
        "GBP",
        "GIP",
        "EUR",
        "EUA",
        " gbp",
        "GXP",
        "EU",
        "€",
        "DOLLAR",
        None,
    ]
    rule = Rule(1, "code", "code IN ('GBP', 'GIP', 'EUR', 'EUA', 'DOLLARS')")
    repairs_df = suggest_repairs(table("code string", *zip(codes)), [rule])
    assert_rows_equal(
        repairs_df.select("value", "suggestion", "distance"),
        [(" gbp", "GBP", 0), ("GXP", "GBP", 1), ("EU", "EUA", 1)]
        + [("€", None, None), ("DOLLAR", None, None)],
    )
    assert suggest_repairs(table("code string", ("a",)), []).isEmpty()


def test_suggested_rules_evaluate_on_new_data_and_round_trip_through_csv(
    spark, table, tmp_path
):
    schema = "`odd name` string, x double, id string, never int"
    codes = ["it's", 'a;"b\\']
    train_df = table(
        schema, *[(codes[n % 2], float(n), str(n), None) for n in range(200)]
    )
    suggested = suggestions.learn_suggestions(train_df, ["x"])
    holdout_df = table(
        schema, ("it's", math.nan, "", 1), ("new", 0.0, None, 1), (None, 197.0, "", 1)
    )
    assert_rows_equal(
        suggestions.evaluate_suggestions(holdout_df, suggested),
        [
            ("odd name", "complete", None, None, None, 3, 1),
            ("x", "complete", None, None, None, 3, 0),
            ("id", "complete", None, None, None, 3, 1),
            ("x", "range", 1.0, 197.0, None, 3, 1),
            ("odd name", "allowed", None, None, "a;\"b\\,it's", 3, 1),
        ],
    )
    rules = suggestions.to_rule_set(suggested)
    path = str(tmp_path / "rules.csv")
    config_files.write_rules(spark, rules, path)
    reloaded = config_files.get_rules(config_files.RULES_FILE.read(spark, path))
    assert (
        reloaded.lines
        == rules.lines
        == tuple(filter_valid_rules(holdout_df, reloaded.rules))
    )


@pytest.mark.usefixtures("either_size")
def test_rare_combination_of_common_values_ranks_first(table):
    rows = [(n, "pet", "vet") for n in range(64)] + [
        (n, "car", "crash") for n in range(64, 96)
    ]
    rows += [(98, None, "vet"), (99, "pet", "crash")]
    claims_df = table("id int, product string, cause string", *rows)
    features = {name: F.col(name) for name in ("product", "cause")}
    ranked = (
        score_unusual_records(claims_df, features, keep=["id"])
        .orderBy("rank")
        .collect()
    )
    reason = "where product is pet, cause is vet on 64 rows but crash on 1"
    assert_rows_equal(ranked[:1], [(99, 1, 6.0, reason)])
    assert Counter(row[1:] for row in ranked[1:]) == {(2, 0.0, None): 97}


def test_reused_rule_preserves_string_literals_and_function_names():
    rule = Rule(1, "lower", "lower(LOWER) != 'lower' OR `lower` = ''")
    reusable_rule = meanings.ReusableRule("t", rule, StringType())
    assert (
        reusable_rule.condition_for("e mail")
        == "lower(`e mail`) != 'lower' OR `e mail` = ''"
    )


def test_infers_semantic_types_from_values_and_proposes_only_passing_rules(table):
    # The email addresses and phone numbers are synthetic.
    columns = {
        "known": ["GB", "FR"],
        "fits": ["FR", "GB", None],
        "same kind, other codes": ["US", "CA"],
        "phone": [f"person{n}@example.com" for n in range(9)] + ["junk", "n/a", " "],
        "email": ["+999 1234 5678", "01234 567890"],
        "price": ["12.50", "-3", "1,5"],
        "blank": ["", "NULL", None],
    }
    cells_df = table(
        "source_name string, column string, value string",
        *[("t", name, value) for name, values in columns.items() for value in values],
    )
    reusable_rule = meanings.ReusableRule(
        "t", Rule(7, "known", "known IN ('GB', 'FR')"), StringType()
    )
    is_known = F.col("column") == "known"
    actual_df = meanings.propose_rules(
        cells_df.filter(is_known), cells_df.filter(~is_known), [reusable_rule]
    )
    assert_rows_equal(
        actual_df.select("column", "meaning", "confidence", "proposed_rule"),
        [
            ("known", "country_code", 1.0, None),
            ("fits", "country_code", 1.0, "`fits` IN ('GB', 'FR')"),
            ("same kind, other codes", "country_code", 1.0, None),
            ("phone", "email", 0.9, None),
            ("email", "phone", 1.0, None),
            ("price", "amount", 1.0, None),
            ("blank", "empty", None, None),
        ],
    )


def test_semantic_type_is_independent_of_value_length(table):
    type_by_values = {
        ("theft", "flood"): "category",
        ("tier_1", "tier_2"): "category",
        ("accidental_damage_home", "escape_of_water_home"): "category",
        (
            "a long standard reason " * 9 + "one",
            "a long standard reason " * 9 + "two",
        ): "category",
        ("1.000", "0.250"): "share",
        ("1.0000", "0.2500"): "share",
        ("1." + "0" * 200, "0." + "25" * 100): "share",
    }
    rows = [(values[0], value) for values in type_by_values for value in values * 5]
    actual_df = meanings.infer_semantic_types(
        table("column string, value string", *rows)
    )
    expected = [
        (values[0], semantic_type) for values, semantic_type in type_by_values.items()
    ]
    assert_rows_equal(actual_df.select("column", "meaning"), expected)


def test_feed_columns_get_semantic_types_and_matching_rules(spark, data_root):
    actual = discovery.column_meaning_detection(
        spark, str(data_root / "sf0.01")
    ).collect()
    semantic_types = {(row.source_name, row.column): row.meaning for row in actual}
    expected = {
        ("feed leads", "email"): "email",
        ("feed leads", "country"): "country_code",
        ("feed payments", "amount"): "amount",
        ("feed payments", "paid_on"): "date",
        ("feed payments", "approved"): "flag",
        ("feed calls", "outcome"): "category",
        ("feed repairs", "Spare"): "empty",
        ("contacts", "phone"): "phone",
        ("contacts", "postcode"): "postcode",
        ("claims", "description"): "text",
    }
    assert {column: semantic_types[column] for column in expected} == expected
    proposed = defaultdict(set)
    for row in actual:
        proposed[row.source_name, row.column].add(row.from_rule_id)
    assert (
        proposed["feed leads", "country"] == {14}
        and 7 in proposed["feed leads", "email"]
    )
    assert proposed["feed payments", "claim_ref"] == {20}
    assert (
        proposed["feed payments", "payment_ref"]
        == proposed["contacts", "merged_into"]
        == {None}
    )
