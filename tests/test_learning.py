"""Tests for model accuracy on held-out rows, data leakage and edge-case inputs."""

import math
from bisect import bisect_left, bisect_right
from statistics import median

import pytest
from pyspark.sql import functions as F

from plumbline.insurance import learning, sql
from plumbline.insurance.tables import Tables
from plumbline.operators import models
from tests.support import assert_rows_equal, query


def copy_tables_with_overrides(spark, source_dir, target_dir, table_name, **overrides):
    """Write one table to `target_dir` with column overrides and symlink the other tables."""
    for path in source_dir.glob("*.parquet"):
        if path.stem != table_name:
            (target_dir / path.name).symlink_to(path)
    df = spark.read.parquet(str(source_dir / f"{table_name}.parquet"))
    df.withColumns(overrides).write.parquet(str(target_dir / f"{table_name}.parquet"))
    return str(target_dir)


def test_label_comes_from_latest_non_null_review_decision(table):
    reviews_df = table(
        "claim int, rejected boolean, day int, number int",
        (1, True, 1, 9),
        (1, False, 2, 1),
        (1, None, 3, 2),
        (2, False, 1, 3),
        (2, True, 1, 4),
        (3, None, 1, 5),
    )
    labels_df = models.get_latest_labels(
        reviews_df, "claim", "rejected", ["day", "number"]
    )
    assert_rows_equal(labels_df, [(1, False), (2, True)])


def test_magnitude_bucket_handles_edge_cases(table):
    buckets = {
        -5.0: -1.0,
        0.0: 0.0,
        5.0: 4.0,
        math.inf: math.inf,
        math.nan: math.nan,
        None: None,
    }
    amounts_df = table("x double", *zip(buckets))
    assert_rows_equal(
        amounts_df.select("x", models.magnitude_bucket(F.col("x"))), buckets.items()
    )


def test_rejected_new_claims_score_higher_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    scored = learning.review_reject_model(spark, str(data_dir)).collect()
    new_claims_sql = "SELECT claim_id FROM claims GROUP BY 1 HAVING min(loaded_at) >= DATE '2024-05-01'"
    assert_rows_equal([row[:1] for row in scored], query(new_claims_sql, data_dir))
    assert all(0 <= row.score <= 1 for row in scored)
    accepted = sorted(row.score for row in scored if row.label is False)
    rejected = [row.score for row in scored if row.label]
    u_statistic = (
        sum(bisect_left(accepted, s) + bisect_right(accepted, s) for s in rejected) / 2
    )
    assert u_statistic / (len(accepted) * len(rejected)) > 0.8

    is_new = F.expr(f"claim_id IN ({', '.join(str(row.claim_id) for row in scored)})")
    flipped_label = F.col("rejected") != is_new
    modified_dir = copy_tables_with_overrides(
        spark, data_dir, tmp_path, "steward_reviews", rejected=flipped_label
    )
    rerun_df = learning.review_reject_model(spark, modified_dir).drop("label")
    assert_rows_equal(rerun_df, [(row.claim_id, row.score) for row in scored])


@pytest.mark.parametrize("labels", [[], [True] * 8, [False] * 8])
def test_classifier_handles_single_class_or_empty_training_set(table, tmp_path, labels):
    train_df = table(
        "tokens array<string>, label boolean", *[(["a"], label) for label in labels]
    )
    models.train_classifier(train_df, str(tmp_path / "model"))
    unseen_df = table("tokens array<string>", (["a", "unseen"],))
    score = models.classify(unseen_df, str(tmp_path / "model")).first().score
    assert 0 < score < 1 and (score > 0.5) == any(labels)


def test_models_learn_rare_predictive_feature_among_common_ones(spark, tmp_path):
    kind_sql = "IF(id < 4, 'rare', string(id % 400))"
    df = spark.range(8004).selectExpr(
        f"{kind_sql} AS kind", "id < 4 OR id DIV 400 % 5 = 0 AS label"
    )
    train_df = df.selectExpr("*", "array(kind) AS tokens")
    models.train_classifier(train_df, str(tmp_path / "model"))
    scored_df = models.classify(train_df, str(tmp_path / "model"))
    scores = dict(scored_df.select("kind", "score").collect())
    assert scores.pop("rare") > 2 * max(scores.values())

    amounts_df = df.selectExpr(
        "kind", "IF(kind = 'rare', 900D, 100D) AS amount", "1D AS scale"
    )
    features = {"kind": F.col("kind")}
    estimated_df = models.estimate_amounts(
        amounts_df, "amount", F.lit(True), "scale", features
    )
    assert estimated_df.filter("kind = 'rare'").first().estimate == pytest.approx(
        900, rel=0.02
    )


def test_premium_estimates_beat_median_baseline_without_target_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    predictions = learning.impute_missing_premium(spark, str(data_dir)).collect()
    train_filter = "coalesce(premium > 0 AND start_date < DATE '2024-01-01', false)"
    policies_sql = (
        "SELECT policy_id, if(premium > 0, 'test', 'imputed'), premium FROM policies"
    )
    assert_rows_equal(
        [row[:3] for row in predictions],
        query(f"{policies_sql} WHERE NOT {train_filter}", data_dir),
    )
    assert all(0 < row.estimate < math.inf for row in predictions)
    ((baseline,),) = query(
        f"SELECT median(premium)::DOUBLE FROM policies WHERE {train_filter}", data_dir
    )
    test_pairs = [
        (float(row.premium), row.estimate) for row in predictions if row.role == "test"
    ]
    error = median(
        abs(estimate - premium) / premium for premium, estimate in test_pairs
    )
    assert (
        error
        < median(abs(baseline - premium) / premium for premium, _ in test_pairs) / 3
    )

    tripled_premium = F.expr(
        f"CAST(IF({train_filter}, premium, premium * 3) AS DECIMAL(12, 2))"
    )
    modified_dir = copy_tables_with_overrides(
        spark, data_dir, tmp_path, "policies", premium=tripled_premium
    )
    rerun_df = learning.impute_missing_premium(spark, modified_dir)
    assert_rows_equal(
        rerun_df.select("policy_id", "estimate"),
        [(row[0], row.estimate) for row in predictions],
    )


def test_amounts_are_estimated_for_null_and_unseen_inputs(table):
    train_rows = [(100.0 * scale, float(scale), "a") for scale in range(1, 9)]
    edge_cases = [
        (None, None, None),
        (-1.0, 0.0, "unseen"),
        (0.0, 1e300, "a"),
        (None, math.nan, "a"),
    ]
    df = table("amount double, scale double, kind string", *train_rows, *edge_cases)

    def fit_predict(train_filter):
        result_df = models.estimate_amounts(
            df, "amount", train_filter, "scale", {"k": F.col("kind")}
        )
        return [row.estimate for row in result_df.collect()]

    predictions = fit_predict(F.lit(True))
    assert predictions[:8] == pytest.approx([row[0] for row in train_rows], rel=0.01)
    assert all(99 < estimate < 801 for estimate in predictions)
    assert fit_predict(F.col("scale") == 2) == pytest.approx([200.0] * 12)
    assert fit_predict(F.lit(False)) == [None] * 12


def test_ranks_all_passing_claims_with_injected_anomalies_near_top(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    is_injected = F.expr("claim_id % 400 = 0 AND cause_code = 'COLL'")
    wrong_group = F.when(is_injected, "health").otherwise(F.col("cause_group"))
    modified_dir = copy_tables_with_overrides(
        spark, data_dir, tmp_path, "claims", cause_group=wrong_group
    )
    ranked = learning.unusual_record_scores(spark, modified_dir).collect()
    passing_sql = f"""
        SELECT claim_id FROM ({sql.CLAIM_OUTCOMES}) GROUP BY row_no, 1 HAVING bool_and(holds)
    """
    assert_rows_equal([row[:1] for row in ranked], query(passing_sql, data_dir))
    injected_ids = {
        row.claim_id
        for row in Tables(spark, modified_dir)["claims"].filter(is_injected).collect()
    }
    ranks = [row.rank for row in ranked if row.claim_id in injected_ids]
    assert ranks and max(ranks) < 0.02 * len(ranked)
