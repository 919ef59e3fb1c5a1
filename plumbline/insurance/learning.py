"""Machine learning jobs that prioritize claims for review and impute missing premiums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import RuleSet
from plumbline.functions.rules import violates_any_rule
from plumbline.functions.text import folded
from plumbline.insurance.tables import Tables
from plumbline.operators import models
from plumbline.operators.joins import lookup_join
from plumbline.operators.ranking import top_n_per_group
from plumbline.operators.unusual import score_unusual_records
from plumbline.plans.exports import overwrite_parquet
from plumbline.runtime import checkpoint
from plumbline.sources.storage import new_scratch_path

CLAIM_CODES = ("broker_code", "channel", "status", "currency")


def build_claim_features(rules: RuleSet) -> dict[str, Column]:
    """Build the rejection model's features. Requires an ``outcomes`` array of rule results."""
    measures = {
        "claimed": "claimed_amount",
        "days to report": "datediff(reported_at, loss_date)",
        "days to load": "datediff(loaded_at, reported_at)",
    }
    return {
        **{name: F.col(name) for name in CLAIM_CODES},
        **{
            name: models.magnitude_bucket(F.expr(f"double({expr})"), 3)
            for name, expr in measures.items()
        },
        **{
            f"rule {rule.rule_id}": F.get("outcomes", i)
            for i, rule in enumerate(rules.rules)
        },
        "no claimant": F.isnull("contact_id"),
        "broken rules": F.expr("size(outcomes) - size(array_remove(outcomes, false))"),
    }


def review_reject_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on reviewed claims first loaded before May 2024 and score newer claims.

    Claims submitted more than once are deduplicated to their earliest record.
    """
    tables = Tables(spark, data_dir)
    claims, rules = tables.with_rules("claims", "CLAIM")
    order_by = ["reviewed_at", "review_id"]
    labels = models.get_latest_labels(
        tables["steward_reviews"], "claim_id", "rejected", order_by
    )
    outcomes = F.array(*[rule.holds for rule in rules.rules]).cast("array<boolean>")
    input_cols = (
        "loaded_at",
        "reported_at",
        "loss_date",
        "claimed_amount",
        "contact_id",
        *CLAIM_CODES,
    )
    records = claims.select("claim_id", *input_cols, outcomes.alias("outcomes"))
    earliest = top_n_per_group(
        records, ["claim_id"], [F.col(name) for name in (*input_cols, "outcomes")], 1
    )

    is_train = F.expr("loaded_at < TIMESTAMP_NTZ '2024-05-01'")
    model_input = earliest.join(labels, "claim_id", "left").filter(
        ~is_train | F.isnotnull("label")
    )
    examples = checkpoint(model_input).withColumn(
        "tokens", models.feature_tokens(build_claim_features(rules))
    )
    model_path = new_scratch_path(spark, "reject-model")
    models.train_classifier(examples.filter(is_train), model_path)
    return models.classify(examples.filter(~is_train), model_path).select(
        "claim_id", "label", "score"
    )


def impute_missing_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the policies with null or non-positive premiums imputed.

    The model is trained on policies that started before 2024. Later policies with a valid premium
    are returned as ``test`` rows for evaluation, along with the ``imputed`` rows.
    """
    role = F.expr(
        "CASE WHEN premium > 0 AND start_date < DATE '2024-01-01' THEN 'learning'"
        " WHEN premium > 0 THEN 'test' ELSE 'imputed' END"
    )
    policies = Tables(spark, data_dir)["policies"].withColumn("role", role)
    features = {name: folded(name) for name in ("product", "currency")}
    predictions = models.estimate_amounts(
        policies, "premium", F.expr("role = 'learning'"), "sum_insured", features
    )
    premium_type = policies.schema["premium"].dataType
    is_imputed = F.expr("role = 'imputed' AND estimate IS NOT NULL")
    imputed = predictions.withColumns(
        {
            "premium": F.coalesce(
                F.when(is_imputed, F.col("estimate").cast(premium_type)), "premium"
            ),
            "premium_is_estimate": is_imputed,
            "recorded_premium": F.col("premium"),
        }
    )
    stored = overwrite_parquet(imputed, new_scratch_path(spark, "filled-policies"))
    return stored.filter("role != 'learning'").selectExpr(
        "policy_id", "role", "recorded_premium AS premium", "estimate"
    )


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for claims that pass every rule, using claim and policy features.

    Policies that violate a rule are already known to be invalid, so the join excludes them.
    """
    tables = Tables(spark, data_dir)
    claims, rules = tables.with_rules("claims", "CLAIM")
    policies, policy_rules = tables.with_rules("policies", "POLICY")
    valid_policies = policies.filter(~violates_any_rule(policy_rules.rules)).selectExpr(
        "policy_id",
        "product",
        "sum_insured",
        "start_date",
        "end_date",
        "currency AS policy_currency",
        "broker_code AS policy_broker",
    )
    valid_claims = claims.filter(~violates_any_rule(rules.rules))
    features = {
        name: F.col(name) for name in ("product", "cause_code", "cause_group", "status")
    } | {
        "claimed size": models.magnitude_bucket(F.expr("double(claimed_amount)"), 4),
        "payment": F.expr(
            "CASE WHEN paid_amount IS NULL THEN 'absent' WHEN paid_amount <= 0 THEN 'nothing'"
            " WHEN paid_amount * 20 < claimed_amount THEN 'a sliver' ELSE 'substantial' END"
        ),
        "within the sum insured": F.expr("claimed_amount <= sum_insured"),
        "within the cover period": F.expr("loss_date BETWEEN start_date AND end_date"),
        "currency as on the policy": F.expr("currency = policy_currency"),
        "broker as on the policy": F.expr("broker_code = policy_broker"),
    }
    enriched_claims = lookup_join(valid_claims, valid_policies, ["policy_id"], "left")
    return score_unusual_records(
        enriched_claims, features, keep=["claim_id", "loaded_at"]
    )
