"""Approximate and sample-based checks, for when exact checks are too expensive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.insurance.profiles import CLAIM_MEASURES
from plumbline.insurance.tables import Tables
from plumbline.operators import estimates
from plumbline.operators.cells import union_with_tag
from plumbline.operators.invalid import sample_failing_keys
from plumbline.plans.exports import overwrite_parquet
from plumbline.runtime import run_in_parallel
from plumbline.sources.storage import new_scratch_path

HIGH_CARDINALITY_COLUMNS = {
    "claims": ("claim_id", "claim_ref", "policy_id", "description"),
    "contacts": ("contact_id", "email", "phone", "postcode"),
}
CLAIM_IDS = ("claim_id", "claim_ref", "policy_id", "contact_id")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three largest tables using sketches instead of exact distinct counts."""
    tables = Tables(spark, data_dir).several("claims", "contacts", "quote_forms")
    return union_with_tag(
        {name: estimates.estimate_profile(df) for name, df in tables.items()}
    )


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate uniqueness and distinctness of the high-cardinality columns."""
    tables = Tables(spark, data_dir)

    def estimate(name: str) -> DataFrame:
        return estimates.estimate_uniqueness(
            tables[name], HIGH_CARDINALITY_COLUMNS[name]
        )

    results = run_in_parallel(
        spark, [partial(estimate, name) for name in HIGH_CARDINALITY_COLUMNS]
    )
    return union_with_tag(dict(zip(HIGH_CARDINALITY_COLUMNS, results)))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the claim measures per currency, as a basis for range rules."""
    claims = Tables(spark, data_dir)["claims"]
    return estimates.estimate_quantiles(
        claims, CLAIM_MEASURES, ["currency"], PERCENTILES
    )


def approx_frequent_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invalid values per claim rule without counting every value."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    return estimates.frequent_invalid_values(claims, rules.rules)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store claim ID sketches per load day and merge them into distinct counts per window."""
    claims = Tables(spark, data_dir)["claims"]
    sketches = estimates.daily_sketches(claims, CLAIM_IDS, F.to_date("loaded_at"))
    stored = overwrite_parquet(sketches, new_scratch_path(spark, "daily-sketches"))
    return estimates.unique_counts_by_window(stored).withColumnRenamed(
        "day", "load_day"
    )


def sampled_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate validity per claim rule from a deterministic 10% sample."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    relative_path = F.substring_index("_metadata.file_path", "/claims.parquet", -1)
    sampling_key = [relative_path, F.col("_metadata.row_index")]
    return estimates.estimate_validity(claims, rules.rules, 0.1, sampling_key)


def invalid_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 failing claims per rule for manual review."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    samples = sample_failing_keys(claims, rules.rules, "claim_id", 20)
    return samples.withColumnRenamed("failing", "failing_claims")
