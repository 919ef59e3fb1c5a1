"""Claim data quality over time: quality gates, monitoring and incremental metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.columns import truncate_to_month
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import monitoring
from plumbline.operators.distributions import compute_timeliness
from plumbline.operators.summary import select_counts
from plumbline.plans.incremental import (
    DailyRuleMetrics,
    InvalidValueTracker,
    IncrementalSummary,
)
from plumbline.plans.load_gate import DailyLoadPublisher
from plumbline.sources.replay import iter_monthly_loads
from plumbline.sources.storage import new_scratch_path

_LOAD_MONTH = "date_trunc('month', loaded_at)::DATE"
_DAILY_BREACHES = f"""
    SELECT loaded_at::DATE AS load_day, rule_id, count(*) AS total_count,
           count(*) FILTER (NOT holds) AS broken, broken * 10 > total_count AS in_breach
    FROM ({sql.CLAIM_OUTCOMES}) GROUP BY 1, 2
"""


def load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each daily load unless any rule's failure rate exceeds 10%; return the decisions."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    publisher = DailyLoadPublisher(
        spark, new_scratch_path(spark, "gated-claims"), rules
    )
    publisher.admit(claims, "loaded_at")
    published = (
        publisher.published()
        .groupBy("load_day")
        .agg(F.count("*").alias("published_rows"))
    )
    return (
        publisher.decisions()
        .join(published, "load_day", "left")
        .fillna(0, "published_rows")
    )


LOAD_DECISIONS_SQL = f"""
    SELECT load_day, total_count, if(broken > 0, rule_id, NULL) AS worst_rule_id,
           broken AS worst_broken, if(in_breach, 'held', 'published') AS decision,
           if(in_breach, 0, total_count) AS published_rows
    FROM ({_DAILY_BREACHES})
    QUALIFY row_number() OVER (PARTITION BY load_day ORDER BY broken DESC, rule_id) = 1
"""


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive load days on which a claim rule's failure rate exceeded 10%."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    return monitoring.find_breach_periods(claims, rules.rules, F.to_date("loaded_at"))


BREACH_EPISODES_SQL = f"""
    SELECT rule_id, min(load_day) AS first_day, max(load_day) AS last_day, count(*) AS day_count,
           sum(broken)::BIGINT AS broken, max(broken / total_count) AS worst_share,
           max(load_day) = (SELECT max(loaded_at)::DATE FROM claims) AS ongoing
    FROM (
        SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY load_day)
                  - row_number() OVER (PARTITION BY rule_id, in_breach ORDER BY load_day) AS run
        FROM ({_DAILY_BREACHES})
    ) WHERE in_breach GROUP BY rule_id, run
"""


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily claim metrics against a trailing four-week baseline."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    metrics = monitoring.daily_metrics(claims, rules, F.to_date("loaded_at"))
    return monitoring.detect_anomalies(metrics).withColumnRenamed("day", "load_day")


METRIC_ANOMALIES_SQL = f"""
    WITH metrics AS (
        SELECT 'rows' AS metric, loaded_at::DATE AS load_day, count(*)::DOUBLE AS value
        FROM claims GROUP BY ALL
        UNION ALL
        SELECT 'complete:' || "column", loaded_at::DATE, count(value) / count(*)
        FROM ({sql.cells("FROM claims", sql.CLAIMS, "loaded_at,")})
        WHERE "column" IN (SELECT column_name FROM ({sql.config("CLAIM")})) GROUP BY ALL
        UNION ALL
        SELECT 'valid:' || rule_id, loaded_at::DATE, count(*) FILTER (holds) / count(*)
        FROM ({sql.CLAIM_OUTCOMES}) GROUP BY ALL
    )
    SELECT metric, load_day, value, median(value) OVER history AS expected,
           mad(value) OVER history AS spread,
           abs(value - expected) > 6 * spread + 0.01 + 1e-9 AS anomalous
    FROM metrics
    WINDOW history AS (
        PARTITION BY metric ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER history >= 14
"""


def arrival_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between claims being reported and loaded, per load month and channel."""
    claims = Tables(spark, data_dir)["claims"].withColumn(
        "load_month", truncate_to_month("loaded_at")
    )
    return compute_timeliness(
        claims, "reported_at", "loaded_at", ["load_month", "channel"]
    )


ARRIVAL_LAGS_SQL = f"""
    SELECT * EXCLUDE (lags), {sql.percentile_disc("lags", 50)} AS median_lag,
           {sql.percentile_disc("lags", 95)} AS p95_lag, lags[-1] AS max_lag
    FROM (
        SELECT {_LOAD_MONTH} AS load_month, channel, count(*) AS total_count,
               count(*) - count(lag) AS undated, count(*) FILTER (lag < 0) AS early,
               count(*) FILTER (lag > 604800) AS late,
               list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
        FROM (
            SELECT *, floor((epoch_us(loaded_at) - epoch_us(reported_at)) / 1e6)::BIGINT AS lag
            FROM claims
        ) GROUP BY ALL
    )
"""


def daily_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rule counts per report day as each month of claims is loaded."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    metrics = DailyRuleMetrics(
        spark, new_scratch_path(spark, "daily-metrics"), rules, "reported_at"
    )
    for month, batch_df in iter_monthly_loads(claims, "loaded_at"):
        metrics.add(str(month), batch_df, month)
    return metrics.rows().withColumnsRenamed(
        {"day": "report_day", "last_loaded_on": "last_load_month"}
    )


DAILY_RULE_METRICS_SQL = f"""
    SELECT reported_at::DATE AS report_day, rule_id, count(*) AS total_count,
           count(*) - count(value) AS missing, count(*) FILTER (holds) AS valid_count,
           count(*) FILTER (NOT holds) AS broken, valid_count / total_count AS valid_pct,
           max({_LOAD_MONTH}) AS last_load_month
    FROM ({sql.CLAIM_OUTCOMES}) GROUP BY 1, 2
"""


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact cumulative claim summary after each monthly load, reading each load once."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    summary = IncrementalSummary(
        spark, new_scratch_path(spark, "running-summary"), rules
    )
    for month, batch_df in iter_monthly_loads(claims, "loaded_at"):
        summary.add(str(month), batch_df)
    history = summary.history().filter("total_count > 0")
    return select_counts(
        history.withColumn("through_month", F.to_date("load")), "through_month"
    )


_CUMULATIVE_MONTHLY_CLAIMS = f"""
    FROM claims JOIN (SELECT DISTINCT {_LOAD_MONTH} AS through_month FROM claims)
    ON {_LOAD_MONTH} <= through_month
"""
SUMMARY_HISTORY_SQL = f"""
    SELECT segment AS through_month, {sql.SUMMARY_COUNTS}
    FROM ({sql.summary(_CUMULATIVE_MONTHLY_CLAIMS, "CLAIM", segment="through_month")})
"""


def invalid_value_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every invalid claim value and label it new, ongoing or gone as of the latest month."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    tracker = InvalidValueTracker(
        spark, new_scratch_path(spark, "register"), rules, "loaded_at"
    )
    for month, batch_df in iter_monthly_loads(claims, "loaded_at"):
        tracker.add(str(month), batch_df)
    return tracker.rows(since=month)


INVALID_VALUE_HISTORY_SQL = f"""
    WITH latest AS (SELECT max({_LOAD_MONTH}) FROM claims)
    SELECT rule_id, value, count(*) AS count,
           min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
           CASE WHEN first_seen >= (FROM latest) THEN 'new'
                WHEN last_seen < (FROM latest) THEN 'gone'
                ELSE 'ongoing' END AS state
    FROM ({sql.CLAIM_OUTCOMES}) WHERE NOT holds GROUP BY 1, 2
"""
