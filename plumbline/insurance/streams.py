"""Streaming data quality checks that replay the stored tables in arrival order.

Each table is replayed in three increments. The streaming query restarts for each increment, as it
would under a scheduler, and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators.summary import select_counts
from plumbline.plans.incremental import DuplicateValueTracker, IncrementalSummary
from plumbline.sources.replay import replay
from plumbline.sources.storage import new_scratch_path
from plumbline.streaming.batches import start_foreach_batch
from plumbline.streaming.links import LinkMonitor
from plumbline.streaming.rows import (
    QuarantineRouter,
    TopInvalidValues,
    WindowedValidity,
)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the exact quality summary as claims arrive."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    work_dir = new_scratch_path(spark, "running-summary")
    summary = IncrementalSummary(spark, work_dir, rules)
    replay(
        [claims],
        "loaded_at",
        lambda stream: start_foreach_batch(stream, work_dir, summary.add),
    )
    return select_counts(summary.latest())


ALL_CLAIMS_SUMMARY_SQL = (
    f"SELECT {sql.SUMMARY_COUNTS} FROM ({sql.summary('FROM claims', 'CLAIM')})"
)


def stream_window_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the claim rules over 24-hour ``reported_at`` windows that slide by six hours."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    work_dir = new_scratch_path(spark, "windowed-validity")
    monitor = WindowedValidity(spark, work_dir, rules, "reported_at", "loaded_at")
    replay([claims], "loaded_at", monitor.start)
    return monitor.rows()


WINDOW_VALIDITY_SQL = f"""
    SELECT window_start, rule_id, count(*) AS total_count, count(*) FILTER (holds) AS valid_count,
           count(*) FILTER (NOT holds) AS broken, broken * 10 > total_count AS alert
    FROM (
        SELECT rule_id, holds,
               time_bucket(INTERVAL 6 HOUR, reported_at) - to_hours(unnest([0, 6, 12, 18]))
                   AS window_start
        FROM ({sql.CLAIM_OUTCOMES})
        WHERE reported_at BETWEEN loaded_at - INTERVAL 7 DAY AND loaded_at
    ) GROUP BY 1, 2
"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming contacts to a clean or quarantine table and return the quarantined rows."""
    contacts, rules = Tables(spark, data_dir).with_rules("contacts", "CONTACT")
    router = QuarantineRouter(spark, new_scratch_path(spark, "routed-contacts"), rules)
    replay([contacts], "loaded_at", router.start)
    return router.quarantine().selectExpr(
        "contact_id", "source_system", "loaded_at", "dq_broken_rules AS broken_rules"
    )


QUARANTINED_CONTACTS_SQL = f"""
    SELECT contact_id, source_system, loaded_at,
           string_agg(rule_id, ',' ORDER BY rule_id) AS broken_rules
    FROM ({sql.outcomes("FROM contacts", "CONTACT", sql.CONTACTS)})
    WHERE NOT holds GROUP BY row_no, 1, 2, 3
"""


def stream_invalid_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 50 most frequent invalid values for each contact rule."""
    tables = Tables(spark, data_dir)
    contacts, rules = tables.with_rules("contacts", "CONTACT")
    source = tables.source("CONTACT")
    tracker = TopInvalidValues(spark, new_scratch_path(spark, "top-invalid"), rules)
    replay(
        [contacts],
        "loaded_at",
        lambda stream: tracker.start(stream.filter(source.keeps)),
    )
    return tracker.rows()


TOP_INVALID_CONTACT_VALUES_SQL = f"""
    SELECT rule_id, rank::INT AS rank, "column", value, count
    FROM ({sql.invalid_values(sql.CONTACT_BASE, "CONTACT", sql.CONTACTS)}) WHERE rank <= 50
"""


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate claim keys, whether they arrive in the same batch or months apart."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    work_dir = new_scratch_path(spark, "repeats")
    tracker = DuplicateValueTracker(spark, work_dir, rules.unique_columns, "loaded_at")
    keys = claims.select(*dict.fromkeys([*rules.unique_columns, "loaded_at"]))
    replay(
        [keys],
        "loaded_at",
        lambda stream: start_foreach_batch(stream, work_dir, tracker.add),
    )
    return tracker.rows()


DUPLICATE_CLAIM_KEYS_SQL = f"""
    SELECT "column", value, count(*) AS count, min(loaded_at) AS first_seen,
           list(loaded_at ORDER BY loaded_at)[2] AS first_repeat, max(loaded_at) AS last_seen
    FROM ({sql.cells("FROM claims", sql.CLAIMS, "loaded_at,")})
    WHERE value IS NOT NULL
      AND "column" IN ({sql.uniqueness_check_columns("CLAIM")})
    GROUP BY ALL HAVING count(*) > 1
"""


def stream_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with no matching contact on arrival, and flag the contact as late or missing."""
    claims, contacts = Tables(spark, data_dir).several("claims", "contacts").values()
    join_columns = ["contact_id", "loaded_at"]
    inputs = [claims.select("claim_id", *join_columns), contacts.select(join_columns)]
    monitor = LinkMonitor(spark, new_scratch_path(spark, "claimants"), *join_columns)
    replay(inputs, "loaded_at", monitor.start)
    return monitor.findings()


EARLY_CLAIMS_SQL = """
    SELECT claim_id, contact_id, loaded_at,
           if(arrival <= loaded_at + INTERVAL 7 DAY, 'late_parent', 'orphan') AS state,
           if(state = 'late_parent', arrival, NULL) AS parent_at
    FROM claims
    LEFT JOIN (SELECT contact_id, min(loaded_at) AS arrival FROM contacts GROUP BY ALL)
        USING (contact_id)
    WHERE contact_id IS NOT NULL AND (arrival IS NULL OR arrival > loaded_at)
"""
