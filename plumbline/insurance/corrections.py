"""Batch and streaming jobs that apply data steward corrections to the contacts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.plans.corrections import ChangeFeed, CorrectedTable
from plumbline.sources.replay import replay
from plumbline.sources.storage import new_scratch_path
from plumbline.streaming.batches import start_foreach_batch

STEWARD_FEED = ChangeFeed(
    key="contact_id",
    values=("email", "phone", "postcode", "country_code"),
    order=("changed_at", "correction_id"),
)

_NEW_VALUES = ", ".join(
    f"if(op IS NULL, c.{col}, latest.{col}) AS {col}" for col in STEWARD_FEED.values
)
_CORRECTED_CONTACTS = f"""
    WITH original AS MATERIALIZED (SELECT *, row_number() OVER () AS original_row FROM contacts),
    latest AS (
        FROM contact_corrections
        QUALIFY row_number() OVER (
            PARTITION BY contact_id ORDER BY changed_at DESC, correction_id DESC) = 1
    ), corrected AS (
        SELECT c.* REPLACE (coalesce(c.contact_id, latest.contact_id) AS contact_id, {_NEW_VALUES}),
               correction_id
        FROM original c FULL JOIN latest ON c.contact_id = latest.contact_id
        WHERE op IS DISTINCT FROM 'delete'
    )
"""


def _create_corrected_contacts_table(tables: Tables, path: str) -> CorrectedTable:
    contacts_df, rule_set = tables.with_rules("contacts", "CONTACT")
    contacts_table = CorrectedTable(tables.spark, path, STEWARD_FEED, rule_set)
    contacts_table.start_from(contacts_df, tables["contact_corrections"])
    return contacts_table


def corrections_merge_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a copy of the contacts and report fixed and new rule violations."""
    tables = Tables(spark, data_dir)
    contacts_table = _create_corrected_contacts_table(
        tables, new_scratch_path(spark, "corrected-contacts")
    )
    contacts_table.apply("steward-feed", tables["contact_corrections"])
    return contacts_table.recheck()


CORRECTION_EFFECTS_SQL = f"""
    {_CORRECTED_CONTACTS}
    SELECT rule_id, count(*) FILTER (was) AS broken_before,
           count(*) FILTER (was AND NOT now) AS fixed,
           count(*) FILTER (now AND NOT was) AS newly_broken,
           count(*) FILTER (was AND now IS NULL) AS deleted_broken,
           count(*) FILTER (now AND was IS NULL) AS inserted_broken,
           count(*) FILTER (now) AS broken_after
    FROM (SELECT rule_id, original_row, holds IS FALSE AS was
          FROM ({sql.outcomes("FROM original", "CONTACT", sql.CONTACTS)}))
    FULL JOIN (SELECT rule_id, original_row, holds IS FALSE AS now
               FROM ({sql.outcomes("FROM corrected", "CONTACT", sql.CONTACTS)}))
        USING (rule_id, original_row)
    GROUP BY rule_id
"""


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream corrections in arrival order and return the contacts with their violation counts."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "corrected-contacts")
    contacts_table = _create_corrected_contacts_table(tables, path)
    corrections_df = tables["contact_corrections"]
    replay(
        [corrections_df],
        "received_at",
        lambda stream: start_foreach_batch(stream, path, contacts_table.apply),
    )
    return contacts_table.rows().selectExpr(
        STEWARD_FEED.key,
        *STEWARD_FEED.values,
        "dq_correction.correction_id",
        "dq_broken_count AS broken_count",
    )


CORRECTED_CONTACTS_SQL = f"""
    {_CORRECTED_CONTACTS}
    SELECT contact_id, email, phone, postcode, country_code, correction_id,
           (count(*) FILTER (NOT holds))::INT AS broken_count
    FROM ({sql.outcomes("FROM corrected", "CONTACT", sql.CONTACTS)})
    GROUP BY row_no, 1, 2, 3, 4, 5, 6
"""
