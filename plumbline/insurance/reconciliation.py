"""Reconciliation checks for missing, duplicate and modified rows in the insurance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators.cells import union_with_tag
from plumbline.operators.reconciliation import (
    column_differences,
    count_redeliveries,
    find_sequence_gaps,
)

# Sequentially assigned IDs. Formatted references are excluded: a row can arrive with a blank or
# placeholder reference, which does not mean the row is missing.
SEQUENTIAL_ID_COLUMNS = {
    "claims": "claim_id",
    "contacts": "contact_id",
    "policies": "policy_id",
}


def extraction_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contact and claim extractions with their base rows, column by column."""
    tables = Tables(spark, data_dir)
    use_cases = {name: tables.use_case(name) for name in ("CONTACT", "CLAIM")}
    diffs = {
        name: column_differences(c.base_rows, c.extraction)
        for name, c in use_cases.items()
    }
    return union_with_tag(diffs, "use_case")


def _differences_sql(
    use_case: str, before: str, after: str, columns: dict[str, str]
) -> str:
    return f"""
        WITH was AS ({sql.cells(before, columns)}), now AS ({sql.cells(after, columns)})
        SELECT '{use_case}' AS use_case, "column",
               count(*) FILTER (side = 'was') AS rows_before,
               count(*) FILTER (side = 'now') AS rows_after,
               count(*) FILTER (side = 'was' AND value IS NULL) AS missing_before,
               count(*) FILTER (side = 'now' AND value IS NULL) AS missing_after,
               count(*) FILTER (side = 'lost') AS lost, count(*) FILTER (side = 'gained') AS gained
        FROM (
            SELECT 'was' AS side, * FROM was
            UNION ALL SELECT 'now', * FROM now
            UNION ALL SELECT 'lost', * FROM (FROM was EXCEPT ALL FROM now)
            UNION ALL SELECT 'gained', * FROM (FROM now EXCEPT ALL FROM was)
        ) GROUP BY ALL
    """


_EXTRACTED_CONTACTS = {
    name: dtype for name, dtype in sql.CONTACTS.items() if name != "merged_into"
}
EXTRACTION_CHANGES_SQL = sql.union_all(
    [
        _differences_sql(
            "CONTACT", sql.CONTACT_BASE, sql.CONTACT_EXTRACTION, _EXTRACTED_CONTACTS
        ),
        _differences_sql("CLAIM", sql.CLAIM_BASE, sql.CLAIM_EXTRACTION, sql.CLAIMS),
    ]
)


def replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered claims per load day to detect duplicate loads."""
    claims = Tables(spark, data_dir)["claims"]
    daily_counts = count_redeliveries(
        claims, claims.drop("loaded_at").columns, F.to_date("loaded_at")
    )
    return daily_counts.withColumnRenamed("day", "load_day")


_CLAIM_CONTENT_COLUMNS = ", ".join(name for name in sql.CLAIMS if name != "loaded_at")
REDELIVERED_CLAIMS_SQL = f"""
    SELECT load_day, sum(n)::BIGINT AS total_count,
           sum(if(origin = load_day, repeats, 0))::BIGINT AS same_day_copies,
           sum(if(origin < load_day, repeats, 0))::BIGINT AS from_earlier_days,
           sum(repeats) / total_count AS repeated_share,
           last(origin ORDER BY n, origin) FILTER (origin < load_day) AS origin_day
    FROM (
        SELECT load_day, origin, count(*) AS n, count(*) FILTER (delivery > 1) AS repeats
        FROM (
            SELECT loaded_at::DATE AS load_day,
                   min(loaded_at::DATE) OVER same AS origin, row_number() OVER same AS delivery
            FROM claims WINDOW same AS (PARTITION BY {_CLAIM_CONTENT_COLUMNS} ORDER BY loaded_at)
        ) GROUP BY ALL
    ) GROUP BY load_day
"""


def key_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in sequential IDs to reveal missing rows that column checks cannot detect."""
    tables = Tables(spark, data_dir).several(*SEQUENTIAL_ID_COLUMNS)
    ids_by_table = {
        table: tables[table].selectExpr(f"'{column}' AS column", f"{column} AS value")
        for table, column in SEQUENTIAL_ID_COLUMNS.items()
    }
    return find_sequence_gaps(union_with_tag(ids_by_table), ["source_name", "column"])


SEQUENCE_GAPS_SQL = sql.union_all(f"""
    SELECT '{table}' AS source_name, '{column}' AS "column", n + 1 AS first_missing,
           lead(n) OVER (ORDER BY n) - 1 AS last_missing, last_missing - n AS missing_count
    FROM (SELECT DISTINCT {column} AS n FROM {table}) QUALIFY missing_count > 0
    """ for table, column in SEQUENTIAL_ID_COLUMNS.items())
