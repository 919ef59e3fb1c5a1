"""Data quality runs and config validation for the registered use cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import Rule, RuleSet, Source
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators.invalid import invalid_values
from plumbline.operators.summary import select_counts, summarize
from plumbline.operators.validation import validate_config
from plumbline.plans.all_use_cases import run_all_use_cases
from plumbline.plans.quality_run import (
    Execution,
    compare_latest,
    new_run_timestamp,
    run_use_case,
)
from plumbline.runtime import run_in_parallel
from plumbline.sources import config_files
from plumbline.sources.storage import new_scratch_path


def _execute_use_case(spark: SparkSession, data_dir: str, use_case: str) -> Execution:
    tables = Tables(spark, data_dir)
    return run_use_case(spark, tables.export_config(use_case), use_case, catalog=tables)


def _create_execution(spark: SparkSession, use_case: str) -> Execution:
    return Execution(
        spark, new_scratch_path(spark, "use-cases"), use_case, new_run_timestamp()
    )


def quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contact checks from config files, write all three outputs and return the summary."""
    return _execute_use_case(spark, data_dir, "CONTACT").summary()


CONTACT_SUMMARY_SQL = f"""
    SELECT (total_count - missing) / total_count AS complete_pct,
           "unique" / (total_count - missing) AS unique_pct,
           "distinct" / (total_count - missing) AS distinct_pct,
           valid_count / total_count AS valid_pct,
           validity_rule_description AS validityRuleDescription,
           "column", total_count, "unique", missing, valid_count, invalid, "distinct",
           missing / total_count AS missing_pct,
           'contacts' AS table_name, 'crm' AS database_name, rule_id
    FROM ({sql.summary(sql.CONTACT_EXTRACTION, "CONTACT", sql.CONTACTS)})
"""


def quality_run_joined_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check claims joined to their policies, using cross-table rules.

    One fleet policy has many claims and skews the join key, so the run has Spark split that
    key's partition.
    """
    return select_counts(_execute_use_case(spark, data_dir, "CLAIM_COVER").summary())


COVER_SUMMARY_SQL = f"""
    SELECT {sql.SUMMARY_COUNTS}
    FROM ({sql.summary(sql.COVER_EXTRACTION, "CLAIM_COVER", sql.CLAIMS | {"product": "string"})})
"""


def quality_run_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the quote forms (over 100 sparse columns and as many rules) in two scans."""
    return select_counts(_execute_use_case(spark, data_dir, "QUOTE").summary())


QUOTE_SUMMARY_SQL = f"""
    SELECT {sql.SUMMARY_COUNTS}
    FROM ({sql.summary("FROM quote_forms", "QUOTE", sql.COLUMNS["quote_forms"])})
"""


def quality_run_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the attachments, whose columns include arrays, a struct and binary checksums."""
    return select_counts(_execute_use_case(spark, data_dir, "ATTACHMENT").summary())


ATTACHMENT_SUMMARY_SQL = f"""
    SELECT {sql.SUMMARY_COUNTS}
    FROM ({sql.summary("FROM claim_attachments", "ATTACHMENT", sql.COLUMNS["claim_attachments"])})
"""

DOCUMENT_RULES = RuleSet(
    [
        Rule(1, "doc_id", check_uniqueness=True),
        Rule(
            2,
            "text",
            "length(text) = n_chars",
            "as long as recorded",
            check_uniqueness=True,
        ),
        Rule(3, "lang", "lang IN ('en', 'de')", "English or German"),
        Rule(4, "n_chars", "n_chars >= 200", "at least 200 characters"),
    ]
)
RATING_RULES = RuleSet([Rule(5, "quality", "quality = 1", "rated as good")])


def quality_run_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the full text of long documents against rules defined in code, not config files.

    Each document has at most one rating, so only its ID is joined, which avoids shuffling the text.
    """
    documents, labels = Tables(spark, data_dir).several("documents", "labels").values()
    ratings = documents.select("doc_id").join(labels, "doc_id", "left")
    return select_counts(
        summarize(documents, DOCUMENT_RULES).union(summarize(ratings, RATING_RULES))
    )


_DOCUMENT_SUMMARY = sql.summary(
    "FROM documents LEFT JOIN labels USING (doc_id)",
    "DOCUMENT",
    dict.fromkeys(DOCUMENT_RULES.columns + RATING_RULES.columns, "string"),
    conditions={
        rule.rule_id: rule.condition
        for rule in DOCUMENT_RULES.rules + RATING_RULES.rules
    },
    lines="""
        SELECT *, NULL AS validity_rule_description
        FROM (VALUES (1::BIGINT, 'doc_id', 1, NULL), (2, 'text', 1, 'set'), (3, 'lang', 0, 'set'),
                     (4, 'n_chars', 0, 'set'), (5, 'quality', 0, 'set'))
             AS lines(rule_id, column_name, check_uniqueness, validity_rule)
    """,
)
DOCUMENT_SUMMARY_SQL = f"SELECT {sql.SUMMARY_COUNTS} FROM ({_DOCUMENT_SUMMARY})"


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every claim value that fails a rule, with its count, and read the output back."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    execution = _create_execution(spark, "CLAIM")
    invalid_df = invalid_values(claims.base_rows, claims.listable_rules)
    execution.write_invalid_records(
        invalid_df, claims.listable_rules, claims.source.table
    )
    return execution.invalid_records()


INVALID_CLAIM_VALUES_SQL = f"""
    SELECT 'claims' AS "table", value, count, "column" AS columnName,
           validity_rule_description AS validityRuleDescription, rule_id
    FROM ({sql.invalid_values(sql.CLAIM_BASE, "CLAIM")})
"""


def invalid_records_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rule's 50 most frequent invalid claim values as one file, and read it back."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    execution = _create_execution(spark, "CLAIM")
    invalid_df = invalid_values(claims.base_rows, claims.listable_rules)
    execution.write_invalid_records_top(
        invalid_df, claims.listable_rules, claims.source.table
    )
    return execution.invalid_records_top()


TOP_INVALID_CLAIM_VALUES_SQL = f"{INVALID_CLAIM_VALUES_SQL} WHERE rank <= 50"


def quality_run_all_use_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all registered use cases with a shared run timestamp and report the status of each."""
    tables = Tables(spark, data_dir)
    return run_all_use_cases(spark, tables.export_config(), catalog=tables).drop(
        "error"
    )


def _output_sizes_sql(use_case: str, table: str, base_query: str, **overrides) -> str:
    config_query = sql.config(use_case)
    return f"""
        SELECT '{use_case}' AS use_case, (SELECT count(*) FROM ({base_query})) AS total_count,
               (SELECT count(*) FROM (SELECT DISTINCT column_name AS "column" FROM ({config_query}))
                LEFT JOIN ({sql.rules(config_query)}) USING ("column")) AS summary_rows,
               count(*) AS invalid_values, coalesce(sum(count), 0)::BIGINT AS invalid_total,
               count(*) FILTER (rank <= 50) AS top_values
        FROM ({sql.invalid_values(base_query, use_case, sql.COLUMNS[table], **overrides)})
    """


_VALID_USE_CASE_QUERIES = [
    _output_sizes_sql("CONTACT", "contacts", sql.CONTACT_BASE),
    _output_sizes_sql("CLAIM", "claims", sql.CLAIM_BASE),
    _output_sizes_sql("CLAIM_NEXT", "claims", sql.CLAIM_BASE),
    _output_sizes_sql("POLICY", "policies", "FROM policies"),
    _output_sizes_sql("MARINE", "policies", "FROM policies WHERE product = 'marine'"),
    _output_sizes_sql("QUOTE", "quote_forms", "FROM quote_forms"),
    _output_sizes_sql("ATTACHMENT", "claim_attachments", "FROM claim_attachments"),
    _output_sizes_sql(
        "CLAIM_COVER",
        "claims",
        "FROM claims WHERE status <> 'VOID'",
        conditions={49: sql.CONDITIONS["CLAIM_COVER"][49]},
    ),
]
USE_CASE_STATUS_SQL = f"""
    SELECT use_case, if(total_count IS NULL, 'failed', 'done') AS status,
           total_count, summary_rows, invalid_values, invalid_total, top_values
    FROM (SELECT DISTINCT use_case FROM dq_sources)
    LEFT JOIN ({sql.union_all(_VALID_USE_CASE_QUERIES)}) USING (use_case)
"""


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full config to the two user-editable CSV files and validate every entry."""
    tables = Tables(spark, data_dir)
    config_dir = new_scratch_path(spark, "config")

    def round_trip_csv(
        config_format: config_files.ConfigFormat, df: DataFrame
    ) -> DataFrame:
        config_files.write_table(
            config_format, df, f"{config_dir}/{config_format.file_name}"
        )
        return config_format.read(spark, f"{config_dir}/{config_format.file_name}")

    def load_sources() -> dict[str, Source]:
        registry = round_trip_csv(config_files.SOURCES_FILE, tables.source_registry)
        return config_files.sources_by_use_case(registry)

    def load_rules() -> dict[str, RuleSet]:
        return config_files.rules_by_use_case(
            round_trip_csv(config_files.RULES_FILE, tables.rule_table)
        )

    return validate_config(tables, *run_in_parallel(spark, [load_sources, load_rules]))


def compare_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries of the claims loaded before May 2024 and of all claims, and compare them."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    root = new_scratch_path(spark, "use-cases")
    now = datetime.now(timezone.utc)
    snapshots = {
        now
        - timedelta(milliseconds=1): claims.extraction.filter(
            "loaded_at < '2024-05-01'"
        ),
        now: claims.extraction,
    }

    def write_run(run_time: datetime) -> None:
        execution = Execution(spark, root, "CLAIM", new_run_timestamp(run_time))
        execution.write_summary(
            summarize(snapshots[run_time], claims.rules), claims.source
        )
        execution.mark_finished()

    run_in_parallel(spark, [partial(write_run, run_time) for run_time in snapshots])
    return compare_latest(spark, root, "CLAIM")


def _quality_ratios_sql(source_query: str, suffix: str) -> str:
    return f"""
        SELECT "column", coalesce(rule_id, -1) AS line, total_count AS total_{suffix},
               1 - missing / total_count AS complete_{suffix},
               valid_count / total_count AS valid_{suffix}
        FROM ({sql.summary(source_query, "CLAIM")})
    """


EXECUTION_COMPARISON_SQL = f"""
    SELECT "column", nullif(line, -1) AS rule_id, total_before, total_after,
           complete_before, complete_after, valid_before, valid_after,
           coalesce(complete_before - complete_after > 0.001 OR valid_before - valid_after > 0.001,
                    false) AS worse
    FROM ({_quality_ratios_sql(sql.CLAIM_EXTRACTION + " WHERE loaded_at < DATE '2024-05-01'", "before")})
    JOIN ({_quality_ratios_sql(sql.CLAIM_EXTRACTION, "after")}) USING ("column", line)
"""
