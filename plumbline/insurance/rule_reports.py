"""Additional reports on the configured rules: metrics, check results, segments and failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import rule_stats
from plumbline.operators.metrics import metrics_to_long_format, evaluate_assertions
from plumbline.operators.summary import select_counts, summarize
from plumbline.plans.exports import export_failing_rows, quarantine_rows
from plumbline.sources.storage import new_scratch_path


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claim quality metrics in long format."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    return metrics_to_long_format(
        summarize(claims.extraction, claims.rules), claims.rules
    )


def _metrics_sql(source_query: str, use_case: str, table: str) -> str:
    return f"""
        WITH summary AS MATERIALIZED (
            SELECT *, nullif(total_count - missing, 0) AS present
            FROM ({sql.summary(source_query, use_case, sql.COLUMNS[table])})
        )
        SELECT 'Compliance' AS metric, "column", rule_id, valid_count / total_count AS value
        FROM summary WHERE rule_id IS NOT NULL
        UNION SELECT 'Completeness', "column", NULL, 1 - missing / total_count FROM summary
        UNION SELECT 'Distinctness', "column", NULL, "distinct" / present FROM summary
        UNION SELECT 'Uniqueness', "column", NULL, "unique" / present FROM summary
        WHERE "column" IN ({sql.uniqueness_check_columns(use_case)})
    """


CLAIM_METRICS_SQL = f"""
    SELECT 'Column' AS entity, "column" AS instance, metric AS name, rule_id, value
    FROM ({_metrics_sql(sql.CLAIM_EXTRACTION, "CLAIM", "claims")}) WHERE value IS NOT NULL
"""


def constraint_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each constraint on the policies and of each of the four checks."""
    policies = Tables(spark, data_dir).use_case("POLICY")
    return evaluate_assertions(
        summarize(policies.extraction, policies.rules), policies.rules
    )


POLICY_VERDICTS_SQL = f"""
    SELECT *, 'Error' AS level, if(value = 1, 'Success', 'Failure') AS status,
           if(min(coalesce(value, 0)) OVER (PARTITION BY metric) = 1, 'Success', 'Error')
               AS check_status
    FROM ({_metrics_sql("FROM policies", "POLICY", "policies")})
"""


def summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim quality by broker to identify sources of bad data."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    return select_counts(
        summarize(claims.extraction, claims.rules, ["broker_code"]), "broker_code"
    )


BROKER_SUMMARY_SQL = f"""
    SELECT segment AS broker_code, {sql.SUMMARY_COUNTS}
    FROM ({sql.summary(sql.CLAIM_EXTRACTION, "CLAIM", segment="broker_code")})
"""


def scorecard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claim completeness and validity by broker, by territory and overall."""
    tables = Tables(spark, data_dir)
    claims, rules = tables.with_rules("claims", "CLAIM")
    levels = {"territory": "territory", "broker": "broker_code"}
    return rule_stats.build_scorecard(
        claims, rules, "broker_code", tables["brokers"], levels
    )


_NON_NULL_CELL_COUNT = " + ".join(
    f"({name} IS NOT NULL AND '{name}' IN (FROM configured))::INT"
    for name in sql.CLAIMS
)
SCORECARD_SQL = f"""
    WITH configured AS (SELECT DISTINCT column_name FROM ({sql.config("CLAIM")})),
    per_row AS (
        SELECT row_no, broker_code, filled / (SELECT count(*) FROM configured) AS complete,
               avg(coalesce(holds, false)::INT) AS valid, min(coalesce(holds, true)::INT) AS clean
        FROM ({sql.outcomes(f"SELECT *, {_NON_NULL_CELL_COUNT} AS filled FROM claims", "CLAIM")})
        GROUP BY row_no, broker_code, filled
    )
    SELECT CASE grouping(territory, broker_code) WHEN 0 THEN 'broker' WHEN 1 THEN 'territory'
                ELSE 'all' END AS level,
           territory, broker_code, count(*) AS total_count,
           avg(complete) AS complete_pct, avg(valid) AS valid_pct, avg(clean) AS clean_pct
    FROM per_row LEFT JOIN brokers USING (broker_code) GROUP BY ROLLUP (territory, broker_code)
"""


def invalid_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invalid row counts between the contacts summary and the invalid-value list."""
    contacts = Tables(spark, data_dir).use_case("CONTACT")
    return rule_stats.reconcile_invalid_counts(
        contacts.extraction,
        contacts.base_rows,
        contacts.rules.rules,
        contacts.listable_rules,
    )


INVALID_COUNT_GAPS_SQL = f"""
    SELECT *, listed - broken AS source_gap
    FROM (
        SELECT rule_id, "column", count(value) - count(*) FILTER (holds) AS summary_invalid,
               count(*) FILTER (NOT holds) AS broken,
               count(value) FILTER (holds IS NULL) AS undecided_present,
               count(holds) FILTER (value IS NULL) AS decided_missing
        FROM ({sql.outcomes(sql.CONTACT_EXTRACTION, "CONTACT", sql.CONTACTS)}) GROUP BY ALL
    ) JOIN (
        SELECT rule_id, count(*) FILTER (NOT holds) AS listed
        FROM ({sql.outcomes(sql.CONTACT_BASE, "CONTACT", sql.CONTACTS)}) GROUP BY ALL
    ) USING (rule_id)
"""


def rule_cofailure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule pairs that fail on the same claims, suggesting a shared cause or redundant rule."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    return rule_stats.find_cofailures(claims, rules.rules)


RULE_PAIRS_SQL = f"""
    WITH broken AS (
        SELECT row_no, rule_id, count(*) OVER (PARTITION BY rule_id) AS n
        FROM ({sql.CLAIM_OUTCOMES}) WHERE NOT holds
    )
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.n AS broken_a, b.n AS broken_b,
           count(*) AS broken_both, count(*) / (a.n + b.n - count(*)) AS overlap,
           count(*) * (SELECT count(*) FROM claims) / (a.n * b.n) AS lift
    FROM broken a JOIN broken b ON a.row_no = b.row_no AND a.rule_id < b.rule_id
    GROUP BY 1, 2, 3, 4
"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims whose validation result would change under the proposed rules."""
    tables = Tables(spark, data_dir)
    claims, current_rules = tables.with_rules("claims", "CLAIM")
    return rule_stats.compute_change_impact(
        claims, current_rules, proposed=tables.rules("CLAIM_NEXT")
    )


_COMBINED_RULE_OUTCOMES = sql.outcomes(
    "FROM claims",
    "CLAIM",
    conditions=sql.CONDITIONS["CLAIM"] | sql.CONDITIONS["CLAIM_NEXT"],
    lines=sql.union_all([sql.config("CLAIM"), sql.config("CLAIM_NEXT")]),
)
CHANGED_VERDICTS_SQL = f"""
    SELECT scope AS "column",
           count(*) FILTER (fails_now) AS failing_now, count(*) FILTER (fails_next) AS failing_next,
           count(*) FILTER (fails_next AND NOT fails_now) AS newly_failing,
           count(*) FILTER (fails_now AND NOT fails_next) AS newly_passing
    FROM (
        SELECT row_no, scope, bool_or(holds IS FALSE AND use_case = 'CLAIM') AS fails_now,
               bool_or(holds IS FALSE AND use_case = 'CLAIM_NEXT') AS fails_next
        FROM (SELECT *, unnest(["column", '*']) AS scope FROM ({_COMBINED_RULE_OUTCOMES}))
        JOIN dq_rules USING (rule_id) GROUP BY ALL
    ) GROUP BY ALL
"""


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the claims with invalid values for remediation, partitioned by rule."""
    claims = Tables(spark, data_dir).use_case("CLAIM")
    output_dir = new_scratch_path(spark, "failing-claims")
    return export_failing_rows(
        claims.base_rows, claims.listable_rules, output_dir
    ).selectExpr(
        "claim_id",
        "loaded_at",
        "dq_rule_id AS rule_id",
        "dq_column AS column",
        "dq_value AS value",
    )


FAILING_CLAIMS_SQL = f"""
    SELECT claim_id, loaded_at, rule_id, "column", value
    FROM ({sql.outcomes(sql.CLAIM_BASE, "CLAIM")}) WHERE NOT holds
"""


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the claims into clean and quarantine tables and return each row's destination."""
    claims, rules = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    output_dir = new_scratch_path(spark, "split-claims")
    clean_df, quarantine_df = quarantine_rows(
        claims, rules.rules, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )

    def build_report(
        df: DataFrame, destination: str, failed_rules_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            "claim_id",
            "loaded_at",
            f"'{destination}' AS destination",
            f"{failed_rules_expr} AS broken_rules",
            "dq_undecided_rules AS undecided_rules",
        )

    return build_report(clean_df, "clean", "''").union(
        build_report(quarantine_df, "quarantine", "dq_broken_rules")
    )


CLAIM_DESTINATIONS_SQL = f"""
    SELECT claim_id, loaded_at, if(bool_or(NOT holds), 'quarantine', 'clean') AS destination,
           coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (NOT holds), '')
               AS broken_rules,
           (count(*) - count(holds))::INT AS undecided_rules
    FROM ({sql.CLAIM_OUTCOMES}) GROUP BY row_no, claim_id, loaded_at
"""
