"""Jobs for rule discovery and root cause analysis of data quality failures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.rules import violates_any_rule
from plumbline.insurance import sql
from plumbline.insurance.profiles import CLAIM_MEASURES
from plumbline.insurance.tables import Tables
from plumbline.operators import meanings, suggestions
from plumbline.operators.cells import union_with_tag, text_cells
from plumbline.operators.csv_files import CsvFiles
from plumbline.operators.csv_profile import feed_cells
from plumbline.operators.dependencies import find_approximate_dependencies
from plumbline.operators.hotspots import find_hotspots
from plumbline.operators.key_discovery import near_keys
from plumbline.operators.links import find_inclusion_dependencies
from plumbline.operators.repairs import suggest_repairs
from plumbline.sources import config_files
from plumbline.sources.storage import new_scratch_path

LINKED_TABLES = (
    "brokers",
    "contacts",
    "policies",
    "claims",
    "claim_attachments",
    "steward_reviews",
)
PERSON_COLUMNS = (
    "birth_date",
    "city",
    "email",
    "first_name",
    "last_name",
    "phone",
    "postcode",
    "source_system",
)
CLAIM_ATTRIBUTES = (
    "broker_code",
    "cause_code",
    "cause_group",
    "channel",
    "contact_id",
    "currency",
    "policy_id",
    "status",
)
CODE_COLUMNS = ("channel", "status", "cause_code", "currency")


def column_inclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key candidates: columns whose values nearly all occur in another table."""
    return find_inclusion_dependencies(Tables(spark, data_dir).several(*LINKED_TABLES))


_LINK_CANDIDATES = sql.union_all(
    f"""SELECT '{table}' AS source, '{table}.{name}' AS name, '{data_type}' AS type,
               {name}::VARCHAR AS value, count(*) AS n
        FROM {table} WHERE {name} IS NOT NULL GROUP BY ALL"""
    for table in LINKED_TABLES
    for name, data_type in sql.COLUMNS[table].items()
    if data_type in ("bigint", "string")
)
COLUMN_INCLUSIONS_SQL = f"""
    WITH counted AS (
        SELECT *, sum(n) OVER own AS all_rows, count(*) OVER own AS all_values
        FROM ({_LINK_CANDIDATES}) WINDOW own AS (PARTITION BY name)
    )
    SELECT c.name AS child, p.name AS parent, c.all_rows::BIGINT AS child_rows,
           sum(c.n)::BIGINT AS covered_rows, c.all_values AS child_values,
           p.all_values AS parent_values, count(*) AS shared_values
    FROM counted c JOIN counted p USING (type, value) WHERE c.source <> p.source
    GROUP BY ALL HAVING covered_rows * 10 >= child_rows * 9
"""


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal sets of personal attributes that form approximate keys for contacts."""
    return near_keys(Tables(spark, data_dir)["contacts"], PERSON_COLUMNS)


_PERSON = ", ".join(PERSON_COLUMNS)
MINIMAL_KEYS_SQL = f"""
    WITH people AS (SELECT DISTINCT {_PERSON} FROM contacts),
    near_keys AS (
        SELECT left_out, count(*) AS distinct_count, (SELECT count(*) FROM people) AS row_count
        FROM (SELECT grouping({_PERSON}) AS left_out FROM people GROUP BY CUBE ({_PERSON}))
        WHERE left_out < 255 GROUP BY left_out
        HAVING count(*) * 100 >= 99 * (SELECT count(*) FROM people)
    )
    SELECT array_to_string([{list(PERSON_COLUMNS)}[i + 1] FOR i IN range(8)
                            IF left_out & (128 >> i) = 0], ',') AS key_columns,
           (8 - bit_count(left_out))::INT AS column_count, distinct_count, row_count
    FROM near_keys k
    WHERE NOT EXISTS (
        FROM near_keys smaller
        WHERE smaller.left_out <> k.left_out AND smaller.left_out & k.left_out = k.left_out
    )
"""


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate functional dependencies in claims as candidates for cross-column rules."""
    return find_approximate_dependencies(
        Tables(spark, data_dir)["claims"], CLAIM_ATTRIBUTES
    )


def _violations_sql(dependent: str) -> str:
    candidates = [name for name in CLAIM_ATTRIBUTES if name != dependent]
    grouping_sets = [
        (*lhs, dependent)
        for size in (1, 2, 3)
        for lhs in combinations(candidates, size)
    ]
    determinant_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in candidates
    )
    return f"""
        SELECT determinant, '{dependent}' AS dependent, count(*) AS group_count,
               sum(others)::BIGINT AS violations, sum(others) / sum(size) AS violation_share
        FROM (
            SELECT determinant, sum(n) AS size, sum(n) - max(n) AS others
            FROM (
                SELECT concat_ws(',', {determinant_sql}) AS determinant, {", ".join(candidates)}, count(*) AS n
                FROM claims GROUP BY GROUPING SETS ({", ".join(f"({', '.join(cols)})" for cols in grouping_sets)})
            ) GROUP BY determinant, {", ".join(candidates)}
        ) GROUP BY determinant HAVING sum(others) * 20 <= sum(size)
    """


MINIMAL_DEPENDENCIES_SQL = f"""
    WITH holding AS ({sql.union_all(map(_violations_sql, CLAIM_ATTRIBUTES))})
    FROM holding h WHERE NOT EXISTS (
        FROM holding smaller
        WHERE smaller.dependent = h.dependent AND smaller.determinant <> h.determinant
          AND list_has_all(string_split(h.determinant, ','), string_split(smaller.determinant, ','))
    )
"""


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the brokers, channels and days with the most invalid claims, without double counting."""
    claims_df, rule_set = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    dated_df = claims_df.withColumn("load_day", F.to_date("loaded_at"))
    hotspots_df = find_hotspots(
        dated_df,
        violates_any_rule(rule_set.rules),
        ["broker_code", "channel", "load_day"],
    )
    return hotspots_df.withColumnRenamed("step", "round_no")


def invalid_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for invalid channel, status, cause and currency codes."""
    claims_df, rule_set = Tables(spark, data_dir).with_rules("claims", "CLAIM")
    return suggest_repairs(claims_df, rule_set.on(*CODE_COLUMNS))


CODE_REPAIRS_SQL = f"""
    WITH counted AS (
        SELECT rule_id, "column", value, holds, {sql.ascii_lower("trim(value, ' ')")} AS folded,
               count(*) AS count
        FROM ({sql.CLAIM_OUTCOMES})
        WHERE "column" IN {CODE_COLUMNS} AND value IS NOT NULL GROUP BY ALL
    ), near AS (
        SELECT rule_id, bad.value, good.value AS suggestion, good.count AS support,
               {sql.edit_distance("bad.folded", "good.folded")}::INT AS distance
        FROM counted bad JOIN counted good USING (rule_id)
        WHERE NOT bad.holds AND good.holds AND distance <= 2
    )
    SELECT rule_id, "column", value, count, suggestion, distance
    FROM counted LEFT JOIN near USING (rule_id, value) WHERE NOT holds
    QUALIFY row_number() OVER (
        PARTITION BY rule_id, value ORDER BY distance, support DESC, suggestion) = 1
"""


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from claims loaded before March 2024, save them, and evaluate on later claims."""
    claims_df = Tables(spark, data_dir)["claims"]
    is_training = F.expr("loaded_at < TIMESTAMP_NTZ '2024-03-01'")
    suggested_rules = suggestions.learn_suggestions(
        claims_df.filter(is_training), CLAIM_MEASURES
    )
    path = config_files.RULES_FILE.path(
        new_scratch_path(spark, "use-cases"), "CLAIM_SUGGESTED"
    )
    config_files.write_rules(spark, suggestions.to_rule_set(suggested_rules), path)
    return suggestions.evaluate_suggestions(
        claims_df.filter(~is_training), suggested_rules
    )


_TEXT_COLUMNS = tuple(
    name for name, data_type in sql.CLAIMS.items() if data_type == "string"
)
SUGGESTED_RULES_SQL = f"""
    WITH cells AS (
        SELECT *, nullif(try_cast(if("column" IN {CLAIM_MEASURES}, value, NULL) AS DOUBLE), 'NaN') x
        FROM ({sql.cells("FROM claims", sql.CLAIMS, "loaded_at < DATE '2024-03-01' AS early,")})
    ), common AS (
        SELECT "column", value, count(*) AS n, sum(count(*)) OVER (PARTITION BY "column") AS present
        FROM cells WHERE early AND value IS NOT NULL AND "column" IN {_TEXT_COLUMNS}
        GROUP BY 1, 2 QUALIFY n * 100 >= present
    ), learned AS (
        SELECT "column", 'complete' AS kind FROM cells WHERE early
        GROUP BY ALL HAVING count(value) = count(*)
        UNION ALL BY NAME
        SELECT "column", 'range' AS kind, {sql.percentile_disc("list(x ORDER BY x)", 1)} AS low,
               {sql.percentile_disc("list(x ORDER BY x)", 99)} AS high
        FROM cells WHERE early AND x IS NOT NULL GROUP BY ALL
        UNION ALL BY NAME
        SELECT "column", 'allowed' AS kind, list(value ORDER BY value) AS usual FROM common
        GROUP BY ALL HAVING sum(n) * 100 >= 95 * max(present)
    )
    SELECT "column", kind, low, high, array_to_string(usual, ',') AS allowed, count(*) AS test_rows,
           count(*) FILTER (CASE kind WHEN 'complete' THEN value IS NULL
                                      WHEN 'range' THEN x NOT BETWEEN low AND high
                                      ELSE NOT list_contains(usual, value) END) AS violations
    FROM learned JOIN cells USING ("column") WHERE NOT early GROUP BY ALL
"""


def column_meaning_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect semantic column types in the main tables and feeds, and suggest rules to reuse."""
    tables = Tables(spark, data_dir)
    table_dfs = tables.several("contacts", "claims", "policies")
    sources = config_files.sources_by_use_case(tables.source_registry)
    configured_rules = [
        (sources[use_case].table, rule)
        for use_case, rule_set in config_files.rules_by_use_case(
            tables.rule_table
        ).items()
        if use_case in ("CONTACT", "CLAIM", "POLICY")
        for rule in rule_set.rules
    ]
    columns_with_rules = {(table, rule.column) for table, rule in configured_rules}

    def unpivot_columns(has_rule: bool) -> DataFrame:
        columns_by_table = {
            name: [
                column
                for column in df.columns
                if ((name, column) in columns_with_rules) == has_rule
            ]
            for name, df in table_dfs.items()
        }
        return union_with_tag(
            {
                name: text_cells(table_dfs[name], columns_by_table[name])
                for name in table_dfs
            }
        )

    landing_files = CsvFiles.of_lines(
        tables["landing_lines"].filter("endswith(file_name, '.csv')")
    )
    feed_cells_df = feed_cells(landing_files).selectExpr(
        "'feed ' || feed", "column", "text"
    )
    reusable_rules = meanings.find_reusable_rules(table_dfs, configured_rules)
    return meanings.propose_rules(
        unpivot_columns(has_rule=True),
        unpivot_columns(has_rule=False).union(feed_cells_df),
        reusable_rules,
    )
