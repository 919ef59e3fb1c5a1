"""Find the values and rows that violate rules, in a single scan for any number of rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from plumbline.config import Rule
from plumbline.functions.columns import any_of, named, quoted, get_column_type
from plumbline.functions.rules import (
    violated_rule_ids,
    rule_details,
    count_null_results,
)
from plumbline.functions.text import text_sql
from plumbline.operators.cells import unnest
from plumbline.operators.ranking import most_frequent, top_n_per_group

TOP_VALUES = 50
REPORT_SCHEMA = (
    "table string, value string, count bigint, columnName string,"
    " validityRuleDescription string, rule_id bigint"
)


def find_violations(
    rows: DataFrame, rules: Sequence[Rule], *id_columns: Column | str
) -> DataFrame:
    """Return one row per rule violation, with ``id_columns``, ``dq_rule_id`` and ``dq_value``.

    ``dq_value`` is the rule's column as a string, formatted only where the rule fails. Rows with
    no violations are filtered out before exploding by rule.
    """

    def build_violation_struct(rule: Rule) -> Column:
        """Build the struct, keeping doubles numeric so all rules share their long formatting SQL."""
        value_sql = quoted(rule.column)
        data_type = get_column_type(rows, rule.column)
        string_sql = text_sql(value_sql, data_type)
        double_sql = "double(NULL)"
        if isinstance(data_type, DoubleType):
            string_sql, double_sql = "string(NULL)", value_sql
        return F.expr(
            f"struct({rule.rule_id}L AS dq_rule_id, {string_sql} AS dq_value, {double_sql} AS _real)"
        )

    violation_flags = [rule.broken for rule in rules]
    structs = [
        F.when(flag, build_violation_struct(rule))
        for flag, rule in zip(violation_flags, rules)
    ]
    null_struct = F.lit(None).cast(
        "struct<dq_rule_id:bigint,dq_value:string,_real:double>"
    )
    return (
        unnest(
            rows.filter(any_of(violation_flags)),
            F.array(*structs or [null_struct]),
            *id_columns,
        )
        .filter("dq_rule_id IS NOT NULL")
        .withColumn(
            "dq_value", F.expr(f"coalesce(dq_value, {text_sql('_real', DoubleType())})")
        )
        .drop("_real")
    )


def invalid_values(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rows per ``rule_id`` and failing ``value``, including null values."""
    return (
        find_violations(rows, rules)
        .toDF("rule_id", "value")
        .groupBy("rule_id", "value")
        .count()
    )


def top_invalid_values(
    value_counts_df: DataFrame, limit: int = TOP_VALUES
) -> DataFrame:
    """Return each rule's most frequent invalid values, with their ``rank``."""
    return most_frequent(value_counts_df, ["rule_id"], limit)


def build_invalid_report(
    value_counts_df: DataFrame, rules: Sequence[Rule], table: str
) -> DataFrame:
    """Build the invalid values report, adding each rule's column name and description."""
    details = rule_details(rules)
    base_columns = {
        "table": F.lit(table).cast("string"),
        "value": named("value"),
        "count": named("count"),
        "columnName": details["column"],
        "validityRuleDescription": details["description"],
        "rule_id": named("rule_id"),
    }
    metadata_columns = {
        name: details["extras"][extra] for name, extra in extra_columns(rules).items()
    }
    return value_counts_df.select(
        *[
            column.alias(name)
            for name, column in (base_columns | metadata_columns).items()
        ]
    )


def extra_columns(rules: Sequence[Rule]) -> dict[str, str]:
    """Map each additional report column to its name in the rule table."""
    extras = dict.fromkeys(name for rule in rules for name, _ in rule.extras)
    reserved_names = {field.split()[0].lower() for field in REPORT_SCHEMA.split(",")}
    return {
        f"config_{name}" if name.lower() in reserved_names else name: name
        for name in extras
    }


def failing_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violation, with ``dq_rule_id``, ``dq_value`` and ``dq_column``."""
    column = rule_details(rules, "dq_rule_id")["column"]
    return find_violations(rows, rules, "*").withColumn("dq_column", column)


def split_by_rules(
    rows: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, the latter with ``dq_broken_rules``.

    Both include ``dq_undecided_rules``, the number of rules that evaluate to null for the row.
    """
    flagged_df = rows.withColumns(
        {
            "dq_undecided_rules": count_null_results(rules),
            "dq_broken_rules": violated_rule_ids(rules),
        }
    )
    is_valid = F.col("dq_broken_rules") == ""
    return flagged_df.filter(is_valid).drop("dq_broken_rules"), flagged_df.filter(
        ~is_valid
    )


def sample_failing_keys(
    rows: DataFrame, rules: Sequence[Rule], key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` failing keys per rule.

    ``pick`` is the key's rank in the sample and ``failing`` is the rule's total of failing keys.
    Distinct keys are ordered by a seeded hash, so each is equally likely regardless of frequency,
    and the sample does not depend on row order or partitioning.
    """
    failing_keys_df = (
        find_violations(rows, rules, named(key).alias("_key"))
        .select(F.col("dq_rule_id").alias("rule_id"), "_key")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "rule_id", "_key")
    sample_df = top_n_per_group(
        failing_keys_df, ["rule_id"], [sample_hash, F.col("_key")], sample_size
    )
    key_counts_df = failing_keys_df.groupBy("rule_id").agg(
        F.count("*").alias("failing")
    )
    return sample_df.join(key_counts_df, "rule_id").select(
        "rule_id", F.col("rank").alias("pick"), F.col("_key").alias(key), "failing"
    )
