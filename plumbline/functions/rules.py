"""Column expressions for row-level rule evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.config import Rule
from plumbline.functions.columns import any_of, constant


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether the row violates at least one rule."""
    return any_of(rule.broken for rule in rules)


def violated_rule_ids(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated ids of violated rules, or an empty string if there are none."""
    return F.concat_ws(",", *[F.when(rule.broken, str(rule.rule_id)) for rule in rules])


def broken_count(rules: Sequence[Rule]) -> Column:
    """Count the rules that the row violates."""
    return _count_true([rule.broken for rule in rules])


def count_null_results(rules: Sequence[Rule]) -> Column:
    """Count the rules that evaluate to null for the row."""
    return _count_true([F.isnull(rule.holds) for rule in rules])


def _count_true(flags: Sequence[Column]) -> Column:
    return F.size(F.array_remove(F.array(F.lit(False), *flags), False))


def rule_details(rules: Sequence[Rule], rule_id_col: str = "rule_id") -> Column:
    """Look up a rule's ``column``, ``description`` and ``extras`` by the row's rule id."""
    entries = [
        {
            "key": rule.rule_id,
            "value": {
                "column": rule.column,
                "description": rule.description,
                "extras": dict(rule.extras),
            },
        }
        for rule in rules
    ]
    details_ddl = "struct<column:string,description:string,extras:map<string,string>>"
    lookup = F.map_from_entries(
        constant(entries, f"array<struct<key:bigint,value:{details_ddl}>>")
    )
    return F.try_element_at(lookup, rule_id_col)
