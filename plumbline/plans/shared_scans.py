"""Share scans between use cases that check the same table.

Their rules are merged and evaluated once, then the results are split by use case. Use cases with
the same SQL statement share the summary scan, and use cases with the same base table share the
invalid-value scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from itertools import cycle
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.config import Rule, RuleSet, is_blank
from plumbline.functions.columns import constant
from plumbline.operators import invalid, summary
from plumbline.operators.validation import ValidatedSource
from plumbline.runtime import cached, collect_small, materialize, run_in_parallel
from plumbline.sources.catalog import Catalog

log = logging.getLogger(__name__)

UseCases = Mapping[str, ValidatedSource]
Results = dict[str, DataFrame]

_RULE_COUNTS_SCHEMA = (
    "array<struct<column:string,rule_id:bigint,validityRuleDescription:string,total_count:bigint,"
    "missing:bigint,distinct:bigint,unique:bigint,valid_count:bigint>>"
)


@contextmanager
def shared_results(
    catalog: Catalog, use_cases: UseCases
) -> Iterator[tuple[Results, Results]]:
    """Yield summaries and invalid values, keyed by name, for use cases with the same base table.

    Use cases that share no scan are omitted, as are those whose shared scan fails. They must be
    checked separately so that an error in one use case does not fail the others.
    """
    with ExitStack() as caches:
        scans = [partial(_compute_invalid_values, catalog, use_cases, caches)]
        scans += [
            partial(_compute_summaries, pool)
            for pool in _group_for_shared_summary(use_cases)
        ]
        invalid_values, *summaries = run_in_parallel(
            catalog.spark, [partial(_try_shared_scan, scan) for scan in scans]
        )
        yield {
            name: df for results in summaries for name, df in results.items()
        }, invalid_values


def _try_shared_scan(scan: Callable[[], Results]) -> Results:
    try:
        return scan()
    except Exception as error:
        log.warning(
            "a shared scan failed, so its use cases are checked apart: %s", error
        )
        return {}


def _group_for_shared_summary(use_cases: UseCases) -> list[UseCases]:
    """Group use cases that can share a summary scan, listing the one with most columns first."""
    pools = []
    for name, validated in sorted(
        use_cases.items(), key=lambda item: -len(item[1].rules.columns)
    ):
        if pool := next(
            (pool for pool in pools if _can_share_summary(*pool.values(), validated)),
            None,
        ):
            pool[name] = validated
        else:
            pools.append({name: validated})
    return [pool for pool in pools if len(pool) > 1]


def _can_share_summary(primary: ValidatedSource, *others: ValidatedSource) -> bool:
    """Return whether the use cases run the same statement and merge without extra task state.

    A task must hold no more values, and no more counters per value, than for ``primary`` alone.
    """
    merged = _merge_rule_sets([validated.rules for validated in (primary, *others)])
    return (
        all(
            validated.source.statement == primary.source.statement
            for validated in others
        )
        and len(merged.columns) == len(primary.rules.columns)
        and len(summary.outcome_column_names(merged))
        <= len(summary.outcome_column_names(primary.rules))
    )


def _merge_rule_sets(rule_sets: list[RuleSet]) -> RuleSet:
    """Merge rule sets, deduplicating columns and conditions.

    A condition matches the same rows regardless of the column it is assigned to, so conditions are
    distributed round-robin across columns to minimize the number of counters per value.
    """
    columns = dict.fromkeys(
        column for rule_set in rule_sets for column in rule_set.columns
    )
    conditions = dict.fromkeys(
        rule.condition for rule_set in rule_sets for rule in rule_set.rules
    )
    specs = [(column, None) for column in columns] + list(
        zip(cycle(columns), conditions)
    )
    return RuleSet(
        Rule(rule_id, *spec, check_uniqueness=True)
        for rule_id, spec in enumerate(specs)
    )


def _compute_summaries(pool: UseCases) -> Results:
    """Compute each use case's summary from a single scan.

    The merged summary has at most one row per config row, so it is safe to collect.
    """
    extraction_df = next(iter(pool.values())).extraction
    merged = _merge_rule_sets([validated.rules for validated in pool.values()])
    rows = collect_small(summary.summarize(extraction_df, merged), "summary rows")
    by_column = {row["column"]: row for row in rows}
    by_rule = {row["rule_id"]: row for row in rows}
    valid_counts = {
        rule.condition: by_rule[rule.rule_id]["valid_count"] for rule in merged.rules
    }

    def build_summary(rules: RuleSet) -> DataFrame:
        records = []
        for column in rules.columns:
            counts = by_column[column].asDict() | {"rule_id": None, "valid_count": None}
            if column not in rules.unique_columns:
                counts["unique"] = None
            rule_records = [
                {
                    **counts,
                    "rule_id": rule.rule_id,
                    "validityRuleDescription": rule.description,
                    "valid_count": valid_counts[rule.condition],
                }
                for rule in rules.on(column)
            ]
            records += rule_records or [counts]
        one_row_df = extraction_df.sparkSession.range(1, numPartitions=1)
        return summary.with_ratios(
            one_row_df.select(F.inline(constant(records, _RULE_COUNTS_SCHEMA)))
        )

    return {name: build_summary(validated.rules) for name, validated in pool.items()}


def _compute_invalid_values(
    catalog: Catalog, use_cases: UseCases, caches: ExitStack
) -> Results:
    """Compute each use case's invalid values in one scan of rows matching any of their filters."""
    pool = {
        name: validated
        for name, validated in use_cases.items()
        if _can_share_base(validated)
    }
    if len(pool) < 2:
        return {}
    sources = list(
        {
            validated.source.where: validated.source for validated in pool.values()
        }.values()
    )
    base_df = catalog.base_table(sources[0]).filter(
        reduce(or_, [source.keeps for source in sources])
    )

    # Map each distinct (column, condition) pair to its rule IDs in each use case.
    ids_by_spec = {}
    for name, validated in pool.items():
        where = validated.source.where if len(sources) > 1 else None
        for rule in validated.listable_rules:
            spec = rule.column, _restrict_condition(where, rule.condition)
            ids_by_spec.setdefault(spec, {}).setdefault(name, []).append(rule.rule_id)
    merged_rules = [Rule(rule_id, *spec) for rule_id, spec in enumerate(ids_by_spec)]
    invalid_df = caches.enter_context(
        cached(invalid.invalid_values(base_df, merged_rules))
    )
    materialize(invalid_df)

    def select_invalid_values(name: str) -> DataFrame:
        ids = constant(
            [by_name.get(name) for by_name in ids_by_spec.values()],
            "array<array<bigint>>",
        )
        return invalid_df.select(
            F.explode(F.get(ids, "rule_id")).alias("rule_id"), "value", "count"
        )

    return {name: select_invalid_values(name) for name in pool}


def _can_share_base(validated: ValidatedSource) -> bool:
    """Return whether a use case can share the base table scan.

    Its filter may be inlined into each rule, so it must be deterministic and have no subqueries.
    """
    plan = validated.base_rows._jdf.queryExecution().analyzed()
    return (
        bool(validated.listable_rules)
        and plan.deterministic()
        and plan.subqueries().isEmpty()
    )


def _restrict_condition(where: str | None, condition: str) -> str:
    """Wrap a condition so that it evaluates to NULL for rows outside the filter.

    Both expressions are already known to parse inside parentheses.
    """
    return condition if is_blank(where) else f"IF(({where}\n), ({condition}\n), NULL)"
