"""Validate the config against schemas, without reading any data."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from plumbline.config import ConfigError, Rule, RuleSet, Source, is_blank
from plumbline.functions.columns import find_field
from plumbline.runtime import run_in_parallel, create_small_df
from plumbline.sources.catalog import Catalog


class Finding(str, Enum):
    """The validation result for a rule table line. The first applicable finding is reported."""

    NO_SOURCE = "no_source"
    BAD_SOURCE = "bad_source"
    NO_COLUMN = "no_column"
    UNKNOWN_COLUMN = "unknown_column"
    NO_RULE = "no_rule"
    BAD_RULE = "bad_rule"
    SUMMARY_ONLY = "summary_only"
    OK = "ok"


# Findings that cause a run to fail.
ERROR_FINDINGS = (
    Finding.NO_SOURCE,
    Finding.BAD_SOURCE,
    Finding.UNKNOWN_COLUMN,
    Finding.BAD_RULE,
)


@dataclass(frozen=True)
class ValidatedSource:
    """A resolved source, with a finding for each line of its rule table."""

    source: Source
    rules: RuleSet
    extraction: DataFrame
    base_rows: DataFrame
    findings: Mapping[int, Finding]

    @property
    def listable_rules(self) -> list[Rule]:
        """Rules that also resolve against the base table, so their invalid values can be listed."""
        return [
            rule
            for rule in self.rules.rules
            if self.findings[rule.rule_id] is Finding.OK
        ]

    def require_sound(self) -> ValidatedSource:
        """Raise ``ConfigError`` listing any lines whose column or rule does not resolve."""
        errors = [
            f"line {line.rule_id} ({line.column}): {self.findings[line.rule_id].value}"
            for line in self.rules.lines
            if self.findings[line.rule_id] in ERROR_FINDINGS
        ]
        if errors:
            raise ConfigError("; ".join(errors))
        return self


def validate_source(
    catalog: Catalog, source: Source, rules: RuleSet
) -> ValidatedSource:
    """Resolve a source and validate its rules. Raise ``ConfigError`` if the source is invalid."""
    if any(map(is_blank, (source.statement, source.table, source.database))):
        raise ConfigError("a source needs a statement, a table and a database")
    try:
        with _suppress_error_logs():
            catalog.provide(source.where, *(rule.condition for rule in rules.rules))
            extraction_df = catalog.extraction(source)
            base_table_df = catalog.base_table(source)
    except PySparkException as error:
        raise ConfigError(
            f"the source does not resolve: {error.getMessage()}"
        ) from error
    if not (
        is_blank(source.where) or _are_row_predicates(base_table_df, [source.where])
    ):
        raise ConfigError(f"the source's filter does not resolve: {source.where}")
    filtered_df = base_table_df.filter(source.keeps)

    valid_rules = filter_valid_rules(
        extraction_df, [r for r in rules.rules if find_field(extraction_df, r.column)]
    )
    listable_rules = filter_valid_rules(
        filtered_df, [r for r in valid_rules if find_field(filtered_df, r.column)]
    )

    def validate_line(line: Rule) -> Finding:
        if line.column is None:
            return Finding.NO_COLUMN
        if find_field(extraction_df, line.column) is None:
            return Finding.UNKNOWN_COLUMN
        if is_blank(line.condition):
            return Finding.NO_RULE
        if line not in valid_rules:
            return Finding.BAD_RULE
        return Finding.OK if line in listable_rules else Finding.SUMMARY_ONLY

    findings = {line.rule_id: validate_line(line) for line in rules.lines}
    return ValidatedSource(source, rules, extraction_df, filtered_df, findings)


def validate_config(
    catalog: Catalog, sources: Mapping[str, Source], rules: Mapping[str, RuleSet]
) -> DataFrame:
    """Return the ``finding`` for each line of every use case's rule table."""

    def validate_use_case(use_case: str) -> Mapping[int, Finding]:
        rule_ids = [line.rule_id for line in rules[use_case].lines]
        if use_case not in sources:
            return dict.fromkeys(rule_ids, Finding.NO_SOURCE)
        try:
            return validate_source(catalog, sources[use_case], rules[use_case]).findings
        except ConfigError:
            return dict.fromkeys(rule_ids, Finding.BAD_SOURCE)

    results = run_in_parallel(
        catalog.spark, [partial(validate_use_case, name) for name in rules]
    )
    report_rows = [
        (rule_id, use_case, finding.value)
        for use_case, findings in zip(rules, results)
        for rule_id, finding in findings.items()
    ]
    return create_small_df(
        catalog.spark, report_rows, "rule_id bigint, use_case string, finding string"
    )


def filter_valid_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return the valid rules, bisecting on failure so a valid config is analyzed only once."""
    if not rules or _are_row_predicates(df, [rule.condition for rule in rules]):
        return list(rules)
    if len(rules) == 1:
        return []
    mid = len(rules) // 2
    return filter_valid_rules(df, rules[:mid]) + filter_valid_rules(df, rules[mid:])


def _are_row_predicates(df: DataFrame, conditions: Sequence[str]) -> bool:
    """Return whether Spark accepts every condition as a row-level boolean expression.

    Each is parsed on its own to reject ``a) OR (b``, and in parentheses to reject a trailing token
    that would otherwise parse as an alias, as in ``a > 0 AND``. The filter rejects aggregate and
    window functions; the limit prevents Spark from treating it as the query's HAVING clause.
    """
    try:
        with _suppress_error_logs():
            result_schema = (
                df.select(F.struct(*map(F.expr, conditions))).schema[0].dataType
            )
            parenthesized = [F.expr(f"({condition}\n)") for condition in conditions]
            df.limit(0).filter(F.isnotnull(F.struct(*parenthesized)))
    except PySparkException:
        return False
    return [field.dataType for field in result_schema] == [BooleanType()] * len(
        conditions
    )


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    """Suppress PySpark's stack trace logging for invalid SQL on the current thread."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    thread_id = threading.get_ident()

    def is_from_other_thread(record: logging.LogRecord) -> bool:
        return record.thread != thread_id

    logger.addFilter(is_from_other_thread)
    try:
        yield
    finally:
        logger.removeFilter(is_from_other_thread)
