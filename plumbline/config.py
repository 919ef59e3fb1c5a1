"""Configuration for a data quality run: a source and a set of rules on its columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class ConfigError(ValueError):
    """Raised when a source, column or rule is misconfigured."""


def is_blank(text: str | None) -> bool:
    """Return whether a config value is null, empty or only spaces."""
    return text is None or not text.strip(" ")


@dataclass(frozen=True)
class Source:
    """The data source for a use case.

    The summary describes the *extraction*, the result of ``statement``. Invalid values are
    listed from the *base rows*: ``database.table`` filtered by ``where``.
    """

    statement: str
    table: str
    database: str
    where: str | None = None

    @property
    def keeps(self) -> Column:
        """The predicate that selects base rows. A null or blank filter matches every row."""
        return F.lit(True) if is_blank(self.where) else F.expr(self.where)


@dataclass(frozen=True)
class Rule:
    """A single entry in a rule table.

    A row *violates* the rule when ``condition``, a Spark SQL predicate, is false; a null result
    is neither a pass nor a violation. An entry without a condition only requests column metrics.
    ``extras`` holds additional metadata, such as an owner, included in invalid-value reports.
    """

    rule_id: int
    column: str | None
    condition: str | None = None
    description: str | None = None
    check_uniqueness: bool = False
    extras: tuple[tuple[str, str | None], ...] = ()

    @property
    def holds(self) -> Column:
        """The rule predicate, parsed in isolation so it cannot be injected into other SQL."""
        return F.expr(self.condition)

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule; never null."""
        return F.equal_null(self.holds, F.lit(False))


class RuleSet:
    """Rule table entries, grouped by the type of check they request.

    ``columns`` holds the distinct column names, ``unique_columns`` those flagged for a uniqueness
    check, and ``rules`` the entries with both a column and a condition, sorted by rule id.
    """

    def __init__(self, lines: Iterable[Rule]):
        self.lines = tuple(sorted(lines, key=lambda rule: rule.rule_id))
        if len({rule.rule_id for rule in self.lines}) < len(self.lines):
            raise ConfigError("rule ids must be unique")
        column_rules = [rule for rule in self.lines if rule.column is not None]
        self.columns = tuple(dict.fromkeys(rule.column for rule in column_rules))
        self.unique_columns = tuple(
            dict.fromkeys(rule.column for rule in column_rules if rule.check_uniqueness)
        )
        self.rules = tuple(
            rule for rule in column_rules if not is_blank(rule.condition)
        )

    def on(self, *columns: str) -> tuple[Rule, ...]:
        """Return the rules for the given columns."""
        return tuple(rule for rule in self.rules if rule.column in columns)

    def definition(self) -> dict:
        """Return all settings that affect counts, for jobs that persist counts between runs."""
        return {
            "columns": self.columns,
            "unique_columns": self.unique_columns,
            "rules": [
                (rule.rule_id, rule.column, rule.condition) for rule in self.rules
            ],
        }
