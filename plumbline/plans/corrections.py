"""Apply a change feed to a stored copy of a table and report fixed and new rule violations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import Rule, RuleSet
from plumbline.functions.columns import named
from plumbline.functions.rules import broken_count
from plumbline.operators.joins import materialize_with_size
from plumbline.operators.rule_stats import per_rule
from plumbline.runtime import checkpoint
from plumbline.sources.keyed_table import KeyedTable
from plumbline.sources.load_log import ensure_definition_unchanged

ORIGINAL = "original"
INSERTED_ROW = -1


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a change data capture (CDC) feed of corrections.

    For each ``key``, the latest correction by ``order`` is applied. If its ``operation`` column
    is ``delete``, all rows with that key are deleted; otherwise their ``values`` are updated.
    """

    key: str
    values: Sequence[str]
    order: Sequence[str]
    operation: str = "op"


class CorrectedTable:
    """A stored copy of a table with a rule violation count per row. Duplicate keys are allowed.

    Each row tracks the correction version applied to it, and deletes are soft deletes, so late,
    duplicate and out-of-order corrections are safe. Only changed rows are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, feed: ChangeFeed, rules: RuleSet
    ):
        ensure_definition_unchanged(spark, path, [asdict(feed), rules.definition()])
        self.feed = feed
        self.rules = rules
        self._table = KeyedTable(
            spark, f"{path}/table", [feed.key, "_row"], found_by=[feed.key]
        )

    def start_from(self, df: DataFrame, corrections_df: DataFrame) -> None:
        """Write the initial snapshot once. ``corrections_df`` is used only for its schema."""
        version_type = corrections_df.select(self._version()).schema[0].dataType
        metadata_cols = {
            "_row": F.monotonically_increasing_id(),
            "_deleted": F.lit(False),
            "_applied": F.lit(None).cast(version_type),
        }
        self._store(ORIGINAL, df.withColumns(metadata_cols))

    def apply(self, load_id: str, corrections_df: DataFrame) -> None:
        """Merge updates, inserts and deletes. A new key gets one row, with unset columns null."""
        if load_id in self._table:
            return
        key, change = self.feed.key, F.col("_change")
        latest_df, size_bytes = materialize_with_size(self._latest(corrections_df))
        matched_df = checkpoint(self._table.rows_joined(latest_df, size_bytes))
        unmatched_df = latest_df.join(
            matched_df.select(named(key)).distinct(), key, "left_anti"
        )
        upserts_df = matched_df.filter(
            "_applied IS NULL OR _applied < _change.version"
        ).unionByName(
            unmatched_df.withColumn("_row", F.lit(INSERTED_ROW)),
            allowMissingColumns=True,
        )
        new_values = {
            name: change["values"][name].cast(matched_df.schema[name].dataType)
            for name in self.feed.values
        }
        metadata_cols = {"_deleted": change["deletes"], "_applied": change["version"]}
        self._store(
            load_id, upserts_df.withColumns(new_values | metadata_cols).drop("_change")
        )

    def rows(self) -> DataFrame:
        """Return current rows with ``dq_broken_count`` and the applied ``dq_correction``, if any."""
        active_df = self._table.rows().filter("NOT _deleted")
        return active_df.withColumnRenamed("_applied", "dq_correction").drop(
            "_row", "_deleted"
        )

    def recheck(self) -> DataFrame:
        """Count violations per rule before and after all corrections, and by type of change.

        Each side of the join is filtered to rows that violate a rule or were deleted.
        """
        rules = self.rules.rules
        key_cols = [named(self.feed.key), "_row"]
        violation_flags = F.array(F.lit(False), *[rule.broken for rule in rules])
        before_df = self._table.changes(ORIGINAL).filter("dq_broken_count > 0")
        after_df = self._table.rows().filter("_deleted OR dq_broken_count > 0")
        joined_df = before_df.select(*key_cols, violation_flags.alias("_was")).join(
            after_df.select(*key_cols, "_deleted", violation_flags.alias("_now")),
            [self.feed.key, "_row"],
            "full",
        )

        def make_predicate(template: str) -> Callable[[Rule], Column]:
            def predicate(rule: Rule) -> Column:
                index = rules.index(rule) + 1
                failed_before = f"(_was[{index}] <=> true)"
                failed_after = f"((_now[{index}] AND NOT _deleted) <=> true)"
                return F.expr(template.format(was=failed_before, now=failed_after))

            return predicate

        return per_rule(
            joined_df,
            rules,
            broken_before=make_predicate("{was}"),
            fixed=make_predicate("{was} AND NOT {now} AND _deleted IS NOT TRUE"),
            newly_broken=make_predicate(
                f"{{now}} AND NOT {{was}} AND _row != {INSERTED_ROW}"
            ),
            deleted_broken=make_predicate("{was} AND _deleted"),
            inserted_broken=make_predicate(f"{{now}} AND _row = {INSERTED_ROW}"),
            broken_after=make_predicate("{now}"),
        ).drop("total_count")

    def superseded_parts(self) -> list[str]:
        """Return directories safe to expire, excluding the initial snapshot ``recheck`` needs."""
        return self._table.superseded_parts()[1:]

    def _version(self) -> Column:
        return F.struct(*map(named, self.feed.order))

    def _latest(self, corrections_df: DataFrame) -> DataFrame:
        change = F.struct(
            self._version().alias("version"),
            named(self.feed.operation).eqNullSafe("delete").alias("deletes"),
            F.struct(*map(named, self.feed.values)).alias("values"),
        )
        grouped = corrections_df.groupBy(named(self.feed.key))
        return grouped.agg(F.max_by(change, self._version()).alias("_change"))

    def _store(self, load_id: str, df: DataFrame) -> None:
        self._table.upsert(
            load_id, df.withColumn("dq_broken_count", broken_count(self.rules.rules))
        )
