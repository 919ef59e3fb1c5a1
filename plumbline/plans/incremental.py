"""Maintain results incrementally, without rereading previous loads.

Each load has an ID, and adding a load is idempotent: a committed load is skipped and an
interrupted load is completed, so a scheduler can safely retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import RuleSet
from plumbline.functions.columns import named, share
from plumbline.operators import summary
from plumbline.operators.cells import VALUE_KEY, text_cells
from plumbline.operators.invalid import find_violations
from plumbline.operators.ranking import top_n_per_group
from plumbline.operators.rule_stats import count_rule_outcomes
from plumbline.sources.keyed_table import (
    KeyedTable,
    merged_count,
    incoming_value,
    stored_value,
)
from plumbline.sources.load_log import LoadLog, ensure_definition_unchanged


class IncrementalSummary:
    """An exact cumulative data quality summary, with its history per load.

    Distinct and unique counts depend on previous loads, so the count of every value is stored.
    Each load updates the counts of the values it contains, and the deltas are added to the
    previous summary.
    """

    def __init__(self, spark: SparkSession, path: str, rules: RuleSet):
        ensure_definition_unchanged(spark, path, rules.definition())
        self.rules = rules
        self._values = KeyedTable(spark, f"{path}/values", VALUE_KEY)
        self._history = LoadLog(spark, f"{path}/history")

    def add(self, load_id: str, df: DataFrame) -> None:
        """Merge a load's value counts into the store and append the new summary to the history."""
        if load_id in self._history:
            return
        self._values.require_in_step(load_id, self._history)
        counts_df = summary.value_counts(df, self.rules)
        self._values.merge(
            load_id,
            counts_df,
            _all_rows=merged_count("_all_rows", "_rows"),
            **{
                name: F.sum(incoming_value(name))
                for name in counts_df.drop(*VALUE_KEY).columns
            },
        )
        column_deltas_df = summary.column_counts(
            self._values.changes(load_id), self.rules, seen_before="(_all_rows - _rows)"
        )
        counts_df = summary.rule_counts(column_deltas_df, self.rules)
        if len(self._history):
            counts_df = self._added_to_latest(counts_df)
        summary_df = summary.with_ratios(counts_df).select(
            F.lit(load_id).alias("load"), "*"
        )
        self._history.append(load_id, summary=summary_df)

    def history(self) -> DataFrame:
        """Return the summary snapshot taken after each ``load``."""
        return self._history.read("summary")

    def latest(self) -> DataFrame:
        """Return the cumulative summary of all loads."""
        return self._history.latest("summary").drop("load")

    def superseded_parts(self) -> list[str]:
        """Return superseded directories that a retention job can expire."""
        return self._values.superseded_parts()

    def _added_to_latest(self, deltas_df: DataFrame) -> DataFrame:
        """Add deltas to the latest summary, taking descriptions from the current config.

        Both inputs have one row per rule.
        """
        description_col, *count_cols = deltas_df.drop("column", "rule_id").columns
        previous_df = self.latest().select("column", "rule_id", *count_cols)
        combined_df = deltas_df.unionByName(
            previous_df, allowMissingColumns=True
        ).coalesce(1)
        return combined_df.groupBy("column", "rule_id").agg(
            F.max(description_col).alias(description_col),
            *[F.sum(name).alias(name) for name in count_cols],
        )


class DailyRuleMetrics:
    """Counts per rule and event date. Late rows count toward their event date, with no cutoff."""

    COUNTS = ("total_count", "missing", "valid_count", "broken")

    def __init__(
        self, spark: SparkSession, path: str, rules: RuleSet, event_time_col: str
    ):
        ensure_definition_unchanged(spark, path, [rules.definition(), event_time_col])
        self.rules = rules
        self.happened_at = event_time_col
        self._table = KeyedTable(spark, f"{path}/metrics", ["day", "rule_id"])

    def add(self, load_id: str, df: DataFrame, load_date: date) -> None:
        """Upsert metrics for the days present in the load; other days are not written."""
        dated_df = df.withColumn("_day", F.to_date(named(self.happened_at)))
        counts_df = count_rule_outcomes(
            dated_df, self.rules.rules, ["_day"]
        ).withColumnRenamed("_day", "day")
        self._table.merge(
            load_id,
            counts_df.withColumn("last_loaded_on", F.lit(load_date)),
            **{name: merged_count(name) for name in self.COUNTS},
            last_loaded_on=F.max("last_loaded_on"),
        )

    def rows(self) -> DataFrame:
        """Return one row per day and rule. Null event times are grouped under a null day."""
        valid_pct = share("valid_count", "total_count").alias("valid_pct")
        counts_df = self._table.rows()
        return counts_df.select(
            "day", "rule_id", *self.COUNTS, valid_pct, "last_loaded_on"
        )

    def superseded_parts(self) -> list[str]:
        """Return superseded directories that a retention job can expire."""
        return self._table.superseded_parts()


class InvalidValueTracker:
    """Track each value that has violated a rule, with its row count and first/last seen times."""

    def __init__(
        self, spark: SparkSession, path: str, rules: RuleSet, timestamp_col: str
    ):
        ensure_definition_unchanged(spark, path, [rules.definition(), timestamp_col])
        self.rules = rules
        self.seen_at = timestamp_col
        self._table = KeyedTable(spark, f"{path}/register", ["rule_id", "value"])

    def add(self, load_id: str, df: DataFrame) -> None:
        """Upsert the load's invalid values."""
        violations_df = find_violations(
            df, self.rules.rules, named(self.seen_at).alias("seen")
        )
        self._table.merge(
            load_id,
            _aggregate_occurrences(
                violations_df.toDF("seen", "rule_id", "value"), ["rule_id", "value"]
            ),
            count=merged_count("count"),
            first_seen=F.min("first_seen"),
            last_seen=F.max("last_seen"),
        )

    def rows(self, since: date) -> DataFrame:
        """Return values with a ``state`` relative to ``since``: ``new``, ``ongoing`` or ``gone``."""
        state = (
            F.when(F.to_date("first_seen") >= since, "new")
            .when(F.to_date("last_seen") < since, "gone")
            .otherwise("ongoing")
        )
        return self._table.rows().withColumn("state", state)

    def superseded_parts(self) -> list[str]:
        """Return superseded directories that a retention job can expire."""
        return self._table.superseded_parts()


class DuplicateValueTracker:
    """Track duplicate values across all loads in columns that are expected to be unique."""

    KEY = ("column", "value")

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str], timestamp_col: str
    ):
        ensure_definition_unchanged(spark, path, [list(columns), timestamp_col])
        self.columns = columns
        self.seen_at = timestamp_col
        self._seen = KeyedTable(spark, f"{path}/seen", self.KEY)
        self._repeats = KeyedTable(spark, f"{path}/repeats", self.KEY)

    def add(self, load_id: str, df: DataFrame) -> None:
        """Merge a load. Occurrences are ordered by timestamp, so loads may arrive out of order."""
        self._seen.require_in_step(load_id, self._repeats.log)
        cells_df = text_cells(df, self.columns, named(self.seen_at).alias("seen"))
        cells_df = cells_df.filter("value IS NOT NULL")
        stored = stored_value("first_seen")
        incoming = F.min(incoming_value("first_seen"))
        later_first_seen = F.when(stored > incoming, stored).when(
            stored <= incoming, incoming
        )
        self._seen.merge(
            load_id,
            self._sightings(cells_df),
            count=merged_count("count"),
            first_seen=F.min("first_seen"),
            first_repeat=F.least(F.min("first_repeat"), later_first_seen),
            last_seen=F.max("last_seen"),
        )
        self._repeats.upsert(load_id, self._seen.changes(load_id).filter("count > 1"))

    def rows(self) -> DataFrame:
        """Return duplicates with ``count``, ``first_seen``, ``first_repeat`` and ``last_seen``."""
        return self._repeats.rows()

    def superseded_parts(self) -> list[str]:
        """Return superseded directories that a retention job can expire."""
        return self._seen.superseded_parts() + self._repeats.superseded_parts()

    def _sightings(self, cells_df: DataFrame) -> DataFrame:
        earliest_df = top_n_per_group(cells_df, self.KEY, [F.asc_nulls_last("seen")], 2)
        first_repeat_df = earliest_df.filter("rank = 2").select(
            *self.KEY, F.col("seen").alias("first_repeat")
        )
        return _aggregate_occurrences(cells_df, self.KEY).join(
            first_repeat_df, list(self.KEY), "left"
        )


def _aggregate_occurrences(
    occurrences_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return occurrences_df.groupBy(*key_cols).agg(
        F.count("*").alias("count"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
