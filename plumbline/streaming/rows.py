"""Row-level streaming checks. Each stores its checkpoint and results in a single directory.

Late rows are never dropped, so results are independent of arrival order and restarts.
"""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.config import RuleSet
from plumbline.functions.columns import named
from plumbline.functions.rules import rule_details
from plumbline.operators.invalid import (
    TOP_VALUES,
    invalid_values,
    split_by_rules,
    top_invalid_values,
)
from plumbline.operators.monitoring import MAX_FAILURE_RATE, in_breach
from plumbline.operators.rule_stats import per_rule
from plumbline.runtime import default_settings, settings
from plumbline.sources.keyed_table import KeyedTable
from plumbline.sources.load_log import LoadLog, ensure_definition_unchanged
from plumbline.streaming.batches import (
    SMALL_STATE_CONF,
    ROCKSDB_STATE_CONF,
    drain_batch,
    start_foreach_batch,
)


class QuarantineRouter:
    """Appends each incoming row exactly once to either the clean or the quarantine table."""

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet):
        self.folder = folder
        self.rules = rules
        self._log = LoadLog(spark, folder)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Route the available rows and stop, or keep running at trigger interval ``every``."""
        return start_foreach_batch(stream_df, self.folder, self._route, every)

    def clean(self) -> DataFrame:
        """Return the rows with no rule violations."""
        return self._log.read("clean")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, with the violated rules in ``dq_broken_rules``."""
        return self._log.read("quarantine")

    def _route(self, load_id: str, batch_df: DataFrame) -> None:
        clean_df, quarantine_df = split_by_rules(batch_df, self.rules.rules)
        self._log.append(load_id, clean=clean_df, quarantine=quarantine_df)


class TopInvalidValues:
    """Tracks the exact top N most frequent invalid values for each rule.

    Spark's state store counts every invalid value, and each micro-batch emits the updated counts.
    Counts only increase, so the new top N is a subset of the previous top N plus the top N of the
    updated values.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: RuleSet, limit: int = TOP_VALUES
    ):
        ensure_definition_unchanged(spark, folder, [rules.definition(), limit])
        self.folder = folder
        self.rules = rules
        self.limit = limit
        self._log = LoadLog(spark, folder)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available rows and stop, or keep running at trigger interval ``every``."""
        counts_df = invalid_values(stream_df, self.rules.rules)
        with default_settings(stream_df.sparkSession, ROCKSDB_STATE_CONF):
            return start_foreach_batch(
                counts_df, self.folder, self._refresh, every, "update"
            )

    def rows(self) -> DataFrame:
        """Return the top invalid values as of the latest micro-batch."""
        column = rule_details(self.rules.rules)["column"].alias("column")
        return self._log.latest("top").select(
            "rule_id", "rank", column, "value", "count"
        )

    def _refresh(self, load_id: str, updates_df: DataFrame) -> None:
        if load_id in self._log:
            drain_batch(updates_df)
            return
        top_df = top_invalid_values(updates_df, self.limit)
        if len(self._log):
            combined_df = top_df.unionByName(self._log.latest("top")).repartition(1)
            latest_counts_df = combined_df.groupBy("rule_id", "value").agg(
                F.max("count").alias("count")
            )
            top_df = top_invalid_values(latest_counts_df, self.limit)
        self._log.append(load_id, top=top_df)


class WindowedValidity:
    """Counts rule outcomes over sliding event-time windows and raises alerts.

    Lateness is determined from each row's event time and arrival time rather than a watermark,
    which would depend on the other rows received. The state holds one row per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        event_time_col: str,
        arrival_time_col: str,
        *,
        length: str = "24 hours",
        slide: str = "6 hours",
        max_delay: timedelta = timedelta(days=7),
        max_failure_rate: Fraction = MAX_FAILURE_RATE,
    ):
        check_config = [
            event_time_col,
            arrival_time_col,
            length,
            slide,
            str(max_delay),
            str(max_failure_rate),
        ]
        ensure_definition_unchanged(spark, folder, [rules.definition(), check_config])
        self.folder = folder
        self.rules = rules
        delay = named(arrival_time_col) - named(event_time_col)
        self._is_timely = delay.between(timedelta(0), max_delay).eqNullSafe(True)
        self._window = F.window(named(event_time_col), length, slide)
        self._is_alert = in_breach(max_failure_rate)
        self._windows = KeyedTable(
            spark, f"{folder}/windows", ["window_start", "rule_id"]
        )
        self._aside = LoadLog(spark, f"{folder}/set_aside")

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start two queries: one updates the window counts, the other writes the excluded rows."""
        rules = self.rules.rules
        # Evaluate rules before windowing duplicates the rows, so each rule runs once per row.
        evaluated_df = stream_df.filter(self._is_timely).withColumns(
            {f"_holds_{index}": rule.holds for index, rule in enumerate(rules)}
        )
        counts_df = per_rule(
            evaluated_df.withColumn("window_start", self._window["start"]),
            rules,
            ["window_start"],
            valid_count=lambda rule: F.expr(f"_holds_{rules.index(rule)}"),
            broken=lambda rule: F.expr(f"NOT _holds_{rules.index(rule)}"),
        )
        with settings(stream_df.sparkSession, SMALL_STATE_CONF):
            window_query = start_foreach_batch(
                counts_df, f"{self.folder}/windows", self._update, every, "update"
            )
        excluded_df = stream_df.filter(~self._is_timely)
        return [
            window_query,
            start_foreach_batch(
                excluded_df, f"{self.folder}/set_aside", self._set_aside, every
            ),
        ]

    def rows(self) -> DataFrame:
        """Return the current counts and ``alert`` flag for each window and rule."""
        return self._windows.rows().select(
            "window_start", "rule_id", "total_count", "valid_count", "broken", "alert"
        )

    def set_aside(self) -> DataFrame:
        """Return rows with a null timestamp, a negative delay or a delay above ``max_delay``."""
        return self._aside.read("rows")

    def _update(self, load_id: str, updates_df: DataFrame) -> None:
        if load_id in self._windows:
            drain_batch(updates_df)
            return
        self._windows.upsert(load_id, updates_df.withColumn("alert", self._is_alert))

    def _set_aside(self, load_id: str, batch_df: DataFrame) -> None:
        self._aside.append(load_id, rows=batch_df)
