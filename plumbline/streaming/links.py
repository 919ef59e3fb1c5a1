"""Referential integrity checks between two streams: late-arriving parents and orphan rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions.columns import named
from plumbline.operators.joins import lookup_join, materialize_with_size
from plumbline.sources.keyed_table import KeyedTable, stored_value
from plumbline.sources.load_log import ensure_definition_unchanged
from plumbline.streaming.batches import start_foreach_batch


class LinkMonitor:
    """Records child rows that arrive before their parent and updates them as parents arrive.

    A parent can arrive arbitrarily long before its child, so a watermarked stream-stream join could
    already have evicted it from state. Instead, each key's earliest parent arrival is stored in a
    table, and rows are classified by their timestamps alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        arrived_at: str,
        grace_period: timedelta = timedelta(days=7),
    ):
        ensure_definition_unchanged(spark, folder, [key, arrived_at, str(grace_period)])
        self.folder = folder
        self.key = key
        self.arrived_at = arrived_at
        self.patience = grace_period
        self._arrivals = KeyedTable(spark, f"{folder}/arrivals", [key])
        child_key_cols = [key, "_load", "_row"]
        self._findings = KeyedTable(
            spark, f"{folder}/findings", child_key_cols, found_by=[key]
        )

    def start(
        self, child_df: DataFrame, parent_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        Both streams must have the key and arrival time columns. Findings retain all child columns.
        """
        arrivals_df = parent_df.select(named(self.key), named(self.arrived_at))
        combined_df = child_df.withColumn("_is_parent", F.lit(False)).unionByName(
            arrivals_df.withColumn("_is_parent", F.lit(True)), allowMissingColumns=True
        )
        keyed_df = combined_df.filter(named(self.key).isNotNull())
        return start_foreach_batch(keyed_df, self.folder, self._add, every)

    def findings(self) -> DataFrame:
        """Return the child rows whose parent is late or missing.

        ``state`` is ``late_parent``, with ``parent_at`` set, if the parent arrived within the grace
        period, and ``orphan`` otherwise.
        """
        return self._findings.rows().filter("state IS NOT NULL").drop("_load", "_row")

    def superseded_parts(self) -> list[str]:
        """Return the directories that are no longer read and can be expired by a retention job."""
        return self._arrivals.superseded_parts() + self._findings.superseded_parts()

    def _add(self, load_id: str, batch_df: DataFrame) -> None:
        if load_id in self._findings:
            return
        join_keys = [self.key]
        arrival_time = named(self.arrived_at)
        # Merge child keys too, so the merged rows include every parent arrival this batch needs.
        first_arrival = F.min(F.when(F.col("_is_parent"), arrival_time)).alias(
            "_arrival"
        )
        self._arrivals.merge(
            load_id,
            batch_df.groupBy(named(self.key)).agg(first_arrival),
            _arrival=F.min("_arrival"),
            _is_news=~F.equal_null(F.min("_arrival"), stored_value("_arrival")),
        )
        arrivals_df, size_bytes = materialize_with_size(
            self._arrivals.changes(load_id).filter("_arrival IS NOT NULL")
        )

        child_df = batch_df.filter("NOT _is_parent").drop("_is_parent")
        id_cols = {"_load": F.lit(load_id), "_row": F.monotonically_increasing_id()}
        numbered_df = child_df.withColumns(id_cols)
        classified_df = self._judged(
            lookup_join(
                numbered_df, arrivals_df, join_keys, "left", lookup_bytes=size_bytes
            )
        )
        changes_df = classified_df.filter("state IS NOT NULL")
        if len(self._findings):
            affected_df = self._findings.rows_joined(
                arrivals_df.filter("_is_news"), size_bytes
            )
            changes_df = changes_df.unionByName(
                self._judged(affected_df), allowMissingColumns=True
            )
        self._findings.upsert(load_id, changes_df)

    def _judged(self, child_df: DataFrame) -> DataFrame:
        """Add ``state`` and ``parent_at``. The state is null if the parent arrived on time."""
        delay = F.col("_arrival") - named(self.arrived_at)
        state = F.when(delay <= timedelta(0), None).when(
            delay <= self.patience, "late_parent"
        )
        return (
            child_df.withColumn("state", state.otherwise("orphan"))
            .withColumn(
                "parent_at", F.expr("IF(state = 'late_parent', _arrival, NULL)")
            )
            .drop("_arrival", "_is_news")
        )
