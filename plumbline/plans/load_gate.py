"""Quality gate that publishes only the daily loads within the allowed rule failure rate."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.config import RuleSet
from plumbline.functions.columns import named
from plumbline.operators.monitoring import MAX_FAILURE_RATE, audit_days
from plumbline.runtime import collect_small, run_in_parallel, create_small_df
from plumbline.sources import storage
from plumbline.sources.keyed_table import KeyedTable

DAY_COLUMN = "load_day"
AREAS = ("published", "held")


class DailyLoadPublisher:
    """Route daily loads to a published or held area and record the audit decisions.

    Both areas are partitioned by load day, and all rows of a day go to the same area. Writes
    overwrite the day's partition, so they are idempotent. The decision is committed last, and a day
    only counts as published after that. If a new audit reverses a decision, the day's previous
    partition moves to ``withdrawn/``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        max_failure_rate: Fraction = MAX_FAILURE_RATE,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.tolerated = max_failure_rate
        self._decisions = KeyedTable(spark, f"{folder}/decisions", [DAY_COLUMN])

    def admit(self, df: DataFrame, timestamp_column: str) -> None:
        """Audit complete days and publish or hold each, skipping days whose audit is unchanged."""
        dated_df = df.withColumn(DAY_COLUMN, F.to_date(named(timestamp_column)))
        audits_df = audit_days(dated_df, self.rules.rules, DAY_COLUMN, self.tolerated)
        if len(self._decisions):
            audits_df = audits_df.subtract(self.decisions())
        pending = collect_small(audits_df, "load days")
        if any(audit[DAY_COLUMN] is None for audit in pending):
            raise ValueError(
                f"{timestamp_column} is null on some rows, so they belong to no load"
            )
        if not pending and len(self._decisions):
            return
        days_by_area = {
            area: [a[DAY_COLUMN] for a in pending if a.decision == area]
            for area in AREAS
        }
        for area, other_area in (AREAS, AREAS[::-1]):
            self._withdraw(other_area, days_by_area[area])
        run_in_parallel(
            self.spark,
            [partial(self._file, dated_df, area, days_by_area[area]) for area in AREAS],
        )
        storage.write_text(
            self.spark, f"{self.folder}/_schema.ddl", dated_df.schema.toDDL()
        )
        decisions_df = create_small_df(self.spark, pending, audits_df.schema.toDDL())
        self._decisions.upsert(
            f"audit-{len(self._decisions)}", decisions_df.coalesce(1)
        )

    def decisions(self) -> DataFrame:
        """Return the latest audit for each day."""
        return self._decisions.rows()

    def published(self) -> DataFrame:
        """Return the rows for days recorded as published."""
        return self._read("published")

    def held(self) -> DataFrame:
        """Return the rows for days recorded as held."""
        return self._read("held")

    def _withdraw(self, area: str, days: list[date]) -> None:
        folder = f"{self.folder}/{area}"
        for partition in {f"{DAY_COLUMN}={day}" for day in days} & set(
            storage.list_names(self.spark, folder)
        ):
            storage.set_aside(
                self.spark, f"{folder}/{partition}", f"{self.folder}/withdrawn/{area}"
            )

    def _file(self, dated_df: DataFrame, area: str, days: list[date]) -> None:
        """Overwrite the area's partitions for the given days.

        The rebalance hint compacts a small day into one file and splits a large one across tasks.
        """
        filtered_df = dated_df.filter(_day_filter_sql(days)).hint(
            "rebalance", DAY_COLUMN
        )
        writer = filtered_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            f"{self.folder}/{area}", mode="overwrite", partitionBy=DAY_COLUMN
        )

    def _read(self, area: str) -> DataFrame:
        days_df = self.decisions().filter(F.col("decision") == area).select(DAY_COLUMN)
        days = [row[DAY_COLUMN] for row in collect_small(days_df, "load days")]
        schema = StructType.fromDDL(
            storage.read_text(self.spark, f"{self.folder}/_schema.ddl")
        )
        stored_df = self.spark.read.schema(schema).parquet(f"{self.folder}/{area}")
        return stored_df.filter(_day_filter_sql(days))


def _day_filter_sql(days: list[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"{DAY_COLUMN} IN ({date_literals})" if days else "false"
