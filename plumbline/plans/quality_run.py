"""Data quality job: read a use case's config and write its summary and invalid-value reports.

::

    <root>/<use case>/Config/sources.csv
    <root>/<use case>/Config/fields_rules.csv
    <root>/<use case>/Executions/<stamp>/{summary,invalid_records,invalid_records_top}
    <root>/<use case>/Replaced/    executions superseded by a rerun with the same timestamp
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import Rule, Source
from plumbline.functions.columns import quoted
from plumbline.operators import invalid, summary
from plumbline.operators.metrics import compare_summaries
from plumbline.operators.validation import ValidatedSource, validate_source
from plumbline.runtime import cached, materialize, default_settings, run_in_parallel
from plumbline.sources import storage
from plumbline.sources.catalog import Catalog
from plumbline.sources.config_files import read_use_case
from plumbline.sources.reports import read_report, report_reader, write_report

RUN_TIMESTAMP_PATTERN = re.compile(r"\d{8}_\d{9}")
RUN_SETTINGS = {
    # Source queries run unmodified, so only AQE can split their skewed join keys. Keep the
    # thresholds low, because each joined row is then exploded into one row per configured column.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Keep the generated code for large rule sets small enough for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid writing one tiny file per shuffle partition when there are few invalid values.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def new_run_timestamp(run_time: datetime | None = None) -> str:
    """Return a sortable ``YYYYMMDD_HHMMSSmmm`` timestamp, defaulting to the current UTC time."""
    run_time = run_time or datetime.now(timezone.utc)
    return f"{run_time:%Y%m%d_%H%M%S}{run_time.microsecond // 1000:03d}"


@dataclass(frozen=True)
class Execution:
    """The outputs of a single run of a use case. Writing an output again overwrites it."""

    spark: SparkSession
    root: str
    use_case: str
    stamp: str

    def __post_init__(self):
        if not RUN_TIMESTAMP_PATTERN.fullmatch(self.stamp):
            raise ValueError(f"a stamp reads YYYYMMDD_HHMMSSmmm, not {self.stamp!r}")

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.use_case}/Executions/{self.stamp}"

    def write_summary(self, summary_df: DataFrame, source: Source) -> None:
        """Write the summary report as a single file with one row per rule."""
        report_df = summary.build_summary_report(summary_df, source)
        write_report(
            report_df.coalesce(1).sortWithinPartitions("column", "rule_id"),
            f"{self.folder}/summary",
        )

    def write_invalid_records(
        self, invalid_df: DataFrame, rules: Sequence[Rule], table: str
    ) -> None:
        """Write all invalid values in parallel, since the report can be as large as the table."""
        write_report(
            invalid.build_invalid_report(invalid_df, rules, table),
            f"{self.folder}/invalid_records",
        )

    def write_invalid_records_top(
        self,
        invalid_df: DataFrame,
        rules: Sequence[Rule],
        table: str,
        limit: int = invalid.TOP_VALUES,
    ) -> None:
        """Write up to ``limit`` invalid values per rule to a single file, most frequent first."""
        top_df = invalid.top_invalid_values(invalid_df, limit)
        sorted_df = top_df.repartition(1).sortWithinPartitions("rule_id", "rank")
        write_report(
            invalid.build_invalid_report(sorted_df, rules, table),
            f"{self.folder}/invalid_records_top",
        )

    def mark_finished(self) -> None:
        """Write the completion marker. Comparisons skip executions without it."""
        storage.write_text(self.spark, f"{self.folder}/_FINISHED", "")

    @contextmanager
    def draft(self) -> Iterator[Execution]:
        """Yield a staging execution that replaces this one if the block succeeds.

        A failure leaves no output and preserves any previous execution with the same timestamp.
        """
        use_case_folder = f"{self.root}/{self.use_case}"
        with storage.temporary_folder(
            self.spark, "draft", inside=use_case_folder
        ) as staging_root:
            staging = replace(self, root=staging_root)
            yield staging
            staging.mark_finished()
            storage.make_folder(self.spark, f"{use_case_folder}/Executions")
            storage.set_aside(self.spark, self.folder, f"{use_case_folder}/Replaced")
            storage.move(self.spark, staging.folder, self.folder)

    def is_finished(self) -> bool:
        return storage.exists(self.spark, f"{self.folder}/_FINISHED")

    def summary(self) -> DataFrame:
        """Read the summary report with its schema."""
        return read_report(self.spark, f"{self.folder}/summary", summary.REPORT_SCHEMA)

    def invalid_records(self, rules: Sequence[Rule] | None = None) -> DataFrame:
        """Read the report of all invalid values."""
        return self._read_list(f"{self.folder}/invalid_records", rules)

    def invalid_records_top(self, rules: Sequence[Rule] | None = None) -> DataFrame:
        """Read the report of each rule's most frequent invalid values."""
        return self._read_list(f"{self.folder}/invalid_records_top", rules)

    def _read_list(self, folder: str, rules: Sequence[Rule] | None) -> DataFrame:
        """Read an invalid-value report, with any extra rule table columns appended as strings.

        If the report's rules are not given, reading those names from the header runs a Spark job.
        """
        if rules is None:
            header = report_reader(self.spark).csv(folder).columns
            extra_columns = header[header.index("rule_id") + 1 :]
        else:
            extra_columns = invalid.extra_columns(rules)
        extra_fields = [f"{quoted(name)} string" for name in extra_columns]
        return read_report(
            self.spark, folder, ", ".join([invalid.REPORT_SCHEMA, *extra_fields])
        )


def run_use_case(
    spark: SparkSession,
    root: str,
    use_case: str,
    *,
    stamp: str | None = None,
    catalog: Catalog | None = None,
    top: int = invalid.TOP_VALUES,
) -> Execution:
    """Run a use case's configured checks and publish either all three outputs or none.

    Raises ``ConfigError`` before anything is written if the source, a column or a rule does not
    resolve. Rules that reference columns found only in the extraction are excluded from the
    invalid-value reports.
    """
    execution = Execution(spark, root, use_case, stamp or new_run_timestamp())
    validated = load_use_case(catalog or Catalog(spark), root, use_case)
    with execution.draft() as staging:
        write_outputs(staging, validated, top)
    return execution


def load_use_case(catalog: Catalog, root: str, use_case: str) -> ValidatedSource:
    """Read a use case's config files and validate that all references resolve."""
    source, rules = read_use_case(catalog.spark, root, use_case)
    return validate_source(catalog, source, rules).require_sound()


def write_outputs(
    execution: Execution,
    validated: ValidatedSource,
    top: int = invalid.TOP_VALUES,
    *,
    known_summary: DataFrame | None = None,
    known_values: DataFrame | None = None,
) -> None:
    """Write all three outputs, scanning the extraction and the base rows once each.

    Pass a precomputed ``known_summary`` or ``known_values`` to skip the corresponding scan.
    """
    spark = execution.spark
    rules = validated.listable_rules
    table = validated.source.table

    def write_summary() -> None:
        summary_df = known_summary
        if summary_df is None:
            summary_df = summary.summarize(validated.extraction, validated.rules)
        execution.write_summary(summary_df, validated.source)

    def write_full_and_top_reports(invalid_df: DataFrame) -> None:
        writers = [
            lambda: execution.write_invalid_records(invalid_df, rules, table),
            lambda: execution.write_invalid_records_top(invalid_df, rules, table, top),
        ]
        run_in_parallel(spark, writers)

    def write_invalid_reports() -> None:
        if known_values is not None:
            write_full_and_top_reports(known_values)
            return
        with cached(invalid.invalid_values(validated.base_rows, rules)) as invalid_df:
            materialize(invalid_df)
            write_full_and_top_reports(invalid_df)

    with default_settings(spark, RUN_SETTINGS):
        run_in_parallel(spark, [write_summary, write_invalid_reports])


def list_completed_executions(
    spark: SparkSession, root: str, use_case: str
) -> list[Execution]:
    """Return a use case's completed executions, oldest first."""
    names = storage.list_names(spark, f"{root}/{use_case}/Executions")
    executions = [
        Execution(spark, root, use_case, name)
        for name in names
        if RUN_TIMESTAMP_PATTERN.fullmatch(name)
    ]
    return [execution for execution in executions if execution.is_finished()]


def compare_latest(
    spark: SparkSession, root: str, use_case: str, tolerance: float = 0.001
) -> DataFrame:
    """Compare the stored summaries of a use case's two latest completed executions."""
    executions = list_completed_executions(spark, root, use_case)
    if len(executions) < 2:
        raise ValueError(f"{use_case} has fewer than two finished executions")
    return compare_summaries(
        executions[-2].summary(), executions[-1].summary(), tolerance
    )
