"""Run every use case under a root directory, isolating failures between use cases.

Each use case's status is recorded in ``<root>/_runs/<stamp>``. Rerunning with the same timestamp
skips completed use cases and retries those that failed or were interrupted.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.columns import total
from plumbline.operators.cells import union_with_tag
from plumbline.operators.validation import ValidatedSource
from plumbline.plans.quality_run import (
    RUN_SETTINGS,
    Execution,
    new_run_timestamp,
    load_use_case,
    write_outputs,
)
from plumbline.plans.shared_scans import shared_results
from plumbline.runtime import default_settings, run_in_parallel
from plumbline.sources import storage
from plumbline.sources.catalog import Catalog
from plumbline.sources.config_files import list_use_cases

log = logging.getLogger(__name__)

DONE, FAILED = "done", "failed"
STATUS_SCHEMA = (
    "use_case string, status string, total_count bigint, summary_rows bigint,"
    " invalid_values bigint, invalid_total bigint, top_values bigint, error string"
)


def run_all_use_cases(
    spark: SparkSession,
    root: str,
    *,
    stamp: str | None = None,
    catalog: Catalog | None = None,
    max_workers: int = 4,
) -> DataFrame:
    """Run all use cases under one timestamp, ``max_workers`` at a time, and return their statuses.

    Use cases on the same table share scans, and their outputs are then written sequentially.
    """
    stamp, catalog = stamp or new_run_timestamp(), catalog or Catalog(spark)
    executions = [
        Execution(spark, root, name, stamp) for name in list_use_cases(spark, root)
    ]
    records = f"{root}/_runs/{stamp}"
    with default_settings(spark, RUN_SETTINGS):
        load_tasks = [
            partial(_load_pending_source, execution, catalog, records)
            for execution in executions
        ]
        by_table = defaultdict(dict)
        for execution, validated in zip(
            executions, run_in_parallel(spark, load_tasks, max_workers)
        ):
            if validated is not None:
                by_table[validated.source.database, validated.source.table][
                    execution
                ] = validated
        run_tasks = [
            partial(_run_with_shared_scans, group, catalog, records)
            for group in by_table.values()
        ]
        run_in_parallel(spark, run_tasks, max_workers)
    return spark.read.schema(STATUS_SCHEMA).json(records)


def _load_pending_source(
    execution: Execution, catalog: Catalog, records: str
) -> ValidatedSource | None:
    """Load the source of a pending use case. An invalid config is recorded as a failure."""
    if _read_status(execution.spark, _record_path(execution, records)) == DONE:
        return None
    try:
        return load_use_case(catalog, execution.root, execution.use_case)
    except Exception as error:
        _record_failure(execution, records, error)
        return None


def _run_with_shared_scans(
    group: Mapping[Execution, ValidatedSource], catalog: Catalog, records: str
) -> None:
    use_cases = {
        execution.use_case: validated for execution, validated in group.items()
    }
    with shared_results(catalog, use_cases) as (summaries, values):
        for execution, validated in group.items():
            try:
                with execution.draft() as staging:
                    write_outputs(
                        staging,
                        validated,
                        known_summary=summaries.get(execution.use_case),
                        known_values=values.get(execution.use_case),
                    )
                    metrics = _count_outputs(staging, validated)
            except Exception as error:
                _record_failure(execution, records, error)
            else:
                _record(execution, records, status=DONE, **metrics)


def _record_path(execution: Execution, records: str) -> str:
    return f"{records}/status-{execution.use_case}.json"


def _record(execution: Execution, records: str, **fields: object) -> None:
    payload = json.dumps({"use_case": execution.use_case, **fields})
    storage.write_text(execution.spark, _record_path(execution, records), payload)


def _record_failure(execution: Execution, records: str, error: Exception) -> None:
    log.warning("use case %s failed: %s", execution.use_case, error)
    _record(execution, records, status=FAILED, error=str(error))


def _read_status(spark: SparkSession, path: str) -> str | None:
    """Return the recorded status, or ``None`` if the file is missing or partially written."""
    if not storage.exists(spark, path):
        return None
    try:
        return json.loads(storage.read_text(spark, path))["status"]
    except json.JSONDecodeError:
        return None


def _count_outputs(execution: Execution, validated: ValidatedSource) -> dict[str, int]:
    """Read the outputs back to count what was actually written."""
    outputs = {
        "summary": execution.summary().select(F.col("total_count").alias("count")),
        "invalid": execution.invalid_records(validated.listable_rules).select("count"),
        "top": execution.invalid_records_top(validated.listable_rules).select("count"),
    }
    count_exprs = {
        name: F.when(F.col("output") == name, F.col("count")) for name in outputs
    }
    metrics_df = union_with_tag(outputs, "output").agg(
        F.max(count_exprs["summary"]).alias("total_count"),
        F.count(count_exprs["summary"]).alias("summary_rows"),
        F.count(count_exprs["invalid"]).alias("invalid_values"),
        total(count_exprs["invalid"]).alias("invalid_total"),
        F.count(count_exprs["top"]).alias("top_values"),
    )
    metrics = metrics_df.first().asDict()
    if not metrics["summary_rows"]:
        metrics["total_count"] = validated.extraction.count()
    return metrics
