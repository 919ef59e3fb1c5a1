"""Export data quality findings for remediation. Reruns overwrite each output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from plumbline.config import Rule
from plumbline.functions.columns import quoted
from plumbline.operators.invalid import failing_rows, split_by_rules
from plumbline.operators.links import (
    ForeignKey,
    summarize_foreign_keys,
    count_foreign_key_matches,
    orphan_values,
)
from plumbline.runtime import cached, run_in_parallel


def overwrite_parquet(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return the table as read back from storage."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns))


def export_failing_rows(df: DataFrame, rules: Sequence[Rule], path: str) -> DataFrame:
    """Write the full rows that violate each rule, partitioned by rule ID.

    There is no shuffle, so the output of a rule that most rows fail is still written by all tasks.
    """
    return overwrite_parquet(failing_rows(df, rules), path, "dq_rule_id")


def quarantine_rows(
    df: DataFrame, rules: Sequence[Rule], clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows with no violations to the clean table and the rest to the quarantine table."""
    valid_df, invalid_df = split_by_rules(df, rules)
    write_tasks = [
        lambda: overwrite_parquet(valid_df, clean_path),
        lambda: overwrite_parquet(invalid_df, quarantine_path),
    ]
    clean_df, quarantine_df = run_in_parallel(df.sparkSession, write_tasks)
    return clean_df, quarantine_df


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey], path: str
) -> DataFrame:
    """Write each foreign key's ``orphans`` with row counts, then write and return a ``summary``."""
    with cached(count_foreign_key_matches(tables, foreign_keys)) as match_counts_df:
        overwrite_parquet(orphan_values(match_counts_df), f"{path}/orphans", "child")
        return overwrite_parquet(
            summarize_foreign_keys(match_counts_df, foreign_keys), f"{path}/summary"
        )
