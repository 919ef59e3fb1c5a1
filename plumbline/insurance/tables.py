"""Catalog of the insurance data tables and their data quality config tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.config import RuleSet, Source
from plumbline.operators.validation import ValidatedSource, validate_source
from plumbline.runtime import run_in_parallel
from plumbline.sources import config_files
from plumbline.sources.catalog import FolderCatalog
from plumbline.sources.storage import new_scratch_path


class Tables(FolderCatalog):
    """Load a table with ``Tables(spark, data_dir)["claims"]``. Methods read the config tables."""

    @property
    def source_registry(self) -> DataFrame:
        return self.spark.read.schema(config_files.SOURCES_SCHEMA).parquet(
            self.path("dq_sources")
        )

    @property
    def rule_table(self) -> DataFrame:
        return self.spark.read.schema(config_files.RULES_SCHEMA).parquet(
            self.path("dq_rules")
        )

    def source(self, use_case: str) -> Source:
        source = config_files.get_source(self.source_registry, use_case)
        self.provide(source.where)
        return source

    def rules(self, use_case: str) -> RuleSet:
        rules = config_files.get_rules(self.rule_table, use_case)
        self.provide(*(rule.condition for rule in rules.rules))
        return rules

    def with_rules(self, table: str, use_case: str) -> tuple[DataFrame, RuleSet]:
        """Load an unfiltered table and a use case's rules in parallel."""
        return tuple(
            run_in_parallel(
                self.spark, [lambda: self[table], lambda: self.rules(use_case)]
            )
        )

    def use_case(self, name: str) -> ValidatedSource:
        """Load a use case's source and rules, and validate them against the catalog."""
        config = run_in_parallel(
            self.spark, [lambda: self.source(name), lambda: self.rules(name)]
        )
        return validate_source(self, *config).require_sound()

    def export_config(self, *use_cases: str) -> str:
        """Export config files for ``use_cases`` (default: all) and return their new root folder."""
        root = new_scratch_path(self.spark, "use-cases")
        tables = [self.source_registry, self.rule_table]
        if use_cases:
            tables = [table.filter(table.use_case.isin(*use_cases)) for table in tables]
        config_files.export_use_cases(*tables, root)
        return root
