"""Read and write the source registry and the rule table, stored as CSV files or tables.

Each use case folder contains ``Config/sources.csv`` (comma-delimited) and
``Config/fields_rules.csv`` (semicolon-delimited). Config for multiple use cases can also be stored
in two tables or files with a ``use_case`` column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plumbline.config import ConfigError, Rule, RuleSet, Source
from plumbline.functions.columns import named
from plumbline.runtime import collect_small, run_in_parallel
from plumbline.sources import storage
from plumbline.sources.reports import report_reader

MALFORMED_COLUMN = "_malformed"
SOURCES_SCHEMA = (
    "source_id bigint, use_case string, sql_statement string, table_name string,"
    " database_name string, where_clause string"
)
RULES_SCHEMA = (
    "rule_id bigint, use_case string, column_name string, check_uniqueness int,"
    " validity_rule string, validity_rule_description string"
)


@dataclass(frozen=True)
class ConfigFormat:
    """The format of a config file. ``headers`` maps table columns to CSV header names."""

    file_name: str
    separator: str
    headers: Mapping[str, str]
    id_column: str
    required: Sequence[str]

    def path(self, root: str, use_case: str) -> str:
        return f"{root}/{use_case}/Config/{self.file_name}"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file and map its headers to table columns, allowing any order and extra columns."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(path)
        reader = report_reader(spark, self.separator).option("mode", "PERMISSIVE")
        by_header = {header.lower(): name for name, header in self.headers.items()}
        names = {
            header: by_header.get(header.lower(), header)
            for header in reader.csv(path).columns
        }
        missing = [
            self.headers[name] for name in self.required if name not in names.values()
        ]
        if missing:
            raise ConfigError(f"{path} lacks the columns {', '.join(missing)}")
        schema = StructType(
            [StructField(name, StringType()) for name in (*names, MALFORMED_COLUMN)]
        )
        df = reader.csv(path, schema, columnNameOfCorruptRecord=MALFORMED_COLUMN)
        df = df.toDF(*names.values(), MALFORMED_COLUMN)
        # Hand-edited files often omit trailing fields, so don't treat short rows as malformed.
        outside_quotes = F.regexp_replace(named(MALFORMED_COLUMN), '"[^"]*"', "")
        is_short = (
            F.regexp_count(outside_quotes, F.lit(self.separator)) < len(names) - 1
        )
        malformed = F.when(~is_short, named(MALFORMED_COLUMN))
        if self.id_column not in df.columns:
            return df.withColumn(MALFORMED_COLUMN, malformed)
        raw_id = named(self.id_column)
        parsed_id = raw_id.try_cast("bigint")
        invalid_id = F.when((F.trim(raw_id) != "") & parsed_id.isNull(), raw_id)
        return df.withColumns(
            {
                self.id_column: parsed_id,
                MALFORMED_COLUMN: F.coalesce(malformed, invalid_id),
            }
        )

    def write(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        rows: Iterable[Mapping],
    ) -> None:
        """Write config rows to a single hand-editable CSV file."""
        lines = [[self.headers.get(name) or _format_csv_cell(name) for name in columns]]
        lines += [[_format_csv_cell(row[name]) for name in columns] for row in rows]
        storage.write_text(
            spark, path, "".join(self.separator.join(line) + "\n" for line in lines)
        )


SOURCES_FILE = ConfigFormat(
    file_name="sources.csv",
    separator=",",
    headers={
        "source_id": "source_id",
        "use_case": "use_case",
        "sql_statement": "sql_statement",
        "table_name": "table_name",
        "database_name": "database_name",
        "where_clause": "where_clause",
    },
    id_column="source_id",
    required=("sql_statement", "table_name", "database_name"),
)
RULES_FILE = ConfigFormat(
    file_name="fields_rules.csv",
    separator=";",
    headers={
        "rule_id": "id",
        "use_case": "use_case",
        "column_name": "columnName",
        "check_uniqueness": "checkUniqueness",
        "validity_rule": "validityRule",
        "validity_rule_description": "validityRuleDescription",
    },
    id_column="rule_id",
    required=("column_name", "check_uniqueness", "validity_rule"),
)


def _format_csv_cell(value: object) -> str:
    if value is None:
        return ""
    return (
        '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)
    )


def _group_by_use_case(df: DataFrame) -> dict[str | None, list[dict]]:
    grouped = defaultdict(list)
    for row in collect_small(df, "config rows"):
        record = row.asDict()
        if malformed := record.pop(MALFORMED_COLUMN, None):
            raise ConfigError(
                f"too many cells, or an id that is no number: {malformed}"
            )
        grouped[record.pop("use_case", None)].append(record)
    return grouped


def _get_active_source(rows: Sequence[dict]) -> Source:
    if not rows:
        raise ConfigError("no source is registered")
    rows_with_id = [row for row in rows if row.get("source_id") is not None]
    row = min(rows_with_id, key=lambda row: row["source_id"], default=rows[0])
    return Source(
        row["sql_statement"],
        row["table_name"],
        row["database_name"],
        row.get("where_clause"),
    )


def _build_rule_set(rows: Sequence[dict]) -> RuleSet:
    max_id = max((row.get("rule_id") or 0 for row in rows), default=0)
    return RuleSet(
        Rule(
            rule_id=(
                max_id + row_number if row.get("rule_id") is None else row["rule_id"]
            ),
            column=row["column_name"],
            condition=row["validity_rule"],
            description=row.get("validity_rule_description"),
            check_uniqueness=str(row["check_uniqueness"]).strip().lower()
            in ("1", "1.0", "true"),
            extras=tuple(
                item for item in row.items() if item[0] not in RULES_FILE.headers
            ),
        )
        for row_number, row in enumerate(rows, 1)
    )


def get_source(sources_df: DataFrame, use_case: str | None = None) -> Source:
    """Return a use case's active source: the row with the lowest ID, or the first if none has one."""
    if use_case is not None:
        sources_df = sources_df.filter(F.col("use_case") == use_case)
    return _get_active_source(_group_by_use_case(sources_df)[use_case])


def get_rules(rules_df: DataFrame, use_case: str | None = None) -> RuleSet:
    """Return a use case's rule set. Rows without an ID get one above the highest existing ID."""
    if use_case is not None:
        rules_df = rules_df.filter(F.col("use_case") == use_case)
    return _build_rule_set(_group_by_use_case(rules_df)[use_case])


def sources_by_use_case(sources_df: DataFrame) -> dict[str, Source]:
    """Return the active source for each use case in a registry."""
    return {
        name: _get_active_source(rows)
        for name, rows in _group_by_use_case(sources_df).items()
    }


def rules_by_use_case(rules_df: DataFrame) -> dict[str, RuleSet]:
    """Return the rule set for each use case in a rule table."""
    return {
        name: _build_rule_set(rows)
        for name, rows in _group_by_use_case(rules_df).items()
    }


def read_use_case(
    spark: SparkSession, root: str, use_case: str
) -> tuple[Source, RuleSet]:
    """Read the source and rules from a use case's two config files."""

    def read_config(config_format: ConfigFormat) -> DataFrame:
        return config_format.read(spark, config_format.path(root, use_case)).drop(
            "use_case"
        )

    source, rules = run_in_parallel(
        spark,
        [
            lambda: get_source(read_config(SOURCES_FILE)),
            lambda: get_rules(read_config(RULES_FILE)),
        ],
    )
    return source, rules


def list_use_cases(spark: SparkSession, root: str) -> list[str]:
    """List the folders under ``root`` that have a sources file, raising if there are none."""
    names = storage.list_names(spark, root)
    use_cases = [
        name for name in names if storage.exists(spark, SOURCES_FILE.path(root, name))
    ]
    if not use_cases:
        raise FileNotFoundError(f"no use case under {root}")
    return use_cases


def write_table(config_format: ConfigFormat, df: DataFrame, path: str) -> None:
    """Write an entire config table to a single file."""
    config_format.write(
        df.sparkSession, path, df.columns, collect_small(df, "config rows")
    )


def export_use_cases(sources_df: DataFrame, rules_df: DataFrame, root: str) -> None:
    """Write both config files for each use case in ``sources_df`` to its folder under ``root``."""
    spark = sources_df.sparkSession
    source_rows, rule_rows = run_in_parallel(
        spark,
        [lambda: _group_by_use_case(sources_df), lambda: _group_by_use_case(rules_df)],
    )
    for use_case in source_rows:
        if "/" in use_case or use_case in ("", ".", ".."):
            raise ConfigError(f"use case {use_case!r} cannot name a folder")
        for config_format, df, rows in (
            (SOURCES_FILE, sources_df, source_rows),
            (RULES_FILE, rules_df, rule_rows),
        ):
            columns = [name for name in df.columns if name != "use_case"]
            config_format.write(
                spark, config_format.path(root, use_case), columns, rows[use_case]
            )


def write_rules(spark: SparkSession, rules: RuleSet, path: str) -> None:
    """Write a rule set in the config file format used by quality runs."""
    columns = [name for name in RULES_FILE.headers if name != "use_case"]
    rows = [
        (
            rule.rule_id,
            rule.column,
            int(rule.check_uniqueness),
            rule.condition,
            rule.description,
        )
        for rule in rules.lines
    ]
    RULES_FILE.write(spark, path, columns, [dict(zip(columns, row)) for row in rows])
