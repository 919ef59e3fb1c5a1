"""Check and profile tables from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from plumbline import insurance
from plumbline.operators import csv_profile
from plumbline.operators.csv_files import CsvFiles, malformed_lines
from plumbline.operators.invalid import TOP_VALUES
from plumbline.operators.validation import ERROR_FINDINGS, validate_config
from plumbline.plans.all_use_cases import FAILED, run_all_use_cases
from plumbline.plans.profile_run import SOURCE_KINDS, TARGET_KINDS, run_profile
from plumbline.plans.quality_run import compare_latest, new_run_timestamp, run_use_case
from plumbline.plans.typed_load import TypedFeed
from plumbline.sources.catalog import Catalog, FolderCatalog
from plumbline.sources.config_files import list_use_cases, read_use_case
from plumbline.sources.drop_folder import add_line_numbers, read_raw_lines
from plumbline.sources.sql_tables import Database

OK, FOUND_PROBLEMS, CANNOT_RUN = 0, 1, 2
MAX_DISPLAY_ROWS = 200
FILE_CHECKS = {
    "malformed": malformed_lines,
    "cell-types": csv_profile.cell_types,
    "drift": csv_profile.schema_drift,
    "feeds": csv_profile.profile_feeds,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if it finds problems or 2 if it cannot run."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except (ValueError, FileNotFoundError) as error:
        print(f"plumbline: {error}", file=sys.stderr)
    except AnalysisException as error:
        print(f"plumbline: {error.getMessage()}", file=sys.stderr)
    return CANNOT_RUN


def get_report_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in insurance report jobs and return them keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        insurance.__path__, f"{insurance.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if name[0] != "_" and list(inspect.signature(job).parameters) == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def _get_spark_session() -> SparkSession:
    """Get or create the session. Master, memory and scratch directory come from Spark config."""
    return SparkSession.builder.appName("plumbline").getOrCreate()


def _get_catalog(options: argparse.Namespace) -> Catalog:
    return (
        FolderCatalog(_get_spark_session(), options.tables)
        if options.tables
        else Catalog(_get_spark_session())
    )


def _output_result(
    df: DataFrame, options: argparse.Namespace, fail_condition: str = "false"
) -> int:
    """Write or preview the result. Return exit code 1 if any row matches ``fail_condition``."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return OK if df.filter(fail_condition).isEmpty() else FOUND_PROBLEMS


def _run(options: argparse.Namespace) -> int:
    execution = run_use_case(
        _get_spark_session(),
        options.root,
        options.use_case,
        stamp=options.stamp,
        catalog=_get_catalog(options),
        top=options.top,
    )
    print(execution.folder)
    return OK


def _run_all(options: argparse.Namespace) -> int:
    run_timestamp = options.stamp or new_run_timestamp()
    print(f"stamp {run_timestamp}", flush=True)
    status_df = run_all_use_cases(
        _get_spark_session(),
        options.root,
        stamp=run_timestamp,
        catalog=_get_catalog(options),
    )
    return _output_result(
        status_df.orderBy("use_case"), options, f"status = '{FAILED}'"
    )


def _validate(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    sources = {}
    rules = {}
    for use_case in list_use_cases(spark, options.root):
        sources[use_case], rules[use_case] = read_use_case(
            spark, options.root, use_case
        )
    findings_df = validate_config(_get_catalog(options), sources, rules)
    errors_df = findings_df.filter(
        findings_df.finding.isin([error.value for error in ERROR_FINDINGS])
    )
    return _output_result(errors_df, options, "true")


def _compare(options: argparse.Namespace) -> int:
    changes_df = compare_latest(
        _get_spark_session(), options.root, options.use_case, options.tolerance
    )
    return _output_result(
        changes_df.orderBy(~changes_df.worse, "column", "rule_id"), options, "worse"
    )


def _profile(options: argparse.Namespace) -> int:
    def get_database_from_env(env_var: str | None) -> Database | None:
        if env_var is None:
            return None
        if env_var not in os.environ:
            raise ValueError(f"the environment variable {env_var} is not set")
        partition_args = (
            options.split_on,
            options.connections,
            options.split_where or (),
        )
        return Database(os.environ[env_var], {}, *partition_args)

    run_profile(
        _get_spark_session(),
        options.source_kind,
        options.source,
        options.target_kind,
        options.target,
        source_database=get_database_from_env(options.source_url_from),
        target_database=get_database_from_env(options.target_url_from),
    )
    return OK


def _check_files(options: argparse.Namespace) -> int:
    lines_df = add_line_numbers(read_raw_lines(_get_spark_session(), options.path))
    return _output_result(
        FILE_CHECKS[options.check](CsvFiles.of_lines(lines_df)), options
    )


def _load(options: argparse.Namespace) -> int:
    feed = TypedFeed(_get_spark_session(), options.into, options.schema)
    feed.load(add_line_numbers(read_raw_lines(_get_spark_session(), options.path)))
    print(
        f"{feed.records().count()} records, {feed.quarantine().count()} lines in quarantine"
    )
    return OK


def _list_reports(_: argparse.Namespace) -> int:
    for name, job in sorted(get_report_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return OK


def _report(options: argparse.Namespace) -> int:
    jobs = get_report_jobs()
    if options.name not in jobs:
        raise ValueError(
            f"no report is called {options.name}; 'plumbline reports' lists them"
        )
    return _output_result(
        jobs[options.name](_get_spark_session(), options.tables), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    root_kwargs = {"help": "the folder that has one folder per use case"}
    tables_kwargs = {
        "help": "a folder of <table>.parquet to use instead of the session's catalog"
    }
    stamp_kwargs = {"help": "YYYYMMDD_HHMMSSmmm of an earlier run to repeat or resume"}
    path_kwargs = {"help": "a folder of CSV files, one file, or a pattern"}
    output_kwargs = {
        "help": "a new folder for the whole result as Parquet; else its first rows are shown"
    }

    add_arg = add_command("run", _run, "check one use case and write its three outputs")
    add_arg("root", **root_kwargs)
    add_arg("use_case")
    add_arg("--tables", **tables_kwargs)
    add_arg("--stamp", **stamp_kwargs)
    add_arg(
        "--top", type=int, default=TOP_VALUES, help="values per rule in the top list"
    )

    add_arg = add_command(
        "run-all", _run_all, "check every use case, each apart from the others"
    )
    add_arg("root", **root_kwargs)
    add_arg("--tables", **tables_kwargs)
    add_arg("--stamp", **stamp_kwargs)
    add_arg("--output", **output_kwargs)

    add_arg = add_command(
        "validate", _validate, "list faulty config lines without reading any data"
    )
    add_arg("root", **root_kwargs)
    add_arg("--tables", **tables_kwargs)
    add_arg("--output", **output_kwargs)

    add_arg = add_command(
        "compare", _compare, "compare the two newest executions of a use case"
    )
    add_arg("root", **root_kwargs)
    add_arg("use_case")
    add_arg("--tolerance", type=float, default=0.001, help="how far a share may fall")
    add_arg("--output", **output_kwargs)

    add_arg = add_command(
        "profile", _profile, "profile files or tables column by column"
    )
    add_arg("source_kind", choices=SOURCE_KINDS)
    add_arg("source", nargs="+", help="a folder, file or pattern; or tables")
    add_arg("--target-kind", choices=TARGET_KINDS, default="folder")
    add_arg(
        "--target", required=True, help="a folder to replace, or a table to append to"
    )
    add_arg(
        "--source-url-from",
        metavar="VARIABLE",
        help="holds the JDBC address of the source",
    )
    add_arg(
        "--target-url-from",
        metavar="VARIABLE",
        help="holds the JDBC address of the target",
    )
    add_arg("--split-on", help="the column by which a JDBC source is read in parallel")
    add_arg(
        "--split-where",
        action="append",
        help="or one SQL condition for each part of it",
    )
    add_arg("--connections", type=int, default=8, help="JDBC connections at a time")

    add_arg = add_command("check-files", _check_files, "examine delivered CSV files")
    add_arg("check", choices=FILE_CHECKS)
    add_arg("path", **path_kwargs)
    add_arg("--output", **output_kwargs)

    add_arg = add_command("load", _load, "load new CSV files into a typed table")
    add_arg("path", **path_kwargs)
    add_arg(
        "--schema", required=True, help="such as 'paid_on date, amount decimal(12,2)'"
    )
    add_arg("--into", required=True, help="the folder of the table and its quarantine")

    add_command(
        "reports", _list_reports, "list the ready-made reports on the insurer's tables"
    )

    add_arg = add_command("report", _report, "run one ready-made report")
    add_arg("name")
    add_arg("tables", help="a folder of <table>.parquet")
    add_arg("--output", **output_kwargs)
    return parser
