"""Jobs for third-party CSV files, which are archived line by line in ``landing_lines``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.csv_cells import MISSING_TOKENS
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import csv_profile
from plumbline.operators.csv_files import CsvFiles, malformed_lines
from plumbline.plans.exports import overwrite_parquet
from plumbline.plans.profile_run import read_profile_parts, run_profile
from plumbline.plans.typed_load import TypedFeed
from plumbline.sources import storage
from plumbline.sources.catalog import scratch_database_name
from plumbline.sources.drop_folder import restore_files
from plumbline.sources.replay import await_queries
from plumbline.streaming.files import FileProfiler

NUM_ARRIVAL_BATCHES = 3
PAYMENT_SCHEMA = (
    "payment_ref string, claim_ref string, paid_on date, amount decimal(12,2), currency string,"
    " approved boolean"
)

_PARSED_FILES = f"""
    WITH cut AS (
        SELECT *, min(line_no) OVER (PARTITION BY file_name) AS header_line,
               [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
                FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ] AS cells
        FROM landing_lines WHERE ends_with(file_name, '.csv')
    ), headers AS (
        SELECT file_name, split_part(file_name, '_', 1) AS feed, cells AS names
        FROM cut WHERE line_no = header_line
    ), body AS (
        FROM cut JOIN headers USING (file_name) WHERE line_no > header_line
    ), records AS (
        FROM body WHERE line_text <> '' AND len(cells) <= len(names)
    ), header_cells AS (
        SELECT *, list_position(names, "column") = position AS is_first
        FROM (SELECT *, unnest(names) AS "column", generate_subscripts(names, 1)::INT AS position
              FROM headers)
    ), typed AS (
        SELECT h.*, line_no, if(cells[position] IN {MISSING_TOKENS}, NULL, cells[position]) AS text,
               CASE WHEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
                        THEN 'bigint'
                    WHEN text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                        THEN 'double'
                    WHEN lower(text) IN ('true', 'false') THEN 'boolean'
                    WHEN text IS NOT NULL THEN 'text' END AS kind,
               if(kind = 'boolean', (lower(text) = 'true')::INT, try_cast(text AS DOUBLE)) AS number
        FROM header_cells h LEFT JOIN records USING (file_name)
    )
"""
_DATA_TYPE = """
    CASE WHEN bool_and(kind = 'bigint') THEN 'bigint'
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
         WHEN bool_and(kind = 'boolean') THEN 'boolean' ELSE 'string' END
"""
_VALUE_STATS = f"""
    CASE {_DATA_TYPE} WHEN 'string' THEN count(DISTINCT text)
         WHEN 'bigint' THEN count(DISTINCT try_cast(text AS BIGINT))
         ELSE count(DISTINCT number) END AS unique_count,
    {_DATA_TYPE} AS data_type,
    if(data_type = 'string', NULL, min(number)) AS min,
    if(data_type = 'string', NULL, max(number)) AS max
"""


@contextmanager
def _temp_landing_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived files to a temporary landing directory and yield its path."""
    with storage.temporary_folder(spark, "drop") as landing_dir:
        restore_files(Tables(spark, data_dir)["landing_lines"], landing_dir)
        yield landing_dir


def _read_archived_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["landing_lines"].filter(
        "endswith(file_name, '.csv')"
    )


def profile_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV file in the landing directory and write one profile per file."""
    output_path = storage.new_scratch_path(spark, "profiles")
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        run_profile(spark, "csv", landing_dir, "folder", output_path)
    return read_profile_parts(spark, output_path)


FILE_PROFILES_SQL = f"""
    {_PARSED_FILES}
    SELECT file_name[:-5] AS source_name, position, "column",
           count(line_no) - count(text) AS null_count, {_VALUE_STATS}
    FROM typed GROUP BY 1, 2, 3
"""


def profile_csv_glob_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the profiles of the payment files, then of June's files, to one profile table."""
    table = f"{scratch_database_name(spark, 'profiles')}.file_profiles"
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        for pattern in ("payments_*.csv", "*_202406*.csv"):
            run_profile(spark, "csv", f"{landing_dir}/{pattern}", "sql", table)
    return spark.table(table).drop("position")


APPENDED_FILE_PROFILES_SQL = sql.union_all(
    f"SELECT * EXCLUDE (position) FROM ({FILE_PROFILES_SQL}) WHERE source_name GLOB '{pattern}'"
    for pattern in ("payments_*", "*_202406*")
)


def stream_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file once as files arrive in a watched directory in three batches."""
    state_dir = storage.new_scratch_path(spark, "profiles")
    with storage.temporary_folder(spark, "drop") as landing_dir:
        staging_dir = f"{landing_dir}/_waiting"
        file_names = restore_files(
            Tables(spark, data_dir)["landing_lines"], staging_dir
        )
        for batch_index in range(NUM_ARRIVAL_BATCHES):
            for name in file_names[batch_index::NUM_ARRIVAL_BATCHES]:
                storage.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
            await_queries(FileProfiler(spark, state_dir).start(landing_dir))
    return FileProfiler(spark, state_dir).profiles()


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all files of each feed as one dataset, even when their schemas differ."""
    return csv_profile.profile_feeds(
        CsvFiles.of_lines(_read_archived_csv_lines(spark, data_dir))
    )


FEED_PROFILES_SQL = f"""
    {_PARSED_FILES}
    SELECT feed, "column", count(DISTINCT file_name) AS file_count,
           coalesce(any_value(size), 0) AS record_count, record_count - count(text) AS null_count,
           {_VALUE_STATS}
    FROM typed LEFT JOIN (SELECT feed, count(*) AS size FROM records GROUP BY ALL) USING (feed)
    WHERE is_first GROUP BY 1, 2
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that do not match their file's header."""
    files = CsvFiles.of_lines(_read_archived_csv_lines(spark, data_dir))
    return overwrite_parquet(
        malformed_lines(files), storage.new_scratch_path(spark, "malformed-lines")
    )


MALFORMED_LINES_SQL = f"""
    {_PARSED_FILES}
    SELECT file_name, line_no, line_text,
           CASE WHEN line_text = '' THEN 'empty' WHEN len(cells) < len(names) THEN 'short'
                WHEN len(cells) > len(names) THEN 'overlong' END AS problem,
           len(names)::INT AS expected_cells, if(line_text = '', 0, len(cells))::INT AS found_cells
    FROM body WHERE problem IS NOT NULL
"""


def csv_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by inferred type per file and column, to find text in numeric columns."""
    return csv_profile.cell_types(
        CsvFiles.of_lines(_read_archived_csv_lines(spark, data_dir))
    )


CELL_TYPES_SQL = f"""
    {_PARSED_FILES}
    SELECT file_name, position, "column", count(line_no) - count(text) AS missing_cells,
           count(*) FILTER (kind = 'bigint') AS bigint_cells,
           count(*) FILTER (kind = 'double') AS double_cells,
           count(*) FILTER (kind = 'boolean') AS boolean_cells,
           count(*) FILTER (kind = 'text') AS text_cells,
           min(line_no) FILTER (kind = 'text') AS first_text_line
    FROM typed GROUP BY ALL
"""


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive files of each feed."""
    return csv_profile.schema_drift(
        CsvFiles.of_lines(_read_archived_csv_lines(spark, data_dir))
    )


SCHEMA_DRIFT_SQL = f"""
    {_PARSED_FILES}, layouts AS (
        SELECT file_name AS described, "column", position, {_DATA_TYPE} AS type
        FROM typed WHERE is_first GROUP BY ALL
    ), steps AS (
        SELECT feed, file_name,
               lag(file_name) OVER (PARTITION BY feed ORDER BY file_name) AS previous_file
        FROM headers QUALIFY previous_file IS NOT NULL
    )
    SELECT feed, file_name, previous_file, "column",
           CASE WHEN was.type IS NULL THEN 'added' WHEN now.type IS NULL THEN 'removed'
                WHEN was.type <> now.type THEN 'retyped'
                WHEN was.position <> now.position THEN 'moved' END AS change,
           was.position AS old_position, now.position AS new_position,
           was.type AS old_type, now.type AS new_type
    FROM (FROM steps JOIN layouts ON described = previous_file) was
    FULL JOIN (FROM steps JOIN layouts ON described = file_name) now
        USING (feed, file_name, previous_file, "column")
    WHERE change IS NOT NULL
"""


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment files into a typed table and return loaded and quarantined records."""
    payments = TypedFeed(
        spark, storage.new_scratch_path(spark, "payments"), PAYMENT_SCHEMA
    )
    payments.load(
        _read_archived_csv_lines(spark, data_dir).filter(
            "startswith(file_name, 'payments_')"
        )
    )
    rejects = payments.quarantine().drop("line_text")
    return payments.records().unionByName(rejects, allowMissingColumns=True)


_PAYMENT_CELLS = ", ".join(
    f"[c FOR c IN [cells[list_position(names, '{name}')]] IF c NOT IN {MISSING_TOKENS}][1] {name}"
    for name in (
        "payment_ref",
        "claim_ref",
        "paid_on",
        "amount",
        "currency",
        "approved",
    )
)
TYPED_PAYMENTS_SQL = f"""
    {_PARSED_FILES}, judged AS (
        SELECT file_name, line_no, {_PAYMENT_CELLS},
               CASE WHEN len(cells) > len(names) THEN 'overlong'
                    WHEN paid_on <> coalesce(strftime(try_cast(paid_on AS DATE), '%Y-%m-%d'), '')
                        THEN 'paid_on'
                    WHEN NOT regexp_full_match(amount, '[+-]?[0-9]{{1,10}}([.][0-9]{{1,2}})?')
                        THEN 'amount'
                    WHEN lower(approved) NOT IN ('true', 'false') THEN 'approved' END AS problem
        FROM body WHERE line_text <> '' AND starts_with(file_name, 'payments_')
    )
    SELECT * REPLACE (try_cast(paid_on AS DATE) AS paid_on,
                      try_cast(amount AS DECIMAL(12, 2)) AS amount,
                      try_cast(approved AS BOOLEAN) AS approved)
    FROM judged WHERE problem IS NULL
    UNION ALL BY NAME
    SELECT file_name, line_no, problem FROM judged WHERE problem IS NOT NULL
"""
