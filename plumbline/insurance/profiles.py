"""Exact data profiles of the insurance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.columns import truncate_to_month
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import distributions, profile, text_profile
from plumbline.operators.cells import (
    unpivot_numeric,
    union_with_tag,
    pad_with_null_cells,
)
from plumbline.operators.correlations import compute_correlations
from plumbline.plans.profile_run import read_profile_parts, run_profile
from plumbline.sources.catalog import scratch_database_name
from plumbline.sources.storage import new_scratch_path

SMALLER_TABLES = (
    "brokers",
    "contacts",
    "policies",
    "quote_forms",
    "claim_attachments",
    "contact_corrections",
)
CLAIM_MEASURES = ("claimed_amount", "paid_amount", "fraud_score")
CLAIM_CODES = ("channel", "status", "cause_code", "currency", "broker_code")
QUOTE_MEASURES = tuple(
    f"{kind}_{n:02d}" for kind in ("num", "amt") for n in range(1, 31)
)
MEASURES = {"claims": CLAIM_MEASURES, "quote_forms": QUOTE_MEASURES}
AMOUNTS = {
    "claims": ("claimed_amount", "paid_amount"),
    "policies": ("premium", "sum_insured"),
}
FORMATTED_COLUMNS = {
    "contacts": ("phone", "postcode", "country_code"),
    "claims": ("claim_ref", "broker_code"),
}


def _unpivot_sql(columns_by_table: dict[str, tuple[str, ...]], as_type: str) -> str:
    return sql.union_all(
        f"""SELECT '{table}' AS source_name, unnest({list(names)}) AS "column",
                   unnest([{", ".join(f"{name}::{as_type}" for name in names)}]) AS value
            FROM {table}""" for table, names in columns_by_table.items()
    )


def _profile_sql(table: str) -> str:
    def column_profile_sql(name: str, data_type: str) -> str:
        value = (
            f"if({sql.is_nan(name)}, NULL, {name})" if data_type == "double" else name
        )
        is_numeric = data_type.startswith(
            ("int", "bigint", "decimal", "double", "boolean")
        )
        numeric_expr = f"{value if is_numeric else 'NULL'}::DOUBLE"
        return f"""
            SELECT '{table}' AS source_name, '{name}' AS "column",
                   count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS unique_count,
                   '{data_type}' AS data_type, min({numeric_expr}) AS min, max({numeric_expr}) AS max
            FROM {table}
        """

    return sql.union_all(
        column_profile_sql(*column) for column in sql.COLUMNS[table].items()
    )


def profile_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the claims catalog table and append the result to a table in another database."""
    source = Tables(spark, data_dir).table_name("insurance", "claims")
    target = f"{scratch_database_name(spark, 'profiles')}.table_profiles"
    run_profile(spark, "sql", source, "sql", target)
    return spark.table(target).drop("position")


CLAIMS_PROFILE_SQL = _profile_sql("claims")


def profile_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile six tables with different schemas in one run, and write one profile per table."""
    tables = Tables(spark, data_dir)
    target = new_scratch_path(spark, "profiles")
    run_profile(
        spark,
        "parquet",
        [tables.path(name) for name in SMALLER_TABLES],
        "folder",
        target,
    )
    return read_profile_parts(spark, target).drop("position")


TABLE_PROFILES_SQL = sql.union_all(map(_profile_sql, SMALLER_TABLES))


def profile_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attachments' array elements and struct fields: tags, page tilts and scanners."""
    return profile.profile_nested(Tables(spark, data_dir)["claim_attachments"])


ATTACHMENT_FIELDS_SQL = sql.union_all(
    f"""
    SELECT '{field}' AS field, count(*) - count(x) AS null_count, count(DISTINCT x) AS unique_count,
           '{data_type}' AS data_type, min({numeric_expr})::DOUBLE AS min, max({numeric_expr})::DOUBLE AS max
    FROM (SELECT unnest({array_expr}) AS x FROM claim_attachments)
    """
    for field, data_type, numeric_expr, array_expr in (
        ("tags[]", "string", "NULL", "tags"),
        ("page_tilts[]", "double", "x", "[if(isnan(t), NULL, t) FOR t IN page_tilts]"),
        ("scanner.model", "string", "NULL", "if(scanner IS NULL, [], [scanner.model])"),
        ("scanner.dpi", "int", "x", "if(scanner IS NULL, [], [scanner.dpi])"),
    )
)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per contact column to expose placeholders and skew."""
    contacts = Tables(spark, data_dir)["contacts"]
    return profile.top_values(contacts, contacts.columns)


TOP_CONTACT_VALUES_SQL = f"""
    SELECT "column", (row_number() OVER (per_column ORDER BY count(*) DESC, value))::INT AS rank,
           value, count(*) AS count, count(*) / sum(count(*)) OVER per_column AS share
    FROM ({sql.cells("FROM contacts", sql.CONTACTS)}) WHERE value IS NOT NULL
    GROUP BY "column", value WINDOW per_column AS (PARTITION BY "column") QUALIFY rank <= 10
"""


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claim rows for each combination of columns with missing values."""
    return profile.missing_patterns(Tables(spark, data_dir)["claims"])


_NULL_COLUMN_EXPRS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in sorted(sql.CLAIMS)
)
MISSING_PATTERNS_SQL = f"""
    SELECT concat_ws(',', {_NULL_COLUMN_EXPRS}) AS missing_columns,
           list_count([{_NULL_COLUMN_EXPRS}])::INT AS column_count,
           count(*) AS count, count(*) / sum(count(*)) OVER () AS share
    FROM (
        SELECT * REPLACE (if({sql.is_nan("fraud_score")}, NULL, fraud_score) AS fraud_score)
        FROM claims
    ) GROUP BY 1, 2
"""


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of claim and quote form measures."""
    tables = Tables(spark, data_dir).several(*MEASURES)
    unpivoted = {
        name: pad_with_null_cells(unpivot_numeric(df, MEASURES[name]), MEASURES[name])
        for name, df in tables.items()
    }
    return distributions.numeric_stats(
        union_with_tag(unpivoted), ["source_name", "column"]
    )


MEASURE_STATS_SQL = f"""
    SELECT * EXCLUDE (sorted), {sql.percentile_disc("sorted", 25)} AS q1,
           {sql.percentile_disc("sorted", 50)} AS median, {sql.percentile_disc("sorted", 75)} AS q3
    FROM (
        SELECT source_name, "column", count(x) AS present, count(*) FILTER (x = 0) AS zeros,
               count(*) FILTER (x < 0) AS negatives, avg(x) AS mean, stddev_samp(x) AS stddev,
               list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted
        FROM (
            SELECT *, if(isfinite(value), value, NULL) AS x FROM ({_unpivot_sql(MEASURES, "DOUBLE")})
        )
        GROUP BY ALL
    )
"""


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin, roughly equal-depth histogram for each claim and policy amount column."""
    tables = Tables(spark, data_dir).several(*AMOUNTS)
    unpivoted = {
        name: unpivot_numeric(df, AMOUNTS[name], as_type="decimal(12,2)")
        for name, df in tables.items()
    }
    return distributions.equal_depth_bins(
        union_with_tag(unpivoted), ["source_name", "column"]
    )


AMOUNT_BINS_SQL = f"""
    SELECT source_name, "column", bin::INT AS bin, min(value) AS low, max(value) AS high,
           count(*) AS count, count(DISTINCT value) AS distinct_count
    FROM (
        SELECT *, 1 + 20 * (rank() OVER (own ORDER BY value) - 1) // count(*) OVER own AS bin
        FROM ({_unpivot_sql(AMOUNTS, "DECIMAL(12, 2)")}) WHERE value IS NOT NULL
        WINDOW own AS (PARTITION BY source_name, "column")
    ) GROUP BY ALL
"""


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the claimed amounts within each cause code and currency group."""
    group_cols = ["cause_code", "currency"]
    claims = Tables(spark, data_dir)["claims"].select(
        "claim_id", *group_cols, "claimed_amount"
    )
    fence_exprs = [
        f"CAST({name} AS DECIMAL(18, 2))" for name in ("low_fence", "high_fence")
    ]
    outliers = distributions.find_outliers(claims, "claimed_amount", group_cols)
    return outliers.selectExpr(*claims.columns, *fence_exprs)


AMOUNT_OUTLIERS_SQL = f"""
    WITH quartiles AS (
        SELECT [cause_code, currency] AS peers, list_sort(list(claimed_amount)) AS sorted,
               {sql.percentile_disc("sorted", 25)} AS q1, {sql.percentile_disc("sorted", 75)} AS q3
        FROM claims WHERE claimed_amount IS NOT NULL GROUP BY peers HAVING count(*) >= 20
    )
    SELECT claim_id, cause_code, currency, claimed_amount,
           (q1 - 3 * (q3 - q1))::DECIMAL(18, 2) AS low_fence,
           (q3 + 3 * (q3 - q1))::DECIMAL(18, 2) AS high_fence
    FROM claims JOIN quartiles ON [cause_code, currency] IS NOT DISTINCT FROM peers
    WHERE claimed_amount NOT BETWEEN low_fence AND high_fence
"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift in claim codes and measures between consecutive load months."""
    claims = Tables(spark, data_dir)["claims"]
    drift = distributions.drift(
        claims, truncate_to_month("loaded_at"), CLAIM_CODES, CLAIM_MEASURES
    )
    return drift.withColumnRenamed("period", "load_month")


def _drift_sql(column: str) -> str:
    is_categorical = column in CLAIM_CODES
    row_filter = "true" if is_categorical else f"NOT isnan({column}::DOUBLE)"
    window_spec = (
        f"PARTITION BY load_month{', value' if is_categorical else ' ORDER BY value'}"
    )
    return f"""
        SELECT load_month, '{column}' AS "column", rows_before, rows_now,
               {"sum(gap) / 2" if is_categorical else "max(gap)"} AS distance
        FROM (
            SELECT load_month, (sum(was) OVER whole)::BIGINT AS rows_before,
                   (sum(now) OVER whole)::BIGINT AS rows_now,
                   abs(sum(was) OVER part / nullif(rows_before, 0)
                       - sum(now) OVER part / nullif(rows_now, 0)) AS gap
            FROM (
                SELECT load_month, {column} AS value,
                       count(*) FILTER ({row_filter} AND NOT is_now) AS was,
                       count(*) FILTER ({row_filter} AND is_now) AS now
                FROM sides GROUP BY ALL
            ) WINDOW whole AS (PARTITION BY load_month), part AS ({window_spec})
        ) GROUP BY ALL
    """


MONTHLY_DRIFT_SQL = f"""
    WITH dated AS (SELECT *, date_trunc('month', loaded_at)::DATE AS own_month FROM claims),
    steps AS (
        SELECT own_month AS load_month, lag(own_month) OVER (ORDER BY own_month) AS previous
        FROM (SELECT DISTINCT own_month FROM dated) QUALIFY previous IS NOT NULL
    ), sides AS (
        SELECT *, own_month = load_month AS is_now
        FROM dated JOIN steps ON own_month IN (load_month, previous)
    )
    {sql.union_all(map(_drift_sql, CLAIM_CODES + CLAIM_MEASURES))}
"""


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric quote form answers to find redundant questions."""
    return compute_correlations(Tables(spark, data_dir)["quote_forms"], QUOTE_MEASURES)


ANSWER_CORRELATIONS_SQL = f"""
    WITH answers AS (
        SELECT quote_id, name, if(isfinite(value), value, NULL) AS x
        FROM (SELECT quote_id, unnest({list(QUOTE_MEASURES)}) AS name,
                     unnest([{", ".join(QUOTE_MEASURES)}]) AS value FROM quote_forms)
    )
    SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
           nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM answers a JOIN answers b ON a.quote_id = b.quote_id AND a.name < b.name GROUP BY ALL
"""


def profile_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile character patterns in phone numbers, postcodes and codes to inform format rules."""
    tables = Tables(spark, data_dir).several(*FORMATTED_COLUMNS)
    return union_with_tag(
        {
            name: text_profile.profile_text_patterns(df, FORMATTED_COLUMNS[name])
            for name, df in tables.items()
        }
    )


TEXT_PATTERNS_SQL = f"""
    SELECT source_name, "column",
           regexp_replace(regexp_replace(regexp_replace(
               value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
           count(*) AS count, count(DISTINCT value) AS distinct_count, min(value) AS example,
           count(*) / sum(count(*)) OVER (PARTITION BY source_name, "column") AS share
    FROM ({_unpivot_sql(FORMATTED_COLUMNS, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def profile_text_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blanks, padding, placeholders, non-ASCII text and lengths in contacts and claims."""
    tables = Tables(spark, data_dir).several("contacts", "claims")
    return union_with_tag(
        {name: text_profile.profile_text_quality(df) for name, df in tables.items()}
    )


_STRING_COLUMNS = {
    table: tuple(
        name for name, data_type in sql.COLUMNS[table].items() if data_type == "string"
    )
    for table in ("contacts", "claims")
}
TEXT_HYGIENE_SQL = f"""
    SELECT source_name, "column", count(value) AS present, count(*) FILTER (trimmed = '') AS blank,
           count(*) FILTER (trimmed NOT IN ('', value)) AS padded,
           count(*) FILTER (folded IN {text_profile.PLACEHOLDERS}) AS placeholders,
           count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS non_ascii,
           count(DISTINCT value) AS distinct_count, count(DISTINCT folded) AS folded_count,
           min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
           avg(length(value)) AS mean_length
    FROM (
        SELECT *, trim(value, ' ') AS trimmed, {sql.ascii_lower("trimmed")} AS folded
        FROM ({_unpivot_sql(_STRING_COLUMNS, "VARCHAR")})
    ) GROUP BY ALL
"""
