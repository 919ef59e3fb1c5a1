"""DuckDB SQL fragments for building the queries that compute each job's expected results.

DuckDB cannot execute SQL stored in a table, so the configured statements and conditions are
duplicated here. The set of active rules is still read from ``dq_rules``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

CLAIMS = {
    "claim_id": "bigint",
    "claim_ref": "string",
    "policy_id": "bigint",
    "contact_id": "bigint",
    "broker_code": "string",
    "channel": "string",
    "status": "string",
    "cause_code": "string",
    "cause_group": "string",
    "currency": "string",
    "claimed_amount": "decimal(12,2)",
    "paid_amount": "decimal(12,2)",
    "fraud_score": "double",
    "loss_date": "date",
    "description": "string",
    "reported_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
CONTACTS = {
    "contact_id": "bigint",
    **dict.fromkeys(("source_system", "title", "first_name", "last_name"), "string"),
    "birth_date": "date",
    **dict.fromkeys(("email", "phone", "postcode", "city", "country_code"), "string"),
    "opt_in": "boolean",
    "merged_into": "bigint",
    "notes": "string",
    **dict.fromkeys(("updated_at", "loaded_at"), "timestamp_ntz"),
}
COLUMNS = {
    "claims": CLAIMS,
    "contacts": CONTACTS,
    "brokers": dict.fromkeys(("broker_code", "broker_name", "territory"), "string"),
    "policies": {
        **dict.fromkeys(("policy_id", "contact_id"), "bigint"),
        **dict.fromkeys(("policy_no", "product", "broker_code", "currency"), "string"),
        **dict.fromkeys(("premium", "sum_insured"), "decimal(12,2)"),
        **dict.fromkeys(("start_date", "end_date"), "date"),
        "auto_renew": "boolean",
    },
    "contact_corrections": {
        **dict.fromkeys(("correction_id", "contact_id"), "bigint"),
        **dict.fromkeys(("op", "email", "phone", "postcode", "country_code"), "string"),
        **dict.fromkeys(("changed_at", "received_at"), "timestamp_ntz"),
    },
    "claim_attachments": {
        **dict.fromkeys(("attachment_id", "claim_id", "size_bytes"), "bigint"),
        "checksum": "binary",
        "tags": "array<string>",
        "page_tilts": "array<double>",
        "scanner": "struct<model:string,dpi:int>",
    },
    "quote_forms": {
        **dict.fromkeys(("quote_id", "contact_id"), "bigint"),
        "submitted_at": "timestamp_ntz",
        **{f"num_{n:02d}": "int" for n in range(1, 31)},
        **{f"amt_{n:02d}": "double" for n in range(1, 31)},
        **{f"opt_{n:02d}": "string" for n in range(1, 41)},
        **{f"flag_{n:02d}": "boolean" for n in range(1, 21)},
    },
    "steward_reviews": {
        **dict.fromkeys(("review_id", "claim_id"), "bigint"),
        "rejected": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
}

CLAIM_BASE = "SELECT * FROM claims WHERE coalesce(status, '') <> 'VOID'"
CLAIM_EXTRACTION = (
    f"SELECT * REPLACE (nullif(cause_code, 'UNK') AS cause_code) FROM ({CLAIM_BASE})"
)
CONTACT_BASE = "SELECT * FROM contacts WHERE merged_into IS NULL"
CONTACT_EXTRACTION = (
    f"SELECT * REPLACE (nullif(trim(email, ' '), '') AS email) FROM ({CONTACT_BASE})"
)
COVER_EXTRACTION = """
    SELECT c.*, p.product, p.start_date, p.end_date, p.sum_insured, p.currency AS policy_currency
    FROM claims c LEFT JOIN policies p USING (policy_id) WHERE c.status <> 'VOID'
"""

_CAUSES = "'COLL', 'GLAS', 'THFT', 'VAND', 'LEAK', 'FIRE', 'STRM', 'FLOD', 'CANC', 'BAGG', 'MEDI', 'VETS'"
_CLAIM_CONDITIONS = {
    20: "claim_ref LIKE 'CL-%' AND length(claim_ref) = 13",
    21: "policy_id IS NOT NULL",
    23: "broker_code IS NULL OR broker_code LIKE 'BR___'",
    24: "channel IN ('web', 'phone', 'broker', 'paper')",
    25: "status IN ('OPEN', 'SETTLED', 'DECLINED', 'REOPENED', 'VOID')",
    26: f"cause_code IN ({_CAUSES})",
    28: "currency IN ('GBP', 'EUR', 'USD')",
    29: "claimed_amount > 0",
    30: "claimed_amount <= 250000",
    31: "paid_amount <= claimed_amount",
    32: "status <> 'SETTLED' OR paid_amount IS NOT NULL",
    33: "fraud_score BETWEEN 0 AND 1",
    34: "loss_date BETWEEN DATE '2015-01-01' AND reported_at::DATE",
    35: "length(trim(description, ' ')) BETWEEN 1 AND 2000",
    36: "reported_at <= loaded_at",
}
_NEXT_TO_CURRENT_RULE_IDS = {
    183: 20,
    184: 21,
    185: 23,
    186: 25,
    188: 31,
    189: 32,
    190: 33,
    191: 34,
    192: 36,
}
CONDITIONS = {
    "CLAIM": _CLAIM_CONDITIONS,
    "CLAIM_NEXT": {
        **{
            next_id: _CLAIM_CONDITIONS[current_id]
            for next_id, current_id in _NEXT_TO_CURRENT_RULE_IDS.items()
        },
        193: "contact_id IS NOT NULL",
        194: "channel IN ('web', 'phone', 'broker', 'paper', 'app')",
        195: f"cause_code IN ({_CAUSES}, 'HAIL')",
        196: "upper(coalesce(currency, '')) IN ('GBP', 'EUR', 'USD')",
        197: "claimed_amount BETWEEN 0 AND 50000",
    },
    "CONTACT": {
        2: "source_system IN ('portal', 'callcentre', 'partner', 'legacy')",
        3: "title IS NULL OR title IN ('Mr', 'Ms', 'Mrs', 'Dr', 'Mx')",
        4: "length(trim(first_name, ' ')) >= 2",
        5: "last_name IS NOT NULL AND last_name <> '' AND last_name = trim(last_name, ' ')",
        6: "birth_date BETWEEN DATE '1910-01-01' AND DATE '2008-12-31'",
        7: "email LIKE '_%@_%._%' AND email NOT LIKE '% %'",
        8: "NOT contains(email, chr(59))",
        9: "lower(email) <> 'none@example.com'",
        10: "length(phone) = 13 AND translate(phone, '0123456789', '') = '+'",
        12: "regexp_matches(postcode, '^[A-Z]{2}[0-9]{1,2} [0-9][A-Z]{2}$')",
        14: "country_code IN ('GB', 'IE', 'FR', 'DE', 'ES')",
        15: "NOT opt_in OR email LIKE '%@%'",
        16: "length(notes) <= 1000",
        17: "updated_at <= loaded_at",
    },
    "POLICY": {
        38: "length(policy_no) = 11",
        40: "product IN ('motor', 'home', 'travel', 'pet')",
        41: "currency IN ('GBP', 'EUR', 'USD')",
        42: "premium > 0",
        43: "end_date > start_date AND end_date < DATE '2040-01-01'",
    },
    "MARINE": {181: "premium > 0"},
    "CLAIM_COVER": {
        46: "product IS NOT NULL",
        47: "loss_date BETWEEN start_date AND end_date",
        48: "claimed_amount <= sum_insured",
        49: "claimed_amount <> 0",
        50: "currency = policy_currency",
    },
    "QUOTE": {
        **{
            53 + n: f"num_{n:02d} BETWEEN 0 AND {(5, 12, 40, 100, 2000)[n % 5]}"
            for n in range(1, 31)
        },
        **{83 + n: f"amt_{n:02d} BETWEEN 0 AND 25000" for n in range(1, 31)},
        **{
            113 + n: f"opt_{n:02d} IN {tuple('ABCDEFGH'[: 2 + n % 7])}"
            for n in range(1, 41)
        },
        **{
            153 + n: f"NOT flag_{n:02d} OR opt_{n:02d} IS NOT NULL" for n in range(1, 6)
        },
    },
    "ATTACHMENT": {
        175: "octet_length(checksum) = 16",
        176: "size_bytes BETWEEN 1 AND 50000000",
        177: "coalesce(list_contains(tags, 'checked'), false)",
        179: "scanner.dpi >= 150",
    },
}

SUMMARY_COUNTS = '"column", rule_id, total_count, missing, "distinct", "unique", valid_count, invalid'


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def is_nan(column: str) -> str:
    """Test for NaN as a string, since DuckDB can optimize ``isnan`` away using Parquet statistics."""
    return f"{column}::VARCHAR LIKE '%nan'"


def to_text(column: str, data_type: str) -> str:
    """Cast a column to text. Nested values must stay distinct but need not match Spark's format."""
    if data_type == "double":
        number_text = f"replace(({column} + 0.0)::VARCHAR, 'inf', 'Infinity')"
        return f"if({is_nan(column)}, 'NaN', {number_text})"
    if data_type == "array<double>":
        return f"[x + 0.0 FOR x IN {column}]::VARCHAR"
    return f"to_json({column})::VARCHAR" if "<" in data_type else f"{column}::VARCHAR"


def cells(query: str, columns: Mapping[str, str], passthrough: str = "") -> str:
    """Unpivot to ``column`` and ``value`` rows. A non-empty ``passthrough`` must end in a comma."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(to_text(*column) for column in columns.items())
    return f'SELECT {passthrough} unnest([{names}]) AS "column", unnest([{values}]) AS value FROM ({query})'


def config(use_case: str) -> str:
    """Select a use case's config rows that have a column name."""
    return f"SELECT * FROM dq_rules WHERE use_case = '{use_case}' AND column_name IS NOT NULL"


def uniqueness_check_columns(use_case: str) -> str:
    return f"SELECT column_name FROM ({config(use_case)}) WHERE check_uniqueness = 1"


def rules(lines: str) -> str:
    """Select the config rows that define a validity rule."""
    return f"""
        SELECT rule_id, column_name AS "column", validity_rule_description
        FROM ({lines}) WHERE trim(validity_rule, ' ') <> ''
    """


def outcomes(
    query: str,
    use_case: str,
    columns: Mapping[str, str] = CLAIMS,
    conditions: Mapping[int, str] | None = None,
    lines: str | None = None,
) -> str:
    """Select each row once per rule, with the result (``holds``) and the checked ``value``."""
    conditions = conditions or CONDITIONS[use_case]
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {to_text(name, dtype)}" for name, dtype in columns.items()
    )
    return f"""
        SELECT *, CASE "column" {when_clauses} END AS value
        FROM (
            SELECT *, unnest({list(conditions)}::BIGINT[]) AS rule_id,
                   unnest([{", ".join(conditions.values())}]) AS holds
            FROM (SELECT *, row_number() OVER () AS row_no FROM ({query}))
        ) JOIN ({rules(lines or config(use_case))}) USING (rule_id)
    """


CLAIM_OUTCOMES = outcomes("FROM claims", "CLAIM")


def invalid_values(
    query: str, use_case: str, columns: Mapping[str, str] = CLAIMS, **overrides
) -> str:
    """Count each rule's invalid values and rank them by frequency."""
    return f"""
        SELECT *,
               row_number() OVER (PARTITION BY rule_id ORDER BY count DESC, value NULLS LAST) rank
        FROM (
            SELECT rule_id, "column", validity_rule_description, value, count(*) AS count
            FROM ({outcomes(query, use_case, columns, **overrides)}) WHERE NOT holds GROUP BY ALL
        )
    """


def summary(
    query: str,
    use_case: str,
    columns: Mapping[str, str] = CLAIMS,
    segment: str = "0",
    conditions: Mapping[int, str] | None = None,
    lines: str | None = None,
) -> str:
    """Compute the data quality summary counts for each ``segment``."""
    lines = lines or config(use_case)
    return f"""
        WITH per_value AS (
            SELECT *, count(*) AS n FROM ({cells(query, columns, f"{segment} AS segment,")})
            GROUP BY ALL
        ), per_column AS (
            SELECT segment, "column", sum(n)::BIGINT AS total_count,
                   sum(if(value IS NULL, n, 0))::BIGINT AS missing,
                   nullif(count(value), 0) AS "distinct", count(value) FILTER (n = 1) AS once
            FROM per_value GROUP BY ALL
        ), configured AS (
            SELECT column_name AS "column", bool_or(check_uniqueness = 1) AS flagged
            FROM ({lines}) GROUP BY ALL
        ), per_rule AS (
            SELECT {segment} AS segment, "column", rule_id, validity_rule_description,
                   count(*) FILTER (holds) AS valid_count
            FROM ({outcomes(query, use_case, columns, conditions, lines)}) GROUP BY ALL
        )
        SELECT c.*, if(flagged AND "distinct" > 0, once, NULL) AS "unique", rule_id,
               validity_rule_description, valid_count,
               total_count - missing - valid_count AS invalid
        FROM per_column c JOIN configured USING ("column")
        LEFT JOIN per_rule r ON c."column" = r."column" AND c.segment IS NOT DISTINCT FROM r.segment
    """


def percentile_disc(sorted_list: str, percent: int) -> str:
    """Select the discrete percentile: the element at position ``ceil(n * percent / 100)``."""
    return f"{sorted_list}[(len({sorted_list}) * {percent} + 99) // 100]"


def edit_distance(left: str, right: str) -> str:
    """Compute edit distance in characters. DuckDB counts bytes, so map characters to ASCII first."""
    distinct_chars = f"list_distinct(string_split({left} || {right}, ''))"
    alphabet = f"array_to_string(list_sort({distinct_chars}), '')"
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    translated = [
        f"translate({expr}, {alphabet}, {ascii_chars})" for expr in (left, right)
    ]
    return f"levenshtein({', '.join(translated)})"
