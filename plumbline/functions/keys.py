"""Grouping keys for aggregating values of different types in a single shuffle."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from plumbline.functions.text import FLOATING, NESTED, text_sql

# Each value uses one lossless key field, which avoids formatting numbers and timestamps as strings.
KEY_FIELD_TYPES = {
    "_whole": "BIGINT",
    "_real": "DOUBLE",
    "_moment": "TIMESTAMP_NTZ",
    "_text": "STRING",
}

LONG_TEXT_BYTES = 128
DIGEST_BYTES = 64
EXACT_DOUBLE_DIGITS = 15


def bounded_text_key_sql(expr: str) -> str:
    """Build SQL for a bounded-size key: the string itself if short, otherwise its SHA-256 digest.

    Strings of the same length as a digest are also hashed so they cannot be mistaken for one.
    """
    size = f"octet_length({expr})"
    return f"IF({size} > {LONG_TEXT_BYTES} OR {size} = {DIGEST_BYTES}, sha2({expr}, 256), {expr})"


def typed_key_sql(expr: str, data_type: DataType) -> tuple[str, str]:
    """Return the key field for a type and SQL for a key that matches only for equal values."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "_whole", f"CAST({expr} AS BIGINT)"
    if isinstance(data_type, DateType):
        return "_whole", f"CAST(unix_date({expr}) AS BIGINT)"
    if isinstance(data_type, TimestampType):
        return "_whole", f"unix_micros({expr})"
    if isinstance(data_type, TimestampNTZType):
        return "_moment", expr
    if isinstance(data_type, FLOATING) or (
        isinstance(data_type, DecimalType)
        and data_type.precision <= EXACT_DOUBLE_DIGITS
    ):
        return "_real", f"CAST({expr} AS DOUBLE)"
    return "_text", bounded_text_key_sql(text_sql(expr, data_type))


def key_fields_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for all named fields of a key struct, setting unused fields to null."""
    key_field, key_expr = typed_key_sql(expr, data_type)
    return ", ".join(
        f"{key_expr if field == key_field else f'CAST(NULL AS {field_type})'} AS {field}"
        for field, field_type in KEY_FIELD_TYPES.items()
    )


def hash_sql(expr: str, data_type: DataType, seed: int = 0) -> str:
    """Build SQL for a 64-bit hash. Equal values have equal hashes, and nulls are preserved."""
    hash_input = text_sql(expr, data_type) if isinstance(data_type, NESTED) else expr
    return f"IF({expr} IS NULL, NULL, xxhash64({seed}, {hash_input}))"
