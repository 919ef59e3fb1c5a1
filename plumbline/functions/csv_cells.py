"""Expressions for splitting CSV lines into cells and parsing cells as typed values.

Cells are comma-delimited and cannot span lines. They may be double-quoted, with embedded quotes
escaped by doubling. Whitespace is not trimmed. Spark's CSV reader requires a single schema for
all files and hides the blank lines and missing or extra cells that these checks need to detect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Strings that pandas parses as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
INTEGER_PATTERN = r"[+-]?[0-9]++"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
BOOLEAN_PATTERN = r"(?i)true|false"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def split_raw_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes. Lines without quotes skip regex extraction."""
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CELL_AND_COMMA), 1
    )
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ",", -1))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted cell that continues on the next line."""
    return line.contains('"') & line.rlike(UNCLOSED_QUOTE)


def unquoted(raw: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its embedded quotes."""
    is_quoted = raw.startswith('"') & raw.endswith('"') & (F.octet_length(raw) > 1)
    unescaped = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unescaped).otherwise(raw)


def present(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def try_cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``. Return null if it is invalid or needs trimming or rounding."""
    if isinstance(data_type, StringType):
        return text
    matches_pattern = text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z")
    return F.when(matches_pattern, text.try_cast(data_type))


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, (FloatType, DoubleType)):
        return FLOAT_PATTERN
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return rf"[+-]?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}"
    if isinstance(data_type, BooleanType):
        return BOOLEAN_PATTERN
    if isinstance(data_type, DateType):
        return ISO_DATE
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return ISO_DATE + ISO_TIME
    raise ValueError(f"a CSV cell cannot be read as {data_type.simpleString()}")


def infer_cell_type(text: Column) -> Column:
    """Infer ``bigint``, ``double``, ``boolean`` or ``text``, in that order. Null stays null."""

    def match_type(data_type: DataType) -> Column:
        return F.when(
            F.isnotnull(try_cast_cell(text, data_type)), data_type.simpleString()
        )

    # Check the first character and the length so that most text values skip regex matching.
    may_be_number = F.ascii(text) <= ord("9")
    return F.coalesce(
        F.when(
            may_be_number, F.coalesce(match_type(LongType()), match_type(DoubleType()))
        ),
        F.when(F.octet_length(text) <= len("false"), match_type(BooleanType())),
        F.when(F.isnotnull(text), "text"),
    )
