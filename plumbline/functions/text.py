"""String serialization and ASCII-only normalization for text checks.

Per-column expressions are built as SQL strings. On a table with hundreds of columns, this takes
one JVM call instead of thousands.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FLOATING = (FloatType, DoubleType)
NESTED = (ArrayType, StructType, MapType)


def string_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def text_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that serializes values to strings that match if and only if the values are equal.

    -0.0 becomes ``0.0``, binary values become hex and nested values JSON. Nulls are preserved.
    """
    if isinstance(data_type, DoubleType):
        return _format_double_sql(expr)
    if isinstance(data_type, NESTED):
        return f"to_json({_canonical_sql(expr, data_type)}, map('ignoreNullFields', 'false'))"
    return f"CAST({_canonical_sql(expr, data_type)} AS STRING)"


def _format_double_sql(expr: str) -> str:
    """Build SQL that formats a double without redundant digits.

    Needed because Java versions before 19 print, for example, 2.0E23 as 1.9999999999999998E23.
    """
    candidates = [
        f"format_string('%.{precision}E', {expr})" for precision in (14, 15, 16)
    ]
    round_trips = ", ".join(
        f"IF(double({text}) = {expr}, {text}, NULL)" for text in candidates
    )
    normalized = (
        rf"regexp_replace(coalesce({round_trips}), r'(\.\d+?)0*E\+?(-?)0*', '$1E$2')"
    )
    default_cast = f"CAST({expr} + 0.0D AS STRING)"
    is_extreme = (
        f"abs({expr}) BETWEEN 1E16 AND 1.7E308 OR abs({expr}) BETWEEN 1E-307 AND 1E-4"
    )
    return f"IF({is_extreme}, coalesce({normalized}, {default_cast}), {default_cast})"


def _canonical_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that canonicalizes a value so equal values serialize identically and losslessly."""
    if isinstance(data_type, FLOATING):
        return f"({expr} + CAST(0 AS {data_type.simpleString()}))"
    if isinstance(data_type, BinaryType):
        return f"hex({expr})"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return f"CAST({expr} AS STRING)"
    if isinstance(data_type, ArrayType):
        item_var = f"_item{depth}"
        item_expr = _canonical_sql(item_var, data_type.elementType, depth + 1)
        return (
            expr
            if item_expr == item_var
            else f"transform({expr}, {item_var} -> {item_expr})"
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"array_sort({_canonical_sql(f'map_entries({expr})', ArrayType(entry_type), depth)})"
    if isinstance(data_type, StructType):
        fields = []
        for field in data_type:
            name = string_literal(field.name)
            fields += [name, _canonical_sql(f"{expr}[{name}]", field.dataType, depth)]
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return expr


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.equal_null(F.length(text), F.octet_length(text))
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.when(is_ascii, F.lower(text)), translated)


def folded(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(text))


def shape(text: Column | str) -> Column:
    """Return the character pattern: ``A`` for uppercase, ``a`` for lowercase, ``9`` for digits."""
    return F.translate(
        text, ascii_uppercase + ascii_lowercase + digits, "A" * 26 + "a" * 26 + "9" * 10
    )
