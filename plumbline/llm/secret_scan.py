"""Secret detection in text, including nested URL, Unicode, base64 and compression encodings."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from plumbline.functions.columns import named
from plumbline.llm.decoding import ENCODING_HINT, decode_layers
from plumbline.llm.rows import text_or_empty

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
UNDECODED_KIND = "unopened"
DECODING_BUDGET = 16 << 20
_BUDGET_PER_CHARACTER = 16


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters.

    The pattern must behave the same in Python and RE2, so it cannot use lookarounds or
    backreferences.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
    budget: int = DECODING_BUDGET,
) -> DataFrame:
    """Add a ``secrets`` column with the kind, span and ``encodings`` of each detected secret.

    Findings are sorted by start offset, then by rule order. Spans are end-exclusive code point
    offsets into the original text; for an encoded secret they cover the encoded characters.
    Matches of the same rule in the same decoding layer do not overlap.

    Decoded output is limited to ``budget`` characters plus 16 times the text's length. Content
    beyond that limit, such as a decompression bomb, is reported with the kind ``unopened`` and is
    never treated as clean.

    Each row is scanned independently and in full, without a shuffle. Null and empty texts have no
    findings. Other columns are preserved, but an existing ``secrets`` column is overwritten.
    """
    secrets = _scan_column(
        text_column, rules, budget, FINDINGS_SCHEMA, lambda text, findings: findings
    )
    return docs.withColumn(
        "secrets", F.coalesce(secrets, F.array().cast(FINDINGS_SCHEMA))
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
    budget: int = DECODING_BUDGET,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``replacement``, merging overlaps.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """

    def redact(text: str, findings: list[tuple]) -> str:
        parts, cursor = [], 0
        for _, start, end, _ in findings:
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    redacted = _scan_column(text_column, rules, budget, "string", redact)
    return docs.withColumn(text_column, F.coalesce(redacted, named(text_column)))


def scan_text(text: str, rules: Sequence[SecretRule], budget: int) -> list[tuple]:
    """Return ``(kind, start, end, encodings)`` per secret, from the shallowest matching layer."""
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer in decode_layers(text, budget + _BUDGET_PER_CHARACTER * len(text)):
        if layer.opened:
            spans = [
                (rule_index, match.span())
                for rule_index, rule in enumerate(rules)
                for match in re.finditer(rule.pattern, layer.text, re.ASCII)
                if len(match[rule.group]) >= rule.min_length
            ]
        else:
            spans = [(len(rules), (0, len(layer.text)))]
        for rule_index, span in spans:
            start, end = layer.locate(*span)
            findings.setdefault((start, rule_index, end), layer.encodings())
    kinds = [*(rule.kind for rule in rules), UNDECODED_KIND]
    return [
        (kinds[i], start, end, encodings)
        for (start, i, end), encodings in sorted(findings.items())
    ]


def _scan_column(
    text_column: str,
    rules: Sequence[SecretRule],
    budget: int,
    ddl: str,
    build_result: Callable,
) -> Column:
    """Return a column of ``build_result(text, findings)``, or null for texts without secrets.

    Each batch is prefiltered with a single combined regex. A text that matches neither a rule nor
    the encoding hint cannot have findings, so it is never converted to a Python string.
    """
    prefilter = "|".join(
        f"(?:{pattern})" for pattern in [ENCODING_HINT, *(r.pattern for r in rules)]
    )
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    @F.arrow_udf(ddl)
    def scan(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            if findings := scan_text(text, rules, budget):
                results[row] = build_result(text, findings)
        return pa.array(results, result_type)

    return scan(text_or_empty(text_column))
