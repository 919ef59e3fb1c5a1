"""Infer semantic column types and propose rules from configured columns of the same type.

The input is unpivoted cells: ``source_name``, ``column`` and a string ``value``. Column names are
not used for inference.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from plumbline.config import Rule
from plumbline.functions.columns import find_field, named, quoted, share, total
from plumbline.functions.csv_cells import (
    ISO_DATE,
    ISO_TIME,
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    present,
)
from plumbline.functions.keys import DIGEST_BYTES, bounded_text_key_sql
from plumbline.operators.cells import project_with_barrier, union_with_tag
from plumbline.operators.validation import filter_valid_rules
from plumbline.runtime import collect_small, run_in_parallel, create_small_df

# Full-match regex for each semantic type, most specific first.
PATTERNS = {
    "flag": r"(?i)true|false|yes|no|y|n",
    "email": r"[^@\s]++@[^@\s.]++\.[^@\s]++",
    "timestamp": ISO_DATE + ISO_TIME,
    "date": ISO_DATE + r"|[0-9]{2}[./][0-9]{2}[./][0-9]{4}",
    "postcode": r"(?i)[A-Z]{1,2}[0-9][A-Z0-9]? ?[0-9][A-Z]{2}",
    "phone": r"[+(0][ ()-]*+(?:[0-9][ ()-]*+){7,15}",
    "identifier": r"[0-9]{6,}",
    "whole_number": INTEGER_PATTERN,
    "share": r"0\.[0-9]++|1\.0++",
    "amount": r"[+-]?[£€$]?[0-9]++(?:[.,][0-9]{1,2})?",
    "measure": FLOAT_PATTERN,
    "country_code": r"[A-Z]{2}",
    "currency_code": r"[A-Z]{3}",
    "record_code": r"[A-Z]{1,4}-?[0-9]{3,}",
}
MAX_CATEGORIES = 20
GENERIC_TYPES = ("text", "empty")
COLUMN_KEY = ["source_name", "column"]
TRIAL_KEY = [*COLUMN_KEY, "donor"]


@dataclass(frozen=True)
class ReusableRule:
    """A configured rule that references only its own column, so it can be applied to others."""

    table: str
    rule: Rule
    data_type: DataType

    def condition_for(self, column: str) -> str:
        """Rewrite the rule's condition to use ``column``, cast to the original column's type."""
        target_sql = quoted(column)
        if not isinstance(self.data_type, StringType):
            target_sql = f"try_cast({target_sql} AS {self.data_type.simpleString()})"
        source_column = self.rule.column
        literal_pattern = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
        column_pattern = rf"{re.escape(quoted(source_column))}|(?<![\w.]){re.escape(source_column)}\b(?!\s*[('])"
        pattern = re.compile(f"({literal_pattern})|{column_pattern}", re.IGNORECASE)
        return pattern.sub(lambda match: match[1] or target_sql, self.rule.condition)


def find_reusable_rules(
    tables: Mapping[str, DataFrame], rules: Iterable[tuple[str, Rule]]
) -> list[ReusableRule]:
    """Return the rules that can be reused on other columns, given ``(table, rule)`` pairs."""

    def to_reusable_rule(table: str, rule: Rule) -> ReusableRule | None:
        field = find_field(tables[table], rule.column)
        if field and filter_valid_rules(
            tables[table].select(named(field.name)), [rule]
        ):
            return ReusableRule(table, rule, field.dataType)
        return None

    spark = next(iter(tables.values())).sparkSession
    return list(
        filter(
            None,
            run_in_parallel(
                spark, [partial(to_reusable_rule, *rule) for rule in rules]
            ),
        )
    )


def infer_semantic_types(cells_df: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Infer each column's semantic type (``meaning``), with its match rate as ``confidence``.

    Cells are grouped by value so that the patterns run once per distinct value. Long values are
    matched before the shuffle instead, and shuffled as digests. A column that matches no pattern
    is a ``category`` if two random rows often share a value, otherwise ``text``, or ``empty`` if
    it has no values.
    """
    group_columns = [name for name in cells_df.columns if name != "value"]

    def build_match_mask(text: Column) -> Column:
        match_flags = [
            text.rlike(rf"\A(?:{pattern})\z") for pattern in PATTERNS.values()
        ]
        return sum(
            flag.cast("int") * (1 << bit) for bit, flag in enumerate(match_flags)
        )

    text = F.col("text")
    pre_shuffle_mask = F.when(
        F.octet_length(text) >= DIGEST_BYTES, build_match_mask(text)
    )
    value_counts_df = (
        project_with_barrier(
            cells_df, F.struct(present(F.trim("value")).alias("text")), *group_columns
        )
        .groupBy(
            *group_columns,
            F.expr(bounded_text_key_sql("text")).alias("text"),
            pre_shuffle_mask.alias("fits"),
        )
        .agg(F.count(text).alias("rows"))
    )
    mask_struct = F.struct(F.coalesce("fits", build_match_mask(text)).alias("fits"))
    masks_df = project_with_barrier(
        value_counts_df, mask_struct, *group_columns, "rows"
    )
    candidate_types = []
    for bit, semantic_type in enumerate(PATTERNS):
        match_count = F.expr(f"IF(getbit(fits, {bit}) = 1, rows, 0)")
        confidence = share(F.sum(match_count), F.sum("rows")).alias("confidence")
        candidate = F.struct(F.lit(semantic_type).alias("meaning"), confidence)
        candidate_types.append(F.when(confidence >= min_confidence, candidate))
    column_stats_df = masks_df.groupBy(group_columns).agg(
        total("rows").alias("present"),
        F.expr("try_divide(sum(rows * (rows - 1.0D)), pow(sum(rows), 2)) AS alike"),
        F.coalesce(*candidate_types).alias("best"),
    )
    return column_stats_df.selectExpr(
        *map(quoted, group_columns),
        "present",
        "CASE WHEN best IS NOT NULL THEN best.meaning WHEN present = 0 THEN 'empty'"
        f" WHEN alike * {MAX_CATEGORIES} >= 1 THEN 'category' ELSE 'text' END AS meaning",
        "best.confidence",
    )


def propose_rules(
    configured_df: DataFrame,
    unconfigured_df: DataFrame,
    reusable_rules: Sequence[ReusableRule],
    min_pass_rate: float = 0.9,
) -> DataFrame:
    """Infer every column's semantic type and propose rules for those in ``unconfigured_df``.

    A rule is proposed if its source column has the same semantic type and its pass rate on the
    target column is at least ``min_pass_rate``. Each column has one row per proposal, or a single
    row with null proposal fields if there are none.
    """
    spark = configured_df.sparkSession
    inferred_df = infer_semantic_types(
        union_with_tag({"ruled": configured_df, "unruled": unconfigured_df}, "state")
    )
    inferred_rows = collect_small(inferred_df, "columns")
    type_by_column = {
        (row.source_name, row.column): row.meaning for row in inferred_rows
    }
    target_columns = [
        row
        for row in inferred_rows
        if row.state == "unruled" and row.meaning not in GENERIC_TYPES
    ]
    candidates = {}
    for index, reusable_rule in enumerate(reusable_rules):
        for row in target_columns:
            if row.meaning == type_by_column.get(
                (reusable_rule.table, reusable_rule.rule.column)
            ):
                candidate = (
                    row.source_name,
                    row.column,
                    reusable_rule.condition_for(row.column),
                )
                candidates.setdefault(candidate, index)
    candidates_df = create_small_df(
        spark,
        [
            (*candidate, index, reusable_rules[index].rule.rule_id)
            for candidate, index in candidates.items()
        ],
        "source_name string, column string, proposed_rule string, donor int, from_rule_id bigint",
    )
    proposals_df = (
        _compute_pass_rates(
            unconfigured_df,
            candidates_df,
            {index: reusable_rules[index] for index in candidates.values()},
        )
        .filter(F.col("pass_share") >= min_pass_rate)
        .join(candidates_df, TRIAL_KEY)
        .select(*COLUMN_KEY, "from_rule_id", "proposed_rule", "pass_share")
    )
    column_types_df = create_small_df(
        spark, inferred_rows, inferred_df.schema.toDDL()
    ).drop("state")
    return column_types_df.join(proposals_df, COLUMN_KEY, "left")


def _compute_pass_rates(
    cells_df: DataFrame,
    candidates_df: DataFrame,
    reusable_rules: Mapping[int, ReusableRule],
) -> DataFrame:
    """Compute the pass rate per candidate rule and column. Missing values count only as failures."""
    rule_results = [
        F.when(F.expr(f"donor = {index}"), F.expr(reusable_rule.condition_for("text")))
        for index, reusable_rule in reusable_rules.items()
    ]
    candidate_cells_df = cells_df.join(candidates_df.select(TRIAL_KEY), COLUMN_KEY)
    evaluated_count = F.expr("count_if(text IS NOT NULL OR NOT holds)")
    return (
        project_with_barrier(
            candidate_cells_df,
            F.struct(present(F.col("value")).alias("text")),
            *TRIAL_KEY,
        )
        .withColumn("holds", F.coalesce(*rule_results, F.lit(None).cast("boolean")))
        .groupBy(TRIAL_KEY)
        .agg(share(F.count_if("holds"), evaluated_count).alias("pass_share"))
    )
