"""Suggest corrections for invalid values by fuzzy matching them against valid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.config import Rule
from plumbline.functions.columns import quoted, get_column_type
from plumbline.functions.rules import rule_details
from plumbline.functions.text import folded, text_sql
from plumbline.operators.cells import unnest
from plumbline.operators.similar_text import (
    MAX_EDITS,
    choose_segment_count,
    find_similar_texts,
)
from plumbline.runtime import checkpoint


def suggest_repairs(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match each non-null invalid value to the closest observed value that passes the same rule.

    Matching ignores ASCII case and leading or trailing spaces. Ties are broken by highest
    frequency, then by lowest value. ``suggestion`` and ``distance`` are null if no valid value is
    within two edits.
    """
    result_structs = [
        F.struct(
            F.lit(rule.rule_id),
            F.expr(text_sql(quoted(rule.column), get_column_type(df, rule.column))),
            rule.holds,
        ).cast("struct<rule_id:bigint,value:string,valid:boolean>")
        for rule in rules
    ]
    rule_results = F.array(*result_structs).cast(
        "array<struct<rule_id:bigint,value:string,valid:boolean>>"
    )
    counts_df = (
        unnest(df, rule_results).dropna().groupBy("rule_id", "value", "valid").count()
    )
    values_df = checkpoint(counts_df.withColumn("text", folded("value")))
    valid_df = values_df.filter("valid")
    invalid_df = values_df.filter("NOT valid")

    rule_stats_df = valid_df.groupBy("rule_id").agg(
        choose_segment_count(F.count("*")).alias("segments"),
        F.max(F.length("text")).alias("longest"),
    )
    # Safe to broadcast: there is one row per rule, so the config bounds its size.
    texts_df = values_df.join(F.broadcast(rule_stats_df), "rule_id").filter(
        F.length("text") <= F.col("longest") + MAX_EDITS
    )
    candidates_df = valid_df.selectExpr(
        "rule_id", "text AS other", "-count AS rarity", "value AS suggestion"
    )
    best_matches_df = (
        find_similar_texts(
            texts_df.filter("NOT valid"), texts_df.filter("valid"), ["rule_id"]
        )
        .join(candidates_df, ["rule_id", "other"])
        .groupBy("rule_id", "text")
        .agg(F.min(F.struct("distance", "rarity", "suggestion")).alias("best"))
    )
    return invalid_df.join(best_matches_df, ["rule_id", "text"], "left").select(
        "rule_id",
        rule_details(rules)["column"].alias("column"),
        "value",
        "count",
        "best.suggestion",
        "best.distance",
    )
