"""Rank anomalous records whose values are individually plausible but rarely co-occur."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant, named
from plumbline.operators.joins import lookup_join, materialize_with_size
from plumbline.operators.ranking import running_totals
from plumbline.runtime import checkpoint, checkpoint_with_metrics, spread


def score_unusual_records(
    df: DataFrame, features: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Return each row's anomaly ``score``, ``rank`` (most anomalous first) and ``reason``.

    Features are categorical or binned. Each feature value is compared with that feature's mode
    among rows sharing the value of another feature. The score is the maximum, over all feature
    pairs, of log2(mode count / value count). Null features are ignored, and a row that matches
    every mode scores 0. Counts are computed per distinct feature combination rather than per row.
    """
    feature_array = F.array(*[feature.cast("string") for feature in features.values()])
    records_df = checkpoint(
        df.select(*map(named, keep), feature_array.alias("_traits"))
    )
    combinations_df, metrics = checkpoint_with_metrics(
        records_df.groupBy("_traits").count(), rows=F.count("*")
    )

    feature_pairs = [{"a": a, "b": b} for a, b in combinations(range(len(features)), 2)]
    pair_keys = ["a", "x", "b", "y"]
    pairs_df = (
        spread(combinations_df, metrics["rows"] * len(feature_pairs))
        .select("*", F.inline(constant(feature_pairs, "array<struct<a:int,b:int>>")))
        .selectExpr("*", "_traits[a] AS x", "_traits[b] AS y")
    )
    pair_counts_df = (
        pairs_df.dropna().groupBy(pair_keys).agg(F.sum("count").alias("count"))
    )
    scores_df, scores_bytes = materialize_with_size(
        lookup_join(
            pairs_df,
            _score_value_pairs(pair_counts_df, list(features)),
            pair_keys,
            "left",
        )
        .groupBy("_traits", "count")
        .agg(F.max("surprise").alias("surprise"))
        .selectExpr(
            "_traits",
            "count",
            "coalesce(surprise.score, 0) AS score",
            "surprise.reason",
        )
    )

    score_counts_df = scores_df.groupBy("score").agg(F.sum("count").alias("n"))
    ranks_df = running_totals(
        score_counts_df.selectExpr("*", "-score AS order"), [], ["order"], ["n"]
    )
    ranks_df = ranks_df.selectExpr("score", "n_through - n + 1 AS rank")
    ranked_df = lookup_join(
        scores_df.drop("count"), ranks_df, ["score"], lookup_bytes=scores_bytes
    )
    return lookup_join(
        records_df, ranked_df, ["_traits"], lookup_bytes=scores_bytes
    ).select(*map(named, keep), "rank", "score", "reason")


def _score_value_pairs(
    pair_counts_df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Return a score and reason for each value pair rarer than the mode in either direction."""
    pair_counts_df, size_bytes = materialize_with_size(pair_counts_df)
    directed_df = pair_counts_df.selectExpr(
        "*",
        "stack(2, a, x, b, y, b, y, a, x) AS (trait, value, context, context_value)",
    )
    context_keys = ["trait", "context", "context_value"]
    modes_df = directed_df.groupBy(context_keys).agg(
        F.max(F.struct("count", "value")).alias("usual")
    )
    labels = constant(feature_names, "array<string>")
    reason = F.format_string(
        "where %s is %s, %s is %s on %d rows but %s on %d",
        F.get(labels, "context"),
        "context_value",
        F.get(labels, "trait"),
        "usual.value",
        "usual.count",
        "value",
        "count",
    )
    score_struct = F.struct(
        F.expr("log2(usual.count / count) AS score"), reason.alias("reason")
    )
    return (
        lookup_join(directed_df, modes_df, context_keys, lookup_bytes=2 * size_bytes)
        .filter("count < usual.count")
        .groupBy("a", "x", "b", "y")
        .agg(F.max(score_struct).alias("surprise"))
    )
