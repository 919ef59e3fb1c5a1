"""Graph traversal over linked records, with an iteration count logarithmic in the longest chain.

Each iteration is checkpointed to shared storage. Every join handles skew from high-degree nodes,
such as a surviving record that a large part of the table was merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.operators.cells import union_all
from plumbline.operators.joins import lookup_join, materialize_with_size
from plumbline.runtime import checkpoint_with_metrics


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's ``root`` (smallest node) and ``size``.

    ``pairs_df`` has two columns of non-null ids. Large-star and small-star steps (Kiveris et al.,
    2014) rewire the edges, without adding any, until each component is a star around its root.
    """
    non_self_pairs_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df, size_bytes = materialize_with_size(
        non_self_pairs_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )

    def with_min_neighbour(df: DataFrame, node_column: str) -> DataFrame:
        min_neighbours_df = df.groupBy(F.col("high").alias(node_column)).agg(
            F.min("low").alias("least")
        )
        return lookup_join(
            df, min_neighbours_df, [node_column], "left", lookup_bytes=size_bytes
        )

    changed = size_bytes > 0
    while changed:
        large_star_df = with_min_neighbour(edges_df, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star_df = with_min_neighbour(large_star_df, "high").selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        edges_df, metrics = checkpoint_with_metrics(
            small_star_df.groupBy("high", "low").agg(F.bool_or("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        changed = metrics["moved"] > 0

    members_df = edges_df.selectExpr("high AS node", "low AS root")
    sizes_df = members_df.groupBy("root").agg((F.count("*") + 1).alias("size"))
    roots_df = sizes_df.withColumn("node", F.col("root"))
    return lookup_join(
        members_df, sizes_df, ["root"], lookup_bytes=size_bytes
    ).unionByName(roots_df)


def resolve_reference_chains(
    df: DataFrame, key: str, reference_column: str
) -> DataFrame:
    """Resolve a self-referencing column transitively, for chains of any length.

    The ``outcome`` is ``resolved`` if the chain ends at a known key, ``dangling`` if it ends at an
    unknown key (both with ``end_id`` and ``hops``), or ``loop`` if it reaches a cycle. If a key has
    several references, the greatest is used.
    """
    grouped_references = df.filter(named(reference_column).isNotNull()).groupBy(
        named(key).alias("start")
    )
    targets_df = grouped_references.agg(F.max(named(reference_column)).alias("at"))
    active_df, size_bytes = materialize_with_size(
        targets_df.selectExpr("*", "1L AS hops", "false AS done")
    )

    # Pointer jumping: each iteration doubles the hops. The shortest remaining acyclic chain always
    # completes in the next iteration, so if none completes, only cyclic chains remain.
    completed_dfs, should_continue = [], True
    while should_continue:
        next_hop_df = union_all([active_df, *completed_dfs]).toDF(
            "at", "next", "more", "ends"
        )
        step_df = lookup_join(
            active_df, next_hop_df, ["at"], "left", lookup_bytes=size_bytes
        ).selectExpr(
            "start",
            "coalesce(next, at) AS at",
            "hops + coalesce(more, 0) AS hops",
            "coalesce(ends, true) AS done",
        )
        step_df, metrics = checkpoint_with_metrics(
            step_df, ended=F.count_if("done"), rows=F.count("*")
        )
        completed_dfs.append(step_df.filter("done"))
        active_df = step_df.filter("NOT done")
        should_continue = 0 < metrics["ended"] < metrics["rows"]

    chains_df = union_all(completed_dfs)
    known_keys_df = df.select(named(key).alias("at")).distinct()
    dangling_keys_df = (
        chains_df.select("at").distinct().join(known_keys_df, "at", "left_anti")
    )
    acyclic_df = lookup_join(
        chains_df,
        dangling_keys_df.selectExpr("at", "'dangling' AS outcome"),
        ["at"],
        "left",
        lookup_bytes=size_bytes,
    ).selectExpr(
        "start", "coalesce(outcome, 'resolved') AS outcome", "at AS end_id", "hops"
    )
    cyclic_df = active_df.selectExpr("start", "'loop' AS outcome")
    return acyclic_df.unionByName(
        cyclic_df, allowMissingColumns=True
    ).withColumnRenamed("start", key)
