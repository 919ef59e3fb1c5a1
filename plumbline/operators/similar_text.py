"""String similarity join that finds all pairs within two edits without a cross join.

When a string is split into equal segments, two edits leave all but two segments intact, each
shifted by at most two positions (Li et al., "Pass-Join", 2011). Each string therefore gets one
signature per pair of omitted segments, and only strings that share a signature are compared.
There are no false negatives. More segments produce more signatures that are each more selective,
so large groups use more. Signatures that are still skewed are salted to spread them across tasks;
each salt bucket is called a tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant
from plumbline.operators.cells import union_with_tag
from plumbline.operators.joins import lookup_join, materialize_with_size

MAX_EDITS = 2
FEW_SEGMENTS = 3
SOME_SEGMENTS = 5
MANY_SEGMENTS = 8
TEXTS_PER_TILE = 256


def choose_segment_count(group_size: Column) -> Column:
    """Choose the number of segments per string based on the size of its group."""
    segment_count = F.when(group_size <= 100, FEW_SEGMENTS).when(
        group_size <= 5_000, SOME_SEGMENTS
    )
    return segment_count.otherwise(MANY_SEGMENTS)


def find_similar_texts(
    left_df: DataFrame, right_df: DataFrame | None, group_by: Sequence[str]
) -> DataFrame:
    """Return each group's (``text``, ``other``) pairs within ``MAX_EDITS``, with ``distance``.

    Both inputs need the ``group_by`` columns, ``text``, and ``segments``, which must be constant
    within a group. If ``right_df`` is None, ``left_df`` is self-joined: each pair appears in at
    least one order, and each string also matches itself.
    """
    distance = F.levenshtein("text", "other", MAX_EDITS).alias("distance")
    distances_df = candidate_pairs(left_df, right_df, group_by).select(
        *group_by, "text", "other", distance
    )
    return distances_df.filter("distance >= 0").distinct()


def candidate_pairs(
    left_df: DataFrame, right_df: DataFrame | None, group_by: Sequence[str]
) -> DataFrame:
    """Return (``text``, ``other``) pairs that share a signature, partitioned for comparison."""
    growths = range(0 if right_df is None else -MAX_EDITS, MAX_EDITS + 1)
    probe_df = _generate_signatures(left_df, group_by, growths, shifts=(-1, 0, 1))
    index_df = _generate_signatures(
        left_df if right_df is None else right_df, group_by, growths=(0,), shifts=(0,)
    )
    join_keys = [*group_by, "signature"]
    skewed_df, skewed_bytes = materialize_with_size(
        _find_skewed_signatures(probe_df, index_df)
    )
    if skewed_bytes:
        num_partitions = int(
            left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys += ["probe_tile", "index_tile"]

        def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
            """Salt one join side. A fixed partition count stops AQE coalescing small partitions."""
            return (
                lookup_join(
                    df, skewed_df, ["signature"], "left", lookup_bytes=skewed_bytes
                )
                .fillna(1, ["probe_tiles", "index_tiles"])
                .withColumn(f"{side}_tile", F.pmod(F.xxhash64("text"), f"{side}_tiles"))
                .withColumn(
                    f"{other_side}_tile",
                    F.expr(f"explode(sequence(0L, {other_side}_tiles - 1))"),
                )
                .select(*join_keys, "text")
                .repartition(num_partitions, *join_keys)
            )

        probe_df = add_salt(probe_df, "probe", "index")
        index_df = add_salt(index_df, "index", "probe")
    # Force a sort-merge join: Spark estimates the exploded signatures at no more than the input
    # size, and might broadcast them.
    pairs_df = probe_df.join(
        index_df.withColumnRenamed("text", "other").hint("merge"), join_keys
    )
    return pairs_df.select(*group_by, "text", "other")


def _find_skewed_signatures(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Find signatures that need multiple salt buckets, skipping groups too small to be skewed."""
    bucket_counts = [
        F.expr(f"ceil(count_if(side = '{side}') / {TEXTS_PER_TILE}) AS {side}_tiles")
        for side in ("probe", "index")
    ]
    return (
        union_with_tag({"probe": probe_df, "index": index_df}, "side")
        .filter(f"segments > {FEW_SEGMENTS}")
        .groupBy("signature")
        .agg(*bucket_counts)
        .filter("probe_tiles * index_tiles > 1")
    )


def _generate_signatures(
    texts_df: DataFrame,
    group_by: Sequence[str],
    growths: Iterable[int],
    shifts: Iterable[int],
) -> DataFrame:
    """Generate the signatures a string would share with a match ``growth`` characters shorter.

    Segments ``a`` and ``b`` are omitted. The prefix is aligned with the start of the string, the
    suffix with its end, and the substring between them is offset by ``shift``.
    """
    layouts = [
        [
            {"a": a, "b": b, "growth": growth, "shift": shift}
            for a, b in combinations(range(segment_count), 2)
            for growth in growths
            for shift in shifts
            if (shift == 0 if b == a + 1 else abs(growth - shift) <= 1)
        ]
        for segment_count in range(MANY_SEGMENTS + 1)
    ]
    layout_type = "struct<a:int,b:int,growth:int,shift:int>"
    row_layouts = F.get(constant(layouts, f"array<array<{layout_type}>>"), "segments")

    def build_offset_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV segments)"

    substring_exprs = (
        f"substr(text, 1, {build_offset_sql('a')})",
        f"substr(text, {build_offset_sql('a + 1')} + shift + 1, {build_offset_sql('b')} - {build_offset_sql('a + 1')})",
        f"substr(text, {build_offset_sql('b + 1')} + growth + 1)",
    )
    hash_args = ", ".join([*group_by, "size", "a", "b", *substring_exprs])
    return (
        texts_df.withColumn("length", F.length("text").cast("bigint"))
        .select("*", F.inline(row_layouts))
        .withColumn("size", F.expr("length - growth"))
        .filter("size >= 0")
        .selectExpr(
            *group_by, "text", "segments", f"xxhash64({hash_args}) AS signature"
        )
    )
