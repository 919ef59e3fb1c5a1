"""Cross-table checks: referential integrity, join fan-out and foreign key discovery.

None of these checks joins rows. Both sides are counted per key in one aggregation, so partial
aggregation reduces a skewed key to a single row per task before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from plumbline.functions.columns import (
    get_columns_by_type,
    constant,
    named,
    share,
    total,
)
from plumbline.functions.keys import KEY_FIELD_TYPES
from plumbline.operators.cells import (
    IS_PRESENT,
    VALUE_KEY,
    unpivot_value_keys,
    text_cells,
    union_all,
)
from plumbline.runtime import create_small_df


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values should all exist in a parent column of the same or another table."""

    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def child(self) -> str:
        return f"{self.table}.{self.column}"


def count_foreign_key_matches(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count rows per foreign key and ``state``: ``missing``, ``found`` or ``orphan``.

    Orphans are counted per ``value``. Foreign keys to the same parent key share one scan of it.
    """
    fks_by_parent = defaultdict(list)
    for fk in foreign_keys:
        fks_by_parent[fk.parent, fk.parent_column].append(fk)
    # Tag each column with its parent key (`target`) and foreign key (`slot`, -1 for the parent).
    tags_by_table = defaultdict(lambda: defaultdict(list))
    for parent_index, ((parent, parent_column), child_fks) in enumerate(
        fks_by_parent.items()
    ):
        tags_by_table[parent][parent_column].append(
            {"target": parent_index, "slot": -1}
        )
        for fk_index, fk in enumerate(child_fks):
            tags_by_table[fk.table][fk.column].append(
                {"target": parent_index, "slot": fk_index}
            )
    tags_type = "map<string,array<struct<target:int,slot:int>>>"
    values_df = union_all(
        text_cells(tables[name], list(column_tags)).select(
            "value", F.inline(constant(column_tags, tags_type)[F.col("column")])
        )
        for name, column_tags in tags_by_table.items()
    )

    fk_indices = range(max(map(len, fks_by_parent.values())))
    value_counts_df = values_df.groupBy("target", "value").agg(
        F.expr("bool_or(slot = -1) AS known"),
        F.array(
            *[F.expr(f"count_if(slot = {fk_index})") for fk_index in fk_indices]
        ).alias("counts"),
    )
    fk_names = [
        [{"child": fk.child, "parent": fk.parent} for fk in child_fks]
        for child_fks in fks_by_parent.values()
    ]
    fk_name_lookup = constant(
        fk_names, "array<array<struct<child:string,parent:string>>>"
    )
    return (
        value_counts_df.selectExpr(
            "target",
            "CASE WHEN value IS NULL THEN 'missing' WHEN known THEN 'found' ELSE 'orphan' END"
            " AS state",
            "IF(known, NULL, value) AS value",
            "posexplode(counts) AS (slot, count)",
        )
        .filter("count > 0")
        .groupBy("target", "slot", "state", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("link", F.get(F.get(fk_name_lookup, "target"), "slot"))
        .select("link.*", "state", "value", "count")
    )


def orphan_values(match_counts_df: DataFrame) -> DataFrame:
    """Return each foreign key's orphan values, with their row counts."""
    return match_counts_df.filter("state = 'orphan'").drop("state")


def summarize_foreign_keys(
    match_counts_df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one summary row per foreign key, even if its table is empty."""
    fk_names = [(fk.child, fk.parent) for fk in foreign_keys]
    foreign_keys_df = create_small_df(
        match_counts_df.sparkSession, fk_names, "child string, parent string"
    )
    row_counts = {
        state: total(F.expr(f"IF(state = '{state}', count, 0)"))
        for state in ("missing", "orphan", "found")
    }
    return (
        match_counts_df.unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy("child", "parent")
        .agg(
            total("count").alias("total_count"),
            row_counts["missing"].alias("missing"),
            row_counts["orphan"].alias("orphan_rows"),
            F.expr("count_if(state = 'orphan') AS orphan_keys"),
            share(row_counts["found"], F.sum("count")).alias("valid_pct"),
        )
    )


def join_fanout(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return the keys that would fan out in a left join, and the number of rows each would add."""
    keys_df = left_df.select(
        named(join_key).alias("key_value"), F.lit(True).alias("is_left")
    ).union(right_df.select(named(join_key), F.lit(False)))
    return (
        keys_df.filter("key_value IS NOT NULL")
        .groupBy("key_value")
        .agg(
            F.expr("count_if(is_left) AS left_rows"),
            F.expr("count_if(NOT is_left) AS right_rows"),
        )
        .filter("left_rows > 0 AND right_rows > 1")
        .selectExpr("*", "left_rows * (right_rows - 1) AS extra_rows")
    )


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Find bigint and string columns whose rows nearly all match a column of another table.

    Each value is labelled with the set of columns that contain it (De Marchi et al., 2002). Counts
    are aggregated per set before the sets are exploded into column pairs.
    """
    column_metadata, cell_dfs = [], []
    for table, df in tables.items():
        columns = get_columns_by_type(df, LongType, StringType)
        cell_dfs.append(
            unpivot_value_keys(df, columns, first_position=len(column_metadata))
        )
        column_metadata += [
            {"table": table, "name": f"{table}.{column}"} for column in columns
        ]

    value_counts_df = union_all(cell_dfs).filter(IS_PRESENT).groupBy(*VALUE_KEY).count()
    # Each value now has one row per column containing it, so the column count bounds this list.
    containing_columns = F.sort_array(
        F.collect_list("_position").over(Window.partitionBy(*KEY_FIELD_TYPES))
    )
    pairs_df = (
        value_counts_df.select(
            F.col("_position").alias("a"), "count", containing_columns.alias("holders")
        )
        .groupBy("a", "holders")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("values"))
        .withColumn("b", F.explode_outer("holders"))
        .groupBy("a", "b")
        .agg(
            F.sum("rows").alias("covered_rows"), F.sum("values").alias("shared_values")
        )
    )

    # The self-pair (a = b) holds the totals for that column.
    def get_column_total(metric: str, side: str) -> Column:
        return F.max(F.expr(f"IF(a = b, {metric}, NULL)")).over(
            Window.partitionBy(side)
        )

    column_lookup = constant(column_metadata, "array<struct<table:string,name:string>>")
    child = F.get(column_lookup, "a")
    parent = F.get(column_lookup, "b")
    is_covered = F.expr(
        f"covered_rows * {min_coverage.denominator} >= child_rows * {min_coverage.numerator}"
    )
    return (
        pairs_df.withColumns(
            {
                "child_rows": get_column_total("covered_rows", "a"),
                "child_values": get_column_total("shared_values", "a"),
                "parent_values": get_column_total("shared_values", "b"),
            }
        )
        .filter((child["table"] != parent["table"]) & is_covered)
        .select(
            child["name"].alias("child"),
            parent["name"].alias("parent"),
            "child_rows",
            "covered_rows",
            "child_values",
            "parent_values",
            "shared_values",
        )
    )
