"""Merge-on-read upserts on a load log: each load appends new versions of the rows it changes.

Parts are bucketed by a hash of the key. Incoming rows are shuffled to match the buckets, so stored
rows can be read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.runtime import (
    checkpoint_with_metrics,
    collect_small,
    create_small_df,
    choose_task_count,
)
from plumbline.sources.buckets import HASH_COLUMN
from plumbline.sources.load_log import LoadLog, ensure_definition_unchanged

PART_COLUMN = "_part"
ROWS_PER_SHARD = 1_000_000
MAX_HASH_TABLE_BYTES = 128 << 20
BYTES_PER_HASH = 32


def incoming_value(column: Column | str) -> Column:
    """Return the column's value for incoming rows in a merge, and null for stored rows."""
    return F.when(
        F.expr("_is_new"), named(column) if isinstance(column, str) else column
    )


def stored_value(column: str) -> Column:
    """Return a merge aggregate for the key's latest stored value, which is null for a new key."""
    return F.max_by(named(column), F.expr(f"IF(_is_new, NULL, {PART_COLUMN})"))


def merged_count(column: str, amount: Column | str | None = None) -> Column:
    """Return a merge aggregate adding incoming ``amount`` (or ``column``) to the stored count."""
    incoming_total = F.sum(incoming_value(column if amount is None else amount))
    return F.coalesce(stored_value(column), F.lit(0)) + incoming_total


@dataclass(frozen=True)
class _Layout:
    """Parts from ``first_part`` onward are active. ``shards`` is [hash, shard count] per hot key."""

    first_part: int = 0
    buckets: int = 0
    rows: int = 0
    shards: list[list[int]] = field(default_factory=list)


class KeyedTable:
    """A table with one row per key. Null is a valid key value.

    A load writes only the rows it changes, and reads return the latest version of each key. The
    table is compacted after ``rewrite_every`` loads, which limits the number of versions per key.
    Stored rows are shuffled only when the required bucket count has at least doubled.

    ``found_by`` is the join key for ``rows_joined``: a subset of the key columns, by default all.
    Rows with the same join key share a bucket, unless a load is skewed enough to shard that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        rewrite_every: int = 8,
        found_by: Sequence[str] | None = None,
    ):
        self._key = list(key)
        self._found_by = list(found_by or key)
        ensure_definition_unchanged(
            spark, folder, {"key": self._key, "found_by": self._found_by}
        )
        self.log = LoadLog(spark, folder)
        self._rewrite_every = rewrite_every

    def __len__(self) -> int:
        """Return the number of committed loads."""
        return len(self.log)

    def __contains__(self, load_id: str) -> bool:
        return load_id in self.log

    def require_in_step(self, load_id: str, downstream_log: LoadLog) -> None:
        """Reject a new load if an earlier one is committed here but not to ``downstream_log``."""
        if load_id not in self and len(self) != len(downstream_log):
            raise RuntimeError(
                f"the last load of {self.log.folder} must be added again first"
            )

    def rows(self) -> DataFrame:
        """Return the latest version of each row."""
        is_compacted = self._layout.first_part == len(self) - 1
        return (
            self._versions() if is_compacted else self._newest(self._versions())
        ).drop(PART_COLUMN, HASH_COLUMN)

    def rows_joined(self, lookup_df: DataFrame, lookup_bytes: int) -> DataFrame:
        """Inner join the current rows with ``lookup_df``, which must be unique on ``found_by``.

        The result includes the bucketing hash column, which must be kept when upserting these rows.
        """
        hashed_lookup_df = self._with_shards(lookup_df, self._layout).select(
            F.explode(
                F.expr("transform(sequence(0, _shards - 1), n -> _group ^ n)")
            ).alias(HASH_COLUMN),
            F.struct(*map(named, lookup_df.columns)).alias("_partner"),
        )
        versions_df = self._versions()
        matched_df = versions_df.join(
            self._beside_buckets(hashed_lookup_df, lookup_bytes), HASH_COLUMN
        )
        for name in self._found_by:
            # Spark would turn an equality filter into a join key and reshuffle the bucketed rows.
            matched_df = matched_df.filter(
                named(name).between(*[F.col("_partner")[name]] * 2)
            )
        lookup_cols = [
            F.col("_partner")[c].alias(c)
            for c in lookup_df.columns
            if c not in self._found_by
        ]
        return (
            self._newest(matched_df)
            .select(*map(named, versions_df.columns), *lookup_cols)
            .drop(PART_COLUMN)
        )

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows a load inserted or updated, with their values as of that load."""
        part = self.log.part_of(load_id)
        return (
            self.log.read("rows", [part])
            .filter(f"{PART_COLUMN} = {part}")
            .drop(PART_COLUMN, HASH_COLUMN)
        )

    def superseded_parts(self) -> list[str]:
        """List part folders superseded by compaction, oldest first. Only ``changes`` reads them."""
        return [self.log.path("rows", part) for part in range(self._layout.first_part)]

    def upsert(self, load_id: str, rows: DataFrame) -> None:
        """Insert or replace rows, which must be unique by key. Skips already committed loads."""
        if load_id not in self:
            hashed_df, layout = self._placed(rows)
            self._write(
                load_id, hashed_df.repartition(layout.buckets, HASH_COLUMN), layout
            )

    def merge(self, load_id: str, rows: DataFrame, /, **aggregations: Column) -> None:
        """Merge a load, pre-aggregated to a few rows per key, with the matching stored rows.

        ``aggregations`` maps each non-key column to an aggregate, usually built from
        ``incoming_value`` and ``stored_value``. Keys absent from the load are left unchanged.
        """
        if self._found_by != self._key:
            raise ValueError("a merge needs a table that is found by its whole key")
        if load_id in self:
            return
        hashed_df, layout = self._placed(rows)
        combined_df = hashed_df.withColumn("_is_new", F.lit(True)).repartition(
            layout.buckets, HASH_COLUMN
        )
        if len(self):
            size_bytes = (layout.rows - self._layout.rows) * BYTES_PER_HASH
            incoming_hashes_df = self._beside_buckets(
                hashed_df.select(HASH_COLUMN), size_bytes
            )
            stored_df = self._versions().join(
                incoming_hashes_df, HASH_COLUMN, "left_semi"
            )
            combined_df = combined_df.unionByName(
                stored_df.withColumn("_is_new", F.lit(False)), True
            )
        missing_cols = [
            name
            for name in (PART_COLUMN, *aggregations)
            if name not in combined_df.columns
        ]
        merged_df = (
            combined_df.withColumns(
                dict.fromkeys(missing_cols, F.lit(None).cast("int"))
            )
            .groupBy(HASH_COLUMN, *map(named, self._key))
            .agg(
                F.expr("bool_or(_is_new) AS _is_touched"),
                *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
            )
        )
        self._write(
            load_id, merged_df.filter("_is_touched").drop("_is_touched"), layout
        )

    @property
    def _layout(self) -> _Layout:
        return _Layout(**self.log.notes)

    def _placed(self, rows: DataFrame) -> tuple[DataFrame, _Layout]:
        """Checkpoint a load, add its bucketing hashes and return it with a layout sized to fit."""
        spark, layout = self.log.spark, self._layout
        rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
        layout = replace(layout, rows=layout.rows + metrics["rows"])
        if (
            required_buckets := choose_task_count(spark, layout.rows)
        ) >= 2 * layout.buckets:
            layout = replace(layout, buckets=required_buckets)
        if self._found_by != self._key and metrics["rows"] > ROWS_PER_SHARD:
            num_shards = F.ceil(F.count("*") / ROWS_PER_SHARD).alias("splits")
            hot_keys_df = (
                rows.groupBy(self._group_hash(rows))
                .agg(num_shards)
                .filter("splits > 1")
            )
            shard_counts = map(
                tuple, [*layout.shards, *collect_small(hot_keys_df, "busy keys")]
            )
            layout = replace(
                layout, shards=[*map(list, dict(sorted(shard_counts)).items())]
            )
        salt = F.pmod(F.xxhash64(*map(named, self._key)), "_shards")
        existing_hash_cols = [HASH_COLUMN] if HASH_COLUMN in rows.columns else []
        bucket_hash = F.coalesce(*existing_hash_cols, F.col("_group").bitwiseXOR(salt))
        hashed_df = self._with_shards(rows, layout).withColumn(HASH_COLUMN, bucket_hash)
        return hashed_df.drop("_group", "_shards"), layout

    def _group_hash(self, rows: DataFrame) -> Column:
        """Hash the join key, casting to the stored types first because hashes are type-dependent."""
        schema = self.log.schema("rows") if len(self) else rows.schema
        return F.xxhash64(
            *[named(name).cast(schema[name].dataType) for name in self._found_by]
        )

    def _with_shards(self, rows: DataFrame, layout: _Layout) -> DataFrame:
        hashed_df = rows.withColumn("_group", self._group_hash(rows))
        if not layout.shards:
            return hashed_df.withColumn("_shards", F.lit(1))
        shard_counts_df = create_small_df(
            self.log.spark, layout.shards, "_group bigint, _shards int"
        )
        return hashed_df.join(F.broadcast(shard_counts_df), "_group", "left").fillna(
            1, "_shards"
        )

    def _beside_buckets(self, rows: DataFrame, size: int) -> DataFrame:
        """Co-partition with the buckets, hinting a hash join to skip sorting if it fits in memory."""
        num_buckets = self._layout.buckets
        join_hint = (
            "shuffle_hash" if size <= num_buckets * MAX_HASH_TABLE_BYTES else "merge"
        )
        return rows.repartition(num_buckets, HASH_COLUMN).hint(join_hint)

    def _write(self, load_id: str, changes_df: DataFrame, layout: _Layout) -> None:
        versions_df = changes_df.withColumn(PART_COLUMN, F.lit(len(self)))
        previous_layout = self._layout
        needs_rebucketing = layout.buckets != previous_layout.buckets
        if len(self) and (
            needs_rebucketing
            or len(self) - previous_layout.first_part >= self._rewrite_every
        ):
            stored_df = self._versions()
            stored_df = (
                stored_df.repartition(layout.buckets, HASH_COLUMN)
                if needs_rebucketing
                else stored_df
            )
            versions_df = self._newest(versions_df.unionByName(stored_df))
            layout = replace(layout, first_part=len(self))
        self.log.write("rows", versions_df, layout.buckets)
        if len(self) and layout.first_part == len(self):
            layout = replace(layout, rows=self.log.read("rows", [len(self)]).count())
        self.log.record(load_id, {"rows": versions_df}, asdict(layout))

    def _versions(self) -> DataFrame:
        layout = self._layout
        return self.log.read(
            "rows", range(layout.first_part, len(self)), layout.buckets
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(HASH_COLUMN, *map(named, self._key)).orderBy(
            F.desc(PART_COLUMN)
        )
        ranked_df = versions_df.withColumn("_age", F.row_number().over(latest_first))
        return ranked_df.filter("_age = 1").drop("_age")
