"""Near-duplicate detection using SimHash fingerprints and connected components."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm.covering import find_near_duplicate_edges
from plumbline.llm.rows import document_key, text_or_empty
from plumbline.operators.graph import connected_components
from plumbline.operators.joins import lookup_join
from plumbline.runtime import checkpoint

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, data in enumerate(texts):
            bits[row] = _simhash_bits(data.as_py().lower().split(), shingle_words)
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return simhash(text.cast("binary"))


def _simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``group_size`` of each input row.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``, and all
    such edges are found. Each group is a connected component, identified by its smallest id. Only
    distinct fingerprints are compared, so exact duplicates add no comparisons.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows
    each produce an output row. Rows with null ids are grouped too, but ``component_id`` is null
    only if every id in the group is null. Other columns are ignored.
    """
    members = _assign_groups(docs, id_column, text_column, shingle_words, max_distance)
    groups = members.groupBy("root").agg(
        F.min("key.id").alias("first"), F.count("*").alias("size")
    )
    return lookup_join(members, groups.filter("size > 1"), ["root"], "left").select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.coalesce("first", "key.id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one full row with the smallest id in each group.

    See ``find_near_duplicate_groups`` for how groups are formed.
    """
    members = _assign_groups(docs, id_column, text_column, shingle_words, max_distance)
    min_key = F.min(F.struct(F.isnull("key.id"), "key"))["key"]
    canonical_keys = members.groupBy("root").agg(min_key.alias("key"))
    key = document_key(id_column, text_column)
    keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("key"))
    # Duplicate rows are dropped before the only shuffle of the texts, which the join then reuses.
    deduped = keyed_docs.dropDuplicates(["key"]).join(
        canonical_keys.hint("merge"), "key", "left_semi"
    )
    return deduped.select("row.*")


def _assign_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and the ``root`` fingerprint of its group."""
    fingerprints = checkpoint(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            fingerprint(text_or_empty(text_column), shingle_words).alias("fingerprint"),
        )
    )
    edges = find_near_duplicate_edges(
        checkpoint(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).selectExpr("node AS fingerprint", "root")
    members = lookup_join(fingerprints, components, ["fingerprint"], "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))
