"""Pack tokenized examples into training sequences using three-dimensional bin packing.

Each sequence has limits on tokens, segments and loss tokens. It is filled greedily with the pending
example whose demand vector has the largest dot product with the remaining capacity (Panigrahy
et al., 2011), so examples with long prompts tend to be packed with examples with long answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.functions.columns import named
from plumbline.llm.batches import slice_by_bytes
from plumbline.llm.rows import text_or_empty
from plumbline.llm.tokenization import (
    ID_TYPE,
    TEXT_BYTES_PER_BATCH,
    id_literal,
    constant_loss_mask,
    broadcast_encoder,
)

PIECE_SCHEMA = (
    "start long, length long, loss_tokens long, example_tokens long, sequence_id long, "
    "offset long, ids binary, loss_mask binary"
)
POOL_SIZE = 1024
_SEQUENCES_PER_BATCH = 128


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


class _Piece(NamedTuple):
    """The token range ``[start, end)`` of an example. ``ids`` and ``mask`` are stored unsliced."""

    example: object
    ids: np.ndarray
    mask: np.ndarray | None
    start: int
    end: int

    def demand(self) -> tuple[int, int, int]:
        length = self.end - self.start
        loss_tokens = (
            length
            if self.mask is None
            else np.count_nonzero(self.mask[self.start : self.end])
        )
        return length, 1, int(loss_tokens)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[_Piece, _Piece]:
        """Split into the longest prefix within both limits and the remainder."""
        split_idx = min(self.end, self.start + max_tokens)
        if self.mask is None:
            split_idx = min(split_idx, self.start + max_loss_tokens)
        elif (
            len(loss_offsets := np.flatnonzero(self.mask[self.start : split_idx]))
            > max_loss_tokens
        ):
            split_idx = self.start + int(loss_offsets[max_loss_tokens])
        return self._replace(end=split_idx), self._replace(start=split_idx)


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    loss_mask_column: str | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Return one row per packed piece: ``example`` id, example and sequence offsets, and token ids.

    A loss mask has one byte per token, with 0 excluding it from the loss. If the mask is absent or
    null, all tokens count. Only examples exceeding the limits are split, unless ``max_gap`` is set:
    then a sequence with more free tokens than that is filled with a prefix of a pending example.

    Each partition is packed independently, ``POOL_SIZE`` pieces at a time, so there is no shuffle
    and only its last sequence is underfilled for lack of examples. Sequence ids are unique but not
    consecutive. Ties go to the earlier row. Rows with null or duplicate ids are packed normally,
    rows with null or empty token ids produce no pieces, and other columns are ignored.
    """
    mask = named(loss_mask_column) if loss_mask_column else F.lit(None).cast("binary")
    df = examples.select(named(id_column), named(ids_column), mask).toDF(
        "example", "ids", "mask"
    )
    return _pack_partitions(df, iter, limits, max_gap)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the result as in ``pack_examples``.

    A null or empty text yields only ``end_id``. Texts are encoded lazily, so a task holds only a
    few megabytes of token ids.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary_file)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], TEXT_BYTES_PER_BATCH):
                ids = pc.binary_join_element_wise(
                    encoder.value.encode(texts), end_bytes, b""
                )
                example_ids = batch["example"][: len(texts)]
                batch = batch[len(texts) :]
                yield pa.record_batch(
                    {"example": example_ids, "ids": ids, "mask": pa.nulls(len(ids))}
                )
                pa.default_memory_pool().release_unused()

    df = docs.select(named(id_column), text_or_empty(text_column)).toDF(
        "example", "text"
    )
    return _pack_partitions(df, encode_batches, limits, max_gap)


def _pack_partitions(
    df: DataFrame, to_examples: Callable, limits: SequenceLimits, max_gap: int | None
) -> DataFrame:
    """Pack each partition. ``to_examples`` maps batches to ``example``, ``ids`` and ``mask``."""
    example_field = StructField("example", df.schema["example"].dataType)
    schema = StructType([example_field, *StructType.fromDDL(PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["part"][0].as_py()
        ):
            pending = _split_examples(to_examples(partition_batches), limits)
            sequences = enumerate(
                _pack_sequences(pending, limits, max_gap), partition_id << 32
            )
            while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
                rows = [
                    row
                    for sequence_id, pieces in chunk
                    for row in _placed(sequence_id, pieces)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    # Unlike the task index, this column distinguishes partitions even after a downstream coalesce.
    return df.withColumn("part", F.spark_partition_id()).mapInArrow(pack, schema)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``loss_mask`` and ordered ``segment_lengths``.

    A sequence gets loss-masked padding up to ``length``, unless its own length is a power of two.
    """
    mask = F.coalesce("loss_mask", constant_loss_mask(True, F.col("length")))
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", mask.alias("mask")))
    )
    num_tokens = F.sum("length")
    padding = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(length - num_tokens)
        .cast("int")
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), padding.alias("padding")
    )

    def concat_and_pad(field: str, pad_value: Column) -> Column:
        concatenated = F.aggregate(
            f"parts.{field}", F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        return F.concat(
            concatenated, F.unhex(F.repeat(F.hex(pad_value), F.col("padding")))
        )

    return sequences.select(
        "sequence_id",
        concat_and_pad("ids", id_literal(pad_id)).alias("ids"),
        concat_and_pad("mask", F.lit(b"\0")).alias("loss_mask"),
        F.col("parts.length").alias("segment_lengths"),
    )


def _split_examples(
    batches: Iterable[pa.RecordBatch], limits: SequenceLimits
) -> Iterator[_Piece]:
    """Yield examples as pieces, splitting any that would not fit in an empty sequence."""
    for batch in batches:
        for row in zip(batch["example"], batch["ids"], batch["mask"]):
            example, ids, mask = (value.as_py() for value in row)
            ids = np.frombuffer(ids or b"", ID_TYPE)
            if mask is not None and len(mask := np.frombuffer(mask, np.uint8)) != len(
                ids
            ):
                raise ValueError(
                    f"example {example} has {len(ids)} ids but a mask of {len(mask)}"
                )
            remainder = _Piece(example, ids, mask, 0, len(ids))
            while remainder.start < remainder.end:
                prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield prefix


def _pack_sequences(
    pieces: Iterator[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    """Pack one pool at a time, carrying each pool's last sequence over into the next."""
    carryover: list[_Piece] = []
    while new_pieces := list(islice(pieces, POOL_SIZE)):
        *completed, carryover = _pack_pool(carryover + new_pieces, limits, max_gap)
        yield from completed
    if carryover:
        yield carryover


def _pack_pool(
    pool: list[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pool], float).T.copy()
    # Normalize demand and remaining capacity by the limits; weight each dimension by mean demand.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            best_idx = (((weights * remaining) @ demands) * fits).argmax()
            if not fits[best_idx]:
                break
            sequence.append(pool[best_idx])
            remaining -= demands[:, best_idx]
            pending[best_idx] = False
        if (
            max_gap is not None
            and remaining[0] > max_gap
            and remaining[1]
            and pending.any()
        ):
            longest_idx = (demands[0] * pending).argmax()
            prefix, pool[longest_idx] = pool[longest_idx].cut(
                int(remaining[0]), int(remaining[2])
            )
            demands[:, longest_idx] = pool[longest_idx].demand()
            if prefix.start < prefix.end:
                sequence.append(prefix)
        yield sequence


def _placed(sequence_id: int, pieces: list[_Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        length, _, loss_tokens = piece.demand()
        ids = piece.ids[piece.start : piece.end].tobytes()
        mask = (
            None
            if piece.mask is None
            else piece.mask[piece.start : piece.end].tobytes()
        )
        example_fields = piece.example, piece.start, length, loss_tokens, len(piece.ids)
        yield *example_fields, sequence_id, offset, ids, mask
        offset += length
