"""Language identification using prediction by partial matching (PPM) over UTF-8 bytes.

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (method C, with exclusion).
Counts are fixed after training, and a text is assigned the language with the shortest code length.

Each node is packed into one integer: the context bytes, then the next byte in the lowest position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.llm.batches import broadcast_model
from plumbline.llm.rows import text_or_empty, with_struct_fields
from plumbline.operators.joins import lookup_join
from plumbline.runtime import checkpoint

UNDETERMINED = "und"
MAX_ORDER = 6
RESULT_SCHEMA = "language string, language_score double, bits_per_byte double"
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_BOUNDARY = 0xFF
_BYTES_AT_ONCE = 1 << 21


class _Level(NamedTuple):
    """The nodes and contexts of one order, with node and escape code lengths in bits."""

    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Code lengths for one language, with one level per context order starting at 0."""

    levels: list[_Level]
    unseen_bits: float

    @classmethod
    def from_counts(
        cls,
        orders: np.ndarray,
        nodes: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
    ) -> ContextTree:
        """Build a tree from node counts. ``nodes`` must include every suffix of each node.

        A context's total is its count plus its number of distinct next bytes, both before pruning.
        Retained nodes therefore keep their probabilities, and pruned counts go to the escape.

        After an escape, the context's next bytes are excluded from the next shorter context. This
        scales its remaining probabilities by a common factor, which is included in the escape cost.
        """
        levels, prev_probs = [], None
        for order in range(orders.max() + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(nodes[indices])]
            keys = nodes[indices]
            node_counts = counts[indices]
            contexts, starts, num_symbols = np.unique(
                keys >> 8, return_index=True, return_counts=True
            )
            totals = context_totals[indices][starts]
            escape_probs = (totals - np.add.reduceat(node_counts, starts)) / totals
            if prev_probs is not None:
                suffix_indices = np.searchsorted(
                    levels[-1].nodes, keys & _byte_mask(order)
                )
                excluded_mass = np.add.reduceat(prev_probs[suffix_indices], starts)
                escape_probs /= 1 - excluded_mass
            prev_probs = node_counts / np.repeat(totals, num_symbols)
            levels.append(
                _Level(keys, -np.log2(prev_probs), contexts, -np.log2(escape_probs))
            )
        return cls(levels, float(np.log2(256 - len(levels[0].nodes))))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            keys = ngrams[pending] & _byte_mask(order + 1)
            has_node, indices = _search_sorted(level.nodes, keys)
            bits[pending[has_node]] += level.node_bits[indices]
            pending = pending[~has_node]
            has_context, indices = _search_sorted(level.contexts, keys[~has_node] >> 8)
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += self.unseen_bits
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, in alphabetical order, for contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each binary text, with one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, first_row, starts in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            valid_indices = np.flatnonzero((distinct & 0xFF) != _BOUNDARY)
            valid_indices = valid_indices[np.argsort(distinct[valid_indices])]
            bits = np.zeros(len(distinct))
            rows = slice(first_row, first_row + len(starts))
            for column, tree in enumerate(self.trees.values()):
                bits[valid_indices] = tree.bits(distinct[valid_indices])
                lengths[rows, column] += np.add.reduceat(bits[inverse], starts)
        return lengths


def fit_language_model(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    order: int = 4,
    max_nodes: int = 1_000_000,
) -> LanguageModel:
    """Fit a PPM model by counting every example byte in contexts of up to ``order`` bytes.

    ``max_nodes`` limits the model size and is split evenly across languages. A language over its
    budget has its rarest contexts pruned and backs off to shorter ones. Rows with a null language
    or a null or empty text are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    language = named(language_column).cast("string")
    text = text_or_empty(text_column).cast("binary")
    texts = examples.select(language.alias("language"), text.alias("text")).dropna()
    context_window = Window.partitionBy("language", "depth", F.shiftright("node", 8))
    nodes = checkpoint(
        texts.mapInArrow(
            partial(_count_ngrams, order=order), "language string, gram long, n long"
        )
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", f"explode(sequence(0, {order})) AS depth")
        .groupBy(
            "language",
            "depth",
            F.expr("gram & (shiftleft(256L, 8 * depth) - 1) AS node"),
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum(F.col("n") + 1).over(context_window))
    )
    retained_nodes = (
        _prune_nodes(nodes, max_nodes)
        .select("language", "depth", "node", "n", "total")
        .toArrow()
    )
    trees = {}
    for name in sorted(retained_nodes["language"].unique().to_pylist()):
        language_nodes = retained_nodes.filter(pc.field("language") == name)
        trees[name] = ContextTree.from_counts(
            *(column.to_numpy() for column in language_nodes.columns[1:])
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted ``language``, its posterior ``language_score`` and ``bits_per_byte``.

    Each text is scored in full, without a shuffle. Ties are broken alphabetically. If the text is
    null or has no letters, or the model is empty, the result is ``und`` with a score of 0 and null
    ``bits_per_byte``. Input columns are preserved unless an output column has the same name.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(RESULT_SCHEMA)
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        model = model_broadcast.value
        lengths = (
            model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        )
        is_identified = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
        min_lengths = lengths.min(axis=1)
        num_bytes = pc.binary_length(texts).to_numpy()
        labels = pa.array([UNDETERMINED, *model.trees])
        columns = {
            "language": labels.take(
                np.where(is_identified, lengths.argmin(axis=1) + 1, 0)
            ),
            "language_score": is_identified
            / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits_per_byte": pa.array(
                min_lengths / np.maximum(num_bytes, 1), mask=~is_identified
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    text = text_or_empty(text_column)
    return with_struct_fields(
        docs, identify(text.cast("binary"), text.rlike(r"\p{L}")), RESULT_SCHEMA
    )


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's unigrams and the most frequent nodes that fit within its budget.

    A suffix is at least as frequent as its node, so the retained nodes still form a tree.
    """
    languages = nodes.select("language").distinct().count()
    node_budget = max_nodes // max(languages, 1) - 256
    if node_budget < 0:
        raise ValueError(f"{max_nodes} nodes are too few for {languages} languages")
    # Log-scale bucketing gives at most about 1,000 bands per language, regardless of the counts.
    banded_nodes = nodes.withColumn("band", F.floor(16 * F.log2("n")))
    running_total = F.sum("count").over(
        Window.partitionBy("language").orderBy(F.desc("band"))
    )
    bands = (
        banded_nodes.groupBy("language", "band")
        .count()
        .withColumn("so_far", running_total)
    )
    return lookup_join(banded_nodes, bands, ["language", "band"]).filter(
        f"so_far <= {node_budget} OR depth = 0"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for ngrams, _, _ in _iter_ngram_blocks(texts, order):
                distinct, counts = (
                    field.to_numpy() for field in pc.value_counts(ngrams).flatten()
                )
                is_valid = (distinct & 0xFF) != _BOUNDARY
                columns = [
                    pa.repeat(language, int(is_valid.sum())),
                    distinct[is_valid],
                    counts[is_valid],
                ]
                yield pa.record_batch(columns, names=["language", "gram", "n"])


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield blocks of packed n-grams of ``order + 1`` bytes. A text may span several blocks.

    Each tuple holds the n-grams, the index of the first row, and each row's offset in the block.
    """
    if not len(texts):
        return
    padding, separator = (pa.scalar(bytes([_BOUNDARY] * n), texts.type) for n in (8, 0))
    padded = pc.binary_join_element_wise(padding, texts, separator)
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)]
    )
    byte_windows = np.ndarray(
        (offsets[-1] - 7,), ">i8", padded.buffers()[2], strides=(1,)
    )
    for start in range(0, len(byte_windows), _BYTES_AT_ONCE):
        ngrams = byte_windows[start : start + _BYTES_AT_ONCE] & _byte_mask(order + 1)
        first, end = np.searchsorted(offsets, [start + 1, start + len(ngrams)])
        yield ngrams, first - 1, np.maximum(offsets[first - 1 : end] - start, 0)


def _byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted array, and their indices in that array."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    found = sorted_values[indices] == keys
    return found, indices[found]
