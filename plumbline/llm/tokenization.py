"""Text tokenization into binary columns of little-endian unsigned 32-bit token ids."""

from __future__ import annotations

from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from plumbline.llm.batches import broadcast_model, slice_by_bytes
from plumbline.llm.rows import text_or_empty

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 3 << 20
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 64
_SEPARATOR = "\x01"
# Match only after a lowercase letter: other letters, such as İ, can end in a combining mark
# after normalization, which the tokenizer groups with the punctuation.
_TRAILING_PUNCTUATION = r"(\p{Ll})([.,:;!?])$"
_PROBE_TEXT = "It's  two Words,\nthree words.\tÉté 12 x?!"


class TextEncoder:
    """Encodes text to the same ids as a ``tokenizers`` tokenizer, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes each word
    independently. In that case each distinct word is encoded once and cached, which is several
    times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix:
            word_end_ids = [
                token_id for token, token_id in vocab.items() if token.endswith(suffix)
            ]
            self.ends_word[word_end_ids] = True
        probe = pa.array([_PROBE_TEXT])
        self.by_word = bool(suffix) and self._word_by_word(probe).equals(
            self._each(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must not be null."""
        encode = self._word_by_word if self.by_word else self._each
        batches = slice_by_bytes(texts.cast(pa.string()), TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays([encode(batch) for batch in batches])

    def _each(self, texts: pa.Array) -> pa.Array:
        ids = (
            np.array(_encode_text(self.tokenizer, text.as_py()), ID_TYPE).tobytes()
            for text in texts
        )
        return pa.array(ids, pa.binary())

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            spaced = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2")
            return _encode_by_parts(spaced, self._remembered)

        return _encode_by_parts(texts, split_punctuation_and_encode)

    def _remembered(self, words: pa.Array) -> pa.Array:
        words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        num_cached = len(self.words)
        merged = pc.dictionary_encode(pa.concat_arrays([self.words, words]))
        ids = pa.concat_arrays(
            [self.word_ids, self._new_words(merged.dictionary[num_cached:])]
        )
        self.words, self.word_ids = (
            merged.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(merged.indices[num_cached:])

    def _new_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        encoded = [
            self._other_words(words.filter(~is_alpha)),
            self._plain_words(words.filter(is_alpha)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_alpha, stable=True))
        )

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """Encode ASCII alphabetic words, each of which has exactly one end-of-word token.

        These words can skip normalization, which otherwise dominates the encoding time.
        """
        minimal_tokenizer = Tokenizer(self.tokenizer.model)
        minimal_tokenizer.pre_tokenizer = WhitespaceSplit()
        ids = _encode_words(minimal_tokenizer, words, " ")
        end_offsets = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            _cut(ids, end_offsets)
            if len(end_offsets) == len(words)
            else self._each(words)
        )

    def _other_words(self, words: pa.Array) -> pa.Array:
        """Encode words joined by a separator, or individually if any word contains it."""
        ids = _encode_words(self.tokenizer, words, f" {_SEPARATOR} ")
        separators = np.flatnonzero(
            np.isin(ids, _encode_text(self.tokenizer, _SEPARATOR))
        )
        if len(separators) != len(words):
            return self._each(words)
        return _cut(np.delete(ids, separators), separators - np.arange(len(words)))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: pa.Array, delimiter: str) -> np.ndarray:
    batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
    lines = (delimiter.join(batch) + delimiter for batch in batches)
    return np.fromiter(
        chain.from_iterable(_encode_text(tokenizer, line) for line in lines), ID_TYPE
    )


def _cut(ids: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    byte_offsets = (np.concatenate([[0], end_offsets]) * ID_TYPE.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )


def _encode_by_parts(texts: pa.Array, encode) -> pa.Array:
    """Split on whitespace, encode each distinct part once, and concatenate the ids per text."""
    parts = pc.ascii_split_whitespace(texts)
    distinct = pc.dictionary_encode(parts.values)
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), pa.scalar(b""))


def broadcast_encoder(spark: SparkSession, vocabulary_file: str) -> Broadcast:
    """Load a ``TextEncoder`` from a file on the driver and broadcast it.

    Python workers reuse broadcast values across tasks, so the word cache is reused too.
    """
    return broadcast_model(spark, TextEncoder(Path(vocabulary_file).read_text("utf-8")))


def token_ids(encoder: Broadcast, text: Column) -> Column:
    """Return the token ids of a non-null text column."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    return encode(text)


def build_instruction_examples(
    pairs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    prompt_column: str = "prompt",
    response_column: str = "response",
) -> DataFrame:
    """Add ``ids`` (prompt, response, ``end_id``) and a ``loss_mask`` that excludes the prompt."""
    encoder = broadcast_encoder(pairs.sparkSession, vocabulary_file)
    prompt, response = (
        token_ids(encoder, text_or_empty(c)) for c in (prompt_column, response_column)
    )
    target = F.concat(response, id_literal(end_id))
    mask = F.concat(
        constant_loss_mask(False, token_count(prompt)),
        constant_loss_mask(True, token_count(target)),
    )
    return pairs.withColumns({"ids": F.concat(prompt, target), "loss_mask": mask})


def constant_loss_mask(include_in_loss: bool, num_tokens: Column) -> Column:
    """Return a loss mask of ``num_tokens`` bytes: all 1 if ``include_in_loss``, otherwise all 0."""
    return F.unhex(
        F.repeat(F.lit("01" if include_in_loss else "00"), num_tokens.cast("int"))
    )


def id_literal(token_id: int) -> Column:
    return F.lit(np.array([token_id], ID_TYPE).tobytes())


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("int")
