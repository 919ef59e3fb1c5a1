"""Tests that token IDs match the tokenizer and packed sequences round-trip to their examples."""

import random
import sys
import zlib
from collections import defaultdict
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from plumbline.llm.reports import VOCABULARY_FILE, packed_documents, piece_digests
from plumbline.llm.tokenization import TextEncoder, build_instruction_examples
from tests.support import get_physical_plan, query

EXAMPLES_SCHEMA = "doc_id long, ids binary, loss_mask binary"
EDGE_CASE_STRINGS = [
    *" \n\t\x01\x1c\u00a0.,!'\u0301ΣİßK1中😀",
    "'s",
    "Word",
    "word",
    "<|endoftext|>",
]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def example(doc_id, prompt_len, response_len):
    return (
        doc_id,
        as_bytes(range(prompt_len + response_len)),
        bytes([0] * prompt_len + [1] * response_len),
    )


def group_into_sequences(segments):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert [segment.offset for segment in sequence] == [
            0,
            *accumulate(s.length for s in sequence[:-1]),
        ]
    return list(sequences.values())


@pytest.fixture(scope="module")
def tokenizer(vocabularies):
    return Tokenizer.from_file(f"{vocabularies}/{VOCABULARY_FILE}")


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoder(request, vocabularies):
    encoder = TextEncoder(Path(vocabularies, request.param).read_text())
    assert encoder.by_word == (request.param == VOCABULARY_FILE)
    return encoder


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_full_text_tokenization(encoder, texts):
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        as_bytes(encoding.ids) for encoding in expected
    ]


def test_letters_before_punctuation_match_full_text_tokenization(
    vocabularies, tokenizer
):
    encoder = TextEncoder(Path(vocabularies, VOCABULARY_FILE).read_text())
    characters = pa.array(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    letters = characters.filter(
        pc.match_substring_regex(characters, r"\pL")
    ).to_pylist()
    texts = [". ".join(batch) + "." for batch in batched(letters, 64)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        as_bytes(encoding.ids) for encoding in expected
    ]


def test_packing_pairs_prompt_heavy_with_response_heavy_examples(table):
    rows = [example(n, 45, 5) for n in range(4)] + [
        example(n, 5, 45) for n in range(4, 8)
    ]
    examples_df = table(EXAMPLES_SCHEMA, *rows).coalesce(1)
    segments = pack_examples(
        examples_df, SequenceLimits(100, 8, 50), loss_mask_column="loss_mask"
    ).collect()
    assert [
        sorted(s.loss_tokens for s in sequence)
        for sequence in group_into_sequences(segments)
    ] == [[5, 45]] * 4


@pytest.mark.parametrize("max_gap", [None, 0])
def test_packing_respects_limits_and_preserves_all_tokens(table, max_gap):
    rng = random.Random(3)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=40)
    rows = [
        example(n, rng.randrange(30), rng.choice([1, 5, 20, 90])) for n in range(2500)
    ]
    examples_df = table(
        EXAMPLES_SCHEMA, *rows, (-1, None, None), (-2, b"", b"")
    ).coalesce(2)
    packed_df = pack_examples(
        examples_df, limits, loss_mask_column="loss_mask", max_gap=max_gap
    )
    segments = packed_df.coalesce(1).collect()
    for sequence in group_into_sequences(segments):
        assert len(sequence) <= 4 and sum(segment.length for segment in sequence) <= 64
        assert sum(sum(segment.loss_mask) for segment in sequence) <= 40
    segments_by_example = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.example, segment.start)
    ):
        segments_by_example[segment.example].append(segment)
    assert rows == [
        (
            doc_id,
            b"".join(s.ids for s in example_segments),
            b"".join(s.loss_mask for s in example_segments),
        )
        for doc_id, example_segments in segments_by_example.items()
    ]
    if max_gap is None:
        assert all(
            len(segments_by_example[doc_id]) == 1
            for doc_id, _, mask in rows
            if sum(mask) <= 20
        )


def test_instruction_pairs_become_padded_sequences(table, vocabularies, tokenizer):
    synthetic_pairs = [(1, "say yes", "yes"), (2, None, None)]
    pairs_df = table("doc_id long, prompt string, response string", *synthetic_pairs)
    examples_df = build_instruction_examples(
        pairs_df.coalesce(1), f"{vocabularies}/{VOCABULARY_FILE}", end_id=2
    )
    segments_df = pack_examples(
        examples_df, SequenceLimits(8, 4, 8), loss_mask_column="loss_mask"
    )
    (sequence,) = assemble_sequences(segments_df, 8, pad_id=7).collect()
    assert sequence.ids == as_bytes(
        [*tokenizer.encode("say yes yes").ids, 2, 2, 7, 7, 7]
    )
    assert list(sequence.loss_mask) == [0, 0, 1, 1, 1, 0, 0, 0]
    assert sequence.segment_lengths == [4, 1]
    assert (
        len(
            assemble_sequences(segments_df.filter("offset = 0"), 8, pad_id=7)
            .first()
            .loss_mask
        )
        == 4
    )


def test_handles_edge_case_rows(odd_docs, tokenizer):
    docs_df = odd_docs("some words")
    expected_counts = defaultdict(int)
    packed_counts = defaultdict(int)
    for doc in docs_df.collect():
        expected_counts[doc.doc_id] += len(tokenizer.encode(doc.text or "").ids) + 1
    for segment in piece_digests(docs_df).collect():
        packed_counts[segment.doc_id] += segment.length
    assert (
        packed_counts == expected_counts and piece_digests(docs_df.limit(0)).isEmpty()
    )


def test_sample_packs_losslessly_with_low_padding_and_no_shuffle(
    spark, sample, tokenizer
):
    packed_df = packed_documents(spark, sample)
    assert "Exchange" not in get_physical_plan(packed_df)
    segments = packed_df.collect()
    packed_counts = defaultdict(int)
    docs = query("SELECT doc_id, text FROM documents", sample)
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in docs
    }
    for segment in sorted(segments):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        packed_counts[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[segment.start : packed_counts[segment.doc_id]])
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = sorted(
        sum(segment.length for segment in sequence)
        for sequence in group_into_sequences(segments)
    )
    assert 4092 <= lengths[1] and lengths[-1] == 4096
