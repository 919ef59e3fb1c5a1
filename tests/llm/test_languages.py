"""Tests for language identification, using a reference PPM coder and held-out documents."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import languages
from plumbline.llm.languages import fit_language_model, identify_languages
from plumbline.llm.reports import document_languages
from tests.support import assert_rows_equal, query

EXAMPLES_SCHEMA = "lang string, text string"
TEXTS_BY_LANGUAGE = {
    "de": ["die Katze saß auf der Matte", "über den Fluss und durch die Wälder", "ja"],
    "en": [
        "the cat sat on the mat",
        "over the river and through the woods",
        "the the the",
    ],
}


def reference_code_length(training_texts, text, order):
    def iter_contexts(text):
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    counts = defaultdict(Counter)
    for example in training_texts:
        for contexts, byte in iter_contexts(example):
            for context in contexts:
                counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for symbol_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            ) + len(symbol_counts)
            bits -= log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(table):
    rows = [
        (language, text)
        for language, texts in TEXTS_BY_LANGUAGE.items()
        for text in texts
    ]
    return table(EXAMPLES_SCHEMA, *rows, (None, "zzz"), ("fr", None), ("fr", ""))


@pytest.mark.parametrize("order, bytes_at_once", [(0, 1000), (2, 1), (4, 7), (6, 1000)])
def test_code_lengths_match_reference(examples, monkeypatch, order, bytes_at_once):
    model = fit_language_model(examples, order=order)
    monkeypatch.setattr(languages, "_BYTES_AT_ONCE", bytes_at_once)
    texts = ["", "the river cat", "", "die Wälder 中", "q", ""]
    expected = [
        [
            reference_code_length(training_texts, text, order)
            for training_texts in TEXTS_BY_LANGUAGE.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts, pa.binary())) == pytest.approx(
        np.array(expected)
    )


def test_pruned_tree_respects_max_nodes_and_stays_normalized(table, prose):
    model = fit_language_model(
        table(EXAMPLES_SCHEMA, ("xx", prose(5000))), max_nodes=2000
    )
    tree = model.trees["xx"]
    assert 500 < sum(len(level.nodes) for level in tree.levels) <= 2000
    for context in (b"a ba", b"zzzz", b"kilo"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_nodes(table, prose):
    training_df = table(EXAMPLES_SCHEMA, ("xx", prose(5000)))
    full_tree, pruned_tree = (
        fit_language_model(training_df, max_nodes=n).trees["xx"]
        for n in (100_000, 2000)
    )
    assert sum(len(level.nodes) for level in full_tree.levels) > 2000
    for full_level, pruned_level in zip(full_tree.levels, pruned_tree.levels):
        assert pruned_level.node_bits == pytest.approx(
            full_level.node_bits[np.isin(full_level.nodes, pruned_level.nodes)]
        )


def test_handles_edge_case_rows(table, examples, odd_docs):
    model = fit_language_model(examples)
    docs_df = odd_docs("durch die Wälder")
    rows = identify_languages(docs_df, model).collect()
    assert [row.language for row in rows[:5]] == ["und", "und", "de", "de", "de"]
    assert all(
        row.language in TEXTS_BY_LANGUAGE and 0.5 <= row.language_score <= 1
        for row in rows[2:]
    )
    assert identify_languages(docs_df.limit(0), model).isEmpty()
    digits_df = table("text string", ("12 + 3",))
    assert_rows_equal(
        identify_languages(digits_df, model), [("12 + 3", "und", 0.0, None)]
    )


def test_handles_ties_and_empty_models(table):
    docs_df = table("text string", ("ab",))
    tied_df = table(EXAMPLES_SCHEMA, ("y", "ab"), ("x", "ab"))
    for training_df, expected in [
        (tied_df, ("x", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ]:
        assert (
            identify_languages(docs_df, fit_language_model(training_df)).first()[1:3]
            == expected
        )


def test_held_out_accuracy_on_sample_data(spark, sample):
    true_labels = dict(query("SELECT doc_id, lang FROM documents", sample))
    rows = document_languages(spark, sample).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in rows)
        >= 0.97 * len(rows)
        > 100
    )
