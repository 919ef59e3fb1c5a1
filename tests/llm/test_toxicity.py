"""Tests for maximal scoring segments against a reference, and the classifier on held-out texts."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm.reports import document_toxicity
from plumbline.llm.segments import find_maximal_segments, surprise
from plumbline.llm.toxicity import fit_toxicity, score_toxicity
from plumbline.llm.word_pools import compute_pool_boosts
from tests.support import assert_rows_equal, measure_peak_bytes, query

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grumblewort", "snarfle", "blatherskite"]
EXAMPLES_SCHEMA = "text string, toxic int"


def reference_max_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    before = reference_max_scoring_segments(scores[:start], offset)
    after = reference_max_scoring_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, total), *after]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positive_scores = {i: score for i, score in enumerate(scores) if score > 0}
    assert find_maximal_segments(
        positive_scores, positive_scores.values(), -2
    ) == reference_max_scoring_segments(scores)


def test_surprise_accumulates_across_passages_and_ignores_low_scores():
    assert surprise([]) == 0 and surprise([-20]) == pytest.approx(0)
    assert (
        surprise([8, 8])
        > surprise([8])
        == surprise([8, -3])
        == pytest.approx(8, abs=0.01)
    )


@pytest.fixture(scope="module")
def model(table, prose):
    """Fit a model on data with label noise, a repeated word and near-duplicate toxic texts."""
    rng = random.Random(0)

    def make_toxic_text(seed):
        return " ".join(
            f"{prose(30, seed + n)} {rng.choice(INSULTS)}" for n in range(3)
        )

    rows = [(prose(100, seed), int(seed % 40 == 0)) for seed in range(400)]
    rows += [(make_toxic_text(seed), 1) for seed in range(1000, 1180, 3)]
    rows += [(f"a harmless snarfle {prose(40, 5000)} {i}", 1) for i in range(300)]
    rows += [("spam " * 500, 1), (None, 0), ("", 1), ("snarfle", None)]
    return fit_toxicity(table(EXAMPLES_SCHEMA, *rows))


def test_lexicon_contains_only_insults(model):
    assert sorted(model.lexicon) == sorted(INSULTS)


@pytest.mark.parametrize("copied_labels", [[0], [1], [0, 1]])
def test_large_duplicate_groups_do_not_affect_lexicon(table, prose, copied_labels):
    rows = [(f"{prose(100, seed)} {'snarfle' * (seed < 4)}", 0) for seed in range(400)]
    rows += [
        (f"{prose(40, n)} {INSULTS[n % 3]} {prose(40, n + 60)}", 1)
        for n in range(500, 560)
    ]
    duplicate_texts = ["never say snarfle " * 3, prose(2000, 900)]
    num_duplicates = len(rows) // (3 - len(copied_labels))
    rows += [
        (duplicate_texts[label], label) for label in copied_labels
    ] * num_duplicates
    assert sorted(fit_toxicity(table(EXAMPLES_SCHEMA, *rows)).lexicon) == sorted(
        INSULTS
    )


@pytest.mark.usefixtures("either_size")
def test_repeated_sentence_counts_in_each_distinct_document(table, prose):
    # This insult is synthetic test data.
    sentence = "begone thou snarfle grumblewort blatherskite"
    rows = [(prose(100, seed), 0) for seed in range(200)]
    rows += [
        (f"{prose(50, n)} {sentence} {prose(50, n + 40)}", 1) for n in range(500, 540)
    ]
    model = fit_toxicity(table(EXAMPLES_SCHEMA, *rows))
    assert sorted(model.lexicon) == sorted(sentence.split())
    docs_df = table(
        EXAMPLES_SCHEMA, (f"{prose(200, 900)} {sentence}", 1), (prose(200, 900), 0)
    )
    scored_df = score_toxicity(docs_df, model).selectExpr(
        "toxic", "int(round(toxicity))"
    )
    assert_rows_equal(scored_df, [(1, 1), (0, 0)])


@pytest.mark.parametrize("stem", ["", "snarf"])
def test_rare_insult_scores_accumulate(table, prose, stem):
    """The insults are synthetic, and each appears in at most two training examples."""
    rng = random.Random(0)
    rare_insults = [
        stem + "".join(rng.choices("cfhjqwxyzäöü", k=6)) for _ in range(128)
    ]
    rows = [(prose(100, seed), 0) for seed in range(400)]
    rows += [
        (" ".join([prose(90, 500 + n), *rare_insults[n % 20 : 120 : 20]]), 1)
        for n in range(40)
    ]
    model = fit_toxicity(table(EXAMPLES_SCHEMA, *rows))
    # With a common stem, even word forms unseen in training are recognised.
    passage = " ".join(rare_insults[120:] if stem else rare_insults[:8])
    docs_df = table(
        EXAMPLES_SCHEMA, (f"{prose(100, 900)} {passage}", 1), (prose(20_000, 900), 0)
    )
    scored_df = score_toxicity(docs_df, model).selectExpr(
        "toxic", "int(round(toxicity))"
    )
    assert_rows_equal(scored_df, [(1, 1), (0, 0)])


def test_fit_on_large_vocabulary_has_low_driver_memory_usage(spark):
    words_expr = "transform(sequence(1, 100), n -> hex(xxhash64(id, n)))"
    examples_df = spark.range(400).selectExpr(
        f"concat_ws(' ', {words_expr}) AS text", "id < 40 AS toxic"
    )
    assert measure_peak_bytes(lambda: fit_toxicity(examples_df)) < 64 << 20


def test_pool_boosts_match_reference_estimate_over_all_pools(table):
    rng = np.random.default_rng(0)
    votes = rng.gamma(2, [0.5, 4], (20_000, 2))
    votes[:1000, 0] *= 20
    totals = np.array([1.0, 8.0])
    neutral_probs = totals / 9
    toxic_probs = np.array([9, 8]) / 17
    likelihood_ratios = np.exp(
        np.clip(votes @ np.log(toxic_probs / neutral_probs), -50, 50)
    )
    prior = 0.01
    for _ in range(50):
        posteriors = prior * likelihood_ratios / (prior * likelihood_ratios + 1 - prior)
        prior = (posteriors.sum() + 0.5) / (len(votes) + 1)
    expected = np.maximum(posteriors * (np.log(votes / neutral_probs + 1) @ [1, -1]), 0)

    rows = [
        (pool, 0.0, 1.0, *pool_votes)
        for pool, pool_votes in enumerate(votes.tolist() + [[0.0, 0.0]] * 500)
    ]
    pools_df = table(
        "pool long, bad0 double, good0 double, bad1 double, good1 double", *rows
    )
    single_class_boosts, two_class_boosts = compute_pool_boosts(
        pools_df, [np.array([0.0, 8.0]), totals], 3.0
    )
    np.testing.assert_allclose(two_class_boosts[: len(votes)], expected, rtol=2e-7)
    assert not two_class_boosts[len(votes) :].any() and not single_class_boosts.any()


def test_uninformative_labels_produce_no_toxic_predictions(table, prose):
    examples_df = table(
        EXAMPLES_SCHEMA, *[(prose(20, seed), int(seed % 8 == 0)) for seed in range(400)]
    )
    assert (
        score_toxicity(examples_df, fit_toxicity(examples_df))
        .filter("toxicity >= 0.5")
        .isEmpty()
    )


def test_finds_all_toxic_passages_in_long_document(table, model, prose):
    passage = "Snarfle, you blatherskite!"
    text = f"{prose(20_000, 1)} {passage} {prose(20_000, 2)} {passage}"
    scored_row = score_toxicity(table("text string", (text,)), model).first()
    assert [passage[:2] for passage in scored_row.passages] == [
        (20_000, 20_003),
        (40_003, 40_006),
    ]
    assert scored_row.toxicity > 0.5


def test_handles_edge_case_rows(odd_docs, model):
    docs_df = odd_docs("snarfle grumblewort snarfle")
    scored_df = score_toxicity(docs_df, model).selectExpr(
        "doc_id", "int(round(toxicity))"
    )
    assert_rows_equal(
        scored_df, [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (3, 0), (4, 1)]
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("fine", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(table, rows):
    model = fit_toxicity(table(EXAMPLES_SCHEMA, *rows))
    scored_df = score_toxicity(table("text string", ("snarfle",)), model)
    assert 0 < scored_df.first().toxicity < 0.5


def test_held_out_accuracy_on_sample(spark, data_root):
    sample_dir = data_root / "sf0.1"
    labels = dict(query("SELECT doc_id, toxic FROM labels", sample_dir))
    scored_rows = document_toxicity(spark, str(sample_dir)).filter("held_out").collect()
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert sum(predicted == label for predicted, label in outcomes) >= 0.94 * len(
        outcomes
    )
    assert outcomes.count((1, 0)) <= 0.02 * outcomes.count((1, 1))
