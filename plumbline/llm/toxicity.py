"""Toxic passage detection using maximal scoring segments of token log-odds.

A passage is detected regardless of how much clean text surrounds it. Its significance comes from
the extreme value distribution of local scores, which corrects for the score that a text of the
same length would reach by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from math import exp, expm1, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from plumbline.functions.columns import named
from plumbline.llm.batches import broadcast_model
from plumbline.llm.covering import find_near_duplicate_edges
from plumbline.llm.rows import text_or_empty
from plumbline.llm.segments import find_maximal_segments, surprise
from plumbline.llm.simhash import fingerprint
from plumbline.llm.word_pools import compute_pool_boosts, sum_votes_by_pool, word_boosts
from plumbline.operators.graph import connected_components
from plumbline.operators.joins import lookup_join
from plumbline.runtime import checkpoint, collect_small, run_in_parallel

_SCAN_SCHEMA = (
    "surprise double, "
    "passages array<struct<first_token: long, end_token: long, log_odds: double, e_value: double>>"
)
_MIN_DOCUMENTS = 3
_NEAR_DUPLICATE_DISTANCE = 3
_FOLDS = 4
_LABELS = {"bad": "toxic", "good": "NOT toxic"}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with ``log_odds`` for ``lexicon`` tokens and ``boosts`` for word pools.

    An out-of-lexicon token scores ``background`` plus the highest boost of its pools, if that is
    positive. Tokens associated with clean text all score ``background``.

    Scores are log-likelihood ratios, so a clean text of ``n`` tokens is expected to have
    ``k * n * exp(-s)`` segments that score at least ``s`` (Karlin and Altschul, 1990). ``slope``
    and ``intercept`` map a text's surprise (negative log p-value) to the probability that it is
    labelled toxic.
    """

    lexicon: list[str]
    log_odds: np.ndarray
    boosts: np.ndarray
    background: float
    k: float
    slope: float = 0.0
    intercept: float = -5.0


class _Evidence(NamedTuple):
    lexicon: list
    totals: np.ndarray
    boosts: np.ndarray


def tokens(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Passage offsets index into this array."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fit_toxicity(
    examples: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    prior_tokens: float = 1000.0,
    min_ratio: float = 3.0,
    max_false_positives: float = 0.25,
    max_lexicon_size: int = 100_000,
) -> ToxicityModel:
    """Fit a model on all labelled examples (1 or true is toxic), treating null texts as empty.

    A token is added to the lexicon if it is at least ``min_ratio`` times as frequent in toxic
    texts, and significant enough that at most ``max_false_positives`` tokens are expected to
    qualify by chance. Only the ``max_lexicon_size`` most significant tokens are kept. Rates are
    posterior means under a Dirichlet prior of 0.5 pseudocounts per token plus ``prior_tokens``
    pseudocounts at the pooled rates. All other tokens, however rare, get shrunken log-odds from
    their word pools. Calibration uses out-of-fold scores for every example, so the scoring model
    has seen neither the example nor its duplicates.

    Each group of exact or near duplicates has a total weight of 1 per label, as does each unique
    text. Unless both labels are present, the lexicon is empty and all texts get the same score.
    """
    is_toxic = named(label_column).cast("int") != 0
    labelled = _with_sample_weights(
        examples.select(
            text_or_empty(text_column).alias("text"), is_toxic.alias("toxic")
        ).dropna()
    ).withColumn("fold", F.pmod(F.xxhash64("root"), F.lit(_FOLDS)))
    conditions = {
        f"{name}{fold}": f"fold = {fold} AND {label}"
        for fold in range(_FOLDS)
        for name, label in _LABELS.items()
    }
    token_counts = _count_token_votes(labelled, conditions)
    evidence = _compute_fold_evidence(
        token_counts, min_ratio, max_false_positives, max_lexicon_size
    )
    clean_histogram = _clean_boost_histogram(token_counts, evidence[1:])
    model, *fold_models = (
        _build_log_odds_model(stats, clean_histogram, prior_tokens)
        for stats in evidence
    )
    histogram = _surprise_histogram(labelled, fold_models)
    return (
        replace(model, **_fit_platt_scaling(*histogram.T)) if len(histogram) else model
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    max_e_value: float = 0.05,
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and the ``passages`` with E-value <= ``max_e_value``.

    Each row is scored independently on its full text, without a shuffle. Null and empty texts score
    the same as texts with no toxic tokens. Other columns are preserved, but existing ``toxicity``
    and ``passages`` columns are overwritten.
    """
    scan = _scan_toxicity(docs, model, text_or_empty(text_column), max_e_value)
    logit = model.intercept + model.slope * F.log1p(scan["surprise"])
    return docs.withColumns(
        {"toxicity": 1 / (1 + F.exp(-logit)), "passages": scan["passages"]}
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add each example's near-duplicate group ``root`` and its sample ``weight``.

    For each label, a total weight of 1 is split evenly across a group's distinct texts, and each
    text's weight is split evenly across its exact duplicates.
    """
    hash_columns = {
        "digest": F.xxhash64("text"),
        "fingerprint": fingerprint(F.col("text")),
    }
    hashed = checkpoint(examples.withColumns(hash_columns))
    text_counts = checkpoint(hashed.groupBy("digest", "fingerprint", "toxic").count())
    edges = find_near_duplicate_edges(
        checkpoint(text_counts.select("fingerprint").distinct()),
        _NEAR_DUPLICATE_DISTANCE,
    )
    components = connected_components(edges).selectExpr("node AS fingerprint", "root")
    root = F.coalesce("root", "fingerprint").alias("root")
    members = lookup_join(text_counts, components, ["fingerprint"], "left").withColumn(
        "root", root
    )
    groups = (
        members.groupBy("root", "toxic")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicate_weights = (
        lookup_join(members, groups, ["root", "toxic"], "left")
        .withColumn("weight", F.expr("1 / (count * coalesce(size, 1))"))
        .where("weight < 1 OR root != fingerprint")
        .select("digest", "toxic", "root", "weight")
    )
    weighted = lookup_join(hashed, duplicate_weights, ["digest", "toxic"], "left")
    return weighted.select(
        "text", "toxic", root, F.expr("coalesce(weight, 1D) AS weight")
    )


def _sum_weights_where(condition: str) -> Column:
    """Sum the weights of matching rows, rounding so that fractional weights add up to exactly 1."""
    return F.expr(f"rint(sum(IF({condition}, weight, 0D)) * 1e9) / 1e9")


def _count_token_votes(labelled: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Compute the weighted document frequency of each ``token``, with one column per condition."""
    doc_tokens = labelled.withColumn(
        "token", F.explode(F.array_distinct(tokens("text")))
    )
    sums = [
        _sum_weights_where(condition).alias(name)
        for name, condition in conditions.items()
    ]
    return checkpoint(doc_tokens.groupBy("token").agg(*sums))


def _compute_fold_evidence(
    token_counts: DataFrame,
    min_ratio: float,
    max_false_positives: float,
    max_lexicon_size: int,
) -> list[_Evidence]:
    """Compute training statistics on all folds, then with each fold held out in turn."""
    sum_exprs = [
        [
            " + ".join(f"{name}{n}" for n in range(_FOLDS) if n != held_out)
            for name in _LABELS
        ]
        for held_out in (None, *range(_FOLDS))
    ]
    columns = [f"{expr} AS votes{i}" for i, expr in enumerate(chain(*sum_exprs))]
    pool_counts = sum_votes_by_pool(token_counts.selectExpr("token", *columns))

    def build_lexicon(label_exprs: list[str]) -> tuple[list, np.ndarray]:
        train_counts = token_counts.selectExpr("token", *label_exprs).toDF(
            "token", *_LABELS
        )
        return _lexicon_counts(
            train_counts, min_ratio, max_false_positives, max_lexicon_size
        )

    lexicons, totals = zip(
        *run_in_parallel(
            token_counts.sparkSession,
            [partial(build_lexicon, exprs) for exprs in sum_exprs],
        )
    )
    return list(
        map(
            _Evidence,
            lexicons,
            totals,
            compute_pool_boosts(pool_counts, totals, min_ratio),
        )
    )


def _lexicon_counts(
    token_counts: DataFrame,
    min_ratio: float,
    max_false_positives: float,
    max_lexicon_size: int,
) -> tuple[list, np.ndarray]:
    """Return the lexicon as ``(token, toxic count, clean count)`` rows and the totals per label."""
    toxic, clean = F.col("bad"), F.col("good")
    stats = token_counts.agg(
        F.sum(toxic), F.sum(clean), F.count_if(toxic + clean >= _MIN_DOCUMENTS)
    )
    *sums, num_tested = stats.fillna(0).first()
    totals = np.round(sums, 3)
    if not totals.all():
        return [], totals
    base_rate = float(totals[0] / totals.sum())

    def divergence(count: Column, expected_rate: float) -> Column:
        ratio = F.try_divide(count, (toxic + clean) * expected_rate)
        return F.coalesce(count * F.log(ratio), F.lit(0.0))

    lexicon = (
        token_counts.withColumn(
            "certainty", divergence(toxic, base_rate) + divergence(clean, 1 - base_rate)
        )
        .where(
            (toxic >= _MIN_DOCUMENTS)
            & (toxic * (1 - base_rate) >= clean * base_rate * min_ratio)
        )
        .where(F.col("certainty") >= log(max(num_tested, 1) / max_false_positives))
        .orderBy(F.desc("certainty"), "token")
    )
    return lexicon.limit(max_lexicon_size).drop("certainty").collect(), totals


def _clean_boost_histogram(
    token_counts: DataFrame, fold_evidence: list[_Evidence]
) -> np.ndarray:
    """Return an out-of-fold ``(boost, clean count)`` histogram of out-of-lexicon tokens."""
    fold_params = [
        ([row.token for row in stats.lexicon], stats.boosts) for stats in fold_evidence
    ]
    params_bc = broadcast_model(token_counts.sparkSession, fold_params)

    def count_by_boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, (lexicon, boosts) in enumerate(params_bc.value):
                in_lexicon = pc.is_in(
                    batch["token"], pa.array(lexicon, batch["token"].type)
                )
                held_out = batch.filter(
                    pc.and_not(pc.greater(batch[f"good{fold}"], 0), in_lexicon)
                )
                bins, bin_indices = np.unique_inverse(
                    word_boosts(held_out["token"], boosts).round(3)
                )
                sums = np.bincount(
                    bin_indices, held_out[f"good{fold}"].to_numpy()
                ).astype(float)
                yield pa.record_batch([bins, sums], names=["boost", "votes"])

    histogram = (
        token_counts.mapInArrow(count_by_boost, "boost double, votes double")
        .groupBy("boost")
        .sum("votes")
    )
    return np.array([(0.0, 0.5), *sorted(collect_small(histogram, "levels of boosts"))])


def _build_log_odds_model(
    evidence: _Evidence, clean_histogram: np.ndarray, prior_tokens: float
) -> ToxicityModel:
    lexicon, totals, boosts = evidence
    if not totals.all():
        return ToxicityModel([], np.zeros(0), boosts, -1.0, 1.0)
    counts = np.array([row[1:] for row in lexicon], float).reshape(-1, 2)
    counts = np.vstack([counts, np.maximum(totals - counts.sum(axis=0), 0)])
    posterior = (
        counts + 0.5 + prior_tokens * counts.sum(axis=1, keepdims=True) / counts.sum()
    )
    p_toxic, p_clean = (posterior / posterior.sum(axis=0)).T
    scores = np.log(p_toxic / p_clean)
    # Lower the background to offset chance boosts, so scores of clean texts never drift upward.
    bins = clean_histogram[:, 0]
    bin_probs = clean_histogram[:, 1] / clean_histogram[:, 1].sum()
    penalty = max(log(bin_probs @ np.exp(bins)) - float(scores[-1]), 1e-12)
    steps = np.r_[scores[:-1], bins - penalty]
    probs = np.r_[p_clean[:-1], p_clean[-1] * bin_probs]
    # Closed form of K for a random walk whose only negative step is the background score.
    tilted_mean = max(probs @ (steps * np.exp(steps)), 1e-12)
    k = float((probs @ steps) ** 2 / tilted_mean) * -expm1(-penalty) / penalty
    return ToxicityModel(
        [row.token for row in lexicon], scores[:-1], boosts, -penalty, k
    )


def _surprise_histogram(
    labelled: DataFrame, fold_models: list[ToxicityModel]
) -> np.ndarray:
    """Return a ``(score bin, total weight, toxic weight)`` histogram of out-of-fold scores."""
    models_bc = broadcast_model(labelled.sparkSession, fold_models)

    @F.arrow_udf("double")
    def score_out_of_fold(token_lists: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.zeros(len(token_lists))
        for fold, model in enumerate(models_bc.value):
            in_fold = folds.to_numpy() == fold
            scores[in_fold] = [
                score for score, _ in _findings(token_lists.filter(in_fold), model, 0.0)
            ]
        return pa.array(scores)

    score_bin = F.round(F.log1p(score_out_of_fold(tokens("text"), "fold")), 2)
    grouped = labelled.withColumn("level", score_bin).groupBy("level")
    histogram = grouped.agg(_sum_weights_where("true"), _sum_weights_where("toxic"))
    return np.array(sorted(collect_small(histogram, "levels of surprise")), float)


def _fit_platt_scaling(
    scores: np.ndarray, totals: np.ndarray, toxic: np.ndarray
) -> dict[str, float]:
    """Fit Platt scaling to a histogram using Newton's method.

    Label smoothing keeps the slope finite.
    """
    clean = totals - toxic
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    design = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(500):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T * (totals * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - totals * probs))
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return {"intercept": float(weights[0]), "slope": float(weights[1])}
    raise ArithmeticError("the calibration of toxicity scores did not converge")


def _scan_toxicity(
    docs: DataFrame, model: ToxicityModel, text: Column, max_e_value: float
) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            _findings(token_lists, model_bc.value, max_e_value), result_type
        )

    return scan(tokens(text))


def _findings(
    token_lists: pa.Array, model: ToxicityModel, max_e_value: float
) -> list[tuple]:
    """Return ``(surprise, passages)`` for each list of tokens."""
    encoded = pc.dictionary_encode(token_lists.flatten())
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    log_odds = model.background + word_boosts(words, model.boosts)
    lexicon_indices = pc.index_in(words, pa.array(model.lexicon, words.type))
    in_lexicon = lexicon_indices.is_valid().to_numpy(zero_copy_only=False)
    log_odds[in_lexicon] = model.log_odds[lexicon_indices.drop_null().to_numpy()]
    hits = np.flatnonzero((log_odds > 0)[word_ids])
    row_offsets = np.concatenate(
        [[0], np.cumsum(token_lists.value_lengths().to_numpy())]
    )
    hit_offsets = np.searchsorted(hits, row_offsets)

    def find_row_segments(
        row: int, row_hits: np.ndarray
    ) -> list[tuple[int, int, float]]:
        positions = row_hits - row_offsets[row]
        scores = log_odds[word_ids[row_hits]]
        return find_maximal_segments(
            positions.tolist(), scores.tolist(), model.background
        )

    results = [(0.0, [])] * len(token_lists)
    for row in np.flatnonzero(np.diff(hit_offsets)):
        row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
        segments = find_row_segments(row, row_hits)
        # The length correction assumes long texts. Clamp it at 0 so that a segment in a short text
        # never scores above its log-odds.
        length_penalty = log(
            max(model.k * (row_offsets[row + 1] - row_offsets[row]), 1)
        )
        candidates = [
            (*segment, exp(length_penalty - segment[2])) for segment in segments
        ]
        passages = [passage for passage in candidates if passage[3] <= max_e_value]
        # Repeats of an out-of-lexicon word add no evidence, so it counts toward the surprise once.
        keep_mask = in_lexicon[word_ids[row_hits]]
        keep_mask[np.unique(word_ids[row_hits], return_index=True)[1]] = True
        if not keep_mask.all():
            segments = find_row_segments(row, row_hits[keep_mask])
        results[row] = (
            surprise([score - length_penalty for *_, score in segments]),
            passages,
        )
    return results
