"""Toxicity scores for rare words, using feature hashing of character n-grams to bound model size.

Each word adds its weighted counts (votes) to one hash bucket (pool) for the whole word and one for
each of its n-grams. Words with a common stem therefore share evidence, which generalizes to unseen
forms. A word contributes at most ``STEM_VOTES`` to an n-gram, so a single frequent insult does not
inflate the scores of all similar words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.runtime import cached

POOL_BITS = 20
GRAM_LENGTHS = (4, 5, 6)
STEM_VOTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BATCH_SIZE = 1 << 14
_MAX_EVIDENCE = 50.0
_BIN_WIDTH = 0.01
_EM_ITERATIONS = 50


def sum_votes_by_pool(token_counts: DataFrame) -> DataFrame:
    """Sum counts by ``pool``. Expects ``token`` followed by (toxic, clean) count column pairs."""
    columns = token_counts.columns[1:]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(columns), 1 << POOL_BITS))
        for batch in batches:
            counts = np.array([batch[name].to_numpy() for name in columns])
            capped = counts / np.maximum(
                (counts[::2] + counts[1::2]) / STEM_VOTES, 1
            ).repeat(2, axis=0)
            for word_indices, pool_ids, is_whole_word in _iter_pool_memberships(
                batch["token"]
            ):
                for total, values in zip(sums, counts if is_whole_word else capped):
                    np.add.at(total, pool_ids, values[word_indices])
        for chunk in np.array_split(np.flatnonzero(sums.any(axis=0)), 16):
            yield pa.record_batch(
                [chunk, *(total[chunk] for total in sums)], names=["pool", *columns]
            )

    partial_sums = token_counts.mapInArrow(
        aggregate_partition, ", ".join(["pool long", *(f"{c} double" for c in columns)])
    )
    return partial_sums.groupBy("pool").sum(*columns).toDF("pool", *columns)


def compute_pool_boosts(
    pools: DataFrame, totals: Sequence[np.ndarray], min_ratio: float
) -> list[np.ndarray]:
    """Compute shrunken log-odds per pool for each (toxic, clean) column pair and its ``totals``.

    The posterior log-odds are weighted by the probability that the pool is toxic rather than
    neutral. Counts increase that probability if their odds exceed roughly ``min_ratio`` times the
    baseline odds.

    Counts stay on the executors; only boosts that can increase a word's score are collected. The
    boost is 0 for pools associated with clean text, and for all pools if a pair is missing a label.
    """
    boosts = [np.zeros(1 << POOL_BITS, np.float32) for _ in totals]
    valid_pairs = [i for i, total in enumerate(totals) if total.all()]
    if not valid_pairs:
        return boosts
    toxic_cols = pools.columns[1::2]
    clean_cols = pools.columns[2::2]
    log_ratios = [
        _pool_log_ratios(
            F.col(toxic_cols[i]), F.col(clean_cols[i]), totals[i], min_ratio
        )
        for i in valid_pairs
    ]
    with cached(pools):
        priors = _estimate_toxic_priors(pools, [llr for llr, _ in log_ratios])
        boost_exprs = {
            f"boost{i}": F.greatest(
                _toxic_posterior(prior, F.exp(llr)) * log_odds, F.lit(0.0)
            )
            for i, prior, (llr, log_odds) in zip(valid_pairs, priors, log_ratios)
        }
        columns = [
            boost.cast("float").alias(name) for name, boost in boost_exprs.items()
        ]
        scored_pools = pools.select(F.col("pool").cast("int"), *columns)
        boosted_pools = scored_pools.filter(f"{' + '.join(boost_exprs)} > 0").toArrow()
    for i, name in zip(valid_pairs, boost_exprs):
        boosts[i][boosted_pools["pool"].to_numpy()] = boosted_pools[name].to_numpy()
    return boosts


def _pool_log_ratios(
    toxic_count: Column, clean_count: Column, totals: np.ndarray, min_ratio: float
) -> tuple[Column, Column]:
    """Return a pool's toxic vs. neutral log-likelihood ratio (LLR) and its log-odds.

    For a pool with no counts, the LLR is null and the log-odds are 0.
    """
    neutral_rates = totals / totals.sum()
    toxic_weights = totals * [min_ratio**2, 1]
    llr_per_toxic, llr_per_clean = np.log(
        toxic_weights / toxic_weights.sum() / neutral_rates
    ).tolist()
    limit = F.lit(_MAX_EVIDENCE)
    llr = F.least(
        F.greatest(toxic_count * llr_per_toxic + clean_count * llr_per_clean, -limit),
        limit,
    )
    log_odds = F.log(
        (toxic_count / float(neutral_rates[0]) + 1)
        / (clean_count / float(neutral_rates[1]) + 1)
    )
    return F.when(toxic_count + clean_count > 0, llr), log_odds


def _toxic_posterior(
    prior: float, likelihood_ratio: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the posterior probability that a pool is toxic."""
    return prior * likelihood_ratio / (prior * likelihood_ratio + 1 - prior)


def _estimate_toxic_priors(pools: DataFrame, llr_columns: list[Column]) -> list[float]:
    """Estimate the fraction of toxic pools for each log-likelihood ratio column.

    Runs expectation-maximization (EM) on a bounded-size histogram of all non-empty pools. Each bin
    is approximated by two points that match its mean and variance, so the error is third order in
    the bin width.
    """
    llrs = pools.select(
        F.posexplode(F.array(*llr_columns)).alias("kind", "level")
    ).dropna()
    histogram = (
        llrs.groupBy("kind", F.rint(F.col("level") / _BIN_WIDTH).alias("bin"))
        .agg(F.count("*"), F.avg("level"), F.stddev_pop("level"))
        .drop("bin")
    )
    column_indices, counts, means, stddevs = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    priors = []
    for i in range(len(llr_columns)):
        mask, prior = column_indices == i, 0.01
        ratios = np.exp([means[mask] - stddevs[mask], means[mask] + stddevs[mask]])
        # The final E-step happens when the caller computes the boosts.
        for _ in range(_EM_ITERATIONS - 1):
            expected_toxic = counts[mask] @ _toxic_posterior(prior, ratios).mean(axis=0)
            prior = float((expected_toxic + 0.5) / (counts[mask].sum() + 1))
        priors.append(prior)
    return priors


def word_boosts(words: pa.Array, boosts: np.ndarray) -> np.ndarray:
    """Return each word's maximum boost across its pools, or 0 if none is positive."""
    max_boosts = np.zeros(len(words), boosts.dtype)
    for word_indices, pool_ids, _ in _iter_pool_memberships(words):
        np.maximum.at(max_boosts, word_indices, boosts[pool_ids])
    return max_boosts.astype(float)


def _iter_pool_memberships(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield batches of ``(word_indices, pool_ids, is_whole_word)`` for words and their n-grams."""
    shift = 64 - POOL_BITS
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        padded = [
            f" {word} " for word in words[start : start + _WORD_BATCH_SIZE].to_pylist()
        ]
        word_indices = start + np.arange(len(padded))
        word_hashes = np.fromiter(
            (xxh64_intdigest(word.encode()) for word in padded), np.uint64
        )
        yield word_indices, (word_hashes >> shift).astype(np.int64), True
        char_to_word = np.repeat(word_indices, list(map(len, padded)))
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, max(GRAM_LENGTHS) + 1):
            hashes = (
                (hashes ^ hashes >> 32)[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in GRAM_LENGTHS:
                ngram_starts = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[length - 1 :]
                )
                yield char_to_word[ngram_starts], (
                    hashes[ngram_starts] >> shift
                ).astype(np.int64), False
