"""Document scoring with an n-gram model smoothed by deleted interpolation.

As in Jelinek and Mercer (1980), the maximum-likelihood estimates of each order are interpolated
with weights that depend on the context count. To fit the weights, part of the training data (the
deleted split) is held out and predicted from the rest, and expectation-maximisation finds the
mixture that maximises its likelihood. Scoring then uses the counts from both splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, when, xxhash64

from pointsmith.llm.ngram_counts import CountedCorpus, NgramCounts, count_ngrams
from pointsmith.llm.word_blocks import (
    CorpusSplit,
    WordBlock,
    extend_ngrams,
    store_word_blocks,
)
from pointsmith.sources.scratch import materialize

# Sentinel hashes for the start and end of a text, which no word can represent.
_BEGIN, _END = np.uint64(1), np.uint64(2)
_WORD_KEY_BYTES, _NGRAM_KEY_BYTES = 8, 6

# A bucket encodes the highest order with a seen context and the bit length of that context's count.
BUCKETS_PER_ORDER = 64
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class InterpolatedModel:
    """Corpus n-gram counts, with per-bucket weights for the uniform distribution and each order."""

    corpus: CountedCorpus
    key: str
    tokens: int
    vocabulary: int
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Return each document's key, ``held_out`` flag, token counts and two log10 probabilities.

        ``n_known`` of its ``n_tokens`` occur among the ``train_tokens``. ``score`` uses this model
        and ``base_score`` uses add-one unigrams. Both treat all out-of-vocabulary words as one.
        """
        key = self.key
        n_tokens = self.tokens
        vocab_size = self.vocabulary
        weights = self.weights

        def score_block(block: WordBlock, counts: list[NgramCounts]) -> pa.Table:
            train_counts = [ngrams.counted[ngrams.occurrences] for ngrams in counts]
            starts = _token_offsets(block)
            buckets, estimates = _estimate_probabilities(train_counts, starts, n_tokens)
            interpolated = weights[buckets, 0] / (vocab_size + 1)
            for order, estimate in enumerate(estimates, 1):
                interpolated += weights[buckets, order] * estimate
            add_one_probs = (train_counts[0] + 1) / (n_tokens + vocab_size + 1)
            return pa.table(
                {
                    key: block.keys,
                    "held_out": np.full(
                        len(starts), block.part == CorpusSplit.UNCOUNTED
                    ),
                    "n_tokens": np.diff(block.offsets) + 1,
                    "n_known": np.add.reduceat(
                        train_counts[0] > 0, starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(starts), n_tokens),
                    "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                    "score": np.add.reduceat(np.log10(interpolated), starts),
                }
            )

        key_type = self.corpus.blocks.schema["keys"].dataType.elementType.simpleString()
        return self.corpus.map(
            score_block,
            f"`{key}` {key_type}, held_out boolean, n_tokens long, n_known long, "
            "train_tokens long, base_score double, score double",
        )


def fit_language_model(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    deleted: Column | None = None,
    tolerance: float = 1e-4,
    key: str = "doc_id",
    text: str = "text",
) -> InterpolatedModel:
    """Fit a model on the rows where ``is_training`` is true, ready to score all of ``docs``.

    Tokens are a text's words plus an end token, so a null or empty text is a single token. The
    weights are fitted on the training documents where ``deleted`` is true: by default 10%, selected
    by text hash so that duplicates cannot leak across splits. Fitting stops when an iteration gains
    less than ``tolerance`` nats per token. If the deleted split is empty the weights are equal, and
    if there are no training documents every score is 0.

    Every row is counted and scored separately, including duplicates and rows with null keys. Other
    columns are ignored. N-grams are identified by hash and are never pruned.
    """
    if deleted is None:
        deleted = pmod(xxhash64(text), lit(10)) == 0
    training_split = when(deleted, CorpusSplit.DELETED.value).otherwise(
        CorpusSplit.RETAINED.value
    )
    split = when(is_training, training_split).otherwise(CorpusSplit.UNCOUNTED.value)
    blocks = store_word_blocks(docs, key, text, split)
    tokens_by_split = dict(
        blocks.groupBy("part").agg(F.sum(col("words") + col("documents"))).collect()
    )
    key_bytes = [_WORD_KEY_BYTES] + [_NGRAM_KEY_BYTES] * (order - 1)
    corpus = count_ngrams(blocks, partial(_hash_ngrams, order=order), key_bytes)
    vocab_size = corpus.distinct_ngrams(0)
    retained_tokens = tokens_by_split.get(CorpusSplit.RETAINED, 0)
    events = _count_held_out_events(
        corpus.only(CorpusSplit.DELETED), order, retained_tokens
    )
    weights = _maximise_likelihood(events, order, 1 / (vocab_size + 1), tolerance)
    n_tokens = retained_tokens + tokens_by_split.get(CorpusSplit.DELETED, 0)
    return InterpolatedModel(corpus, key, n_tokens, vocab_size, weights)


def _token_offsets(block: WordBlock) -> np.ndarray:
    return block.offsets[:-1] + np.arange(len(block.keys))


def _hash_ngrams(block: WordBlock, order: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each token, for each order."""
    tokens = np.insert(block.words, block.offsets[1:], _END)
    ngrams = [tokens]
    while len(ngrams) < order:
        histories = np.roll(ngrams[-1], 1)
        histories[_token_offsets(block)] = _BEGIN
        ngrams.append(extend_ngrams(histories, tokens))
    return ngrams


def _estimate_probabilities(
    counts: Sequence[np.ndarray], starts: np.ndarray, n_tokens: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every word is followed by a token, so a context's count equals that of the shorter n-gram ending
    one token earlier. The start-of-text context has the same count as the end token.
    """
    context_counts = np.full(len(counts[0]), n_tokens)
    buckets = np.zeros(len(context_counts), np.int32)
    estimates = []
    for order, ngram_counts in enumerate(counts, 1):
        has_context = (context_counts > 0) & (buckets // BUCKETS_PER_ORDER == order - 1)
        buckets = np.where(
            has_context,
            order * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(
            has_context
            * np.minimum(ngram_counts, context_counts)
            / np.maximum(context_counts, 1)
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[starts] = counts[0][-1]
    return buckets, estimates


def _count_held_out_events(
    deleted: CountedCorpus, order: int, retained_tokens: int
) -> DataFrame:
    """Count each combination of bucket and estimates in the deleted split."""
    prob_cols = [f"p{n}" for n in range(1, order + 1)]

    def extract_events(block: WordBlock, counts: list[NgramCounts]) -> pa.Table:
        retained_counts = [ngrams.retained[ngrams.occurrences] for ngrams in counts]
        buckets, estimates = _estimate_probabilities(
            retained_counts, _token_offsets(block), retained_tokens
        )
        return pa.table([buckets, *estimates], ["bucket", *prob_cols])

    schema = ", ".join(["bucket int", *(f"{name} double" for name in prob_cols)])
    return materialize(
        deleted.map(extract_events, schema).groupBy("bucket", *prob_cols).count(),
        "events",
    )


def _maximise_likelihood(
    events: DataFrame, order: int, uniform_prob: float, tolerance: float
) -> np.ndarray:
    """Fit weights by expectation-maximisation, with one aggregation by bucket per iteration.

    Every usable order gets a pseudocount of one per bucket, so no weight falls to zero.
    """
    highest_orders = np.arange((order + 1) * BUCKETS_PER_ORDER) // BUCKETS_PER_ORDER
    pseudocounts = (np.arange(order + 1) <= highest_orders[:, None]).astype(float)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    estimates = [f"{uniform_prob!r}D", *(f"p{n}" for n in range(1, order + 1))]
    terms = [
        f"weights[bucket][{n}] * {estimate}" for n, estimate in enumerate(estimates)
    ]
    sum_exprs = ["count * ln(mixed)", *(f"count * {term} / mixed" for term in terms)]
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        weights_col = from_json(lit(str(weights.tolist())), "array<array<double>>")
        interpolated = events.withColumn("weights", weights_col).withColumn(
            "mixed", F.expr(" + ".join(terms))
        )
        rows = (
            interpolated.groupBy("bucket")
            .agg(*(F.sum(F.expr(expr)) for expr in sum_exprs))
            .collect()
        )
        if not rows:
            return weights
        totals = np.array(sorted(rows))
        buckets = totals[:, 0].astype(int)
        expected_counts = totals[:, 2:]
        smoothed = expected_counts + pseudocounts[buckets]
        weights[buckets] = smoothed / smoothed.sum(axis=1, keepdims=True)
        log_likelihood = totals[:, 1].sum() / expected_counts.sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return weights[_find_nearest_fitted_buckets(buckets, highest_orders)]


def _find_nearest_fitted_buckets(
    fitted_buckets: np.ndarray, highest_orders: np.ndarray
) -> np.ndarray:
    """Map each bucket to the nearest fitted bucket of the same order, or itself if there is none."""
    buckets = np.arange(len(highest_orders))
    same_order = highest_orders[:, None] == highest_orders[fitted_buckets]
    distances = np.where(
        same_order, np.abs(buckets[:, None] - fitted_buckets), len(buckets)
    )
    return np.where(
        same_order.any(axis=1), fitted_buckets[distances.argmin(axis=1)], buckets
    )
