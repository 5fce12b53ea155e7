"""Test deleted interpolation against a Counter-based reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pointsmith.llm import queries
from pointsmith.llm.language_model import BUCKETS_PER_ORDER, fit_language_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = 0, 1


class ReferenceNgramCounts:
    def __init__(self, texts, order=3):
        self.order = order
        self.ngrams = Counter(
            n for text in texts for ngrams in self.of(text) for n in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def of(self, text):
        padded = (*[BEGIN] * self.order, *split_words(text), END)
        for end in range(self.order + 1, len(padded) + 1):
            yield [padded[end - n : end] for n in range(1, self.order + 1)]

    def event(self, ngrams, vocab_size):
        bucket = 0
        estimates = np.array([1 / (vocab_size + 1)] + [0.0] * self.order)
        for n, ngram in enumerate(ngrams, 1):
            if context_count := self.contexts[ngram[:-1]]:
                bucket = n * BUCKETS_PER_ORDER + context_count.bit_length()
                estimates[n] = self.ngrams[ngram] / context_count
        return bucket, estimates


def generate_markov_texts(count):
    """Generate texts from a noisy second-order Markov chain over words."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(80)):
            next_word = (words[-1] + 5 * words[-2]) % 12
            words.append(next_word if rng.random() < 0.8 else rng.randrange(30))
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_scores_match_reference(spark, order):
    texts = EDGE_CASE_TEXTS * 2 + generate_markov_texts(40)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "part", "key", "score"
    ).repartition(3)
    model = fit_language_model(docs, col("doc_id") % 3 != 0, order=order)
    counts = ReferenceNgramCounts(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    total = counts.contexts[()]
    for text, row in zip(texts, sorted(model.scores().collect()), strict=True):
        events = [counts.event(ngrams, counts.vocabulary) for ngrams in counts.of(text)]
        unigram_counts = [counts.ngrams[ngrams[0]] for ngrams in counts.of(text)]
        assert row[1:5] == (
            row.doc_id % 3 == 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total,
        )
        add_one_probs = [
            (count + 1) / (total + counts.vocabulary + 1) for count in unigram_counts
        ]
        assert row.base_score == pytest.approx(sum(map(log10, add_one_probs)), rel=1e-9)
        interpolated_probs = [
            model.weights[bucket] @ estimates for bucket, estimates in events
        ]
        assert row.score == pytest.approx(sum(map(log10, interpolated_probs)), rel=1e-9)


def test_weights_are_a_fixed_point_of_expectation_maximisation(spark):
    texts = generate_markov_texts(200)
    docs = make_documents(spark, texts)
    is_validation = col("doc_id") < 50
    model = fit_language_model(docs, lit(True), deleted=is_validation, tolerance=1e-5)
    retained_counts = ReferenceNgramCounts(texts[50:])
    expected_counts = defaultdict(float)
    for ngrams in (
        ngrams for text in texts[:50] for ngrams in retained_counts.of(text)
    ):
        bucket, estimates = retained_counts.event(ngrams, model.vocabulary)
        expected_counts[bucket] += (
            model.weights[bucket] * estimates / (model.weights[bucket] @ estimates)
        )
    for bucket, token_counts in expected_counts.items():
        smoothed = token_counts + (np.arange(4) <= bucket // BUCKETS_PER_ORDER)
        assert model.weights[bucket] == pytest.approx(
            smoothed / smoothed.sum(), abs=0.01
        )
    rare_weight, frequent_weight = model.weights[
        3 * BUCKETS_PER_ORDER + np.array([1, 6]), 3
    ]
    assert rare_weight < frequent_weight > 0.7

    full_counts = ReferenceNgramCounts(texts)
    next_words = [ngram[0] for ngram in full_counts.ngrams if len(ngram) == 1] + [
        "unseen"
    ]
    for history in [(BEGIN, BEGIN), ("w1", "w2"), ("unseen", "w2"), ("w1", "unseen")]:
        ngrams = ([(*history, word)[-n:] for n in (1, 2, 3)] for word in next_words)
        events = (
            full_counts.event(word_ngrams, model.vocabulary) for word_ngrams in ngrams
        )
        assert sum(
            model.weights[b] @ estimates for b, estimates in events
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    docs = make_documents(spark, ["a b", "a b", None], [None, None, 1])
    rows = fit_language_model(docs, lit(None).cast("boolean")).scores().collect()
    assert Counter(rows) == {
        (None, True, 3, 0, 0, 0, 0): 2,
        (1, True, 1, 0, 0, 0, 0): 1,
    }


def test_empty_table(spark):
    assert (
        fit_language_model(make_documents(spark, []), lit(True)).scores().collect()
        == []
    )


def test_model_outperforms_add_one_unigram_baseline_on_held_out_documents(spark, small):
    held_out = queries.language_model_scores(spark, small).filter("held_out")
    base_score, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
