"""Test the interpolated n-gram model against a reference model that is counted and fitted token by token."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    lowercase_ascii,
    make_edge_case_texts,
    split_on_whitespace,
)
from tiffin.llm.language_model import score_documents


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            (word_ids[-1] + 5 * word_ids[-2]) % 12
            if rng.random() < 0.7
            else rng.randrange(14)
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def extract_token_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [0, 0, *split_on_whitespace(lowercase_ascii(text)), 1]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def counted(texts) -> tuple[Counter, Counter]:
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_token_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_ngram_probabilities(
    token_ngrams, ngram_counts, context_counts
) -> tuple[tuple, list[float]]:
    seen_context_ngrams = [
        ngram for ngram in token_ngrams if context_counts[ngram[:-1]]
    ]
    bucket = (
        len(seen_context_ngrams),
        context_counts[seen_context_ngrams[-1][:-1]].bit_length(),
    )
    return bucket, [
        ngram_counts[ngram] / context_counts[ngram[:-1]]
        for ngram in seen_context_ngrams
    ]


def brute_force_scores(training_texts: list[str], texts: list[str]) -> list[float]:
    ngram_counts, context_counts = counted(training_texts)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)
    held_out_estimates = defaultdict(list)
    for text in training_texts:
        doc_ngram_counts, doc_context_counts = counted([text])
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for token_ngrams in extract_token_ngrams(text):
            bucket, estimates = estimate_ngram_probabilities(
                token_ngrams, *leave_one_out_counts
            )
            held_out_estimates[bucket].append(
                [uniform_prob, *[p and 2.0 ** round(math.log2(p)) for p in estimates]]
            )

    weights = {}
    for bucket, rows in held_out_estimates.items():
        weights[bucket] = np.full(bucket[0] + 1, 1 / (bucket[0] + 1))
        for _ in range(200):
            weighted_probs = weights[bucket] * np.array(rows)
            expected_counts = (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0) + 0.5
            weights[bucket] = expected_counts / expected_counts.sum()

    def interpolate_probability(token_ngrams) -> float:
        bucket, estimates = estimate_ngram_probabilities(
            token_ngrams, ngram_counts, context_counts
        )
        return np.average([uniform_prob, *estimates], weights=weights.get(bucket))

    return [
        sum(
            math.log10(interpolate_probability(token_ngrams))
            for token_ngrams in extract_token_ngrams(text)
        )
        for text in texts
    ]


def test_scores_match_brute_force_and_beat_baseline_on_held_out_text(spark):
    rng = random.Random(1)
    texts = [generate_markov_text(rng) for _ in range(200)]
    actual = collect_by_id(
        score_documents(documents(spark, texts), col("doc_id") < 160, block_bytes=3000)
    )
    expected = brute_force_scores(texts[:160], texts)
    assert [actual[doc_id].score for doc_id in range(200)] == pytest.approx(
        expected, rel=2e-3
    )
    held_out = [row for row in actual.values() if row.held_out]
    assert len(held_out) == 40
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_token_counts_are_exact_for_edge_case_rows(spark):
    texts = [*make_edge_case_texts(), "one two", "unseen one"]
    docs = documents(spark, texts)
    docs = add_conflicting_columns_and_null_ids(docs.union(docs.filter("doc_id = 3")))
    rows = score_documents(docs, when(col("doc_id") < 8, True)).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*range(9), 3])

    unigrams = Counter(
        token_ngrams[0]
        for text in [*texts[:8], texts[3]]
        for token_ngrams in extract_token_ngrams(text)
    )
    for row in rows:
        counts = [
            unigrams[token_ngrams[0]]
            for token_ngrams in extract_token_ngrams(texts[row.doc_id])
        ]
        assert row[1:5] == (
            row.doc_id == 8,
            len(counts),
            np.count_nonzero(counts),
            unigrams.total(),
        )
        baseline = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        assert row.base_score == pytest.approx(baseline) and -math.inf < row.score < 0


def test_scores_are_zero_without_training_rows(spark):
    rows = score_documents(
        documents(spark, ["a b", None]), lit(False), order=2
    ).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in rows
    ] == [(0, 0, 0, 0)] * 2


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), order=1).isEmpty()
