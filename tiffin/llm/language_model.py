"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Implements Jelinek-Mercer smoothing (1980). A token's probability is a mixture of the uniform distribution
and the maximum-likelihood estimates of every order. The weights are bucketed by the highest order whose
context occurs in training, and by that context's count. They are learned by expectation-maximisation (EM) on
leave-one-out counts: each training document is removed from the counts and predicted from all others.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.llm.arrays import offsets_to_parent_indices
from tiffin.llm.blocks import Block, BlockedCorpus, count_totals
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import SHARD_BYTES, Columns
from tiffin.llm.words import LOWER_CASE, extend_fingerprints

MAX_ORDER = 5

# Words never contain a space, so these markers cannot clash with a real word.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b" start", b" end")
)

# Context counts and held-out probability estimates are bucketed on a log2 scale.
_LEVELS = 64
_IMPOSSIBLE = _LEVELS - 1

_EM_ROUNDS, _EM_TOLERANCE = 200, 1e-4

# Pseudocount added to each mixture component so that no weight becomes zero.
_PRIOR_EVENTS = 0.5


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Text is split on whitespace, A-Z is lowercased, and an end token is appended. N-grams are identified
    by 64-bit fingerprints and are not pruned. The output columns are:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score``, the log10 probability under an add-one unigram model, as a baseline;
    - ``score``, the log10 probability under the interpolated model, and its ``perplexity``.

    Null or empty text yields a single end token. Rows where ``training`` is null are held out. Duplicate rows
    are counted and scored separately, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    With no training rows, every token maps to the unknown token, so all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}.")
    with Scratch(docs.sparkSession) as scratch:
        corpus = BlockedCorpus(docs, LOWER_CASE, scratch, block_bytes, counted=training)
        counts = [
            corpus.count(partial(_count_ngrams, order=n)) for n in range(1, order + 1)
        ]
        vocabulary_size, train_tokens = count_totals(counts[0])
        model = _NgramModel(order, vocabulary_size, train_tokens, corpus.n_counted_docs)

        events = corpus.with_counts(
            counts, model.held_out_events, "cell long, events long"
        )
        # The number of cells is bounded by the levels and the order, regardless of corpus size.
        cells = scratch.store(
            events.groupBy("cell").agg(F.sum("events").alias("events"))
        )
        cells = cells.toArrow().sort_by("cell")
        weights = model.learn_weights(
            cells["cell"].to_numpy(), cells["events"].to_numpy()
        )

        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double"
        )
        scores = store(
            corpus.with_counts(counts, partial(model.score, weights), schema)
        )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _token_offsets(block: Block) -> np.ndarray:
    return block.words.offsets + np.arange(len(block.words.offsets))


def _ngram_fingerprints(block: Block) -> Iterator[np.ndarray]:
    """Yield the fingerprints of the n-grams ending at each token, for orders 1, 2 and so on."""
    tokens = np.insert(block.words.fingerprints(), block.words.offsets[1:], _END)
    doc_starts = _token_offsets(block)[:-1]
    ngrams = tokens
    while True:
        yield ngrams
        ngrams = extend_fingerprints(
            _lag_within_document(ngrams, doc_starts, _START), tokens
        )


def _lag_within_document(
    values: np.ndarray, doc_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag the values by one token, using ``fill_value`` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[doc_starts] = fill_value
    return shifted


def _count_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    keys, index = np.unique(
        next(islice(_ngram_fingerprints(block), order - 1, None)), return_inverse=True
    )
    in_training = np.repeat(block.counted, block.words.lengths() + 1)
    return keys, np.bincount(index[in_training], minlength=len(keys))


class _NgramModel:
    """Interpolated n-gram model that combines training totals with per-block n-gram counts."""

    def __init__(
        self, order: int, vocabulary_size: int, train_tokens: int, train_docs: int
    ):
        self.order = order
        # All out-of-vocabulary words share one extra vocabulary entry.
        self.outcomes = vocabulary_size + 1
        self.train_tokens = train_tokens
        self.train_docs = train_docs

    def held_out_events(self, block: Block, counts: list[np.ndarray]) -> Columns:
        """Compute leave-one-out estimates per training document and count events by bucket and estimates."""
        offsets = _token_offsets(block)
        doc_indices = offsets_to_parent_indices(offsets)
        leave_one_out_counts = []
        for ngrams, totals in zip(
            islice(_ngram_fingerprints(block), self.order), counts
        ):
            index = np.unique(ngrams, return_inverse=True)[1]
            _, doc_ngram_index, doc_ngram_counts = np.unique(
                doc_indices * len(totals) + index,
                return_inverse=True,
                return_counts=True,
            )
            leave_one_out_counts.append(
                totals[index] - doc_ngram_counts[doc_ngram_index]
            )
        n_other_tokens = self.train_tokens - np.diff(offsets)[doc_indices]
        buckets, estimates = _estimate_probabilities(
            leave_one_out_counts, offsets[:-1], n_other_tokens, self.train_docs - 1
        )

        in_training = block.counted[doc_indices]
        cells = buckets[in_training]
        for estimate in estimates:
            cells = cells * _LEVELS + _quantise_estimates(estimate[in_training])
        return dict(zip(("cell", "events"), np.unique(cells, return_counts=True)))

    def learn_weights(self, cells: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
        """Fit mixture weights by EM: one row per component (uniform, then each order), one column per bucket."""
        n_buckets = (self.order + 1) * _LEVELS
        buckets, *levels = np.unravel_index(cells, (n_buckets, *[_LEVELS] * self.order))
        uniform = np.full(len(cells), 1 / self.outcomes)
        estimates = np.stack(
            [
                uniform,
                *[np.where(level == _IMPOSSIBLE, 0, 0.5**level) for level in levels],
            ]
        )

        # An order with an unseen context has no estimate, so it gets zero weight.
        prior = _PRIOR_EVENTS * (
            np.arange(self.order + 1)[:, None] <= np.arange(n_buckets) // _LEVELS
        )
        weights = prior / prior.sum(axis=0)
        for _ in range(_EM_ROUNDS):
            responsibilities = weights[:, buckets] * estimates
            responsibilities *= event_counts / responsibilities.sum(axis=0)
            expected_counts = prior + np.stack(
                [np.bincount(buckets, row, n_buckets) for row in responsibilities]
            )
            weights, previous_weights = (
                expected_counts / expected_counts.sum(axis=0),
                weights,
            )
            if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
                break
        return weights

    def score(
        self, weights: np.ndarray, block: Block, counts: list[np.ndarray]
    ) -> Columns:
        """Compute the `score_documents` output rows for one block."""
        offsets = _token_offsets(block)
        doc_starts = offsets[:-1]
        ngram_counts = [
            totals[np.unique(ngrams, return_inverse=True)[1]]
            for ngrams, totals in zip(
                islice(_ngram_fingerprints(block), self.order), counts
            )
        ]
        buckets, estimates = _estimate_probabilities(
            ngram_counts,
            doc_starts,
            np.full(offsets[-1], self.train_tokens),
            self.train_docs,
        )
        interpolated = weights[0][buckets] / self.outcomes
        for weight, estimate in zip(weights[1:], estimates):
            interpolated += weight[buckets] * estimate
        baseline = (ngram_counts[0] + 1) / (self.train_tokens + self.outcomes)
        return {
            "doc_id": block.doc_ids,
            "held_out": ~block.counted,
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(ngram_counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), self.train_tokens),
            "base_score": np.add.reduceat(np.log10(baseline), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated), doc_starts),
        }


def _estimate_probabilities(
    ngram_counts: list[np.ndarray],
    doc_starts: np.ndarray,
    n_tokens: np.ndarray,
    n_docs: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for every order.

    A context is the (n-1)-gram ending at the previous token, so context counts need no separate table.
    """
    buckets = np.zeros(len(n_tokens), np.int64)
    estimates = []
    context_counts = n_tokens
    for order, counts in enumerate(ngram_counts, start=1):
        context_seen = context_counts > 0
        estimates.append(
            np.divide(
                counts, context_counts, out=np.zeros(len(counts)), where=context_seen
            )
        )
        buckets = np.where(
            context_seen, order * _LEVELS + np.frexp(context_counts)[1], buckets
        )
        context_counts = _lag_within_document(counts, doc_starts, n_docs)
    return buckets, estimates


def _quantise_estimates(estimates: np.ndarray) -> np.ndarray:
    """Quantise each estimate to its rounded negative log2, capped at ``_IMPOSSIBLE``."""
    return np.rint(-np.log2(np.maximum(estimates, 0.5**_IMPOSSIBLE))).astype(np.int64)
