"""Weakly supervised document quality classifier.

Heuristic labelling functions, similar to the Gopher and C4 rules, vote on every document.
Expectation-maximisation over the votes for the whole corpus estimates each labeller's accuracy. The posterior
labels of a bounded sample are then used to train a linear scorer on hashed word, word shape and repetition
features.

Short texts are not penalised: labellers abstain below their minimum word count. Null or empty texts have
quality 0. Duplicate rows are counted and scored individually, and rows with a null ``doc_id`` are dropped.
"""

import string
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tiffin.llm.arrays import (
    list_array,
    offsets_to_parent_indices,
    run_lengths,
    run_starts,
    unpack_binary,
    unpack_lists,
)
from tiffin.llm.blocklist import INSULTS, PUNCTUATION, matches
from tiffin.llm.corpus import drop_null_ids, select_text_columns
from tiffin.llm.tasks import Columns, map_text_shards, text_predicate
from tiffin.llm.weak_labels import (
    ABSTAIN,
    NO,
    YES,
    SparseFeatures,
    LabelModel,
    LinearScorer,
    in_hash_sample,
    vote_matrix,
)
from tiffin.llm.words import (
    VERBATIM,
    encode_words,
    extend_fingerprints,
    word_fingerprints,
)
from tiffin.session import repartition_small_scan


class Labeller(NamedTuple):
    """Labelling rule for one ``fault``: votes YES when ``measure`` reaches ``good`` and NO at ``bad``."""

    fault: str
    measure: str
    good: float
    bad: float
    least_words: int


# All metrics except mean word length are fractions of the text's word count.
LABELLERS = (
    Labeller("markup", "with_symbols", good=0.05, bad=0.25, least_words=4),
    Labeller("markup", "plain_words", good=0.85, bad=0.6, least_words=4),
    Labeller("shouting", "in_capitals", good=0.1, bad=0.5, least_words=4),
    Labeller("shouting", "exclamations", good=0.05, bad=0.3, least_words=4),
    Labeller("no_prose", "stop_words", good=0.12, bad=0.04, least_words=20),
    Labeller("no_prose", "sentence_ends", good=0.03, bad=0.01, least_words=40),
    Labeller("no_prose", "with_letters", good=0.95, bad=0.7, least_words=8),
    Labeller("no_prose", "mean_word_length", good=8.0, bad=12.0, least_words=8),
    Labeller("repetition", "commonest_word", good=0.15, bad=0.3, least_words=20),
    Labeller("repetition", "echoes", good=0.1, bad=0.35, least_words=12),
    Labeller("repetition", "repeated_pairs", good=0.3, bad=0.7, least_words=12),
    Labeller("repetition", "repeated_words", good=0.65, bad=0.9, least_words=20),
)
FAULTS = tuple(dict.fromkeys(labeller.fault for labeller in LABELLERS))

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pour que qui sur un une
    al con del el es las los no para por se una y
""".split()

_ABUSIVE_WORDS, _ABUSIVE_SHARE = 2, 0.01

# A long clean text can have two blocklist hits by chance, so a pair must occur within a sentence or two.
_PAIR_WINDOW = 30

# Background hit rate in clean text (up to 1 in 10,000 words), and the significance level for exceeding it.
_STRAY_RATE, _STRAY_CHANCE = 1e-4, 1e-3

_NUM_FEATURES = 1 << 16
_REG_PARAM = 0.05


class QualityModel(NamedTuple):
    """The label model fitted over `FAULTS` and `LABELLERS`, and the scorer trained on its posteriors."""

    labels: LabelModel
    scorer: LinearScorer


def train_quality_model(docs: DataFrame, sample_size: int = 10_000) -> QualityModel:
    """Estimate labeller accuracies on all documents, then fit the scorer on up to ``sample_size`` rows."""
    texts = repartition_small_scan(
        select_text_columns(docs).filter(col("text").rlike(r"\S")), "doc_id"
    )
    votes = map_text_shards(texts, _compute_votes, "votes array<tinyint>")
    # Safe to collect: there are at most 3 ** len(LABELLERS) distinct vote patterns.
    vote_patterns = (
        votes.groupBy("votes")
        .count()
        .withColumn("order", xxhash64("votes"))
        .toArrow()
        .sort_by("order")
    )
    fault_mask = np.array(
        [[labeller.fault == fault for labeller in LABELLERS] for fault in FAULTS]
    )
    label_model = LabelModel.fit(
        vote_matrix(vote_patterns["votes"], len(LABELLERS)),
        vote_patterns["count"].to_numpy(),
        fault_mask,
    )

    n_docs = lit(sum(vote_patterns["count"].to_pylist()))
    sample = texts.filter(
        in_hash_sample(xxhash64(lit("sample"), "doc_id"), sample_size, n_docs)
    )
    schema = (
        "doc_id long, votes array<tinyint>, indices array<int>, values array<float>"
    )
    examples = map_text_shards(sample, _build_training_examples, schema)
    examples = (
        examples.orderBy("doc_id", "indices", "values").limit(sample_size).toArrow()
    )
    features = SparseFeatures(
        *unpack_lists(examples["indices"]), unpack_lists(examples["values"])[1]
    )
    posteriors = label_model.posterior(vote_matrix(examples["votes"], len(LABELLERS)))
    return QualityModel(
        label_model, LinearScorer.fit(features, posteriors, _NUM_FEATURES, _REG_PARAM)
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    blocklist: Collection[str] = INSULTS,
) -> DataFrame:
    """Score each row's text with ``model``, training one on ``docs`` if omitted. Extra columns are ignored.

    Returns ``doc_id``; ``quality``, the probability that the text is well-formed prose; ``abusive``, whether
    it has too many hits in the lower-case ``blocklist``; and ``keep``, whether the quality is at least
    ``threshold`` and the text is not abusive. Use `blocklist.learn_blocklist` to extend the default list to
    the languages in a corpus.

    A text is abusive if it has two hits within 30 words, three or more hits that make up at least 1% of any
    passage, or two or more hits in total that significantly exceed the count expected for clean text of the
    same length.
    """
    classify = partial(
        _classify_texts,
        (model or train_quality_model(docs)).scorer,
        threshold,
        list(blocklist),
    )
    return map_text_shards(
        repartition_small_scan(select_text_columns(docs), "doc_id"),
        lambda shard: {"doc_id": shard["doc_id"], **classify(shard["text"])},
        "doc_id long, quality double, abusive boolean, keep boolean",
    )


def filter_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    blocklist: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass `classify_quality`, unchanged. The filter needs no shuffle."""
    classify = partial(
        _classify_texts,
        (model or train_quality_model(docs)).scorer,
        threshold,
        list(blocklist),
    )
    return drop_null_ids(docs).filter(
        text_predicate(lambda texts: classify(texts)["keep"])
    )


_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _NON_ASCII = (1 << bit for bit in range(6))


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[128:] = _NON_ASCII
    chars_by_class = {
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
    }
    for byte_class, characters in {**chars_by_class, _MARK: PUNCTUATION}.items():
        classes[list(characters.encode())] = byte_class
    return classes


class _TextProfile:
    """Batch text statistics for the labellers and the scorer. Each distinct word is analysed only once."""

    def __init__(self, texts: pa.Array):
        self.words = encode_words(texts, VERBATIM)
        self.n_words, self.owners = self.words.lengths(), offsets_to_parent_indices(
            self.words.offsets
        )

        byte_offsets, vocab_bytes = unpack_binary(self.words.vocabulary, np.uint8)
        classes = _build_byte_classes()[vocab_bytes]
        self.word_length = np.diff(byte_offsets)
        self.last_byte = vocab_bytes[byte_offsets[1:] - 1]
        self.word_classes = np.bitwise_or.reduceat(classes, byte_offsets[:-1])
        self.marks = np.minimum(
            np.add.reduceat(classes == _MARK, byte_offsets[:-1], dtype=np.int64), 3
        )
        self.bare = pc.ascii_lower(
            pc.ascii_trim(self.words.vocabulary.view(pa.large_string()), PUNCTUATION)
        )

        # Bag of words: one entry per distinct (text, word) pair.
        self.bag_text, self.bag_word, self.bag_count = _count_pairs(
            self.owners, self.words.codes
        )
        codes = self.words.codes.astype(np.int64)
        position = np.arange(len(codes)) - self.words.offsets[self.owners]
        previous, second_previous = (
            np.where(position >= lag, np.roll(codes, lag), -1) for lag in (1, 2)
        )
        self.echoes = self._share(
            self.owners[(codes == previous) | (codes == second_previous)]
        )
        bigram_ids = np.unique(previous << 32 | codes, return_inverse=True)[1]
        self.repeated_pairs = 1 - self._share(_count_pairs(self.owners, bigram_ids)[0])

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average ``word_values``, given per vocabulary entry, over the words of each text."""
        return self._share(self.bag_text, word_values[self.bag_word] * self.bag_count)

    def share_in(self, terms: list[str]) -> np.ndarray:
        """Return the fraction of each text's words that match ``terms``, ignoring case and punctuation."""
        return self.mean(matches(self.bare, terms))

    def occurrences(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and batch-wide position of each word that matches ``terms``."""
        positions = np.flatnonzero(matches(self.bare, terms)[self.words.codes])
        return self.owners[positions], positions

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        classes = self.word_classes
        top_word_counts = np.zeros(len(self.n_words), np.int64)
        np.maximum.at(top_word_counts, self.bag_text, self.bag_count)
        has_letters = classes & (_LOWER | _UPPER | _NON_ASCII) != 0
        metrics = {
            "with_symbols": self.mean(classes & _SYMBOL != 0),
            "plain_words": self.mean(
                has_letters & (classes & (_SYMBOL | _DIGIT) == 0) & (self.marks < 2)
            ),
            "with_letters": self.mean(has_letters),
            "in_capitals": self.mean(
                (classes & (_LOWER | _UPPER) == _UPPER) & (self.word_length > 2)
            ),
            "exclamations": self.mean(self.last_byte == ord("!")),
            "stop_words": self.share_in(STOP_WORDS),
            "sentence_ends": self.mean(
                np.isin(self.last_byte, list(b".!?")) & (self.marks == 1)
            ),
            "mean_word_length": self.mean(self.word_length),
            "commonest_word": top_word_counts / np.maximum(self.n_words, 1),
            "echoes": self.echoes,
            "repeated_pairs": self.repeated_pairs,
            "repeated_words": 1 - self._share(self.bag_text),
        }
        columns = []
        for _, metric, good_threshold, bad_threshold, min_words in LABELLERS:
            score = (metrics[metric] - bad_threshold) / (good_threshold - bad_threshold)
            conditions = [self.n_words < min_words, score >= 1, score <= 0]
            columns.append(np.select(conditions, [ABSTAIN, YES, NO], ABSTAIN))
        return np.column_stack(columns)

    def features(self) -> SparseFeatures:
        """Build hashed features: square-root frequencies of words, shapes and lengths, plus repetition rates.

        Hash collisions are summed, so a row has at most `_NUM_FEATURES` entries.
        """
        shapes = self.word_classes.astype(np.int64) << 2 | self.marks
        text_indices = np.arange(len(self.n_words))
        term_frequencies = self.bag_count / self.n_words[self.bag_text]
        feature_groups = [
            (
                self.bag_text,
                word_fingerprints(self.words.vocabulary)[self.bag_word],
                term_frequencies,
            )
        ]
        for keys in (shapes, np.minimum(self.word_length, 24)):
            rows, row_keys, counts = _count_pairs(self.owners, keys[self.words.codes])
            feature_groups.append((rows, row_keys, counts / self.n_words[rows]))
        for metric in (self.echoes, self.repeated_pairs, np.ones(len(text_indices))):
            feature_groups.append(
                (text_indices, np.zeros_like(text_indices), metric**2)
            )

        feature_hashes = [
            extend_fingerprints(keys.astype(np.uint64), np.uint64(group_id))
            for group_id, (_, keys, _) in enumerate(feature_groups)
        ]
        rows, frequencies = (
            np.concatenate([group[field] for group in feature_groups])
            for field in (0, 2)
        )
        indices = (np.concatenate(feature_hashes) % np.uint64(_NUM_FEATURES)).astype(
            np.int64
        )
        flat_indices, inverse = np.unique(
            rows * _NUM_FEATURES + indices, return_inverse=True
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(text_indices) + 1) * _NUM_FEATURES
        )
        values = np.bincount(inverse, np.sqrt(frequencies))
        return SparseFeatures(
            offsets, flat_indices % _NUM_FEATURES, values.astype(np.float32)
        )

    def _share(
        self, texts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(texts, weights, len(self.n_words)) / np.maximum(
            self.n_words, 1
        )


def _count_pairs(
    texts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit key) pairs and their counts."""
    pairs = np.sort(texts << 32 | keys)
    starts = run_starts(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, run_lengths(starts)


def _build_vote_lists(profile: _TextProfile) -> pa.Array:
    votes = profile.votes()
    return list_array(np.arange(len(votes) + 1) * len(LABELLERS), votes.ravel())


def _compute_votes(shard: pa.RecordBatch) -> Columns:
    return {"votes": _build_vote_lists(_TextProfile(shard["text"]))}


def _build_training_examples(shard: pa.RecordBatch) -> Columns:
    profile = _TextProfile(shard["text"])
    offsets, indices, values = profile.features()
    return {
        "doc_id": shard["doc_id"],
        "votes": _build_vote_lists(profile),
        "indices": list_array(offsets, indices),
        "values": list_array(offsets, values),
    }


def _find_texts_with_dense_hits(
    texts: np.ndarray, positions: np.ndarray, min_hits: int, words_per_hit: int
) -> np.ndarray:
    """Find texts where any passage has at least ``min_hits`` hits and at least one per ``words_per_hit``."""
    # Lag is a hit's offset from evenly spaced hits at the target density. A passage is dense if the lag grows
    # by less than words_per_hit from its first hit to its last. A large per-text offset prevents dense
    # passages from spanning two texts.
    lag = (
        positions
        + (texts * (len(positions) + 1) - np.arange(len(positions))) * words_per_hit
    )
    ends = np.arange(min_hits - 1, len(positions))
    max_start_lag = np.maximum.accumulate(lag)[: len(ends)]
    return texts[ends[lag[ends] - max_start_lag < words_per_hit]]


def _is_significant_count(hit_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Test each count against the background rate, using the bound ``P(X >= k) <= expected ** k / k!``."""
    log_factorials = np.cumsum(np.log(np.arange(hit_counts.max(initial=0) + 1).clip(1)))
    expected = _STRAY_RATE * np.maximum(n_words, 1)
    return hit_counts * np.log(expected) - log_factorials[hit_counts] <= np.log(
        _STRAY_CHANCE
    )


def _detect_abuse(profile: _TextProfile, blocklist: list[str]) -> np.ndarray:
    text_indices, positions = profile.occurrences(blocklist)
    hit_counts = np.bincount(text_indices, minlength=len(profile.n_words))
    is_abusive = (hit_counts >= _ABUSIVE_WORDS) & _is_significant_count(
        hit_counts, profile.n_words
    )
    is_abusive[
        _find_texts_with_dense_hits(
            text_indices, positions, _ABUSIVE_WORDS, _PAIR_WINDOW // _ABUSIVE_WORDS
        )
    ] = True
    is_abusive[
        _find_texts_with_dense_hits(
            text_indices, positions, _ABUSIVE_WORDS + 1, round(1 / _ABUSIVE_SHARE)
        )
    ] = True
    return is_abusive


def _classify_texts(
    scorer: LinearScorer, threshold: float, blocklist: list[str], texts: pa.Array
) -> Columns:
    profile = _TextProfile(texts)
    quality = scorer.probabilities(profile.features()) * (profile.n_words > 0)
    is_abusive = _detect_abuse(profile, blocklist)
    return {
        "quality": quality,
        "abusive": is_abusive,
        "keep": (quality >= threshold) & ~is_abusive,
    }
