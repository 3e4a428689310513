"""Detection of personally identifiable information (PII) using weak supervision.

One pass over the corpus generates candidate spans, and regex, validity, gazetteer and context labellers vote
on each. Expectation-maximisation over all votes estimates each labeller's accuracy for each kind of span. A
span classifier is then trained on the posterior labels of a bounded sample and used to score every
candidate.

Null or empty text has no spans. Duplicate rows each contribute votes and produce an output row, rows with a
null ``doc_id`` are dropped, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from tiffin.llm.arrays import list_array, lengths_to_offsets, unpack_lists
from tiffin.llm.corpus import select_text_columns
from tiffin.llm.pii_labellers import (
    KINDS,
    LABELLERS,
    extract_votes_and_features,
    find_spans,
)
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import Columns, map_batches, map_text_shards
from tiffin.llm.weak_labels import (
    SparseFeatures,
    LabelModel,
    LinearScorer,
    in_hash_sample,
    vote_matrix,
)
from tiffin.operators.merge import top_per_key
from tiffin.session import repartition_small_scan

# Maximum number of classifier training examples per kind and vote pattern.
EXAMPLES_PER_PATTERN = 500

_NUM_FEATURES = 1 << 18
_REG_PARAM = 0.5

# If all labellers abstain, a candidate is more likely not PII. A single positive vote reverses that.
_SHARES, _LEAST_ACCURACY = (0.3, 0.7), 0.75

_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int32()),
    ("end", pa.int32()),
    ("strict", pa.bool_()),
]
_CANDIDATES = pa.list_(
    pa.struct(
        [
            *_SPAN_FIELDS,
            ("votes", pa.list_(pa.int8())),
            ("features", pa.list_(pa.int32())),
        ]
    )
)
_SPAN = "kind string, start int, end int, strict boolean"
_CANDIDATES_SCHEMA = f"doc_id long, candidates array<struct<{_SPAN}, votes array<tinyint>, features array<int>>>"


class PiiModel(NamedTuple):
    """A label model for each kind of span, and the classifier trained on their posteriors."""

    labels: dict[str, LabelModel]
    classifier: LinearScorer


def train_pii_model(
    docs: DataFrame, examples_per_pattern: int = EXAMPLES_PER_PATTERN
) -> PiiModel:
    """Estimate labeller accuracies on all candidates, and fit the classifier on a stratified sample.

    The sample has at most ``examples_per_pattern`` rows per kind and vote pattern, so rare ones are included.
    """
    with Scratch(docs.sparkSession) as scratch:
        return _train_from_candidates(
            scratch.store(_generate_candidates(docs)), examples_per_pattern, scratch
        )


def find_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    examples_per_pattern: int = EXAMPLES_PER_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, training on ``docs`` if no ``model`` is given.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and the classifier's ``probability``.
    It is reported if the probability exceeds 0.5, or if its format is ``strict``: an email address, an IPv4
    address, 16 to 19 digits that pass the Luhn check, or an international phone number. Spans are ordered by
    kind and start.
    """
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.store(_generate_candidates(docs))
        classifier = (
            model or _train_from_candidates(candidates, examples_per_pattern, scratch)
        ).classifier

        def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "doc_id": batch["doc_id"],
                    "spans": _filter_candidates(classifier, batch["candidates"]),
                }

        schema = f"doc_id long, spans array<struct<{_SPAN}, probability double>>"
        return store(map_batches(candidates, classify_batches, schema))


def redact(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each `find_pii` span with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """
    classifier = (model or train_pii_model(docs)).classifier
    return map_text_shards(
        select_text_columns(docs),
        partial(_redact_shard, classifier),
        "doc_id long, text string",
    )


def _generate_candidates(docs: DataFrame) -> DataFrame:
    def extract_shard_candidates(shard: pa.RecordBatch) -> Columns:
        return {
            "doc_id": shard["doc_id"],
            "candidates": _extract_candidates(shard["text"].to_pylist()),
        }

    return map_text_shards(
        repartition_small_scan(select_text_columns(docs), "doc_id"),
        extract_shard_candidates,
        _CANDIDATES_SCHEMA,
    )


def _extract_candidates(texts: list[str | None]) -> pa.Array:
    def featurise_spans(text: str) -> Iterator[tuple]:
        for span in find_spans(text):
            votes, features = extract_votes_and_features(text, span)
            feature_indices = [
                xxhash.xxh3_64_intdigest(feature.encode()) % _NUM_FEATURES
                for feature in features
            ]
            yield *span, votes, feature_indices

    return pa.array([list(featurise_spans(text or "")) for text in texts], _CANDIDATES)


def _train_from_candidates(
    doc_candidates: DataFrame, examples_per_pattern: int, scratch: Scratch
) -> PiiModel:
    candidates = doc_candidates.select("doc_id", inline("candidates"))
    pattern_columns = ["kind", "votes"]
    # There are few kinds and labellers, which bounds the number of patterns and hence the sample size.
    pattern_counts = scratch.store(candidates.groupBy(*pattern_columns).count())
    patterns = (
        pattern_counts.withColumn("order", xxhash64(*pattern_columns))
        .toArrow()
        .sort_by("order")
    )

    # Sample twice the limit before the shuffle, so that no task ranks every row of a frequent pattern.
    hashed = candidates.withColumn("order", xxhash64("doc_id", "start", "features"))
    in_presample = in_hash_sample(col("order"), 2 * examples_per_pattern, col("count"))
    sample = hashed.join(broadcast(pattern_counts), pattern_columns).filter(
        in_presample
    )
    sample = (
        top_per_key(sample, pattern_columns, ["order"], examples_per_pattern)
        .toArrow()
        .sort_by("order")
    )

    label_models = {}
    posteriors = np.zeros(len(sample))
    votes = vote_matrix(sample["votes"], len(LABELLERS))
    for kind in KINDS:
        kind_patterns = patterns.filter(pc.equal(patterns["kind"], kind))
        pattern_votes = vote_matrix(kind_patterns["votes"], len(LABELLERS))
        counts = kind_patterns["count"].to_numpy()
        label_models[kind] = LabelModel.fit(
            pattern_votes, counts, shares=_SHARES, least_accuracy=_LEAST_ACCURACY
        )
        kind_mask = sample["kind"].to_numpy() == kind
        posteriors[kind_mask] = label_models[kind].posterior(votes[kind_mask])
    return PiiModel(
        label_models,
        LinearScorer.fit(
            _build_features(sample["features"]), posteriors, _NUM_FEATURES, _REG_PARAM
        ),
    )


def _build_features(index_lists: pa.Array | pa.ChunkedArray) -> SparseFeatures:
    offsets, indices = unpack_lists(index_lists)
    return SparseFeatures(offsets, indices, np.ones(len(indices)))


def _filter_candidates(classifier: LinearScorer, candidates: pa.Array) -> pa.Array:
    spans = candidates.flatten()
    probabilities = classifier.probabilities(_build_features(spans.field("features")))
    accepted = spans.field("strict").to_numpy(zero_copy_only=False) | (
        probabilities > 0.5
    )
    names = [name for name, _ in _SPAN_FIELDS]
    scored = pa.StructArray.from_arrays(
        [*map(spans.field, names), probabilities], [*names, "probability"]
    )
    offsets = lengths_to_offsets(candidates.value_lengths().to_numpy())
    return list_array(lengths_to_offsets(accepted)[offsets], scored.filter(accepted))


def _redact_shard(classifier: LinearScorer, shard: pa.RecordBatch) -> Columns:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    texts = shard["text"].to_pylist()
    spans_per_doc = _filter_candidates(
        classifier, _extract_candidates(texts)
    ).to_pylist()
    return {
        "doc_id": shard["doc_id"],
        "text": [
            text and redact_text(text, spans)
            for text, spans in zip(texts, spans_per_doc)
        ],
    }
