"""Tests for the quality classifier, evaluated against held-out labels."""

from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    make_edge_case_texts,
)
from tests.support import values
from tiffin.llm.corpus import read_table
from tiffin.llm.quality import (
    _TextProfile,
    classify_quality,
    filter_quality,
    train_quality_model,
)

CLEAN_TEXT = "The ferry leaves at dawn, and most of the passengers sleep. It is a quiet trip to the islands."


@pytest.fixture(scope="module")
def labelled(spark, medium_feeds):
    return read_table(spark, medium_feeds, "documents").join(
        read_table(spark, medium_feeds, "labels"), "doc_id", "left"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(labelled.filter("quality IS NULL"), sample_size=500)


def test_held_out_accuracy(labelled, model):
    scores = collect_by_id(classify_quality(labelled, model))
    held_out = labelled.filter("quality IS NOT NULL").collect()
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [
            (scores[row.doc_id].quality >= 0.5) == label
            for row in held_out
            if row.quality == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
    assert not any(scores[row.doc_id].abusive for row in held_out if not row.toxic)


def test_filter_retains_clean_corpus(labelled):
    clean_df = labelled.filter("quality = 1 AND toxic = 0")
    assert filter_quality(clean_df).count() >= 0.99 * clean_df.count()


def test_filter_drops_low_quality_and_abusive_rows_and_preserves_columns(spark, model):
    # The spam and insults are synthetic test data.
    texts = [
        CLEAN_TEXT,
        "Thank you.",
        "BUY!! NOW!! " * 40,
        " | ".join(CLEAN_TEXT.split()),
        f"{CLEAN_TEXT} You stupid idiot!",
        None,
    ]
    docs = add_conflicting_columns_and_null_ids(documents(spark, texts))
    filtered_df = filter_quality(docs, model)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        0,
        1,
    ]
    assert values(filter_quality(docs, model, blocklist=[]), "doc_id") == [0, 1, 4]


def make_text_with_insults(n_words: int, *positions: int) -> str:
    """Build synthetic text with an insult at each of the given word ``positions``."""
    words = islice(cycle(CLEAN_TEXT.split()), n_words)
    return " ".join(
        "idiot" if pos in positions else word for pos, word in enumerate(words)
    )


def test_detects_abusive_passage_in_long_clean_text(spark, labelled, model):
    clean_rows = (
        labelled.filter("quality = 1 AND toxic = 0").orderBy("doc_id").collect()
    )
    words = " ".join(dict.fromkeys(row.text for row in clean_rows)).split()[:20_000]
    assert len(words) == 20_000
    # The insults are synthetic test data.
    passage = "You are a stupid idiot, and your work is worthless."
    texts = [
        " ".join([*words[:pos], passage, *words[pos:]]) for pos in (0, 9_995, 20_000)
    ]
    docs = documents(spark, [" ".join(words), *texts])
    assert values(classify_quality(docs, model).filter("abusive"), "doc_id") == [
        1,
        2,
        3,
    ]
    assert values(filter_quality(docs, model), "doc_id") == [0]


def test_flags_clustered_or_frequent_insults_but_not_isolated_ones(spark, model):
    abusive = [
        make_text_with_insults(20_000, 5_000, 5_029),
        make_text_with_insults(20_000, 5_000, 5_150, 5_299),
        make_text_with_insults(20_000, 5_000, 5_050, 5_350, 5_399),
        make_text_with_insults(20_000, *range(0, 20_000, 2_000)),
        make_text_with_insults(240, 0, 239),
    ]
    non_abusive = [
        make_text_with_insults(20_000, 5_000, 5_030),
        make_text_with_insults(20_000, 5_000, 5_150, 5_300),
        make_text_with_insults(2_000, 0, 1_999),
        *[make_text_with_insults(3, 1)] * 3,
        None,
    ]
    docs = documents(spark, abusive + non_abusive)
    assert values(classify_quality(docs, model).filter("abusive"), "doc_id") == [
        0,
        1,
        2,
        3,
        4,
    ]
    single_batch_df = docs.coalesce(1).localCheckpoint()
    assert values(
        filter_quality(single_batch_df, model, threshold=0), "doc_id"
    ) == list(range(5, 12))


def test_rare_words_in_long_text_affect_training_and_scoring(spark):
    words = [f"w{i:05d}" for i in range(5_000)]
    trained_model = train_quality_model(documents(spark, [" ".join(words)]))
    assert np.count_nonzero(trained_model.scorer.weights) > 4_500
    docs = documents(spark, [" ".join(words), " ".join([*words[:-1], "w99999"])])
    scores = collect_by_id(classify_quality(docs, trained_model))
    assert scores[0].quality != scores[1].quality


def test_hashed_feature_indices_are_unique_per_row():
    text = " ".join(f"w{i:06d}" for i in range(160_000))
    features = _TextProfile(pa.array([text])).features()
    assert 50_000 < len(features.indices) == len(set(features.indices)) <= 65_536
    # Each word adds sqrt(relative frequency); the single shape, single length and intercept add 1 each.
    assert features.values.sum() == pytest.approx(400 + 3)


def test_scores_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, make_edge_case_texts())
    scores = values(
        classify_quality(add_conflicting_columns_and_null_ids(docs.union(docs))),
        "doc_id",
        "quality",
    )
    assert len(scores) == 14 and scores[::2] == scores[1::2]
    assert all(
        quality == 0 if doc_id < 3 else 0 < quality < 1 for doc_id, quality in scores
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(documents(spark, [])).isEmpty()
