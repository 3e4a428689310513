"""Test blocklist learning on synthetic abusive terms and against held-out labels."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df
from tiffin.llm.blocklist import INSULTS, learn_blocklist, matches
from tiffin.llm.corpus import read_table
from tiffin.llm.quality import classify_quality, train_quality_model

LABELS = "doc_id long, toxic int"


def generate_labelled_texts(rng: random.Random) -> tuple[dict, dict]:
    """Generate texts and toxicity labels. Every tenth text contains synthetic insults and is labelled toxic."""
    texts = {doc_id: generate_text(rng, 60, 500) for doc_id in range(300)}
    for doc_id in range(0, 300, 10):
        texts[doc_id] += f" Gub! {generate_text(rng, 1, 500)} schnörz{doc_id}en"
    return texts, {doc_id: int(doc_id % 10 == 0) for doc_id in texts}


def find_blocked_words(text: str, terms: list[str]) -> list[str]:
    return [
        word
        for word, is_match in zip(text.split(), matches(pa.array(text.split()), terms))
        if is_match
    ]


def test_terms_match_whole_words_or_stems():
    assert find_blocked_words("ab abc öl öle xöle ö", ["ab", "öl*"]) == [
        "ab",
        "öl",
        "öle",
    ]
    assert find_blocked_words("ab", []) == []


def test_learns_words_and_stems_despite_edge_cases_and_duplicate_rows(spark):
    texts, toxic_by_id = generate_labelled_texts(random.Random(1))
    texts |= dict(enumerate(make_edge_case_texts() * 2, 1000))
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        *[(1000 + n, n % 2) for n in range(14)],
    ]
    docs = documents(spark, texts)
    labels = make_df(spark, LABELS, [*toxic_by_id.items(), *edge_case_labels])
    terms = learn_blocklist(
        add_conflicting_columns_and_null_ids(docs.union(docs)).withColumn(
            "toxic", docs.lang
        ),
        add_conflicting_columns_and_null_ids(labels),
    )
    assert find_blocked_words(
        f"gub schnörzig idiot {texts[1]} {texts[1006]}", terms
    ) == ["gub", "schnörzig", "idiot"]


def test_duplicated_toxic_text_does_not_blocklist_benign_words(spark):
    rng = random.Random(2)
    texts, toxic_by_id = generate_labelled_texts(rng)
    original = " ".join(f"ferry {generate_text(rng, 3, 500)}" for _ in range(20))
    duplicates = {
        1000 + i: original if i > 2 else apply_random_edits(rng, original, 1)
        for i in range(60)
    }
    labels = make_df(
        spark, LABELS, list((toxic_by_id | dict.fromkeys(duplicates, 1)).items())
    )
    assert find_blocked_words(
        f"gub {original}", learn_blocklist(documents(spark, texts | duplicates), labels)
    ) == ["gub"]


@pytest.mark.parametrize(
    ("kinds", "sample_size", "n_docs"),
    [
        ((), 500, 300),
        ((0,), 500, 300),
        ((1,), 500, 300),
        ((0, 1), 4, 300),
        ((0, 1), 500, 0),
    ],
)
def test_insufficient_training_data_returns_default_blocklist(
    spark, kinds, sample_size, n_docs
):
    texts, toxic_by_id = generate_labelled_texts(random.Random(3))
    labels = make_df(
        spark, LABELS, [label for label in toxic_by_id.items() if label[1] in kinds]
    )
    assert (
        learn_blocklist(
            documents(spark, list(texts.values())[:n_docs]), labels, sample_size
        )
        == INSULTS
    )


def test_flags_held_out_toxic_documents_without_false_positives(spark, large_feeds):
    docs, labels = (
        read_table(spark, large_feeds, name) for name in ("documents", "labels")
    )
    terms = learn_blocklist(docs, labels.filter("pmod(hash(doc_id), 4) > 0"))
    held_out_df = docs.join(labels.filter("pmod(hash(doc_id), 4) = 0"), "doc_id")
    ground_truth = collect_by_id(held_out_df.select("doc_id", "toxic"))
    model = train_quality_model(held_out_df, sample_size=100)

    def get_flagged_doc_labels(blocklist: list[str]) -> list[int]:
        abusive_df = classify_quality(held_out_df, model, blocklist=blocklist).filter(
            "abusive"
        )
        return [ground_truth[row.doc_id].toxic for row in abusive_df.collect()]

    default_hits = get_flagged_doc_labels(INSULTS)
    learned_hits = get_flagged_doc_labels(terms)
    assert all(learned_hits)
    assert (
        len(learned_hits)
        >= 0.75 * sum(row.toxic for row in ground_truth.values())
        > len(default_hits)
    )
