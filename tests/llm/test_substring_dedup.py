"""Tests for sharded FM-index substring deduplication against a brute-force reference."""

import random

import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    sliding_windows,
    split_on_whitespace,
)
from tests.support import values
from tiffin.llm.substring_dedup import deduplicate_substrings


def brute_force_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        ngrams = sliding_windows(words, window)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected[doc_id] = (
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(remaining_words),
        )
    return expected


@pytest.mark.parametrize(
    ("window", "shard_bytes", "crowd"),
    [(13, 1 << 20, 2048), (13, 50_000, 3), (1, 1 << 20, 50), (50, 1 << 20, 9)],
)
def test_deduplication_matches_brute_force(spark, window, shard_bytes, crowd):
    rng = random.Random(window)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 300)
    texts = [
        *[
            f"{generate_text(rng, rng.randrange(30))}\n{passage}  {generate_text(rng, rng.randrange(30))}"
            for _ in range(40)
        ],
        *[apply_random_edits(rng, original, n_edits) for n_edits in range(12)],
        *[generate_text(rng, rng.randrange(200), 2) for _ in range(30)],
        *["la " * length for length in (12, 13, 14, 500)],
        original.upper(),
        *make_edge_case_texts() * 2,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = collect_by_id(
        deduplicate_substrings(
            add_conflicting_columns_and_null_ids(documents(spark, texts)),
            window,
            shard_bytes,
            crowd,
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_substring_dedup(texts, window)


def test_ignores_self_matches_even_with_duplicate_rows(spark):
    docs = documents(spark, ["a b c a b c", "x a b c"])
    deduplicated_df = deduplicate_substrings(docs.union(docs), window=3)
    assert (
        values(deduplicated_df, "doc_id", "text")
        == [(0, "a b c a b c")] * 2 + [(1, "x")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_keep_layout_preserves_whitespace(spark):
    unchanged_texts = [" über b\tc\n\nd ", *make_edge_case_texts()]
    docs = documents(
        spark, [*unchanged_texts, "x\ny über  b c z\n", "\tüber b c d\n", "b c d"]
    )
    actual = collect_by_id(deduplicate_substrings(docs, window=3, keep_layout=True))
    expected = [*[text or "" for text in unchanged_texts], "x\ny z\n", "\t", ""]
    assert [actual[doc_id].text for doc_id in sorted(actual)] == expected
