"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    brute_force_components,
    documents,
    apply_random_edits,
    lowercase_ascii,
    make_edge_case_texts,
    generate_text,
    sliding_windows,
    split_on_whitespace,
)
from tests.support import values
from tiffin.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)


def corpus() -> dict[int, str | None]:
    """Generate near duplicates above and below each threshold, a chain of overlapping texts, and edge cases."""
    rng = random.Random(3)
    texts = [*make_edge_case_texts() * 2, "ONE", "a b", "b a"]
    for length, n_copies in ((120, 70), (40, 25), (400, 10)):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(n_copies)
        ]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 3)]
    texts += [generate_text(rng, rng.randrange(5, 40), 2) for _ in range(50)]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


def brute_force_jaccard_join(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> tuple[dict, list]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(lowercase_ascii(text))
        shingle_sets[doc_id] = frozenset(
            sliding_windows(words, min(similarity.shingle_words, len(words)))
            if words
            else []
        )
    links = []
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ) >= Fraction(str(similarity.threshold)):
            links.append((left, right))
    return shingle_sets, links


@pytest.mark.parametrize(
    ("similarity", "block_bytes", "tile_shingles"),
    [
        (SimilarityConfig(3, 0.9), 1 << 20, 1 << 19),
        (SimilarityConfig(5, 0.8), 5000, 4000),
        (SimilarityConfig(2, 0.5, orders=1), 5000, 9000),
    ],
)
def test_clusters_match_brute_force(spark, similarity, block_bytes, tile_shingles):
    texts = corpus()
    shingle_sets, links = brute_force_jaccard_join(texts, similarity)
    docs = documents(spark, texts)
    docs = add_conflicting_columns_and_null_ids(
        docs.union(docs.filter("doc_id % 5 = 0"))
    )
    actual = collect_by_id(
        cluster_near_duplicates(docs, similarity, block_bytes, tile_shingles)
    )
    expected = {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in brute_force_components(texts, links).items()
    }
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = corpus()
    similarity = SimilarityConfig(3, 0.9)
    shingle_sets, links = brute_force_jaccard_join(texts, similarity)
    canonical_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    pairs_df, duplicates_df = find_similar_pairs(
        documents(spark, texts), similarity, tile_shingles=8000
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        link for link in links if set(link) <= set(canonical_ids.values())
    ]
    assert dict(duplicates_df.collect()) == {
        doc_id: canonical_ids[shingles]
        for doc_id, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != doc_id
    }


def test_link_counts_match_brute_force(spark):
    texts = corpus()
    similarity = SimilarityConfig(5, 0.8)
    degrees = Counter(
        doc_id
        for link in brute_force_jaccard_join(texts, similarity)[1]
        for doc_id in link
    )
    docs = documents(spark, texts)
    docs = add_conflicting_columns_and_null_ids(
        docs.union(docs.filter("doc_id % 5 = 0"))
    )
    actual = collect_by_id(count_links(docs, similarity, tile_shingles=8000))
    assert dict(actual.values()) == {doc_id: degrees[doc_id] for doc_id in texts}


def test_deduplicates_pair_exactly_at_threshold(spark):
    docs = documents(
        spark,
        [
            "a b c d e f g h",
            "a b c d e f g h i",
            "p q r s t u v",
            "p q r s t u v w",
            None,
            None,
        ],
    )
    docs = add_conflicting_columns_and_null_ids(docs.union(docs))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [0, 2, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert count_links(documents(spark, [])).isEmpty()
